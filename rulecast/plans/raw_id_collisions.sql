-- Raw ids stored in several sources, with the devices linked to them.
WITH links AS (SELECT DISTINCT entity_id, raw_table_name AS source, raw_id FROM device_record
  WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
    AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report')), existing AS (SELECT DISTINCT 'cmdb_asset' AS source, raw_id FROM cmdb_asset
  UNION SELECT DISTINCT 'scan_host', raw_id FROM scan_host
  UNION SELECT DISTINCT 'agent_report', raw_id FROM agent_report),
shared AS (
  SELECT raw_id, CAST(count(*) AS INTEGER) AS n_sources FROM existing
  WHERE raw_id IS NOT NULL GROUP BY raw_id HAVING count(*) >= 2
)
SELECT s.raw_id, s.n_sources, count(DISTINCT l.entity_id) AS n_entities
FROM shared s LEFT JOIN links l ON l.raw_id = s.raw_id
GROUP BY s.raw_id, s.n_sources
