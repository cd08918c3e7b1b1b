-- Raw records that no valid link points to.
WITH links AS (SELECT DISTINCT entity_id, raw_table_name AS source, raw_id FROM device_record
  WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
    AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report')), existing AS (SELECT DISTINCT 'cmdb_asset' AS source, raw_id FROM cmdb_asset
  UNION SELECT DISTINCT 'scan_host', raw_id FROM scan_host
  UNION SELECT DISTINCT 'agent_report', raw_id FROM agent_report)
SELECT e.source, e.raw_id FROM existing e
ANTI JOIN links l ON l.source = e.source AND l.raw_id = e.raw_id
WHERE e.raw_id IS NOT NULL
