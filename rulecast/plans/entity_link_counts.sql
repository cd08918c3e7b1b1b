-- Distinct links per device and source, and how many resolve to a record.
WITH links AS (SELECT DISTINCT entity_id, raw_table_name AS source, raw_id FROM device_record
  WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
    AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report')), existing AS (SELECT DISTINCT 'cmdb_asset' AS source, raw_id FROM cmdb_asset
  UNION SELECT DISTINCT 'scan_host', raw_id FROM scan_host
  UNION SELECT DISTINCT 'agent_report', raw_id FROM agent_report)
SELECT l.entity_id,
       count(*) FILTER (WHERE l.source = 'cmdb_asset') AS n_cmdb_asset,
       count(*) FILTER (WHERE l.source = 'scan_host') AS n_scan_host,
       count(*) FILTER (WHERE l.source = 'agent_report') AS n_agent_report,
       count(*) AS n_links,
       count(e.raw_id) AS n_resolved
FROM links l LEFT JOIN existing e ON l.source = e.source AND l.raw_id = e.raw_id
GROUP BY l.entity_id
