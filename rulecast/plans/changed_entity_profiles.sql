-- Profile rows of devices whose links or linked records changed since midnight of the newest snapshot date.
, links AS (SELECT DISTINCT entity_id, raw_table_name AS source, raw_id FROM device_record
  WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
    AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report')),
times AS (SELECT 'cmdb_asset' AS source, raw_id, max(sys_updated_on) AS seen_at FROM cmdb_asset GROUP BY raw_id
  UNION ALL SELECT 'scan_host', raw_id, max(last_scanned) FROM scan_host GROUP BY raw_id
  UNION ALL SELECT 'agent_report', raw_id, max(reported_at) FROM agent_report GROUP BY raw_id),
since AS (SELECT CAST(strptime(max(dt), '%Y%m%d') AS TIMESTAMP) AS ts FROM device_inventory),
changed AS (
  SELECT entity_id FROM device_record
  WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
    AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report')
    AND linked_at >= (SELECT ts FROM since)
  UNION
  SELECT l.entity_id FROM links l JOIN times t ON l.source = t.source AND l.raw_id = t.raw_id
  WHERE t.seen_at >= (SELECT ts FROM since)
)
SELECT * FROM profile WHERE entity_id IN (SELECT entity_id FROM changed)
