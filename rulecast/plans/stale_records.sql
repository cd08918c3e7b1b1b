-- Linked records of newest-snapshot devices not refreshed for over 90 days.
WITH links AS (SELECT DISTINCT entity_id, raw_table_name AS source, raw_id FROM device_record
  WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
    AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report')),
times AS (SELECT 'cmdb_asset' AS source, raw_id, max(sys_updated_on) AS seen_at FROM cmdb_asset GROUP BY raw_id
  UNION ALL SELECT 'scan_host', raw_id, max(last_scanned) FROM scan_host GROUP BY raw_id
  UNION ALL SELECT 'agent_report', raw_id, max(reported_at) FROM agent_report GROUP BY raw_id),
snap AS (SELECT DISTINCT entity_id FROM device_inventory WHERE dt = (SELECT max(dt) FROM device_inventory)),
aged AS (
  SELECT l.entity_id, l.source, l.raw_id, t.seen_at,
         CAST(floor(date_diff('microsecond', t.seen_at,
              CAST(strptime((SELECT max(dt) FROM device_inventory), '%Y%m%d') AS TIMESTAMP)) / 86400000000.0) AS BIGINT) AS age_days
  FROM links l JOIN times t ON l.source = t.source AND l.raw_id = t.raw_id
  WHERE l.entity_id IN (SELECT entity_id FROM snap)
)
SELECT * FROM aged WHERE age_days > 90
