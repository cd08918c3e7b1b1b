-- Per source, share of newest-snapshot devices with a resolved link into it.
WITH links AS (SELECT DISTINCT entity_id, raw_table_name AS source, raw_id FROM device_record
  WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
    AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report')), existing AS (SELECT DISTINCT 'cmdb_asset' AS source, raw_id FROM cmdb_asset
  UNION SELECT DISTINCT 'scan_host', raw_id FROM scan_host
  UNION SELECT DISTINCT 'agent_report', raw_id FROM agent_report),
snap AS (SELECT DISTINCT entity_id FROM device_inventory WHERE dt = (SELECT max(dt) FROM device_inventory)),
resolved AS (
  SELECT DISTINCT l.source, l.entity_id FROM links l
  SEMI JOIN existing e ON l.source = e.source AND l.raw_id = e.raw_id
  WHERE l.entity_id IN (SELECT entity_id FROM snap)
),
names AS (SELECT unnest(['cmdb_asset', 'scan_host', 'agent_report']) AS source)
SELECT n.source,
       (SELECT count(*) FROM resolved r WHERE r.source = n.source) AS n_devices,
       (SELECT count(*) FROM snap) AS n_snapshot,
       CASE WHEN (SELECT count(*) FROM snap) = 0 THEN 0.0
            ELSE (SELECT count(*) FROM resolved r WHERE r.source = n.source) / (SELECT count(*) FROM snap) END AS share
FROM names n
