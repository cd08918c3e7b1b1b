WITH events AS (
  SELECT entity_id, raw_table_name AS source, raw_id, dt, linked_at AS changed_at, true AS holds FROM device_record WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
  UNION ALL
  SELECT entity_id, raw_table_name, raw_id, dt, changed_at, linked FROM link_change)
SELECT entity_id, source, raw_id, changed_at FROM events
WHERE source IN ('cmdb_asset', 'scan_host', 'agent_report')
QUALIFY row_number() OVER (PARTITION BY entity_id, source, raw_id ORDER BY dt DESC, changed_at DESC, holds) = 1 AND holds
