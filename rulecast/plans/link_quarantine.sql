-- Rejected link rows with the first reason each fails, repeats kept.
SELECT * FROM (
  SELECT entity_id, raw_id, raw_table_name, linked_at,
         CASE WHEN entity_id IS NULL THEN 'missing_entity_id'
              WHEN raw_id IS NULL THEN 'missing_raw_id'
              WHEN raw_table_name IS NULL
                OR raw_table_name NOT IN ('cmdb_asset', 'scan_host', 'agent_report') THEN 'unknown_source'
         END AS reason
  FROM device_record)
WHERE reason IS NOT NULL
