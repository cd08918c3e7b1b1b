-- Valid link rows per source and hour of linked_at.
SELECT raw_table_name AS source, date_trunc('hour', linked_at) AS window_start, count(*) AS n_rows
FROM device_record
WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
  AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report')
GROUP BY ALL
