-- Distinct valid links with their first link time and number of rows.
SELECT entity_id, raw_table_name AS source, raw_id,
       min(linked_at) AS first_linked_at, count(*) AS n_rows
FROM device_record
WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
  AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report')
GROUP BY ALL
