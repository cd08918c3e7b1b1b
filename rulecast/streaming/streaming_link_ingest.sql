-- Link table after the whole stream: distinct valid links with their least linked_at.
SELECT entity_id, raw_table_name AS source, raw_id, min(linked_at) AS first_linked_at
FROM device_record
WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
  AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report')
GROUP BY ALL
