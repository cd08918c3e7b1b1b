-- Link entities absent from every inventory snapshot.
SELECT entity_id, count(DISTINCT (raw_table_name, raw_id)) AS n_links, max(linked_at) AS last_linked_at
FROM device_record
WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
  AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report')
  AND entity_id NOT IN (SELECT entity_id FROM device_inventory)
GROUP BY entity_id
