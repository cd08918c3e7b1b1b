-- Addresses on valid link rows that differ from the snapshot address.
WITH snap AS (
  SELECT DISTINCT entity_id, trim(ip) AS inventory_ip FROM device_inventory
  WHERE dt = (SELECT max(dt) FROM device_inventory) AND ip IS NOT NULL AND trim(ip) != 'NULL'
), rows AS (
  SELECT entity_id, trim(ip) AS record_ip FROM device_record
  WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
    AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report')
    AND ip IS NOT NULL AND trim(ip) != 'NULL'
)
SELECT r.entity_id, s.inventory_ip, r.record_ip, count(*) AS n_rows
FROM rows r JOIN snap s ON r.entity_id = s.entity_id
WHERE r.record_ip != s.inventory_ip
GROUP BY ALL
