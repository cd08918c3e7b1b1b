-- Devices of the newest snapshot that no valid link names.
WITH links AS (SELECT DISTINCT entity_id, raw_table_name AS source, raw_id FROM device_record
  WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
    AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report'))
SELECT DISTINCT entity_id, host_name FROM device_inventory
WHERE dt = (SELECT max(dt) FROM device_inventory)
  AND entity_id NOT IN (SELECT entity_id FROM links)
