-- Devices absent from the newest snapshot, with their last snapshot and host name.
SELECT entity_id, dt AS last_dt, host_name FROM device_inventory
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY dt DESC) = 1
  AND dt < (SELECT max(dt) FROM device_inventory)
