-- Merged device profile of the newest inventory snapshot (merged = linked_records).
SELECT s.entity_id,
       s.host_name AS device_inventory_host_name, s.ip AS device_inventory_ip,
       s.manufacturer AS device_inventory_manufacturer, s.domain AS device_inventory_domain,
       s.dt AS device_inventory_dt,
       m.* EXCLUDE (entity_id)
FROM (SELECT DISTINCT * FROM device_inventory WHERE dt = (SELECT max(dt) FROM device_inventory)) s
JOIN merged m ON s.entity_id = m.entity_id
