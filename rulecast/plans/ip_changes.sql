-- Address changes between consecutive snapshots of a device that carry an address.
WITH s AS (
  SELECT DISTINCT entity_id, dt, trim(ip, ' ') AS ip FROM device_inventory
  WHERE ip IS NOT NULL AND trim(ip, ' ') != 'NULL'
), l AS (
  SELECT entity_id, lag(dt) OVER w AS prev_dt, dt, lag(ip) OVER w AS prev_ip, ip
  FROM s WINDOW w AS (PARTITION BY entity_id ORDER BY dt)
)
SELECT * FROM l WHERE prev_ip IS NOT NULL AND prev_ip != ip
