-- Distinct valid inventory rows with their load count.
SELECT entity_id, host_name, ip, manufacturer, domain, dt, count(*) AS copies
FROM device_inventory
WHERE regexp_full_match(entity_id, '[0-9A-F]{12}')
  AND regexp_full_match(dt, '[0-9]{8}')
  AND strftime(try_strptime(dt, '%Y%m%d'), '%Y%m%d') = dt
GROUP BY ALL
