-- Complete link rows loaded more than once.
SELECT entity_id, raw_id, raw_table_name, host_name, ip, manufacturer, domain, dt, linked_at,
       count(*) AS copies
FROM device_record GROUP BY ALL HAVING count(*) >= 2
