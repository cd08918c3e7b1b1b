WITH cells AS (
  SELECT 'device_inventory' AS t, c, v, id FROM (SELECT entity_id AS id, host_name, ip, manufacturer, domain FROM device_inventory) UNPIVOT (v FOR c IN (host_name, ip, manufacturer, domain))
  UNION ALL SELECT 'cmdb_asset' AS t, c, v, id FROM (SELECT raw_id AS id, fqdn, dns_domain, serial_number, os, sys_class_name, name FROM cmdb_asset) UNPIVOT (v FOR c IN (fqdn, dns_domain, serial_number, os, sys_class_name, name))
  UNION ALL SELECT 'scan_host' AS t, c, v, id FROM (SELECT raw_id AS id, sys_class_name, name, ip, os FROM scan_host) UNPIVOT (v FOR c IN (sys_class_name, name, ip, os))
  UNION ALL SELECT 'agent_report' AS t, c, v, id FROM (SELECT raw_id AS id, hostname, os_version, serial_number FROM agent_report) UNPIVOT (v FOR c IN (hostname, os_version, serial_number))),
held AS (
  SELECT t, c, translate(trim(v, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS v, count(DISTINCT id) AS ids
  FROM cells WHERE trim(v, ' ') NOT IN ('', 'NULL') GROUP BY ALL),
sizes AS (SELECT t, c, count(*) AS n FROM held GROUP BY ALL)
SELECT a.t AS table_a, a.c AS column_a, b.t AS table_b, b.c AS column_b, any_value(x.n) AS n_values_a, any_value(y.n) AS n_values_b,
       count(*) AS n_shared, count(*) FILTER (a.ids = 1 AND b.ids = 1) AS n_unique
FROM held a JOIN held b ON a.v = b.v AND a.t < b.t JOIN sizes x ON x.t = a.t AND x.c = a.c JOIN sizes y ON y.t = b.t AND y.c = b.c
GROUP BY a.t, a.c, b.t, b.c
