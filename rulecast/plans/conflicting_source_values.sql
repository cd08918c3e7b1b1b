-- Device columns whose linked records in one source disagree, with the kept value.
WITH links AS (SELECT DISTINCT entity_id, raw_table_name AS source, raw_id FROM device_record
  WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
    AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report')),
cmdb AS (
  SELECT * FROM cmdb_asset
  QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY sys_updated_on DESC) = 1
), scan AS (
  SELECT * FROM scan_host QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY last_scanned DESC) = 1
), cm AS (
  SELECT l.entity_id, l.raw_id, c.fqdn, c.dns_domain, c.serial_number, c.os, c.sys_class_name, c.name
  FROM links l JOIN cmdb c ON l.source = 'cmdb_asset' AND l.raw_id = c.raw_id
), sc AS (
  SELECT l.entity_id, l.raw_id, s.sys_class_name, s.name, s.ip, s.os
  FROM links l JOIN scan s ON l.source = 'scan_host' AND l.raw_id = s.raw_id
), kv AS (
  SELECT entity_id, 'cmdb_asset' AS source, raw_id, column_name, value FROM (
    UNPIVOT cm ON fqdn, dns_domain, serial_number, os, sys_class_name, name INTO NAME column_name VALUE value)
  UNION ALL
  SELECT entity_id, 'scan_host', raw_id, column_name, value FROM (
    UNPIVOT sc ON sys_class_name, name, ip, os INTO NAME column_name VALUE value)
)
SELECT entity_id, source, column_name, count(DISTINCT value) AS n_values, arg_min(value, raw_id) AS chosen
FROM kv
WHERE value IS NOT NULL
  AND entity_id IN (SELECT entity_id FROM device_inventory WHERE dt = (SELECT max(dt) FROM device_inventory))
GROUP BY ALL HAVING count(DISTINCT value) >= 2
