-- Real NULLs, 'NULL' markers and blank-padded values per text column of the raw inputs.
SELECT 'device_inventory' AS table_name, 'entity_id' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE entity_id IS NULL) AS n_null,
       count(*) FILTER (WHERE entity_id = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(entity_id, ' ') OR ends_with(entity_id, ' ')) AS n_padded
FROM device_inventory
UNION ALL
SELECT 'device_inventory' AS table_name, 'host_name' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE host_name IS NULL) AS n_null,
       count(*) FILTER (WHERE host_name = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(host_name, ' ') OR ends_with(host_name, ' ')) AS n_padded
FROM device_inventory
UNION ALL
SELECT 'device_inventory' AS table_name, 'ip' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE ip IS NULL) AS n_null,
       count(*) FILTER (WHERE ip = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(ip, ' ') OR ends_with(ip, ' ')) AS n_padded
FROM device_inventory
UNION ALL
SELECT 'device_inventory' AS table_name, 'manufacturer' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE manufacturer IS NULL) AS n_null,
       count(*) FILTER (WHERE manufacturer = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(manufacturer, ' ') OR ends_with(manufacturer, ' ')) AS n_padded
FROM device_inventory
UNION ALL
SELECT 'device_inventory' AS table_name, 'domain' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE domain IS NULL) AS n_null,
       count(*) FILTER (WHERE domain = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(domain, ' ') OR ends_with(domain, ' ')) AS n_padded
FROM device_inventory
UNION ALL
SELECT 'device_inventory' AS table_name, 'dt' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE dt IS NULL) AS n_null,
       count(*) FILTER (WHERE dt = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(dt, ' ') OR ends_with(dt, ' ')) AS n_padded
FROM device_inventory
UNION ALL
SELECT 'device_record' AS table_name, 'entity_id' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE entity_id IS NULL) AS n_null,
       count(*) FILTER (WHERE entity_id = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(entity_id, ' ') OR ends_with(entity_id, ' ')) AS n_padded
FROM device_record
UNION ALL
SELECT 'device_record' AS table_name, 'raw_id' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE raw_id IS NULL) AS n_null,
       count(*) FILTER (WHERE raw_id = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(raw_id, ' ') OR ends_with(raw_id, ' ')) AS n_padded
FROM device_record
UNION ALL
SELECT 'device_record' AS table_name, 'raw_table_name' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE raw_table_name IS NULL) AS n_null,
       count(*) FILTER (WHERE raw_table_name = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(raw_table_name, ' ') OR ends_with(raw_table_name, ' ')) AS n_padded
FROM device_record
UNION ALL
SELECT 'device_record' AS table_name, 'host_name' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE host_name IS NULL) AS n_null,
       count(*) FILTER (WHERE host_name = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(host_name, ' ') OR ends_with(host_name, ' ')) AS n_padded
FROM device_record
UNION ALL
SELECT 'device_record' AS table_name, 'ip' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE ip IS NULL) AS n_null,
       count(*) FILTER (WHERE ip = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(ip, ' ') OR ends_with(ip, ' ')) AS n_padded
FROM device_record
UNION ALL
SELECT 'device_record' AS table_name, 'manufacturer' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE manufacturer IS NULL) AS n_null,
       count(*) FILTER (WHERE manufacturer = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(manufacturer, ' ') OR ends_with(manufacturer, ' ')) AS n_padded
FROM device_record
UNION ALL
SELECT 'device_record' AS table_name, 'domain' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE domain IS NULL) AS n_null,
       count(*) FILTER (WHERE domain = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(domain, ' ') OR ends_with(domain, ' ')) AS n_padded
FROM device_record
UNION ALL
SELECT 'device_record' AS table_name, 'dt' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE dt IS NULL) AS n_null,
       count(*) FILTER (WHERE dt = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(dt, ' ') OR ends_with(dt, ' ')) AS n_padded
FROM device_record
UNION ALL
SELECT 'cmdb_asset' AS table_name, 'raw_id' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE raw_id IS NULL) AS n_null,
       count(*) FILTER (WHERE raw_id = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(raw_id, ' ') OR ends_with(raw_id, ' ')) AS n_padded
FROM cmdb_asset
UNION ALL
SELECT 'cmdb_asset' AS table_name, 'fqdn' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE fqdn IS NULL) AS n_null,
       count(*) FILTER (WHERE fqdn = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(fqdn, ' ') OR ends_with(fqdn, ' ')) AS n_padded
FROM cmdb_asset
UNION ALL
SELECT 'cmdb_asset' AS table_name, 'dns_domain' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE dns_domain IS NULL) AS n_null,
       count(*) FILTER (WHERE dns_domain = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(dns_domain, ' ') OR ends_with(dns_domain, ' ')) AS n_padded
FROM cmdb_asset
UNION ALL
SELECT 'cmdb_asset' AS table_name, 'serial_number' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE serial_number IS NULL) AS n_null,
       count(*) FILTER (WHERE serial_number = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(serial_number, ' ') OR ends_with(serial_number, ' ')) AS n_padded
FROM cmdb_asset
UNION ALL
SELECT 'cmdb_asset' AS table_name, 'os' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE os IS NULL) AS n_null,
       count(*) FILTER (WHERE os = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(os, ' ') OR ends_with(os, ' ')) AS n_padded
FROM cmdb_asset
UNION ALL
SELECT 'cmdb_asset' AS table_name, 'sys_class_name' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE sys_class_name IS NULL) AS n_null,
       count(*) FILTER (WHERE sys_class_name = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(sys_class_name, ' ') OR ends_with(sys_class_name, ' ')) AS n_padded
FROM cmdb_asset
UNION ALL
SELECT 'cmdb_asset' AS table_name, 'name' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE name IS NULL) AS n_null,
       count(*) FILTER (WHERE name = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(name, ' ') OR ends_with(name, ' ')) AS n_padded
FROM cmdb_asset
UNION ALL
SELECT 'scan_host' AS table_name, 'raw_id' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE raw_id IS NULL) AS n_null,
       count(*) FILTER (WHERE raw_id = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(raw_id, ' ') OR ends_with(raw_id, ' ')) AS n_padded
FROM scan_host
UNION ALL
SELECT 'scan_host' AS table_name, 'sys_class_name' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE sys_class_name IS NULL) AS n_null,
       count(*) FILTER (WHERE sys_class_name = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(sys_class_name, ' ') OR ends_with(sys_class_name, ' ')) AS n_padded
FROM scan_host
UNION ALL
SELECT 'scan_host' AS table_name, 'name' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE name IS NULL) AS n_null,
       count(*) FILTER (WHERE name = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(name, ' ') OR ends_with(name, ' ')) AS n_padded
FROM scan_host
UNION ALL
SELECT 'scan_host' AS table_name, 'ip' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE ip IS NULL) AS n_null,
       count(*) FILTER (WHERE ip = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(ip, ' ') OR ends_with(ip, ' ')) AS n_padded
FROM scan_host
UNION ALL
SELECT 'scan_host' AS table_name, 'os' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE os IS NULL) AS n_null,
       count(*) FILTER (WHERE os = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(os, ' ') OR ends_with(os, ' ')) AS n_padded
FROM scan_host
UNION ALL
SELECT 'agent_report' AS table_name, 'raw_id' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE raw_id IS NULL) AS n_null,
       count(*) FILTER (WHERE raw_id = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(raw_id, ' ') OR ends_with(raw_id, ' ')) AS n_padded
FROM agent_report
UNION ALL
SELECT 'agent_report' AS table_name, 'hostname' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE hostname IS NULL) AS n_null,
       count(*) FILTER (WHERE hostname = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(hostname, ' ') OR ends_with(hostname, ' ')) AS n_padded
FROM agent_report
UNION ALL
SELECT 'agent_report' AS table_name, 'os_version' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE os_version IS NULL) AS n_null,
       count(*) FILTER (WHERE os_version = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(os_version, ' ') OR ends_with(os_version, ' ')) AS n_padded
FROM agent_report
UNION ALL
SELECT 'agent_report' AS table_name, 'serial_number' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE serial_number IS NULL) AS n_null,
       count(*) FILTER (WHERE serial_number = 'NULL') AS n_marker,
       count(*) FILTER (WHERE starts_with(serial_number, ' ') OR ends_with(serial_number, ' ')) AS n_padded
FROM agent_report
