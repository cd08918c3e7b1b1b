-- Per profile column: profiled devices, devices with a value, 'NULL' markers.
SELECT 'device_inventory_host_name' AS column_name, count(*) AS n_profiled, count(device_inventory_host_name) AS n_present, count(*) FILTER (WHERE device_inventory_host_name = 'NULL') AS n_marker FROM profile
UNION ALL
SELECT 'device_inventory_ip' AS column_name, count(*) AS n_profiled, count(device_inventory_ip) AS n_present, count(*) FILTER (WHERE device_inventory_ip = 'NULL') AS n_marker FROM profile
UNION ALL
SELECT 'device_inventory_manufacturer' AS column_name, count(*) AS n_profiled, count(device_inventory_manufacturer) AS n_present, count(*) FILTER (WHERE device_inventory_manufacturer = 'NULL') AS n_marker FROM profile
UNION ALL
SELECT 'device_inventory_domain' AS column_name, count(*) AS n_profiled, count(device_inventory_domain) AS n_present, count(*) FILTER (WHERE device_inventory_domain = 'NULL') AS n_marker FROM profile
UNION ALL
SELECT 'device_inventory_dt' AS column_name, count(*) AS n_profiled, count(device_inventory_dt) AS n_present, count(*) FILTER (WHERE device_inventory_dt = 'NULL') AS n_marker FROM profile
UNION ALL
SELECT 'cmdb_asset_fqdn' AS column_name, count(*) AS n_profiled, count(cmdb_asset_fqdn) AS n_present, count(*) FILTER (WHERE cmdb_asset_fqdn = 'NULL') AS n_marker FROM profile
UNION ALL
SELECT 'cmdb_asset_dns_domain' AS column_name, count(*) AS n_profiled, count(cmdb_asset_dns_domain) AS n_present, count(*) FILTER (WHERE cmdb_asset_dns_domain = 'NULL') AS n_marker FROM profile
UNION ALL
SELECT 'cmdb_asset_serial_number' AS column_name, count(*) AS n_profiled, count(cmdb_asset_serial_number) AS n_present, count(*) FILTER (WHERE cmdb_asset_serial_number = 'NULL') AS n_marker FROM profile
UNION ALL
SELECT 'cmdb_asset_os' AS column_name, count(*) AS n_profiled, count(cmdb_asset_os) AS n_present, count(*) FILTER (WHERE cmdb_asset_os = 'NULL') AS n_marker FROM profile
UNION ALL
SELECT 'cmdb_asset_sys_class_name' AS column_name, count(*) AS n_profiled, count(cmdb_asset_sys_class_name) AS n_present, count(*) FILTER (WHERE cmdb_asset_sys_class_name = 'NULL') AS n_marker FROM profile
UNION ALL
SELECT 'cmdb_asset_name' AS column_name, count(*) AS n_profiled, count(cmdb_asset_name) AS n_present, count(*) FILTER (WHERE cmdb_asset_name = 'NULL') AS n_marker FROM profile
UNION ALL
SELECT 'cmdb_asset_sys_updated_on' AS column_name, count(*) AS n_profiled, count(cmdb_asset_sys_updated_on) AS n_present, CAST(0 AS BIGINT) AS n_marker FROM profile
UNION ALL
SELECT 'scan_host_sys_class_name' AS column_name, count(*) AS n_profiled, count(scan_host_sys_class_name) AS n_present, count(*) FILTER (WHERE scan_host_sys_class_name = 'NULL') AS n_marker FROM profile
UNION ALL
SELECT 'scan_host_name' AS column_name, count(*) AS n_profiled, count(scan_host_name) AS n_present, count(*) FILTER (WHERE scan_host_name = 'NULL') AS n_marker FROM profile
UNION ALL
SELECT 'scan_host_ip' AS column_name, count(*) AS n_profiled, count(scan_host_ip) AS n_present, count(*) FILTER (WHERE scan_host_ip = 'NULL') AS n_marker FROM profile
UNION ALL
SELECT 'scan_host_os' AS column_name, count(*) AS n_profiled, count(scan_host_os) AS n_present, count(*) FILTER (WHERE scan_host_os = 'NULL') AS n_marker FROM profile
UNION ALL
SELECT 'scan_host_last_scanned' AS column_name, count(*) AS n_profiled, count(scan_host_last_scanned) AS n_present, CAST(0 AS BIGINT) AS n_marker FROM profile
UNION ALL
SELECT 'agent_report_hostname' AS column_name, count(*) AS n_profiled, count(agent_report_hostname) AS n_present, count(*) FILTER (WHERE agent_report_hostname = 'NULL') AS n_marker FROM profile
UNION ALL
SELECT 'agent_report_os_version' AS column_name, count(*) AS n_profiled, count(agent_report_os_version) AS n_present, count(*) FILTER (WHERE agent_report_os_version = 'NULL') AS n_marker FROM profile
UNION ALL
SELECT 'agent_report_serial_number' AS column_name, count(*) AS n_profiled, count(agent_report_serial_number) AS n_present, count(*) FILTER (WHERE agent_report_serial_number = 'NULL') AS n_marker FROM profile
UNION ALL
SELECT 'agent_report_hardware' AS column_name, count(*) AS n_profiled, count(agent_report_hardware) AS n_present, CAST(0 AS BIGINT) AS n_marker FROM profile
UNION ALL
SELECT 'agent_report_installed' AS column_name, count(*) AS n_profiled, count(agent_report_installed) AS n_present, CAST(0 AS BIGINT) AS n_marker FROM profile
UNION ALL
SELECT 'agent_report_reported_at' AS column_name, count(*) AS n_profiled, count(agent_report_reported_at) AS n_present, CAST(0 AS BIGINT) AS n_marker FROM profile
