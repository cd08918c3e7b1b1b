-- Device profile plus one NULL-id row merging the records that no valid link names.
, links AS (
  SELECT DISTINCT raw_table_name AS source, raw_id FROM device_record
  WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
    AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report')
), oc AS (
  SELECT * FROM cmdb_asset c
  WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.source = 'cmdb_asset' AND l.raw_id = c.raw_id)
  QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY sys_updated_on DESC) = 1
), os AS (
  SELECT * FROM scan_host s
  WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.source = 'scan_host' AND l.raw_id = s.raw_id)
), oa AS (
  SELECT * FROM agent_report a
  WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.source = 'agent_report' AND l.raw_id = a.raw_id)
), orow AS (
  SELECT CAST(NULL AS VARCHAR) AS entity_id,
         CAST(NULL AS VARCHAR) AS device_inventory_host_name, CAST(NULL AS VARCHAR) AS device_inventory_ip,
         CAST(NULL AS VARCHAR) AS device_inventory_manufacturer, CAST(NULL AS VARCHAR) AS device_inventory_domain,
         CAST(NULL AS VARCHAR) AS device_inventory_dt,
         c.*, s.*, a.*
  FROM (SELECT arg_min(fqdn, raw_id) FILTER (WHERE fqdn IS NOT NULL) AS cmdb_asset_fqdn,
         arg_min(dns_domain, raw_id) FILTER (WHERE dns_domain IS NOT NULL) AS cmdb_asset_dns_domain,
         arg_min(serial_number, raw_id) FILTER (WHERE serial_number IS NOT NULL) AS cmdb_asset_serial_number,
         arg_min(os, raw_id) FILTER (WHERE os IS NOT NULL) AS cmdb_asset_os,
         arg_min(sys_class_name, raw_id) FILTER (WHERE sys_class_name IS NOT NULL) AS cmdb_asset_sys_class_name,
         arg_min(name, raw_id) FILTER (WHERE name IS NOT NULL) AS cmdb_asset_name,
         arg_min(sys_updated_on, raw_id) FILTER (WHERE sys_updated_on IS NOT NULL) AS cmdb_asset_sys_updated_on FROM oc) c,
       (SELECT arg_min(sys_class_name, raw_id) FILTER (WHERE sys_class_name IS NOT NULL) AS scan_host_sys_class_name,
         arg_min(name, raw_id) FILTER (WHERE name IS NOT NULL) AS scan_host_name,
         arg_min(ip, raw_id) FILTER (WHERE ip IS NOT NULL) AS scan_host_ip,
         arg_min(os, raw_id) FILTER (WHERE os IS NOT NULL) AS scan_host_os,
         arg_min(last_scanned, raw_id) FILTER (WHERE last_scanned IS NOT NULL) AS scan_host_last_scanned FROM os) s,
       (SELECT arg_min(hostname, raw_id) FILTER (WHERE hostname IS NOT NULL) AS agent_report_hostname,
         arg_min(os_version, raw_id) FILTER (WHERE os_version IS NOT NULL) AS agent_report_os_version,
         arg_min(serial_number, raw_id) FILTER (WHERE serial_number IS NOT NULL) AS agent_report_serial_number,
         arg_min(hardware, raw_id) FILTER (WHERE hardware IS NOT NULL) AS agent_report_hardware,
         arg_min(installed, raw_id) FILTER (WHERE installed IS NOT NULL) AS agent_report_installed,
         arg_min(reported_at, raw_id) FILTER (WHERE reported_at IS NOT NULL) AS agent_report_reported_at FROM oa) a
  WHERE (SELECT count(*) FROM oc) + (SELECT count(*) FROM os) + (SELECT count(*) FROM oa) > 0
)
SELECT * FROM profile
UNION ALL
SELECT * FROM orow
