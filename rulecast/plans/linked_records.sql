-- Per linked entity, every source column from the linked record with the smallest raw_id
-- holding a value (links of every device, whatever the snapshot).
WITH links AS (
  SELECT DISTINCT entity_id, raw_table_name AS source, raw_id FROM device_record
  WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
    AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report')
), cmdb AS (
  SELECT * FROM cmdb_asset
  QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY sys_updated_on DESC) = 1
), scan AS (
  SELECT * FROM scan_host
  QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY last_scanned DESC) = 1
), joined AS (
  SELECT l.entity_id, l.raw_id,
         c.fqdn AS cmdb_asset_fqdn, c.dns_domain AS cmdb_asset_dns_domain,
         c.serial_number AS cmdb_asset_serial_number, c.os AS cmdb_asset_os,
         c.sys_class_name AS cmdb_asset_sys_class_name, c.name AS cmdb_asset_name,
         c.sys_updated_on AS cmdb_asset_sys_updated_on,
         s.sys_class_name AS scan_host_sys_class_name, s.name AS scan_host_name,
         s.ip AS scan_host_ip, s.os AS scan_host_os, s.last_scanned AS scan_host_last_scanned,
         a.hostname AS agent_report_hostname, a.os_version AS agent_report_os_version,
         a.serial_number AS agent_report_serial_number, a.hardware AS agent_report_hardware,
         a.installed AS agent_report_installed, a.reported_at AS agent_report_reported_at
  FROM links l
  LEFT JOIN cmdb c ON l.source = 'cmdb_asset' AND l.raw_id = c.raw_id
  LEFT JOIN scan s ON l.source = 'scan_host' AND l.raw_id = s.raw_id
  LEFT JOIN agent_report a ON l.source = 'agent_report' AND l.raw_id = a.raw_id
)
  SELECT entity_id,
    arg_min(cmdb_asset_fqdn, raw_id) FILTER (WHERE cmdb_asset_fqdn IS NOT NULL) AS cmdb_asset_fqdn,
    arg_min(cmdb_asset_dns_domain, raw_id) FILTER (WHERE cmdb_asset_dns_domain IS NOT NULL) AS cmdb_asset_dns_domain,
    arg_min(cmdb_asset_serial_number, raw_id) FILTER (WHERE cmdb_asset_serial_number IS NOT NULL) AS cmdb_asset_serial_number,
    arg_min(cmdb_asset_os, raw_id) FILTER (WHERE cmdb_asset_os IS NOT NULL) AS cmdb_asset_os,
    arg_min(cmdb_asset_sys_class_name, raw_id) FILTER (WHERE cmdb_asset_sys_class_name IS NOT NULL) AS cmdb_asset_sys_class_name,
    arg_min(cmdb_asset_name, raw_id) FILTER (WHERE cmdb_asset_name IS NOT NULL) AS cmdb_asset_name,
    arg_min(cmdb_asset_sys_updated_on, raw_id) FILTER (WHERE cmdb_asset_sys_updated_on IS NOT NULL) AS cmdb_asset_sys_updated_on,
    arg_min(scan_host_sys_class_name, raw_id) FILTER (WHERE scan_host_sys_class_name IS NOT NULL) AS scan_host_sys_class_name,
    arg_min(scan_host_name, raw_id) FILTER (WHERE scan_host_name IS NOT NULL) AS scan_host_name,
    arg_min(scan_host_ip, raw_id) FILTER (WHERE scan_host_ip IS NOT NULL) AS scan_host_ip,
    arg_min(scan_host_os, raw_id) FILTER (WHERE scan_host_os IS NOT NULL) AS scan_host_os,
    arg_min(scan_host_last_scanned, raw_id) FILTER (WHERE scan_host_last_scanned IS NOT NULL) AS scan_host_last_scanned,
    arg_min(agent_report_hostname, raw_id) FILTER (WHERE agent_report_hostname IS NOT NULL) AS agent_report_hostname,
    arg_min(agent_report_os_version, raw_id) FILTER (WHERE agent_report_os_version IS NOT NULL) AS agent_report_os_version,
    arg_min(agent_report_serial_number, raw_id) FILTER (WHERE agent_report_serial_number IS NOT NULL) AS agent_report_serial_number,
    arg_min(agent_report_hardware, raw_id) FILTER (WHERE agent_report_hardware IS NOT NULL) AS agent_report_hardware,
    arg_min(agent_report_installed, raw_id) FILTER (WHERE agent_report_installed IS NOT NULL) AS agent_report_installed,
    arg_min(agent_report_reported_at, raw_id) FILTER (WHERE agent_report_reported_at IS NOT NULL) AS agent_report_reported_at
  FROM joined GROUP BY entity_id
