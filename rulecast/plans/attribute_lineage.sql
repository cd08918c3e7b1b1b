-- With the stored rules: the records whose values the rules' inputs have.
, inputs(column_name, input_column) AS (VALUES
  ('device_type', 'cmdb_asset_os'), ('criticality', 'cmdb_asset_os'), ('bu', 'cmdb_asset_serial_number'), ('bu', 'scan_host_sys_class_name'),
  ('class_name', 'cmdb_asset_sys_class_name'), ('class_name', 'scan_host_sys_class_name'), ('agent_status', 'agent_report_os_version'),
  ('software_count', 'agent_report_installed')),
current_assets AS (SELECT * FROM cmdb_asset QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY sys_updated_on DESC) = 1),
held AS (
  SELECT 'cmdb_asset' AS source, raw_id, 'cmdb_asset_os' AS input_column, sys_updated_on AS seen_at FROM current_assets WHERE os IS NOT NULL
  UNION ALL SELECT 'cmdb_asset', raw_id, 'cmdb_asset_serial_number', sys_updated_on FROM current_assets WHERE serial_number IS NOT NULL
  UNION ALL SELECT 'cmdb_asset', raw_id, 'cmdb_asset_sys_class_name', sys_updated_on FROM current_assets WHERE sys_class_name IS NOT NULL
  UNION ALL SELECT 'scan_host', raw_id, 'scan_host_sys_class_name', last_scanned FROM scan_host WHERE sys_class_name IS NOT NULL
  UNION ALL SELECT 'agent_report', raw_id, 'agent_report_os_version', reported_at FROM agent_report WHERE os_version IS NOT NULL
  UNION ALL SELECT 'agent_report', raw_id, 'agent_report_installed', reported_at FROM agent_report WHERE installed IS NOT NULL),
chosen AS (
  SELECT r.entity_id, h.input_column, min(h.raw_id) AS raw_id, arg_min(h.seen_at, h.raw_id) AS seen_at
  FROM device_record r JOIN held h ON h.source = r.raw_table_name AND h.raw_id = r.raw_id WHERE r.entity_id IS NOT NULL GROUP BY ALL)
SELECT b.entity_id, b.column_name, i.input_column, b.value, c.raw_id, c.seen_at
FROM bc b JOIN inputs i USING (column_name) LEFT JOIN chosen c ON c.entity_id = b.entity_id AND c.input_column = i.input_column
