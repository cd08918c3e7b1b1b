-- Consumer view of the newest snapshot with the six stored device rules written out.
SELECT entity_id,
       device_inventory_host_name AS host_name, device_inventory_ip AS ip,
       device_inventory_manufacturer AS manufacturer, device_inventory_domain AS domain,
       device_inventory_dt AS dt,
       CASE WHEN cmdb_asset_os IN ('OSX', 'Windows 10', 'Windows 7', 'Windows XP', 'Windows Vista', 'Windows 8', 'Ubuntu Desktop') THEN 'User Device'
            WHEN regexp_matches(translate(cmdb_asset_os, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                'cisco|switch|fabric|f5 networks|netgear|bluecoat|emc|iolan|serial console') THEN 'Network'
            WHEN regexp_matches(translate(cmdb_asset_os, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                'server|enterprise linux|esxi') THEN 'Server'
            ELSE 'Other' END AS device_type,
       CASE WHEN device_type = 'User Device' THEN 'High' WHEN device_type = 'Server' THEN 'Medium'
            ELSE 'Undefined' END AS criticality,
       CASE WHEN cmdb_asset_serial_number IN ('SNQ7R2K9ZX04', 'SNQ7R2K9ZX05')
             AND scan_host_sys_class_name IN ('Server', 'Storage Device') THEN 'Designers'
            ELSE 'Engineers' END AS bu,
       CASE WHEN cmdb_asset_sys_class_name != 'NULL' THEN cmdb_asset_sys_class_name
            WHEN scan_host_sys_class_name != 'NULL' THEN scan_host_sys_class_name
            ELSE 'Unknown' END AS class_name,
       CASE WHEN agent_report_os_version IS NOT NULL THEN 'Managed' ELSE 'Unmanaged' END AS agent_status,
       CAST(coalesce(len(agent_report_installed), 0) AS INTEGER) AS software_count
FROM profile
