-- bu from the CMDB serial and the scanner class of the merged profile row.
SELECT entity_id, cmdb_asset_serial_number AS serial_number, scan_host_sys_class_name AS scan_class,
       CASE WHEN cmdb_asset_serial_number IN ('SNQ7R2K9ZX04', 'SNQ7R2K9ZX05')
             AND scan_host_sys_class_name IN ('Server', 'Storage Device') THEN 'Designers'
            ELSE 'Engineers' END AS bu
FROM profile
