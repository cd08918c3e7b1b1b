-- class_name: first of CMDB class and scanner class that is neither NULL nor 'NULL'.
SELECT entity_id,
       CASE WHEN cmdb_asset_sys_class_name != 'NULL' THEN cmdb_asset_sys_class_name
            WHEN scan_host_sys_class_name != 'NULL' THEN scan_host_sys_class_name
            ELSE 'Unknown' END AS class_name
FROM profile
