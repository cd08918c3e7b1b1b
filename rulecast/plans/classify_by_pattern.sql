-- device_type from the CMDB operating-system text (ASCII-only case folding).
SELECT entity_id, cmdb_asset_os AS os,
       CASE WHEN cmdb_asset_os IN ('OSX', 'Windows 10', 'Windows 7', 'Windows XP', 'Windows Vista', 'Windows 8', 'Ubuntu Desktop') THEN 'User Device'
            WHEN regexp_matches(translate(cmdb_asset_os, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'cisco|switch|fabric|f5 networks|netgear|bluecoat|emc|iolan|serial console') THEN 'Network'
            WHEN regexp_matches(translate(cmdb_asset_os, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'server|enterprise linux|esxi') THEN 'Server'
            ELSE 'Other' END AS device_type
FROM profile
