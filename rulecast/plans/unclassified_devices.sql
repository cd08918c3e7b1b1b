-- Profiled devices left as Other by device_type, with their OS texts.
SELECT p.entity_id, p.device_inventory_host_name AS host_name, p.cmdb_asset_os AS cmdb_os, p.scan_host_os AS scan_os
FROM profile p JOIN cv ON p.entity_id = cv.entity_id
WHERE cv.device_type = 'Other'
