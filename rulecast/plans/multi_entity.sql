-- Key-value context of both entity types.
, sd AS (
  SELECT entity_id,
         CASE WHEN scan_host_os IS NULL OR scan_host_os = 'NULL' THEN 'Unscanned'
              WHEN regexp_matches(lower(scan_host_os), 'windows (xp|vista|7)|server 2012') THEN 'Legacy'
              ELSE 'Current' END AS exposure,
         coalesce(CASE WHEN trim(scan_host_name, ' ') != 'NULL' THEN trim(scan_host_name, ' ') END,
                  upper(split_part(device_inventory_host_name, '.', 1)), 'UNNAMED') AS host_label
  FROM profile
)
SELECT 'device' AS entity_type, entity_id, column_name, value FROM bc
UNION ALL
SELECT 'scan_device', entity_id, column_name, value
FROM sd UNPIVOT INCLUDE NULLS (value FOR column_name IN (exposure, host_label))
