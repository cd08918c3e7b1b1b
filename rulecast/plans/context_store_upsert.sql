-- Fresh context of both entity types merged into the current stored values.
, sd AS (
  SELECT entity_id,
         CASE WHEN scan_host_os IS NULL OR scan_host_os = 'NULL' THEN 'Unscanned'
              WHEN regexp_matches(lower(scan_host_os), 'windows (xp|vista|7)|server 2012') THEN 'Legacy'
              ELSE 'Current' END AS exposure,
         coalesce(CASE WHEN trim(scan_host_name, ' ') != 'NULL' THEN trim(scan_host_name, ' ') END,
                  upper(split_part(device_inventory_host_name, '.', 1)), 'UNNAMED') AS host_label
  FROM profile
), fresh AS (
  SELECT 'device' AS entity_type, entity_id, column_name, value FROM bc
  UNION ALL
  SELECT 'scan_device', entity_id, column_name, value
  FROM sd UNPIVOT INCLUDE NULLS (value FOR column_name IN (exposure, host_label))
), cur AS (
  SELECT entity_type, entity_id, column_name, value, dt FROM attribute_store
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, column_name ORDER BY dt DESC, published_at DESC) = 1
)
SELECT coalesce(n.entity_type, c.entity_type) AS entity_type,
       coalesce(n.entity_id, c.entity_id) AS entity_id,
       coalesce(n.column_name, c.column_name) AS column_name,
       CASE WHEN n.entity_id IS NULL THEN c.value ELSE n.value END AS value,
       CASE WHEN n.entity_id IS NULL THEN c.dt ELSE (SELECT max(dt) FROM device_inventory) END AS dt,
       CASE WHEN n.entity_id IS NULL THEN 'kept'
            WHEN c.entity_id IS NULL THEN 'insert'
            WHEN n.value IS DISTINCT FROM c.value THEN 'update'
            ELSE 'same' END AS change
FROM fresh n FULL JOIN cur c
  ON n.entity_type = c.entity_type AND n.entity_id = c.entity_id AND n.column_name = c.column_name
