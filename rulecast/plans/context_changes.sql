-- Keys added, removed or changed between the two newest store snapshots.
WITH c AS (SELECT entity_type, entity_id, column_name, dt, value, published_at FROM attribute_store
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, column_name, dt ORDER BY published_at DESC) = 1),
d AS (SELECT DISTINCT dt FROM attribute_store),
t AS (SELECT max(dt) AS to_dt FROM d),
f AS (SELECT max(dt) AS from_dt FROM d WHERE dt < (SELECT to_dt FROM t)),
o AS (SELECT * FROM c WHERE dt = (SELECT from_dt FROM f)),
n AS (SELECT * FROM c WHERE dt = (SELECT to_dt FROM t))
SELECT coalesce(o.entity_type, n.entity_type) AS entity_type,
       coalesce(o.entity_id, n.entity_id) AS entity_id,
       coalesce(o.column_name, n.column_name) AS column_name,
       CASE WHEN o.entity_id IS NULL THEN 'added' WHEN n.entity_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.value AS old_value, n.value AS new_value
FROM o FULL JOIN n USING (entity_type, entity_id, column_name)
WHERE o.entity_id IS NULL OR n.entity_id IS NULL OR o.value IS DISTINCT FROM n.value
