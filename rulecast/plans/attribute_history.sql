-- Runs of equal values over each key's snapshots.
WITH c AS (SELECT entity_type, entity_id, column_name, dt, value, published_at FROM attribute_store
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, column_name, dt ORDER BY published_at DESC) = 1),
s AS (
  SELECT *, CASE WHEN lag(dt) OVER w IS NULL OR value IS DISTINCT FROM lag(value) OVER w THEN 1 ELSE 0 END AS start
  FROM c WINDOW w AS (PARTITION BY entity_type, entity_id, column_name ORDER BY dt)
), r AS (
  SELECT *, sum(start) OVER (PARTITION BY entity_type, entity_id, column_name ORDER BY dt) AS run FROM s
), i AS (
  SELECT entity_type, entity_id, column_name, run, any_value(value) AS value,
         min(dt) AS valid_from, count(*) AS n_snapshots
  FROM r GROUP BY ALL
)
SELECT entity_type, entity_id, column_name, value, valid_from,
       lead(valid_from) OVER (PARTITION BY entity_type, entity_id, column_name ORDER BY valid_from) AS valid_to,
       n_snapshots
FROM i
