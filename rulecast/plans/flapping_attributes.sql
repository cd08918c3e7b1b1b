-- Stored attributes whose value changed at least twice over their published snapshots.
WITH c AS (
  SELECT entity_type, entity_id, column_name, dt, value FROM attribute_store
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, column_name, dt ORDER BY published_at DESC) = 1
), s AS (
  SELECT *, CASE WHEN lag(dt) OVER w IS NULL OR value IS DISTINCT FROM lag(value) OVER w THEN 1 ELSE 0 END AS start
  FROM c WINDOW w AS (PARTITION BY entity_type, entity_id, column_name ORDER BY dt)
), k AS (
  SELECT entity_type, entity_id, column_name,
         sum(start) - 1 AS n_changes, min(dt) AS first_dt,
         max(CASE WHEN start = 1 THEN dt END) AS last_change_dt, count(*) AS n_snapshots
  FROM s GROUP BY ALL
)
SELECT * FROM k WHERE n_changes >= 2
