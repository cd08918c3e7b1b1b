WITH last AS (
  SELECT entity_id, dt, column_name, value FROM attribute_store WHERE entity_type = 'device' AND column_name IN ('criticality', 'agent_status')
  QUALIFY row_number() OVER (PARTITION BY entity_id, dt, column_name ORDER BY published_at DESC) = 1),
checked AS (
  SELECT c.entity_id, c.dt, coalesce(c.value = 'High', false) AND coalesce(a.value <> 'Managed', true) AS fails
  FROM last c JOIN last a ON a.entity_id = c.entity_id AND a.dt = c.dt AND c.column_name = 'criticality' AND a.column_name = 'agent_status'),
-- a run's failures are those with the same number of passes before them
runs AS (SELECT f.*, (SELECT count(*) FROM checked p WHERE p.entity_id = f.entity_id AND p.dt < f.dt AND NOT p.fails) AS passes FROM checked f WHERE f.fails)
SELECT r.entity_id, min(r.dt) AS opened_dt, max(r.dt) AS last_failed_dt,
       (SELECT min(p.dt) FROM checked p WHERE p.entity_id = r.entity_id AND p.dt > max(r.dt)) AS closed_dt, count(*) AS n_failed
FROM runs r GROUP BY r.entity_id, r.passes
