-- Every link in every snapshot: its last event up to then, and up to the snapshot before.
WITH sources AS (SELECT unnest(['cmdb_asset', 'scan_host', 'agent_report']) AS source),
events AS (
  SELECT entity_id, raw_table_name AS source, raw_id, dt, linked_at AS at, true AS holds FROM device_record
  WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL AND raw_table_name IN (SELECT source FROM sources)
  UNION ALL
  SELECT entity_id, raw_table_name, raw_id, dt, changed_at, linked FROM link_change WHERE raw_table_name IN (SELECT source FROM sources)),
dts AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev_dt FROM (SELECT DISTINCT dt FROM events)),
states AS (
  SELECT d.dt, d.prev_dt, e.entity_id, e.source, e.raw_id,
         arg_max(e.holds, (e.dt, e.at, NOT e.holds)) AS now,
         coalesce(arg_max(e.holds, (e.dt, e.at, NOT e.holds)) FILTER (e.dt < d.dt), false) AS before,
         coalesce(bool_or(e.holds) FILTER (e.dt = d.dt), false) AS made, coalesce(bool_or(NOT e.holds) FILTER (e.dt = d.dt), false) AS ended
  FROM dts d JOIN events e ON e.dt <= d.dt GROUP BY ALL)
SELECT d.dt, s.source, d.prev_dt, count(*) FILTER (before) AS n_before, count(*) FILTER (now AND NOT before) AS n_added,
       count(*) FILTER (before AND NOT now) AS n_dropped,
       count(*) FILTER (now = before AND CASE WHEN before THEN ended ELSE made END) AS n_flapped
FROM dts d CROSS JOIN sources s LEFT JOIN states t ON t.dt = d.dt AND t.source = s.source
GROUP BY d.dt, s.source, d.prev_dt
