WITH links AS (
  SELECT * FROM device_record
  WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report')),
seen AS (
  SELECT trim(ip, ' ') AS ip, entity_id, try_strptime(dt, '%Y%m%d')::TIMESTAMP AS seen_at FROM device_inventory
  UNION SELECT trim(ip, ' '), entity_id, linked_at::TIMESTAMP FROM links
  UNION SELECT trim(s.ip, ' '), l.entity_id, s.last_scanned::TIMESTAMP FROM links l JOIN scan_host s USING (raw_id) WHERE l.raw_table_name = 'scan_host'),
marked AS (
  SELECT *, entity_id IS DISTINCT FROM lag(entity_id) OVER (PARTITION BY ip ORDER BY seen_at, entity_id) AS changed
  FROM seen WHERE ip NOT IN ('', 'NULL') AND seen_at IS NOT NULL),
numbered AS (SELECT *, sum(changed::INT) OVER (PARTITION BY ip ORDER BY seen_at, entity_id) AS run FROM marked)
SELECT ip, any_value(entity_id) AS entity_id, min(seen_at) AS held_from, max(seen_at) AS last_seen,
       lead(min(seen_at)) OVER (PARTITION BY ip ORDER BY run) AS held_to, count(*) AS n_sightings
FROM numbered GROUP BY ip, run
