-- Devices added, removed or changed between the two newest snapshots.
WITH d AS (SELECT DISTINCT dt FROM device_inventory),
nd AS (SELECT max(dt) AS v FROM d),
od AS (SELECT max(dt) AS v FROM d WHERE dt < (SELECT v FROM nd)),
o AS (SELECT DISTINCT * FROM device_inventory WHERE dt = (SELECT v FROM od)),
n AS (SELECT DISTINCT * FROM device_inventory WHERE dt = (SELECT v FROM nd)),
j AS (
  SELECT coalesce(o.entity_id, n.entity_id) AS entity_id, o.entity_id IS NOT NULL AS in_old, n.entity_id IS NOT NULL AS in_new,
         list_filter([CASE WHEN o.domain IS DISTINCT FROM n.domain THEN 'domain' END,
                      CASE WHEN o.host_name IS DISTINCT FROM n.host_name THEN 'host_name' END,
                      CASE WHEN o.ip IS DISTINCT FROM n.ip THEN 'ip' END,
                      CASE WHEN o.manufacturer IS DISTINCT FROM n.manufacturer THEN 'manufacturer' END],
                     lambda x: x IS NOT NULL) AS diff
  FROM o FULL JOIN n ON o.entity_id = n.entity_id
)
SELECT entity_id,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_old AND in_new THEN diff ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j WHERE NOT in_old OR NOT in_new OR len(diff) > 0
