-- Every pair of a record and a device that its name or address fits.
WITH devices AS (
  SELECT entity_id, nullif(nullif(upper(trim(host_name, ' ')), ''), 'NULL') AS host,
         nullif(nullif(upper(trim(split_part(trim(host_name, ' '), '.', 1), ' ')), ''), 'NULL') AS short,
         nullif(nullif(upper(trim(ip, ' ')), ''), 'NULL') AS ip
  FROM device_inventory WHERE dt = (SELECT max(dt) FROM device_inventory)
  QUALIFY row_number() OVER (PARTITION BY entity_id) = 1),
stored AS (
  SELECT 'cmdb_asset' AS source, raw_id, fqdn AS name, NULL AS ip FROM cmdb_asset
  QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY sys_updated_on DESC) = 1
  UNION ALL SELECT DISTINCT 'scan_host', raw_id, name, ip FROM scan_host
  UNION ALL SELECT 'agent_report', raw_id, hostname, NULL FROM agent_report),
records AS (SELECT source, raw_id, nullif(nullif(upper(trim(name, ' ')), ''), 'NULL') AS name, nullif(nullif(upper(trim(ip, ' ')), ''), 'NULL') AS ip FROM stored),
pairs AS (
  SELECT r.source, r.raw_id, d.entity_id, coalesce(r.name = CASE WHEN r.source = 'cmdb_asset' THEN d.host ELSE d.short END, false) AS named,
         coalesce(r.ip = d.ip, false) AS addressed
  FROM records r JOIN devices d ON r.name = CASE WHEN r.source = 'cmdb_asset' THEN d.host ELSE d.short END OR r.ip = d.ip),
counted AS (SELECT source, raw_id, count(*) FILTER (named) AS names, count(*) FILTER (named AND addressed) AS boths FROM pairs GROUP BY ALL),
chosen AS (
  SELECT p.source, p.raw_id, p.entity_id, CASE WHEN names = 0 THEN 'ip' WHEN names > 1 AND boths > 0 THEN 'name_ip' ELSE 'name' END AS way
  FROM pairs p JOIN counted c USING (source, raw_id)
  WHERE CASE WHEN names = 0 THEN addressed WHEN names > 1 AND boths > 0 THEN named AND addressed ELSE named END)
SELECT r.source, r.raw_id, CASE WHEN count(c.entity_id) = 1 THEN min(c.entity_id) END AS entity_id,
       CASE WHEN count(c.entity_id) = 1 THEN min(c.way) END AS matched_on, count(c.entity_id) AS n_candidates
FROM records r LEFT JOIN chosen c USING (source, raw_id) GROUP BY r.source, r.raw_id
