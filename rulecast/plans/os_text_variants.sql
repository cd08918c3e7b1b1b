-- OS texts differing only in case or surrounding spaces.
WITH cmdb AS (
  SELECT os FROM cmdb_asset
  QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY sys_updated_on DESC) = 1
), scan AS (SELECT DISTINCT * FROM scan_host),
t AS (SELECT os FROM cmdb UNION ALL SELECT os FROM scan)
SELECT lower(trim(os, ' ')) AS form, list_sort(list(DISTINCT os)) AS variants, count(*) AS n_records
FROM t WHERE os IS NOT NULL AND os != 'NULL'
GROUP BY 1 HAVING count(DISTINCT os) >= 2
