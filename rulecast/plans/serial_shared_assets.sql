-- Serials carried by several current CMDB assets, with the devices linked to them.
WITH links AS (SELECT DISTINCT entity_id, raw_table_name AS source, raw_id FROM device_record
  WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
    AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report')),
cmdb AS (
  SELECT * FROM cmdb_asset
  QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY sys_updated_on DESC) = 1
), held AS (
  SELECT trim(serial_number, ' ') AS serial_number, raw_id FROM cmdb
  WHERE serial_number IS NOT NULL AND trim(serial_number, ' ') != 'NULL'
), shared AS (
  SELECT serial_number, count(DISTINCT raw_id) AS n_assets FROM held GROUP BY 1 HAVING count(DISTINCT raw_id) >= 2
)
SELECT s.serial_number, s.n_assets,
       (SELECT count(DISTINCT l.entity_id) FROM held h JOIN links l ON l.source = 'cmdb_asset' AND l.raw_id = h.raw_id
        WHERE h.serial_number = s.serial_number) AS n_entities
FROM shared s
