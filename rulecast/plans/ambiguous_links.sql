-- Raw records linked to two or more devices.
WITH links AS (SELECT DISTINCT entity_id, raw_table_name AS source, raw_id FROM device_record
  WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
    AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report'))
SELECT source, raw_id, count(*) AS n_entities, list_sort(list(entity_id)) AS entity_ids
FROM links GROUP BY source, raw_id HAVING count(*) >= 2
