-- The 20 devices with the most distinct links.
WITH links AS (SELECT DISTINCT entity_id, raw_table_name AS source, raw_id FROM device_record
  WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
    AND raw_table_name IN ('cmdb_asset', 'scan_host', 'agent_report')), fanout AS (
  SELECT entity_id, count(*) AS n_links FROM links GROUP BY entity_id
)
SELECT CAST(row_number() OVER (ORDER BY n_links DESC, entity_id) AS INTEGER) AS rank, entity_id, n_links
FROM fanout ORDER BY n_links DESC, entity_id LIMIT 20
