WITH scans AS (
  SELECT DISTINCT r.entity_id, r.raw_id, s.last_scanned FROM device_record r JOIN scan_host s USING (raw_id)
  WHERE r.raw_table_name = 'scan_host' AND r.entity_id IS NOT NULL)
SELECT DISTINCT s.entity_id, s.raw_id, s.last_scanned, a.column_name, a.value, a.dt, a.published_at
FROM scans s JOIN attribute_store a ON a.entity_id = s.entity_id AND a.entity_type = 'device' AND a.published_at <= s.last_scanned
QUALIFY rank() OVER (PARTITION BY s.entity_id, s.raw_id, a.column_name ORDER BY a.dt DESC, a.published_at DESC) = 1
