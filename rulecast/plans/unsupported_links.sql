WITH events AS (
  SELECT entity_id, raw_table_name AS source, raw_id, dt, linked_at AS changed_at, true AS holds FROM device_record WHERE entity_id IS NOT NULL AND raw_id IS NOT NULL
  UNION ALL SELECT entity_id, raw_table_name, raw_id, dt, changed_at, linked FROM link_change),
held AS (
  SELECT entity_id, source, raw_id FROM events WHERE source IN ('cmdb_asset', 'scan_host', 'agent_report')
  QUALIFY row_number() OVER (PARTITION BY entity_id, source, raw_id ORDER BY dt DESC, changed_at DESC, holds) = 1 AND holds),
cells AS (
  SELECT 'cmdb_asset' AS source, raw_id, 'serial' AS kind, serial_number AS mark FROM cmdb_asset
  UNION ALL SELECT 'cmdb_asset', raw_id, 'host', split_part(fqdn, '.', 1) FROM cmdb_asset
  UNION ALL SELECT 'scan_host', raw_id, 'host', name FROM scan_host
  UNION ALL SELECT 'scan_host', raw_id, 'ip', ip FROM scan_host
  UNION ALL SELECT 'agent_report', raw_id, 'serial', serial_number FROM agent_report
  UNION ALL SELECT 'agent_report', raw_id, 'host', hostname FROM agent_report),
marks AS (SELECT DISTINCT source, raw_id, kind, upper(trim(mark, ' ')) AS mark FROM cells WHERE upper(trim(mark, ' ')) NOT IN ('', 'NULL')),
devices AS (
  SELECT entity_id, 'host' AS kind, upper(trim(split_part(host_name, '.', 1), ' ')) AS mark FROM device_inventory
  UNION SELECT entity_id, 'ip', upper(trim(ip, ' ')) FROM device_inventory),
links AS (SELECT h.* FROM held h SEMI JOIN (SELECT source, raw_id FROM cells) c ON h.source = c.source AND h.raw_id = c.raw_id),
marked AS (SELECT l.*, m.kind, m.mark FROM links l JOIN marks m USING (source, raw_id)),
supported AS (
  SELECT entity_id, source, raw_id FROM marked SEMI JOIN devices USING (entity_id, kind, mark)
  UNION SELECT a.entity_id, a.source, a.raw_id FROM marked a JOIN marked b USING (entity_id, kind, mark)
  WHERE (a.source, a.raw_id) != (b.source, b.raw_id))
SELECT l.entity_id, l.source, l.raw_id, CASE WHEN m.raw_id IS NULL THEN 'no_marks' ELSE 'no_agreement' END AS reason
FROM links l ANTI JOIN supported USING (entity_id, source, raw_id)
LEFT JOIN (SELECT DISTINCT source, raw_id FROM marks) m ON m.source = l.source AND m.raw_id = l.raw_id
