-- Newest-snapshot inventory rows with their latest stored device attributes.
WITH cur AS (
  SELECT entity_id, column_name, value FROM attribute_store
  WHERE entity_type = 'device'
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, column_name ORDER BY dt DESC, published_at DESC) = 1
), names AS (
  SELECT DISTINCT name FROM context_rules WHERE entity_type = 'device'
), wide AS (
  SELECT entity_id,
         max(value) FILTER (WHERE column_name = 'device_type') AS device_type,
         max(value) FILTER (WHERE column_name = 'criticality') AS criticality,
         max(value) FILTER (WHERE column_name = 'bu') AS bu,
         max(value) FILTER (WHERE column_name = 'class_name') AS class_name,
         max(value) FILTER (WHERE column_name = 'agent_status') AS agent_status,
         max(value) FILTER (WHERE column_name = 'software_count') AS software_count
  FROM cur WHERE column_name IN (SELECT name FROM names) GROUP BY entity_id
)
SELECT DISTINCT i.entity_id, i.host_name, i.ip, i.manufacturer, i.domain, i.dt,
       w.device_type, w.criticality, w.bu, w.class_name, w.agent_status, w.software_count
FROM device_inventory i JOIN wide w ON i.entity_id = w.entity_id
WHERE i.dt = (SELECT max(dt) FROM device_inventory)
