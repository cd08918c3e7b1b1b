-- Stored keys without a rule of their type, or without any inventory device.
SELECT * FROM (
  SELECT DISTINCT s.entity_type, s.entity_id, s.column_name,
         CASE WHEN NOT EXISTS (SELECT 1 FROM context_rules r WHERE r.entity_type = s.entity_type AND r.name = s.column_name)
                THEN 'unknown_rule'
              WHEN NOT EXISTS (SELECT 1 FROM device_inventory i WHERE i.entity_id = s.entity_id)
                THEN 'unknown_entity' END AS reason
  FROM attribute_store s)
WHERE reason IS NOT NULL
