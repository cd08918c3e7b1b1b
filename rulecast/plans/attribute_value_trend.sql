-- Devices per attribute value and snapshot.
WITH c AS (SELECT entity_type, entity_id, column_name, dt, value, published_at FROM attribute_store
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, column_name, dt ORDER BY published_at DESC) = 1)
SELECT entity_type, column_name, value, dt, count(DISTINCT entity_id) AS n_entities FROM c GROUP BY ALL
