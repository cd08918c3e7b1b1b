-- Last publication per key and snapshot.
SELECT entity_type, entity_id, column_name, dt, value, published_at FROM attribute_store
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, column_name, dt ORDER BY published_at DESC) = 1
