-- Value of every key's newest publication (greatest dt, then published_at).
SELECT entity_type, entity_id, column_name, value, dt, published_at FROM attribute_store
QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, column_name
                           ORDER BY dt DESC, published_at DESC) = 1
