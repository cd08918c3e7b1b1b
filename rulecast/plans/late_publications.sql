-- Store rows published more than 168 hours after midnight of their snapshot date.
SELECT * FROM (
  SELECT entity_type, entity_id, column_name, dt, published_at,
         CAST(floor(date_diff('microsecond', CAST(strptime(dt, '%Y%m%d') AS TIMESTAMP), published_at) / 3600000000.0) AS BIGINT) AS lag_hours
  FROM attribute_store)
WHERE lag_hours > 168
