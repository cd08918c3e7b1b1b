-- Declared tables per entity type, ranked by first mention.
WITH r AS (
  SELECT * FROM context_rules
  QUALIFY row_number() OVER (PARTITION BY entity_type, position ORDER BY name) = 1
), m AS (
  SELECT entity_type, position, unnest(sources) AS source,
         unnest(generate_series(1, len(sources))) AS pos
  FROM r
), f AS (
  SELECT entity_type, source, min(position * 1000000 + pos) AS first_at FROM m GROUP BY ALL
)
SELECT entity_type, source,
       CAST(row_number() OVER (PARTITION BY entity_type ORDER BY first_at) AS INTEGER) AS rank
FROM f
