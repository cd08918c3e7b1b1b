-- Profiled devices per value of each device attribute.
SELECT column_name, value, count(*) AS n_entities FROM bc GROUP BY ALL
