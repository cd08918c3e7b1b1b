-- Per installed package name: reports listing it and distinct entries.
WITH e AS (SELECT raw_id, unnest(installed) AS entry FROM agent_report)
SELECT split_part(entry, '=', 1) AS package, count(DISTINCT raw_id) AS n_reports, count(DISTINCT entry) AS n_entries
FROM e WHERE entry IS NOT NULL GROUP BY 1
