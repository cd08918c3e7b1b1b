-- Share of published devices reporting through the agent, per normalized domain.
SELECT CASE WHEN domain IS NULL OR upper(trim(domain, ' ')) = 'NULL' THEN 'UNKNOWN' ELSE upper(trim(domain, ' ')) END AS domain_key,
       count(*) AS n_devices, count(*) FILTER (WHERE agent_status = 'Managed') AS n_managed,
       count(*) FILTER (WHERE agent_status = 'Managed') / count(*) AS share
FROM cv GROUP BY ALL
