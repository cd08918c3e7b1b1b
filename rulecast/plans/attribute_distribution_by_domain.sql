-- Published devices per normalized domain, device type and criticality.
SELECT CASE WHEN domain IS NULL OR upper(trim(domain, ' ')) = 'NULL' THEN 'UNKNOWN' ELSE upper(trim(domain, ' ')) END AS domain_key,
       device_type, criticality, count(*) AS n_devices
FROM cv GROUP BY ALL
