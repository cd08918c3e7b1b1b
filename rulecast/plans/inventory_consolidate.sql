-- One current row per device, each attribute from the newest snapshot holding one.
SELECT entity_id,
       arg_max(host_name, dt) FILTER (WHERE host_name IS NOT NULL) AS host_name,
       arg_max(ip, dt) FILTER (WHERE ip IS NOT NULL) AS ip,
       arg_max(manufacturer, dt) FILTER (WHERE manufacturer IS NOT NULL) AS manufacturer,
       arg_max(domain, dt) FILTER (WHERE domain IS NOT NULL) AS domain,
       min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS n_snapshots
FROM device_inventory GROUP BY entity_id
