-- Key-value device context: one row per device and rule, values as text.
SELECT entity_id, column_name, value
FROM (
  SELECT entity_id, device_type, criticality, bu, class_name, agent_status,
         CAST(software_count AS VARCHAR) AS software_count
  FROM cv
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (device_type, criticality, bu, class_name, agent_status, software_count))
