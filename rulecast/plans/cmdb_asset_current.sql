-- Newest version of every CMDB asset.
SELECT raw_id, fqdn, dns_domain, serial_number, os, sys_class_name, name, sys_updated_on,
       count(DISTINCT sys_updated_on) OVER (PARTITION BY raw_id) AS versions
FROM cmdb_asset
QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY sys_updated_on DESC) = 1
