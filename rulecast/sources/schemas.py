"""Declared schemas of the enrichment inputs.

Every job reads its inputs with these schemas instead of trusting what a file
happens to carry, so a producer that changes a type fails loudly at the scan
rather than silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

HARDWARE = T.StructType(
    [
        T.StructField("cpu_cores", T.IntegerType()),
        T.StructField("memory_mb", T.LongType()),
        T.StructField("model", T.StringType()),
    ]
)


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


DEVICE_INVENTORY = T.StructType(
    _strings("entity_id", "host_name", "ip", "manufacturer", "domain", "dt")
)

DEVICE_RECORD = T.StructType(
    _strings("entity_id", "raw_id", "raw_table_name", "host_name", "ip", "manufacturer", "domain", "dt")
    + [T.StructField("linked_at", T.TimestampType())]
)

LINK_CHANGE = T.StructType(
    _strings("entity_id", "raw_id", "raw_table_name")
    + [T.StructField("linked", T.BooleanType()), T.StructField("dt", T.StringType()), T.StructField("changed_at", T.TimestampType())]
)

CMDB_ASSET = T.StructType(
    _strings("raw_id", "fqdn", "dns_domain", "serial_number", "os", "sys_class_name", "name")
    + [T.StructField("sys_updated_on", T.TimestampType())]
)

SCAN_HOST = T.StructType(
    _strings("raw_id", "sys_class_name", "name", "ip", "os")
    + [T.StructField("last_scanned", T.TimestampType())]
)

AGENT_REPORT = T.StructType(
    _strings("raw_id", "hostname", "os_version", "serial_number")
    + [
        T.StructField("hardware", HARDWARE),
        T.StructField("installed", T.ArrayType(T.StringType())),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

CONTEXT_RULES = T.StructType(
    [
        T.StructField("entity_type", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("sources", T.ArrayType(T.StringType())),
    ]
)

ATTRIBUTE_STORE = T.StructType(
    _strings("entity_type", "entity_id", "column_name", "value", "dt")
    + [T.StructField("published_at", T.TimestampType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "device_inventory": DEVICE_INVENTORY,
    "device_record": DEVICE_RECORD,
    "link_change": LINK_CHANGE,
    "cmdb_asset": CMDB_ASSET,
    "scan_host": SCAN_HOST,
    "agent_report": AGENT_REPORT,
    "context_rules": CONTEXT_RULES,
    "attribute_store": ATTRIBUTE_STORE,
}
