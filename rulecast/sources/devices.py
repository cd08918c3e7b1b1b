"""The device enrichment tables and their roles."""

from __future__ import annotations

from ..model import Source

INVENTORY = "device_inventory"
RECORDS = "device_record"
CHANGES = "link_change"
RULES = "context_rules"
STORE = "attribute_store"

# Raw sources a link may name, in profile column order. CMDB exports keep older
# versions of an asset; only the newest one describes the asset.
SOURCES: dict[str, Source] = {
    "cmdb_asset": Source("cmdb_asset", version_column="sys_updated_on"),
    "scan_host": Source("scan_host"),
    "agent_report": Source("agent_report"),
}

# Time column of each source telling when its record was last refreshed.
SEEN_AT: dict[str, str] = {
    "cmdb_asset": "sys_updated_on",
    "scan_host": "last_scanned",
    "agent_report": "reported_at",
}

INVENTORY_COLUMNS = ("entity_id", "host_name", "ip", "manufacturer", "domain", "dt")
