"""Builders for the rule shapes enrichment uses, as built-in Column expressions.

Each builder works on any column; the device rules below are expressed with
them. Everything compiles to JVM-side expressions inside whole-stage codegen.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "NULL"


def keyword_pattern(keywords: Sequence[str]) -> str:
    """Unanchored Java regex matching any keyword, ignoring ASCII case only."""
    return "(?i)" + "|".join(f"({re.escape(k)})" for k in keywords)


def classify_by_pattern(
    value: Column,
    exact: Mapping[str, Sequence[str]],
    patterns: Sequence[tuple[str, Sequence[str]]],
    default: str,
) -> Column:
    """First match wins: exact names (case-sensitive) per label, then keyword
    patterns per label in order; ``default`` otherwise, NULL input included."""
    expr = None
    for label, names in exact.items():
        cond = value.isin(list(names))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    for label, keywords in patterns:
        cond = value.rlike(keyword_pattern(keywords))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def map_values(value: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Look ``value`` up in ``mapping``; ``default`` for anything else or NULL."""
    expr = None
    for k, v in mapping.items():
        cond = value == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def all_members(
    members: Sequence[tuple[Column, Sequence[str]]], then: str, otherwise: str
) -> Column:
    """``then`` when every column is exactly one of its listed values (NULL never is)."""
    cond = None
    for c, values in members:
        part = c.isin(list(values))
        cond = part if cond is None else cond & part
    return F.when(cond, F.lit(then)).otherwise(F.lit(otherwise))


def present(value: Column, marker: str = NULL_MARKER) -> Column:
    """The value, or NULL when it is NULL or exactly the missing-value marker."""
    return F.when(value != F.lit(marker), value)


def first_present(values: Sequence[Column], default: str, marker: str = NULL_MARKER) -> Column:
    """The first value that is neither NULL nor the marker, else ``default``."""
    return F.coalesce(*[present(v, marker) for v in values], F.lit(default))


# ---- the device rules -------------------------------------------------------------------

# Operating-system names that identify a user device, matched exactly.
USER_DEVICE_OS = ("OSX", "Windows 10", "Windows 7", "Windows XP", "Windows Vista", "Windows 8", "Ubuntu Desktop")
# Keywords in the operating-system text of network equipment, tested before server ones.
NETWORK_KEYWORDS = ("cisco", "switch", "fabric", "f5 networks", "netgear", "bluecoat", "emc", "iolan", "serial console")
# Keywords in the operating-system text of servers.
SERVER_KEYWORDS = ("server", "enterprise linux", "esxi")
# Criticality of each device type; any other type is Undefined.
CRITICALITY = {"User Device": "High", "Server": "Medium"}
# Asset serials and scanner classes that together mark the Designers business unit.
DESIGNER_SERIALS = ("SNQ7R2K9ZX04", "SNQ7R2K9ZX05")
DESIGNER_CLASSES = ("Server", "Storage Device")


def device_type(os: Column) -> Column:
    return classify_by_pattern(
        os,
        {"User Device": USER_DEVICE_OS},
        [("Network", NETWORK_KEYWORDS), ("Server", SERVER_KEYWORDS)],
        "Other",
    )


def criticality(device_type_col: Column) -> Column:
    return map_values(device_type_col, CRITICALITY, "Undefined")


def business_unit(serial: Column, scan_class: Column) -> Column:
    return all_members([(serial, DESIGNER_SERIALS), (scan_class, DESIGNER_CLASSES)], "Designers", "Engineers")


def class_name(cmdb_class: Column, scan_class: Column) -> Column:
    return first_present([cmdb_class, scan_class], "Unknown")
