"""Record matching, rule audits and rule results, over rows worked out by hand and made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rulecast.functions import classifiers as C
from rulecast.operators.expressions import case_conditions, named_columns
from rulecast.plans import enrichment, matching, rule_audits
from rulecast.sources.schemas import SCHEMAS
from rulecast.sources.tables import Catalog

DT = "20260705"
DEVICES = [("d1", "pc-1.corp.org", "10.0.0.1"), ("d2", " PC-2.corp.org ", "10.0.0.2"), ("d3", "pc-2.lab.org", "10.0.0.3"),
           ("d4", "NULL", "10.0.0.4"), ("d5", None, "10.0.0.5"), ("d6", "shared.a.org", "10.0.0.5"), ("d7", "shared.b.org", "10.0.0.7")]
SCANS = {"1": ("pc-1", "10.0.0.9", "d1", "name", 1), "2": ("pc-2", "10.0.0.3", "d3", "name_ip", 1), "3": ("pc-2", "10.0.0.9", None, None, 2),
         "4": ("unheard", "10.0.0.4", "d4", "ip", 1), "5": (None, "10.0.0.5", None, None, 2), "6": ("NULL", " ", None, None, 0),
         "7": (" Pc-1 ", "10.0.0.2", "d1", "name", 1), "8": ("pc-1.corp.org", None, None, None, 0)}
ASSETS = {"a1": ("PC-2.CORP.ORG", "d2", "name", 1), "a2": ("pc-2", None, None, 0), "a3": (None, None, None, 0)}
AGENTS = {"1": ("Shared", None, None, 2), "9": ("PC-1", "d1", "name", 1)}


def table(spark, table_name, /, **columns):
    """A table with the declared schema; columns that aren't given are null."""
    schema, n = SCHEMAS[table_name], len(next(iter(columns.values())))
    return spark.createDataFrame([tuple(columns[f.name][i] if f.name in columns else None for f in schema) for i in range(n)], schema)


@pytest.fixture(scope="module")
def catalog(spark):
    ids, hosts, ips = zip(*DEVICES)
    return Catalog(
        spark, None,
        device_inventory=table(spark, "device_inventory", entity_id=[*ids, "d1"], host_name=[*hosts, hosts[0]], ip=[*ips, ips[0]], dt=[DT] * 8),
        scan_host=table(spark, "scan_host", raw_id=[*SCANS, "1"], name=[*[s[0] for s in SCANS.values()], "pc-1"], ip=[*[s[1] for s in SCANS.values()], "10.0.0.9"]),
        cmdb_asset=table(spark, "cmdb_asset", raw_id=list(ASSETS), fqdn=[a[0] for a in ASSETS.values()], sys_updated_on=[datetime(2026, 7, 1)] * 3),
        agent_report=table(spark, "agent_report", raw_id=list(AGENTS), hostname=[a[0] for a in AGENTS.values()]))


def test_records_match_by_name_then_address(catalog):
    got = {(r["source"], r["raw_id"]): tuple(r)[2:] for r in matching.match_records(catalog).collect()}
    want = {("scan_host", k): v[2:] for k, v in SCANS.items()} | {("cmdb_asset", k): v[1:] for k, v in ASSETS.items()}
    assert got == want | {("agent_report", k): v[1:] for k, v in AGENTS.items()}


def test_a_shared_name_never_makes_pairs(spark):
    n = 20_000
    entities = spark.range(n).select(F.col("id").cast("string").alias("entity_id"), F.array(F.lit("name:x")).alias("keys"))
    records = spark.range(n).select(F.lit("s").alias("source"), F.col("id").cast("string").alias("raw_id"), F.lit("name:x").alias("name"))
    got = matching.count_matches(records, entities, ["name"])
    assert got.groupBy("n_name", "only_name").count().collect() == [(n, None, n)]


def test_matched_pairs_are_links_for_the_enrichment(spark, catalog, scratch):
    links = matching.matched_links(catalog)
    profile = {r["entity_id"]: r for r in enrichment.build_profile(catalog.with_table("device_record", links)).collect()}
    assert set(profile) == {"d1", "d2", "d3", "d4"}
    assert profile["d1"]["scan_host_name"] == "pc-1" and profile["d1"]["agent_report_hostname"] == "PC-1" and profile["d2"]["cmdb_asset_fqdn"] == "PC-2.CORP.ORG"
    assert {r["dt"] for r in links.collect()} == {DT}


RULES = [("device", 1, "kind", "CASE WHEN scan_host_name = 'WHEN cmdb_asset_fqdn THEN' THEN 'odd' WHEN scan_host_name LIKE 'pc%' THEN CASE WHEN true THEN 'pc' END "
          "WHEN `Scan_Host_ip` IS NOT NULL THEN 'known' END", ["device_inventory", "scan_host", "cmdb_asset"]),
         ("device", 2, "code", "case kind when 'pc' then 1 when 'none' then 2 else 3 end", []),
         ("device", 3, "label", "coalesce(case when true then cmdb_asset_fqdn end, upper(kind), device_inventory_ip)", []),
         ("device", 4, "fixed", "'scan_host_name'", [])]


def test_lineage_and_branches_of_rules(spark, catalog, monkeypatch):
    links = spark.createDataFrame([("d1", s, "scan_host") for s in ("2", "1")] + [("d4", "4", "scan_host"), ("d5", "6", "scan_host"), ("d1", "a1", "cmdb_asset")],
                                  "entity_id string, raw_id string, raw_table_name string")
    own = catalog.with_table("device_record", links).with_table("context_rules", spark.createDataFrame(RULES, SCHEMAS["context_rules"]))
    monkeypatch.setattr(rule_audits, "Catalog", lambda *_: own)
    lineage = {tuple(r)[:5] for r in rule_audits.attribute_lineage(spark, "").where("entity_id = 'd1'").collect()}
    kind = {("scan_host_name", "1"), ("scan_host_ip", "1")}
    assert lineage == ({("d1", "kind", c, "pc", i) for c, i in kind} | {("d1", "code", c, "1", i) for c, i in kind}
                       | {("d1", "label", c, "PC-2.CORP.ORG", i) for c, i in kind | {("cmdb_asset_fqdn", "a1"), ("device_inventory_ip", None)}})
    branches = {(r["column_name"], r["branch"]): (r["n_taken"], r["n_true"]) for r in rule_audits.rule_branch_coverage(spark, "").collect()}
    assert branches == {("kind", 1): (0, 0), ("kind", 2): (1, 1), ("kind", 3): (2, 3), ("kind", 4): (0, 0),
                        ("code", 1): (1, 1), ("code", 2): (0, 0), ("code", 3): (2, 2), ("label", 1): (3, 3), ("fixed", 1): (3, 3)}


def test_rules_are_read_as_spark_reads_them(spark):
    assert case_conditions(spark, "(CASE WHEN a = 'it''s' OR b RLIKE '\\\\d' THEN 1 END)") == ["((a = 'it\\'s') OR RLIKE(b, '\\\\d'))"]
    assert case_conditions(spark, "upper(CASE WHEN a THEN 'x' END)") == []
    assert named_columns(spark, "transform(list, x -> x + A.b) -- c", ["x", "list", "a", "b", "c"]) == ["list", "a"]


TYPES = {"Windows 10": "User Device", "Windows 10 ": "Other", "windows 10": "Other", "OSX": "User Device", "Serial Console Server 2.0": "Network",
         "CISCO ios": "Network", "Windows Server 2019": "Server", "Red Hat Enterprise Linux 8": "Server", "VMware ESXi": "Server", "NULL": "Other", None: "Other"}


def test_device_rules_give_the_stated_values(spark):
    rows = spark.createDataFrame([(os,) for os in TYPES], "os string")
    got = {r["os"]: (r["t"], r["c"]) for r in rows.select("os", C.device_type(F.col("os")).alias("t"), C.criticality(C.device_type(F.col("os"))).alias("c")).collect()}
    assert got == {os: (t, {"User Device": "High", "Server": "Medium"}.get(t, "Undefined")) for os, t in TYPES.items()}
    units = [("SNQ7R2K9ZX04", "Server", "Designers"), ("SNQ7R2K9ZX05", "Storage Device", "Designers"), ("SNQ7R2K9ZX04", "server", "Engineers"),
             ("SNQ7R2K9ZX04", None, "Engineers"), (None, "Server", "Engineers"), ("SNQ7R2K9ZX06", "Server", "Engineers")]
    names = [("Laptop", "Server", "Laptop"), ("NULL", "Server", "Server"), (None, "Server", "Server"), ("NULL", "NULL", "Unknown"), (None, None, "Unknown"), ("", "Server", "")]
    for rule, cases in ((C.business_unit, units), (C.class_name, names)):
        df = spark.createDataFrame(cases, "a string, b string, want string")
        assert df.where(~rule(F.col("a"), F.col("b")).eqNullSafe(F.col("want"))).collect() == []
