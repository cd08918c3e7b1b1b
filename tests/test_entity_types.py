"""Entity types stay apart: each sees only its own rules, results and declared
sources. Rule rows are built here (made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from rulecast.model import RuleSetError
from rulecast.plans.enrichment import all_types_context, entity_profile
from rulecast.sources.schemas import CONTEXT_RULES
from rulecast.sources.tables import Catalog


def with_rules(spark, base, rows):
    return Catalog(spark, base).with_table("context_rules", spark.createDataFrame(rows, CONTEXT_RULES))


DEVICE = [("device", 1, "kind", "coalesce(cmdb_asset_os, 'none')", ["device_inventory", "cmdb_asset"]),
          ("device", 2, "loud", "upper(kind)", [])]


def test_each_type_gets_only_its_own_attributes(spark, sf001):
    rows = DEVICE + [("scan_device", 1, "kind", "coalesce(scan_host_os, 'none')", ["device_inventory", "scan_host"])]
    ctx = all_types_context(with_rules(spark, sf001, rows))
    names = {(r[0], r[1]) for r in ctx.select("entity_type", "column_name").distinct().collect()}
    assert names == {("device", "kind"), ("device", "loud"), ("scan_device", "kind")}
    per_type = ctx.groupBy("entity_type").agg(F.count_distinct("entity_id").alias("n")).collect()
    assert len({r["n"] for r in per_type}) == 1          # the same linked devices for both types


@pytest.mark.parametrize("rule", [
    "cmdb_asset_os",        # a source the type does not declare
    "loud",                 # a result of another entity type
])
def test_a_type_cannot_reach_other_types(spark, sf001, rule):
    rows = DEVICE + [("scan_device", 1, "peek", rule, ["device_inventory", "scan_host"])]
    with pytest.raises(RuleSetError, match="'peek'"):
        all_types_context(with_rules(spark, sf001, rows))


def test_rule_set_with_a_repeated_name_stops(spark, sf001):
    rows = DEVICE + [("device", 3, "kind", "'x'", [])]
    with pytest.raises(RuleSetError, match="'kind'"):
        all_types_context(with_rules(spark, sf001, rows))


def test_a_result_may_bear_another_types_column_name(spark, sf001):
    catalog = with_rules(spark, sf001, [
        ("device", 1, "scan_host_os", "coalesce(cmdb_asset_os, '-')", ["device_inventory", "cmdb_asset"]),
        ("scan_device", 1, "system", "coalesce(scan_host_os, '-')", ["device_inventory", "scan_host"])])
    got = {(r["entity_type"], r["entity_id"]): r["value"] for r in all_types_context(catalog).collect()}
    profile = entity_profile(spark, sf001).collect()
    assert len(got) == 2 * len(profile)
    for r in profile:
        assert got["device", r["entity_id"]] == ("-" if r["cmdb_asset_os"] is None else r["cmdb_asset_os"])
        assert got["scan_device", r["entity_id"]] == ("-" if r["scan_host_os"] is None else r["scan_host_os"])
