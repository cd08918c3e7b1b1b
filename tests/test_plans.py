"""Plan shape of the main jobs: built-in expressions only, no cartesian products,
no scan of undeclared sources, filters and projections pushed to the scan, and
results independent of input partitioning."""

import io
from contextlib import redirect_stdout

from rulecast.plans import enrichment, rule_jobs
from rulecast.sources.tables import Catalog

from .compare import spark_rows


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_plan_stays_in_the_jvm(spark, sf001):
    plan = plan_text(enrichment.consumer_view(spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    assert "PushedFilters: [IsNotNull(entity_id), IsNotNull(raw_id), In(raw_table_name" in plan


def test_only_declared_sources_are_scanned(spark, sf001):
    catalog = Catalog(spark, sf001)
    rules = enrichment.rule_sets(catalog)["scan_device"]
    wide, _ = enrichment.wide_context(catalog, "scan_device", None, rules)
    plan = plan_text(wide)
    assert "scan_host.parquet" in plan
    assert "cmdb_asset.parquet" not in plan and "agent_report.parquet" not in plan


def test_projection_reaches_the_scan(spark, sf001):
    plan = plan_text(rule_jobs.classify_by_pattern(spark, sf001))
    cmdb_schema = [line for line in plan.splitlines() if "ReadSchema" in line and "sys_updated_on" in line]
    assert cmdb_schema and all("fqdn" not in line for line in cmdb_schema)


def test_partitioning_does_not_change_results(spark, sf001):
    base = Catalog(spark, sf001)
    want = spark_rows(enrichment.consumer_rows(base))
    shuffled = Catalog(spark, sf001)
    for t in ("device_record", "cmdb_asset", "scan_host", "agent_report", "device_inventory"):
        shuffled = shuffled.with_table(t, base(t).repartition(5))
    assert spark_rows(enrichment.consumer_rows(shuffled)) == want


def test_pivot_with_known_names_starts_no_job(spark, sf001):
    from rulecast.operators.reshape import pivot_context
    kv = spark.read.parquet(f"{sf001}/attribute_store.parquet")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("pivot-planning", "plan only")
    try:
        wide = pivot_context(kv, ["device_type", "criticality"])
        wide.schema
        assert tracker.getJobIdsForGroup("pivot-planning") == []
    finally:
        spark.sparkContext.setJobGroup("", "")
    assert wide.columns == ["entity_id", "device_type", "criticality"]
