"""Queries without a reference statement, checked by exact construction:
rule validation on a rule table built here (made up for the test), the
publication of a snapshot, a full-sample preview, and duplicate device groups
against a brute-force union-find."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rulecast.plans import enrichment, identity, link_audits, profile_audits, rule_jobs, store_jobs

from .compare import spark_rows
from .test_graph_and_models import brute_components


def test_rule_validation_statuses(spark, sf001, scratch):
    base = Path(scratch) / "tables"
    base.mkdir()
    for table in ("device_inventory", "device_record", "cmdb_asset", "scan_host", "agent_report"):
        shutil.copyfile(f"{sf001}/{table}.parquet", base / f"{table}.parquet")
    inv, cmdb = ["device_inventory", "cmdb_asset"], ["device_inventory", "cmdb_asset"]
    rows = [
        ("device", 1, "kind", "coalesce(cmdb_asset_os, 'none')", cmdb),
        ("device", 2, "kind", "'again'", []),                                   # repeated name
        ("device", 3, "ip", "'x'", []),                                         # inventory column
        ("device", 4, "cmdb_asset_os", "'x'", []),                              # profile column
        ("device", 5, "early", "later", []),                                    # forward reference
        ("device", 6, "later", "1", []),
        ("device", 7, "many", "explode(array(1, 2))", []),                      # generator
        ("device", 8, "total", "count(*)", []),                                 # aggregate
        ("device", 9, "rank", "row_number() OVER (ORDER BY entity_id)", inv),  # window: allowed
        ("device", 10, "typo", "cmdb_asset_oss", []),                           # unknown column
    ]
    table = pa.table({
        "entity_type": [r[0] for r in rows], "position": pa.array([r[1] for r in rows], pa.int32()),
        "name": [r[2] for r in rows], "rule": [r[3] for r in rows], "sources": [r[4] for r in rows]})
    pq.write_table(table, base / "context_rules.parquet")
    got = {r["position"]: r["status"] for r in rule_jobs.rule_validation(spark, str(base)).collect()}
    assert got == {1: "duplicate_name", 2: "duplicate_name", 3: "reserved_name", 4: "reserved_name",
                   5: "unresolved", 6: "ok", 7: "not_scalar", 8: "not_scalar", 9: "ok", 10: "unresolved"}


def test_stored_rules_are_valid(spark, sf001):
    assert {r["status"] for r in rule_jobs.rule_validation(spark, sf001).collect()} == {"ok"}


def test_snapshot_publication(spark, sf001):
    out = store_jobs.snapshot_context_publish(spark, sf001)
    newest = spark.read.parquet(f"{sf001}/device_inventory.parquet").agg(F.max("dt")).first()[0]
    store = spark.read.parquet(f"{sf001}/attribute_store.parquet")
    assert spark_rows(out.where(F.col("dt") != newest)) == spark_rows(store.where(F.col("dt") != newest))
    fresh = out.where(F.col("dt") == newest).select("entity_type", "entity_id", "column_name", "value")
    assert spark_rows(fresh) == spark_rows(enrichment.multi_entity(spark, sf001))
    assert out.where(F.col("dt") == newest).select("published_at").distinct().count() == 1


def test_full_sample_preview_is_exact(spark, sf001):
    preview = profile_audits.rule_preview_sample(spark, sf001, fraction=1.0, seed=3)
    exact = profile_audits.attribute_distribution(spark, sf001)
    total = enrichment.entity_profile(spark, sf001).count()
    want = {(r["column_name"], r["value"]): (r["n_entities"], r["n_entities"] / total) for r in exact.collect()}
    assert {r["n_sampled"] for r in preview.collect()} == {total}
    got = {(r["column_name"], r["value"]): r["share"] for r in preview.collect()}
    assert got.keys() == want.keys()
    for k, share in got.items():
        assert abs(share - want[k][1]) < 1e-12


def test_duplicate_candidates_match_union_find(spark, sf001):
    clusters = {(r["source"], r["raw_id"]): r["cluster_id"]
                for r in identity.device_identity_clusters(spark, sf001).collect()}
    links = link_audits.link_ingest_validate(spark, sf001).select("entity_id", "source", "raw_id").collect()
    edges = [(r["entity_id"], clusters[(r["source"], r["raw_id"])]) for r in links if (r["source"], r["raw_id"]) in clusters]
    comp = brute_components(edges)
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    want = {(e, c, sizes[c]) for e, c in comp.items() if sizes[c] >= 2}
    got = {(r["entity_id"], r["group_id"], r["group_size"])
           for r in identity.duplicate_entity_candidates(spark, sf001).collect()}
    assert got == want
