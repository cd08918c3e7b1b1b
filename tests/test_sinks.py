"""Writers: dt-only overwrite, resumable backfill, versioned profile refresh."""

import datetime
import shutil
from pathlib import Path

from pyspark.sql import functions as F

from rulecast.plans import enrichment, inventory_jobs, link_audits, publish, store_jobs
from rulecast.sources import sinks

from .compare import spark_rows


def test_publish_replaces_only_its_snapshot(spark, sf001, scratch):
    out = f"{scratch}/consumer"
    dts = sorted(r[0] for r in spark.read.parquet(f"{sf001}/device_inventory.parquet").select("dt").distinct().collect())
    publish.publish_consumer_view(spark, sf001, out, dts[-2])
    publish.publish_consumer_view(spark, sf001, out, dts[-1])
    publish.publish_consumer_view(spark, sf001, out, dts[-1])  # a rerun leaves the same table
    table = spark.read.parquet(out).withColumn("dt", F.col("dt").cast("string"))
    assert {r[0] for r in table.select("dt").distinct().collect()} == {dts[-2], dts[-1]}
    newest = table.where(F.col("dt") == dts[-1])
    assert spark_rows(newest.select(*enrichment.consumer_view(spark, sf001).columns)) == \
        spark_rows(enrichment.consumer_view(spark, sf001))


def test_backfill_resumes_without_rewriting(spark, sf001, scratch):
    out = f"{scratch}/backfill"
    dts = sorted(r[0] for r in spark.read.parquet(f"{sf001}/device_inventory.parquet").select("dt").distinct().collect())
    first = publish.backfill_consumer_view(spark, sf001, out)
    assert first == dts
    marker = Path(out) / f"dt={dts[0]}" / "_SUCCESS"
    stamp = marker.stat().st_mtime_ns
    assert publish.backfill_consumer_view(spark, sf001, out) == []
    assert marker.stat().st_mtime_ns == stamp
    want = spark_rows(enrichment.consumer_rows(enrichment.Catalog(spark, sf001), every_snapshot=True))
    table = spark.read.parquet(out).withColumn("dt", F.col("dt").cast("string"))
    assert spark_rows(table.select(*enrichment.consumer_view(spark, sf001).columns)) == want


def test_links_and_quarantine_written_side_by_side(spark, sf001, scratch):
    link_audits.write_links(spark, sf001, scratch)
    links = spark.read.parquet(f"{scratch}/links")
    assert links.count() == link_audits.link_ingest_validate(spark, sf001).count()
    assert spark.read.parquet(f"{scratch}/link_quarantine").count() == link_audits.link_quarantine(spark, sf001).count()


def test_context_locations_per_entity_type(spark, sf001, scratch):
    publish.write_multi_entity(spark, sf001, scratch)
    device = spark.read.parquet(f"{scratch}/entity_type=device")
    scan = spark.read.parquet(f"{scratch}/entity_type=scan_device")
    assert {r[0] for r in scan.select("column_name").distinct().collect()} == {"exposure", "host_label"}
    assert device.count() == enrichment.business_context(spark, sf001).count()


def test_snapshot_publish_replaces_one_partition(spark, sf001, scratch):
    store = f"{scratch}/store"
    old = spark.read.parquet(f"{sf001}/attribute_store.parquet")
    old.write.partitionBy("dt").parquet(store)
    newest = spark.read.parquet(f"{sf001}/device_inventory.parquet").agg(F.max("dt")).first()[0]
    store_jobs.write_snapshot_context(spark, sf001, store, newest)
    store_jobs.write_snapshot_context(spark, sf001, store, newest)
    table = spark.read.parquet(store).withColumn("dt", F.col("dt").cast("string"))
    assert table.where(F.col("dt") != newest).count() == old.where(F.col("dt") != newest).count()
    assert table.where(F.col("dt") == newest).count() == enrichment.multi_entity(spark, sf001).count()


def test_ingest_writes_one_partition_per_snapshot(spark, sf001, scratch):
    inventory_jobs.write_inventory(spark, sf001, scratch)
    table = spark.read.parquet(f"{scratch}/inventory")
    assert table.count() == inventory_jobs.inventory_ingest_validate(spark, sf001).count()


def test_profile_refresh_versions(spark, sf001, scratch):
    first = publish.refresh_stored_profile(spark, sf001, scratch)
    second = publish.refresh_stored_profile(spark, sf001, scratch)
    assert sinks.latest_version(spark, scratch) == second != first
    assert spark_rows(publish.stored_profile(spark, sf001, scratch)) == spark_rows(enrichment.entity_profile(spark, sf001))


def test_current_context_replaced_in_one_commit(spark, sf001, scratch):
    first = store_jobs.write_current_context(spark, sf001, scratch)
    again = store_jobs.write_current_context(spark, sf001, scratch)
    current = store_jobs.read_current_context(spark, scratch)
    assert sinks.latest_version(spark, scratch) == again != first
    assert spark_rows(current) == spark_rows(spark.read.parquet(first))


def test_store_compacted_partition_by_partition(spark, sf001, scratch):
    out = f"{scratch}/compacted"
    written = store_jobs.write_compacted_store(spark, sf001, out)
    assert written and store_jobs.write_compacted_store(spark, sf001, out) == []
    table = spark.read.parquet(out).withColumn("dt", F.col("dt").cast("string"))
    want = store_jobs.store_compact(spark, sf001)
    assert spark_rows(table.select(*want.columns)) == spark_rows(want)


def test_compaction_covers_later_publications(spark, sf001, scratch):
    base, out = f"{scratch}/tables", f"{scratch}/compacted"
    store = spark.read.parquet(f"{sf001}/attribute_store.parquet")
    store.write.parquet(f"{base}/attribute_store.parquet")
    store_jobs.write_compacted_store(spark, base, out)
    one = store.orderBy("entity_id", "column_name", "dt").limit(1)
    corrected = one.withColumn("value", F.lit("corrected")).withColumn("published_at", F.expr("timestamp'2027-01-01'"))
    dt = corrected.first()["dt"]
    corrected.select(*store.columns).withColumn("published_at", F.col("published_at").cast(store.schema["published_at"].dataType)) \
        .write.mode("append").parquet(f"{base}/attribute_store.parquet")
    assert store_jobs.write_compacted_store(spark, base, out) == [dt]
    assert spark.read.parquet(out).where("value = 'corrected'").count() == 1


def test_profile_refresh_takes_links_that_load_late(spark, sf001, scratch):
    base, root = Path(scratch) / "tables", f"{scratch}/profile"
    base.mkdir()
    for table in ("device_inventory", "cmdb_asset", "scan_host", "agent_report", "context_rules"):
        shutil.copyfile(f"{sf001}/{table}.parquet", base / f"{table}.parquet")
    links = spark.read.parquet(f"{sf001}/device_record.parquet")
    newest = links.agg(F.max("linked_at")).first()[0]
    late = (links.where((F.col("linked_at") > newest - datetime.timedelta(days=20)) & F.col("entity_id").isNotNull())
            .select("entity_id").distinct().orderBy("entity_id").limit(5))
    links.join(late, "entity_id", "left_anti").select(*links.columns).write.parquet(f"{base}/device_record.parquet")
    publish.refresh_stored_profile(spark, str(base), root)
    recent = links.join(late, "entity_id").select(*links.columns).where(F.col("linked_at") > newest - datetime.timedelta(days=20))
    recent.write.mode("append").parquet(f"{base}/device_record.parquet")
    publish.refresh_stored_profile(spark, str(base), root)
    assert spark_rows(publish.stored_profile(spark, str(base), root)) == spark_rows(enrichment.entity_profile(spark, str(base)))


def test_stored_profile_follows_a_new_snapshot(spark, sf001, scratch):
    base, root = Path(scratch) / "tables", f"{scratch}/profile"
    base.mkdir()
    for table in ("device_record", "cmdb_asset", "scan_host", "agent_report", "context_rules"):
        shutil.copyfile(f"{sf001}/{table}.parquet", base / f"{table}.parquet")
    inventory = spark.read.parquet(f"{sf001}/device_inventory.parquet")
    newest = inventory.agg(F.max("dt")).first()[0]
    inventory.where(F.col("dt") < newest).write.parquet(f"{base}/device_inventory.parquet")
    publish.refresh_stored_profile(spark, str(base), root)
    inventory.where(F.col("dt") == newest).write.mode("append").parquet(f"{base}/device_inventory.parquet")
    want = spark_rows(enrichment.entity_profile(spark, str(base)))
    assert spark_rows(publish.stored_profile(spark, str(base), root)) == want
    publish.refresh_stored_profile(spark, str(base), root)
    assert spark_rows(publish.stored_profile(spark, str(base), root)) == want
