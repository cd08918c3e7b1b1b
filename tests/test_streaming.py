"""Streaming jobs give the batch result whatever the batch split and arrival
order, and resume from their checkpoint without loss or duplicates."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rulecast.plans import enrichment, link_audits, store_jobs
from rulecast.streaming import arrivals, context_refresh, link_ingest, store_latest

from .compare import spark_rows


def split_table(src: str, name: str, dest: Path, parts: int, reverse: bool = False) -> list[Path]:
    """Write ``name`` as ``parts`` files (optionally in reverse row order) under
    ``dest/<name>.parquet/``; returns the files in arrival order."""
    table = pq.read_table(f"{src}/{name}.parquet")
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    folder = dest / f"{name}.parquet"
    folder.mkdir(parents=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        f = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), f)
        files.append(f)
    return files


@pytest.fixture()
def split_base(sf001, scratch):
    base = Path(scratch) / "tables"
    base.mkdir()
    for f in Path(sf001).glob("*.parquet"):
        if f.stem not in ("device_record", "attribute_store"):
            shutil.copy(f, base / f.name)
    return base


def test_link_ingest_any_split_and_restart(spark, sf001, split_base, scratch):
    files = split_table(sf001, "device_record", split_base, 4, reverse=True)
    waiting = Path(scratch) / "waiting"
    waiting.mkdir()
    held = [(f, f.rename(waiting / f.name)) for f in files[2:]]
    out = f"{scratch}/ingest"
    link_ingest.ingest_links(spark, str(split_base), out, max_files_per_trigger=1)
    for original, h in held:  # the rest arrives after a stop; the job resumes from its checkpoint
        h.rename(original)
    link_ingest.ingest_links(spark, str(split_base), out, max_files_per_trigger=1)
    got = link_ingest.current_links(spark, out)
    want = link_audits.link_ingest_validate(spark, sf001).drop("n_rows")
    assert spark_rows(got) == spark_rows(want)
    quarantined = spark.read.parquet(f"{out}/quarantine_log")
    assert quarantined.count() == link_audits.link_quarantine(spark, sf001).count()


def test_store_latest_any_order(spark, sf001, split_base, scratch):
    split_table(sf001, "attribute_store", split_base, 5, reverse=True)
    out = f"{scratch}/latest"
    store_latest.maintain_latest(spark, str(split_base), out, max_files_per_trigger=2)
    assert spark_rows(store_latest.current_values(spark, out)) == spark_rows(store_jobs.latest_context(spark, sf001))


def test_hourly_arrivals_across_batches(spark, sf001, split_base, scratch):
    split_table(sf001, "device_record", split_base, 3)
    out = f"{scratch}/arrivals"
    arrivals.count_arrivals(spark, str(split_base), out, max_files_per_trigger=1)
    single = arrivals.link_arrivals_hourly(spark, sf001)
    assert spark_rows(arrivals.window_counts(spark, out).drop("closed")) == spark_rows(single)


def test_context_refresh_equals_batch_context(spark, sf001, split_base, scratch):
    files = split_table(sf001, "device_record", split_base, 3)
    waiting = Path(scratch) / "waiting"
    waiting.mkdir()
    last = files[-1].rename(waiting / files[-1].name)
    out = f"{scratch}/refresh"
    context_refresh.refresh_context(spark, str(split_base), out, max_files_per_trigger=1)
    context_refresh.compact_refresh(spark, out)
    last.rename(files[-1])
    context_refresh.refresh_context(spark, str(split_base), out, max_files_per_trigger=1)
    got = context_refresh.current_context(spark, out)
    assert spark_rows(got) == spark_rows(enrichment.business_context(spark, sf001))


def test_compaction_keeps_results(spark, sf001, split_base, scratch):
    files = split_table(sf001, "device_record", split_base, 4)
    waiting = Path(scratch) / "waiting"
    waiting.mkdir()
    held = [(f, f.rename(waiting / f.name)) for f in files[2:]]
    out = f"{scratch}/ingest"
    link_ingest.ingest_links(spark, str(split_base), out, max_files_per_trigger=1)
    assert link_ingest.compact_links(spark, out) == 1
    for original, h in held:
        h.rename(original)
    link_ingest.ingest_links(spark, str(split_base), out, max_files_per_trigger=1)
    want = link_audits.link_ingest_validate(spark, sf001).drop("n_rows")
    assert spark_rows(link_ingest.current_links(spark, out)) == spark_rows(want)
    assert link_ingest.compact_links(spark, out) == 3
    assert spark_rows(link_ingest.current_links(spark, out)) == spark_rows(want)


def test_store_compaction(spark, sf001, split_base, scratch):
    split_table(sf001, "attribute_store", split_base, 3, reverse=True)
    out = f"{scratch}/latest"
    store_latest.maintain_latest(spark, str(split_base), out, max_files_per_trigger=1)
    store_latest.compact_values(spark, out)
    assert spark_rows(store_latest.current_values(spark, out)) == spark_rows(store_jobs.latest_context(spark, sf001))


def test_business_context_location(spark, sf001, scratch):
    from rulecast.plans import publish
    publish.write_business_context(spark, sf001, scratch)
    table = spark.read.parquet(f"{scratch}/entity_type=device")
    assert spark_rows(table.select("entity_id", "column_name", "value")) == \
        spark_rows(enrichment.business_context(spark, sf001))
