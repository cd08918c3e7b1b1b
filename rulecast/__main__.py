"""Command line for the scheduled jobs:

    python -m rulecast <job> --input <location> --output <location> [--dt yyyyMMdd] [--local]

The job joins the session configured for PySpark (or the one spark-submit
created when ``main()`` is called from a submitted script); ``--local`` starts a
local one instead.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .plans import inventory_jobs, learned, link_audits, matching, publish, store_jobs
from .session import local_session
from .streaming import arrivals, context_refresh, link_ingest, link_state, store_latest


def _jobs():
    return {
        "publish-consumer-view": lambda s, a: publish.publish_consumer_view(s, a.input, a.output, a.dt),
        "backfill-consumer-view": lambda s, a: publish.backfill_consumer_view(s, a.input, a.output),
        "write-business-context": lambda s, a: publish.write_business_context(s, a.input, a.output, a.dt),
        "write-multi-entity": lambda s, a: publish.write_multi_entity(s, a.input, a.output, a.dt),
        "publish-snapshot-context": lambda s, a: store_jobs.write_snapshot_context(s, a.input, a.output, a.dt),
        "compact-store": lambda s, a: store_jobs.write_compacted_store(s, a.input, a.output),
        "replace-current-context": lambda s, a: store_jobs.write_current_context(s, a.input, a.output, a.dt),
        "refresh-stored-profile": lambda s, a: publish.refresh_stored_profile(s, a.input, a.output),
        "match-records": lambda s, a: matching.write_matched_links(s, a.input, a.output, a.dt),
        "write-links": lambda s, a: link_audits.write_links(s, a.input, a.output),
        "write-inventory": lambda s, a: inventory_jobs.write_inventory(s, a.input, a.output),
        "write-current-assets": lambda s, a: inventory_jobs.write_cmdb_asset_current(s, a.input, a.output),
        "train-device-type": lambda s, a: learned.train_device_type_model(s, a.input, a.output, a.dt),
        "stream-links": lambda s, a: link_ingest.ingest_links(s, a.input, a.output),
        "stream-context": lambda s, a: context_refresh.refresh_context(s, a.input, a.output, a.dt),
        "stream-arrivals": lambda s, a: arrivals.count_arrivals(s, a.input, a.output),
        "stream-store-latest": lambda s, a: store_latest.maintain_latest(s, a.input, a.output),
        "stream-link-state": lambda s, a: link_state.maintain_links(s, a.input, a.output),
    }


def _folding_jobs():
    """Jobs that fold the logs of a stream's output, and read nothing else."""
    return {
        "compact-links": lambda s, a: link_ingest.compact_links(s, a.output),
        "compact-context": lambda s, a: context_refresh.compact_refresh(s, a.output),
        "compact-arrivals": lambda s, a: arrivals.compact_counts(s, a.output),
        "compact-store-latest": lambda s, a: store_latest.compact_values(s, a.output),
        "compact-link-state": lambda s, a: link_state.compact_link_state(s, a.output),
    }


def main(argv: list[str] | None = None) -> None:
    folding = _folding_jobs()
    jobs = _jobs() | folding
    parser = argparse.ArgumentParser(prog="rulecast", description="Rule-driven entity enrichment jobs.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--input", help="location holding <table>.parquet inputs")
    parser.add_argument("--output", required=True, help="output table or folder")
    parser.add_argument("--dt", help="snapshot date yyyyMMdd (jobs that take one; default the newest)")
    parser.add_argument("--local", action="store_true", help="run on a local session")
    args = parser.parse_args(argv)
    if args.input is None and args.job not in folding:
        parser.error(f"{args.job} needs --input")
    spark = local_session() if args.local else SparkSession.builder.getOrCreate()
    result = jobs[args.job](spark, args)
    if result is not None:
        print(result)


if __name__ == "__main__":
    main()
