"""Links made, dropped and restored, over events worked out by hand and in any order of arrival.

All rows are made up for the tests."""

import datetime as dt
import random

from rulecast.plans import link_history, scan_context
from rulecast.sources.schemas import ATTRIBUTE_STORE, DEVICE_RECORD, LINK_CHANGE, SCAN_HOST
from rulecast.streaming import arrivals, link_state

from .compare import spark_rows


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 7, 1, hour) + dt.timedelta(days=n)


def record(entity, raw_id, source, snapshot, at):
    return entity, raw_id, source, None, None, None, None, snapshot, at


A, B, C = "20260705", "20260802", "20260906"
MADE = [record("e1", "1", "scan_host", A, day(1)), record("e1", "1", "scan_host", A, day(1)), record("e2", "2", "scan_host", A, day(2)),
        record("e3", "3", "cmdb_asset", B, day(33)), record("e4", "4", "scan_host", A, day(3)), record(None, "5", "scan_host", A, day(3)),
        record("e5", "5", "Scan_Host", A, day(3))]
CHANGED = [("e1", "1", "scan_host", False, B, day(40)), ("e1", "1", "scan_host", True, B, day(41)),     # back within a snapshot
           ("e2", "2", "scan_host", False, B, day(35)), ("e2", "2", "scan_host", True, C, day(70)),     # gone for one snapshot
           ("e3", "3", "cmdb_asset", False, B, day(33)),                                               # dropped as it was made: the drop counts
           ("e4", "4", "scan_host", False, C, day(72)), ("e9", "9", "agent_report", False, B, day(33)),  # never made
           ("e9", "9", "agent-report", True, B, day(34))]
CHURN = {(A, "scan_host", None, 0, 3, 0, 0), (B, "scan_host", A, 3, 0, 1, 1), (C, "scan_host", B, 2, 1, 1, 0),
         (A, "cmdb_asset", None, 0, 0, 0, 0), (B, "cmdb_asset", A, 0, 0, 0, 1), (C, "cmdb_asset", B, 0, 0, 0, 0),
         (A, "agent_report", None, 0, 0, 0, 0), (B, "agent_report", A, 0, 0, 0, 0), (C, "agent_report", B, 0, 0, 0, 0)}
HOLDING = {("e1", "scan_host", "1", day(41)), ("e2", "scan_host", "2", day(70))}


def write(spark, rows, schema, path, mode="error"):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(path)


def test_churn_by_hand(spark, scratch):
    write(spark, MADE, DEVICE_RECORD, f"{scratch}/device_record.parquet")
    write(spark, CHANGED, LINK_CHANGE, f"{scratch}/link_change.parquet")
    got = [tuple(r) for r in link_history.link_churn(spark, scratch).collect()]
    assert len(got) == len(CHURN) and set(got) == CHURN


def test_link_state_in_any_order_and_after_a_stop(spark, scratch):
    for seed in range(3):
        base, out = f"{scratch}/{seed}", f"{scratch}/{seed}/out"
        rng = random.Random(seed)
        made, changed = (sorted(rows, key=lambda _: rng.random()) if seed else rows[::-1] for rows in (MADE, CHANGED))
        # drops first, then links: the second half of both streams arrives after a stop
        write(spark, changed[:5], LINK_CHANGE, f"{base}/link_change.parquet")
        write(spark, made[:2], DEVICE_RECORD, f"{base}/device_record.parquet")
        link_state.maintain_links(spark, base, out, max_files_per_trigger=1)
        link_state.compact_link_state(spark, out)
        for rows in (made[2:5], made[5:]):
            write(spark, rows, DEVICE_RECORD, f"{base}/device_record.parquet", "append")
        write(spark, changed[5:], LINK_CHANGE, f"{base}/link_change.parquet", "append")
        link_state.maintain_links(spark, base, out, max_files_per_trigger=1)
        link_state.maintain_links(spark, base, out, max_files_per_trigger=1)
        assert {tuple(r) for r in link_state.holding_links(spark, out).collect()} == HOLDING
        refused = spark.read.parquet(f"{out}/quarantine_log").select("raw_table_name", "reason").collect()
        assert sorted(map(tuple, refused)) == [("Scan_Host", "unknown_source"), ("agent-report", "unknown_source"), ("scan_host", "missing_entity_id")]


def test_arrivals_count_however_late(spark, scratch):
    late = [record("e", str(i), "scan_host", A, day(i, i % 5)) for i in range(120)][::-1]   # the newest rows come first
    for at in range(0, 120, 40):
        write(spark, late[at:at + 40], DEVICE_RECORD, f"{scratch}/device_record.parquet", "append" if at else "error")
        arrivals.count_arrivals(spark, scratch, f"{scratch}/out", max_files_per_trigger=1)
    got = {r["window_start"]: (r["n_rows"], r["closed"]) for r in arrivals.window_counts(spark, f"{scratch}/out").collect()}
    newest = day(119, 119 % 5)
    assert got == {day(i, i % 5): (1, day(i, i % 5) + dt.timedelta(days=31, hours=1) <= newest) for i in range(120)}
    # one more row for a closed hour corrects its count
    write(spark, [record("e", "x", "scan_host", A, day(0))], DEVICE_RECORD, f"{scratch}/device_record.parquet", "append")
    arrivals.count_arrivals(spark, scratch, f"{scratch}/out")
    arrivals.compact_counts(spark, f"{scratch}/out")
    assert {tuple(r)[2:] for r in arrivals.window_counts(spark, f"{scratch}/out").where(f"window_start = '{day(0)}'").collect()} == {(2, True)}


def test_scans_see_only_what_was_published(spark, scratch):
    write(spark, [record("e1", "10", "scan_host", A, day(1)), record("e2", "10", "scan_host", A, day(1)), record("e1", "11", "scan_host", A, day(1)),
                  record("e1", "99", "scan_host", A, day(1)), record("e1", "10", "cmdb_asset", A, day(1))], DEVICE_RECORD, f"{scratch}/device_record.parquet")
    write(spark, [("10", None, None, None, None, day(10)), ("10", None, None, None, None, day(10)), ("11", None, None, None, None, day(50))],
          SCAN_HOST, f"{scratch}/scan_host.parquet")
    stored = [("device", "e1", "kind", "first", A, day(5)), ("device", "e1", "kind", "at the scan", A, day(10)), ("device", "e1", "kind", "newer", B, day(40)),
              ("device", "e1", "kind", "for an older snapshot", A, day(45)), ("device", "e1", "owner", None, A, day(6)), ("device", "e1", "late", "x", A, day(60)),
              ("device", "e2", "kind", "after the scan", A, day(11)), ("scan_device", "e1", "kind", "another type", A, day(5))]
    write(spark, stored + stored[:2], ATTRIBUTE_STORE, f"{scratch}/attribute_store.parquet")
    got = scan_context.scan_context_as_of(spark, scratch)
    assert spark_rows(got) == {
        ("e1", "10", day(10), "kind", "at the scan", A, day(10)): 1, ("e1", "10", day(10), "owner", None, A, day(6)): 1,
        ("e1", "11", day(50), "kind", "newer", B, day(40)): 1, ("e1", "11", day(50), "owner", None, A, day(6)): 1}
