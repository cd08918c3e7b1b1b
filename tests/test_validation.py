"""Validation rules on small rows built here (made up for the tests), odd rows included."""

import datetime as dt

from rulecast.operators import links as L
from rulecast.plans.inventory_jobs import inventory_rejection_reason
from rulecast.sources.devices import SOURCES
from rulecast.sources.schemas import DEVICE_RECORD


def test_inventory_ids_and_dates(spark):
    rows = [("ABCDEF012345", "20260705"), ("ABCDEF012345\n", "20260705"), ("abcdef012345", "20260705"),
            ("ABCDEF01234", "20260705"), (None, "20260705"), ("ABCDEF012345", "20260230"),
            ("ABCDEF012345", "2026070\n"), ("ABCDEF012345", None), ("000000000007", "20261231")]
    df = spark.createDataFrame(rows, "entity_id string, dt string")
    got = [r[0] for r in df.select(inventory_rejection_reason()).collect()]
    assert got == [None, "bad_entity_id", "bad_entity_id", "bad_entity_id", "bad_entity_id",
                   "bad_dt", "bad_dt", "bad_dt", None]


def test_link_reasons_first_failure_wins(spark):
    t = dt.datetime(2026, 7, 1)
    rows = [
        ("000000000001", "r1", "cmdb_asset"), (None, None, "nowhere"), ("000000000001", None, "CMDB_ASSET"),
        ("000000000001", "r1", "scan_host "), ("000000000001", "r1", None), ("000000000001", "r1", "agent_report"),
    ]
    df = spark.createDataFrame([(e, r, s, None, None, None, None, "20260705", t) for e, r, s in rows], DEVICE_RECORD)
    got = [r["reason"] for r in df.select(L.rejection_reason(SOURCES).alias("reason")).collect()]
    assert got == [None, "missing_entity_id", "missing_raw_id", "unknown_source", "unknown_source", None]
    assert L.quarantine(df, SOURCES).count() == 4
    assert L.link_table(df, SOURCES).count() == 2
