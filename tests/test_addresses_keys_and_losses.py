"""Holders of addresses, columns to match records by, doubtful links, the loss of a source, and replayed snapshots. Rows written here are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest

from rulecast.plans import addresses, key_candidates, reference_sql, replay, rule_audits, suspect_links
from rulecast.plans.enrichment import key_value_context
from rulecast.sources.devices import SOURCES
from rulecast.sources.schemas import DEVICE_INVENTORY, DEVICE_RECORD, SCAN_HOST
from rulecast.sources.tables import Catalog

from .compare import duck_connection, duck_rows, spark_rows


@pytest.mark.parametrize("query", [addresses.address_holders, key_candidates.link_key_candidates, suspect_links.unsupported_links])
def test_equal_to_the_statement(spark, duck, sf001, query):
    got = spark_rows(query(spark, sf001))
    assert got and got == duck_rows(duck(sf001), reference_sql.statement(query.__name__))


def test_holders_by_hand(spark, scratch):
    def at(day, hour=0):
        return dt.datetime(2026, 7, day, hour)

    def write(rows, schema, name):
        columns = [f.name for f in schema]
        spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema).write.parquet(f"{scratch}/{name}.parquet")

    write([{"entity_id": "a", "ip": " 10.0.0.1", "dt": "20260705"}, {"entity_id": "a", "ip": "10.0.0.1", "dt": "20260705"},
           {"entity_id": "a", "ip": "10.0.0.1", "dt": "20269999"}, {"entity_id": "b", "ip": "NULL", "dt": "20260705"}], DEVICE_INVENTORY, "device_inventory")
    link = {"raw_id": "1", "raw_table_name": "scan_host", "dt": "20260705"}
    write([{**link, "entity_id": "a", "ip": "10.0.0.1", "linked_at": at(6, 3)}, {**link, "entity_id": "b", "ip": "10.0.0.1", "linked_at": at(6, 3)},
           {**link, "entity_id": "a", "ip": "10.0.0.1", "linked_at": at(6, 9)}, {**link, "entity_id": None, "ip": "10.0.0.1", "linked_at": at(7)}],
          DEVICE_RECORD, "device_record")
    write([{"raw_id": "1", "ip": "10.0.0.2", "last_scanned": at(8)}, {"raw_id": "2", "ip": "10.0.0.3", "last_scanned": at(8)}], SCAN_HOST, "scan_host")
    assert {tuple(r) for r in addresses.address_holders(spark, scratch).collect()} == {
        ("10.0.0.1", "a", at(5), at(6, 3), at(6, 3), 2), ("10.0.0.1", "b", at(6, 3), at(6, 3), at(6, 9), 1), ("10.0.0.1", "a", at(6, 9), at(6, 9), None, 1),
        ("10.0.0.2", "a", at(8), at(8), at(8), 1), ("10.0.0.2", "b", at(8), at(8), None, 1)}


def test_a_lost_source_is_like_an_empty_one(spark, sf001):
    def context(**tables):
        return {(r["entity_id"], r["column_name"]): r["value"] for r in key_value_context(Catalog(spark, sf001, **tables)).collect()}

    whole, expected = context(), Counter()
    for source in SOURCES:
        without = context(**{source: Catalog(spark, sf001)(source).where("false")})
        assert without.keys() == whole.keys()
        expected.update((source, key[1], value, without[key]) for key, value in whole.items() if value != without[key])
    got = {tuple(r)[:4]: r["n_devices"] for r in rule_audits.source_loss_impact(spark, sf001).collect()}
    assert got and got == dict(expected)


def test_replay_equals_the_context_of_the_tables_as_they_stood(spark, duck, sf001, scratch):
    got, date, past = replay.context_replay(spark, sf001), "20260906", "TIMESTAMP '2026-09-06'"
    tables = {
        "device_inventory": f"SELECT * FROM device_inventory WHERE dt = '{date}'",
        "device_record": f"""
            SELECT * FROM device_record SEMI JOIN (
              SELECT entity_id, raw_table_name, raw_id FROM (
                SELECT entity_id, raw_table_name, raw_id, dt, linked_at AS at_, true AS holds FROM device_record
                UNION ALL SELECT entity_id, raw_table_name, raw_id, dt, changed_at, linked FROM link_change)
              WHERE at_ < {past}
              QUALIFY row_number() OVER (PARTITION BY entity_id, raw_table_name, raw_id ORDER BY dt DESC, at_ DESC, holds) = 1 AND holds)
            USING (entity_id, raw_table_name, raw_id)""",
        "cmdb_asset": f"SELECT * FROM cmdb_asset WHERE sys_updated_on < {past}",
        "scan_host": f"SELECT * FROM scan_host WHERE last_scanned < {past}",
        "agent_report": f"SELECT * FROM agent_report WHERE reported_at < {past}"}
    for name, rows in tables.items():
        duck(sf001).execute(f"COPY ({rows}) TO '{scratch}/{name}.parquet' (FORMAT parquet)")
    expected = duck_rows(duck_connection(scratch), reference_sql.compose(reference_sql.CONSUMER, "business_context"))
    assert expected and spark_rows(got.where(f"dt = '{date}'").drop("dt")) == expected
    assert got.select("dt").distinct().count() > 1
