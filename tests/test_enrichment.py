"""Enrichment of the vending machines: expected attributes, and the edge cases of merging and rules."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulecast.model import Rule, RuleSetError, Source
from rulecast.operators.reshape import pivot_context, unpivot_context
from rulecast.operators.rules import apply_rules, check_rules, validate_rules
from rulecast.plans.enrichment import profile_from

from . import vending as V


def profile(spark, sources=V.SOURCES, options=None, **rows):
    machines, links, records = V.tables(spark, **rows)
    return profile_from(machines, links, records, sources, inventory_table=V.MACHINES, **(options or {}))


def attributes(wide, names=V.NAMES):
    return {r["entity_id"]: tuple(r[n] for n in names) for r in wide.select("entity_id", *names).collect()}


def test_rules_give_the_expected_attributes(spark):
    merged = profile(spark)
    assert merged.columns == ["entity_id", "machine_place", "machine_built", "machine_dt", "repair_order_part",
                              "repair_order_cost", "counter_reading_sales", "counter_reading_stock"]
    validate_rules(merged, V.RULES)
    assert attributes(apply_rules(merged, V.RULES)) == V.EXPECTED


def test_key_values_keep_text_and_types_come_back(spark):
    rules = [*V.RULES, Rule("nothing", "CAST(NULL AS STRING)", ())]
    names = [r.name for r in rules]
    values = unpivot_context(apply_rules(profile(spark), rules), names)
    assert values.count() == 3 * 4 and values.schema["value"].dataType == T.StringType()
    assert values.where("column_name = 'nothing' AND value IS NULL").count() == 3
    assert attributes(pivot_context(values, names, types={"age": T.IntegerType()})) == V.EXPECTED


def test_equal_ids_of_two_sources_stay_apart(spark):
    rows = dict(repairs=[("7", "door", 300)], readings=[("7", 800, "low")], links=[("m1", V.REPAIRS, "7"), ("m2", V.READINGS, "7")])
    assert attributes(apply_rules(profile(spark, **rows), V.RULES), ["wear", "action"]) == {
        "m1": ("worn", "none"), "m2": ("fresh", "refill")}
    loose = profile(spark, options={"match_source": False}, **rows)
    assert attributes(apply_rules(loose, V.RULES), ["wear", "action"]) == {"m1": ("worn", "replace"), "m2": ("worn", "replace")}


def test_orphans_are_one_row_on_request(spark):
    orphan = profile(spark, options={"keep_orphans": True})
    assert profile(spark).where("entity_id IS NULL").count() == 0
    assert [tuple(r) for r in orphan.where("entity_id IS NULL").select("repair_order_part", "counter_reading_sales").collect()] == [
        ("cooling", None)]


def test_orphans_are_merged_with_the_linked_records(spark):
    """Records are merged once for both: a second merge would shuffle all of them again."""
    rows = dict(repairs=[("a", "door", 1), ("b", None, 2), ("c", "hinge", 3), (None, "lock", 4)], readings=[("a", 5, None)],
                links=[("m1", V.REPAIRS, "a"), ("m1", V.REPAIRS, "gone"), ("unlisted", V.REPAIRS, "a")])
    both = profile(spark, options={"keep_orphans": True}, **rows)
    got = {r["entity_id"]: tuple(r)[-4:] for r in both.collect()}
    assert got == {"m1": ("door", 1, None, None), None: ("hinge", 2, 5, None)}
    assert both._jdf.queryExecution().optimizedPlan().toString().count("min_by(repair_order_cost") == 1


def test_columns_are_chosen_one_by_one(spark):
    rows = dict(repairs=[("a", None, 10), ("b", "hinge", 20)], links=[("m1", V.REPAIRS, "b"), ("m1", V.REPAIRS, "a")])
    got = profile(spark, **rows).first()
    assert (got["repair_order_part"], got["repair_order_cost"]) == ("hinge", 10)
    dearest = dict(V.SOURCES, **{V.REPAIRS: Source(V.REPAIRS, order_by=("part",))})
    rows["repairs"] = [("a", "lock", 10), ("b", "hinge", 20)]
    got = profile(spark, dearest, **rows).first()
    assert (got["repair_order_part"], got["repair_order_cost"]) == ("hinge", 20)


def test_null_marker_counts_as_a_value(spark):
    rows = dict(repairs=[("a", "NULL", 1), ("b", "hinge", 1)], links=[("m1", V.REPAIRS, "a"), ("m1", V.REPAIRS, "b")])
    assert profile(spark, **rows).first()["repair_order_part"] == "NULL"


def test_unlinked_machines_drop_out_and_dangling_links_keep_them(spark):
    wide = apply_rules(profile(spark, links=[("m1", V.REPAIRS, "gone")]), V.RULES)
    assert attributes(wide) == {"m1": ("fresh", "none", 7)}


def test_empty_tables_keep_the_columns(spark):
    wide = apply_rules(profile(spark, machines=[], repairs=[], readings=[], links=[]), V.RULES)
    values = unpivot_context(wide, V.NAMES)
    assert wide.count() == values.count() == 0
    assert pivot_context(values, V.NAMES).columns == ["entity_id", *V.NAMES]


def test_a_record_shared_by_many_is_split(spark):
    """A raw record linked to most entities must not end up in one task."""
    links = spark.range(60_000).select(F.concat(F.lit("e"), "id").alias("entity_id"), F.lit(V.REPAIRS).alias("source"),
                                       F.when(F.col("id") % 10 < 9, "hot").otherwise(F.col("id").cast("string")).alias("raw_id"))
    repairs = spark.range(20_000).select(F.when(F.col("id") == 0, "hot").otherwise(F.col("id").cast("string")).alias("raw_id"),
                                         F.lit("x").alias("part"), F.lit(1).alias("cost"))
    from rulecast.operators.profile import merge_records
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        merged = merge_records(links, {V.REPAIRS: repairs}, V.SOURCES)
        assert merged.count() == 60_000
        merged.collect()
        assert "skew=true" in merged._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("rules,culprit,status", [
    ([Rule("a", "1"), Rule("a", "2")], "a", "duplicate_name"),
    ([Rule("a", "b"), Rule("b", "1")], "a", "unresolved"),
    ([Rule("a", "explode(array(1, 2))")], "a", "not_scalar"),
    ([Rule("a", "max(machine_built)")], "a", "not_scalar"),
    ([Rule("place", "1")], "place", "reserved_name"),
    ([Rule("a", "no_such_function(1)")], "a", "unresolved"),
])
def test_bad_rules_are_rejected_by_name(spark, rules, culprit, status):
    merged = profile(spark)
    assert status in check_rules(merged, rules, reserved=("place",))
    with pytest.raises(RuleSetError, match=f"'{culprit}'"):
        validate_rules(merged, rules, reserved=("place",))


def test_window_rules_are_allowed(spark):
    assert check_rules(profile(spark), [Rule("rank", "row_number() OVER (ORDER BY entity_id)")]) == ["ok"]


@pytest.mark.parametrize("text,expected", [
    ("upper(split(machine_place, ' ')[0])", "NORTH"),
    ("datediff(DATE'2026-03-05', to_date(machine_dt, 'yyyyMMdd'))", 4),
    ("CAST(round(repair_order_cost * 1.5) AS INT)", 360),
    ("array_contains(split(repair_order_part, ' '), 'coin')", True),
    ("map('full', 1, 'low', 2)[counter_reading_stock]", 1),
    ("get_json_object(to_json(named_struct('s', counter_reading_sales)), '$.s')", "900"),
])
def test_rules_reach_the_builtin_functions(spark, text, expected):
    wide = apply_rules(profile(spark), [Rule("x", text, V.DECLARED)])
    assert wide.where("entity_id = 'm1'").first()["x"] == expected
