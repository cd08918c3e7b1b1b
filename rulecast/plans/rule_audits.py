"""Where the published attributes come from: their raw records, and the branches of their rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.expressions import case_conditions, rule_inputs
from ..operators.profile import origin
from ..operators.reshape import as_text
from ..operators.rules import apply_rules, validate_rules
from ..sources.devices import INVENTORY_COLUMNS, SOURCES
from ..sources.tables import Catalog
from .enrichment import DEVICE, build_profile, declared_sources, rule_sets


def attribute_lineage(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """For every attribute of every profiled device, the profile columns its rule depends on, and the raw record
    that each one's value came from, with the time the record was refreshed.

    A column that is NULL or belongs to the inventory has no record.
    """
    catalog = Catalog(spark, base)
    rules = rule_sets(catalog).get(DEVICE, [])
    traced = build_profile(catalog, dt, declared_sources(DEVICE, rules), origins=True)
    profile = traced.select(*[c for c in traced.columns if not c.startswith(origin(""))])
    validate_rules(profile, rules, reserved=INVENTORY_COLUMNS)
    wide = apply_rules(traced, rules)
    entries = []
    for name, inputs in rule_inputs(spark, rules, profile.columns).items():
        for column in inputs:
            record = F.col(origin(column)) if origin(column) in traced.columns else None
            raw_id, seen_at = (record["raw_id"], record["seen_at"]) if record is not None else (F.lit(None), F.lit(None))
            entries.append(F.struct(F.lit(name).alias("column_name"), F.lit(column).alias("input_column"), as_text(wide, name).alias("value"),
                                    raw_id.cast("string").alias("raw_id"), seen_at.cast("timestamp").alias("seen_at")))
    if not entries:
        return spark.createDataFrame([], "entity_id string, column_name string, input_column string, value string, raw_id string, seen_at timestamp")
    return wide.select("entity_id", F.inline(F.array(*entries)))


def rule_branch_coverage(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Per device rule and branch of its CASE, how many profiled devices take the branch (``n_taken``), and for how many its condition
    holds at all (``n_true``), to find branches that no device takes or that earlier ones hide.

    The last branch is ELSE, also where a rule leaves it out; a rule that isn't a CASE has only that. All branches of all rules
    are counted in one pass over the devices.
    """
    catalog = Catalog(spark, base)
    rules = rule_sets(catalog).get(DEVICE, [])
    df = build_profile(catalog, dt, declared_sources(DEVICE, rules))
    validate_rules(df, rules, reserved=INVENTORY_COLUMNS)
    branches, counts = [], []
    for number, rule in enumerate(rules):
        conditions = case_conditions(spark, rule.expression)
        flags = [f"_{number}_{place}" for place in range(len(conditions))]
        df = df.withColumns({flag: F.coalesce(F.expr(c), F.lit(False)) for flag, c in zip(flags, conditions)})
        df = df.withColumn(rule.name, F.expr(rule.expression))
        open_ = F.lit(True)
        for flag, condition in zip([*flags, None], [*conditions, None]):
            taken = open_ if flag is None else open_ & F.col(flag)
            at = len(branches)
            counts += [F.count_if(taken).alias(f"taken_{at}"), F.count_if(taken if flag is None else F.col(flag)).alias(f"true_{at}")]
            branches.append((rule.name, flags.index(flag) + 1 if flag else len(flags) + 1, condition))
            if flag:
                open_ = open_ & ~F.col(flag)
    if not branches:
        return spark.createDataFrame([], "column_name string, branch int, condition string, n_taken long, n_true long")
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(branch).alias("branch"), F.lit(condition).cast("string").alias("condition"),
                              F.col(f"taken_{at}").alias("n_taken"), F.col(f"true_{at}").alias("n_true"))
                     for at, (name, branch, condition) in enumerate(branches)])
    return df.agg(*counts).select(F.inline(rows))


def source_loss_impact(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """What breaks if a source goes away: per source and attribute, each change of a result and how many profiled devices it befalls.

    The rules run again on the same profile with the source's columns empty, once per source and all in one pass over the
    devices. Devices stay, even those that only the lost source has records of.
    """
    catalog = Catalog(spark, base)
    rules = rule_sets(catalog).get(DEVICE, [])
    profile = build_profile(catalog, dt, declared_sources(DEVICE, rules))
    validate_rules(profile, rules, reserved=INVENTORY_COLUMNS)
    wide, changes = profile, []
    for number, source in enumerate((None, *SOURCES)):
        lost = {c: f"_kept_{c}" for c in profile.columns if source and c.startswith(f"{source}_")}
        if source and not lost:
            continue
        wide = wide.withColumnsRenamed(lost).withColumns({c: F.lit(None).cast(profile.schema[c].dataType) for c in lost})
        wide = apply_rules(wide, rules)
        wide = wide.withColumns({f"_{number}_{r.name}": as_text(wide, r.name) for r in rules})
        wide = wide.drop(*[r.name for r in rules], *lost).withColumnsRenamed({kept: c for c, kept in lost.items()})
        changes += [F.struct(F.lit(source).alias("source"), F.lit(r.name).alias("column_name"), F.col(f"_0_{r.name}").alias("value"),
                             F.col(f"_{number}_{r.name}").alias("value_without")) for r in rules if source]
    if not changes:
        return spark.createDataFrame([], "source string, column_name string, value string, value_without string, n_devices long")
    return (wide.select(F.inline(F.array(*changes))).where(~F.col("value").eqNullSafe(F.col("value_without")))
            .groupBy("source", "column_name", "value", "value_without").agg(F.count("*").alias("n_devices")))
