"""Audits of the merged profile, the raw sources and the derived attributes,
plus sizing estimates and rule previews.

Each job reads only the tables it needs and keeps the work keyed so that no
group is gathered whole: per-device figures are pre-aggregated map-side, and
per-record work is keyed on (source, raw_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import classifiers as C
from ..functions.time import snapshot_midnight, wall_clock, whole_units_between
from ..operators import links as L
from ..operators.inventory import latest_dt, snapshot
from ..operators.records import current_records
from ..operators.reshape import unpivot_context
from ..operators.rules import apply_rules, validate_rules
from ..sources.devices import INVENTORY, INVENTORY_COLUMNS, RECORDS, SEEN_AT, SOURCES
from ..sources.tables import Catalog, read_table
from .enrichment import DEVICE, build_profile, consumer_rows, key_value_context, rule_sets, declared_sources


def _domain_key(domain: Column) -> Column:
    """Directory domain trimmed and upper-cased; UNKNOWN when NULL or 'NULL'."""
    k = F.upper(F.trim(domain))
    return F.when(domain.isNull() | (k == F.lit("NULL")), F.lit("UNKNOWN")).otherwise(k)


def attribute_distribution(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Profiled devices per value of each device attribute."""
    kv = key_value_context(Catalog(spark, base), DEVICE, dt)
    return kv.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_entities"))


def attribute_distribution_by_domain(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Published devices per directory domain, device type and criticality."""
    cv = consumer_rows(Catalog(spark, base), dt)
    return cv.groupBy(_domain_key(F.col("domain")).alias("domain_key"), "device_type", "criticality").agg(
        F.count(F.lit(1)).alias("n_devices"))


def managed_coverage_by_domain(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Per directory domain, the share of published devices reporting through the agent."""
    cv = consumer_rows(Catalog(spark, base), dt)
    return (
        cv.groupBy(_domain_key(F.col("domain")).alias("domain_key"))
        .agg(F.count(F.lit(1)).alias("n_devices"),
             F.count(F.when(F.col("agent_status") == "Managed", 1)).alias("n_managed"))
        .withColumn("share", F.col("n_managed") / F.col("n_devices"))
    )


def unclassified_devices(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Profiled devices the device_type rule leaves as Other, with their OS texts."""
    p = build_profile(Catalog(spark, base), dt, ["cmdb_asset", "scan_host"])
    return p.where(C.device_type(F.col("cmdb_asset_os")) == F.lit("Other")).select(
        "entity_id", F.col(f"{INVENTORY}_host_name").alias("host_name"),
        F.col("cmdb_asset_os").alias("cmdb_os"), F.col("scan_host_os").alias("scan_os"))


def os_text_variants(spark: SparkSession, base: str) -> DataFrame:
    """OS texts that differ only in case or surrounding blanks."""
    cmdb = current_records(read_table(spark, base, "cmdb_asset"), SOURCES["cmdb_asset"]).select("os")
    scan = read_table(spark, base, "scan_host").distinct().select("os")
    texts = cmdb.unionByName(scan).where(F.col("os").isNotNull() & (F.col("os") != F.lit(C.NULL_MARKER)))
    return (
        texts.groupBy(F.lower(F.trim(F.col("os"))).alias("form"))
        .agg(F.array_sort(F.collect_set("os")).alias("variants"), F.count(F.lit(1)).alias("n_records"))
        .where(F.size("variants") >= 2)
    )


def null_marker_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per text column of the raw inputs: real NULLs, 'NULL' markers, blank padding."""
    parts = []
    for table in (INVENTORY, RECORDS, *SOURCES):
        df = read_table(spark, base, table)
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for c in cols:
            v = F.col(c)
            aggs += [
                F.count(F.when(v.isNull(), 1)).alias(f"{c}__null"),
                F.count(F.when(v == F.lit(C.NULL_MARKER), 1)).alias(f"{c}__marker"),
                F.count(F.when(v.startswith(" ") | v.endswith(" "), 1)).alias(f"{c}__padded"),
            ]
        wide = df.agg(*aggs)
        stacked = ", ".join(f"'{c}', `{c}__null`, `{c}__marker`, `{c}__padded`" for c in cols)
        parts.append(wide.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(cols)}, {stacked}) AS (column_name, n_null, n_marker, n_padded)",
            "n_rows",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "n_rows", "n_null", "n_marker", "n_padded")


def profile_completeness(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """For every profile column: profiled devices, devices with a value, and 'NULL' markers."""
    p = build_profile(Catalog(spark, base), dt)
    cols = [f for f in p.schema.fields if f.name != "entity_id"]
    aggs = [F.count(F.lit(1)).alias("n_profiled")]
    for f in cols:
        aggs.append(F.count(F.col(f.name)).alias(f"{f.name}__present"))
        marker = (F.count(F.when(F.col(f.name) == F.lit(C.NULL_MARKER), 1))
                  if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint"))
        aggs.append(marker.alias(f"{f.name}__marker"))
    stacked = ", ".join(f"'{f.name}', `{f.name}__present`, `{f.name}__marker`" for f in cols)
    return p.agg(*aggs).selectExpr(
        f"stack({len(cols)}, {stacked}) AS (column_name, n_present, n_marker)", "n_profiled",
    ).select("column_name", "n_profiled", "n_present", "n_marker")


def serial_shared_assets(spark: SparkSession, base: str) -> DataFrame:
    """Serials carried by several current CMDB assets, with the devices linked to them."""
    assets = current_records(read_table(spark, base, "cmdb_asset"), SOURCES["cmdb_asset"])
    serial = C.present(F.trim(F.col("serial_number")))
    held = assets.select(serial.alias("serial_number"), "raw_id").where(F.col("serial_number").isNotNull())
    shared = held.groupBy("serial_number").agg(F.count_distinct("raw_id").alias("n_assets")).where(
        F.col("n_assets") >= 2)
    links = L.distinct_links(read_table(spark, base, RECORDS), SOURCES).where(F.col("source") == "cmdb_asset")
    owners = held.join(shared.select("serial_number"), "serial_number", "left_semi").join(
        links.select("raw_id", "entity_id"), "raw_id")
    n_entities = owners.groupBy("serial_number").agg(F.count_distinct("entity_id").alias("n_entities"))
    return shared.join(n_entities, "serial_number", "left").select(
        "serial_number", "n_assets", F.coalesce("n_entities", F.lit(0)).alias("n_entities"))


def package_device_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per installed package name: reports listing it and distinct versions (entries)."""
    reports = read_table(spark, base, "agent_report").select(
        "raw_id", F.explode(F.array_distinct("installed")).alias("entry"))
    reports = reports.where(F.col("entry").isNotNull())
    per = reports.select(F.substring_index("entry", "=", 1).alias("package"), "raw_id", "entry")
    return per.groupBy("package").agg(
        F.count_distinct("raw_id").alias("n_reports"), F.count_distinct("entry").alias("n_entries"))


def _record_times(catalog: Catalog) -> DataFrame:
    """(source, raw_id, seen_at): when each existing record was last refreshed."""
    parts = []
    for t, src in SOURCES.items():
        parts.append(catalog(t).groupBy(F.col(src.id_column).alias("raw_id")).agg(
            F.max(SEEN_AT[t]).alias("seen_at")).select(F.lit(t).alias("source"), "raw_id", "seen_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stale_records(spark: SparkSession, base: str, dt: str | None = None, max_age_days: int = 90) -> DataFrame:
    """Linked records of profiled devices not refreshed for over ``max_age_days``
    before midnight of the snapshot date."""
    inv = read_table(spark, base, INVENTORY)
    the_dt = F.lit(dt) if dt is not None else latest_dt(inv)
    links = L.distinct_links(read_table(spark, base, RECORDS), SOURCES)
    age = whole_units_between(wall_clock(F.col("seen_at")), snapshot_midnight(the_dt), 86400)
    aged = (
        links.join(_record_times(Catalog(spark, base)), ["source", "raw_id"])
        .withColumn("age_days", age)
        .where(F.col("age_days") > F.lit(max_age_days))
    )
    devices = snapshot(inv, dt).select("entity_id")
    return aged.join(devices, "entity_id", "left_semi").select("entity_id", "source", "raw_id", "seen_at", "age_days")


def conflicting_source_values(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Where a device's linked records in one source disagree on a text column,
    with the count of distinct values and the one the profile keeps."""
    links = L.distinct_links(read_table(spark, base, RECORDS), SOURCES)
    parts = []
    for t in ("cmdb_asset", "scan_host"):
        src = SOURCES[t]
        recs = current_records(read_table(spark, base, t), src)
        texts = [f.name for f in recs.schema.fields
                 if isinstance(f.dataType, T.StringType) and f.name != src.id_column]
        linked = links.where(F.col("source") == t).join(recs, "raw_id")
        kv = unpivot_context(linked, texts, key=["entity_id", "raw_id"])
        parts.append(kv.where(F.col("value").isNotNull()).select(F.lit(t).alias("source"), *kv.columns))
    rows = parts[0].unionByName(parts[1])
    per = rows.groupBy("entity_id", "source", "column_name").agg(
        F.count_distinct("value").alias("n_values"), F.min_by("value", "raw_id").alias("chosen"))
    devices = build_profile(Catalog(spark, base), dt, []).select("entity_id")
    return per.where(F.col("n_values") >= 2).join(devices, "entity_id", "left_semi")


def changed_entities(catalog: Catalog, since: Column) -> DataFrame:
    """Devices with a link made, or a linked record refreshed, at or after the wall-clock time ``since``."""
    relinked = L.valid_rows(catalog(RECORDS), SOURCES).where(wall_clock(F.col("linked_at")) >= since).select("entity_id")
    refreshed = (L.distinct_links(catalog(RECORDS), SOURCES).join(_record_times(catalog), ["source", "raw_id"])
                 .where(wall_clock(F.col("seen_at")) >= since).select("entity_id"))
    return relinked.unionByName(refreshed).distinct()


def changed_entity_profiles(spark: SparkSession, base: str, dt: str | None = None, since: str | None = None) -> DataFrame:
    """Profile rows of devices whose links or linked records changed at or after
    ``since`` (default midnight of the snapshot date), for merging into a stored profile."""
    catalog = Catalog(spark, base)
    the_dt = F.lit(dt) if dt is not None else latest_dt(catalog(INVENTORY))
    since_ts = F.lit(since).cast("timestamp_ntz") if since is not None else snapshot_midnight(the_dt)
    return build_profile(catalog, dt).join(changed_entities(catalog, since_ts), "entity_id", "left_semi")


def approx_link_fanout_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of distinct links per device (rank error
    1/accuracy), with the exact device count and maximum."""
    fanout = L.distinct_links(read_table(spark, base, RECORDS), SOURCES).groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n_links"))
    q = F.percentile_approx("n_links", [0.5, 0.9, 0.99], accuracy)
    return fanout.agg(F.count(F.lit(1)).alias("n_entities"), q.alias("_q"), F.max("n_links").alias("max_links")).select(
        "n_entities", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), "max_links")


# Text column holding the operating system in each raw source.
OS_COLUMN = {"cmdb_asset": "os", "scan_host": "os", "agent_report": "os_version"}


def approx_distinct_os(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct operating-system texts per raw source (always three rows)."""
    parts = []
    for t, c in OS_COLUMN.items():
        parts.append(read_table(spark, base, t).agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).cast("double").alias("est_distinct"),
        ).select(F.lit(t).alias("source"), "est_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", F.coalesce("est_distinct", F.lit(0.0)).alias("est_distinct"))


def sample_entities(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each entity independently with probability ``fraction``.

    The draw is a hash of (seed, entity id), so the same seed and inputs give
    the same sample under any partitioning, and links and inventory rows of one
    device are kept or dropped together.
    """
    u = F.xxhash64(F.lit(seed), F.col("entity_id")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))
    return df.where(u < F.lit(fraction))


def rule_preview_sample(spark: SparkSession, base: str, dt: str | None = None,
                        fraction: float = 0.05, seed: int = 7) -> DataFrame:
    """Device rule results on a random sample of profiled devices: the sample's size and,
    per value, the share of sampled devices with it. Sampling happens on the links and the
    inventory, before any record is merged, so a preview costs about ``fraction``
    of a full run."""
    catalog = Catalog(spark, base)
    sampled = catalog.with_table(RECORDS, sample_entities(catalog(RECORDS).where(F.col("entity_id").isNotNull()), fraction, seed))
    # the newest snapshot of the whole inventory: a small sample may hold none of its devices
    inventory = catalog(INVENTORY)
    rows = inventory.where(F.col("dt") == (F.lit(dt) if dt is not None else latest_dt(inventory)))
    sampled = sampled.with_table(INVENTORY, sample_entities(rows, fraction, seed))
    rules = rule_sets(catalog).get(DEVICE, [])
    profile = build_profile(sampled, dt, declared_sources(DEVICE, rules))
    validate_rules(profile, rules, reserved=INVENTORY_COLUMNS)
    kv = unpivot_context(apply_rules(profile, rules), [r.name for r in rules])
    counts = kv.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # every sampled device has one row per rule, so a rule's counts sum to the sample size
    size = F.sum("n").over(Window.partitionBy("column_name"))
    return counts.select("column_name", "value", size.alias("n_sampled"), (F.col("n") / size).alias("share"))


def context_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Consumer view of every inventory snapshot in one plan: the merged records do
    not depend on the snapshot, so they are built once and joined to all of them."""
    return consumer_rows(Catalog(spark, base), every_snapshot=True)


def source_freshness(spark: SparkSession, base: str, dt: str | None = None, accuracy: int = 10000) -> DataFrame:
    """Per raw source, how old its current records are at midnight of snapshot ``dt``
    (default the newest): record counts, how many a valid link reaches, and the
    median, 90th percentile (rank error 1/accuracy) and maximum age in days.

    Quantiles come from mergeable sketches, so a source holding most of the
    records is summarised map-side rather than gathered in one task.
    """
    inv = read_table(spark, base, INVENTORY)
    the_dt = F.lit(dt) if dt is not None else latest_dt(inv)
    linked = L.distinct_links(read_table(spark, base, RECORDS), SOURCES).select(
        "source", "raw_id", F.lit(True).alias("_linked")).distinct()
    ages = _record_times(Catalog(spark, base)).join(linked, ["source", "raw_id"], "left").withColumn(
        "age_days", whole_units_between(wall_clock(F.col("seen_at")), snapshot_midnight(the_dt), 86400))
    q = F.percentile_approx("age_days", [0.5, 0.9], accuracy)
    return ages.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("_linked").alias("n_linked"),
        q.alias("_q"),
        F.max("age_days").alias("max_age_days"),
    ).select("source", "n_records", "n_linked", F.col("_q")[0].alias("p50_age_days"),
             F.col("_q")[1].alias("p90_age_days"), "max_age_days")
