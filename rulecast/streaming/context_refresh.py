"""Key-value business context kept current as link rows arrive.

Per micro-batch: the batch's valid links are appended to a link log; the
devices they name are recomputed from all links logged so far (only those
devices, against the static inventory, sources and rules) and their context
rows are written as the batch's partition of a context log. The context table
is, per (entity_id, column_name), the row of the latest batch that recomputed
that device: an upsert by key, resolved on read.

The link log is bucketed by a hash of the device id inside each batch's
partition, so a batch reads back only the buckets its devices fall in
(partition pruning) instead of the whole link history. The static sources are
reduced to their current records once per run and stored bucketed by a hash of
the raw id, so a batch reads only the buckets holding its devices' records
instead of scanning and re-reducing every source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import links as L
from ..plans.enrichment import DEVICE, key_value_context
from ..operators.records import current_records
from ..sources.devices import RECORDS, SOURCES
from ..sources.schemas import DEVICE_RECORD, SCHEMAS
from ..sources.tables import Catalog, read_table
from .common import compact, read_log, read_stream, run_root, run_until_caught_up, write_batch

LINK_ROWS = T.StructType([
    T.StructField("entity_id", T.StringType()),
    T.StructField("raw_id", T.StringType()),
    T.StructField("raw_table_name", T.StringType()),
])

CONTEXT_LOG = T.StructType([
    T.StructField("entity_id", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("value", T.StringType()),
])


# Hash buckets of the link log (by device) and of the staged sources (by raw id).
BUCKETS = 64


def bucket_of(key) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def stage_sources(spark: SparkSession, base: str, out_root: str) -> dict[str, str]:
    """Write each source's current records once, partitioned by raw-id bucket."""
    staged = {}
    for table, source in SOURCES.items():
        path = f"{out_root}/sources/{table}"
        # clustering rows by bucket first writes one file per bucket, not one per task and bucket
        (current_records(read_table(spark, base, table), source)
         .withColumn("bucket", bucket_of(F.col(source.id_column))).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(path))
        staged[table] = path
    return staged


LINK_LOG = T.StructType(list(LINK_ROWS.fields) + [T.StructField("bucket", T.IntegerType())])


def refresh_context(spark: SparkSession, base: str, out_root: str, dt: str | None = None,
                    max_files_per_trigger: int | None = None) -> None:
    stream = read_stream(spark, base, RECORDS, DEVICE_RECORD, max_files_per_trigger)
    links_log = f"{out_root}/links_log"
    staged = stage_sources(spark, base, out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = (L.valid_rows(batch, SOURCES).select("entity_id", "raw_id", "raw_table_name").distinct()
                 .withColumn("bucket", bucket_of(F.col("entity_id"))))
        (fresh.repartition("bucket").write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{links_log}/batch_id={batch_id}"))
        # at most BUCKETS values: the partitions this batch must read back
        buckets = [r[0] for r in fresh.select("bucket").distinct().collect()]
        seen = (read_log(spark, links_log, LINK_LOG)
                .where((F.col("batch_id") <= batch_id) & F.col("bucket").isin(buckets))
                .drop("batch_id", "bucket"))
        touched = fresh.select("entity_id").distinct()
        links = seen.join(touched, "entity_id", "left_semi")
        catalog = Catalog(spark, base).with_table(RECORDS, links)
        # at most BUCKETS values: the record buckets these devices' links point into
        record_buckets = [r[0] for r in links.select(bucket_of(F.col("raw_id"))).distinct().collect()]
        for table, path in staged.items():
            schema = T.StructType(list(SCHEMAS[table].fields) + [T.StructField("bucket", T.IntegerType())])
            catalog = catalog.with_table(table, spark.read.schema(schema).parquet(path)
                                         .where(F.col("bucket").isin(record_buckets)).drop("bucket"))
        write_batch(key_value_context(catalog, DEVICE, dt), f"{out_root}/context_log", batch_id)

    run_until_caught_up(stream, handle, f"{out_root}/_checkpoint")


def _newest_rows(log: DataFrame) -> DataFrame:
    """Per device, the rows of the latest batch that recomputed it."""
    newest = log.groupBy("entity_id").agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, ["entity_id", "batch_id"], "left_semi").select("entity_id", "column_name", "value")


def current_context(spark: SparkSession, out_root: str) -> DataFrame:
    return _newest_rows(read_log(spark, f"{out_root}/context_log", CONTEXT_LOG))


def compact_refresh(spark: SparkSession, out_root: str) -> None:
    """Fold both logs: links to one distinct set (still bucketed), context to the
    newest rows per device."""
    compact(spark, f"{out_root}/links_log", LINK_LOG, lambda log: log.drop("batch_id").distinct(), ("bucket",))
    compact(spark, f"{out_root}/context_log", CONTEXT_LOG, _newest_rows)


def streaming_context_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Stream device_record, refreshing touched devices' context per batch; return the table."""
    root = run_root(spark, "streaming_context_refresh")
    refresh_context(spark, base, root)
    return current_context(spark, root)
