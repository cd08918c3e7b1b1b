"""Today's rules over the past, with what was known then."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import snapshot_midnight, wall_clock
from ..operators.link_events import LINK, event_rows, last_event, valid_events
from ..sources.devices import CHANGES, INVENTORY, RECORDS, RULES, SEEN_AT, SOURCES
from ..sources.intermediate import stored
from ..sources.tables import Catalog
from .enrichment import DEVICE, key_value_context


def as_it_stood(catalog: Catalog, dt: str) -> Catalog:
    """The tables as they stood at midnight of ``dt``: links that held then, and records refreshed before."""
    cutoff = snapshot_midnight(F.lit(dt))
    events = valid_events(event_rows(catalog(RECORDS), catalog(CHANGES)), SOURCES).where(wall_clock(F.col("at")) < cutoff)
    links = (events.groupBy(*LINK).agg(last_event().alias("last")).where("not last.dropped")
             .select("entity_id", F.col("source").alias("raw_table_name"), "raw_id"))
    records = {source: catalog(source).where(wall_clock(F.col(SEEN_AT[source])) < cutoff) for source in SOURCES}
    return Catalog(catalog.spark, **{INVENTORY: catalog(INVENTORY), RULES: catalog(RULES), RECORDS: links}, **records)


def context_replay(spark: SparkSession, base: str) -> DataFrame:
    """The device context of every inventory snapshot, as today's rules would have given it at midnight of its date.

    Backtests a change of the rules, and answers audits: nothing timed later shows. A snapshot whose date is no real one
    has no such midnight and gives no rows. Snapshots are replayed one after the other and stored, so a lost
    executor costs at most one of them, and only their dates reach the driver.
    """
    catalog = Catalog(spark, base)
    dates = catalog(INVENTORY).select("dt").distinct().where(snapshot_midnight(F.col("dt")).isNotNull()).orderBy("dt").collect()
    replayed = [stored(key_value_context(as_it_stood(catalog, dt), DEVICE, dt).select(F.lit(dt).alias("dt"), "entity_id", "column_name", "value"))
                for (dt,) in dates]
    empty = spark.createDataFrame([], "dt string, entity_id string, column_name string, value string")
    return reduce(DataFrame.unionByName, replayed) if replayed else empty
