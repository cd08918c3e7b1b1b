"""The published context as it stood when the scanner saw a device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.as_of import as_of, known_steps
from ..operators.links import distinct_links
from ..operators.records import current_records
from ..sources.devices import RECORDS, SOURCES, STORE
from ..sources.tables import read_table
from .enrichment import DEVICE


def scan_context_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Every scan of a linked device with the attributes the device was known by at that moment.

    Nothing published after the scan shows, so the rows suit audits and training data. Of what was published by then the
    newest snapshot's value counts, NULL included, and of that its last publication.
    """
    scans = (distinct_links(read_table(spark, base, RECORDS), ["scan_host"]).select("entity_id", "raw_id")
             .join(current_records(read_table(spark, base, "scan_host"), SOURCES["scan_host"]).select("raw_id", "last_scanned"), "raw_id"))
    facts = read_table(spark, base, STORE).where(F.col("entity_type") == DEVICE)
    steps = known_steps(facts, ["entity_id", "column_name"], "published_at", ["dt", "published_at"], ["value", "dt", "published_at"])
    return as_of(scans, "last_scanned", steps, "entity_id").select(
        "entity_id", "raw_id", "last_scanned", "column_name", "value", "dt", "published_at")
