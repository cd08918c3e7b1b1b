"""Raw source records as the enrichment sees them: one current row per id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import Source


def current_records(df: DataFrame, source: Source, with_versions: bool = False) -> DataFrame:
    """One row per id: the newest version when the source is versioned, else any
    copy (rows sharing an id are copies). The output is hash-partitioned by the
    id, which is exactly what the following join on the id needs."""
    rid = source.id_column
    if source.version_column is None:
        return df.dropDuplicates([rid])
    # One max_by per column (each takes the newest version's value, NULL included)
    # rather than one over a struct of all columns: Catalyst then prunes the
    # columns a job does not use all the way down to the scan.
    version = F.col(source.version_column)
    aggs = [F.max_by(F.col(c), version).alias(c) for c in df.columns if c != rid]
    if with_versions:
        aggs.append(F.count_distinct(source.version_column).alias("versions"))
    return df.groupBy(rid).agg(*aggs)
