"""From raw documents to training sequences, in five stages.

Toxic documents go, one document of each group of near duplicates stays, secrets are
redacted, sources are mixed by weight, and what the mix takes is packed into sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulecast.llm.labelled import labelled_sample
from rulecast.llm.mixing import Mix
from rulecast.llm.near_duplicates import near_duplicates
from rulecast.llm.packing import pack_sequences, with_checksums
from rulecast.llm.secrets import redact_secrets
from rulecast.llm.toxicity import score_toxicity, train_toxicity
from rulecast.sources.intermediate import new_folder, stored
from rulecast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, judged by the labels of ``sf_dir``."""
    labelled = labelled_sample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), "toxic")
    return score_toxicity(docs, train_toxicity(labelled), keep=True).where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the row with the smallest id; rows may repeat or share an id."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_row")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first).select("_row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the secrets in their texts."""
    return redact_secrets(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, to the nearest whole copy."""
    taken = (Mix(docs).taken().where("size > 0").groupBy(F.col("doc_id").alias("_id"))
             .agg((F.sum("taken") / F.sum("size")).alias("_times")))
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.round("_times").cast("int"))))
            .select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the training sequences, with the checksums of their token ids."""
    return with_checksums(pack_sequences(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_by_weight),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents of ``sf_dir``; each one's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_folder(spark)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
