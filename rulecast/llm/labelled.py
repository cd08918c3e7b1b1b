"""Labelled documents for classifiers: the held-out fifth, and a bounded sample to learn from."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labelled documents that a classifier learns from at most; they fit in the driver's memory.
SAMPLE_DOCS = 8000
#: Bytes of their texts at most: documents from there on are left out of the sample.
SAMPLE_BYTES = 64 << 20


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = SAMPLE_DOCS,
                    most_bytes: int = SAMPLE_BYTES) -> pa.Table:
    """(text, label) of up to ``most`` labelled documents that aren't held out, spread evenly by a hash, and ``most_bytes`` of text."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .select("doc_id", F.col(label).cast("double").alias("label")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = docs.select("doc_id", "text")
    sizes = texts.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")).join(F.broadcast(chosen), "doc_id")
    # so few rows that one task orders them
    in_order = Window.orderBy(F.xxhash64("doc_id"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    fitting = sizes.withColumn("upto", F.sum("size").over(in_order)).where(F.col("upto") <= most_bytes).select("doc_id", "label").distinct()
    return texts.join(F.broadcast(fitting), "doc_id").select("text", "label").toArrow()
