"""What was known at a time: as-of joins against facts that are published, corrected and published late.

A fact has a time at which it became known and a rank, such as the snapshot it describes; of all that is
known, the highest rank counts. Per key this changes only when a higher-ranked fact becomes known. These steps
are worked out once, each with the time until which it holds. A question then meets the one step of every key
that holds at its time, by a plain join on the entity with a condition on time, so
an entity with very many questions can be split like in any other join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def known_steps(facts: DataFrame, key: Sequence[str], known_at: str, rank: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per ``key``, the fact that counts from ``known_from`` until before ``known_until`` (null: still).

    ``rank``: columns by which a fact outranks others, the first one first.
    """
    fact = F.struct(*rank, *[c for c in values if c not in rank])
    new = facts.groupBy(*key, F.col(known_at).alias("known_from")).agg(F.max(fact).alias("fact"))
    in_time = Window.partitionBy(*key).orderBy("known_from")
    counts = new.withColumn("fact", F.max("fact").over(in_time))
    before = counts.withColumn("_before", F.lag("fact").over(in_time))
    changed = before.where(F.col("_before").isNull() | (F.col("_before") != F.col("fact")))
    return changed.select(*key, "known_from", F.lead("known_from").over(in_time).alias("known_until"), *[F.col(f"fact.{c}").alias(c) for c in values])


def as_of(questions: DataFrame, asked_at: str, steps: DataFrame, on: str) -> DataFrame:
    """Every question with the facts of its ``on`` that counted at ``asked_at``; those without any are left out."""
    asked = F.col(asked_at)
    holds = (steps["known_from"] <= asked) & (steps["known_until"].isNull() | (steps["known_until"] > asked))
    return questions.join(steps, (questions[on] == steps[on]) & holds).drop(steps[on], "known_from", "known_until")
