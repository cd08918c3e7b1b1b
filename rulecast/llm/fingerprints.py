"""Order-sensitive document fingerprints: Order MinHash in DataFrame functions.

A text's k-mers are its pairs of neighbouring words, each numbered by its occurrence, so
repeats count. A hash deals them into SLOTS groups; each group keeps its two smallest and
hashes them in the order in which the text has them. Texts agree in a slot only if
they have the same k-mers there in the same order: the share of equal slots falls with edit
distance, also where only the order of passages differs.

All work is in built-in functions: one shuffle brings each document together with
the next, and everything after it stays within the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulecast.sources.tables import read_table

SLOTS = 64
#: A word, or part of one: longer runs without blanks are cut, so that unspaced scripts have k-mers too.
_WORD = r"\S{1,12}"
_EMPTY = "...."
#: Documents that one task puts in order, and the most ranges that ids are cut into.
RANGE_DOCS, MOST_RANGES = 1000, 4000


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``: SLOTS four-digit hexadecimal hashes of the text's ordered k-mers.

    A slot without k-mers is ``....``; a null or empty text has only those.
    """
    words, mers, runs, numbered, firsts = (f"_{name}_{x}" for x in ("words", "mers", "runs", "numbered", "firsts"))
    every = lambda array: F.sequence(F.lit(0), F.size(array) - 1)
    group = lambda x: F.shiftright(x["mer"], 58)
    df = (df.withColumn(words, F.transform(F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(_WORD), F.lit(0)),
                                           lambda w: F.xxhash64(w)))
          .withColumn(mers, F.zip_with(words, F.slice(words, 2, 2_000_000_000), lambda a, b: F.xxhash64(a, b)))
          .withColumn(mers, F.sort_array(F.transform(mers, lambda m, i: F.struct(m.alias("mer"), i.alias("place")))))
          .withColumn(runs, F.when(F.size(mers) > 0, F.filter(every(mers), lambda i: (i == 0) | (
              F.col(mers)[i]["mer"] != F.col(mers)[F.greatest(i - 1, F.lit(0))]["mer"]))).otherwise(F.array().cast("array<int>")))
          .withColumn(numbered, F.sort_array(F.flatten(F.zip_with(runs, F.slice(runs, 2, 2_000_000_000), lambda a, b: F.transform(
              F.sequence(a, F.coalesce(b, F.size(mers)) - 1),
              lambda i: F.struct(F.xxhash64(F.col(mers)[i]["mer"], i - a).alias("mer"), F.col(mers)[i]["place"].alias("place")))))))
          .withColumn(firsts, F.when(F.size(numbered) > 0, F.filter(every(numbered), lambda i: (i == 0) | (
              group(F.col(numbered)[i]) != group(F.col(numbered)[F.greatest(i - 1, F.lit(0))])))).otherwise(F.array().cast("array<int>"))))

    def slot(i: Column) -> Column:
        one, two = F.col(numbered)[i], F.get(F.col(numbered), i + 1)
        pair = (F.when(two.isNull() | (group(two) != group(one)), F.xxhash64(one["mer"]))
                .when(one["place"] < two["place"], F.xxhash64(one["mer"], two["mer"]))
                .otherwise(F.xxhash64(two["mer"], one["mer"])))
        return F.struct(group(one) + SLOTS // 2, F.right(F.hex(pair + F.lit(0)), F.lit(4)))

    filled = F.map_from_entries(F.transform(firsts, slot))
    joined = lambda slots: F.array_join(F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)),
                                                    lambda s: F.coalesce(slots[s], F.lit(_EMPTY))), "")
    # A lambda over an array of one evaluates the map once and not per slot.
    return df.withColumn(name, F.transform(F.array(filled), joined)[0]).drop(words, mers, runs, numbered, firsts)


def likeness(one: str, other: str) -> Column:
    """Share of equal slots among those that either fingerprint fills; 1 if both are of empty texts."""
    places = F.sequence(F.lit(1), F.lit(4 * SLOTS - 3), F.lit(4))
    at = lambda name, i: F.substring(F.col(name), i, F.lit(4))
    filled = F.size(F.filter(places, lambda i: (at(one, i) != _EMPTY) | (at(other, i) != _EMPTY)))
    equal = F.size(F.filter(places, lambda i: (at(one, i) == at(other, i)) & (at(one, i) != _EMPTY)))
    return F.when(F.col(one) == F.col(other), F.lit(1.0)).otherwise(equal / filled)


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text), and other columns likewise: each document with the following one in ``doc_id`` order.

    The last is followed by the first. Ids are cut into ranges of about as many documents;
    the first document of a range also goes, as a guest, to the end of the range before.
    Rows that share a ``doc_id`` follow in the order of their texts; a null id comes first.
    """
    others = [c for c in docs.columns if c != "doc_id"]
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    ranges = min(MOST_RANGES, -(-docs.count() // RANGE_DOCS))
    if not ranges:
        return docs.select("*", *(F.col(c).alias(f"next_{c}") for c in others))
    cuts = docs.select(key.alias("key")).agg(F.min("key"), F.percentile_approx(
        "key", [i / ranges for i in range(ranges)], 10 * MOST_RANGES)).first()
    bounds = F.lit(sorted({cuts[0], *cuts[1]}))
    place = F.size(F.filter(bounds, lambda b: b <= F.col("key")))
    before = F.when(F.col("range") > 1, F.col("range") - 1).otherwise(F.size(bounds))
    own = F.struct(F.col("range"), F.lit(0).alias("guest"))
    order = Window.partitionBy("range").orderBy("guest", "key", "text")
    return (docs.withColumn("key", key).withColumn("range", place)
            .withColumn("at", F.explode(F.when(F.array_contains(bounds, F.col("key")), F.array(
                own, F.struct(before.alias("range"), F.lit(1).alias("guest")))).otherwise(F.array(own))))
            .select("doc_id", "key", *others, "at.range", "at.guest")
            .select("doc_id", *others, "guest", *(F.lead(c).over(order).alias(f"next_{c}") for c in others))
            .where("guest = 0").drop("guest"))


def document_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, whose second half is replaced
    by the beginning of the next document, with their likeness and the likeness to the next document."""
    half = F.floor(F.col("n_chars") / 2).cast("int")
    texts = read_table(spark, location, "documents").select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = (with_next(with_fingerprint(texts, "text", "fingerprint")).withColumn("n_chars", F.length("text").cast("long"))
            .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                                           F.substring("next_text", F.lit(1), half)))
            .select("doc_id", "n_chars", "edited", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "next_fingerprint"))
    return with_fingerprint(docs, "edited", "edited_fingerprint").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))
