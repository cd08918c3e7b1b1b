"""Secret scans: a random forest tells leaked credentials from look-alikes.

Candidates are unbroken runs of 16 or more key characters with a digit among them: keys and
tokens, but also card numbers, checksums and identifiers. Each is described by its
length, how often its characters change kind, how much of it are dictionary words,
the path it was found at, and the words next to it. A forest trained on labelled findings
then keeps the secrets.

Extraction, features, forest and redaction are DataFrame functions and Spark's own
machine learning, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulecast.sources.intermediate import stored
from rulecast.sources.tables import read_table

CANDIDATE = r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*[0-9])[A-Za-z0-9_+/=-]{16,}"
#: Words that placeholders, examples and identifiers are made of.
DICTIONARY = ("account", "admin", "build", "change", "client", "config", "data", "default", "demo", "dummy", "example",
              "fake", "file", "group", "here", "image", "insert", "local", "mock", "name", "number", "order", "page",
              "password", "placeholder", "project", "public", "release", "sample", "secret", "server", "session", "test",
              "token", "user", "value", "version", "your")
#: Labelled findings that the forest learns from at most.
SAMPLE_FINDINGS = 20_000
REDACTED = "[secret]"
#: Characters of context that are looked at on either side.
_BEFORE, _AFTER = 80, 40
_NUMBERS = ["length", "changes", "digits", "upper", "words", "kinds"]
_NAMES = ["directory", "word_before", "second_before", "word_after"]


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """(doc_id, path, number, value, before, after): every candidate of every whole text, numbered from 1."""
    values = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    around = F.split("text", CANDIDATE, -1)
    return (docs.where(F.col("text").rlike(CANDIDATE))
            .select(F.col("doc_id").cast("long"), F.col(path).cast("string").alias("path"), values.alias("values"), around.alias("around"))
            .select("doc_id", "path", "around", F.posexplode("values").alias("place", "value"))
            .select("doc_id", "path", (F.col("place") + 1).alias("number"), "value",
                    F.right(F.col("around")[F.col("place")], F.lit(_BEFORE)).alias("before"),
                    F.left(F.col("around")[F.col("place") + 1], F.lit(_AFTER)).alias("after")))


def with_features(findings: DataFrame) -> DataFrame:
    """Adds what the forest looks at; missing context counts as an empty word."""
    value, size = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    word = lambda text, pattern: F.lower(F.regexp_extract(F.coalesce(text, F.lit("")), pattern, 1))
    changes = r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]"
    known = F.array_join(F.regexp_extract_all(F.lower(value), F.lit("|".join(DICTIONARY)), F.lit(0)), "")
    return findings.select(
        "*", size.cast("double").alias("length"), share(changes).alias("changes"), share("[0-9]").alias("digits"),
        share("[A-Z]").alias("upper"), (F.length(known) / size).alias("words"),
        F.size(F.array_distinct(F.split(value, ""))).cast("double").alias("kinds"),
        word(F.col("path"), r"^([A-Za-z_./-]*)").alias("directory"),
        word(F.col("before"), r"([\p{L}_]+)[^\p{L}_]*$").alias("word_before"),
        word(F.col("before"), r"([\p{L}_]+)[^\p{L}_]+[\p{L}_]+[^\p{L}_]*$").alias("second_before"),
        word(F.col("after"), r"^[^\p{L}_]*([\p{L}_]+)").alias("word_after"))


def label_assignments(findings: DataFrame) -> DataFrame:
    """First labels, where no reviewed findings exist: a value that text assigns to a credential's name is a secret.

    Drops what this rule can't judge: mentions near a credential's name that aren't assignments.
    """
    named = F.lower("before").rlike(r"(token|secret|passw(or)?d|api.?key|access.?key|credential)")
    assigned = F.lower("before").rlike(r"(token|secret|passw(or)?d|api.?key|access.?key|credential)\w*[\"']?\s*[=:]\s*[\"']?$")
    return findings.withColumn("label", assigned.cast("double")).where(assigned | ~named)


def train_secret_forest(findings: DataFrame, most: int = SAMPLE_FINDINGS) -> PipelineModel | None:
    """A forest fitted to labelled ``findings`` (candidates' columns and ``label``, 1 for a secret).

    Takes up to ``most`` of them, spread evenly by a hash. None if they have no two labels.
    """
    order = F.xxhash64("doc_id", "number", "value")
    sample = stored(with_features(findings.where(F.col("label").isNotNull())
                                  .orderBy(order, "doc_id", "number", "value").limit(most)))
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=30, maxDepth=6, seed=1)
    return Pipeline(stages=[FeatureHasher(inputCols=_NAMES, outputCol="context", numFeatures=128),
                            VectorAssembler(inputCols=[*_NUMBERS, "context"], outputCol="features"), forest]).fit(sample)


def find_secrets(docs: DataFrame, model: PipelineModel | None = None, path: str = "source") -> DataFrame:
    """(doc_id, number, value, probability, is_secret) of every candidate in ``docs``.

    Without a ``model``, one is trained on the documents' own assignments; if these teach
    nothing, the assignments themselves are the secrets. Null and empty texts have no candidates.
    """
    found = stored(candidates(docs, path))
    if model is None:
        labelled = label_assignments(found)
        model = train_secret_forest(labelled)
        if model is None:
            chance: Column = F.coalesce("label", F.lit(0.0))
            return labelled.select("doc_id", "number", "value", chance.alias("probability"), (chance >= 0.5).alias("is_secret"))
    chance = vector_to_array("probability")[1]
    return (model.transform(with_features(found))
            .select("doc_id", "number", "value", chance.alias("probability"), (chance >= 0.5).alias("is_secret")))


def redact_secrets(docs: DataFrame, model: PipelineModel | None = None, path: str = "source") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by REDACTED; all rows and columns stay."""
    secrets = stored(find_secrets(docs, model, path).where("is_secret").groupBy("doc_id")
                     .agg(F.collect_set("value").alias("_secrets")))
    may_have = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    ids = secrets.select(F.col("doc_id").alias("_id"), F.sort_array("_secrets", asc=False).alias("_secrets"))
    cleaned = F.aggregate("_secrets", F.col("text"), lambda text, secret: F.replace(text, secret, F.lit(REDACTED)))
    dirty = (docs.where(may_have).join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
             .withColumn("text", F.coalesce(cleaned, "text")).drop("_id", "_secrets"))
    return docs.where(~may_have).unionByName(dirty)


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Every candidate in the documents with its probability of being a secret; the values stay hidden."""
    return (find_secrets(read_table(spark, location, "documents"))
            .select("doc_id", "number", "is_secret", "probability", F.length("value").alias("length"),
                    F.sha2("value", 256).alias("value_sha256")))
