"""Personal data in texts: e-mail and network addresses, card and phone numbers.

Strict patterns with their checks (card checksums, address parts, numbers of digits) find what is written by
the book. Generous patterns also propose what people write otherwise: "jo (at) mail dot org", phone
numbers without a country code, digits in unusual groups; their spans may overlap each other. Boosted trees judge
these proposals by their format and the words around them. They learn from strict finds, as examples, and from proposals
that fail a check, such as checksums and version numbers. What marks a strict find for certain, like the plus of a
phone number, is hidden from them, so that they know the rest of its looks without it.

Each kind has a threshold of its own, set on examples that the trees haven't seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulecast.sources.intermediate import stored
from rulecast.sources.tables import read_table

from .words import buffers

KINDS = ("email", "ip", "card", "phone")
#: Strictly, an e-mail address has these characters before its @, and this after it.
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_AT, _DOT = r"\s?[\[({]\s?(?:at|@)\s?[\])}]\s?|\sat\s|@", r"\s?[\[({]\s?(?:dot|\.)\s?[\])}]\s?|\sdot\s|\."
#: What may be personal data of each kind, however it is written.
GENEROUS = {
    "email": re.compile(rf"(?<![\w.%+-])[\w.%+-]{{1,64}}(?:{_AT})[\w-]{{1,63}}(?:(?:{_DOT})[\w-]{{2,63}}){{1,4}}", re.I),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?:(?:\.|\s?\[\.\]\s?)[0-9]{1,3}){3}(?![\w]|\.[0-9])"),
    "card": re.compile(r"(?<![\w.])[0-9](?:[\x20./_-]{0,2}[0-9]){12,18}(?![\w]|\.[0-9])"),
    "phone": re.compile(r"(?<![\w.+])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[\x20()./-]{1,2}[0-9]{2,5}){1,4}(?![\w]|\.[0-9])"),
}
#: The share of the examples that sets the thresholds, and the steps from 0 to 1 that a threshold may take.
CALIBRATION, STEPS = 0.3, 1000
#: Of the proposals that reach a kind's threshold, so many must be right.
PRECISION = 0.98
TREES, DEPTH = 15, 4
#: Characters of context looked at on either side.
_AROUND = 40
_NUMBERS = ["length", "digits", "groups", "longest", "letters", "blanks", "checksum", "largest"]
_NAMES = ["kind", "shape", "word_before", "word_after"]
_SPAN = "kind: int, begin: long, end: long"
_FOUND = (f"row long, base array<struct<{_SPAN}>>, proposed array<struct<{_SPAN}, label: double, length: double, digits: double, groups: double, "
          "longest: double, letters: double, blanks: double, checksum: double, largest: double, shape: string, word_before: string, word_after: string>>")
_LAST_WORD, _FIRST_WORD = re.compile(r"([^\W\d_]+)[\W\d_]*$"), re.compile(r"^[\W\d_]*([^\W\d_]+)")


def luhn(digits: str) -> bool:
    """Whether the digits end in their own check digit, as card numbers do."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        host = _HOST.match(text, at + 1) if begin < at else None
        if host:
            yield begin, host.end()
        done = host.end() if host else at + 1
        at = text.find("@", done)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for m in _DOTTED.finditer(text):
        parts, begin = m.group().split("."), m.start()
        for i in range(0, len(parts) - 3, 4):
            own = parts[i:i + 4]
            end = begin + sum(map(len, own)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in own):
                yield begin, end
            begin = end + 1


def _numbers(pattern: re.Pattern, text: str, least: int, most: int, check: bool = False) -> Iterator[tuple[int, int]]:
    for m in pattern.finditer(text):
        digits = "".join(re.findall("[0-9]+", m.group()))
        if least <= len(digits) <= most and (not check or luhn(digits)):
            yield m.span()


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, begin, end) of the strict finds, ordered by begin, then kind: addresses at named hosts; four numbers up to
    255; 14 to 19 digits that end in their check digit; 10 to 15 digits after a plus. Of each kind they don't overlap."""
    every = _emails(text), _addresses(text), _numbers(_CARD, text, 14, 19, check=True), _numbers(_PHONE, text, 10, 15)
    return sorted(((kind, *span) for kind, spans in enumerate(every) for span in spans), key=lambda s: (s[1], s[0]))


def _proposals(text: str, base: list[tuple[int, int, int]]) -> list[dict]:
    """The generous finds as the trees see them. ``label``: 1 within a strict find of the kind, 0 if a check fails
    or another kind's strict find has it, else null."""
    out = []
    for number, kind in enumerate(KINDS):
        for m in GENEROUS[kind].finditer(text):
            begin, end = m.span()
            span = m.group()
            parts = re.findall("[0-9]+", span)
            digits = "".join(parts)
            over = [k for k, a, b in base if a < end and begin < b]
            failed = {"email": False, "ip": any(int(p) > 255 for p in parts), "card": not luhn(digits) if digits else True,
                      "phone": not 7 <= len(digits) <= 15}[kind]
            before, after = _LAST_WORD.search(text[max(0, begin - _AROUND):begin]), _FIRST_WORD.search(text[end:end + _AROUND])
            out.append({
                "kind": number, "begin": begin, "end": end, "label": 1.0 if number in over else 0.0 if over or failed else None,
                "length": float(len(span)), "digits": float(len(digits)), "groups": float(len(parts)),
                "longest": float(max(map(len, parts), default=0)), "letters": float(sum(map(str.isalpha, span))),
                "blanks": float(span.count(" ")), "checksum": float(luhn(digits)) if digits else 0.0,
                "largest": float(max((int(p) for p in parts if len(p) < 6), default=0)),
                "shape": re.sub(r"\d+", "9", re.sub(r"[^\W\d_]+", "a", span))[:24],
                "word_before": before.group(1).lower() if before else "", "word_after": after.group(1).lower() if after else ""})
    return out


def find_candidates(rows: DataFrame) -> DataFrame:
    """Strict finds (``base``) and proposals of each row (``row``, ``text``) of whole texts."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in buffers(batch["text"]):
                raw, out = data.tobytes(), []
                for row, a, b in zip(batch["row"].slice(rows.start, rows.stop - rows.start).to_pylist(), offsets[:-1], offsets[1:]):
                    text = raw[a:b].decode("utf-8", "replace")
                    base = strict_spans(text)
                    spans = [dict(zip(("kind", "begin", "end"), s)) for s in base]
                    out.append({"row": row, "base": spans, "proposed": _proposals(text, base)})
                yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("row", pa.int64())] + [(name, pa.list_(pa.struct(
        [("kind", pa.int32()), ("begin", pa.int64()), ("end", pa.int64()), *extra]))) for name, extra in (
            ("base", []), ("proposed", [(c, pa.float64()) for c in ("label", *_NUMBERS)] + [(c, pa.string()) for c in _NAMES[1:]]))])
    return rows.select("row", "text").mapInArrow(found, _FOUND)


def _chance() -> Column:
    return vector_to_array("probability")[1]


def train_judge(proposals: DataFrame, precision: float = PRECISION) -> tuple[PipelineModel, Mapping[int, float]] | None:
    """Boosted trees fitted to the labelled proposals, and each kind's threshold.

    Proposals that look the same to the trees are one example that counts as many times. A share of all examples, chosen by a hash of
    their looks, sets the thresholds, and the trees learn from all others. A kind without examples on either side gets no
    threshold, so none of its proposals are taken. None if there are no two labels to learn from.
    """
    looks = [*_NAMES, *_NUMBERS]
    examples = stored(proposals.where(F.col("label").isNotNull()).withColumn("kind", F.col("kind").cast("string"))
                      .groupBy("label", *looks).agg(F.count("*").cast("double").alias("times"))
                      .withColumn("_held", F.pmod(F.xxhash64(*looks), F.lit(1000)) < 1000 * CALIBRATION))
    learnt = examples.where("NOT _held")
    if learnt.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(labelCol="label", featuresCol="features", weightCol="times", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1)
    model = Pipeline(stages=[FeatureHasher(inputCols=_NAMES, outputCol="context", numFeatures=256),
                             VectorAssembler(inputCols=[*_NUMBERS, "context"], outputCol="features"), trees]).fit(learnt)
    judged = (model.transform(examples.where("_held")).groupBy("kind", F.floor(_chance() * STEPS).alias("step"))
              .agg(F.sum(F.col("label") * F.col("times")).alias("right"), F.sum("times").alias("total")).collect())
    thresholds = {}
    for kind in range(len(KINDS)):
        right = total = 0
        for r in sorted((r for r in judged if r["kind"] == str(kind)), key=lambda r: -r["step"]):
            right, total = right + r["right"], total + r["total"]
            if 2 * r["step"] >= STEPS and right >= precision * total:
                thresholds[kind] = r["step"] / STEPS
    return model, thresholds


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base``, the strict finds, and ``spans``, these and the proposals that the trees accept.

    Both are arrays of (kind, begin, end), in characters with an exclusive end; ``kind`` counts KINDS from 0; ordered by begin, then
    kind. An accepted proposal that lies within a span already found adds nothing. A null or empty text has no
    spans. All rows stay, repeated ones and null ids too, and so do their columns, except those with the results' names.
    """
    rows = stored(docs.drop("base", "spans").withColumn("_row", F.monotonically_increasing_id()))
    found = stored(find_candidates(rows.select(F.col("_row").alias("row"), "text")))
    proposals = found.select("row", F.explode("proposed").alias("p")).select("row", "p.*")
    judge = train_judge(proposals)
    results = found.select("row", "base", F.col("base").alias("spans"))
    if judge and judge[1]:
        model, thresholds = judge
        least = F.create_map(*[F.lit(x) for kind, chance in thresholds.items() for x in (str(kind), chance)])
        open_ones = proposals.where(F.col("label").isNull()).withColumn("kind", F.col("kind").cast("string"))
        span = F.struct(F.col("kind").cast("int").alias("kind"), "begin", "end")
        accepted = (model.transform(open_ones).where(_chance() >= F.try_element_at(least, F.col("kind")))
                    .groupBy("row").agg(F.collect_set(span).alias("added")))
        by_place = lambda a, b: F.when(a["begin"] != b["begin"], F.sign(a["begin"] - b["begin"])).when(
            a["kind"] != b["kind"], F.sign(a["kind"] - b["kind"])).otherwise(F.sign(a["end"] - b["end"])).cast("int")
        results = (found.select("row", "base").join(accepted, "row", "left")
                   .select("row", "base", F.when(F.col("added").isNull(), F.col("base"))
                           .otherwise(F.array_sort(F.array_union("base", "added"), by_place)).alias("spans")))
    return rows.join(results.withColumnRenamed("row", "_row"), "_row").drop("_row")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; overlapping spans count as the first of them."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def hide(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.greatest(span["begin"] - done["at"], F.lit(0)).cast("int"))
        mark = F.when(span["begin"] >= done["at"], F.element_at(names, span["kind"] + 1)).otherwise("")
        return F.struct(F.concat(done["text"], gap, mark).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    hidden = F.aggregate("spans", start, hide, lambda done: F.concat(done["text"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.length("text"))))
    own = {"base": "_own_base", "spans": "_own_spans"}
    found = find_personal_data(docs.withColumnsRenamed(own))
    return (found.withColumn("text", F.when(F.size("spans") > 0, hidden).otherwise(F.col("text"))).drop(*own)
            .withColumnsRenamed({v: k for k, v in own.items()}).select(*docs.columns))


def _listed(spans: str) -> Column:
    """Spans as kind:begin:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["begin"], s["end"])), ",")


def document_personal_data(spark: SparkSession, location: str) -> DataFrame:
    """The personal data in every document: strict finds by kind, their checksum, and all spans."""
    found = find_personal_data(read_table(spark, location, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}") for number, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
