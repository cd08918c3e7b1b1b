"""Periodic runs, whitening and personal data, over small rows made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rulecast.llm import personal_data, runs, whitening

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words):
    """Every run, by trying each period over the whole text."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_every_period_tried(spark):
    rng, texts = random.Random(5), [None, "", " \n ", "one", "la " * 3000, "\x1cA a " * 9, "é è " * 20 + "x", "A a " * 3]
    for _ in range(400):
        words = [rng.choice("abc") for _ in range(rng.randrange(60))]
        start, period = rng.randrange(len(words) + 1), rng.randrange(1, 12)
        tail = words[start:start + period]
        texts.append(rng.choice(" \t\n").join(words[:start] + tail * rng.randrange(6) + ["end"] * rng.randrange(2)))
    rows = [(i % 390, t, "clash", i) for i, t in enumerate(texts)]  # ids repeat
    got = runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed int")).collect()
    want = []
    for doc_id, text, _, _ in rows:
        words = WORDS.findall(text or "")
        found = all_runs(words)
        gone = {i for s, length, p in found for i in range(s + p, s + length)}
        want.append((doc_id, found, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in got) == sorted(want)


def test_run_summary(spark):
    text = "x " + "a b c " * 5 + "y " + "d e " * 7 + "d z"  # both 15 words long
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, two = sorted(runs.run_summary(runs.periodic_runs(docs)).collect())
    assert one[:6] == (1, 2, 1, 15, 3, 5000) and two[:6] == (2, 0, None, None, None, None)
    assert two["runs_sha256"] == two["collapsed_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert runs.run_summary(runs.periodic_runs(docs.limit(0))).count() == 0


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(1).normal(size=(300, 20)) * np.logspace(0, -5, 20), np.vstack([np.eye(9)] * 3),
    np.kron(np.eye(3), np.random.default_rng(2).normal(size=(9, 3))), np.random.default_rng(3).normal(size=(4, 12)), np.ones((5, 1))],
    ids=["graded", "equal values", "equal blocks", "few rows", "one column"])
def test_singular_values_and_directions(matrix):
    r = np.zeros((matrix.shape[1],) * 2)
    triangle = np.linalg.qr(matrix, mode="r")
    r[:len(triangle)] = triangle
    diagonal, above, v = whitening.bidiagonal(r)
    squares = whitening.squared_singular_values(diagonal, above)
    true = np.linalg.svd(matrix, compute_uv=False)
    assert np.allclose(np.sqrt(squares[:len(true)]), true, rtol=1e-9, atol=1e-14 * true[0])
    kept = squares[squares > squares[0] * 1e-24]
    z = v @ whitening.singular_directions(diagonal, above, kept)
    assert np.abs(z.T @ z - np.eye(len(kept))).max() < 1e-10
    assert np.abs(matrix.T @ (matrix @ z) - z * kept).max() < 1e-12 * squares[0]


@pytest.mark.parametrize("kind", ["bigint", "float"])
def test_whitened_vectors(spark, kind):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6)) * 50).astype(np.int64) + 1_000_000
    x[:30] = x[0]  # rows that repeat
    number = int if kind == "bigint" else float
    rows = [(i, [number(c) for c in row], "clash") for i, row in enumerate(x)]
    rows += [(9000, None, ""), (9001, [], ""), (9002, [None] * 6, ""), (9003, [number(1)] * 5, "")]
    if kind == "float":
        rows += [(9004, [float("nan")] * 6, ""), (9005, [float("-inf")] * 6, "")]
    docs = spark.createDataFrame(rows, f"vec_id long, vector array<{kind}>, component string")
    got = whitening.whiten(docs, components=4).orderBy("vec_id", "component").collect()
    assert [(r["vec_id"], r["component"]) for r in got] == [(i, c) for i in range(700) for c in (1, 2, 3, 4)]
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 700)
    want = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    w = np.array([r["whitened"] for r in got]).reshape(700, 4)
    assert np.abs(w * np.sign((w * want).sum(axis=0)) - want).max() < 1e-7
    assert all(abs(r["explained"] - values[-r["component"]] / values.sum()) < 1e-9 and r["identity_error"] < 1e-9 for r in got)
    exact = ((700 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert all(abs(r["deviation"] - exact[r["vec_id"]]) <= (0 if kind == "bigint" else 1e-6 * exact.max()) for r in got)
    assert whitening.whiten(docs.limit(0)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [2, 2]), (2, [2, 2])], "vec_id long, vector array<long>")).count() == 0


PLAIN = {0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         2: r"[0-9]([\x20-]?[0-9])+", 3: r"\+[0-9][\x20().0-9-]+[0-9]"}


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "b1", "@", ".", "-", "_", "1", "25", "999", "0", "+", " ", "(", "é", "4111111111111111", "00000012.1.1.1", "+49 30 1234567"]),
                max_size=25).map("".join))
def test_strict_finds_are_those_of_plain_patterns(text):
    want = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m.group() if c in "0123456789"]
            total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and total % 10 == 0 or kind == 3 and 10 <= len(digits) <= 15):
                want.append((kind, *m.span()))
    assert personal_data.strict_spans(text) == sorted(want, key=lambda s: (s[1], s[0]))


@pytest.fixture(scope="module")
def contacts(spark):
    """Contact notes made up for the test; nobody's real data."""
    rng, rows = random.Random(6), []
    for i in range(600):
        phone = f"({rng.randrange(100, 999)}) {rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
        rows.append((i, rng.choice([f"Please call +1 {phone} after lunch", f"write to jo.{i}@mail{i % 9}.example.org today",
                                    f"release {rng.randrange(300, 999)}.{i}.4.7 of the parser", f"order number {rng.randrange(10**15, 10**16)} shipped"])))
    rows += [(1000, "Please call (212) 555-0187 after lunch"), (1001, None), (1002, ""), (1002, "word " * 50_000 + "é 10.1.2.3"), (None, "x 10.1.2.3")]
    return spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, spans string")


def test_proposals_in_known_company_are_accepted(contacts):
    found = personal_data.find_personal_data(contacts).collect()
    assert len(found) == contacts.count()
    spans = {(r["doc_id"], len(r["text"] or "")): [tuple(s) for s in r["spans"]] for r in found}
    assert spans[1000, 38] == [(3, 12, 26)]                      # without its country code
    assert spans[1001, 0] == spans[1002, 0] == []
    assert spans[1002, 250_010] == [(1, 250_002, 250_010)] and spans[None, 10] == [(1, 2, 10)]
    for r in found:
        assert set(r["base"]) <= set(r["spans"])
        if (r["text"] or "").startswith(("release", "order")):
            assert r["spans"] == r["base"]                       # look-alikes stay
    assert personal_data.find_personal_data(contacts.limit(0)).count() == 0


def test_redaction(contacts):
    clean = {r["doc_id"]: r for r in personal_data.redact_personal_data(contacts.where("doc_id is null or doc_id >= 1000 or doc_id < 400")).collect()}
    assert clean[None]["text"] == "x [ip]" and clean[1001]["text"] is None and clean[None]["spans"] == "own"
    assert not any("@" in (r["text"] or "") or "+1 (" in (r["text"] or "") for r in clean.values())


def test_each_kind_is_counted_by_itself(spark, scratch):
    """The addresses and numbers are made up for the test."""
    texts = ["jo@mail.example.org or al@mail.example.org", "10.1.2.3 then 4111 1111 1111 1111, 10.1.2.4, 10.1.2.5", "+49 30 1234567", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: r for r in personal_data.document_personal_data(spark, scratch).collect()}
    assert [tuple(found[i][f"n_{kind}"] for kind in personal_data.KINDS) for i in range(4)] == [(2, 0, 0, 0), (0, 3, 1, 0), (0, 0, 0, 1), (0, 0, 0, 0)]
    assert found[0]["base_sha256"] == hashlib.sha256(b"email:0:19,email:23:42").hexdigest()


def test_rare_kinds_are_learnt_among_very_many_examples(spark):
    """A million addresses and twelve phone numbers, made up for the test."""
    row = F.col("id")
    phone = row >= 1_000_000
    valid = phone | (row % 2 == 0)
    proposals = spark.range(1_000_012).select(
        row.alias("row"), F.when(phone, 3).otherwise(1).alias("kind"), F.lit(0).cast("long").alias("begin"), F.lit(12).cast("long").alias("end"),
        valid.cast("double").alias("label"), *[F.lit(4.0).alias(c) for c in personal_data._NUMBERS if c not in ("length", "largest")],
        (row % 12).cast("double").alias("length"), F.when(valid, 200.0).otherwise(900.0).alias("largest"),
        F.lit("9.9").alias("shape"), F.lit("").alias("word_before"), F.lit("").alias("word_after"))
    _, thresholds = personal_data.train_judge(proposals)
    assert set(thresholds) == {1, 3}
