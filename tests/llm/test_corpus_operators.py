"""Mixing, packing and nearest neighbours over small rows made up for the tests."""

import numpy as np
import pandas as pd

from corpus_pipeline import drop_near_duplicates
from rulecast.llm import neighbours
from rulecast.llm.mixing import Mix
from rulecast.llm.neighbours import nearest_neighbours
from rulecast.llm.packing import pack_sequences
from rulecast.llm.tokens import encoder

DOCS = "doc_id long, text string, source string"


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "w " * (i % 50), ["a", "b", "c", None][min(3, i % 9)]) for i in range(2000)] + [(9000, None, "z"), (9001, "few words", "zz")]
    docs = spark.createDataFrame(rows, DOCS)
    taken = {r["doc_id"]: r for r in Mix(docs).taken().collect()}
    assert len(taken) == len(rows) and taken[9000]["taken"] == 0
    targets = {r["source"]: r["target"] for r in taken.values()}
    assert abs(sum(targets.values()) - sum(r["size"] for r in taken.values())) < 1e-6
    for source, target in targets.items():
        own = [r for r in taken.values() if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - target) <= max(5, 0.02 * target)
        assert all(r["taken"] <= 3 * r["size"] for r in own)
    again = {r["doc_id"]: r["taken"] for r in Mix(docs).taken().collect()}
    assert again == {k: r["taken"] for k, r in taken.items()}
    assert Mix(docs.limit(0)).taken().count() == 0


def test_packed_pieces_are_the_documents(spark):
    rows = [(i, " ".join(f"{i} {k}" for k in range(i * 7 % 900)), "ab"[i % 3 > 0]) for i in range(120)] + [(500, None, None), (501, "", "a")]
    docs = spark.createDataFrame(rows, DOCS)
    pieces = pack_sequences(docs).collect()
    whole = {i: [*encoder().tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    found, windows = {i: {} for i in whole}, {}
    for p in pieces:
        assert p["doc_tokens"] == len(whole[p["doc_id"]]) and len(p["ids"]) == 4 * p["length"]
        found[p["doc_id"]][p["start"]] = np.frombuffer(p["ids"], "<u4").tolist()
        windows.setdefault(p["sequence_id"], []).append(p)
    assert {i: sum((x for _, x in sorted(f.items())), []) for i, f in found.items()} == whole
    share = sum(len(x) for i, x in whole.items() if source[i] == "a") / sum(map(len, whole.values()))
    for pieces in windows.values():
        end = 0
        for p in sorted(pieces, key=lambda p: p["offset"]):
            assert p["offset"] == end
            end += p["length"]
        assert end <= 2048
        if end == 2048:
            assert abs(sum(p["length"] for p in pieces if source[p["doc_id"]] == "a") / 2048 - share) < 0.3
    assert sum(sum(p["length"] for p in w) < 2048 for w in windows.values()) <= 1
    assert pack_sequences(docs.limit(0)).count() == 0


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    x = (centres[rng.integers(0, 40, 3000)] + 0.6 * rng.normal(size=(3000, 16))).astype(np.float32)
    x[100:400] = x[100]  # one vector that many rows share
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [1.0])]
    got = nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()
    queries = {i for i in range(0, 3000, 20)}
    assert {r["query_id"] for r in got} == queries and len(got) == 20 * len(queries)
    exact, hits = x.astype(np.float64), 0
    for q in queries:
        score = exact @ exact[q]
        best = [i for i in np.lexsort((np.arange(3000), -np.round(score, 9))) if i != q][:20]
        hits += len(set(best) & {r["vec_id"] for r in got if r["query_id"] == q})
    assert hits / len(got) >= 0.9
    assert all(abs(r["score"] - exact[r["query_id"]] @ exact[r["vec_id"]]) < 1e-9 for r in got)
    assert nearest_neighbours(spark.createDataFrame(odd, "vec_id long, embedding array<float>")).count() <= 1


def test_neighbours_are_found_among_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST", 8)  # as many lists as a large table has
    x = np.random.default_rng(4).normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    got = nearest_neighbours(spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>"), every=40).collect()
    found = {(r["query_id"], r["vec_id"]) for r in got}
    true = {(q, int(i)) for q in range(0, 4000, 40) for i in np.argsort(-(x @ x[q]))[1:21]}
    assert len(found & true) >= 0.9 * len(true)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    text = lambda word: " ".join(f"{word}{n}" for n in range(40))
    rows = [(1, text("a"), "x"), (2, text("a"), "x"), (2, text("b"), "x"), (3, text("c"), "x"), (3, text("c"), "x"), (None, text("a"), "x"),
            (None, text("d"), "x"), (4, None, "x")]
    got = drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [rows[i] for i in (0, 2, 3, 6, 7)]))


def test_later_lists_return_only_what_beats_the_top_list():
    vectors = pd.DataFrame({"ids": [[1], [2, 5], [3], [4]], "vector": [[1.0], [2.0], [3.0], [4.0]]})
    queries = pd.DataFrame({"vector": [[1.0], [1.0], [1.0]], "least": [-np.inf, 2.0, 9.0]})
    assert neighbours.closest(vectors, queries, k=2) == [(0, 3, 4, 4.0), (0, 2, 3, 3.0), (0, 1, 2, 2.0),
                                                         (1, 3, 4, 4.0), (1, 2, 3, 3.0), (1, 1, 2, 2.0)]
    assert len(neighbours.closest(vectors, queries.assign(least=3.0), k=2)) == 6
