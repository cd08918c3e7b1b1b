"""Operators on document texts, over small rows that the tests make up, odd ones included."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rulecast.llm import fingerprints, licences, near_duplicates, quality, secrets, token_files, toxicity
from rulecast.llm.tokens import encoder, pack_bits, unpack_bits
from rulecast.llm.words import Words, buffers

DOCS = "doc_id long, text string, source string"
ODD = [(1, None, "a"), (2, "", None), (3, "one", "a"), (4, "  \x1c\n\n", "b"), (5, "word " * 30_000, "a"), (6, "one", "a")]


def prose(seed: int, words: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("aeioubdklmnrst"), rng.integers(2, 8))) for _ in range(words)]


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def linked_components(rows):
    sets, parent = [shingle_set(t) for _, t in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {rows[i][0]: (len(sets[i]), rows[root(i)][0]) for i in range(len(rows))}


def test_near_duplicates_match_all_pairs(spark):
    base, rows = prose(1, 200), [(r[0], r[1]) for r in ODD]
    common = prose(2, 60)
    for i in range(40):  # near copies of one text: more than count as rare
        copy = list(base)
        for k in range(i % 7):
            copy[(i * 13 + k * 29) % 200] = f"x{i}-{k}"
        rows.append((100 + i, " ".join(copy)))
    rows += [(200 + i, " ".join(prose(10 + i, 70) + common)) for i in range(30)]  # a shared passage only
    chain = prose(3, 100)
    rows += [(300 + i, " ".join(chain[i * 8:] + prose(50, 100)[:i * 8])) for i in range(8)]  # each like the next
    rows += [(400, "A b C"), (401, "a B c"), (402, "a b"), (403, " ".join(base).upper())]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == linked_components(sorted(rows, key=lambda r: r[0]))


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string, prefix int, set string")).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.characters(exclude_categories=["Cs"]), max_size=60))
def test_encoder_agrees_with_the_tokenizer(text):
    own = encoder()
    want = own.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == want


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype(np.uint32)
    packed = pack_bits(ids, bits)
    assert len(packed) == -(-1001 // 8) * bits
    assert (unpack_bits(packed, bits, 0, 1001) == ids).all() and (unpack_bits(packed, bits, 333, 777) == ids[333:777]).all()


def test_token_files_round_trip(spark, scratch):
    docs = spark.createDataFrame(ODD, DOCS)
    token_files.write_token_files(docs, f"{scratch}/ids", block_ids=1000)
    got = {r["doc_id"]: r for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()}
    start = 0
    for doc_id, text, _ in sorted(ODD, key=lambda r: r[0]):
        ids = np.array([*encoder().tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        r = got[doc_id]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(docs.limit(0), f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_fingerprints_follow_edits_and_order(spark):
    words = prose(4, 400)
    rows = [(1, " ".join(words)), (2, " ".join(words[:380] + prose(5, 20))), (3, " ".join(words[200:] + words[:200])),
            (4, " ".join(prose(6, 400))), (5, None), (6, ""), (7, " ".join(words))]
    df = fingerprints.with_fingerprint(spark.createDataFrame(rows, "doc_id long, text string"), "text", "f")
    print_of = {r["doc_id"]: r["f"] for r in df.collect()}
    near = lambda a, b: spark.createDataFrame([(print_of[a], print_of[b])], "a string, b string").select(
        fingerprints.likeness("a", "b")).first()[0]
    assert print_of[1] == print_of[7] and print_of[5] == print_of[6] and near(5, 6) == 1.0
    assert near(1, 2) > 0.7 > near(1, 3) > near(1, 4) == 0.0


def test_each_document_meets_the_next(spark):
    rows = [(i * i, f"t{i}") for i in range(3000)]
    got = {r["doc_id"]: r["next_text"] for r in fingerprints.with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {rows[i][0]: rows[(i + 1) % 3000][1] for i in range(3000)}


def test_toxicity_learns_sentences_from_documents(spark):
    texts = [" ".join(prose(i, 30)) + ". " + ("You vile creature." if i % 4 == 0 else "A fine day.") + " " + " ".join(prose(i + 999, 30))
             for i in range(400)]
    sample = pa.table({"text": texts[:300], "label": [float(i % 4 == 0) for i in range(300)]})
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts[300:], 300)] + ODD, DOCS)
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(sample)).collect()}
    assert all(got[i]["predicted"] == (i % 4 == 0) for i in range(300, 400))
    assert got[300]["offending"] == ["You vile creature."] and got[1]["score"] == got[2]["score"] == 0.0
    blank = toxicity.train_toxicity(sample.slice(0, 0))
    assert {r["score"] for r in toxicity.score_toxicity(docs, blank).collect()} == {0.0}


def test_quality_of_lines(spark):
    good = lambda i: "\n".join(" ".join(prose(i * 9 + k, 12)).capitalize() + "." for k in range(4))
    bad = lambda i: "\n".join(" | ".join(prose(i * 9 + k, 12)).upper() for k in range(4))
    sample = pa.table({"text": [(good if i % 3 else bad)(i) for i in range(200)], "label": [float(i % 3 > 0) for i in range(200)]})
    docs = spark.createDataFrame([(i, (good if i % 3 else bad)(i), "x") for i in range(200, 260)] + ODD, DOCS)
    got = {r["doc_id"]: r for r in quality.score_quality(docs, quality.train_quality(sample)).collect()}
    assert all(got[i]["predicted"] == (i % 3 > 0) for i in range(200, 260)) and got[1]["score"] == 0.0


def test_forward_backward_sums_over_all_labellings():
    odds, pull = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[0.4, -0.2], [0.1, 0.9]])
    got, pairs = quality.forward_backward(odds, np.array([0, 3, 3, 4]), pull)
    weight, good = 0.0, np.zeros(3)
    for n in range(8):
        label = [n >> k & 1 for k in range(3)]
        w = np.exp(sum(o for o, y in zip(odds, label) if y) + pull[label[0], label[1]] + pull[label[1], label[2]])
        weight, good = weight + w, good + w * np.array(label)
    assert np.allclose(got[:3], good / weight) and np.isclose(got[3], 1 / (1 + np.exp(-0.5))) and np.isclose(pairs.sum(), 2)


def test_secrets_are_found_and_redacted(spark):
    # Keys and card numbers are random strings made up for the test.
    rng = np.random.default_rng(7)
    key = lambda: "".join(rng.choice(list("0123456789abcdef"), 40))
    rows = [(i, f'{" ".join(prose(i, 9))} token = "{key()}" end' if i % 2 else f'card {"".join(rng.choice(list("0123456789"), 16))} paid', "x")
            for i in range(100, 220)]
    docs = spark.createDataFrame(rows + ODD, DOCS)
    assert {r["doc_id"] for r in secrets.find_secrets(docs).where("is_secret").collect()} == {i for i, *_ in rows if i % 2}
    cleaned = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert len(cleaned) == docs.count() and cleaned[1] is None
    assert all((secrets.REDACTED in cleaned[i]) == (i % 2 == 1) for i, *_ in rows)


def test_secrets_of_rows_without_id_are_redacted(spark):
    # The tokens are made up for the test.
    rows = [(None, "token = a1b2c3d4e5f6a7b8c9d0", "x"), (None, "no secret", "x"), (1, "token = f6a7b8c9d0a1b2c3d4e5", "x")]
    got = secrets.redact_secrets(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r["text"] for r in got) == ["no secret", *[f"token = {secrets.REDACTED}"] * 2]


def test_licences_are_inherited_from_the_nearest_directory(spark):
    mit, apache = licences.TEMPLATES["MIT"], licences.TEMPLATES["Apache-2.0"]
    rows = [("r/LICENSE", mit), ("r/a/LICENSE", apache), ("r/a/b/x.py", "code"), ("r/c/y.py", "code"), ("s/z.py", "code"),
            ("r/a/own.py", f"some code.\n{mit}.\nmore"), (None, "code"), ("r/q.py", None)]
    got = {r["path"]: (r["licence"], r["stated_in"]) for r in licences.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"r/LICENSE": ("MIT", "r/LICENSE"), "r/a/LICENSE": ("Apache-2.0", "r/a/LICENSE"), "r/a/b/x.py": ("Apache-2.0", "r/a/LICENSE"),
                   "r/c/y.py": ("MIT", "r/LICENSE"), "s/z.py": (None, None), "r/a/own.py": ("MIT", "r/a/own.py"), None: (None, None),
                   "r/q.py": ("MIT", "r/LICENSE")}


def test_licence_files_hold_full_texts_or_notices_in_long_texts(spark):
    # The copyright holders and the prose are made up for the test.
    holder = lambda name: re.sub(r"Copyright \(c\) <.*", "Copyright (c) 2021 Example Works Ltd and others", licences.TEXTS[name])
    long = " ".join(prose(5, 800))
    rows = [(f"{name}/LICENSE", holder(name)) for name in licences.TEXTS] + [(f"{name}/a/x.py", "code") for name in licences.TEXTS]
    rows += [("n/COPYING", f"{long}.\nReleased under the MIT License.\n{long}"), ("n/x.py", "code"), ("o/LICENSE", long), ("o/x.py", "code")]
    got = {r["path"]: r["licence"] for r in licences.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {p: {"n": "MIT", "o": None}.get(p.split("/")[0], p.split("/")[0]) for p, _ in rows}


def test_other_texts_do_not_change_a_notice_match(spark):
    notices = {"Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Released under the MIT License.": "MIT",
               "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only"}
    match = lambda texts: {r["statement"]: (r["licence"], round(r["cosine"], 9)) for r in licences.match_templates(
        spark.createDataFrame([(t,) for t in texts], "statement string")).collect()}
    alone = match(notices)
    assert {t: licence for t, (licence, _) in alone.items()} == notices
    words = prose(6, 9000)
    assert match([*notices, *(f"{' '.join(words[i:i + 3])} licence" for i in range(0, 9000, 3))]) == alone


def test_words_split_like_the_pattern():
    texts = ["A b\tC", "", None, " x\x0by ", "Ünï ÄB"]
    for _, data, offsets in buffers(pa.array(texts)):
        counts = np.diff(Words(data, offsets).bounds).tolist()
    assert counts == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_blocks_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 8)  # 40 sets meet in several blocks
    base, rows = prose(5, 120), []
    for i in range(40):
        copy = list(base)
        for k in range(i % 9):
            copy[(i * 17 + k * 13) % 120] = f"x{i}-{k}"
        rows.append((i, " ".join(copy)))
    rows = list({text: (i, text) for i, text in reversed(rows)}.values())
    sets = near_duplicates.shingle_profiles(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = spark.createDataFrame([(s["set"], dict(rows)[s["doc_id"]]) for s in sets], "set long, text string")
    keys = spark.createDataFrame([(key, s["set"], s["n"]) for key in (1, 2) for s in sets], "key long, set long, n long")
    links = [(r["a"], r["b"]) for r in near_duplicates.links_in_blocks(texts, keys).collect()]
    component = {s["set"]: s["doc_id"] for s in sets}
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    assert {s["doc_id"]: (s["n"], component[s["set"]]) for s in sets} == linked_components(sorted(rows))
