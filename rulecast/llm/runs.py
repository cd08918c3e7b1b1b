"""Runs: stretches of a text whose words repeat with a period, such as looping generated text.

A run's words equal those one period further on, from its first word to the last that keeps the period.
So its beginning and the same words one period later are a maximal pair: equal stretches with other
words before and after them, and no farther apart than they are long. These pairs are
enumerated in the tree of LCP intervals, the groups of suffixes with a common beginning. It is
walked from the longest beginnings up, and each interval keeps its places in order, with the class of
the words on their left. When intervals join, the smaller one's places meet their neighbours in
the larger: a pair of neighbours with different words on both sides is a run, complete as it
stands. An interval with only one class on its left can't hold such a pair.

Suffixes are sorted for all texts of a few megabytes at once. Only those that share
several words with another suffix of their text enter the tree, so ordinary prose costs little more
than the sorting.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import buffers

#: A run has so many words at least, and two periods at least.
LEAST_WORDS = 12
#: Suffixes enter the tree if they share so many words: less than the pair of a shortest run does.
_SHARED = 4

Run = tuple[int, int, int]


def shared_suffixes(words: np.ndarray) -> np.ndarray:
    """Starts of the suffixes that share _SHARED words or more with another one, in an order that keeps
    common beginnings together. Every text in ``words`` must end in a number of its own."""
    sizes = np.bincount(words)
    rank = (np.cumsum(sizes) - sizes)[words]
    tied, shared, length = np.flatnonzero(sizes[words] > 1), None, 1
    while len(tied):
        if length >= _SHARED and shared is None:
            shared = tied
        key = rank[tied] * len(words) + rank[tied + length]
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        place = np.arange(len(tied))
        first = np.r_[True, key[1:] != key[:-1]]
        group = np.r_[True, rank[tied[1:]] != rank[tied[:-1]]]
        part = np.maximum.accumulate(np.where(first, place, 0))
        rank[tied] += part - np.maximum.accumulate(np.where(group, place, 0))
        tied = tied[np.bincount(part, minlength=len(tied))[part] > 1]
        length *= 2
    return np.zeros(0, np.int64) if shared is None else shared[np.argsort(rank[shared])]


def common_lengths(words: list[int], suffixes: list[int]) -> list[int]:
    """How many words each suffix shares with the one before it in the list."""
    before = dict(zip(suffixes[1:], suffixes))
    found, last, length = {}, -2, 0
    for i in sorted(before):
        j = before[i]
        length = length - 1 if i == last + 1 and length > _SHARED else 0
        while words[i + length] == words[j + length]:
            length += 1
        found[i], last = length, i
    return [0] + [found[i] for i in suffixes[1:]]


def _joined(words: list[int], length: int, parts: list[tuple[list[int], int | None]], runs: set[Run]) -> tuple[list[int], int | None]:
    """The interval that ``parts`` make up: its places in order, and the one word on their left, None
    if there are several. Adds the runs that start between the parts."""
    parts.sort(key=lambda part: len(part[0]))
    places, left = parts.pop()
    fresh = [i for own, _ in parts for i in own]
    if any(other != left for _, other in parts):
        left = None
    if len(fresh) * 16 < len(places):
        for i in fresh:
            insort(places, i)
    else:
        places += fresh
        places.sort()
    if left is None:
        for i in fresh:
            at = bisect_left(places, i)
            for a, b in zip(places[max(0, at - 1):at + 1], places[max(1, at):at + 2]):
                apart = b - a
                if (apart <= length and apart + length >= LEAST_WORDS and words[a - 1] != words[b - 1]
                        and words[a + length] != words[b + length]):
                    runs.add((a, apart + length, apart))
    return places, left


def find_word_runs(words: np.ndarray) -> list[Run]:
    """(start, length, period) of every run in numbered ``words``, by start, then period."""
    suffixes = shared_suffixes(words).tolist()
    if not suffixes:
        return []
    named, runs = words.tolist(), set()
    lengths = common_lengths(named, suffixes) + [0]
    open_intervals: list[tuple[int, list]] = []
    for suffix, length in zip(suffixes, lengths[1:]):
        part = [suffix], named[suffix - 1]
        while open_intervals and open_intervals[-1][0] > length:
            depth, parts = open_intervals.pop()
            part = _joined(named, depth, [*parts, part], runs)
        if length < LEAST_WORDS // 2:
            continue
        if open_intervals and open_intervals[-1][0] == length:
            open_intervals[-1][1].append(part)
        else:
            open_intervals.append((length, [part]))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _chunk_runs(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each of several texts, given as words."""
    numbers, starts, used = [], [0], 0
    for words in texts:
        own: dict[bytes, int] = {}
        numbers += [own.setdefault(w, used + len(own)) for w in words]
        used += len(own) + 1
        numbers.append(used - 1)
        starts.append(len(numbers))
    out: list[list[Run]] = [[] for _ in texts]
    found = find_word_runs(np.array(numbers, np.int64))
    for text, (start, length, period) in zip(np.searchsorted(starts, [r[0] for r in found], "right") - 1, found):
        out[text].append((start - starts[text], length, period))
    return out


def _collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    drop = bytearray(len(words))
    for start, length, period in runs:
        drop[start + period:start + length] = b"\1" * (length - period)
    return b" ".join([w for w, gone in zip(words, drop) if not gone] if runs else words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every row of ``docs`` (``doc_id``, ``text``).

    ``runs``: (start, length, period) in words, numbered from 0, of every stretch of LEAST_WORDS words or
    more that has two periods or more, ordered by start and period. ``collapsed``: the text's words, joined by
    blanks, without those that lie in a run after its first period. Words are what blanks and ASCII line
    breaks separate, and compare exactly. A null or empty text has no runs and collapses to an empty one;
    repeated rows and shared ids stay rows of their own; other columns are ignored.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in buffers(batch["text"]):
                raw = data.tobytes()
                texts = [raw[a:b].split() for a, b in zip(offsets[:-1], offsets[1:])]
                runs = _chunk_runs(texts)
                flat = np.array([r for own in runs for r in own], np.int64).reshape(-1, 3)
                ends = np.r_[0, np.cumsum([len(own) for own in runs])]
                structs = pa.StructArray.from_arrays([pa.array(flat[:, k].copy()) for k in range(3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(rows.start, len(texts)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs),
                     pa.array(map(_collapsed, texts, runs), pa.binary())], ["doc_id", "runs", "collapsed"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(found, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
            .withColumn("collapsed", F.col("collapsed").cast("string")))


def run_summary(found: DataFrame) -> DataFrame:
    """One line per row of periodic_runs: the number of runs, the longest one (the first of these, with the
    smallest period), how often it repeats in thousandths, and checksums of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                                (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return (found.withColumn("_longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"), "_longest.length",
                    (-F.col("_longest.period")).alias("period"),
                    F.floor(F.col("_longest.length") * -1000 / F.col("_longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
