"""Document quality from its lines: a linear-chain conditional random field.

Every line is good or bad. What a line is made of, and what its neighbours are made
of, speak for one or the other; a transition weight ties it to the lines before and
after. Forward-backward gives each line's probability of being good, and the
mean over a document's lines, weighted by their lengths, is its quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulecast.sources.tables import read_table

from .labelled import held_out, labelled_sample
from .words import Words, buffers

#: Kinds of bytes whose shares describe a line; anything else is a symbol.
_KINDS = (b" \t\r\n\x0b\x0c", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:'\"-()",
          b"!?", b"|", bytes(range(128, 256)))
_KIND = np.full(256, len(_KINDS))
for _i, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _i
STEPS, RATE, DECAY = 150, 0.1, 1e-3


class Lines:
    """Lines of several texts: ``length`` in bytes, ``features``, and ``bounds``:
    text i has the lines bounds[i] to bounds[i + 1]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        cuts = np.unique(np.r_[np.flatnonzero(data == 10) + 1, offsets])
        self.bounds = np.searchsorted(cuts, offsets)
        self.length = np.diff(cuts)
        n, kinds = len(self.length), len(_KINDS) + 1
        of_byte = np.repeat(np.arange(n) * kinds, self.length)
        counts = np.bincount(of_byte + _KIND[data], minlength=n * kinds).reshape(n, kinds)
        shares = counts / np.maximum(self.length, 1)[:, None]
        words = Words(data, offsets)
        line = np.searchsorted(cuts, words.start, "right") - 1
        again = np.bincount(line[1:], words.hash[1:] == words.hash[:-1], n) / np.maximum(np.bincount(line, minlength=n), 1)
        own = np.c_[shares, np.log1p(self.length), np.log1p((self.length - counts[:, 0]) / (counts[:, 0] + 1)), again]
        before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
        first, last = self.bounds[:-1], self.bounds[1:] - 1
        full = first <= last
        before[first[full]], after[last[full]] = own[first[full]], own[last[full]]
        self.features = np.c_[own, before, after]


def forward_backward(odds: np.ndarray, bounds: np.ndarray, pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each (line, next line) pair.

    ``odds``: log-odds that lines speak for themselves; ``pull``: log-weights of the 2 x 2 pairs.
    All texts advance together, line by line.
    """
    emit = np.stack([np.ones(len(odds)), np.exp(np.clip(odds, -30, 30))], 1)
    emit /= emit.sum(1, keepdims=True)
    step, counts = np.exp(pull), np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    first, most = bounds[:-1][order], int(counts.max(initial=0))
    active = np.searchsorted(-counts[order], -np.arange(most), "left")  # texts with a line t
    forward, backward = emit.copy(), np.ones_like(emit)
    for t in range(1, most):
        rows = first[:active[t]] + t
        ahead = emit[rows] * (forward[rows - 1] @ step)
        forward[rows] = ahead / ahead.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(most - 1, 0, -1):
        rows = first[:active[t]] + t
        behind = emit[rows] * backward[rows]
        joint = forward[rows - 1][:, :, None] * step * behind[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        behind = behind @ step.T
        backward[rows - 1] = behind / behind.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(1), pairs


@dataclass
class QualityModel:
    """Weights of the standardised line features, and of the pairs of neighbouring labels."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    pull: np.ndarray

    def line_scores(self, lines: Lines) -> np.ndarray:
        odds = (lines.features - self.centre) / self.scale @ self.weights + self.bias
        return forward_backward(odds, lines.bounds, self.pull)[0]

    def document_scores(self, lines: Lines) -> np.ndarray:
        """Mean of the lines' probabilities by length; a text without lines has no quality, 0."""
        doc = np.repeat(np.arange(len(lines.bounds) - 1), np.diff(lines.bounds))
        good = np.bincount(doc, self.line_scores(lines) * lines.length, len(lines.bounds) - 1)
        return good / np.maximum(np.bincount(doc, lines.length, len(lines.bounds) - 1), 1)


def train_quality(sample: pa.Table) -> QualityModel:
    """Fits the field to (text, label) rows; each line starts from the label of its document."""
    parts = [Lines(data, offsets) for _, data, offsets in buffers(sample["text"])]
    width = 3 * (len(_KINDS) + 4)
    features = np.concatenate([p.features for p in parts]) if parts else np.zeros((0, width))
    if not len(features):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0, np.zeros((2, 2)))
    starts = np.cumsum([0] + [len(p.length) for p in parts])
    bounds = np.r_[0, np.concatenate([p.bounds[1:] + n for p, n in zip(parts, starts)])]
    centre, scale = features.mean(0), features.std(0) + 1e-6
    x = np.c_[(features - centre) / scale, np.ones(len(features))]
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    good = sample["label"].to_numpy()[doc]
    inner = np.flatnonzero(doc[1:] == doc[:-1])
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[inner].astype(int), good[inner + 1].astype(int)), 1)
    values, size = np.zeros(x.shape[1] + 4), len(features)
    mean, spread = np.zeros(len(values)), np.zeros(len(values))
    for step in range(1, STEPS + 1):
        likely, pairs = forward_backward(x @ values[:-4], bounds, values[-4:].reshape(2, 2))
        gradient = np.r_[x.T @ (likely - good), (pairs - seen).ravel()] / size + DECAY * values
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        values -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(centre, scale, values[:-5], float(values[-5]), values[-4:].reshape(2, 2))


def score_quality(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) of every row of ``docs`` (``doc_id``, ``text``): quality of the
    whole text from 0 to 1 (0 for a null or empty one), and 1 if it is ``least`` or more."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in buffers(batch["text"]):
                score = model.document_scores(Lines(data, offsets))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(rows.start, len(score)), pa.array(score),
                     pa.array((score >= least).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality of every document, learnt from the labels of those not held out."""
    docs = read_table(spark, location, "documents")
    model = train_quality(labelled_sample(docs, read_table(spark, location, "labels"), "quality"))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
