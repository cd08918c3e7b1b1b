"""Toxic documents and the sentences that make them so, learnt from document labels.

Multiple-instance learning: a document is toxic if one of its sentences is. Every
sentence gets a probability from its words; a noisy-or joins them, so a document
stays clean only if all its sentences do. Word beginnings count too, which covers
inflected and compound forms. Training adjusts the words' weights until
the joined probabilities fit the document labels, which tells the guilty
sentences apart though no sentence was ever labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from rulecast.sources.tables import read_table

from .labelled import held_out, labelled_sample
from .words import Words, buffers

#: Words are runs of letters, digits and non-ASCII bytes; sentences end at . ! ? and line ends.
_LETTER = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_STOP = np.isin(np.arange(256), list(b".!?\n"))
#: Bytes of the word beginnings that count as terms of their own.
STEMS = (4, 6)
#: A term is evidence if so many training documents have it and its rates differ by so many standard errors.
LEAST_DOCS, LEAST_Z = 4, 4.0
STEPS, RATE, DECAY = 400, 0.05, 1e-4
#: Bytes of text looked at together in training, which shares its memory with Spark's driver.
TRAINING_CHUNK = 256 << 10


class Sentences:
    """Sentences of several texts: byte range ``cuts[i]`` to ``cuts[i + 1]``, and ``doc``, the text each
    belongs to. ``terms``: hashes of words and of their beginnings, ``of_term``: the sentence of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        words = Words(data, offsets, _LETTER)
        self.cuts = np.unique(np.r_[np.flatnonzero(_STOP[data]) + 1, offsets])
        of_word = np.searchsorted(self.cuts, words.start, "right") - 1
        stems = [words.stems(size) for size in STEMS]
        self.terms = np.concatenate([words.hash, *(h for _, h in stems)])
        self.of_term = np.concatenate([of_word, *(of_word[long] for long, _ in stems)])
        self.doc = np.searchsorted(offsets, self.cuts[:-1], "right") - 1


@dataclass
class ToxicityModel:
    """Weights of the terms (by hash, ascending) that are evidence. A sentence without any is clean."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def known(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the terms are evidence, and each such term's place in the vocabulary."""
        if not len(self.vocabulary):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.vocabulary, terms), len(self.vocabulary) - 1)
        found = np.flatnonzero(self.vocabulary[place] == terms)
        return found, place[found]

    def sentence_scores(self, sentences: Sentences) -> np.ndarray:
        found, place = self.known(sentences.terms)
        at, n = sentences.of_term[found], len(sentences.doc)
        logit = self.bias + np.bincount(at, self.weights[place], n)
        return np.where(np.bincount(at, minlength=n) > 0, 1 / (1 + np.exp(-np.clip(logit, -30, 30))), 0.0)


def train_toxicity(sample: pa.Table) -> ToxicityModel:
    """Fits the model to (text, label) rows. Without toxic rows nothing counts as evidence."""
    label = sample["label"].to_numpy()
    if not len(label):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    # First the documents and toxic documents with each term are counted, to choose the evidence. Counts are added up after every few
    # texts, and of the sentences only the evidence is kept.
    names, in_all, in_toxic = np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)
    for rows, data, offsets in buffers(sample["text"], TRAINING_CHUNK):
        sentences = Sentences(data, offsets)
        doc = sentences.doc[sentences.of_term]
        order = np.lexsort((sentences.terms, doc))
        term, doc = sentences.terms[order], doc[order]
        new = np.ones(len(term), bool)
        new[1:] = (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])
        names, place = np.unique(np.r_[names, term[new]], return_inverse=True)
        in_toxic = np.bincount(place, np.r_[in_toxic, label[rows.start + doc[new]]])
        in_all = np.bincount(place, np.r_[in_all, np.ones(new.sum())])
    toxic = max(1.0, label.sum())
    clean = max(1.0, len(label) - toxic)
    rate = in_all / len(label)
    error = np.sqrt(rate * (1 - rate) * (1 / toxic + 1 / clean)) + 1e-12
    z = (in_toxic / toxic - (in_all - in_toxic) / clean) / error
    chosen = np.flatnonzero((in_all >= LEAST_DOCS) & (np.abs(z) >= LEAST_Z))

    model = ToxicityModel(names[chosen], np.zeros(len(chosen)), -2.0)
    feature, sentence, doc, before = [], [], [], 0
    for rows, data, offsets in buffers(sample["text"], TRAINING_CHUNK):
        sentences = Sentences(data, offsets)
        found, known = model.known(sentences.terms)
        feature.append(known)
        sentence.append(before + sentences.of_term[found])
        doc.append(rows.start + sentences.doc[sentences.of_term[found]])
        before += len(sentences.doc)
    feature = np.concatenate(feature)
    _, first, at = np.unique(np.concatenate(sentence), return_index=True, return_inverse=True)
    doc = np.concatenate(doc)[first]
    values = np.r_[np.sign(z[chosen]) * 2, model.bias]
    mean, spread = np.zeros(len(values)), np.zeros(len(values))
    for step in range(1, STEPS + 1):
        logit = np.clip(values[-1] + np.bincount(at, values[feature], len(doc)), -30, 30)
        # The noisy-or leaves a document clean with probability exp(-doubt).
        doubt = np.bincount(doc, np.logaddexp(0, logit), len(label)) + 1e-9
        slope = ((1 - label) - label / np.expm1(np.minimum(doubt, 50)))[doc] / (1 + np.exp(-logit)) / len(label)
        gradient = np.r_[np.bincount(feature, slope[at], len(chosen)) + DECAY * values[:-1], slope.sum()]
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        values -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(names[chosen], values[:-1], float(values[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: bool = False) -> DataFrame:
    """(doc_id, score, predicted, offending) of every row of ``docs`` (``doc_id``, ``text``).

    ``score``: probability that the whole text is toxic, 0 for a null or empty text;
    ``predicted``: 1 from 0.5; ``offending``: its sentences that score 0.5 or more on their own.
    With ``keep``, the rows' other columns stay, except those with the results' names.
    """
    names = ["score", "predicted", "offending"]
    docs = docs.drop(*names).withColumn("doc_id", F.col("doc_id").cast("long"))
    docs = docs if keep else docs.select("doc_id", "text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in buffers(batch["text"]):
                sentences = Sentences(data, offsets)
                toxic = model.sentence_scores(sentences)
                n = rows.stop - rows.start
                score = -np.expm1(np.bincount(sentences.doc, np.log1p(-toxic), n))
                offending: list[list[str]] = [[] for _ in range(n)]
                for s in np.flatnonzero(toxic >= 0.5):
                    span = data[sentences.cuts[s]:sentences.cuts[s + 1]].tobytes()
                    offending[sentences.doc[s]].append(span.decode("utf-8", "replace").strip())
                results = [pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array(offending, pa.list_(pa.string()))]
                own = [c for c in batch.schema.names if keep or c != "text"]
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(rows.start, n) for c in own), *results], [*own, *names])

    fields = docs.schema if keep else docs.select("doc_id").schema
    result = StructType([*fields, StructField("score", DoubleType()), StructField("predicted", IntegerType()),
                         StructField("offending", ArrayType(StringType()))])
    return docs.mapInArrow(scored, result)


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of those not held out."""
    docs = read_table(spark, location, "documents")
    model = train_toxicity(labelled_sample(docs, read_table(spark, location, "labels"), "toxic"))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "offending")
