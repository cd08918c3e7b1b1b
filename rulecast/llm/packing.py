"""Training sequences that keep to a source mixture: deficit round-robin packing.

Each source is a queue of documents, cut into pieces of at most PIECE tokens. In
every round a queue's allowance grows by its share of one window; it sends the
pieces that fit and carries the rest of the allowance (its deficit) into the next
round. The pieces sent, in order, fill windows of ``window`` tokens, cut where a
window ends, so that each window holds the sources in their proportions.

A piece leaves in the first round whose summed allowance covers its queue up to the
piece's end, so rounds follow from running totals: no task has to see a whole queue,
and deficits carry over from one task's windows to the next one's.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulecast.sources.intermediate import stored
from rulecast.sources.tables import read_table

from .totals import keyed, running_total
from .token_files import text_batches
from .tokens import BYTE_BPE, encoder, pack_bits, unpack_bits

WINDOW = 2048
PIECE = 256
#: Rounds packed by one task: about this many windows, the last of which may stay short.
ROUNDS = 1024
#: Documents that are cut at once.
ROWS = 512

_PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def encode_documents(docs: DataFrame, tokenizer: str = BYTE_BPE, end_id: int = 1) -> DataFrame:
    """(row, doc_id, queue, n, bits, ids): every whole text's packed ids, ended by ``end_id``."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in text_batches(batches):
            ids = [np.frombuffer(x + end, "<u4") for x in encode.encode(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["queue"], pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([encode.bits] * len(ids), pa.int32()),
                 pa.array([pack_bits(x, encode.bits) for x in ids], pa.binary())],
                ["row", "doc_id", "queue", "n", "bits", "ids"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                       keyed().alias("queue"), "text")
    return rows.mapInArrow(encoded, "row long, doc_id long, queue string, n long, bits int, ids binary")


def pack_sequences(docs: DataFrame, mixture: Mapping[str | None, float] | None = None, tokenizer: str = BYTE_BPE,
                   end_id: int = 1, window: int = WINDOW, piece: int = PIECE) -> DataFrame:
    """Packs ``docs`` (``doc_id``, ``source``, ``text``) into sequences of at most ``window`` tokens.

    ``mixture`` gives the sources' target proportions; by default each source's own share
    of all tokens, with which all queues end together. A source that the mixture leaves
    out gets its own share. Once a queue is empty, the others share its part.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the document's
    ``doc_tokens`` ids, ``sequence_id``, ``offset`` in the sequence, and ``ids``
    (little-endian unsigned 32-bit). A null or empty text is its end id alone; rows that
    share a ``doc_id`` are packed apart; an empty table gives no rows.
    """
    tokens = stored(encode_documents(docs, tokenizer, end_id))
    lengths = running_total(tokens.select("row", "doc_id", "queue", "n"), "queue", ["doc_id"], "row", "n")
    every = tokens.agg(F.sum("n")).first()[0] or 1
    share = F.col("total") / F.lit(float(every))
    for source, part in (mixture or {}).items():
        share = F.when(F.col("queue") == ("" if source is None else f"={source}"), F.lit(float(part))).otherwise(share)

    start = F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(piece)))
    pieces = (lengths.select("row", "queue", "n", "before", (share * window).alias("allowance"), start.alias("start"))
              .withColumn("length", F.least(F.lit(piece), F.col("n") - F.col("start")))
              .withColumn("place", F.col("before") + F.col("start"))
              .withColumn("round", F.ceil((F.col("place") + F.col("length")) / F.col("allowance")))
              .withColumn("task", F.floor(F.col("round") / ROUNDS)))
    sent = Window.partitionBy("task").orderBy("round", "queue", "place").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum("length").over(sent), F.lit(0))
    cut_from = F.greatest("at", F.col("window") * window)
    cuts = (pieces.withColumn("at", at)
            .withColumn("window", F.explode(F.sequence(F.floor(F.col("at") / window),
                                                       F.floor((F.col("at") + F.col("length") - 1) / window))))
            .select("row", F.struct(
                (F.col("start") + cut_from - F.col("at")).alias("start"),
                (F.least(F.col("at") + F.col("length"), (F.col("window") + 1) * window) - cut_from).alias("length"),
                (F.shiftleft(F.col("task"), 24) + F.col("window")).alias("sequence_id"),
                (cut_from - F.col("window") * window).alias("offset")).alias("cut"))
            .groupBy("row").agg(F.collect_list("cut").alias("cuts")))

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, ROWS):
                part = batch.slice(lo, ROWS)
                cuts, n, bits = part["cuts"].flatten(), part["n"].to_numpy(), part["bits"][0].as_py()
                pieces = pc.list_value_length(part["cuts"]).to_numpy()
                ends = np.cumsum(pieces)
                starts, stops = cuts.field("start").to_numpy(), cuts.field("start").to_numpy() + cuts.field("length").to_numpy()
                ids = []
                for packed, size, first, last in zip(part["ids"].to_pylist(), n, ends - pieces, ends):
                    whole = unpack_bits(packed, bits, 0, int(size)).tobytes()
                    ids += [whole[4 * s:4 * e] for s, e in zip(starts[first:last], stops[first:last])]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(np.repeat(np.arange(len(n)), pieces))), cuts.field("start"), cuts.field("length"),
                     pa.array(np.repeat(n, pieces)), cuts.field("sequence_id"), cuts.field("offset"), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return tokens.join(cuts, "row").select("doc_id", "n", "bits", "ids", "cuts").mapInArrow(sliced, _PIECES)


def with_checksums(sequences: DataFrame) -> DataFrame:
    """Packed pieces with the checksum of their ids in place of the ids."""
    return sequences.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                            "sequence_id", "offset")


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """The whole documents table packed into sequences, in the sources' own proportions."""
    return with_checksums(pack_sequences(read_table(spark, location, "documents")))
