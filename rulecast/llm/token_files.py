"""Token files: a corpus as fixed-width token ids that training jobs read at random.

Every id takes as many bits as the vocabulary needs (16 for 50,257 ids). Documents
follow each other in ascending ``doc_id`` order, cut into blocks of whole documents.
A block is one row of a Parquet folder:

* ``shard``, ``block``: the writing task and the block's number in it, in corpus order;
* ``start``: ids of this shard before the block;
* ``doc_ids``, ``ends``: the block's documents, and where each one's ids end in it;
* ``bits``, ``ids``: bits per id, and the packed ids.

A document is found through the folder's statistics on ``shard`` and the small
columns, and unpacked with numpy from the bytes that hold it. Spark writes the folder, so
it lies in any store that Spark reaches, and a lost task is simply written again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulecast.sources.intermediate import new_folder
from rulecast.sources.tables import read_table

from .tokens import BYTE_BPE, encoder, pack_bits, unpack_bits
from .words import CHUNK_BYTES

#: A block is closed once it holds so many ids.
BLOCK_IDS = 1 << 18

_BLOCKS = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()),
                     ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                     ("bits", pa.int32()), ("ids", pa.binary())])
BLOCKS = "shard int, block int, start long, doc_ids array<long>, ends array<long>, bits int, ids binary"


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a few megabytes of text (one row at least)."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        lo = 0
        while lo < batch.num_rows:
            before = sizes[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(sizes, before + CHUNK_BYTES, "right")))
            yield batch.slice(lo, hi - lo)
            lo = hi


def write_token_files(docs: DataFrame, path: str, tokenizer: str = BYTE_BPE, end_id: int = 0,
                      block_ids: int = BLOCK_IDS) -> None:
    """Encodes ``docs`` (``doc_id``, ``text``) into token files at ``path``.

    ``end_id`` follows each document, so a null or empty text is one id long. Rows that
    share a ``doc_id`` stay separate documents, in the order of their texts; a null
    ``doc_id`` comes first. An empty table gives a folder without blocks.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, end = encoder(tokenizer), TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        block, start, names, ids, size = 0, 0, [], [], 0

        def closed() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // 4 for x in ids])
            packed = pack_bits(np.frombuffer(b"".join(ids), "<u4"), encode.bits)
            return pa.RecordBatch.from_pylist([{"shard": shard, "block": block, "start": start, "doc_ids": names,
                                                "ends": ends, "bits": encode.bits, "ids": packed}], _BLOCKS)

        for batch in text_batches(batches):
            for name, text in zip(batch["doc_id"].to_pylist(), encode.encode(batch["text"].to_pylist())):
                names.append(name)
                ids.append(text + end)
                size += len(text) // 4 + 1
                if size >= block_ids:
                    yield closed()
                    block, start, names, ids, size = block + 1, start + size, [], [], 0
        if names:
            yield closed()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, BLOCKS).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32``, the checksum of its ids as unsigned 32-bit numbers."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per writing task, so small enough for every executor.
    shards = (blocks.groupBy("shard").agg(F.sum(F.element_at("ends", -1)).alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in range(batch.num_rows):
                row = {name: batch[name][b].as_py() for name in batch.schema.names}
                ends = np.array(row["ends"], np.int64)
                starts = np.r_[0, ends[:-1]]
                ids = unpack_bits(row["ids"], row["bits"], 0, int(ends[-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + starts), pa.array(ends - starts),
                     pa.array([zlib.crc32(ids[s:e].tobytes()) for s, e in zip(starts, ends)], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (blocks.join(F.broadcast(shards), "shard")
            .select((F.col("start") + F.col("before")).alias("before"), "doc_ids", "ends", "bits", "ids")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_digest(spark: SparkSession, location: str) -> DataFrame:
    """Writes the whole documents table as token files and reads every document back."""
    path = new_folder(spark)
    write_token_files(read_table(spark, location, "documents"), path)
    return read_token_files(spark, path)
