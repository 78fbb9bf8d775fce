"""Pack documents into training sequences by the sum-of-squares rule.

Each piece goes where the sum, over all gaps, of the squared number of open
sequences with that gap becomes smallest. This keeps a mix of gaps in store,
so that later pieces of any length find a close fit.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.sources.staging import staged
from .tokens import default_tokenizer, encoder, slices

#: Pieces that one task packs. Each task leaves a few sequences part empty.
PIECES_PER_TASK = 250_000


def pack_lengths(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence and offset of each piece, given in the order to place them."""
    counts = np.zeros(capacity + 1, np.int64)
    waiting: dict[int, list[int]] = defaultdict(list)
    sequences, offsets, used = [], [], 0
    for length in lengths:
        # Change of half the sum of squares, by the gap that takes the piece. A full sequence is no longer open.
        change = counts[: capacity + 1 - length] - counts[length:] + 1
        change[0] = -counts[length]
        change[counts[length:] == 0] = np.iinfo(np.int64).max
        change[-1] = np.iinfo(np.int64).max - 1  # a new sequence only where none has room
        left = int(change.argmin())
        gap = left + length
        if gap == capacity:
            sequence, used = used, used + 1
        else:
            sequence = waiting[gap].pop()
            counts[gap] -= 1
        if left:
            waiting[left].append(sequence)
            counts[left] += 1
        sequences.append(sequence)
        offsets.append(capacity - gap)
    return sequences, offsets


def document_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's token ids.

    Documents end with ``end_id``. Only those longer than ``capacity`` are cut,
    into full pieces behind a first one that takes the remainder.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in (piece for batch in batches for piece in slices(batch)):
            out = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                ids += end
                n = len(ids) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                out += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b]))
                        for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to ``capacity`` tokens.

    Longer pieces are placed first. The same rows give the same packing.
    """
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is not None and table.num_rows:
            sequences, offsets = pack_lengths(table["length"].to_pylist(), capacity)
            first = TaskContext.get().partitionId() << 32
            yield from table.append_column("sequence_id", pa.array(np.array(sequences, np.int64) + first)).append_column(
                "offset", pa.array(offsets, pa.int64())).combine_chunks().to_batches()

    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))
    order = [F.desc("length"), *[c for c in pieces.columns if c != "length"]]
    return pieces.repartition(tasks, F.xxhash64("doc_id", "piece")).sortWithinPartitions(*order).mapInArrow(run, schema)


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = 2048,
                   end_id: int = 0) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. Null and empty texts are a single ``end_id``.
    Repeated rows are packed each. Other columns are ignored.
    """
    path = tokenizer or default_tokenizer()
    return pack(staged(document_pieces(documents, path, capacity, end_id), "pieces"), capacity)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
