"""Fingerprints of texts that stay alike when part of a text changes.

A hash rolls over every seven bytes, and where its value ends in enough zero
bits a piece ends. As only the bytes nearby decide that, a change moves no
borders elsewhere. Each piece is hashed to one letter. The number of zero bits
grows with the text, so a fingerprint has about 32 to 64 letters; a second,
coarser line of letters allows comparison with texts up to twice as long.
Fingerprints are compared by the edit distance of their letters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .textbytes import as_bytes, gram_hashes, prefix_hashes, span_hashes
from .tokens import slices

#: Bytes that decide whether a piece ends.
WINDOW = 7
#: Letters that a text has at most on average, and twice that at most.
LETTERS = 64
#: Zero bits for the shortest texts: pieces of four bytes on average.
LEAST_BITS = 2
#: Ranges of doc_id that rows are dealt into at most; beyond, ranges grow.
MOST_PARTS = 50_000

_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def fingerprint(text: str | None) -> str:
    """``bits:letters:letters``, the second line with one zero bit more.

    Equal texts have equal fingerprints; null counts as empty, which is ``2::``.
    """
    data = as_bytes(text)
    bits = max(LEAST_BITS, (max(len(data) - 1, 0) // LETTERS).bit_length())
    hashes = gram_hashes(data, WINDOW) if len(data) >= WINDOW else np.zeros(0, np.uint64)
    ends = np.flatnonzero(hashes & np.uint64((1 << bits) - 1) == 0)
    # Repetitive texts may end pieces everywhere.
    while len(ends) > 2 * LETTERS and bits < 63:
        bits += 1
        ends = ends[hashes[ends] & np.uint64((1 << bits) - 1) == 0]
    if bits == 63:
        ends = ends[:0]
    prefix = prefix_hashes(data)

    def letters(ends: np.ndarray) -> str:
        edges = np.unique(np.concatenate(([0], ends + WINDOW, [len(data)])))
        return _ALPHABET[span_hashes(prefix, edges[:-1], edges[1:]) >> np.uint64(58)].tobytes().decode()

    return f"{bits}:{letters(ends)}:{letters(ends[hashes[ends] >> np.uint64(bits) & np.uint64(1) == 0])}"


def with_fingerprints(table: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprints of text columns, given as {text column: new column}.

    All other columns stay as they are; a new column replaces one of its name.
    """
    kept = [f for f in table.schema if f.name not in columns.values()]
    schema = T.StructType([*kept, *(T.StructField(name, T.StringType()) for name in columns.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for batch in batches for piece in slices(batch)):
            made = [pa.array([fingerprint(x.as_py()) for x in batch[text]], pa.string()) for text in columns]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *made], schema.names)

    return table.mapInArrow(run, schema)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: one minus the edit distance
    of their letters as a share of the longer line.

    Lines are comparable when made with the same number of zero bits. Texts of
    very different lengths have none in common, which counts as 0. Two empty
    texts are alike. A null fingerprint gives null.
    """
    part = lambda x, i: F.split_part(x, F.lit(":"), F.lit(i))
    bits = part(one, 1).cast("int") - part(other, 1).cast("int")
    longest = lambda a, b: F.greatest(F.length(a), F.length(b), F.lit(1))
    alike = lambda a, b: 1 - F.levenshtein(a, b) / longest(a, b)
    return (F.when(one.isNull() | other.isNull(), None)
            .when(bits == 0, alike(part(one, 2), part(other, 2)))
            .when(bits == 1, alike(part(one, 2), part(other, 3)))
            .when(bits == -1, alike(part(one, 3), part(other, 2)))
            .otherwise(0.0))


def with_next(documents: DataFrame, columns: list[str], rows_per_part: int = 20_000,
              function: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None, schema: str | None = None) -> DataFrame:
    """Add ``next_`` columns with the values of the next row by descending doc_id.

    The first row follows the last. Rows of one doc_id are ordered by the
    columns, and null ids come last. Returns doc_id, the columns and the new
    ones, or what ``function`` makes of batches of them, described by ``schema``.

    Rows are dealt into ranges of doc_id that end at ids which exist. The first
    row of each range is sent along to the range before as well, so every range
    can be walked on its own, in order and in bounded memory.
    """
    lowest = F.lit(-(1 << 63))
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), lowest).alias("key"),
                            F.col("doc_id").cast("long").alias("doc_id"), *columns)
    count, highest = rows.agg(F.count("*"), F.max("key")).first()
    parts = min(-(-count // rows_per_part), MOST_PARTS)
    # Eight times as many ids as needed, drawn by their hash, make the ranges nearly equal.
    every = max(1, count // (8 * max(1, parts)))
    drawn = rows.where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).select("key").distinct() if parts > 1 else rows.limit(0)
    bounds = np.unique(np.array([highest or 0, *sorted(r.key for r in drawn.collect())[7::8]], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch["key"].to_numpy()
            part = np.searchsorted(bounds, key)
            first = np.flatnonzero(bounds[np.minimum(part, len(bounds) - 1)] == key)
            for chosen, to, guest in ((batch, part, False), (batch.take(pa.array(first)), (part[first] + 1) % len(bounds), True)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to.astype(np.int32)), pa.array(np.full(len(to), guest)), *chosen.columns], ["part", "guest", *batch.schema.names])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
            last = table.slice(table.num_rows - 1).to_batches()[0]
            here, following = table.slice(0, table.num_rows - 1), table.slice(1)
            for c in columns:
                here = here.append_column(f"next_{c}", following[c])
            here = here.filter(pc.invert(here["guest"])).drop_columns(["part", "guest", "key"])
            yield from map(function, here.to_batches()) if function else here.to_batches()

    dealt = rows.mapInArrow(deal, T.StructType([T.StructField("part", T.IntegerType()), T.StructField("guest", T.BooleanType()), *rows.schema]))
    order = dealt.repartition(max(parts, 1), "part").sortWithinPartitions("part", "guest", F.desc("key"), *columns)
    own = rows.drop("key").schema
    return order.mapInArrow(walk, schema or T.StructType([*own, *(T.StructField(f"next_{c}", own[c].dataType) for c in columns)]))


def _edited(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace the last third of each text by the start of the next; fingerprint all three."""
    known = lru_cache(4)(fingerprint)  # the next text is the text of the next row
    rows = []
    for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns)):
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        rows.append((doc_id, len(text), sha256(edited.encode()).hexdigest(), known(text), fingerprint(edited), known(following)))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 6, kinds)], names)


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, compared with those of the next document
    and of a text whose last third was replaced by the next document's start."""
    texts = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts, ["text"], function=_edited, schema="doc_id long, n_chars long, edited_sha256 string, "
                     "fingerprint string, edited_fingerprint string, next_fingerprint string")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
