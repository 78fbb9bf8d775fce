"""Which tokens of two tokenizers correspond, as learned from a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same
byte, the two are linked, and the tokens since the last such byte form a group.

Links are kept as an inverted index: for each pair of ids, a bitmap of the
documents that link it. Further bitmaps, the multiplicity planes, hold in
binary how many more times each document does so. Only bytes of a bitmap that
are not zero are stored, each with its place. Counts come from counting bits,
and the same bitmaps carry the scores of the pairs back to the documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from pricelake.sources.staging import staged
from .tokens import default_tokenizer, encoder, slices

#: Documents in one block, whose bitmaps are built together.
BLOCK_DOCUMENTS = 1 << 16
#: A block is closed earlier once it holds so many links.
BLOCK_LINKS = 2_000_000

_TEXTS = pa.schema([("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()),
                    ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string())])
_POSTINGS = pa.schema([("block", pa.int64()), ("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64()),
                       ("documents", pa.int64()), ("links", pa.int64()), ("places", pa.binary()), ("bits", pa.binary())])
_BOTH = pa.unify_schemas([_TEXTS, _POSTINGS])


def default_pieces() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary. Printable bytes stand
    for themselves there, the others for the code points from 256, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        known = all(c in byte_of for c in token)
        out[i] = bytes(map(byte_of.__getitem__, token)) if known else token.encode()
    return out


def piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a sentencepiece model with byte fallback."""
    return [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]


class Aligner:
    """Encodes texts with both tokenizers and finds where their tokens end together."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a = encoder(byte_file, special=False)
        self.b = SentencePieceProcessor(model_file=piece_file)
        self.a_bytes = byte_level_tokens(self.a.tokenizer.get_vocab())
        self.b_bytes = piece_tokens(self.b)
        self.a_sizes = np.array([len(x) for x in self.a_bytes])
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        # Each id as written inside a group and at the end of its side.
        n = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in n]
        self.marks = len(n)

    def tokens(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of a space and the text by both; none where they don't give back its bytes."""
        texts = [text or "" for text in texts]
        none = np.zeros(0, np.int64)
        for text, a, b in zip(texts, self.a.encode([" " + x for x in texts]), self.b.encode(texts, num_threads=1)):
            raw = (" " + text).encode("utf-8", "surrogatepass")
            ids = np.frombuffer(a, "<u4").astype(np.int64)
            if text and b"".join(map(self.b_bytes.__getitem__, b)) == raw and b"".join(
                    map(self.a_bytes.__getitem__, ids.tolist())) == raw:
                yield ids, np.array(b, np.int64)
            else:
                yield none, none

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index in ``a`` and in ``b`` of the tokens that end together."""
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        at = np.minimum(np.searchsorted(ends_a, ends_b), len(a) - 1)
        together = ends_a[at] == ends_b if len(a) else np.zeros(0, bool)
        return at[together], np.flatnonzero(together)

    def groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group, those of ``a`` first."""
        if not len(a):
            return ""
        codes = np.empty(len(a) + len(b), np.int64)
        # Before a token of a stand the b's of earlier groups, before one of b the a's up to its own group.
        b_before = np.concatenate(([0], last_b + 1))[np.searchsorted(last_a, np.arange(len(a)))]
        a_before = (last_a + 1)[np.searchsorted(last_b, np.arange(len(b)))]
        a, b = a.copy(), b.copy()
        a[last_a] += self.marks
        b[last_b] += 2 * self.marks
        codes[np.arange(len(codes) - len(b)) + b_before] = a
        codes[np.arange(len(codes) - len(a)) + a_before] = b
        return "".join(map(self.written.__getitem__, codes.tolist()))[:-1]


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One aligner per pair of files and Python process."""
    if (byte_file, piece_file) not in _aligners:
        _aligners[byte_file, piece_file] = Aligner(byte_file, piece_file)
    return _aligners[byte_file, piece_file]


def _bitmap(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted links (pair and place in the block) into the bytes of their pairs' bitmaps."""
    byte = links >> np.uint64(3)
    first = np.flatnonzero(np.diff(byte, prepend=~byte[:1]))
    return byte[first], np.bitwise_or.reduceat(np.uint8(1) << (links & np.uint64(7)).astype(np.uint8), first)


def link_keys(a: np.ndarray, b: np.ndarray, place: int) -> np.ndarray:
    """Links of the document at a place of its block, as one number each."""
    return a.astype(np.uint64) << np.uint64(40) | b.astype(np.uint64) << np.uint64(16) | np.uint64(place)


def postings(block: int, links: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Bitmaps of one block from the keys of its links.

    The first bitmap of a pair marks all its documents. The multiplicity planes
    follow: a document in one with ``times`` t links the pair t times more.
    """
    links, more = np.unique(links, return_counts=True)
    more -= 1
    planes = [(1 << k, links[more >> k & 1 == 1]) for k in range(int(more.max(initial=0)).bit_length())]
    for is_plane, (times, marked) in enumerate([(1, links), *planes]):
        if not len(marked):
            continue
        byte, bits = _bitmap(marked)
        pair = byte >> np.uint64(13)
        first = np.flatnonzero(np.diff(pair, prepend=~pair[:1]))
        edges = np.append(first, len(byte))

        def cut(values: np.ndarray) -> pa.Array:
            offsets = (edges * values.itemsize).astype(np.int32)
            return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(values)])

        counts = np.add.reduceat(np.bitwise_count(bits), first, dtype=np.int64)
        columns = [np.full(len(first), block), pair[first] >> np.uint64(24), pair[first] & np.uint64(0xFFFFFF),
                   np.full(len(first), times), np.zeros_like(counts) if is_plane else counts, times * counts]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c.astype(f.type.to_pandas_dtype())) for c, f in zip(columns, _POSTINGS)),
             cut((byte & np.uint64(8191)).astype("<u2")), cut(bits)], schema=_POSTINGS)


def _padded(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Add the columns of the other kind of row, as nulls."""
    return pa.RecordBatch.from_arrays(
        [batch[f.name] if f.name in batch.schema.names else pa.nulls(batch.num_rows, f.type) for f in _BOTH], schema=_BOTH)


def align(documents: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Encode texts with both tokenizers; return their groups and their links.

    Rows of two kinds share one table, so that texts are encoded once. Those
    with a ``place`` describe a text: doc_id, n_a, n_b (tokens), n_groups,
    n_links, and ``groups`` as ``a1,a2|b1;a3|b2,b3``. The others are postings
    of a pair of ids (a, b) over the texts of a block, for ``pair_counts`` and
    ``link_scores``.

    Null and empty texts, and those whose bytes a tokenizer changes, have no
    tokens. Repeated rows count each, and columns beside doc_id and text are
    ignored. Strings of special tokens are ordinary text.
    """
    files = byte_file or default_tokenizer(), piece_file or default_pieces()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner(*files)
        block, place, links, size = TaskContext.get().partitionId() << 32, 0, [], 0

        def close() -> Iterator[pa.RecordBatch]:
            return map(_padded, postings(block, np.concatenate(links))) if links else iter(())

        for batch in (piece for batch in batches for piece in slices(batch, 2 << 20)):
            rows = []
            for doc_id, (a, b) in zip(batch["doc_id"].to_pylist(), tools.tokens(batch["text"].to_pylist())):
                last_a, last_b = tools.align(a, b)
                n = len(last_a)
                rows.append((block, place, doc_id, len(a), len(b), n, n, tools.groups(a, b, last_a, last_b)))
                links.append(link_keys(a[last_a], b[last_b], place))
                place, size = place + 1, size + n
                if place == BLOCK_DOCUMENTS or size >= BLOCK_LINKS:
                    yield from close()
                    block, place, links, size = block + 1, 0, [], 0
            if rows:
                yield _padded(pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), _TEXTS)], schema=_TEXTS))
        yield from close()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, from_arrow_schema(_BOTH))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, documents, links, best) of every linked pair of ids: how many
    documents link it, how often, and whether no other ``a`` is linked with
    this ``b`` more often."""
    counts = aligned.where("place is null").groupBy("a", "b").agg(
        F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    # A window holds the partners of one id, at most as many as the other vocabulary has ids.
    return counts.withColumn("best", F.col("links") == F.max("links").over(W.partitionBy("b")))


def _spread(table: pa.Table) -> pa.Table:
    """Add up the scores of the pairs over the documents of one block."""
    best, total = np.zeros(BLOCK_DOCUMENTS, np.int64), np.zeros(BLOCK_DOCUMENTS, np.int64)
    for batch in table.to_batches(max_chunksize=50_000):
        bits = batch["bits"].to_pylist()
        row = np.repeat(np.arange(len(bits)), [len(x) for x in bits])
        bits = np.frombuffer(b"".join(bits), np.uint8)
        first = np.frombuffer(b"".join(batch["places"].to_pylist()), "<u2").astype(np.int64) * 8
        times = batch["times"].to_numpy()
        scores = (best, times * batch["best"].to_numpy(zero_copy_only=False)), (total, times * batch["links"].to_numpy())
        for k in range(8):
            held = np.flatnonzero(bits >> k & 1)
            for sums, score in scores:
                np.add.at(sums, first[held] + k, score[row[held]])
    place = np.flatnonzero(total)
    return pa.table({"block": np.full(len(place), table["block"][0].as_py()), "place": place.astype(np.int32),
                     "n_best": best[place], "count_sum": total[place]})


def link_scores(aligned: DataFrame) -> DataFrame:
    """Add to each text of ``align`` how usual its links are in the whole corpus.

    ``count_sum`` adds up, over the text's links, how often their pair of ids is
    linked anywhere; ``n_best`` counts the links whose pair is the most frequent
    of its ``b``. Returns the rows of texts, with the columns that the caller
    kept or added.
    """
    aligned = staged(aligned, "alignment")
    own = [f.name for f in _POSTINGS if f.name != "block"]
    bitmaps = aligned.where("place is null").select("block", "a", "b", "times", "places", "bits")
    scored = bitmaps.join(pair_counts(aligned), ["a", "b"]).drop("a", "b", "documents")
    sums = scored.groupBy("block").applyInArrow(_spread, "block long, place int, n_best long, count_sum long")
    return aligned.where("place is not null").drop(*own).join(sums, ["block", "place"], "left").drop(
        "block", "place").fillna(0, ["n_best", "count_sum"])


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of a byte-level and a piece tokenizer over all documents, with
    the groups of each text as a digest."""
    aligned = align(spark.read.parquet(f"{root}/documents.parquet"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return link_scores(aligned.withColumn("groups_sha256", digest).drop("groups"))
