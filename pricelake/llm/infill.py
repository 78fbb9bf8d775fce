"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two of its unit ends, a unit being a word with the white space
before it. The cuts are found without splitting the text: eight UTF-8 bytes at
a time are read as one number, the bytes that end a unit are marked by
arithmetic on it, and the marks are counted. A cut is then the byte that holds
the mark of a given rank: a binary search over the running counts finds its
number, and the counts inside it find the byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tokens import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_U = np.uint64
_ONES = 0x0101010101010101
_HIGH, _LOW7 = _U(0x80 * _ONES), _U(0x7F * _ONES)


def _at_least(words: np.ndarray, least: int) -> np.ndarray:
    """High bit of each byte whose low seven bits are ``least`` or more."""
    return (words & _LOW7) + _U((0x80 - least) * _ONES) & _HIGH


def white_space(words: np.ndarray) -> np.ndarray:
    """High bit of each byte that is a space or one of the codes 9 to 13."""
    control = _at_least(words, 0x09) & ~_at_least(words, 0x0E)
    space = _at_least(words, 0x20) & ~_at_least(words, 0x21)
    return (control | space) & ~words


class Units:
    """Ends of the units of many texts that lie behind one another in one buffer."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        words = np.zeros(len(data) // 8 + 2, np.uint64)
        words.view(np.uint8)[: len(data)] = data
        space = white_space(words)
        following = space >> _U(8)
        following[:-1] |= space[1:] << _U(56)
        self.marks = ~space & _HIGH & following
        # The last byte of a text always ends a unit.
        self.marks.view(np.uint8)[ends[ends > starts] - 1] = 0x80
        self.counts = np.concatenate(([0], np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)))
        self.before = self.rank(starts)
        self.sizes = self.rank(ends) - self.before
        self.starts = starts

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Number of marks before each byte."""
        word = at >> 3
        below = (_U(1) << (at & 7).astype(np.uint64) * _U(8)) - _U(1)
        return self.counts[word] + np.bitwise_count(self.marks[word] & below)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """Byte behind the first ``units`` units of each text."""
        wanted = self.before + units
        word = np.maximum(np.searchsorted(self.counts, wanted) - 1, 0)
        left = wanted - self.counts[word]
        # Byte k of the product counts the marks in the bytes up to k.
        running = ((self.marks[word] >> _U(7)) * _U(_ONES)).view(np.uint8).reshape(-1, 8)
        return np.where(units > 0, word * 8 + (running < left[:, None]).sum(axis=1) + 1, self.starts)


def _text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the edges between them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8))[edges[0] : edges[-1]], edges - edges[0]


def fill_in_middle(documents: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Return doc_id, text, n (units), form, prefix_chars, middle_chars and output.

    ``rate`` % of the texts are rearranged: of these ``suffix_first`` % as
    ``<S>`` suffix ``<P>`` prefix ``<M>`` middle (form spm), the others as ``<P>``
    prefix ``<S>`` suffix ``<M>`` middle (psm). The rest stay as they are (plain),
    as do empty texts and those that contain one of the three marks. ``seed`` and
    doc_id decide, so repeated rows get the same form and reruns agree.

    Null texts count as empty. A null doc_id is treated like an empty one. Other
    columns are ignored.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    numbers = F.transform(F.sequence(F.lit(1), F.lit(25), F.lit(8)), lambda at: F.conv(F.substr(F.col("digest"), at, F.lit(8)), 16, 10).cast("long"))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest")).select(
        "doc_id", "text", numbers.alias("h"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for batch in batches for piece in slices(batch)):
            data, edges = _text_buffer(batch["text"])
            units = Units(data, edges[:-1], edges[1:])
            h = np.array(batch["h"].to_pylist(), np.int64).reshape(-1, 4)
            one, two = h[:, 0] % (units.sizes + 1), h[:, 1] % (units.sizes + 1)
            first, second = units.cut(np.minimum(one, two)), units.cut(np.maximum(one, two))
            out = []
            for text, a, b, c, d, share, kind in zip(
                    batch["text"].to_pylist(), *map(np.ndarray.tolist, (edges[:-1], first, second, edges[1:], h[:, 2], h[:, 3]))):
                if not text or share % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    out.append(("plain", None, None, text))
                    continue
                prefix, middle, suffix = (data[x:y].tobytes().decode() for x, y in ((a, b), (b, c), (c, d)))
                if kind % 100 < suffix_first:
                    out.append(("spm", len(prefix), len(middle), f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"))
                else:
                    out.append(("psm", len(prefix), len(middle), f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"))
            if out:
                kinds = pa.string(), pa.int64(), pa.int64(), pa.string()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["text"], pa.array(units.sizes), *map(pa.array, zip(*out), kinds)],
                    ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"doc_id {kind}, text string, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output from."""
    p, s, m = F.instr(output, PREFIX), F.instr(output, SUFFIX), F.instr(output, MIDDLE)
    part = lambda start, end: F.substr(output, start + 3, end - start - 3)
    end = F.length(output) + 1
    return (F.when(form == "psm", F.concat(part(p, s), part(m, end), part(s, m)))
            .when(form == "spm", F.concat(part(p, m), part(m, end), part(s, p)))
            .otherwise(output))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents rearranged for infilling, as digests of the output and of
    the text rebuilt from it."""
    made = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        F.col("doc_id").cast("long").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
