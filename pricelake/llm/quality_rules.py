"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule; a policy is a named, versioned set of rules. What
a policy keeps, and what it would keep without one of its rules, then follows
from bitwise operations on the ledger, without reading a text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .textbytes import SPACE, as_bytes, runs, window_hashes, word_hashes

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LOWER = np.zeros(256, bool)
_LOWER[97:123] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower",
            "n_exclamations"]

#: Rule name and the SQL condition under which a document fails it. A rule's
#: bit is its place in this list, so rules are appended, never reordered.
RULES = [
    ("too_short", "n_words < 50"),
    ("repeats_itself", "100 * n_repeat_words > 50 * n_words"),
    ("symbol_noise", "20 * n_symbols > word_chars"),
    ("repeated_lines", "n_lines >= 4 and 10 * n_dup_lines > 3 * n_lines"),
    ("shouting", "n_upper > n_lower and n_upper >= 50"),
    ("exclamations", "10 * n_exclamations > 3 * n_words"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
]

#: Versioned policies: the rules whose failure rejects a document.
POLICIES = {
    "base": ["too_short", "repeats_itself"],
    "v1": ["too_short", "repeats_itself", "symbol_noise", "shouting"],
    "v2": [name for name, _ in RULES],
}


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measurements of one whole text, in the order of ``MEASURES``.

    Words are runs of anything but ASCII white space. A repeated word is one
    inside a window of three words that the text holds at least twice.
    """
    data = as_bytes(text)
    starts, _ = runs(~SPACE[data])
    n = len(starts)
    windows = window_hashes(word_hashes(data), 3)
    repeated = np.zeros(n, bool)
    if len(windows):
        _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        twice = counts[which] > 1
        for k in range(3):
            repeated[k : k + len(twice)] |= twice
    lines = [x for x in data.tobytes().split(b"\n") if x.strip()]
    return (n, int(np.count_nonzero(~SPACE[data] & ((data & 0xC0) != 0x80))), int(np.count_nonzero(_SYMBOL[data])),
            len(lines) - len(set(lines)), int(repeated.sum()), len(lines), int(np.count_nonzero(_UPPER[data])),
            int(np.count_nonzero(_LOWER[data])), int(np.count_nonzero(data == 33)))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([measure_text(x.as_py()) for x in batch["text"]], np.int64).reshape(-1, len(MEASURES))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), *(pa.array(column) for column in rows.T)], ["doc_id", *MEASURES])


def rule_mask(names: list[str]) -> int:
    """The failure bits of the named rules; an unknown name is an error."""
    order = [name for name, _ in RULES]
    return sum(1 << order.index(name) for name in set(names))


def ledger(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, the measurements and ``failures``.

    Null and empty texts measure zero throughout and fail ``too_short``.
    Repeated rows are measured each; further input columns are ignored.
    """
    schema = "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES)
    measured = documents.select("doc_id", "text").mapInArrow(_measure, schema)
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, (_, condition) in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: how many documents fail it, how many fail it
    alone, and how many the policy would keep without it."""
    mask = rule_mask(POLICIES[policy])
    patterns = entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_mask([name])).cast("long").alias("bit"))
                      for name in POLICIES[policy]])
    each = patterns.select("failed", "n", F.explode(rules).alias("r")).select("failed", "n", "r.rule", "r.bit")
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0)).alias
    return each.groupBy("rule").agg(
        count(F.col("failed").bitwiseAND(F.col("bit")) != 0)("failing"),
        count(F.col("failed") == F.col("bit"))("failing_alone"),
        count((F.col("failed") == 0) | (F.col("failed") == F.col("bit")))("kept_without"))


def quality_verdicts(spark: SparkSession, root: str, policy: str = "v2") -> DataFrame:
    """Measurements and verdicts of every document under a policy."""
    entries = ledger(spark.read.parquet(f"{root}/documents.parquet"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), (passes("base") & passes(policy)).alias("kept"), "failures")
