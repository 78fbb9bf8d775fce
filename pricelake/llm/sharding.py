"""Shards of equal bytes that keep similar documents together.

The metadata of documents span a space with one dimension each for id, source,
language and size. The space is split like a k-d tree: every part is cut at
its byte-weighted median along its widest dimension, until each leaf is one
shard. Medians come from nested histograms, so no documents are sorted or
gathered; only one row per part reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricelake.sources.staging import staged

DIMENSIONS = ["by_id", "by_source", "by_language", "by_size"]
#: Bits of a coordinate, and of the hash of doc_id that parts equal coordinates.
BITS, TIES = 20, 40
#: Bits resolved by one histogram.
STEP = 15
#: Parts of a shard in which rows are numbered side by side.
BLOCKS = 256


def _coordinates(documents: DataFrame) -> DataFrame:
    """Sizes and checksums with coordinates from 0 to 2**BITS - 1; equal values stay equal."""
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = staged(documents.select(
        "doc_id", "source", "lang", (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32")), "sizes")
    low, high = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    width = max(1, (high or 0) - (low or 0) + 1)
    name = lambda column: F.shiftright(F.crc32(F.coalesce(column, F.lit("")).cast("binary")), 32 - BITS)
    top = (1 << BITS) - 1
    return staged(rows.select(
        "doc_id", "size", "text_crc32",
        F.coalesce(F.floor((F.col("doc_id") - F.lit(low or 0)) / F.lit(float(width)) * top), F.lit(0)).alias("by_id"),
        name("source").alias("by_source"), name("lang").alias("by_language"),
        F.least(F.lit(top), F.floor(F.log2("size") / 40 * top)).alias("by_size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text_crc32"), 64 - TIES).alias("tie")), "coordinates")


def _by_part(parts: dict[int, object], value) -> Column:
    """An expression with one constant or column for each part."""
    return F.element_at(F.create_map(*[x for k, v in parts.items() for x in (F.lit(k), value(v))]), F.col("part"))


def _medians(rows: DataFrame, shares: dict[int, float]) -> dict[int, int]:
    """The key in each part below which the part's share of bytes lies.

    ``rows`` has part, key and size. Of the two sides that the last document
    could fall on, the nearer to the share wins.
    """
    totals = {r.part: r.bytes for r in rows.groupBy("part").agg(F.sum("size").alias("bytes")).collect()}
    rest = {part: shares[part] * size for part, size in totals.items()}
    path = dict.fromkeys(totals, 0)
    for shift in range(BITS + TIES - STEP, -1, -STEP):
        inside = rows.where(F.shiftright("key", shift + STEP) == _by_part(path, lambda v: F.lit(v).cast("long")))
        counts = inside.groupBy("part", F.shiftright("key", shift).alias("bucket")).agg(F.sum("size").alias("bytes"))
        running = F.sum("bytes").over(W.partitionBy("part").orderBy("bucket"))
        edges = counts.withColumn("before", running - F.col("bytes")).where(
            F.col("before") <= _by_part(rest, lambda v: F.lit(float(v)))).groupBy("part").agg(
            F.max_by(F.struct("bucket", "before", "bytes"), "bucket").alias("edge"))
        for r in edges.collect():
            path[r.part] = r.edge.bucket
            rest[r.part] -= r.edge.before
            if shift == 0 and 2 * rest[r.part] > r.edge.bytes:
                path[r.part] += 1
    return path


def shard(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Return (doc_id, size, text_crc32, shard, slot) for every row.

    ``size`` is the UTF-8 bytes of the text plus 1; shards get near equal sums of
    it. ``slot`` numbers the rows of a shard from 0 without gaps. Null texts
    count as empty, null metadata as an empty value. Equal texts are ordinary
    rows, so a large group of copies is spread. An empty table gives no rows.
    """
    rows = _coordinates(documents).withColumn("part", F.lit(0).cast("long"))
    leaves = {0: shards}
    while any(n > 1 for n in leaves.values()):
        extents = rows.groupBy("part").agg(
            *[(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]).collect()
        if not extents:
            break
        widest = {r.part: max(DIMENSIONS, key=lambda d: r[d]) for r in extents if leaves[r.part] > 1}
        coordinate = _by_part(widest, F.col)
        keyed = rows.withColumn("key", F.shiftleft(coordinate.cast("long"), TIES) + F.col("tie"))
        cuts = _medians(keyed.where("key is not null"), {k: (leaves[k] // 2) / leaves[k] for k in widest})
        above = F.coalesce((F.col("key") >= _by_part(cuts, lambda v: F.lit(v).cast("long"))).cast("long"), F.lit(0))
        rows = staged(keyed.withColumn("part", 2 * F.col("part") + above).drop("key"), "parts")
        leaves = {2 * k + side: (n // 2, n - n // 2)[side] if n > 1 else n * (1 - side)
                  for k, n in leaves.items() for side in (0, 1)}
    numbers = {part: i for i, part in enumerate(sorted(k for k, n in leaves.items() if n))}
    placed = rows.withColumn("shard", _by_part(numbers, F.lit)).withColumn("block", F.col("tie") % BLOCKS)
    counts = placed.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    before = counts.select("shard", "block", (F.sum("rows").over(W.partitionBy("shard").orderBy("block"))
                                              - F.col("rows")).alias("before"))
    place = F.row_number().over(W.partitionBy("shard", "block").orderBy("tie", "doc_id", "text_crc32", "size")) - 1
    return placed.withColumn("place", place).join(before, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
        (F.col("before") + F.col("place")).alias("slot"))


def equal_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    return shard(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
