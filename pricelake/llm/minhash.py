"""Near-duplicate documents by one-permutation MinHash.

One hash of each word shingle gives both its bin and its rank there, so a
signature costs one pass over the distinct shingles. Empty bins take the value
of a bin found by their own random probe order (optimal densification).

Equal shingle sets are merged first and enter as one document. Documents that
agree in a band of the signature share a bucket. A small bucket yields all its
pairs, a large one first a star, its hub against the other members. Each of
these candidates is confirmed on the full shingle sets. Where a large bucket
still holds several groups after that, all its members of different groups are
compared with each other, block by block. So no pair that shares a bucket is
left out, and groups that the stars have joined cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.components import components
from pricelake.sources.staging import staged
from .grouping import boundaries, whole_groups
from .textbytes import as_bytes, mix, window_hashes, word_hashes

#: A pair at similarity 0.8 misses all 25 bands of 4 once in 500,000 times.
BANDS, ROWS = 25, 4
BINS = BANDS * ROWS
#: Buckets of at most so many documents give all their pairs.
SMALL = 4
#: Shingles in a block of documents, and how many a short document counts as. So a block holds some 2,000 documents at most.
BLOCK, SHORT = 1 << 19, 256
#: Up to so many ids are sent to all tasks, so that only the texts they need are shuffled.
FEW_IDS = 3_000_000

_PROBES = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``words`` words, A-Z lower-cased.

    Fewer words count as one shingle; a text without words has none.
    """
    hashes = word_hashes(_LOWER[as_bytes(text)])
    return np.unique(window_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def band_keys(found: np.ndarray) -> np.ndarray:
    """One bucket key per band for a non-empty sorted shingle set."""
    bins = ((found >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(bins.astype(np.int64), prepend=-1))
    filled = np.zeros(BINS, bool)
    filled[bins[first]] = True
    values = np.zeros(BINS, np.uint64)
    values[bins[first]] = found[first]
    source = _PROBES[np.arange(BINS), filled[_PROBES].argmax(axis=1)]
    values = np.where(filled, values, values[source]).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, k])
    return keys


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands): equal sets have equal set_a and set_b."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, a, b, bands = [], [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py(), words)
                n.append(len(found))
                a.append(found.sum(dtype=np.uint64))
                b.append(np.bitwise_xor.reduce(mix(found)) if len(found) else np.uint64(0))
                bands.append(band_keys(found).view(np.int64) if len(found) else None)
            longs = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(n, pa.int64()), longs(a), longs(b),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def shingle_sets(documents: DataFrame, words: int) -> DataFrame:
    """(id, shingles) with the full sets that confirm a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), words).view(np.int64) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(run, "id long, shingles array<long>")


def _buckets(documents: DataFrame) -> DataFrame:
    """(id, n, bucket, size, weight) of all documents in buckets that several share."""
    members = documents.select("id", "n", F.explode("bands").alias("bucket"))
    # Most buckets hold one document, so they are found by narrow rows, before anything else is gathered.
    shared = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.sum(F.greatest("n", F.lit(SHORT))).alias("weight")).where("size > 1")
    return staged(members.join(shared, "bucket"), "buckets")


def _candidates(met: DataFrame) -> DataFrame:
    """Pairs to compare first: all of small buckets, and a star for each large one."""
    member = F.struct("id", "n")
    small, large = met.where(F.col("size") <= SMALL), met.where(F.col("size") > SMALL)
    together = small.groupBy("bucket").agg(F.collect_list(member).alias("all"))
    every = together.select("all", F.explode("all").alias("a")).select("a", F.explode("all").alias("b")).where("a.id < b.id")
    hubs = large.groupBy("bucket").agg(F.min_by(member, F.struct(F.xxhash64("id"), "id")).alias("b"))
    stars = large.select("bucket", member.alias("a")).join(hubs, "bucket").select("a", "b").where("a.id <> b.id")
    return every.union(stars).select(
        F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"),
        F.least("a.n", "b.n").alias("fewer"), F.greatest("a.n", "b.n").alias("more")).distinct()


def _needed_sets(documents: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The full shingle sets of the documents with these ids."""
    ids = staged(ids.distinct(), "compared")
    if ids.count() <= FEW_IDS:
        ids = F.broadcast(ids)
    texts = documents.join(ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return staged(shingle_sets(texts, words), "shingles")


def _confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are alike enough, as links (a, b)."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * common >= percent * (F.col("fewer") + F.col("more") - common)).select("a", "b")


def _divided(large: DataFrame, parts: DataFrame) -> DataFrame:
    """Members of large buckets that still hold several groups, with ``part``, their group."""
    named = large.join(parts, "id", "left").withColumn("part", F.coalesce("component_id", "id")).drop("component_id")
    mixed = named.groupBy("bucket").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least <> most")
    return staged(named.join(mixed, "bucket", "left_semi"), "divided")


def _blocks(divided: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Blocks (id, block) of documents, and the pairs (a, b) of blocks to compare.

    A block is a piece of the documents around a large bucket, so that most
    documents that meet are near. Large groups have blocks of their own, which need no
    comparison with each other.
    """
    weight = F.greatest("n", F.lit(SHORT))
    near = divided.groupBy("id").agg(F.max(F.struct("weight", "bucket")).alias("home"))
    # Near documents may lack each other's largest bucket, so the largest that members of their buckets have brings them together.
    main = divided.select("id", "bucket").join(near, "id").groupBy("bucket").agg(F.max("home").alias("home"))
    homes = divided.join(main, "bucket").groupBy("id").agg(F.max("home").alias("home"), F.first("part").alias("part"),
                                                           F.first(weight).alias("own"))
    large = homes.groupBy("part").agg(F.sum("own").alias("held")).where(F.col("held") > BLOCK // 8)
    heaps = homes.join(large, "part", "left").select(
        "id", "own", F.xxhash64("home.bucket", F.when(F.col("held").isNotNull(), F.col("part"))).alias("heap"))
    pieces = heaps.groupBy("heap").agg(F.ceil(F.sum("own") / BLOCK).alias("pieces"))
    blocks = staged(heaps.join(pieces, "heap").select(
        "id", F.xxhash64("heap", F.pmod(F.xxhash64("id"), "pieces")).alias("block")), "blocks")
    held = divided.join(blocks, "id").groupBy("bucket", "block").agg(F.min("part").alias("least"), F.max("part").alias("most"))
    side = lambda name: held.select("bucket", *[F.col(c).alias(f"{name}_{c}") for c in ("block", "least", "most")])
    pairs = side("a").join(side("b"), "bucket").where(
        (F.col("a_block") <= F.col("b_block")) & (F.least("a_least", "b_least") < F.greatest("a_most", "b_most")))
    return blocks, pairs.select(F.col("a_block").alias("a"), F.col("b_block").alias("b")).distinct()


def common_shingles(a: pa.ListArray, b: pa.ListArray) -> np.ndarray:
    """How many shingles each set of ``a`` has in common with each of ``b``."""
    entries = [(np.repeat(np.arange(len(x)), x.value_lengths().to_numpy()), x.flatten().to_numpy()) for x in (a, b)]
    both = np.intersect1d(entries[0][1], entries[1][1])
    found = np.zeros((len(a), len(b)), np.float32)
    if not len(both):
        return found
    rows, columns = [], []
    for row, value in entries:
        column = np.minimum(np.searchsorted(both, value), len(both) - 1)
        known = both[column] == value
        order = np.argsort(column[known], kind="stable")
        rows.append(row[known][order])
        columns.append(column[known][order])
    counts = [np.bincount(c, minlength=len(both)) for c in columns]
    # Shingles in many sets are counted by matrix products, the others one by one.
    often = counts[0] * counts[1] * 64 > found.size
    place = np.cumsum(often) - 1
    for at in range(0, int(often.sum()), 1024):
        sides = []
        for row, column in zip(rows, columns):
            here = often[column] & (place[column] >= at) & (place[column] < at + 1024)
            side = np.zeros((found.shape[len(sides)], 1024), np.float32)
            side[row[here], place[column[here]] - at] = 1
            sides.append(side)
        found += sides[0] @ sides[1].T
    seldom = ~often[columns[0]]
    row, column = rows[0][seldom], columns[0][seldom]
    starts, times = (np.cumsum(counts[1]) - counts[1])[column], counts[1][column]
    cuts = np.searchsorted(np.cumsum(times), np.arange(0, times.sum(), 1 << 22), side="right")
    for first, last in zip(cuts, [*cuts[1:], len(times)]):
        n = times[first:last]
        other = np.arange(n.sum()) + np.repeat(starts[first:last] - (np.cumsum(n) - n), n)
        np.add.at(found.reshape(-1), np.repeat(row[first:last], n) * len(b) + rows[1][other], 1)
    return found


def _spanning(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links (row, column) that join all that the given ones join, without spare ones."""
    rows, columns = linked.any(axis=1), np.ones(linked.shape[1], bool)
    for start in np.flatnonzero(rows):
        waiting = [start] if rows[start] else []
        rows[start] = False
        while waiting:
            row = waiting.pop()
            for column in np.flatnonzero(linked[row] & columns):
                columns[column] = False
                yield row, column
                for other in np.flatnonzero(linked[:, column] & rows):
                    rows[other] = False
                    waiting.append(other)
                    yield other, column


def _block_links(sets: DataFrame, blocks: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents of paired blocks, as many as it takes to join them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["pair"], 1 << 24):
            starts = boundaries(table, ["pair"])
            for start, end in zip(starts, [*starts[1:], table.num_rows]):
                group = table.slice(start, end - start).combine_chunks()
                second = group["second"].to_numpy()
                sides = [group.filter(pa.array(second == x)) for x in (False, True)] if second.any() else [group, group]
                ids = [x["id"].to_numpy() for x in sides]
                found = [x["shingles"].combine_chunks() for x in sides]
                common = common_shingles(*found).astype(np.float64)
                sizes = [x.value_lengths().to_numpy().astype(np.int64) for x in found]
                linked = (100.0 + percent) * common >= percent * (sizes[0][:, None] + sizes[1])
                links = np.array([(ids[0][i], ids[1][j]) for i, j in _spanning(linked)], np.int64).reshape(-1, 2)
                links = links[links[:, 0] != links[:, 1]]
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    pair = F.xxhash64("a", "b").alias("pair")
    sides = pairs.select(pair, F.lit(False).alias("second"), F.col("a").alias("block")).union(
        pairs.where("a <> b").select(pair, F.lit(True), "b"))
    rows = sides.join(blocks, "block").join(sets, "id").select("pair", "second", "id", "shingles")
    return rows.repartition("pair").sortWithinPartitions("pair").mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row.

    Documents are linked when their sets of ``words``-word shingles share at
    least ``percent`` % of their union. ``component_id`` is the smallest doc_id
    reachable through links; that document is kept. Null and empty texts, and
    those without words, link with nothing. Repeated rows appear as often as
    they came. Columns other than doc_id and text are ignored.
    """
    signed = staged(signatures(documents, words), "signatures")
    merged = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    merged = staged(merged, "sets")
    met = _buckets(merged)
    large = met.where(F.col("size") > SMALL)
    pairs = staged(_candidates(met).where(100 * F.col("fewer") >= percent * F.col("more")), "candidates")
    sets = _needed_sets(documents, pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(large.select("id")), words)
    links = staged(_confirmed(sets, pairs, percent), "links")
    parts = components(links)
    divided = _divided(large, parts)
    if not divided.isEmpty():
        parts = components(links.union(staged(_block_links(sets, *_blocks(divided), percent), "links")))
    classes = merged.select("set_a", "set_b", "id").join(parts, "id", "left").select(
        "set_a", "set_b", F.coalesce("component_id", "id").alias("component_id"))
    return signed.join(classes, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def minhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, 85 % alike."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), words=3, percent=85)
