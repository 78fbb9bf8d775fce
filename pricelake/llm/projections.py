"""Near-duplicate embeddings by counting collisions on random projections.

A vector is projected on many random lines. Two close vectors lie within a
narrow window of each other on most of the lines, others on few. The number of
lines on which a pair meets in the window centred on one of them decides
whether the pair is verified by its cosine; the count needed is calibrated so
that a pair at the threshold passes but once in a million.

Windows on single lines would pair a constant share of all vectors. So vectors
are first sorted into cells of several lines taken together, in many
independent tables; windows are counted inside the cells. The number of lines
per cell grows with the logarithm of the row count, which keeps cells small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.components import components
from .grouping import boundaries, whole_groups
from pricelake.sources.staging import staged

#: Lines on which window collisions are counted, and the window's half width
#: as a multiple of the distance between vectors at the threshold.
LINES, REACH = 24, 2.0
#: Share of pairs at the threshold that may meet in no table, or fail the count.
MISSED_BY_TABLES, MISSED_BY_COUNT = 1e-5, 1e-6
#: Vectors expected in a cell, and the most that one task compares at once.
CELL, BLOCK = 16, 1024


def plan(n_vectors: int, cosine: float) -> tuple[int, int]:
    """Lines per cell and number of tables for so many vectors."""
    lines = max(1, min(30, math.ceil(math.log2(max(2, n_vectors) / CELL))))
    together = (1 - math.acos(cosine) / math.pi) ** lines
    return lines, math.ceil(math.log(MISSED_BY_TABLES) / math.log1p(-together))


def needed_collisions() -> int:
    """The largest count that a pair at the threshold falls short of at most
    once in 1 / ``MISSED_BY_COUNT`` times."""
    meets = math.erf(REACH / math.sqrt(2))
    below, count = 0.0, 0
    while count < LINES:
        below += math.comb(LINES, count) * meets**count * (1 - meets) ** (LINES - count)
        if below > MISSED_BY_COUNT:
            break
        count += 1
    return count


def _lines(dimension: int, number: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimension]).standard_normal((dimension, number))


def _unit(column: pa.Array) -> np.ndarray:
    """Rows of a list column of one length, as unit vectors in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(lines: int, tables: int):
    """Adds ``cells``: the cell of a vector in every table, as an integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["dimension"].to_numpy()
            for dimension in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dimension))
                above = _unit(part["embedding"]) @ _lines(dimension, lines * tables, 1) > 0
                keys = above.reshape(-1, tables, lines) @ (1 << np.arange(lines, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["copies"], part["dimension"], part["embedding"],
                     pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32),
                                              keys.astype(np.int32).ravel())],
                    ["id", "copies", "dimension", "embedding", "cells"])

    return run


def _local_parts(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row that each of ``size`` rows reaches through links a - b."""
    part = np.arange(size)
    while True:
        least = np.minimum(part[a], part[b])
        before = part.copy()
        np.minimum.at(part, a, least)
        np.minimum.at(part, b, least)
        part = part[part]
        if (part == before).all():
            return part


def _compare(cosine: float):
    """Counts collisions inside each group and verifies the pairs that pass."""
    enough = needed_collisions()
    reach = REACH * math.sqrt(2 - 2 * cosine)

    def group(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        block, left = rows["block"].to_numpy(), int(rows["left"][0].as_py())
        right, table = int(rows["right"][0].as_py()), int(rows["table"][0].as_py())
        units = _unit(rows["embedding"].combine_chunks())
        spots = (units @ _lines(units.shape[1], LINES, 2)).astype(np.float32)
        a, b = np.flatnonzero(block == left), np.flatnonzero(block == right)
        meetings = np.zeros((len(a), len(b)), np.uint8)
        for k in range(LINES):
            meetings += np.abs(spots[a, k, None] - spots[None, b, k]) <= reach
        passing = meetings >= enough
        if left == right:
            passing = np.triu(passing, 1)
        i, j = np.nonzero(passing)
        i, j = a[i], b[j]
        cells = rows["cells"].combine_chunks().flatten().to_numpy().reshape(len(units), -1)
        close = np.zeros(len(i), bool)
        new = np.zeros(len(i), bool)
        for at in range(0, len(i), 20_000):
            x, y = i[at : at + 20_000], j[at : at + 20_000]
            close[at : at + 20_000] = np.einsum("ij,ij->i", units[x], units[y]) >= cosine
            # A pair counts in the first table where it shares a cell.
            new[at : at + 20_000] = ~(cells[x, :table] == cells[y, :table]).any(axis=1)
        i, j, new = i[close], j[close], new[close]
        if len(i):
            ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
            links = np.bincount(i[new], copies[j[new]], len(ids)) + np.bincount(j[new], copies[i[new]], len(ids))
            seen = np.unique(np.concatenate([i, j]))
            yield ids[seen], links[seen].astype(np.int64), ids[_local_parts(len(ids), i, j)][seen]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["table", "cell", "dimension", "left", "right"]
        for table in whole_groups(batches, keys, 4 << 20):
            starts = boundaries(table, keys)
            found = [x for start, end in zip(starts, [*starts[1:], table.num_rows]) if end - start > 1
                     for x in group(table.slice(start, end - start))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                 ["id", "n_links", "near"])

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every row.

    ``vectors`` has vec_id and embedding. Vectors are linked at a cosine of at
    least ``cosine``; ``n_links`` counts the others linked directly, and
    ``component_id`` is the smallest vec_id reachable. Vectors that are null,
    empty or all zero, or hold a null or non-finite number, link with nothing,
    nor do vectors of different lengths. Equal vectors enter the comparison
    once, with their number. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).withColumn(
        "usable", usable)
    distinct = staged(rows.where("usable").groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    lines, tables = plan(distinct.count(), cosine)
    placed = staged(distinct.withColumn("dimension", F.size("embedding").cast("long")).select(
        "id", "copies", "dimension", "embedding").mapInArrow(
        _cells(lines, tables), "id long, copies long, dimension long, embedding array<float>, cells array<int>"), "cells")
    spread = placed.select("*", F.posexplode("cells").alias("table", "cell"))
    keys = ["table", "cell", "dimension"]
    # Cells too large for one task are cut into blocks, and each pair of blocks is a group of its own.
    blocks = placed.select("dimension", F.posexplode("cells").alias("table", "cell")).groupBy(*keys).agg(
        F.count("*").alias("size")).where("size > 1").select(*keys, F.ceil(F.col("size") / BLOCK).alias("blocks"))
    own = spread.join(blocks, keys).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    groups = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumn(
        "left", F.least("block", "other")).withColumn("right", F.greatest("block", "other")).drop("other", "blocks")
    sort_keys = [*keys, "left", "right"]
    links = staged(groups.repartition(*sort_keys).sortWithinPartitions(*sort_keys).mapInArrow(
        _compare(cosine), "id long, n_links long, near long"), "links")
    parts = components(links.select(F.col("id").alias("a"), F.col("near").alias("b")))
    counted = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    classes = distinct.join(counted, "id", "left").join(parts, "id", "left").select(
        "embedding", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n"),
        F.coalesce("component_id", "id").alias("part"))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                            F.col("vec_id").alias("component_id"))
    return rows.where("usable").join(classes, "embedding").select(
        "vec_id", F.col("n").alias("n_links"), F.col("part").alias("component_id")).union(alone).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
