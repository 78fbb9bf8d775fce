"""Ids for new rows without a global counter.

An auto-increment counter needs one writer; here a new row's id is a
64-bit hash of its natural key, which every task computes on its own and
which a replay reproduces. The few keys whose hash is taken, by a stored id or
by another new key, are numbered in a range above all hashes instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MASK = (1 << 62) - 1
#: Hashed ids start above the small sequential ids that tables begin with, and
#: end below the range of keys whose hash is taken.
LOWEST, SPARE = 1 << 40, (1 << 62) + (1 << 41)


def hashed_id(*key: str) -> Column:
    """An id for the row with this natural key, the same in every run.

    Observations and alerts, which nothing refers to but each other, take it as
    it is; where ids are keys of their own, ``assign_ids`` resolves clashes.
    """
    return (F.xxhash64(*map(F.col, key), F.lit(0)).bitwiseAND(F.lit(MASK)) + F.lit(LOWEST)).cast("long")


def assign_ids(new_keys: DataFrame, key: str, existing_ids: DataFrame, hashed=hashed_id) -> DataFrame:
    """Give every row of ``new_keys`` (distinct ``key`` values) a new ``id``
    distinct from ``existing_ids.id`` and from each other."""
    taken = existing_ids.select(F.col("id").alias("_taken")).distinct()
    out = new_keys.withColumn("id", hashed(key))
    # Of new keys with one hash, the smallest keeps it.
    first_key = F.min(key).over(Window.partitionBy("id"))
    marked = (out.join(taken, out["id"] == taken["_taken"], "left")
              .withColumn("_clash", F.col("_taken").isNotNull() | (F.col(key) != first_key)).drop("_taken"))
    top = existing_ids.agg(F.greatest(F.max("id"), F.lit(SPARE)).alias("_top"))
    # Two hashes of 62 bits are hardly ever equal, so this window has next to no rows.
    spare = (marked.where("_clash").withColumn("_n", F.row_number().over(Window.orderBy(key))).join(F.broadcast(top))
             .withColumn("id", F.col("_top") + F.col("_n")))
    return marked.where("not _clash").drop("_clash").unionByName(spare.drop("_clash", "_n", "_top"))
