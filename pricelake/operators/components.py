"""Connected components of a link table, by alternating star contractions.

Each round hooks every vertex's larger neighbours, then its smaller ones, to
the smallest vertex it sees. The links shrink towards one star per component
in a number of rounds logarithmic in the longest path. Only aggregates and
joins on vertex ids are used; no component is gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.sources.staging import staged


def _contract(links: DataFrame, upwards: bool) -> DataFrame:
    """Links (a, b) with a > b. Point each vertex's neighbours at its minimum."""
    if upwards:
        pairs = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        pairs = links
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    seen = pairs.join(least, "a")
    if upwards:
        moved = seen.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = seen.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a > b")


def _stars_only(links: DataFrame) -> bool:
    """Whether every vertex is either the smallest of its links or has just one."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("above"), F.lit(0).alias("below")).union(
        links.select("b", F.lit(0), F.lit(1)))
    mixed = F.count_if((F.col("above") > 1) | ((F.col("above") > 0) & (F.col("below") > 0)))
    return not ends.groupBy("id").agg(F.sum("above").alias("above"), F.max("below").alias("below")).agg(mixed).first()[0]


def components(links: DataFrame) -> DataFrame:
    """Return (id, component_id) for every vertex that has a link.

    ``links`` has two long columns, a and b, in any order; loops and repeated
    links do no harm and null ends are ignored. ``component_id`` is the
    smallest vertex that can be reached. No links give an empty table.
    """
    links = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    while not _stars_only(links):
        links = staged(_contract(_contract(links, upwards=True), upwards=False).distinct(), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
