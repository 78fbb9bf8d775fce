"""Mix sources to target weights by hash thresholds.

Every document gets a fixed pseudo-random number from its id. A source whose
target is a multiple of its size is taken whole so many times; the rest of its
budget goes to the documents below a threshold. The threshold comes from
histograms of words by source and hash bucket: only the bucket in which the
budget runs out is refined, so no documents are sorted and none are gathered.
The document at the threshold is too large for what is left of the budget, which
the next threshold spends on smaller ones above it, until none fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricelake.sources.staging import staged

#: Bits resolved by each histogram, and histograms per threshold.
BITS, LEVELS = 12, 3

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words of a text column; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long")


def _number(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 64 - BITS * LEVELS)


def source_targets(sizes: DataFrame, most: float) -> DataFrame:
    """Target words of every source from (source, source_size).

    Sources in code point order, null last, weigh 1, 2, 3 and so on in turn and
    share all words. No target exceeds ``most`` times its source; the excess is
    shared again by weight. Sources are few, so one task orders them.
    """
    weighed = sizes.withColumn(
        "weight", (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1).withColumn(
        "cap", F.col("source_size") * F.lit(float(most)))
    # In order of cap by weight, sources reach their cap until the common level per weight is below it.
    order = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    level = (F.sum("source_size").over(everything) - F.sum("cap").over(order.rowsBetween(W.unboundedPreceding, 0))
             + F.col("cap")) / F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    levelled = weighed.withColumn("level", level)
    # Beyond the first source that stays below its cap the levels only fall.
    common = F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return levelled.withColumn("common", common).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target"))


def _extra(cuts: Column, size: Column, number: Column) -> Column:
    """Whether one of the thresholds so far takes a document once more."""
    return F.exists(cuts, lambda c: (size <= c["fits"]) & (number >= c["since"]) & (number < c["below"]))


def _threshold(rows: DataFrame, budgets: DataFrame) -> DataFrame | None:
    """Add to each source's cuts one that spends its remaining budget on documents
    from the number ``since`` on, and move that past the one that no longer fits.
    None if no source has a document left that fits."""
    state = budgets.withColumn("path", F.lit(0).cast("long")).withColumn("fits", F.col("rest")).withColumn(
        "open", F.col("rest") >= 1)
    names = ["rank", "cuts", "since", "fits"]
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        inside = rows.join(state.where("open"), "rank").where(
            (F.col("size") > 0) & (F.col("size") <= F.col("fits"))
            & (F.shiftright("number", shift + BITS) == F.col("path")) & (F.col("number") >= F.col("since")))
        counts = inside.groupBy("rank", F.shiftright("number", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(W.partitionBy("rank").orderBy("bucket"))
        edge = counts.withColumn("running", running).join(state.select("rank", "rest"), "rank").groupBy("rank").agg(
            F.min(F.when(F.col("running") > F.col("rest"), F.col("bucket"))).alias("bucket"),
            F.coalesce(F.max(F.when(F.col("running") <= F.col("rest"), F.col("running"))), F.lit(0)).alias("spent"))
        met = F.col("spent").isNotNull()
        # Without a bucket in which the budget runs out, everything inside the last one fits.
        state = staged(state.join(edge, "rank", "left").select(
            *names, (F.col("rest") - F.coalesce("spent", F.lit(0))).alias("rest"),
            F.when(F.col("bucket").isNotNull(), F.col("bucket")).when(
                F.col("open"), F.shiftleft(F.col("path") + 1, BITS)).otherwise(F.shiftleft("path", BITS)).alias("path"),
            (F.col("open") & met & F.col("bucket").isNotNull()).alias("open"), met.alias("met")), "budgets")
        if level == 1 and state.where("met").isEmpty():
            return None
    cut = F.struct(F.col("fits").cast("double").alias("fits"), "since", F.col("path").alias("below"))
    return state.select("rank", F.concat("cuts", F.array(cut)).alias("cuts"), (F.col("path") + 1).alias("since"), "rest")


def mix_sources(documents: DataFrame, most: float = 3.0, seed: int = 17) -> DataFrame:
    """Return ``documents`` with size, source_size, target and repeats added.

    ``size`` is the word count of the whole text, ``target`` the words wanted
    from the row's source and ``repeats`` how often the mix takes the row, up to
    ``most`` rounded up. The words taken from a source stay within its target by
    less than the smallest document left out that would still fit. Null texts
    have size 0; null is a source of its own; rows that repeat a doc_id are
    taken together. The same rows give the same mix.
    """
    sized = documents.select("doc_id", "source", word_count().alias("size"), _number(seed).alias("number"))
    sized = staged(sized, "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staged(source_targets(totals, most).withColumn("rank", F.row_number().over(W.orderBy("source"))).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(
            F.lit(0)).cast("long")), "targets")
    same = lambda left, right: left["source"].eqNullSafe(right["source"])
    ranked = staged(sized.join(targets, same(sized, targets)).select("rank", "size", "number"), "ranked")
    budgets = targets.select(
        "rank", F.array().cast("array<struct<fits:double,since:bigint,below:bigint>>").alias("cuts"),
        F.lit(0).cast("long").alias("since"),
        F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))
    while (spent := _threshold(ranked, budgets)) is not None:
        budgets = spent
    plan = staged(targets.join(budgets, "rank").select(
        F.col("source").alias("mixed_source"), "source_size", "target", "whole", "cuts"), "plan")
    rows = documents.withColumn("size", word_count()).withColumn("number", _number(seed))
    return rows.join(plan, rows["source"].eqNullSafe(plan["mixed_source"])).withColumn(
        "repeats", F.col("whole") + _extra(F.col("cuts"), F.col("size"), F.col("number")).cast("long")).drop(
        "mixed_source", "whole", "cuts", "number")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(documents).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
