"""Reports for pricing and feed decisions: offers per category, alert limits, feed health."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions import columns as C
from pricelake.operators import aggregates as A
from pricelake.operators import history as H
from pricelake.operators import series as S
from pricelake.schemas import PCT


def category_price_floor(products: DataFrame, categories: DataFrame, history: DataFrame,
                         floor: Decimal = Decimal("10.00")) -> DataFrame:
    """The cheapest and dearest current offer above ``floor`` in each category.

    An offer is a product's latest price at one competitor. Ties go to the
    lowest product id, then the lowest competitor id.
    """
    price = F.col("current_best_price")
    offers = A.product_summary(products, categories, history).where(F.col("category_name").isNotNull() & (price > F.lit(floor)))
    negated = [(-F.col(c)).alias(c) for c in ("product_id", "competitor_id")]
    return (offers.groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("offer_count"),
                 F.min(F.struct(price.alias("price"), "product_id", "competitor_id")).alias("_low"),
                 F.max(F.struct(price.alias("price"), *negated)).alias("_high"))
            .select("category_name", "offer_count", F.col("_low.price").alias("cheapest_price"),
                    F.col("_low.product_id").alias("cheapest_product_id"),
                    F.col("_low.competitor_id").alias("cheapest_competitor_id"),
                    F.col("_high.price").alias("dearest_price"), (-F.col("_high.product_id")).alias("dearest_product_id"),
                    (-F.col("_high.competitor_id")).alias("dearest_competitor_id")))


CATEGORY_PRICE_FLOOR_SQL = """
WITH o AS (SELECT category_name, current_best_price AS price, product_id AS p, competitor_id AS c
           FROM (""" + A.PRODUCT_SUMMARY_SQL + """) WHERE category_name IS NOT NULL AND current_best_price > 10)
SELECT category_name, count(*) AS offer_count, min(price) AS cheapest_price,
       first(p ORDER BY price, p, c) AS cheapest_product_id, first(c ORDER BY price, p, c) AS cheapest_competitor_id,
       max(price) AS dearest_price, first(p ORDER BY price DESC, p, c) AS dearest_product_id,
       first(c ORDER BY price DESC, p, c) AS dearest_competitor_id
FROM o GROUP BY category_name
"""


def alert_threshold_preview(history: DataFrame, thresholds: Sequence[float] = (2, 5, 10, 20, 50),
                            slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """Price alerts that each competitor would have raised at other limits.

    One row per competitor and threshold, also where nothing reaches it. All
    thresholds are counted in one pass over the price changes.
    """
    limits = sorted({Decimal(str(t)).quantize(Decimal("0.01")) for t in thresholds})
    changed = F.when(F.col("previous_price") != 0, C.pct_change("previous_price", "price")).cast(PCT)
    steps = H._steps(history, slice_rows).select("competitor_id", changed.alias("_pct"))
    # A first observation changes nothing, but its competitor is reported.
    everyone = history.select("competitor_id", F.lit(None).cast(PCT).alias("_pct")).distinct()
    counts = [F.struct(F.lit(t).cast("decimal(5,2)").alias("threshold_pct"), F.count_if(F.col("_pct") <= F.lit(-t)).alias(
        "price_drops"), F.count_if(F.col("_pct") >= F.lit(t)).alias("price_increases")) for t in limits]
    return steps.union(everyone).groupBy("competitor_id").agg(F.array(*counts).alias("_c")).select(
        "competitor_id", F.inline("_c"))


ALERT_THRESHOLD_PREVIEW_SQL = """
WITH s AS (SELECT competitor_id, price::DOUBLE AS price, lag(price::DOUBLE) OVER (
             PARTITION BY product_id, competitor_id ORDER BY scraped_at, id) AS before FROM price_history),
p AS (SELECT competitor_id, CASE WHEN before <> 0 THEN
        TRY_CAST(printf('%.2f', ((price - before) / before) * 100) AS DECIMAL(14,2)) END AS pct FROM s),
t(threshold) AS (VALUES (2), (5), (10), (20), (50))
SELECT competitor_id, CAST(threshold AS DECIMAL(5,2)) AS threshold_pct,
       count(*) FILTER (pct <= -threshold) AS price_drops, count(*) FILTER (pct >= threshold) AS price_increases
FROM p, t GROUP BY competitor_id, threshold
"""


def source_health(competitors: DataFrame, runs: DataFrame, history: DataFrame) -> DataFrame:
    """Whether scraping still works, per competitor that any table names.

    Every table is summed up by competitor before the parts are put together,
    so a busy competitor costs no more than others.
    """
    status = F.col("status")
    started = F.max(F.when(status == "completed", F.col("started_at")))
    per_run = runs.groupBy("competitor_id").agg(
        F.count(F.lit(1)).alias("runs"), *[F.count_if(status == s).alias(s) for s in ("completed", "failed", "running")],
        started.alias("last_success_at"))
    last = per_run.select(F.col("competitor_id").alias("_id"), "last_success_at")
    since = (runs.where(status == "failed").join(last, F.col("competitor_id").eqNullSafe(F.col("_id")))
             .where(F.col("last_success_at").isNull() | (F.col("started_at") > F.col("last_success_at")))
             .groupBy("competitor_id").agg(F.count(F.lit(1)).alias("failures_since")))
    names = competitors.groupBy(F.col("id").alias("competitor_id")).agg(F.min("name").alias("competitor_name"))
    prices = history.groupBy("competitor_id").agg(F.max("scraped_at").alias("last_price_at"))
    parts = names
    for part in (per_run, since, prices):
        parts = parts.unionByName(part, allowMissingColumns=True)
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    latest = lambda name: F.max(name).alias(name)
    tried = F.col("completed") + F.col("failed")
    return (parts.groupBy("competitor_id")
            .agg(latest("competitor_name"), *map(count, ("runs", "completed", "failed", "running", "failures_since")),
                 latest("last_success_at"), latest("last_price_at"))
            .select("competitor_id", "competitor_name", "runs", "completed", "failed", "running",
                    F.when(tried > 0, F.col("completed") / tried).alias("success_rate"), "last_success_at",
                    "failures_since", "last_price_at"))


SOURCE_HEALTH_SQL = """
WITH ids AS (SELECT id AS competitor_id FROM competitors UNION SELECT competitor_id FROM scrape_runs
             UNION SELECT competitor_id FROM price_history),
good AS (SELECT competitor_id AS k, max(started_at) AS t FROM scrape_runs WHERE status = 'completed' GROUP BY 1),
r AS (SELECT competitor_id AS k, count(*) AS runs, count(*) FILTER (status = 'completed') AS completed,
             count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status = 'running') AS running, max(t) AS t,
             count(*) FILTER (status = 'failed' AND (t IS NULL OR started_at > t)) AS failures_since
      FROM scrape_runs LEFT JOIN good ON competitor_id IS NOT DISTINCT FROM k GROUP BY 1),
p AS (SELECT competitor_id AS k, max(scraped_at) AS last_price_at FROM price_history GROUP BY 1)
SELECT competitor_id, (SELECT min(name) FROM competitors WHERE id = competitor_id) AS competitor_name,
       coalesce(runs, 0) AS runs, coalesce(completed, 0) AS completed, coalesce(failed, 0) AS failed,
       coalesce(running, 0) AS running,
       CASE WHEN completed + failed > 0 THEN completed / (completed + failed) END AS success_rate,
       t AS last_success_at, coalesce(failures_since, 0) AS failures_since, last_price_at
FROM ids LEFT JOIN r ON competitor_id IS NOT DISTINCT FROM r.k LEFT JOIN p ON competitor_id IS NOT DISTINCT FROM p.k
"""
