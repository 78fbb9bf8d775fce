"""How prices and competitors move over time: price levels and reactions to cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions import columns as C
from pricelake.operators import history as H
from pricelake.operators import series as S

HOUR = 3_600_000_000  # microseconds


def category_price_index(products: DataFrame, history: DataFrame) -> DataFrame:
    """Price level of each category by month, as a chained index from 100.

    A month is compared with the one before over the series (product and
    competitor) that have a price above zero in both, by the geometric mean of
    their changes. So products that come or go don't move the index. Months
    without matched series, empty ones included, repeat the index before.
    """
    mean = F.sum("price").cast("double") / F.count("price")
    day = C.scrape_date("scraped_at")
    daily = history.groupBy("product_id", "competitor_id", day.alias("day")).agg(mean.alias("price"))
    monthly = (daily.groupBy("product_id", "competitor_id", F.trunc("day", "month").alias("month"))
               .agg(F.avg("price").alias("price"))
               .join(products.select(F.col("id").alias("product_id"), "category_id"), "product_id"))
    # A window holds the months of one series.
    w = Window.partitionBy("product_id", "competitor_id").orderBy("month")
    before, price_before = F.lag("month").over(w), F.lag("price").over(w)
    matched = (before == F.add_months("month", -1)) & (F.col("price") > 0) & (price_before > 0)
    change = F.when(matched, F.ln(F.col("price") / price_before))
    months = (monthly.select("category_id", "month", change.alias("_change")).groupBy("category_id", "month")
              .agg(F.count("_change").alias("matched_series"), F.avg("_change").alias("_change")))
    span = months.groupBy("category_id").agg(F.min("month").alias("_a"), F.max("month").alias("_b"))
    spine = span.select("category_id", F.explode(F.expr("sequence(_a, _b, interval 1 month)")).alias("month"))
    filled = spine.alias("s").join(
        months.alias("m"), F.col("s.category_id").eqNullSafe(F.col("m.category_id")) & (F.col("s.month") == F.col("m.month")), "left")
    # And here the months of one category.
    chain = Window.partitionBy("category_id").orderBy("month")
    return (filled.select("s.category_id", "s.month", F.coalesce("matched_series", F.lit(0)).alias("matched_series"), "_change")
            .select("category_id", "month", "matched_series",
                    (100 * F.exp(F.coalesce(F.sum("_change").over(chain), F.lit(0.0)))).alias("price_index")))


CATEGORY_PRICE_INDEX_SQL = """
WITH d AS (SELECT product_id, competitor_id, CAST(scraped_at AS DATE) AS day, CAST(sum(price) AS DOUBLE) / count(*) AS price
           FROM price_history GROUP BY ALL),
m AS (SELECT category_id, product_id, competitor_id, CAST(date_trunc('month', day) AS DATE) AS month, avg(price) AS price
      FROM d JOIN products ON id = product_id GROUP BY ALL),
r AS (SELECT m.category_id, m.month, count(*) AS n, avg(ln(m.price / b.price)) AS change
      FROM m JOIN m b ON b.product_id = m.product_id AND b.competitor_id = m.competitor_id
        AND b.month = m.month - INTERVAL 1 MONTH AND b.price > 0 AND m.price > 0 GROUP BY ALL),
s AS (SELECT category_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM m GROUP BY category_id)
SELECT s.category_id, s.month, coalesce(n, 0) AS matched_series,
       100 * exp(coalesce(sum(change) OVER (PARTITION BY s.category_id ORDER BY s.month), 0)) AS price_index
FROM s LEFT JOIN r ON s.month = r.month AND s.category_id IS NOT DISTINCT FROM r.category_id
"""


def price_followers(history: DataFrame, window_days: int = 7, slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """How often each competitor answers another's price cut on the same product
    with a cut of its own, at most ``window_days`` days later.

    A leader's cut counts where the follower has ever priced the product.

    Time is divided into buckets as long as the window. An answer lies in the
    bucket of the cut or in the next, so each follower's cuts are sent to two
    buckets, and within a bucket one sorted pass finds every cut's first answer.
    Cuts are never paired, however many a product has.
    """
    window = window_days * 24 * HOUR
    at = F.unix_micros(F.col("created_at").cast("timestamp"))
    cuts = H.generate_alerts(history, slice_rows).where("alert_type = 'price_drop'").select(
        "product_id", "competitor_id", at.alias("at"))
    cuts = cuts.withColumn("bucket", F.floor(F.col("at") / window))
    sellers = history.select("product_id", F.col("competitor_id").alias("follower_id")).distinct()
    led = cuts.join(sellers, "product_id").where("competitor_id <> follower_id").select(
        "product_id", "follower_id", "bucket", "at", F.col("competitor_id").alias("leader_id"))
    answers = cuts.select("product_id", F.col("competitor_id").alias("follower_id"),
                          F.explode(F.array("bucket", F.col("bucket") - 1)).alias("bucket"), "at",
                          F.lit(None).cast("long").alias("leader_id")).distinct()
    # From late to early: the last answer met before a cut is the first one after it.
    later = Window.partitionBy("product_id", "follower_id", "bucket").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    first = F.last(F.when(F.col("leader_id").isNull(), F.col("at")), ignorenulls=True).over(later)
    delay = F.when(F.col("_first") - F.col("at") <= window, F.col("_first") - F.col("at"))
    return (led.unionByName(answers).withColumn("_first", first).where("leader_id is not null")
            .groupBy("leader_id", "follower_id")
            .agg(F.count("*").alias("leader_cuts"), F.count(delay).alias("followed_cuts"),
                 (F.count(delay) / F.count("*")).alias("follow_rate"), (F.avg(delay) / HOUR).alias("avg_delay_hours")))


PRICE_FOLLOWERS_SQL = """
WITH c AS (SELECT observation_id, product_id, competitor_id, created_at FROM (""" + H.GENERATE_ALERTS_SQL + """)
           WHERE alert_type = 'price_drop'),
s AS (SELECT DISTINCT product_id, competitor_id FROM price_history),
a AS (SELECT l.competitor_id AS leader_id, s.competitor_id AS follower_id, l.observation_id, l.created_at, min(f.created_at) AS first
      FROM c l JOIN s ON s.product_id = l.product_id AND s.competitor_id <> l.competitor_id
      LEFT JOIN c f ON f.product_id = l.product_id AND f.competitor_id = s.competitor_id
        AND f.created_at > l.created_at AND f.created_at <= l.created_at + INTERVAL 7 DAY
      GROUP BY ALL)
SELECT leader_id, follower_id, count(*) AS leader_cuts, count(first) AS followed_cuts, count(first) / count(*) AS follow_rate,
       avg(epoch_us(first) - epoch_us(created_at)) / 3600000000 AS avg_delay_hours
FROM a GROUP BY ALL
"""
