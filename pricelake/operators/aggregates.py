"""Aggregations over the history and the catalog.

Everything here is an ordinary grouped aggregate (combined map-side before
the shuffle) or a join against a table whose size is bounded by the number
of categories, so no single key ever has to be gathered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake import session
from pricelake.functions import columns as C
from pricelake.operators import history as H


def _mean(col: str) -> Column:
    """Exact decimal sum over the count, as a double."""
    return F.sum(col).cast("double") / F.count(col)


def daily_avg_price(history: DataFrame) -> DataFrame:
    """Mean price per product and calendar day across competitors."""
    return (history.groupBy("product_id", C.scrape_date("scraped_at").alias("scrape_date"))
            .agg(_mean("price").alias("avg_price")))


DAILY_AVG_PRICE_SQL = """
SELECT product_id, CAST(scraped_at AS DATE) AS scrape_date,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
FROM price_history GROUP BY 1, 2
"""


def weekly_avg_price(history: DataFrame) -> DataFrame:
    """Per product and Sunday-start week, the plain mean of its daily means."""
    daily = daily_avg_price(history)
    return (daily.groupBy("product_id", C.sunday_week("scrape_date").alias("scrape_week"))
            .agg(F.avg("avg_price").alias("avg_weekly_price")))


WEEKLY_AVG_PRICE_SQL = """
WITH d AS (
  SELECT product_id, CAST(scraped_at AS DATE) AS scrape_date,
         CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
  FROM price_history GROUP BY 1, 2),
w AS (SELECT *, scrape_date - CAST(dayofweek(scrape_date) AS INTEGER) AS s FROM d)
SELECT product_id, CAST(year(s) * 100 + (dayofyear(s) - 1) // 7 + 1 AS INTEGER) AS scrape_week,
       avg(avg_price) AS avg_weekly_price
FROM w GROUP BY 1, 2
"""


def price_gap(history: DataFrame) -> DataFrame:
    """Lowest and highest price of each product over all history and the gap."""
    agg = history.groupBy("product_id").agg(F.min("price").alias("lowest_price"),
                                            F.max("price").alias("highest_price"))
    gap = (F.col("highest_price") - F.col("lowest_price")).cast("decimal(11,2)")
    pct = F.when(F.col("lowest_price") == 0, F.lit(None).cast("double")).otherwise(
        F.col("absolute_gap").cast("double") / F.col("lowest_price").cast("double") * F.lit(100.0))
    return agg.withColumn("absolute_gap", gap).withColumn("percentage_gap", pct)


PRICE_GAP_SQL = """
SELECT product_id, min(price) AS lowest_price, max(price) AS highest_price,
       CAST(max(price) - min(price) AS DECIMAL(11,2)) AS absolute_gap,
       CASE WHEN min(price) = 0 THEN NULL
            ELSE CAST(max(price) - min(price) AS DOUBLE) / CAST(min(price) AS DOUBLE) * 100 END
         AS percentage_gap
FROM price_history GROUP BY product_id
"""


def price_volatility(history: DataFrame, n: int = 10, min_observations: int = 10) -> DataFrame:
    """The ``n`` products with the highest population standard deviation of
    price among those with more than ``min_observations`` observations."""
    return (history.groupBy("product_id")
            .agg(F.stddev_pop(F.col("price").cast("double")).alias("price_volatility"),
                 F.count(F.lit(1)).alias("observation_count"))
            .where(F.col("observation_count") > min_observations)
            .orderBy(F.col("price_volatility").desc(), "product_id")
            .limit(n))


PRICE_VOLATILITY_SQL = """
SELECT product_id, stddev_pop(CAST(price AS DOUBLE)) AS price_volatility, count(*) AS observation_count
FROM price_history GROUP BY product_id HAVING count(*) > 10
ORDER BY price_volatility DESC, product_id LIMIT 10
"""


def price_histogram(history: DataFrame, bins: int = 30) -> DataFrame:
    """Counts of observed prices in ``bins`` equal-width bins from min to max.

    The bounds are one global aggregate (a single row joined back); the
    bin counts are an ordinary grouped aggregate.
    """
    bounds = history.agg(F.min("price").alias("_lo"), F.max("price").alias("_hi")).withColumn("_k", F.lit(1))
    width = (F.col("_hi") - F.col("_lo")).cast("double") / F.lit(float(bins))
    raw_bin = F.floor((F.col("price") - F.col("_lo")).cast("double") / F.col("_w")) + 1
    binned = (history.select("price").withColumn("_k", F.lit(1))
              .join(F.broadcast(bounds), "_k")
              .withColumn("_w", width)
              .withColumn("bin", F.when(F.col("_hi") == F.col("_lo"), F.lit(1))
                          .otherwise(F.least(raw_bin, F.lit(bins))).cast("int")))
    return (binned.groupBy("bin", "_lo", "_w").agg(F.count(F.lit(1)).alias("observation_count"))
            .select("bin",
                    (F.col("_lo").cast("double") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
                    (F.col("_lo").cast("double") + F.col("bin") * F.col("_w")).alias("bin_high"),
                    "observation_count"))


PRICE_HISTOGRAM_SQL = """
WITH b AS (SELECT min(price) AS lo, max(price) AS hi,
                  CAST(max(price) - min(price) AS DOUBLE) / 30 AS w FROM price_history),
x AS (
  SELECT CAST(CASE WHEN b.hi = b.lo THEN 1
                   ELSE least(floor(CAST(p.price - b.lo AS DOUBLE) / b.w) + 1, 30) END AS INTEGER) AS bin,
         b.lo, b.w
  FROM price_history p, b)
SELECT bin, CAST(lo AS DOUBLE) + (bin - 1) * w AS bin_low, CAST(lo AS DOUBLE) + bin * w AS bin_high,
       count(*) AS observation_count
FROM x GROUP BY bin, lo, w
"""


def catalogued_observations(products: DataFrame, history: DataFrame) -> DataFrame:
    """Observations of known products, with the product's category and name."""
    p = products.select(F.col("id"), "name", "category_id")
    h = history.select(F.col("id").alias("observation_id"), F.col("product_id").alias("id"), "price")
    return h.join(p, "id", "inner")


def _pick_rank(counts: DataFrame, part: list[str], order_col: str, targets: DataFrame,
               want: str, have: str) -> DataFrame:
    """For each target, the value of ``order_col`` whose rows hold rank ``want``.

    ``counts`` has one row per distinct value (``_c`` rows each) within each
    ``part`` group; the running total is a window over distinct values, not
    over rows. Returns the targets with ``order_col`` fixed and ``have`` set
    to the rank still to find among rows with that value.
    """
    w = Window.partitionBy(*part).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_c").over(w))
    chosen = (cum.join(targets, part)
              .where((F.col("_cum") - F.col("_c") < F.col(want)) & (F.col(want) <= F.col("_cum"))))
    return chosen.withColumn(have, F.col(want) - (F.col("_cum") - F.col("_c"))).drop("_cum", "_c", want)


def _small(df: DataFrame) -> DataFrame:
    """Materialise a table of a few rows per category as a local frame, so
    the next selection step starts from data rather than from a plan."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def price_quartiles(products: DataFrame, history: DataFrame) -> DataFrame:
    """Price quartile of every catalogued observation within its category.

    Rows of a category are ordered by price, product id and observation id
    and cut into four tiles (the first ``n mod 4`` tiles one row larger).
    Instead of sorting each category in one task, the three rows that end
    tiles 1-3 are found by exact selection:

    1. observations are counted per (product, price) - a map-side combined
       aggregate far smaller than the history - joined to the catalog and
       checkpointed;
    2. running counts over distinct prices pick each boundary's price, and
       running counts over products at that price pick its product;
    3. only the observations of those few (product, price) pairs are read
       to pick the boundary observation id.

    Every row is then tiled by comparing it with the three boundary rows of
    its category, a broadcast of three rows per category. Each pick is
    collected as a local frame of three rows per category.
    """
    session.checkpoint_dir(history.sparkSession)
    cats = products.select(F.col("id").alias("product_id"), F.struct("category_id").alias("_g"))
    per_pair = (history.groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("_c"))
                .join(cats, "product_id").checkpoint())
    g = ["_g"]
    sizes = per_pair.groupBy(*g).agg(F.sum("_c").alias("_n"))
    tiles = F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))).alias("_tile")
    targets = _small(
        sizes.select(*g, "_n", tiles)
        .withColumn("_rank", F.col("_tile") * F.floor(F.col("_n") / 4) + F.least(F.col("_tile"), F.col("_n") % 4))
        .drop("_n"))
    price_counts = per_pair.groupBy(*g, "price").agg(F.sum("_c").alias("_c"))
    by_price = _small(_pick_rank(price_counts, g, "price", F.broadcast(targets), "_rank", "_r1"))
    product_counts = (per_pair.join(F.broadcast(by_price.select(*g, "_tile", "price")), [*g, "price"])
                      .select(*g, "_tile", F.col("product_id").alias("id"), "_c"))
    by_product = _small(_pick_rank(product_counts, [*g, "_tile"], "id", F.broadcast(by_price.drop("price")),
                                   "_r1", "_r2")
                        .join(by_price.select(*g, "_tile", "price"), [*g, "_tile"]))
    wanted = [r["id"] for r in by_product.select("id").distinct().collect()]
    pairs = by_product.select(*g, "_tile", "price", F.col("id").alias("product_id"))
    id_counts = (history.where(F.col("product_id").isin(wanted))
                 .join(F.broadcast(pairs), ["product_id", "price"])
                 .groupBy(*g, "_tile", F.col("id").alias("observation_id")).agg(F.count(F.lit(1)).alias("_c")))
    boundary = _small(_pick_rank(id_counts, [*g, "_tile"], "observation_id",
                                 F.broadcast(by_product.drop("price", "id")), "_r2", "_r3")
                      .join(by_product.select(*g, "_tile", "price", "id"), [*g, "_tile"]))
    ends = boundary.groupBy(*g).agg(F.collect_list(F.struct("price", "id", "observation_id")).alias("_ends"))
    row_key = F.struct("price", "id", "observation_id")
    tile = F.aggregate("_ends", F.lit(1), lambda acc, e: acc + F.when(row_key > e, 1).otherwise(0))
    obs = catalogued_observations(products, history).withColumn("_g", F.struct("category_id"))
    return (obs.join(F.broadcast(ends), g, "left")
            .select("observation_id", "id", "name", "price",
                    F.coalesce(tile, F.lit(1)).cast("int").alias("price_quartile")))


PRICE_QUARTILES_SQL = """
SELECT ph.id AS observation_id, p.id, p.name, ph.price,
       CAST(ntile(4) OVER (PARTITION BY p.category_id ORDER BY ph.price, p.id, ph.id) AS INTEGER)
         AS price_quartile
FROM products p JOIN price_history ph ON ph.product_id = p.id
"""


def approx_price_quartiles(products: DataFrame, history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartile prices per category from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    summaries across tasks, so the rank error is at most ``n / accuracy``.
    """
    obs = catalogued_observations(products, history)
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (obs.groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("observation_count"), q.alias("_q"))
            .select("category_id", "observation_count", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("q2"), F.col("_q")[2].alias("q3")))


def date_spine(as_of: dt.date, days: int = 31) -> Column:
    """Array of the ``days`` dates ending at ``as_of``."""
    end = F.lit(as_of).cast("date")
    return F.sequence(F.date_sub(end, days - 1), end)


def date_spine_from(history: DataFrame, days: int = 31) -> DataFrame:
    """The ``days`` calendar dates ending at the latest observation's date."""
    last = history.agg(F.max(F.to_date("scraped_at")).alias("_end"))
    return last.select(F.explode(F.sequence(F.date_sub("_end", days - 1), F.col("_end"))).alias("calendar_date"))


DATE_SPINE_SQL = """
SELECT CAST(unnest(generate_series(m - 30, m, INTERVAL 1 DAY)) AS DATE) AS calendar_date
FROM (SELECT max(CAST(scraped_at AS DATE)) AS m FROM price_history)
"""


def gap_filled_daily_prices(history: DataFrame, as_of: dt.date = dt.date(2025, 1, 31),
                            days: int = 31) -> DataFrame:
    """Every product active in the last ``days`` days on every one of those
    dates, with its daily mean price or null."""
    start = F.date_sub(F.lit(as_of).cast("date"), days - 1)
    end = F.lit(as_of).cast("date")
    recent = history.where((F.to_date("scraped_at") >= start) & (F.to_date("scraped_at") <= end))
    daily = daily_avg_price(recent).withColumnRenamed("scrape_date", "calendar_date")
    active = daily.select("product_id").distinct()
    grid = active.select("product_id", F.explode(date_spine(as_of, days)).alias("calendar_date"))
    return grid.join(daily, ["product_id", "calendar_date"], "left")


def gap_filled_daily_prices_sql(as_of: str = "2025-01-31", days: int = 31) -> str:
    return f"""
WITH d AS (
  SELECT product_id, CAST(scraped_at AS DATE) AS calendar_date,
         CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
  FROM price_history
  WHERE CAST(scraped_at AS DATE) BETWEEN DATE '{as_of}' - {days - 1} AND DATE '{as_of}'
  GROUP BY 1, 2),
s AS (SELECT CAST(unnest(generate_series(DATE '{as_of}' - {days - 1}, DATE '{as_of}', INTERVAL 1 DAY)) AS DATE)
        AS calendar_date),
a AS (SELECT DISTINCT product_id FROM d)
SELECT a.product_id, s.calendar_date, d.avg_price
FROM a CROSS JOIN s LEFT JOIN d ON d.product_id = a.product_id AND d.calendar_date = s.calendar_date
"""


GAP_FILLED_DAILY_PRICES_SQL = gap_filled_daily_prices_sql()


def competitor_price_rank(history: DataFrame) -> DataFrame:
    """Dense rank of each competitor's latest price within its product.

    After ``latest_prices`` a product has one row per competitor, so the
    window partitions are bounded by the number of competitors.
    """
    latest = H.latest_prices(history)
    w = Window.partitionBy("product_id").orderBy("price")
    return latest.select("product_id", "competitor_id", "price",
                         F.dense_rank().over(w).cast("int").alias("price_rank"))


COMPETITOR_PRICE_RANK_SQL = """
WITH l AS (""" + H.LATEST_PRICES_SQL + """)
SELECT product_id, competitor_id, price,
       CAST(dense_rank() OVER (PARTITION BY product_id ORDER BY price) AS INTEGER) AS price_rank
FROM l
"""


def product_summary(products: DataFrame, categories: DataFrame, history: DataFrame) -> DataFrame:
    """Each product with its category and each competitor's latest price;
    one null-padded row for a product that was never priced."""
    latest = H.latest_prices(history).select(
        "product_id", "competitor_id", F.col("price").alias("current_best_price"), "in_stock",
        F.col("scraped_at").alias("last_updated"))
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    p = products.select(F.col("id").alias("product_id"), "sku", F.col("name").alias("product_name"),
                        "category_id")
    return (p.join(cats, "category_id", "left").join(latest, "product_id", "left")
            .select("product_id", "competitor_id", "sku", "product_name", "category_name",
                    "current_best_price", "in_stock", "last_updated"))


PRODUCT_SUMMARY_SQL = """
WITH l AS (""" + H.LATEST_PRICES_SQL + """)
SELECT p.id AS product_id, l.competitor_id, p.sku, p.name AS product_name, c.name AS category_name,
       l.price AS current_best_price, l.in_stock, l.scraped_at AS last_updated
FROM products p LEFT JOIN categories c ON c.id = p.category_id
LEFT JOIN l ON l.product_id = p.id
"""


def category_product_names(categories: DataFrame, products: DataFrame) -> DataFrame:
    """JSON array of the names of each category's products, sorted by code point.

    The list is built from partial lists merged across tasks; the result is
    one value per category, so its size is that of the category's names.
    """
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return (products.select("category_id", "name").join(cats, "category_id", "inner")
            .groupBy("category_id", "category_name")
            .agg(F.to_json(F.sort_array(F.collect_list("name"))).alias("all_products_in_category")))


CATEGORY_PRODUCT_NAMES_SQL = """
SELECT c.id AS category_id, c.name AS category_name,
       to_json(list_sort(list(p.name))) AS all_products_in_category
FROM categories c JOIN products p ON p.category_id = c.id
GROUP BY c.id, c.name
"""


def category_distribution(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products per known category name, largest first."""
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return (products.select("category_id").join(cats, "category_id", "inner")
            .groupBy("category_name").agg(F.count(F.lit(1)).alias("product_count"))
            .orderBy(F.col("product_count").desc(), "category_name"))


CATEGORY_DISTRIBUTION_SQL = """
SELECT c.name AS category_name, count(*) AS product_count
FROM products p JOIN categories c ON c.id = p.category_id
GROUP BY c.name ORDER BY product_count DESC, category_name
"""
