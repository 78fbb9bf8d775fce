"""Reporting queries behind the price dashboard: filters, KPIs and feeds.

Category and competitor filters take a list of names; ``'All'`` anywhere in
the list disables the filter and an empty list keeps nothing. Dimension
joins are left to Spark's size-checked broadcast (``autoBroadcastJoinThreshold``
and AQE), which falls back to a shuffle join if a dimension grows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators import series as S

ALL = "All"
HISTORY_COLUMNS = ["id", "product_id", "competitor_id", "price", "currency", "in_stock", "scraped_at"]


def _disabled(names: Sequence[str] | None) -> bool:
    return names is None or ALL in names


def _named_categories(categories: DataFrame) -> DataFrame:
    return categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))


def _named_competitors(competitors: DataFrame) -> DataFrame:
    return competitors.select(F.col("id").alias("competitor_id"), F.col("name").alias("competitor_name"))


def _listed(col: str, names: Sequence[str]):
    return F.col(col).isin(list(names)) if names else F.lit(False)


def products_with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product with its category name (null when absent or unknown)."""
    return products.join(_named_categories(categories), "category_id", "left").select(
        "id", "sku", "name", "category_id", "attributes", "source_competitor_id", "first_seen_at",
        "updated_at", "category")


PRODUCTS_WITH_CATEGORY_SQL = """
SELECT p.*, c.name AS category FROM products p LEFT JOIN categories c ON c.id = p.category_id
"""


def prices_with_competitor(history: DataFrame, competitors: DataFrame) -> DataFrame:
    """Every observation with its competitor name (null when unknown)."""
    return history.join(_named_competitors(competitors), "competitor_id", "left").select(
        *HISTORY_COLUMNS, "competitor_name")


PRICES_WITH_COMPETITOR_SQL = """
SELECT ph.*, c.name AS competitor_name FROM price_history ph LEFT JOIN competitors c ON c.id = ph.competitor_id
"""


def filter_by_category(products: DataFrame, categories: DataFrame,
                       names: Sequence[str] | None = (ALL,)) -> DataFrame:
    """Catalog products whose category name is listed."""
    named = products.join(_named_categories(categories), "category_id", "left")
    if not _disabled(names):
        named = named.where(_listed("category", names))
    return named.select("id", "sku", "name", "category")


FILTER_BY_CATEGORY_SQL = """
SELECT p.id, p.sku, p.name, c.name AS category FROM products p LEFT JOIN categories c ON c.id = p.category_id
"""


def filter_by_competitor(history: DataFrame, competitors: DataFrame,
                         names: Sequence[str] | None = (ALL,)) -> DataFrame:
    """Observations whose competitor name is listed."""
    named = history.join(_named_competitors(competitors), "competitor_id", "left")
    if not _disabled(names):
        named = named.where(_listed("competitor_name", names))
    return named.select("id", "product_id", "competitor_id", "price", "in_stock", "scraped_at",
                        "competitor_name")


FILTER_BY_COMPETITOR_SQL = """
SELECT ph.id, ph.product_id, ph.competitor_id, ph.price, ph.in_stock, ph.scraped_at, c.name AS competitor_name
FROM price_history ph LEFT JOIN competitors c ON c.id = ph.competitor_id
"""


def prices_for_products(history: DataFrame, products: DataFrame, categories: DataFrame,
                        names: Sequence[str] | None = (ALL,)) -> DataFrame:
    """Observations of the products that the category filter selects."""
    chosen = filter_by_category(products, categories, names).select(F.col("id").alias("product_id"))
    return history.join(chosen, "product_id", "left_semi").select(*[c for c in HISTORY_COLUMNS if c in history.columns])


PRICES_FOR_PRODUCTS_SQL = """
SELECT ph.* FROM price_history ph WHERE ph.product_id IN (SELECT id FROM products)
"""


def competitor_comparison(history: DataFrame, products: DataFrame, categories: DataFrame,
                          competitors: DataFrame, category_names: Sequence[str] | None = (ALL,),
                          competitor_names: Sequence[str] | None = (ALL,)) -> DataFrame:
    """Latest observation of each filtered product per competitor, cheapest first.

    The history is reduced to one row per series before any join moves it.
    """
    newest = history.groupBy(*S.SERIES_KEYS).agg(*S.newest_row("id", "price", "in_stock", "scraped_at"))
    obs = prices_for_products(newest, products, categories, category_names).join(
        _named_competitors(competitors), "competitor_id", "inner")
    if not _disabled(competitor_names):
        obs = obs.where(_listed("competitor_name", competitor_names))
    latest = obs.groupBy("product_id", "competitor_name").agg(*S.newest_row("price", "in_stock", "scraped_at"))
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (latest.join(names, "product_id", "inner")
            .select("product_id", "product_name", "competitor_name", "price", "in_stock", "scraped_at")
            .orderBy("price", "product_id", "competitor_name"))


COMPETITOR_COMPARISON_SQL = """
WITH o AS (
  SELECT ph.*, c.name AS competitor_name FROM price_history ph JOIN competitors c ON c.id = ph.competitor_id
  WHERE ph.product_id IN (SELECT id FROM products)),
l AS (SELECT *, row_number() OVER (PARTITION BY product_id, competitor_name ORDER BY scraped_at DESC, id DESC) rn
      FROM o)
SELECT l.product_id, p.name AS product_name, l.competitor_name, l.price, l.in_stock, l.scraped_at
FROM l JOIN products p ON p.id = l.product_id WHERE rn = 1
ORDER BY price, product_id, competitor_name
"""


def search_products(products: DataFrame, query: str = "") -> DataFrame:
    """Products whose name matches a case-insensitive (Unicode) regular expression."""
    out = products
    if query:
        out = out.where(F.col("name").rlike("(?iu)" + query))
    return out.select("id", "sku", "name")


SEARCH_PRODUCTS_SQL = "SELECT id, sku, name FROM products"


def product_price_series(products: DataFrame, history: DataFrame, competitors: DataFrame,
                         name: str) -> DataFrame:
    """Resolve ``name`` to one product (earliest first_seen_at, then lowest id)
    and list its observations per competitor in time order."""
    chosen = (products.where(F.col("name") == F.lit(name))
              .orderBy(F.col("first_seen_at").asc_nulls_last(), "id").limit(1)
              .select(F.col("id").alias("product_id")))
    return (history.join(chosen, "product_id", "left_semi")
            .join(_named_competitors(competitors), "competitor_id", "left")
            .select("id", "competitor_name", "scraped_at", "price", "in_stock")
            .orderBy(F.col("competitor_name").asc_nulls_last(), "scraped_at", "id"))


def product_price_series_sql(name_sql: str) -> str:
    return f"""
WITH chosen AS (
  SELECT id FROM products WHERE name = ({name_sql}) ORDER BY first_seen_at ASC NULLS LAST, id LIMIT 1)
SELECT ph.id, c.name AS competitor_name, ph.scraped_at, ph.price, ph.in_stock
FROM price_history ph LEFT JOIN competitors c ON c.id = ph.competitor_id
WHERE ph.product_id IN (SELECT id FROM chosen)
ORDER BY competitor_name ASC NULLS LAST, ph.scraped_at, ph.id
"""


def most_recently_priced_name(products: DataFrame, history: DataFrame) -> DataFrame:
    """One-row frame: the name of the product behind the newest observation."""
    newest = history.agg(F.max(F.struct("scraped_at", "id", "product_id")).alias("_n")).select(
        F.col("_n.product_id").alias("id"))
    return newest.join(products.select("id", "name"), "id").select("name")


MOST_RECENTLY_PRICED_NAME_SQL = """
SELECT p.name FROM products p
WHERE p.id = (SELECT product_id FROM price_history ORDER BY scraped_at DESC, id DESC LIMIT 1)
"""


def kpi_summary(products: DataFrame, categories: DataFrame, competitors: DataFrame,
                history: DataFrame, alerts: DataFrame,
                category_names: Sequence[str] | None = (ALL,),
                competitor_names: Sequence[str] | None = (ALL,),
                as_of: dt.date = dt.date(2025, 1, 31)) -> DataFrame:
    """Headline figures: filtered product count, mean filtered price, today's
    price drops and all alerts. The alert counts ignore the filters."""
    chosen = filter_by_category(products, categories, category_names)
    obs = history.join(chosen.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    if not _disabled(competitor_names):
        obs = obs.join(_named_competitors(competitors), "competitor_id", "inner").where(
            _listed("competitor_name", competitor_names))
    n_products = chosen.agg(F.count(F.lit(1)).alias("total_products"))
    mean = obs.agg(F.coalesce(F.sum("price").cast("double") / F.count("price"), F.lit(0.0)).alias("avg_price"))
    counts = alerts.agg(
        F.count_if((F.col("alert_type") == "price_drop") & (F.to_date("created_at") == F.lit(as_of)))
        .alias("price_drops_today"),
        F.count(F.lit(1)).alias("total_alerts"))
    # Three single-row aggregates placed side by side on a constant key.
    k = F.lit(1).alias("_k")
    return (n_products.select("*", k).join(mean.select("*", k), "_k").join(counts.select("*", k), "_k")
            .select("total_products", "avg_price", "price_drops_today", "total_alerts"))


KPI_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM products) AS total_products,
       coalesce((SELECT CAST(sum(price) AS DOUBLE) / count(price) FROM price_history
                 WHERE product_id IN (SELECT id FROM products)), 0) AS avg_price,
       (SELECT count(*) FROM price_alerts WHERE alert_type = 'price_drop'
          AND CAST(created_at AS DATE) = DATE '2025-01-31') AS price_drops_today,
       (SELECT count(*) FROM price_alerts) AS total_alerts
"""


def filter_options(products: DataFrame, categories: DataFrame, competitors: DataFrame,
                   history: DataFrame) -> DataFrame:
    """Distinct category, competitor and product names a user can filter by."""
    cats = (products.select("category_id").join(_named_categories(categories), "category_id")
            .select(F.lit("category").alias("kind"), F.col("category").alias("value")))
    comps = (history.select("competitor_id").join(_named_competitors(competitors), "competitor_id")
             .select(F.lit("competitor").alias("kind"), F.col("competitor_name").alias("value")))
    prods = products.select(F.lit("product").alias("kind"), F.col("name").alias("value"))
    return cats.unionByName(comps).unionByName(prods).where(F.col("value").isNotNull()).distinct()


FILTER_OPTIONS_SQL = """
SELECT DISTINCT kind, value FROM (
  SELECT 'category' AS kind, c.name AS value FROM products p JOIN categories c ON c.id = p.category_id
  UNION ALL
  SELECT 'competitor', c.name FROM price_history ph JOIN competitors c ON c.id = ph.competitor_id
  UNION ALL
  SELECT 'product', name FROM products) WHERE value IS NOT NULL
"""


def alerts_feed(alerts: DataFrame, limit: int | None = None) -> DataFrame:
    """The alert log, newest first; optionally only the first ``limit`` rows."""
    out = alerts.select("id", "product_id", "competitor_id", "alert_type", "old_price", "new_price",
                        "pct_change", "created_at").orderBy(F.col("created_at").desc(), F.col("id").desc())
    return out.limit(limit) if limit is not None else out


ALERTS_FEED_SQL = """
SELECT id, product_id, competitor_id, alert_type, old_price, new_price, pct_change, created_at
FROM price_alerts ORDER BY created_at DESC, id DESC
"""


def run_history(runs: DataFrame, competitors: DataFrame) -> DataFrame:
    """All scrape runs with their competitor name, newest first."""
    return (runs.join(_named_competitors(competitors), "competitor_id", "left")
            .select("id", "competitor_id", "competitor_name", "started_at", "completed_at",
                    "products_scraped", "status", "error_message")
            .orderBy(F.col("started_at").desc_nulls_last(), F.col("id").desc()))


RUN_HISTORY_SQL = """
SELECT r.id, r.competitor_id, c.name AS competitor_name, r.started_at, r.completed_at, r.products_scraped,
       r.status, r.error_message
FROM scrape_runs r LEFT JOIN competitors c ON c.id = r.competitor_id
ORDER BY r.started_at DESC NULLS LAST, r.id DESC
"""
