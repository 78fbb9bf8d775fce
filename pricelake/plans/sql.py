"""Parameterised SQL over the stored tables and the three standard views.

The views are the latest price of every series, every observation with its
previous price, and the catalog summary. They are registered as temporary
views over DataFrames, so Catalyst inlines them into the caller's query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake import schemas
from pricelake.operators import aggregates as A
from pricelake.operators import history as H
from pricelake.sources.tables import read_table

VIEW_NAMES = ("v_latest_prices", "v_price_changes", "v_product_summary")


def register_views(spark: SparkSession, root: str) -> None:
    """Register the six tables and the three views under their names."""
    tables = {name: read_table(spark, root, name) for name in schemas.STORED}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    ph = tables["price_history"]
    H.latest_prices(ph).createOrReplaceTempView("v_latest_prices")
    H.price_changes(ph).createOrReplaceTempView("v_price_changes")
    A.product_summary(tables["products"], tables["categories"], ph).createOrReplaceTempView("v_product_summary")


def adhoc_sql(spark: SparkSession, root: str, query: str, args: dict | None = None) -> DataFrame:
    """Run ``query`` (Spark SQL, named ``:param`` markers) over the tables and views."""
    register_views(spark, root)
    return spark.sql(query, args=args or {})


# Cheapest current offer per category, for offers at or above a minimum price.
CATEGORY_PRICE_FLOOR = """
SELECT category_name, COUNT(DISTINCT product_id) AS products, MIN(current_best_price) AS cheapest,
       MAX(current_best_price) AS dearest
FROM v_product_summary
WHERE current_best_price >= :min_price
GROUP BY category_name
"""
