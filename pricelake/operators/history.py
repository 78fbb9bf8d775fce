"""Operators over the price observation history.

All series-ordered operators use :mod:`pricelake.operators.series`, so a
hot series is cut into slices instead of being sorted in one task. Series
order is ``scraped_at`` then ``id``; repeated observations all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions import columns as C
from pricelake.operators import series as S
from pricelake.schemas import MONEY, PCT

KEYS = list(S.SERIES_KEYS)
ORDER = list(S.SERIES_ORDER)


def latest_prices(history: DataFrame) -> DataFrame:
    """Newest observation of each series (greatest scraped_at, then highest id).

    A max over a struct is an ordinary aggregate: it combines map-side before
    the shuffle, so a hot series costs no more than any other.
    """
    newest = F.max(F.struct("scraped_at", "id", "price", "currency", "in_stock")).alias("_n")
    return (history.groupBy(*KEYS).agg(newest)
            .select(*KEYS, "_n.price", "_n.currency", "_n.in_stock", "_n.scraped_at"))


LATEST_PRICES_SQL = """
SELECT product_id, competitor_id, price, currency, in_stock, scraped_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, competitor_id
                               ORDER BY scraped_at DESC, id DESC) AS rn
  FROM price_history) WHERE rn = 1
"""


def _with_neighbours(history: DataFrame, back: int, ahead: int, slice_rows: int) -> DataFrame:
    return S.with_context(history, KEYS, ORDER, back, ahead, slice_rows)


def price_changes(history: DataFrame, slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """Every observation with the previous price of its series and the difference."""
    w = S.series_window(KEYS, ORDER)
    prev = F.lag("price").over(w)
    out = (_with_neighbours(history, 1, 0, slice_rows)
           .select("*", prev.alias("previous_price")))
    return S.own_rows(out).select(
        "id", "product_id", "competitor_id", "scraped_at", "price", "previous_price",
        (F.col("price") - F.col("previous_price")).cast("decimal(11,2)").alias("price_diff"))


PRICE_CHANGES_SQL = """
SELECT id, product_id, competitor_id, scraped_at, price,
       lag(price) OVER w AS previous_price,
       price - lag(price) OVER w AS price_diff
FROM price_history
WINDOW w AS (PARTITION BY product_id, competitor_id ORDER BY scraped_at, id)
"""


def next_price(history: DataFrame, slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """Every observation with the following price of its series."""
    w = S.series_window(KEYS, ORDER)
    out = _with_neighbours(history, 0, 1, slice_rows).select("*", F.lead("price").over(w).alias("next_price"))
    return S.own_rows(out).select("id", "product_id", "competitor_id", "scraped_at", "price", "next_price")


NEXT_PRICE_SQL = """
SELECT id, product_id, competitor_id, scraped_at, price,
       lead(price) OVER (PARTITION BY product_id, competitor_id ORDER BY scraped_at, id) AS next_price
FROM price_history
"""


def rolling_avg(history: DataFrame, rows: int, name: str,
                slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """Mean price of each observation and the ``rows - 1`` before it in its series.

    The mean is the exact decimal sum over the count, as a double.
    """
    w = S.series_window(KEYS, ORDER).rowsBetween(-(rows - 1), 0)
    mean = F.sum("price").over(w).cast("double") / F.count("price").over(w)
    out = _with_neighbours(history, rows - 1, 0, slice_rows).select("*", mean.alias(name))
    return S.own_rows(out).select("id", "product_id", "competitor_id", "scraped_at", "price", name)


def rolling_avg_sql(rows: int, name: str) -> str:
    return f"""
SELECT id, product_id, competitor_id, scraped_at, price,
       CAST(sum(price) OVER w AS DOUBLE) / count(price) OVER w AS {name}
FROM price_history
WINDOW w AS (PARTITION BY product_id, competitor_id ORDER BY scraped_at, id
             ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW)
"""


ROLLING_AVG_7_SQL = rolling_avg_sql(7, "rolling_7d_avg")
ROLLING_AVG_30_SQL = rolling_avg_sql(30, "rolling_30d_avg")


def calendar_keys(history: DataFrame) -> DataFrame:
    """Calendar day and Sunday-start week key of every observation."""
    d = C.scrape_date("scraped_at")
    return history.select("id", d.alias("scrape_date"), C.sunday_week(d).alias("scrape_week"))


CALENDAR_KEYS_SQL = """
SELECT id, CAST(scraped_at AS DATE) AS scrape_date,
       CAST(year(s) * 100 + (dayofyear(s) - 1) // 7 + 1 AS INTEGER) AS scrape_week
FROM (SELECT id, scraped_at,
             CAST(scraped_at AS DATE) - CAST(dayofweek(CAST(scraped_at AS DATE)) AS INTEGER) AS s
      FROM price_history)
"""


def _steps(history: DataFrame, slice_rows: int) -> DataFrame:
    """Each observation with its predecessor's price, stock flag and id."""
    w = S.series_window(KEYS, ORDER)
    flagged = history.withColumn("_stock", C.stock_flag("in_stock"))
    out = _with_neighbours(flagged, 1, 0, slice_rows).select(
        "*", F.lag("price").over(w).alias("previous_price"),
        F.lag("_stock").over(w).alias("_prev_stock"),
        F.lag("id").over(w).alias("_prev_id"))
    return S.own_rows(out).where(F.col("_prev_id").isNotNull())


def price_change(history: DataFrame, slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """Delta, rounded percent change and price alert label of every step."""
    ch = C.price_change("previous_price", "price")
    return (_steps(history, slice_rows)
            .select("id", "previous_price", "price", ch.alias("_c"))
            .select("id", "previous_price", "price", "_c.delta", "_c.pct_change", "_c.alert_type"))


PRICE_CHANGE_SQL = """
WITH s AS (
  SELECT id, price, lag(price) OVER w AS previous_price, lag(id) OVER w AS prev_id
  FROM price_history
  WINDOW w AS (PARTITION BY product_id, competitor_id ORDER BY scraped_at, id)),
p AS (
  SELECT *, TRY_CAST(printf('%.2f', ((price::DOUBLE - previous_price::DOUBLE) / previous_price::DOUBLE) * 100)
                 AS DECIMAL(14,2)) AS pct
  FROM s WHERE prev_id IS NOT NULL AND previous_price <> 0)
SELECT id, previous_price, price, CAST(price - previous_price AS DECIMAL(11,2)) AS delta, pct AS pct_change,
       CASE WHEN pct <= -5 THEN 'price_drop' WHEN pct >= 10 THEN 'price_increase' END AS alert_type
FROM p
UNION ALL
SELECT id, previous_price, price, CAST(0 AS DECIMAL(11,2)), CAST(0 AS DECIMAL(14,2)), NULL
FROM s WHERE prev_id IS NOT NULL AND previous_price = 0
"""


def stock_change(history: DataFrame, slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """Stock transition label of every step; a null flag counts as in stock."""
    return _steps(history, slice_rows).select(
        "id", F.col("_prev_stock").alias("was_in_stock"), F.col("_stock").alias("is_in_stock"),
        C.stock_change("_prev_stock", "_stock").alias("stock_event"))


STOCK_CHANGE_SQL = """
WITH s AS (
  SELECT id, coalesce(in_stock, true) AS st,
         lag(coalesce(in_stock, true)) OVER w AS prev_st, lag(id) OVER w AS prev_id
  FROM price_history
  WINDOW w AS (PARTITION BY product_id, competitor_id ORDER BY scraped_at, id))
SELECT id, prev_st AS was_in_stock, st AS is_in_stock,
       CASE WHEN prev_st AND NOT st THEN 'out_of_stock' WHEN NOT prev_st AND st THEN 'back_in_stock' END
         AS stock_event
FROM s WHERE prev_id IS NOT NULL
"""

ALERT_COLUMNS = ["observation_id", "alert_type", "product_id", "competitor_id", "old_price",
                 "new_price", "pct_change", "created_at"]


#: Percentages from which a drop and a rise in price raise an alert.
ALERT_LIMITS = (C.PRICE_DROP_PCT, C.PRICE_INCREASE_PCT)


def alerts_from_steps(steps: DataFrame, drop_pct: float = C.PRICE_DROP_PCT,
                      increase_pct: float = C.PRICE_INCREASE_PCT) -> DataFrame:
    """Explode each step into its price alert and stock alert (0, 1 or 2 rows).

    ``steps`` carries id, product_id, competitor_id, price, previous_price,
    scraped_at, ``_stock`` and ``_prev_stock``.
    """
    stock_event = C.stock_change("_prev_stock", "_stock")
    # The rounded percent is computed once per row, then labelled.
    no_base = F.col("previous_price").isNull() | (F.col("previous_price") == 0)
    with_pct = steps.withColumn("_pct", F.when(~no_base, C.pct_change("previous_price", "price")))
    price_kind = F.when(~no_base, C.price_alert_type(F.col("_pct"), drop_pct, increase_pct))

    def alert(kind, pct):
        return F.struct(kind.alias("alert_type"), pct.cast(PCT).alias("pct_change"))

    candidates = F.array(alert(price_kind, F.col("_pct")), alert(stock_event, F.lit(0)))
    return (with_pct
            .select("id", "product_id", "competitor_id", "price", "previous_price", "scraped_at",
                    F.inline(F.filter(candidates, lambda a: a["alert_type"].isNotNull())))
            .select(F.col("id").alias("observation_id"), "alert_type", "product_id", "competitor_id",
                    F.col("previous_price").cast(MONEY).alias("old_price"),
                    F.col("price").cast(MONEY).alias("new_price"), "pct_change",
                    F.col("scraped_at").alias("created_at")))


def generate_alerts(history: DataFrame, slice_rows: int = S.DEFAULT_SLICE_ROWS,
                    limits: tuple[float, float] = ALERT_LIMITS) -> DataFrame:
    """Every price and stock alert the whole stored history raises."""
    return alerts_from_steps(_steps(history, slice_rows), *limits)


GENERATE_ALERTS_SQL = """
WITH s AS (
  SELECT id, product_id, competitor_id, price, scraped_at, coalesce(in_stock, true) AS st,
         lag(price) OVER w AS prev_price, lag(coalesce(in_stock, true)) OVER w AS prev_st,
         lag(id) OVER w AS prev_id
  FROM price_history
  WINDOW w AS (PARTITION BY product_id, competitor_id ORDER BY scraped_at, id)),
p AS (
  SELECT *, TRY_CAST(printf('%.2f', ((price::DOUBLE - prev_price::DOUBLE) / prev_price::DOUBLE) * 100)
                 AS DECIMAL(14,2)) AS pct
  FROM s WHERE prev_id IS NOT NULL AND prev_price <> 0)
SELECT id AS observation_id, CASE WHEN pct <= -5 THEN 'price_drop' ELSE 'price_increase' END AS alert_type,
       product_id, competitor_id, prev_price AS old_price, price AS new_price, pct AS pct_change,
       scraped_at AS created_at
FROM p WHERE pct <= -5 OR pct >= 10
UNION ALL
SELECT id, CASE WHEN prev_st AND NOT st THEN 'out_of_stock' ELSE 'back_in_stock' END,
       product_id, competitor_id, prev_price, price, CAST(0 AS DECIMAL(14,2)), scraped_at
FROM s WHERE prev_id IS NOT NULL AND prev_st <> st
"""


def weekly_alert_counts(history: DataFrame, slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """How often each competitor moves: alerts per competitor, Sunday-start
    week of the alert and alert type, over the whole history's backfill."""
    alerts = generate_alerts(history, slice_rows)
    week = C.sunday_week(C.scrape_date("created_at"))
    return (alerts.groupBy("competitor_id", week.alias("alert_week"), "alert_type")
            .agg(F.count(F.lit(1)).alias("alert_count")))


WEEKLY_ALERT_COUNTS_SQL = """
WITH a AS (""" + GENERATE_ALERTS_SQL + """),
w AS (SELECT competitor_id, alert_type,
             CAST(created_at AS DATE) - CAST(dayofweek(CAST(created_at AS DATE)) AS INTEGER) AS s FROM a)
SELECT competitor_id, CAST(year(s) * 100 + (dayofyear(s) - 1) // 7 + 1 AS INTEGER) AS alert_week, alert_type,
       count(*) AS alert_count
FROM w GROUP BY 1, 2, 3
"""


def top_price_drops(history: DataFrame, n: int = 10, slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """The ``n`` most negative single-step changes across all series.

    ``orderBy().limit()`` plans as a top-k (each task keeps ``n`` rows), so
    only ``n`` rows per task reach the final merge.
    """
    drops = (price_changes(history, slice_rows).where(F.col("price_diff") < 0)
             .orderBy(F.col("price_diff").asc(), "product_id", "competitor_id", "scraped_at", "id")
             .limit(n))
    w = Window.orderBy(F.col("price_diff").asc(), "product_id", "competitor_id", "scraped_at", "id")
    # The window runs over at most n rows that are already in one partition.
    return drops.select(F.row_number().over(w).cast("int").alias("drop_rank"), "product_id",
                        F.col("price_diff").alias("drop_amount"))


TOP_PRICE_DROPS_SQL = """
WITH c AS (
  SELECT id, product_id, competitor_id, scraped_at,
         price - lag(price) OVER (PARTITION BY product_id, competitor_id ORDER BY scraped_at, id) AS d
  FROM price_history)
SELECT CAST(row_number() OVER (ORDER BY d, product_id, competitor_id, scraped_at, id) AS INTEGER) AS drop_rank,
       product_id, d AS drop_amount
FROM c WHERE d < 0
ORDER BY d, product_id, competitor_id, scraped_at, id
LIMIT 10
"""


def out_of_stock_spells(history: DataFrame, slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """Every maximal run of consecutive out-of-stock observations of a series.

    A run starts at an out-of-stock row whose predecessor is in stock (or
    absent). Each row is tagged with the latest run start at or before it;
    for hot series the start carries over from earlier slices through a
    per-slice table. The runs are then counted with an ordinary aggregate,
    which combines map-side, so a long run is never gathered in one place.
    """
    w = S.series_window(KEYS, ORDER)
    flagged = history.withColumn("_stock", C.stock_flag("in_stock"))
    base = _with_neighbours(flagged, 1, 0, slice_rows)
    prev_stock = F.lag("_stock").over(w)
    # Borrowed rows only supply the predecessor; they never start a run here.
    start_mark = F.when((F.col(S.CONTEXT) == 0) & ~F.col("_stock") & F.coalesce(prev_stock, F.lit(True)),
                        F.struct("scraped_at", "id"))
    marked = base.select("*", start_mark.alias("_start"))
    running = F.last("_start", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    own = marked.select("*", running.alias("_local_start")).where(F.col(S.CONTEXT) == 0)
    # One row per slice of a hot series: bounded by rows / slice_rows.
    carried = F.broadcast(S.slice_carry(own, KEYS, F.max("_start"), "_carry"))
    out_rows = own.where(~F.col("_stock"))
    continuing = (out_rows.where(F.col(S.HOT) & F.col("_local_start").isNull())
                  .join(carried, KEYS + [S.SLICE], "left")
                  .withColumn("_spell", F.col("_carry")).drop("_carry"))
    local = (out_rows.where(~F.col(S.HOT) | F.col("_local_start").isNotNull())
             .withColumn("_spell", F.col("_local_start")))
    tagged = local.unionByName(continuing)
    return (tagged.groupBy(*KEYS, "_spell")
            .agg(F.count(F.lit(1)).alias("consecutive_events"), F.max("scraped_at").alias("status_ended_at"))
            .select(*KEYS, F.col("_spell.id").alias("first_id"), F.lit(False).alias("in_stock"),
                    "consecutive_events", F.col("_spell.scraped_at").alias("status_started_at"),
                    "status_ended_at"))


OUT_OF_STOCK_SPELLS_SQL = """
WITH s AS (
  SELECT id, product_id, competitor_id, scraped_at, coalesce(in_stock, true) AS st,
         row_number() OVER w AS rn_all,
         row_number() OVER (PARTITION BY product_id, competitor_id, coalesce(in_stock, true)
                            ORDER BY scraped_at, id) AS rn_state
  FROM price_history
  WINDOW w AS (PARTITION BY product_id, competitor_id ORDER BY scraped_at, id))
SELECT product_id, competitor_id, arg_min(id, rn_all) AS first_id, false AS in_stock,
       count(*) AS consecutive_events, min(scraped_at) AS status_started_at,
       max(scraped_at) AS status_ended_at
FROM s WHERE NOT st
GROUP BY product_id, competitor_id, rn_all - rn_state
"""


def dedupe_price_history(history: DataFrame) -> DataFrame:
    """Keep the lowest-id observation of every (product, competitor, scraped_at).

    An aggregate of the minimum struct: combined map-side, so a key with
    many copies never lands whole in one task. Idempotent.
    """
    cols = ["id", "product_id", "competitor_id", "price", "currency", "in_stock", "scraped_at"]
    first = F.min(F.struct("id", "price", "currency", "in_stock")).alias("_f")
    return (history.groupBy("product_id", "competitor_id", "scraped_at").agg(first)
            .select("_f.id", "product_id", "competitor_id", "_f.price", "_f.currency", "_f.in_stock",
                    "scraped_at")
            .select(*cols))


DEDUPE_PRICE_HISTORY_SQL = """
SELECT id, product_id, competitor_id, price, currency, in_stock, scraped_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, competitor_id, scraped_at ORDER BY id) AS rn
  FROM price_history) WHERE rn = 1
"""
