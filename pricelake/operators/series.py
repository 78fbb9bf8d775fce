"""Skew-safe ordered windows over price series.

A series (one product and competitor) can hold a large share of all rows,
so a plain ``Window.partitionBy(series)`` would sort it in a single task.
Instead, series with more than ``slice_rows`` rows are cut into time slices
of about ``slice_rows`` rows each, and every slice is given the few rows of
context it needs from its neighbours (the last ``back`` rows before it and
the first ``ahead`` rows after it). A window partitioned by
``(series, slice)`` then sees exactly what a whole-series window would see
within ``back``/``ahead`` rows, and the context rows are dropped afterwards.

Small series keep slice 0 and get no context, so for typical data the plan
is one shuffle on the series key plus one cheap aggregate that finds the hot
series. The hot-series table has at most ``rows / slice_rows`` rows, which
bounds what is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SERIES_KEYS = ("product_id", "competitor_id")
SERIES_ORDER = ("scraped_at", "id")

SLICE_ROWS_CONF = "pricelake.series.sliceRows"
DEFAULT_SLICE_ROWS = 4_000_000

SLICE = "_slice"
CONTEXT = "_context"  # 0 for own rows, -1 for rows borrowed from before, 1 from after
HOT = "_hot"  # true for rows of series that are cut into slices
_WIDTH = "_slice_width"
_T0 = "_slice_t0"


def slice_rows_setting(spark: SparkSession) -> int:
    return int(spark.conf.get(SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS)))


def _micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def hot_series(df: DataFrame, keys: Sequence[str], ts: str, slice_rows: int) -> DataFrame | None:
    """Series with more than ``slice_rows`` rows, with their slice width.

    The table has at most ``rows / slice_rows`` rows, so it is collected
    once (a few MB even at 10^12 rows) and handed back as a small local
    frame; ``None`` when no series is hot, which lets callers keep the plain
    one-shuffle plan.
    """
    keys = list(keys)
    stats = (df.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"), F.min(ts).alias(_T0), F.max(ts).alias("_t1"))
             .where(F.col("_n") > F.lit(slice_rows)))
    hot = stats.select(
        *keys, F.col(_T0),
        F.greatest(F.lit(1).cast("long"),
                   F.ceil(_micros_between(F.col(_T0), F.col("_t1")).cast("double")
                          * F.lit(float(slice_rows)) / F.col("_n")).cast("long")).alias(_WIDTH))
    rows = hot.collect()
    if not rows:
        return None
    return df.sparkSession.createDataFrame(rows, hot.schema)


def slice_series(df: DataFrame, keys: Sequence[str], ts: str, slice_rows: int,
                 hot: DataFrame | None = None, known: bool = False) -> DataFrame:
    """Add ``_slice``: 0 for ordinary series, a time-slice number for hot ones,
    and ``_hot``.

    Hot series get a slice width, in microseconds, that puts about
    ``slice_rows`` rows in each slice when observations are spread evenly.
    """
    keys = list(keys)
    if not known:
        hot = hot_series(df, keys, ts, slice_rows)
    if hot is None:
        return (df.withColumn(SLICE, F.lit(0).cast("long")).withColumn(HOT, F.lit(False))
                .withColumn(_WIDTH, F.lit(None).cast("long")).withColumn(_T0, F.lit(None).cast("timestamp_ntz")))
    joined = df.join(F.broadcast(hot), keys, "left")
    return joined.withColumn(
        SLICE,
        F.when(F.col(_WIDTH).isNull(), F.lit(0).cast("long"))
        .otherwise(F.floor(_micros_between(F.col(_T0), F.col(ts)) / F.col(_WIDTH)).cast("long")),
    ).withColumn(HOT, F.col(_WIDTH).isNotNull())


def _borrowed(hot_rows: DataFrame, keys: list[str], order: list[str], n: int,
              index: DataFrame, direction: int) -> DataFrame:
    """Rows that slices must borrow from neighbours on one side.

    ``direction`` -1 gives each slice the last ``n`` rows before it; 1 gives
    the first ``n`` rows after it. Every slice holds at least one row, so the
    rows a slice needs all sit in the ``n`` nearest neighbouring slices.
    """
    if direction < 0:
        edge_order = [F.col(c).desc() for c in order]
        near_first = [F.col(c).desc() for c in order]
    else:
        edge_order = [F.col(c).asc() for c in order]
        near_first = [F.col(c).asc() for c in order]
    edge = (hot_rows
            .withColumn("_r", F.row_number().over(Window.partitionBy(*keys, SLICE).orderBy(*edge_order)))
            .where(F.col("_r") <= n).drop("_r")
            .join(index, keys + [SLICE], "inner"))
    shifted = (edge
               .withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(n))))
               .withColumn("_target_index", F.col("_slice_index") - F.col("_step") * F.lit(direction))
               .drop(SLICE, "_slice_index", "_step"))
    targets = index.select(*keys, F.col(SLICE), F.col("_slice_index").alias("_target_index"))
    placed = shifted.join(targets, keys + ["_target_index"], "inner").drop("_target_index")
    return (placed
            .withColumn("_r", F.row_number().over(Window.partitionBy(*keys, SLICE).orderBy(*near_first)))
            .where(F.col("_r") <= n).drop("_r")
            .withColumn(CONTEXT, F.lit(direction)))


def with_context(df: DataFrame, keys: Sequence[str], order: Sequence[str], back: int, ahead: int,
                 slice_rows: int) -> DataFrame:
    """Slice hot series and add the neighbour rows each slice needs.

    The result has the input columns plus ``_slice`` and ``_context``.
    Windows must partition by ``keys + ['_slice']`` and order by ``order``;
    afterwards keep rows with ``_context == 0``.
    """
    keys, order = list(keys), list(order)
    hot = hot_series(df, keys, order[0], slice_rows)
    sliced = slice_series(df, keys, order[0], slice_rows, hot, known=True)
    own = sliced.withColumn(CONTEXT, F.lit(0))
    if (back <= 0 and ahead <= 0) or hot is None:
        return own.drop(_WIDTH, _T0)
    hot_rows = sliced.where(F.col(HOT)).drop(_WIDTH, _T0)
    index = (hot_rows.groupBy(*keys, SLICE).agg(F.count(F.lit(1)).alias("_rows"))
             .withColumn("_slice_index", F.row_number().over(Window.partitionBy(*keys).orderBy(SLICE)))
             .drop("_rows"))
    parts = [own.drop(_WIDTH, _T0)]
    if back > 0:
        parts.append(_borrowed(hot_rows, keys, order, back, index, -1))
    if ahead > 0:
        parts.append(_borrowed(hot_rows, keys, order, ahead, index, 1))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def series_window(keys: Sequence[str] = SERIES_KEYS, order: Sequence[str] = SERIES_ORDER):
    """The window over one slice of a series, in series order."""
    return Window.partitionBy(*keys, SLICE).orderBy(*order)


def _age() -> Column:
    """A number that grows with scraped_at and, where that is equal, with id. Null comes first."""
    at = F.col("scraped_at")
    seconds = F.unix_date(F.to_date(at)).cast("long") * 86_400 + F.hour(at) * 3600 + F.minute(at) * 60
    fraction = (F.extract(F.lit("SECOND"), at) * 1_000_000).cast("long")
    micros = F.coalesce(seconds * 1_000_000 + fraction, F.lit(-10 ** 18 + 1)).cast("decimal(18,0)")
    place = F.coalesce(F.col("id"), F.lit(-(1 << 63))).cast("decimal(19,0)")
    return micros * F.lit(Decimal(2 * 10 ** 19)) + place  # ids span less than that factor


def newest_row(*columns: str) -> list[Column]:
    """Aggregates for ``columns`` of the newest row: latest scraped_at, then highest id.

    Each keeps one number or flag a group, so Spark aggregates by hashing and
    needs memory for the groups only. The maximum of a struct sorts all rows.
    """
    age = _age()
    return [F.max(c).alias(c) if c == "scraped_at" else F.max_by(c, age).alias(c) for c in columns]


def own_rows(df: DataFrame) -> DataFrame:
    """Drop borrowed context rows and the helper columns."""
    return df.where(F.col(CONTEXT) == 0).drop(CONTEXT, SLICE, HOT)


def slice_carry(df: DataFrame, keys: Sequence[str], value: Column, name: str) -> DataFrame:
    """For every slice of a hot series, the last non-null ``value`` of the
    slices before it.

    ``value`` must be an aggregate over one slice (for example the max of a
    struct). Returns ``keys, _slice, name`` with one row per hot slice, so
    its size follows ``rows / slice_rows``, not the number of rows.
    """
    keys = list(keys)
    per_slice = df.where(F.col(HOT)).groupBy(*keys, SLICE).agg(value.alias("_v"))
    w = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    return per_slice.select(*keys, SLICE, F.last("_v", ignorenulls=True).over(w).alias(name))
