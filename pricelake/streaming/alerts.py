"""Price and stock alerts raised continuously from a stream of observations.

Spark keeps the observations of every series as checkpointed state, in blocks of
bounded length. A micro-batch only touches the blocks that its rows fall into and
the neighbours that those rows meet, so its cost doesn't grow with the history.

Each new row is judged against the row before it. A late row slips in before a
row that was judged already, which is then judged again. The current alerts are
those of each observation's last judgement. So the result equals the backfill
over everything received, in any split into micro-batches and across restarts.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from pricelake import schemas
from pricelake.operators import history as H
from pricelake.operators import series as S
from pricelake.plans.lake import _exists
from pricelake.streaming.common import epoch_dir, read_stream, run_available

KEYS = list(S.SERIES_KEYS)
#: The name of a series' first block, before all times.
EVER = -(1 << 63)
#: Points in a block. Series mostly have fewer and are read and written as one.
MOST_POINTS = 1000
#: Series are handed to Python in so many groups, since each call costs far more than a series.
SERIES_GROUPS = 1 << 14
NO_PRICE = -(1 << 62)
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: A judgement; ``previous`` columns are null for the first row of a series.
_JUDGED = ("id long, product_id long, competitor_id long, at long, cents long, stock boolean, "
           "previous_cents long, previous_stock boolean, turn long")


def _blocks(start: int, points: list[tuple]) -> Iterator[tuple[int, list[tuple]]]:
    """Cut a block's sorted points where it has grown too long, but never
    between points of one time. Each block is named by its earliest time."""
    begin = 0
    while len(points) - begin > MOST_POINTS:
        cut = begin + MOST_POINTS // 2
        while cut < len(points) and points[cut][0] == points[cut - 1][0]:
            cut += 1
        if cut == len(points):
            break
        yield start, points[begin:cut]
        start, begin = points[cut][0], cut
    yield start, points[begin:]


class _Judge(StatefulProcessor):
    """Judges the rows of a group of series. Points are (at, id, cents, stock)."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        series = "product_id long, competitor_id long"
        self.starts = handle.getMapState("starts", series, "starts array<long>")
        self.points = handle.getMapState(
            "points", f"{series}, start long", "at array<long>, id array<long>, cents array<long>, stock array<boolean>")

    def _load(self, series: tuple, start: int) -> list[tuple]:
        return list(zip(*self.points.getValue((*series, start))))

    def _judged(self, series: tuple, arrived: set[tuple]) -> Iterator[tuple]:
        """Store a series' new points; judge them and those that now follow one of them."""
        known = list(self.starts.getValue(series)[0]) if self.starts.containsKey(series) else []
        starts = known or [EVER]
        new: dict[int, set] = {}
        for point in arrived:
            new.setdefault(bisect_right(starts, point[0]) - 1, set()).add(point)
        held = {i: sorted([*(self._load(series, starts[i]) if known else []), *points]) for i, points in new.items()}
        # The block after a touched one may start with a row whose predecessor changed.
        following = {i + 1 for i in new if i + 1 < len(starts)}
        for i in sorted(new.keys() | following):
            points = held[i] if i in held else self._load(series, starts[i])[:1]
            before = (held[i - 1] if i - 1 in held else self._load(series, starts[i - 1]))[-1] if i else None
            fresh_before = before is not None and before in new.get(i - 1, ())
            for point in points:
                fresh = point in new.get(i, ())
                if fresh or fresh_before:
                    yield (point[1], *series, point[0], *point[2:], *(before[2:] if before else (None, None)))
                before, fresh_before = point, fresh
        blocks = [block for i, points in held.items() for block in _blocks(starts[i], points)]
        for start, points in blocks:
            self.points.updateValue((*series, start), tuple(map(list, zip(*points))))
        starts = sorted({*starts, *(start for start, _ in blocks)})
        if starts != known:
            self.starts.updateValue(series, (starts,))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for turn, frame in enumerate(rows):
            arrived: dict[tuple, set] = {}
            for product, competitor, *point in zip(*(frame[c].tolist() for c in (*KEYS, "at", "id", "cents", "stock"))):
                arrived.setdefault((product, competitor), set()).add(tuple(point))
            judged = [(*row, turn) for series, points in arrived.items() for row in self._judged(series, points)]
            yield pd.DataFrame(judged, columns=[c.split()[0] for c in _JUDGED.split(", ")], dtype=object)

    def close(self) -> None:
        pass


def judged_rows(prices: DataFrame) -> DataFrame:
    """A stream of judgements from a stream of observations."""
    cents = F.coalesce((F.col("price") * 100).cast("long"), F.lit(NO_PRICE))
    points = prices.select(*KEYS, "id", F.unix_micros(F.col("scraped_at").cast("timestamp")).alias("at"), cents.alias("cents"),
                           H.C.stock_flag("in_stock").alias("stock"))
    grouped = points.withColumn("series_group", F.pmod(F.xxhash64(*KEYS), F.lit(SERIES_GROUPS))).groupBy("series_group")
    return grouped.transformWithStateInPandas(_Judge(), _JUDGED, "Update", "None")


def current_alerts(spark: SparkSession, out: str, limits: tuple[float, float] = H.ALERT_LIMITS) -> DataFrame:
    """The alerts of every observation's last judgement. ``limits`` are the
    percentages from which a drop and a rise in price raise an alert."""
    folder = os.path.join(out, "judged")
    if not _exists(spark, folder):
        rows = spark.createDataFrame([], f"{_JUDGED}, epoch long")
    else:
        rows = spark.read.schema(f"{_JUDGED}, epoch long").option("basePath", folder).parquet(folder)
    last = rows.groupBy("id").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "id"]), F.struct("epoch", "turn")).alias("_r"))
    price = lambda c: F.when(F.col(c) != NO_PRICE, F.col(c) / F.lit(100).cast("decimal(3,0)")).cast(schemas.MONEY)
    steps = last.select("id", "_r.*").where("previous_stock is not null").select(
        "id", *KEYS, price("cents").alias("price"), price("previous_cents").alias("previous_price"),
        F.timestamp_micros("at").cast("timestamp_ntz").alias("scraped_at"), F.col("stock").alias("_stock"),
        F.col("previous_stock").alias("_prev_stock"))
    return H.alerts_from_steps(steps, *limits)


def stream_alerts(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None,
                  limits: tuple[float, float] = H.ALERT_LIMITS) -> DataFrame:
    """Run the alert stream over everything available in ``source``."""

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(epoch_dir(os.path.join(out, "judged"), epoch))

    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        judged = judged_rows(read_stream(spark, source, schemas.PRICE_HISTORY, files_per_batch))
        run_available(judged.writeStream.outputMode("update").foreachBatch(write), os.path.join(out, "checkpoint"))
    finally:
        spark.conf.set(_STATE_STORE, before) if before else spark.conf.unset(_STATE_STORE)
    return current_alerts(spark, out, limits)
