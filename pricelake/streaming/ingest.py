"""Continuous feed ingest: every newly landed payload is loaded once.

Each micro-batch keeps the payloads whose id no earlier batch landed,
records them in the stream's own landed-payload table (one folder per
batch id) and loads them with the ordinary feed ingest into the lake.
Loads are safe to repeat, so a batch replayed after a stop stores nothing
twice. Late payloads leave newer catalog values alone, and rows that follow
their prices are judged again, so the order of landing makes no difference.

The per-source report counts stored rows in the lake. What only the payloads
tell, their runs and records, each batch notes in a folder of its own, which a
replay overwrites. So nothing counts double, and no payload is parsed again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake import schemas
from pricelake.operators import history as H
from pricelake.operators import series as S
from pricelake.plans import load as L
from pricelake.plans.lake import Lake, _exists
from pricelake.sources import feeds as FD
from pricelake.streaming.common import epoch_dir, read_stream, run_available

#: Counts that depend on a batch's payloads alone, so that a replay gives them again.
COUNTED = ("payloads", "failed_runs", "products_loaded")


def _landed(spark: SparkSession, base: str, before: int | None = None) -> DataFrame | None:
    if not _exists(spark, base):
        return None
    full = schemas.with_column(schemas.FEED_PAYLOADS, "epoch", T.LongType())
    landed = spark.read.schema(full).option("basePath", base).parquet(base)
    return landed if before is None else landed.where(F.col("epoch") < before)


def _counts_dir(lake: Lake) -> str:
    return os.path.join(lake.path, "landed_counts")


def _process(spark: SparkSession, lake: Lake, landed_dir: str, slice_rows: int, limits: tuple[float, float]):
    def handle(batch: DataFrame, epoch: int) -> None:
        fresh = FD.distinct_payloads(batch.select(*schemas.FEED_PAYLOADS.fieldNames())) \
            .where(~F.col("feed").eqNullSafe("seed"))
        earlier = _landed(spark, landed_dir, before=epoch)
        if earlier is not None:
            fresh = fresh.join(earlier.select("payload_id"), "payload_id", "left_anti")
        fresh.write.mode("overwrite").parquet(epoch_dir(landed_dir, epoch))
        mine = spark.read.schema(schemas.FEED_PAYLOADS).parquet(epoch_dir(landed_dir, epoch))
        counts = L.ingest_feeds(lake, mine, slice_rows, limits=limits)
        counts.select("source", *COUNTED).write.mode("overwrite").parquet(epoch_dir(_counts_dir(lake), epoch))
    return handle


def ingest_report(lake: Lake) -> DataFrame:
    """Per source: payloads, failed runs, loaded records, stored prices and
    alerts, errors and skipped records, all read from the lake's state."""
    schema = "source string, " + ", ".join(f"{c} long" for c in COUNTED)
    base = _counts_dir(lake)
    counts = lake.spark.read.schema(f"{schema}, epoch long").option("basePath", base).parquet(base) \
        if _exists(lake.spark, base) else lake.spark.createDataFrame([], schema)
    runs = counts.groupBy("source").agg(*[F.sum(c).alias(c) for c in COUNTED])
    names = lake.read("competitors").select(F.col("id").alias("competitor_id"), F.col("name").alias("source"))
    stored = lake.appended("price_history").join(names, "competitor_id") \
        .groupBy("source").agg(F.count(F.lit(1)).alias("prices_recorded"))
    raised = lake.appended("price_alerts").join(names, "competitor_id") \
        .groupBy("source").agg(F.count(F.lit(1)).alias("alerts_generated"))
    errors = lake.read("quarantine_items").groupBy("source").agg(F.count(F.lit(1)).alias("errors"))
    skipped = lake.read("quarantine_records").groupBy("source").agg(F.count(F.lit(1)).alias("skipped"))
    out = runs
    for part in (stored, raised, errors, skipped):
        out = out.join(part, "source", "left")
    return out.select("source", "payloads", "failed_runs",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                        ("products_loaded", "prices_recorded", "alerts_generated", "errors", "skipped")])


def stream_ingest(spark: SparkSession, source: str, lake: Lake, slice_rows: int = S.DEFAULT_SLICE_ROWS,
                  files_per_batch: int | None = None, limits: tuple[float, float] = H.ALERT_LIMITS) -> DataFrame:
    """Run the ingest stream over everything landed in ``source``.

    Payloads may land in any order. ``limits`` are the percentages from which a
    drop and a rise in price raise an alert.
    """
    landed_dir = os.path.join(lake.path, "landed_payloads")
    payloads = read_stream(spark, source, schemas.FEED_PAYLOADS, files_per_batch)
    run_available(payloads.writeStream.foreachBatch(_process(spark, lake, landed_dir, slice_rows, limits)),
                  os.path.join(lake.path, "ingest_checkpoint"))
    return ingest_report(lake)
