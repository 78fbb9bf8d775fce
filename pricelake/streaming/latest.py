"""Newest observation of every series, maintained from a stream of prices.

The state is a streaming aggregate keyed by series (one row per series,
kept in the state store and checkpointed). The max over ``(scraped_at, id)``
ignores late rows that are older than what the state already holds. Every
micro-batch merges the series it changed into a new snapshot of the
current-latest table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.plans.lake import _children, _exists
from pricelake.streaming.common import epoch_dir, read_stream, run_available

COLUMNS = ["product_id", "competitor_id", "price", "currency", "in_stock", "scraped_at"]


def latest_updates(prices: DataFrame) -> DataFrame:
    """Streaming aggregate: per series the newest row seen so far."""
    newest = F.max(F.struct("scraped_at", "id", "price", "currency", "in_stock")).alias("_n")
    return prices.groupBy("product_id", "competitor_id").agg(newest)


def _merge_into(spark: SparkSession, out: str):
    def merge(batch: DataFrame, epoch: int) -> None:
        snapshots = os.path.join(out, "snapshots")
        target = epoch_dir(snapshots, epoch)
        previous = _latest_snapshot(spark, snapshots, before=epoch)
        changed = batch.select("product_id", "competitor_id", "_n")
        merged = changed if previous is None else (
            previous.join(changed.select("product_id", "competitor_id"), ["product_id", "competitor_id"], "left_anti")
            .unionByName(changed))
        merged.write.mode("overwrite").parquet(target)
    return merge


def _latest_snapshot(spark: SparkSession, snapshots: str, before: int | None = None) -> DataFrame | None:
    names = [n for n in _children(spark, snapshots) if n.startswith("epoch=")]
    if before is not None:
        names = [n for n in names if int(n.split("=")[1]) < before]
    for name in reversed(names):
        path = os.path.join(snapshots, name)
        if _exists(spark, os.path.join(path, "_SUCCESS")):
            return spark.read.parquet(path)
    return None


def stream_latest_prices(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None
                         ) -> DataFrame:
    """Run the stream over everything available in ``source`` (price rows)
    and return the current-latest table."""
    prices = read_stream(spark, source, schemas.PRICE_HISTORY, files_per_batch)
    query = latest_updates(prices).writeStream.outputMode("update").foreachBatch(_merge_into(spark, out))
    run_available(query, os.path.join(out, "checkpoint"))
    current = _latest_snapshot(spark, os.path.join(out, "snapshots"))
    if current is None:
        return spark.createDataFrame([], schemas.PRICE_HISTORY).select(*COLUMNS)
    return current.select("product_id", "competitor_id", "_n.price", "_n.currency", "_n.in_stock", "_n.scraped_at")
