"""Every past state of the catalog: what each SKU was called, where and by whom it was sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators import series as S

STATE = ["name", "category", "source"]
COLUMNS = ["sku", "valid_from", "valid_to", *STATE, "is_current"]


def catalog_versions(records: DataFrame, slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """Versions of each SKU's name, category and source, without gaps or overlaps.

    ``records`` are transformed records. They apply in order of scraped_at,
    batch_id and seq; of several at one scraped_at only the last counts. A record
    that changes nothing starts no version; a state that returns is a new one.
    """
    states = records.groupBy("sku", "scraped_at").agg(
        F.max_by(F.struct(*STATE), F.struct("batch_id", "seq")).alias("_state"))
    keys, order = ["sku"], ["scraped_at"]
    w = S.series_window(keys, order)
    stepped = S.with_context(states, keys, order, 1, 0, slice_rows).select("*", F.lag("_state").over(w).alias("_before"))
    starts = S.own_rows(stepped).where(~F.col("_state").eqNullSafe(F.col("_before"))).drop("_before")
    closed = S.with_context(starts, keys, order, 0, 1, slice_rows).select("*", F.lead("scraped_at").over(w).alias("valid_to"))
    return S.own_rows(closed).select("sku", F.col("scraped_at").alias("valid_from"), "valid_to", "_state.*",
                                     F.col("valid_to").isNull().alias("is_current"))


def next_versions(current: DataFrame, records: DataFrame, slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """The current versions and all that follow from newer records.

    The result holds the given versions again, closed where a record changed the
    state, and the new ones. Records must not be older than those applied before.
    """
    started = current.select("sku", F.col("valid_from").alias("scraped_at"), F.lit(None).cast("long").alias("batch_id"),
                             F.lit(None).cast("long").alias("seq"), *STATE)
    return catalog_versions(records.select(*started.columns).unionByName(started), slice_rows)
