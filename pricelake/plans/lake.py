"""The lake: where loads write, layered over a folder of given tables.

* Snapshot tables (competitors, categories, products) are rewritten whole
  on every merge. Each write goes to a new version folder; readers take the
  newest version whose write completed (it has ``_SUCCESS``), so a reader
  never sees a half-written snapshot and a failed write leaves the old one.
* Append tables (price_history, price_alerts, run events, quarantine) grow.
  Prices and alerts are partitioned by date, so that readers and merges that
  filter on time prune whole folders, and changed rows are stored by
  overwriting just the dates that hold them.

A table that the lake has not written yet reads from the base folder.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake import schemas
from pricelake.operators.identity import LOWEST
from pricelake.sources.tables import read_table

SNAPSHOT_TABLES = ("competitors", "categories", "products", "series_tail", "catalog_current")
#: Tables partitioned by the date of one of their columns: that column, and the partition's name.
DATED = {"price_history": ("scraped_at", "scrape_date"), "price_alerts": ("created_at", "alert_date"),
         "catalog_closed": ("valid_to", "closed_on")}
#: What the lake remembers of a product that loads changed: the place in the apply
#: order of the record that set its name, category and source and of those that set
#: each attribute, and the time of the earliest record of a product that loads added.
_PLACE = "struct<scraped_at:timestamp_ntz,batch_id:bigint,seq:bigint>"
MARKS = f"struct<last:{_PLACE},made_at:timestamp_ntz,members:map<string,{_PLACE}>>"

RUN_EVENTS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("competitor_id", T.LongType()),
    T.StructField("started_at", schemas.TS), T.StructField("completed_at", schemas.TS),
    T.StructField("products_scraped", T.IntegerType()), T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()), T.StructField("event_order", T.IntegerType()),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def tail_of(rows: DataFrame) -> DataFrame:
    """Newest row (by scraped_at, then id) of every series; an aggregate
    combined map-side, one output row per series."""
    newest = F.max(F.struct("scraped_at", "id", "price", "in_stock")).alias("_t")
    return (rows.groupBy("product_id", "competitor_id").agg(newest)
            .select("product_id", "competitor_id", "_t.id", "_t.price", "_t.in_stock", "_t.scraped_at"))


class Lake:
    """Tables under ``path``, falling back to ``base`` for tables not yet written."""

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark = spark
        self.path = path
        self.base = base

    # -- reading -------------------------------------------------------------------
    def _base(self, name: str, schema: T.StructType) -> DataFrame:
        if self.base is None or name not in schemas.ALL:
            return self.spark.createDataFrame([], schema)
        return read_table(self.spark, self.base, name, schema)

    def _newest(self, root: str) -> str | None:
        """The newest complete version folder under ``root``."""
        for version in reversed(_children(self.spark, root)):
            if _exists(self.spark, os.path.join(root, version, "_SUCCESS")):
                return os.path.join(root, version)
        return None

    def _own_folder(self, name: str) -> tuple[str, bool]:
        """Where the lake keeps rows of an append table, and whether they are all of them."""
        whole = self._newest(os.path.join(self.path, name, "tables"))
        return whole or os.path.join(self.path, name, "appends"), whole is not None

    def _stored(self, name: str, schema: T.StructType, days: tuple | None = None) -> DataFrame | None:
        root, _ = self._own_folder(name)
        if not _exists(self.spark, root):
            return None
        if name not in DATED:
            return self.spark.read.schema(schema).parquet(root)
        date = DATED[name][1]
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField(date, T.DateType())])).option(
            "basePath", root).parquet(root)
        if days:
            rows = rows.where(F.col(date).between(*map(F.lit, days)))
        return rows.where(F.col(schema.fieldNames()[0]).isNotNull()).select(*schema.fieldNames())

    def appended(self, name: str) -> DataFrame:
        """The rows that loads have appended, without those of the base folder."""
        rows = self._stored(name, _schema(name))
        if rows is None:
            return self.spark.createDataFrame([], _schema(name))
        return rows.where(F.col("id") >= LOWEST) if self._own_folder(name)[1] else rows

    def read(self, name: str, days: tuple | None = None, marks: bool = False) -> DataFrame:
        """A table as it stands. ``days``, a first and a last date, lets price
        history skip the folders of other dates. ``marks`` adds to products what
        the lake remembers of them."""
        if name == "scrape_runs":
            return self._runs()
        schema = _schema(name)
        if name in SNAPSHOT_TABLES:
            snap = self._newest(os.path.join(self.path, name, "snapshots"))
            if marks and not snap:
                return self._base(name, schema).withColumn("marks", F.lit(None).cast(MARKS))
            schema = _marked(schema) if marks else schema
            return self.spark.read.schema(schema).parquet(snap) if snap else self._base(name, schema)
        base = self._base(name, schema) if name in schemas.ALL and not self._own_folder(name)[1] else None
        parts = [p for p in (base, self._stored(name, schema, days)) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def _runs(self) -> DataFrame:
        base = self._base("scrape_runs", schemas.SCRAPE_RUNS)
        events = self._stored("run_events", RUN_EVENTS)
        if events is None:
            return base
        latest = (events.groupBy("id").agg(F.max_by(F.struct(*schemas.SCRAPE_RUNS.fieldNames()), "event_order")
                                           .alias("_r")).select("_r.*"))
        return base.join(latest.select("id"), "id", "left_anti").unionByName(latest)

    def has_snapshot(self, name: str) -> bool:
        return self._newest(os.path.join(self.path, name, "snapshots")) is not None

    # -- writing -------------------------------------------------------------------
    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new snapshot version and return it, read back."""
        schema = _marked(_schema(name)) if "marks" in df.columns else _schema(name)
        target = os.path.join(self.path, name, "snapshots", _version())
        df.select(*schema.fieldNames()).write.mode("errorifexists").parquet(target)
        return self.spark.read.schema(_schema(name)).parquet(target)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows; prices and alerts are partitioned by date.

        When the lake keeps a series tail, it is refreshed with the new rows
        *before* they are appended: a stop in between leaves the tail ahead
        of the history, which loads treat as late data and check against the
        history itself, never a tail that misses stored rows.
        """
        out = df.select(*_schema(name).fieldNames())
        if name == "price_history" and self.has_snapshot("series_tail"):
            tail = self.read("series_tail")
            self.replace("series_tail", tail_of(tail.unionByName(out.select(*tail.columns))))
        self._write(name, out, self._own_folder(name)[0], "append")

    def _write(self, name: str, df: DataFrame, root: str, mode: str) -> None:
        if name in DATED:
            time_column, date = DATED[name]
            (df.withColumn(date, F.to_date(time_column)).hint("rebalance", date)
             .write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(date).parquet(root))
        else:
            df.write.mode(mode).parquet(root)

    def change(self, name: str, gone: DataFrame, rows: DataFrame) -> None:
        """Take out the lake's rows with an id in ``gone`` and put in ``rows``.

        Only the dates that either of them touches are written anew, each as a
        whole, so all readers see the rows as they now are. Price history that
        still lies in the base folder is copied into the lake the first time.
        """
        time_column, _ = DATED[name]
        if name == "price_history" and not self._own_folder(name)[1]:
            self._write(name, self.read(name), os.path.join(self.path, name, "tables", _version()), "errorifexists")
        gone, rows = self.stage("gone", gone.select("id", time_column)), self.stage("rows", rows)
        day = F.to_date(time_column).alias("day")
        days = [r.day for r in gone.select(day).union(rows.select(day)).distinct().collect()]
        if not days:
            return
        stored = self._stored(name, _schema(name), (min(days), max(days)))
        if stored is not None:
            kept = stored.where(F.to_date(time_column).isin(days)).join(gone.select("id"), "id", "left_anti")
            rows = rows.select(*kept.columns).unionByName(kept)
        # Spark can't overwrite what it still reads, so the dates are staged first.
        rows = self.stage("changed_days", rows.select(*_schema(name).fieldNames()))
        # Only dates with rows are overwritten, so one left without any gets a row of nulls, which readers skip.
        emptied = set(days) - {r.day for r in rows.select(day).distinct().collect()}
        nothing = self.spark.createDataFrame([(d,) for d in emptied], "day date").select(
            *[(F.col("day") if f.name == time_column else F.lit(None)).cast(f.dataType).alias(f.name) for f in rows.schema])
        rows = rows.unionByName(nothing)
        self._write(name, rows, self._own_folder(name)[0], "overwrite")
        if name == "price_history" and self.has_snapshot("series_tail"):
            tail = self.read("series_tail")
            untouched = tail.join(gone.select("id"), "id", "left_anti").select(*tail.columns)
            self.replace("series_tail", tail_of(untouched.unionByName(rows.where("id is not null").select(*tail.columns))))

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Materialise an intermediate result once (cutting its lineage) and
        read it back, so that ids drawn while computing it stay fixed."""
        target = os.path.join(self.path, "_staging", name, uuid.uuid4().hex)
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)


SERIES_TAIL = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("competitor_id", T.LongType()),
    T.StructField("id", T.LongType()), T.StructField("price", schemas.MONEY),
    T.StructField("in_stock", T.BooleanType()), T.StructField("scraped_at", schemas.TS)])


VERSIONS = T.StructType([
    T.StructField("sku", T.StringType()), T.StructField("valid_from", schemas.TS), T.StructField("valid_to", schemas.TS),
    T.StructField("name", T.StringType()), T.StructField("category", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("is_current", T.BooleanType())])


def _version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _marked(schema: T.StructType) -> T.StructType:
    return schemas.with_column(schema, "marks", T.DataType.fromDDL(MARKS))


def _schema(name: str) -> T.StructType:
    if name == "series_tail":
        return SERIES_TAIL
    if name in ("catalog_current", "catalog_closed"):
        return VERSIONS
    return schemas.ALL.get(name) or QUARANTINE.get(name) or RUN_EVENTS


QUARANTINE = {
    "quarantine_items": T.StructType([
        T.StructField("payload_id", T.LongType()), T.StructField("position", T.IntegerType()),
        T.StructField("source", T.StringType()), T.StructField("reason", T.StringType()),
        T.StructField("item", T.StringType())]),
    "quarantine_records": T.StructType([
        T.StructField("batch_id", T.LongType()), T.StructField("seq", T.LongType()),
        T.StructField("source", T.StringType()), T.StructField("scraped_at", schemas.TS),
        T.StructField("reject_reason", T.StringType())]),
    "run_events": RUN_EVENTS,
}
