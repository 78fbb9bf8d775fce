"""Scanning and writing the stored tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of parts).
Reads always use the declared schema, so a missing column reads as null and
an extra one is ignored; a missing table reads as an empty, typed frame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import schemas

# Older names that earlier loads used for two of the tables.
LEGACY_NAMES = {"price_alerts": "alerts", "scrape_runs": "scraper_runs"}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read one table with its declared schema; absent tables read as empty."""
    schema = schema or schemas.ALL[name]
    candidates = [name] + ([LEGACY_NAMES[name]] if name in LEGACY_NAMES else [])
    for candidate in candidates:
        path = table_path(root, candidate)
        if _exists(spark, path):
            # A partitioned table adds its partition column; keep the declared ones.
            return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return spark.createDataFrame([], schema)


class Tables:
    """Lazy accessor for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.ALL:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def scan_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the six stored tables, read with declared schemas."""
    counts = [
        read_table(spark, root, name).select(F.lit(name).alias("table_name"),
                                             F.count(F.lit(1)).alias("row_count"))
        for name in schemas.STORED
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_tables(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the six tables under ``target`` (a new folder) and report what
    landed: one row per table and partition with its row count.

    ``price_history`` is partitioned by the calendar date of ``scraped_at``;
    the other tables are unpartitioned. Each table is written once to its
    own folder, so nothing a reader is reading is ever rewritten.
    """
    spark = next(iter(tables.values())).sparkSession
    reports = []
    for name, df in tables.items():
        schema = schemas.ALL[name]
        out = df.select(*schema.fieldNames())
        path = table_path(target, name)
        if name == "price_history":
            # Rebalance by date: few files per date, and AQE splits a heavy date.
            (out.withColumn("scrape_date", F.to_date("scraped_at")).hint("rebalance", "scrape_date")
             .write.mode("errorifexists").partitionBy("scrape_date").parquet(path))
            back = spark.read.parquet(path)
            reports.append(back.groupBy(F.col("scrape_date").alias("partition_date"))
                           .agg(F.count(F.lit(1)).alias("row_count"))
                           .select(F.lit(name).alias("table_name"), "partition_date", "row_count"))
        else:
            out.write.mode("errorifexists").parquet(path)
            back = spark.read.schema(schema).parquet(path)
            reports.append(back.agg(F.count(F.lit(1)).alias("row_count"))
                           .select(F.lit(name).alias("table_name"), F.lit(None).cast("date").alias("partition_date"),
                                   "row_count"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


SCAN_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in schemas.STORED)
