"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_DIR_CONF = "pricelake.lake.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "pricelake") -> SparkSession:
    """Return a session configured the way the operators expect.

    Timestamps are wall-clock UTC, so the session time zone is pinned to UTC.
    AQE stays on so that shuffle partitions coalesce and skewed joins split
    at run time.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    json_settings(spark)
    return spark


def json_settings(spark: SparkSession) -> None:
    """Read JSON documents with repeated keys the way most producers mean
    them: the last value wins instead of the whole document failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must exist. In local mode, when it is unset, a
    fresh folder is created and registered so that ``checkpoint()`` works.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="pricelake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def lake_dir(spark: SparkSession) -> str:
    """Folder where jobs write their tables when no output path is given.

    ``pricelake.lake.dir`` wins; otherwise a folder inside the shared
    checkpoint folder is used.
    """
    configured = spark.conf.get(LAKE_DIR_CONF, None)
    if configured:
        return configured
    base = checkpoint_dir(spark)
    path = os.path.join(base, "lake")
    spark.conf.set(LAKE_DIR_CONF, path)
    return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the lake for one job's output."""
    return os.path.join(lake_dir(spark), name, uuid.uuid4().hex)
