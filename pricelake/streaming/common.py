"""Stream sources and per-micro-batch output folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricelake.sources.tables import _exists


def stream_path(spark: SparkSession, source: str) -> str:
    """A path the file stream source accepts: folders as they are, a single
    file through a glob that matches only it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(source)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if _exists(spark, source) and fs.getFileStatus(jpath).isDirectory():
        return source
    head, last = source[:-1], source[-1]
    return f"{head}[{last}]"


def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None
                ) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, source))


def epoch_dir(base: str, epoch: int) -> str:
    return os.path.join(base, f"epoch={epoch:012d}")


def run_available(query_builder, checkpoint: str) -> None:
    """Start a query that processes everything available now, then stops."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
