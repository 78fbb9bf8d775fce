"""Export the stored tables to a relational database and read them back.

Writes go through ``DataFrame.write.jdbc`` in batches from every task;
reads split each table on its ``id`` range into ``num_partitions``
parallel queries. Timestamps come back as ``TIMESTAMP`` from most drivers,
so every read is cast back to the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import schemas


def export_table(df: DataFrame, url: str, name: str, properties: dict[str, str], mode: str = "overwrite") -> None:
    df.write.option("batchsize", "10000").jdbc(url, name, mode=mode, properties=properties)


def import_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                 num_partitions: int = 8) -> DataFrame:
    bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}) b",
                             properties=properties).collect()[0]
    schema = schemas.ALL[name]
    if bounds["lo"] is None:
        raw = spark.read.jdbc(url, name, properties=properties)
    else:
        raw = spark.read.jdbc(url, name, column="id", lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                              numPartitions=num_partitions, properties=properties)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def jdbc_roundtrip(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                   num_partitions: int = 8) -> DataFrame:
    """Export each table, read it back in parallel and compare the multisets.

    Returns ``table_name, rows_written, rows_read, matches``.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        written = df.select(*schemas.ALL[name].fieldNames())
        export_table(written, url, name, properties)
        back = import_table(spark, url, name, properties, num_partitions)
        missing = written.exceptAll(back).limit(1).count()
        extra = back.exceptAll(written).limit(1).count()
        rows.append((name, written.count(), back.count(), missing == 0 and extra == 0))
    return spark.createDataFrame(rows, "table_name string, rows_written long, rows_read long, matches boolean")
