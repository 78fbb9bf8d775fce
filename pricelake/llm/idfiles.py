"""Token-id files of a corpus, in order of doc_id.

Tasks encode ranges of doc_id and write their ids, in files of bounded size, to
a folder that the cluster shares. The table returned beside them names the
files of the tasks that finished, so those of lost tasks are never read.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from . import idcoder
from pricelake.sources.staging import shared_folder, staged
from .tokens import default_tokenizer, encoder, slices

#: A file is closed at so many ids, or after the document that exceeds them.
IDS_PER_FILE = 4 << 20


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def write_ids(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write every text's ids and an ``end_id`` each; return the table of files.

    Rows are (partition, number, path, doc_ids, lengths): the documents of each
    file in order. Null texts count as empty and repeated rows are written each.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, partition = encoder(tokenizer).encode, TaskContext.get().partitionId()
        doc_ids: list[int] = []
        texts: list[bytes] = []
        number = size = 0

        def close() -> pa.RecordBatch:
            system, folder_path = _open(folder)
            path = f"{partition:06d}-{number:06d}-{uuid.uuid4().hex}.ids"
            system.create_dir(folder_path, recursive=True)
            with system.open_output_stream(f"{folder_path}/{path}") as file:
                file.write(idcoder.encode(np.frombuffer(b"".join(texts), "<u4")))
            return pa.RecordBatch.from_arrays(
                [pa.array([partition], pa.int32()), pa.array([number], pa.int32()), pa.array([path]),
                 pa.array([doc_ids], pa.list_(pa.int64())), pa.array([[len(x) // 4 for x in texts]], pa.list_(pa.int64()))],
                ["partition", "number", "path", "doc_ids", "lengths"])

        for batch in (piece for batch in batches for piece in slices(batch)):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= IDS_PER_FILE:
                    yield close()
                    doc_ids, texts, number, size = [], [], number + 1, 0
        if texts:
            yield close()

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", "text")
    return staged(ordered.mapInArrow(
        run, "partition int, number int, path string, doc_ids array<long>, lengths array<long>"), "id-files")


def read_ids(files: DataFrame, folder: str) -> DataFrame:
    """Decode the files: (doc_id, start, n_tokens, ids), with ``start`` the
    number of ids before the document in the whole corpus and ``ids`` as
    little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder_path = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_stream(f"{folder_path}/{row['path']}") as file:
                    ids = idcoder.decode(file.read())
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                for at in range(0, len(ends), 1000):
                    a, b = starts[at : at + 1000], ends[at : at + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][at : at + 1000], pa.int64()), pa.array(a + row["before"]),
                         pa.array(b - a), pa.array([ids[x:y].astype("<u4").tobytes() for x, y in zip(a, b)], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    # Only file sizes are ordered in one task: a row for every few million ids.
    sizes = files.select("path", "partition", "number", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = sizes.select("path", (F.sum("n").over(W.orderBy("partition", "number")) - F.col("n")).alias("before"))
    placed = files.join(before, "path").select("path", "doc_ids", "lengths", "before")
    # By number, as Spark would join partitions with so few bytes and one task would decode many files.
    return placed.repartitionByRange(max(1, files.count()), "before").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token-id files and describe what reads back."""
    folder = shared_folder(spark, "ids")
    files = write_ids(spark.read.parquet(f"{root}/documents.parquet"), folder, tokenizer or default_tokenizer())
    return read_ids(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
