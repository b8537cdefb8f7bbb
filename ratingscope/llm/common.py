"""Helpers shared by the training-data operators.

Documents are frames with ``doc_id`` (long) and ``text`` (string).  Rows that
share both are the same document; a row without an id is known by its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, ship_package, store

# Ids given to rows that have none: above this value, in the order of a hash.
UNNAMED_FROM = 1 << 62


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The frame written to the shared checkpoint folder, its lineage cut."""
    spark = df.sparkSession
    checkpoint_root(spark)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """The frame written as Parquet to the run's folder and read back; its shuffle files are deleted at once.

    For steps that shuffle about as much as their input: the disks never hold the
    files of several such steps.
    """
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    conf.set(key, "true")
    try:
        return store(df)
    finally:
        conf.set(key, before)


def broadcast_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Mark narrow rows for a broadcast join if they are few enough; else Spark chooses the join."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def python_ready(df: DataFrame) -> DataFrame:
    """The same frame, after making this package importable by Python workers."""
    ship_package(df.sparkSession)
    return df


def row_id(doc_id: Column, text: Column) -> Column:
    """``doc_id``, or for rows without one a large id made from the text."""
    unnamed = F.lit(UNNAMED_FROM) + F.xxhash64(text).bitwiseAND(F.lit((1 << 61) - 1))
    return F.coalesce(doc_id.cast("long"), unnamed)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and where each row starts and the last ends."""
    wide = column.cast(pa.large_binary()) if column.null_count == 0 else column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(wide.buffers()[1], np.int64, len(wide) + 1, wide.offset * 8)
    data = wide.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_slices(batch: pa.RecordBatch, text: int, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most_bytes`` of text, or one longer row.

    This bounds the working memory of steps that need several numbers per byte.
    """
    if batch.num_rows == 0:
        return
    _, offsets = utf8(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end
