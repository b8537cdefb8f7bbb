"""Typed readers for the rating service's tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside a folder.  The
schemas are declared so that a scan never infers types and Catalyst can prune
columns and push filters into the reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]),
    "movies": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]),
    "dat_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "rating_feed": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("op", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]),
    "score_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_path(path: str) -> str:
    """A path the file stream source can watch.

    The file source watches folders or globs.  A single file is turned into a
    glob that matches only itself by bracketing its last character.
    """
    if "://" not in path and os.path.isdir(path):
        return path
    last = path.rstrip("/").rsplit("/", 1)[-1]
    if any(ch in last for ch in "*?[{") or "." not in last:
        return path
    trimmed = path.rstrip("/")
    return f"{trimmed[:-1]}[{trimmed[-1]}]"


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of newly arriving Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(table_path(folder, name)))
