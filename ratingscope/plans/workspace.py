"""Tables a run derives from one input folder, each written once.

The clean ratings, the splits, the lambda sweep and the model tables feed many
jobs.  Writing each once per run to the shared working folder cuts the lineage
(no plan re-derives the split from raw rows), survives the loss of executors,
and lets later jobs of the same run read the published table.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, run_folder, ship_package, tasks_for
from ..sources.tables import read_table

# Files that a task keeps open while it deals rows to them; with more, Spark sorts the rows first.
OPEN_FILES = 100


class Workspace:
    """Published tables of one input folder within one Spark application."""

    _open: dict[tuple[str, str], "Workspace"] = {}

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        slug = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
        self.root = f"{run_folder(spark)}/tables-{slug}"
        # What streams keep here, later applications with the same checkpoint folder go on with.
        self.lasting = f"{checkpoint_root(spark)}/feeds-{slug}"
        self._written: dict[str, tuple[str, list[str]]] = {}
        self._by_user: dict[str, str] = {}    # path and catalogue name of tables in user buckets

    @classmethod
    def of(cls, spark: SparkSession, tables_dir: str) -> "Workspace":
        key_dir = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
        key = (run_folder(spark), key_dir)
        if key not in cls._open:
            ship_package(spark)
            cls._open[key] = cls(spark, key_dir)
        return cls._open[key]

    def source(self, name: str) -> DataFrame:
        """An input table of the folder."""
        return read_table(self.spark, self.tables_dir, name)

    def path(self, name: str) -> str:
        """Where a published table lies, or will lie."""
        return self._written[name][0] if name in self._written else f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return name in self._written

    def table(self, name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None,
              version: int | None = None, parts: dict[str, list[str]] | None = None, by_user: bool = False) -> DataFrame:
        """The published table ``name``, written from ``build()`` on first use.

        A table made from growing input names the input's ``version``; it is
        written anew, beside the old one, when that changes.  ``parts`` names a
        column and all its values: each value's rows are written by themselves,
        which saves sorting the table for ``partition_by``.  ``by_user`` keeps the
        rows in buckets of whole users.
        """
        target = f"{self.root}/{name}" + ("" if version is None else f"-v{version}")
        if name not in self._written or self._written[name][0] != target:
            df = build()
            for column, values in (parts or {}).items():
                for value in values:
                    self._write(df.filter(F.col(column) == value).drop(column), f"{target}/{column}={value}", by_user)
            # The path lies in this run's own folder; overwriting clears what a
            # failed earlier attempt of the same run may have left there.
            if not parts:
                self._write(df, target, by_user, partition_by)
            self._written[name] = (target, df.columns)
        path, columns = self._written[name]
        return self._read(path).select(*columns)

    def user_buckets(self) -> int:
        """The number of buckets that ratings lie in: the tasks over which the snapshot's ratings are dealt by user."""
        return tasks_for(self.spark, self.source("ratings").count())

    def _write(self, df: DataFrame, path: str, by_user: bool, partition_by: list[str] | None = None) -> None:
        """Write ``df`` to ``path``.

        In buckets of whole users, ratings are joined with what is known of their users, or summed per
        user, where they lie: only the users' rows are shuffled.  Clean ratings are dealt by user already,
        so each task has rows for few buckets and keeps a file open for each instead of sorting them.
        """
        writer = df.write.mode("overwrite")
        if not by_user:
            (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
            return
        setting, table = "spark.sql.maxConcurrentOutputFileWriters", f"default.by_user_{uuid.uuid4().hex}"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, str(OPEN_FILES))
        try:
            writer.format("parquet").bucketBy(self.user_buckets(), "user_id").option("path", path).saveAsTable(table)
        finally:
            self.spark.conf.set(setting, before)
        self._by_user[path] = table

    def _read(self, path: str) -> DataFrame:
        return self.spark.table(self._by_user[path]) if path in self._by_user else self.spark.read.parquet(path)

    def part(self, name: str, column: str, value: str) -> DataFrame:
        """The rows of a published table with one value in its partition column."""
        path, columns = self._written[name]
        own = f"{path}/{column}={value}"
        if own in self._by_user:
            return self._read(own).withColumn(column, F.lit(value)).select(*columns)
        return self._read(path).filter(F.col(column) == value).select(*columns)
