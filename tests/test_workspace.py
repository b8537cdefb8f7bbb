"""Published tables of a run: written once, and a failed attempt can be retried."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratingscope.plans.workspace import Workspace


def test_failed_build_can_be_retried(spark, small_dir):
    ws = Workspace.of(spark, small_dir)
    name = "retry_probe"

    def failing():
        # A build whose job fails after its output path was made.
        return spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))

    with pytest.raises(Exception):
        ws.table(name, failing)
    assert not ws.has(name)
    got = ws.table(name, lambda: spark.range(5))
    assert sorted(r["id"] for r in got.collect()) == [0, 1, 2, 3, 4]
    # Written once: a second request does not rebuild.
    assert ws.table(name, lambda: spark.range(100)).count() == 5
