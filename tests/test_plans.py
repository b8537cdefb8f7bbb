"""Physical-plan checks on the core jobs: the shape that keeps them fast on a
large cluster, not only correct on small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratingscope.operators import bias_model, bias_stats, catalogue, cleaning, evaluation
from ratingscope.plans import jobs
from ratingscope.session import store
from ratingscope.sources.tables import read_table
from ratingscope.streaming import feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> int:
    """Window nodes whose input is gathered into a single partition."""
    lines = plan.splitlines()
    found = 0
    for i, line in enumerate(lines):
        if "Window [" in line and any("Exchange SinglePartition" in nxt for nxt in lines[i + 1:i + 3]):
            found += 1
    return found


@pytest.fixture(scope="module")
def core_plans(spark, small_dir):
    ws = jobs._ws(spark, small_dir)
    ratings, movies = read_table(spark, small_dir, "ratings"), read_table(spark, small_dir, "movies")
    train, validation = jobs.train_table(ws), jobs.validation_table(ws)
    current = jobs.clean_ratings_table(ws)
    return {
        "clean": plan_of(cleaning.current_ratings(ratings)),
        "validate": plan_of(cleaning.validate_ratings_snapshot(ratings, movies)),
        "sweep": plan_of(evaluation.lambda_sweep(train, validation)),
        "fit": plan_of(bias_model.fit(train, 3.0).user_effects),
        "apply": plan_of(feed.apply_changes(current, feed.latest_changes(jobs.dedup_feed_table(ws)))),
    }


def test_core_jobs_stay_in_the_jvm(core_plans):
    for name, plan in core_plans.items():
        assert not any(node in plan for node in PYTHON_NODES), name


def test_core_jobs_have_no_single_partition_window(core_plans):
    for name, plan in core_plans.items():
        assert unpartitioned_windows(plan) == 0, name


def test_cleaning_is_a_hash_aggregate_with_pushed_filters(core_plans):
    plan = core_plans["clean"]
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert "PushedFilters: [IsNotNull(ts), In(rating" in plan or "PushedFilters: [In(rating" in plan


def test_snapshot_validation_scans_the_ratings_once(core_plans):
    assert core_plans["validate"].count("ratings.parquet") == 1


def test_feed_merge_is_not_a_full_outer_join(core_plans):
    assert "FullOuter" not in core_plans["apply"]


def test_sweep_exchanges_do_not_grow_with_the_grid(spark, small_dir):
    ws = jobs._ws(spark, small_dir)
    train, validation = jobs.train_table(ws), jobs.validation_table(ws)
    one = plan_of(evaluation.lambda_sweep(train, validation, [3.0])).count("Exchange")
    grid = plan_of(evaluation.lambda_sweep(train, validation)).count("Exchange")
    assert one == grid


def test_the_window_check_sees_an_unpartitioned_window(spark):
    df = spark.range(100).withColumn("g", F.col("id") % 3)
    gathered = df.withColumn("r", F.row_number().over(Window.orderBy("id")))
    spread = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("id")))
    assert unpartitioned_windows(plan_of(gathered)) == 1
    assert unpartitioned_windows(plan_of(spread)) == 0


def aggregates_where_rows_are_read(plan: str) -> int:
    """Aggregates that run before rows are dealt over tasks of equal size."""
    return plan.split("REPARTITION_BY_NUM", 1)[1].count("HashAggregate")


def test_validation_groups_ratings_only_once_they_are_dealt(spark, small_dir):
    """Grouping them where they are read holds nearly every row of a file in memory, or spills it."""
    ratings, movies = read_table(spark, small_dir, "ratings"), read_table(spark, small_dir, "movies")
    assert aggregates_where_rows_are_read(plan_of(cleaning.validate_ratings_snapshot(ratings, movies))) == 0


def test_cleaning_groups_ratings_only_once_they_are_dealt(spark, small_dir):
    assert aggregates_where_rows_are_read(plan_of(cleaning.current_ratings(read_table(spark, small_dir, "ratings")))) == 0


def test_a_split_is_written_without_sorting_it(spark, small_dir, monkeypatch):
    """Spark sorts a whole table that it writes with a partition column."""
    def sorting(*_):
        raise AssertionError("written with partitionBy")

    monkeypatch.setattr(type(spark.range(1).write), "partitionBy", sorting)
    ws = jobs.Workspace(spark, small_dir)
    ws.root += "-split-probe"
    counts = {r["split"]: r["count"] for r in jobs.split_table(ws).groupBy("split").count().collect()}
    assert counts == {"train": jobs.train_table(ws).count(), "validation": jobs.validation_table(ws).count()}
    assert sum(counts.values()) == jobs.clean_ratings_table(ws).count() and min(counts.values()) > 0


def test_ratings_stay_where_they_lie_when_users_are_looked_up(spark, small_dir):
    """Ratings are kept in buckets of whole users: a sum per user or a join with users must not shuffle them."""
    ws = jobs.Workspace(spark, small_dir)
    ws.root += "-bucket-probe"
    train, validation = jobs.train_table(ws), jobs.validation_table(ws)
    assert "Exchange" not in plan_of(train.groupBy("user_id").count())
    assert not ws.has("stratified_holdout")    # all ratings written once less
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        model = bias_model.fit(train, 3.0)
        for rows in (train, validation, jobs.clean_ratings_table(ws)):
            plan = plan_of(bias_model.predict(model, rows))
            assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_the_split_for_tuning_is_grouped_by_user_where_it_lies(spark, small_dir):
    """The factor fit lists each user's ratings; neither these nor their times are sent anywhere for it."""
    for part in jobs.inner_split_tables(jobs._ws(spark, small_dir)):
        assert part.columns == ["user_id", "movie_id", "rating"]
        assert "Exchange" not in plan_of(part.groupBy("user_id").agg(F.collect_list("movie_id")))


def test_title_days_are_counted_only_once_they_are_dealt(spark, small_dir):
    ratings, movies = read_table(spark, small_dir, "ratings"), read_table(spark, small_dir, "movies")
    assert aggregates_where_rows_are_read(plan_of(catalogue.top_title_days(ratings, movies))) == 0


def test_changed_statistics_read_the_ratings_once_more(spark, small_dir):
    ws = jobs._ws(spark, small_dir)
    current = jobs.clean_ratings_table(ws)
    base = bias_stats.base_statistics(current, 3.0)
    base = bias_stats.BiasStatistics(3.0, store(base.movies), store(base.users))
    changes = current.limit(5).withColumn("op", F.lit("delete")).select("user_id", "movie_id", "op", "rating")
    changed = bias_stats.updated_statistics(base, current, store(changes))
    assert plan_of(changed.users).count("/current_ratings") <= 1
    assert plan_of(changed.movies).count("/current_ratings") == 0
