"""The feed jobs survive a stop and restart: the feed arrives in deliveries,
the stream is stopped between them and restarted from its checkpoint, and the
results equal those of the whole feed read at once, with nothing lost or
applied twice."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

import ratingscope.session
from compare import assert_same_rows
from ratingscope.operators import bias_model, cleaning
from ratingscope.sources.tables import SCHEMAS, read_table
from ratingscope.streaming import feed, refresh


def _deliveries(spark, small_dir, source):
    """Write the feed into ``source`` in three deliveries by arrival time; yields after each."""
    events = read_table(spark, small_dir, "rating_feed")
    times = sorted(r["arrived_at"] for r in events.select("arrived_at").collect())
    cuts = [times[len(times) // 3], times[2 * len(times) // 3]]
    parts = [events.filter(F.col("arrived_at") < cuts[0]),
             events.filter((F.col("arrived_at") >= cuts[0]) & (F.col("arrived_at") < cuts[1])),
             events.filter(F.col("arrived_at") >= cuts[1])]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(source)
        yield


def _stream(spark, source):
    return spark.readStream.schema(SCHEMAS["rating_feed"]).option("maxFilesPerTrigger", 1).parquet(source)


def _terms(model):
    return model.terms().toPandas()


def test_landing_resumes_without_loss_or_repeat(spark, small_dir, tmp_path):
    source, landed, ckpt = str(tmp_path / "feed"), str(tmp_path / "landed"), str(tmp_path / "ckpt")
    for _ in _deliveries(spark, small_dir, source):
        # Each run consumes what has arrived and stops; the next one restarts from the checkpoint.
        feed.run_to_end(feed.land_feed(_stream(spark, source), landed, ckpt))
    got = feed.read_landed(spark, landed)
    want = read_table(spark, small_dir, "rating_feed").select(*feed.FEED_COLUMNS)
    assert_same_rows(got.toPandas(), want.toPandas())
    assert_same_rows(feed.dedup_events(got).toPandas(), feed.dedup_events(want).toPandas())


def test_model_refresh_resumes_and_equals_a_full_fit(spark, small_dir, tmp_path):
    source, root, ckpt = str(tmp_path / "feed"), str(tmp_path / "model"), str(tmp_path / "ckpt")
    current = cleaning.current_ratings(read_table(spark, small_dir, "ratings"))
    for _ in _deliveries(spark, small_dir, source):
        feed.run_to_end(refresh.start_model_refresh(_stream(spark, source), current, root, ckpt, lam=3.0))
    got = refresh.latest_model(spark, root, 3.0)
    everything = feed.dedup_events(read_table(spark, small_dir, "rating_feed"))
    want = bias_model.fit(feed.apply_changes(current, feed.latest_changes(everything)), 3.0)
    assert_same_rows(_terms(got), _terms(want))


def test_replayed_batch_is_not_applied_twice(spark, small_dir, tmp_path):
    root = str(tmp_path / "model")
    current = cleaning.current_ratings(read_table(spark, small_dir, "ratings"))
    batch = read_table(spark, small_dir, "rating_feed")
    handle = refresh.refresh_after_batch(current, root, 3.0)
    handle(batch, 0)
    first = _terms(refresh.latest_model(spark, root, 3.0))
    # The same batch id again, as after a failure between the write and the commit.
    handle(batch, 0)
    folders = [c["folder"] for c in refresh.committed_batches(spark, root)]
    assert refresh.landed_events(spark, root, folders).count() == batch.count()
    assert_same_rows(_terms(refresh.latest_model(spark, root, 3.0)), first)


def test_batch_that_broke_off_is_done_anew(spark, small_dir, tmp_path, monkeypatch):
    root = str(tmp_path / "model")
    current = cleaning.current_ratings(read_table(spark, small_dir, "ratings"))
    batch = read_table(spark, small_dir, "rating_feed")

    def fail(*_):
        raise RuntimeError("lost after the events were written")

    with monkeypatch.context() as broken:
        broken.setattr(refresh, "updated_statistics", fail)
        with pytest.raises(RuntimeError):
            refresh.refresh_after_batch(current, root, 3.0)(batch.limit(10), 0)
    assert refresh.latest_model(spark, root, 3.0) is None
    refresh.refresh_after_batch(current, root, 3.0)(batch, 0)
    want = bias_model.fit(feed.apply_changes(current, feed.latest_changes(feed.dedup_events(batch))), 3.0)
    assert_same_rows(_terms(refresh.latest_model(spark, root, 3.0)), _terms(want))


# One application: runs the feed jobs and writes what they return.
APPLICATION = """
import sys
from ratingscope.plans import jobs
from ratingscope.session import build_session
tables, shared, out = sys.argv[1:]
spark = build_session("local[4]", conf={"spark.checkpoint.dir": shared, "spark.sql.shuffle.partitions": "4"})
jobs.feed_upsert_ratings(spark, tables).write.parquet(out + "/ratings")
jobs.incremental_effects_refresh(spark, tables).write.parquet(out + "/model")
jobs.landed_feed_table(jobs._ws(spark, tables)).write.parquet(out + "/landed")
"""


def test_jobs_go_on_in_a_new_application(spark, small_dir, tmp_path):
    tables, library = tmp_path / "tables", os.path.dirname(os.path.dirname(ratingscope.session.__file__))
    read_table(spark, small_dir, "ratings").write.parquet(str(tables / "ratings.parquet"))
    for run, _ in enumerate(_deliveries(spark, small_dir, str(tables / "rating_feed.parquet"))):
        if run == 1:
            continue  # two deliveries arrive between the applications
        out = str(tmp_path / f"out{run}")
        subprocess.run([sys.executable, "-c", APPLICATION, str(tables), str(tmp_path / "shared"), out], check=True,
                       env=os.environ | {"PYTHONPATH": library}, cwd=tmp_path, timeout=300)
        events = read_table(spark, str(tables), "rating_feed").select(*feed.FEED_COLUMNS)
        assert_same_rows(spark.read.parquet(f"{out}/landed").toPandas(), events.toPandas())
        changed = feed.apply_changes(cleaning.current_ratings(read_table(spark, small_dir, "ratings")),
                                     feed.latest_changes(feed.dedup_events(events)))
        assert_same_rows(spark.read.parquet(f"{out}/ratings").toPandas(), changed.toPandas())
        assert_same_rows(spark.read.parquet(f"{out}/model").toPandas(), _terms(bias_model.fit(changed, 3.0)))
    # Later applications began where the first had stopped.
    commits = list((tmp_path / "shared").glob("feeds-*/_checkpoints/landed/commits/[0-9]*"))
    assert len(commits) == 2


@pytest.mark.parametrize("order", ["arrival", "reversed"])
def test_feed_result_does_not_depend_on_arrival_order(spark, small_dir, order):
    events = read_table(spark, small_dir, "rating_feed")
    if order == "reversed":
        events = events.orderBy(F.desc("arrived_at")).repartition(7)
    current = cleaning.current_ratings(read_table(spark, small_dir, "ratings"))
    got = feed.apply_changes(current, feed.latest_changes(feed.dedup_events(events)))
    want = feed.apply_changes(current, feed.latest_changes(feed.dedup_events(read_table(spark, small_dir, "rating_feed"))))
    assert_same_rows(got.toPandas(), want.toPandas())
