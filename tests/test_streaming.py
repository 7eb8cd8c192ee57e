"""Streaming jobs: final tables equal the batch answers, batches of any size, restarts and
replayed micro-batches."""

from __future__ import annotations

import glob
import os
import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from skein.plans import follow_graph as fg
from skein.plans import measurements as ms
from skein.streaming import follows, means
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_registered_streams_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(follows.degree_histogram_streaming(spark, tables), duck(tables, fg.DEGREE_HISTOGRAM_SQL))
    assert_same_rows(follows.out_degree_streaming_upsert(spark, tables), duck(tables, fg.OUT_DEGREES_SQL))
    assert_same_rows(follows.follows_per_hour_stream(spark, tables), duck(tables, follows.FOLLOWS_PER_HOUR_SQL))
    assert_same_rows(means.keyed_mean_streaming(spark, tables), duck(tables, ms.KEYED_MEAN_SQL))


def _split(spark, src, folder, parts):
    """Write ``src`` as ``parts`` single-file chunks in table order; return the files in order."""
    df = spark.read.parquet(src).coalesce(1).withColumn("_i", F.monotonically_increasing_id())
    n = df.count()
    files = []
    for k in range(parts):
        out = os.path.join(folder, "chunks", f"c{k}")
        (df.where((F.col("_i") >= k * n // parts) & (F.col("_i") < (k + 1) * n // parts))
         .drop("_i").coalesce(1).write.parquet(out))
        files += glob.glob(os.path.join(out, "*.parquet"))
    return files


def _forget_last_commit(root):
    """Remove the query's last commit, as if it stopped after the sink wrote its version: the
    restarted query hands that batch to the sink again, which must not count it twice."""
    commits = sorted(glob.glob(os.path.join(root, "checkpoint", "commits", "[0-9]*")),
                     key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.mark.parametrize("kind", ["histogram", "counts"])
def test_streams_restart_and_replay(spark, odd, scratch, kind):
    src = os.path.join(odd, "follow_edges.parquet")
    files = _split(spark, src, scratch, 5)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    root = os.path.join(scratch, "state")
    run = follows.stream_degree_histogram if kind == "histogram" else follows.stream_follower_counts
    for f in files[:3]:
        shutil.copy(f, incoming)
    run(spark, incoming, root, files_per_batch=1)
    for f in files[3:]:
        shutil.copy(f, incoming)
    _forget_last_commit(root)
    versions = run(spark, incoming, root, files_per_batch=2)
    if kind == "histogram":
        assert_same_rows(versions.read("histogram", follows.HISTOGRAM_SCHEMA), duck(odd, fg.DEGREE_HISTOGRAM_SQL))
    else:
        assert_same_rows(versions.read("counts", follows.COUNTS_SCHEMA), duck(odd, fg.OUT_DEGREES_SQL))


def test_hourly_stream_counts_late_rows(spark, scratch):
    base = datetime(2026, 1, 10, 0, 30)
    incoming = os.path.join(scratch, "incoming")
    batches = [[(1, 2, base + timedelta(hours=100))],
               [(1, 3, base + timedelta(hours=29)), (4, None, base + timedelta(hours=100, minutes=10))],
               [(5, 6, None)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, follows.FOLLOW_SCHEMA).coalesce(1).write.parquet(f"{incoming}/b{i}")
        for f in glob.glob(f"{incoming}/b{i}/*.parquet"):
            shutil.move(f, f"{incoming}/part-{i}.parquet")
    versions = follows.stream_hourly_counts(spark, f"{incoming}/part-*.parquet", os.path.join(scratch, "state"),
                                            files_per_batch=1)
    got = sorted(tuple(r) for r in versions.read("hourly", follows.HOURLY_SCHEMA).collect())
    assert got == [(datetime(2026, 1, 11, 5, 0), 1), (datetime(2026, 1, 14, 4, 0), 2)]


def _run_with_restart(spark, run, files, folder):
    """Stream the first half of ``files``, forget the last commit, then stream the rest."""
    incoming = os.path.join(folder, "incoming")
    os.makedirs(incoming)
    root = os.path.join(folder, "state")
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy(f, incoming)
    run(spark, incoming, root, files_per_batch=1)
    for f in files[half:]:
        shutil.copy(f, incoming)
    _forget_last_commit(root)
    return run(spark, incoming, root, files_per_batch=1)


def test_mean_stream_restarts_and_replays(spark, odd, scratch):
    files = _split(spark, os.path.join(odd, "measurements.parquet"), scratch, 4)
    versions = _run_with_restart(spark, means.stream_means, files, scratch)
    assert_same_rows(versions.read("means", means.MEANS_SCHEMA), duck(odd, ms.KEYED_MEAN_SQL))


def test_hourly_stream_restart_counts_once_and_keeps_timely_rows(spark, sf001, scratch):
    from pyspark.sql import Window
    files = _split(spark, os.path.join(sf001, "follow_edges.parquet"), scratch, 4)
    restarted = _run_with_restart(spark, follows.stream_hourly_counts, files, scratch)
    got = {r.window_start: r.n_follows for r in restarted.read("hourly", follows.HOURLY_SCHEMA).collect()}
    want = {t.replace(tzinfo=None): n for t, n in duck(sf001, follows.FOLLOWS_PER_HOUR_SQL).rows}
    # Never counted twice, even though one batch was handed to the sink again.
    assert all(got[h] <= want[h] for h in got)
    # Only rows more than 72 hours behind the latest event time before them (in table order)
    # may be missing.
    rows = spark.read.parquet(os.path.join(sf001, "follow_edges.parquet")).coalesce(1) \
        .withColumn("i", F.monotonically_increasing_id()).where(F.col("followed_at").isNotNull())
    seen = F.max("followed_at").over(Window.orderBy("i").rowsBetween(Window.unboundedPreceding, -1))
    too_late = rows.withColumn("seen", seen).where(
        F.col("seen") > F.col("followed_at") + F.expr("INTERVAL 72 HOURS")).count()
    assert sum(want.values()) - sum(got.values()) <= too_late


def test_a_busy_follower_reaches_its_state_as_one_row_per_partition(spark):
    rows = spark.range(0, 50_000, numPartitions=4).select(F.when(F.col("id") % 100 > 0, 7).otherwise(F.col("id")).alias("follower_id"))
    counted = rows.mapInPandas(follows._count_in_place, "follower_id bigint, n bigint")
    busy = counted.where("follower_id = 7").collect()
    assert len(busy) == 4 and sum(r.n for r in busy) == 49_500
    assert counted.agg(F.sum("n")).first()[0] == 50_000


def test_followers_share_states_in_slots(spark, scratch, monkeypatch):
    """Few slots with many followers each: counts of followers that are new, known and untouched in a batch."""
    monkeypatch.setattr(follows, "SLOTS", 3)
    incoming = os.path.join(scratch, "incoming")
    batches = [list(range(-20, 40)), [5] * 4 + list(range(30, 60)), [None, 2**62, 5]]
    for i, ids in enumerate(batches):
        spark.createDataFrame([(1, f, None) for f in ids], follows.FOLLOW_SCHEMA).coalesce(1).write.parquet(f"{incoming}/b{i}")
    versions = follows.stream_degree_histogram(spark, f"{incoming}/b*", os.path.join(scratch, "state"), files_per_batch=1)
    got = {r.degree: r.n_users for r in versions.read("histogram", follows.HISTOGRAM_SCHEMA).collect()}
    assert got == {1: 70, 2: 10, 6: 1}
    stored = spark.read.format("statestore").load(os.path.join(scratch, "state", "checkpoint"))
    assert stored.count() == 3
