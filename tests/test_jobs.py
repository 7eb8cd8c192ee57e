"""Restartable jobs: the chained hop-distance job and the day-by-day count merge."""

from __future__ import annotations

import os

import pytest

from skein.plans import follow_graph as fg
from skein.plans import incremental
from tests.compare import assert_same_rows, duck


def test_incremental_merge_equals_out_degrees_and_replays(spark, odd, scratch):
    src = os.path.join(odd, "follow_edges.parquet")
    root = f"{scratch}/table"
    got = incremental.merge_daily_batches(spark, src, root, compact_every=10_000)
    assert_same_rows(got, duck(odd, fg.OUT_DEGREES_SQL))
    days = sorted(d.split("=", 1)[1] for d in os.listdir(f"{root}/deltas"))
    merged = incremental.merged_batches(spark, root, days)
    stamps = {d: os.path.getmtime(f"{root}/deltas/day={d}/_SUCCESS") for d in merged}
    # A rerun offers every batch again: none is merged twice and nothing is rewritten.
    again = incremental.merge_daily_batches(spark, src, root, compact_every=10_000)
    assert_same_rows(again, duck(odd, fg.OUT_DEGREES_SQL))
    assert {d: os.path.getmtime(f"{root}/deltas/day={d}/_SUCCESS") for d in merged} == stamps


def test_incremental_merge_picks_up_days_added_later(spark, scratch):
    src, root = f"{scratch}/follows", f"{scratch}/table"

    def add(rows):
        (spark.createDataFrame(rows, "user_id long, follower_id long, day string")
         .selectExpr("user_id", "follower_id", "CAST(day AS TIMESTAMP) AS followed_at").write.mode("append").parquet(src))

    def counts():
        return {r.id: r.degree for r in incremental.merge_daily_batches(spark, src, root).collect()}

    add([(1, 2, "2026-01-01 10:00:00"), (3, 2, "2026-01-02 10:00:00")])
    assert counts() == {2: 2}
    add([(4, 2, "2026-01-03 10:00:00"), (4, 9, "2026-01-03 11:00:00")])
    assert counts() == {2: 3, 9: 1}
    assert counts() == {2: 3, 9: 1}


@pytest.mark.parametrize("compact_every", [1, 10_000])
def test_incremental_merge_counts_rows_that_arrive_after_their_day(spark, scratch, compact_every):
    src, root = f"{scratch}/follows", f"{scratch}/table"
    schema = "user_id long, follower_id long, day string"

    def write(rows, mode="append"):
        (spark.createDataFrame(rows, schema).selectExpr("user_id", "follower_id", "CAST(day AS TIMESTAMP) AS followed_at")
         .write.mode(mode).parquet(src))

    def counts():
        return {r.id: r.degree for r in incremental.merge_daily_batches(spark, src, root, compact_every).collect()}

    first = [(1, 2, "2026-01-01 10:00:00"), (3, 2, "2026-01-02 10:00:00"), (3, 4, None)]
    write(first)
    assert counts() == {2: 2, 4: 1}
    write([(5, 2, "2026-01-01 23:00:00"), (5, 7, "2026-01-01 01:00:00"), (6, 4, None)])
    assert counts() == {2: 3, 4: 2, 7: 1}
    write([(8, 7, "2026-01-01 02:00:00")])
    assert counts() == counts() == {2: 3, 4: 2, 7: 2}
    # Only the corrections were written: one row for the last late follow.
    assert spark.read.parquet(f"{root}/deltas/day=2026-01-01.2").count() == 1
    # Rows that were withdrawn are taken off again.
    write(first, "overwrite")
    assert counts() == {2: 2, 4: 1}


def test_incremental_merge_resumes_after_a_stop(spark, sf001, scratch):
    src = os.path.join(sf001, "follow_edges.parquet")
    root = f"{scratch}/table"
    incremental.merge_daily_batches(spark, src, root, compact_every=10_000)
    days = sorted(d.split("=", 1)[1] for d in os.listdir(f"{root}/deltas"))
    merged = sorted(incremental.merged_batches(spark, root, days))
    # Simulate a stop in the middle of batch 10: from there on no batch has its marker.
    for d in merged[10:]:
        os.remove(f"{root}/deltas/day={d}/_SUCCESS")
    assert len(incremental.merged_batches(spark, root, days)) == 10
    got = incremental.merge_daily_batches(spark, src, root, compact_every=10_000)
    assert_same_rows(got, duck(sf001, fg.OUT_DEGREES_SQL))


def test_incremental_merge_compacts_and_reads_base_plus_deltas(spark, sf001, scratch):
    src = os.path.join(sf001, "follow_edges.parquet")
    root = f"{scratch}/table"
    want = duck(sf001, fg.OUT_DEGREES_SQL)
    assert_same_rows(incremental.merge_daily_batches(spark, src, root, compact_every=10), want)
    base, covered = incremental.latest_base(spark, root)
    assert base == 1 and len(covered) == len(os.listdir(f"{root}/deltas"))
    # Nothing new: no second base, same table.
    assert_same_rows(incremental.merge_daily_batches(spark, src, root, compact_every=10), want)
    assert incremental.latest_base(spark, root)[0] == 1
