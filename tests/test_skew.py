"""Salted joins equal plain joins, whatever the hot keys and salt counts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from skein.operators.skew import hot_keys, join_in_place, salted_join, sampled_hot_keys
from skein.plans.follow_graph import edges_with_source_degree


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(1, i % 5) for i in range(400)] + [(2, 7), (2, 7), (3, 1), (None, 4)],
                                "k long, v long")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (4, "d")], "k long, s string")
    counts = big.groupBy("k").agg(F.count("*").alias("n"))
    for hot in (hot_keys(counts, "k", "n", 10), sampled_hot_keys(big, "k", 10, fraction=0.5),
                hot_keys(counts, "k", "n", 10_000)):
        for how in ("inner", "left"):
            got = Counter(tuple(r) for r in salted_join(big, small, "k", hot, how).collect())
            want = Counter(tuple(r) for r in big.join(small, "k", how).select("k", "v", "s").collect())
            assert got == want, how
    assert hot_keys(counts, "k", "n", 10).first().n_salts == 40


def test_join_in_place_equals_plain_join(spark):
    big = spark.createDataFrame([(1, i % 5) for i in range(400)] + [(2, 7), (2, 7), (3, 1), (None, 4)], "k long, v long")
    small = spark.createDataFrame([(1, "a"), (2, "c"), (4, "d")], "k long, s string")
    counts = big.groupBy("k").agg(F.count("*").alias("n"))
    for threshold in (0, 1, 10, 10_000):
        for how in ("inner", "left"):
            got = Counter(tuple(r) for r in join_in_place(big, small, "k", hot_keys(counts, "k", "n", threshold), how).collect())
            assert got == Counter(tuple(r) for r in big.join(small, "k", how).select("k", "v", "s").collect()), how


def test_one_pair_that_repeats_stays_spread_out(spark, scratch):
    """Made-up follows in which one pair makes up nearly all rows."""
    rows = spark.range(0, 20_000, numPartitions=8).select(
        F.when(F.col("id") % 50 > 0, 5).otherwise(F.col("id")).alias("user_id"),
        F.when(F.col("id") % 50 > 0, 6).otherwise(F.col("id") + 1).alias("follower_id"))
    rows.write.parquet(f"{scratch}/follow_edges.parquet")
    joined = edges_with_source_degree(spark, scratch)
    parts = joined.where("src = 6 and dst = 5").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 19_600 and len(parts) > 1 and max(r["count"] for r in parts) < 15_000
    assert joined.where("src = 6").select("src_degree").distinct().collect()[0][0] == 19_600
