"""Joins that stay balanced when one key holds a large share of the rows.

``salted_join(big, small, key, hot)`` joins a large table to a table with few rows per key.  Rows
of ``big`` whose key is hot get a salt (a hash of the whole row, so duplicates and task retries
agree) in ``[0, n_salts)``; rows of ``small`` for that key are repeated once per salt; the join runs
on ``(key, salt)``.  Every big row still meets every small row of its key, so the result is exactly
the plain join, but a hot key is spread over ``n_salts`` tasks.  ``big`` is scanned once.

``join_in_place(big, small, key, hot)`` suits small tables with one row per key: the rows of hot keys stay
where they are and meet a broadcast of just those keys' rows, and only the others are shuffled.  Nothing
is then gathered even if one and the same row repeats a billion times.

The hot-key table ``(hot_key, n_salts)`` is broadcast.  Its size is bounded by the threshold: with
``split_threshold`` no more than four keys a partition can be hot.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_threshold(total_rows: int, partitions: int) -> int:
    """Rows above which one key is split: a quarter of an even partition's share."""
    return max(1, math.ceil(total_rows / (4 * max(partitions, 1))))


def hot_keys(counts: DataFrame, key: str, count_col: str, split_rows: int) -> DataFrame:
    """``(hot_key, n_salts)`` for keys with more than ``split_rows`` rows in an exact count table.

    Each hot key gets ``ceil(rows / split_rows)`` salts, so no salted task sees more than about
    ``split_rows`` of its rows.  With ``split_threshold`` that is at most ``4 * partitions``
    salts per key, which also bounds how often the small side's rows are repeated.
    """
    return (counts.where(F.col(count_col) > split_rows)
            .select(F.col(key).alias("hot_key"),
                    F.ceil(F.col(count_col) / F.lit(split_rows)).cast("int").alias("n_salts")))


def sampled_hot_keys(df: DataFrame, key: str, split_rows: int, fraction: float = 0.01,
                     seed: int = 17) -> DataFrame:
    """Hot keys estimated from a sample (counts scaled by ``1 / fraction``)."""
    est = (df.sample(fraction=fraction, seed=seed).groupBy(key)
           .agg((F.count(F.lit(1)) / F.lit(fraction)).alias("_est")))
    return hot_keys(est, key, "_est", split_rows)


def salted_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame, how: str = "inner",
                small_key: str | None = None) -> DataFrame:
    """``big`` joined to ``small`` on ``big[key] = small[small_key]`` with hot keys split.

    ``how`` is ``inner`` or ``left``; the result has ``big``'s columns then ``small``'s (without
    its key).
    """
    sk = small_key or key
    marks = F.broadcast(hot)
    b = (big.join(marks, big[key] == F.col("hot_key"), "left")
         .withColumn("_big_salt", F.when(F.col("n_salts").isNull(), F.lit(0)).otherwise(
             F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.col("n_salts")).cast("int")))
         .drop("hot_key", "n_salts"))
    s = (small.join(marks, small[sk] == F.col("hot_key"), "left")
         .withColumn("_small_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("n_salts"), F.lit(1)) - 1)))
         .drop("hot_key", "n_salts")
         .withColumnRenamed(sk, "_small_key"))
    cond = (F.col(key) == F.col("_small_key")) & (F.col("_big_salt") == F.col("_small_salt"))
    out = b.join(s, cond, how)
    return out.select(*[F.col(c) for c in big.columns], *[F.col(c) for c in small.columns if c != sk])


def join_in_place(big: DataFrame, small: DataFrame, key: str, hot: DataFrame, how: str = "inner",
                  partitions: int | None = None) -> DataFrame:
    """``big`` joined to ``small`` (one row per ``key``); rows with hot keys are not shuffled.

    ``how`` is ``inner`` or ``left``; the result has ``big``'s columns then ``small``'s without ``key``.
    ``hot`` comes from ``hot_keys``, whose threshold bounds what is broadcast.  ``big`` is read twice.
    The other rows meet in as many ``partitions`` as given, or as Spark chooses.
    """
    keys = hot.select(F.col("hot_key").alias(key))
    hot_rows = keys.join(small, key, how)
    columns = [*big.columns, *(c for c in small.columns if c != key)]
    in_place = big.join(F.broadcast(hot_rows), key).select(*columns)
    others = big.join(F.broadcast(keys), key, "left_anti")
    if partitions:
        others, small = others.repartition(partitions, key), small.repartition(partitions, key)
    return others.join(small, key, how).select(*columns).union(in_place)
