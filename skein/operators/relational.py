"""Relational operators: equi-joins with a chosen strategy, tagged unions, keyed aggregates,
grouping into nested rows, sorting and top-k.

Joins leave the choice of strategy to Spark, which goes by the sides' sizes in bytes and splits
skewed key partitions at run time; ``strategy`` is a hint for the rare case that it must be fixed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.session import cut_lineage


def equi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str] | Column,
              how: str = "inner", strategy: str | None = None) -> DataFrame:
    """Equi-join; many-to-many keys give every pairing and NULL keys never match.

    ``strategy`` is a join hint for the right side: ``broadcast``, ``merge`` or ``shuffle_hash``.
    """
    return left.join(right.hint(strategy) if strategy else right, on, how)


def tagged_union(parts: Mapping[str, DataFrame], tag: str = "tag") -> DataFrame:
    """UNION ALL of differently shaped inputs; each row gets its input's name in ``tag``."""
    tagged = [df.select(F.lit(name).alias(tag), *df.columns) for name, df in parts.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def mean_by(df: DataFrame, key: str, value: str, alias: str = "mean") -> DataFrame:
    """Arithmetic mean of non-NULL values per key (NaN propagates, all-NULL gives NULL)."""
    return df.groupBy(key).agg(F.avg(value).alias(alias))


def sum_by(df: DataFrame, key: str, value: str, alias: str = "total") -> DataFrame:
    """Sum of non-NULL values per key (NaN propagates, all-NULL gives NULL)."""
    return df.groupBy(key).agg(F.sum(value).alias(alias))


def min_by_key(df: DataFrame, key: str, value: str, alias: str = "minimum") -> DataFrame:
    """Smallest non-NULL value per key; NULL when all of a key's values are NULL."""
    return df.groupBy(key).agg(F.min(value).alias(alias))


def group_rows(df: DataFrame, key: str, alias: str = "rows") -> DataFrame:
    """Nest whole rows under their key as an array of structs (NULL keys form one group)."""
    return df.groupBy(key).agg(F.collect_list(F.struct(*df.columns)).alias(alias))


def partial_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key within each input partition: ``(part, key, n)``."""
    return (df.groupBy(F.spark_partition_id().alias("part"), F.col(key))
            .agg(F.count(F.lit(1)).alias("n")))


def merge_counts(partials: DataFrame, key: str, alias: str = "n") -> DataFrame:
    """Add up partial counts per key: partial counts are summed, never counted."""
    return partials.groupBy(key).agg(F.sum("n").cast("bigint").alias(alias))


def sort_by(df: DataFrame, *cols) -> DataFrame:
    """Total ascending order (a range-partitioned sort)."""
    return df.orderBy(*cols)


def top_k(df: DataFrame, score: str | Column, k: int, tiebreak: str | Column = "id") -> DataFrame:
    """First ``k`` rows by ``score`` descending, ties by ``tiebreak`` ascending."""
    s = F.col(score) if isinstance(score, str) else score
    t = F.col(tiebreak) if isinstance(tiebreak, str) else tiebreak
    return df.orderBy(s.desc(), t.asc()).limit(k)


# Where a column's values are cut, as shares of its rows: close around both quartiles.
_CUTS = [0.24, 0.249, 0.251, 0.26, 0.74, 0.749, 0.751, 0.76]


def quartiles_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, q1, q3)``: the values at positions n/4 and 3n/4, rounded up, of each key's n values in order.

    Exact, without sorting a key's values in one task: approximate percentiles cut them into ranges, the
    ranges' counts tell which ones hold the quartiles, and only these are put in order.
    """
    rows = df.select(F.col(key).alias("key"), F.col(value).alias("value")).where("value IS NOT NULL")
    cuts = rows.groupBy("key").agg(F.percentile_approx("value", _CUTS, 10_000).alias("cuts"), F.count(F.lit(1)).alias("n"))
    place = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))
    counted = cut_lineage(rows.join(cuts, "key").groupBy("key", "n", place.alias("range"), "value").agg(F.count(F.lit(1)).alias("rows")))
    upto = F.sum("rows").over(Window.partitionBy("key").orderBy("range"))
    wanted = (counted.groupBy("key", "n", "range").agg(F.sum("rows").alias("rows")).withColumn("before", upto - F.col("rows"))
              .withColumn("quarter", F.explode(F.array(F.lit(1), F.lit(3))))
              .withColumn("position", F.expr("(quarter * n + 3) div 4") - F.col("before"))
              .where("position BETWEEN 1 AND rows").select("key", "range", "quarter", "position"))
    reached = F.sum("rows").over(Window.partitionBy("key", "quarter").orderBy("value"))
    quartile = lambda quarter: F.min(F.when(F.col("quarter") == quarter, F.col("value")))
    return (counted.join(wanted, ["key", "range"]).withColumn("reached", reached).where("reached >= position")
            .groupBy("key").agg(quartile(1).alias("q1"), quartile(3).alias("q3")).withColumnRenamed("key", key))
