"""Connected components of a distributed list of links.

Alternates two steps until nothing changes: every node's larger neighbours are linked to its
smallest neighbour, then every node and its smaller neighbours are.  Both keep the components and
flatten them, so chains shrink in a logarithmic number of rounds.  Links never leave Spark; each
round is checkpointed, and only a count and a fingerprint reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.skew import hot_keys, join_in_place, split_threshold
from skein.session import cut_lineage, partitions_for


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)``: each linked node with the smallest node it can reach.

    ``links`` are undirected, may repeat, and are ignored when an end is null or both are equal.
    Nodes without links, and the smallest node of each component, are not returned.
    """
    spark = links.sparkSession
    parts = partitions_for(spark, links.count())
    state = cut_lineage(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .repartition(parts, "u", "v").distinct())
    seen = None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == seen or not mark[0]:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = mark
        parts = partitions_for(spark, mark[0])
        many = split_threshold(mark[0], parts)
        # Sooner or later most links of a component end at its smallest node: those stay where they are.
        ends = state.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        least = state.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("least"))
        large = cut_lineage(join_in_place(state, least, "v", hot_keys(ends, "v", "n", many), "left", parts)
                            .select("u", F.coalesce("least", "v").alias("v")).repartition(parts, "u", "v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("least"), F.count(F.lit(1)).alias("n"))
        small = (join_in_place(large, least.drop("n"), "u", hot_keys(least, "u", "n", many), partitions=parts)
                 .where(F.col("v") > F.col("least")).select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .union(least.select("u", F.col("least").alias("v"))))
        state = cut_lineage(small.repartition(parts, "u", "v").distinct())
