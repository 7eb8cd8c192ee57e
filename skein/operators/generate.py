"""Synthetic directed graphs with log-normal out-degrees.

Vertex ids are 0..n-1.  Each vertex draws its out-degree as ``floor(exp(mu + sigma * Z))`` with Z
standard normal, redrawing while the degree is not below n; each out-edge picks its destination
uniformly (with replacement) and has weight 1.

Every random number is a hash of ``(seed, vertex, draw number)``, so the graph depends only on
the seed and n, never on partitioning or task retries.  Redraws are exact: a first pass offers
each vertex ``DRAWS_PER_PASS`` draws and keeps the first acceptable one; the rare vertex whose
draws were all rejected goes into another pass with fresh draw numbers, until none is left.

Edges are produced in chunks of at most ``CHUNK`` per row, and the chunks are spread across
partitions before they are expanded, so a vertex with a huge degree is expanded by many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import cut_lineage, shuffle_partitions

DRAWS_PER_PASS = 32
CHUNK = 4096
_SCALE = float(2 ** 52)


def _uniform(seed: int, *parts: Column | str | int) -> Column:
    """A uniform number in (0, 1) from a hash of the seed and ``parts``."""
    cols = [F.lit(seed)] + [F.lit(p) if isinstance(p, int) else (F.col(p) if isinstance(p, str) else p)
                            for p in parts]
    return (F.pmod(F.xxhash64(*cols), F.lit(2 ** 52)).cast("double") + F.lit(0.5)) / F.lit(_SCALE)


def _degree_draw(seed: int, draw: Column, mu: float, sigma: float) -> Column:
    u1 = _uniform(seed, "id", draw, 1)
    u2 = _uniform(seed, "id", draw, 2)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.floor(F.exp(F.lit(mu) + F.lit(sigma) * z)).cast("long")


def lognormal_degrees(spark: SparkSession, n: int, mu: float = 4.0, sigma: float = 1.3,
                      seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``(id, degree)`` for vertices 0..n-1, each degree below n."""
    p = partitions or shuffle_partitions(spark)
    pending = spark.range(0, n, numPartitions=p).select(F.col("id"), F.lit(0).alias("base"))
    done: list[DataFrame] = []
    while True:
        draws = F.transform(F.sequence(F.col("base"), F.col("base") + DRAWS_PER_PASS - 1),
                            lambda d: _degree_draw(seed, d, mu, sigma))
        first_ok = F.get(F.filter(draws, lambda d: d < F.lit(n)), 0)
        drawn = cut_lineage(pending.select("id", "base", first_ok.alias("degree")))
        done.append(drawn.where(F.col("degree").isNotNull()).select("id", "degree"))
        pending = drawn.where(F.col("degree").isNull()).select(
            "id", (F.col("base") + DRAWS_PER_PASS).alias("base"))
        if pending.isEmpty():
            break
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def lognormal_graph(spark: SparkSession, n: int, mu: float = 4.0, sigma: float = 1.3, seed: int = 0,
                    partitions: int | None = None) -> DataFrame:
    """``(src, dst, weight)`` edges of a log-normal random graph on vertices 0..n-1."""
    p = partitions or shuffle_partitions(spark)
    deg = lognormal_degrees(spark, n, mu, sigma, seed, p).where(F.col("degree") > 0)
    chunks = (deg.select("id", "degree", F.explode(F.sequence(F.lit(0), F.col("degree") - 1, F.lit(CHUNK)))
                         .alias("start"))
              .repartition(p, "id", "start"))
    edges = chunks.select(
        F.col("id").alias("src"),
        F.explode(F.sequence(F.col("start"), F.least(F.col("start") + CHUNK, F.col("degree")) - 1)).alias("k"))
    return edges.select("src", F.pmod(F.xxhash64(F.lit(seed), F.col("src"), F.col("k"), F.lit(3)),
                                      F.lit(n)).alias("dst"),
                        F.lit(1.0).alias("weight"))
