"""Bounded-hop distances by frontier expansion (breadth-first search on DataFrames).

Each round joins the current frontier with the edge layout on the source, keeps the distinct
destinations that were never reached before, and makes them the next frontier.  Only the
frontier travels through the join; the edges stay partitioned where the layout put them.  A
frontier small enough for a broadcast is broadcast by adaptive execution at run time.

Seeds follow the rule of the original jobs: a seed counts only when it has at least one out-edge
(a seed is assigned while grouping edges by source, so a seed with no out-edge is never seen).
Each round is one aggregation over the visited vertices and the frontier's destinations (the
destinations are deduplicated inside each partition before the shuffle).  The loop stops after
``max_hops`` rounds or as soon as a frontier is empty, which cannot change
the result.

With ``stage_prefix`` every round's frontier is written under a numbered path, and a rerun of
the same job resumes after the last round that completed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.layout import EdgeLayout
from skein.session import cut_lineage
from skein.sources.staging import is_complete, step_path


def counted_seeds(edges: DataFrame, sources: Iterable[int]) -> DataFrame:
    """``(id)`` of the given sources that have at least one out-edge (self-loops included)."""
    ids = [int(s) for s in sources]
    return edges.where(F.col("src").isin(ids)).select(F.col("src").alias("id")).distinct()


def seed_state(vertices: DataFrame, sources: Iterable[int], unreached: float = float("inf")) -> DataFrame:
    """``(id, distance)``: 0.0 for the sources, ``unreached`` for every other vertex."""
    ids = [int(s) for s in sources]
    return vertices.select("id", F.when(F.col("id").isin(ids), F.lit(0.0))
                           .otherwise(F.lit(unreached)).alias("distance"))


def direct_neighbours(edges: DataFrame, sources: Iterable[int]) -> DataFrame:
    """``(id, distance int)`` of counted seeds (0) and who they link to (1); reads only their edges."""
    own = edges.where(F.col("src").isin([int(s) for s in sources]))
    return (own.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.lit(0).alias("distance")),
                                         F.struct(F.col("dst").alias("id"), F.lit(1).alias("distance")))).alias("v"))
            .select("v.*").groupBy("id").agg(F.min("distance").alias("distance")))


def hop_distances(edges: DataFrame, sources: Iterable[int], max_hops: int = 5,
                  stage_prefix: str | None = None, layout: EdgeLayout | None = None) -> DataFrame:
    """``(id, distance int)`` for every vertex within ``max_hops`` edges of a counted seed."""
    spark = edges.sparkSession
    sources = list(sources)
    own_layout = layout is None
    if own_layout:
        pairs = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
        layout = EdgeLayout.build(pairs)

    levels: list[DataFrame] = []
    if stage_prefix is not None:
        # Resume: reuse every completed round, in order, up to the first missing one.
        while len(levels) <= max_hops and is_complete(spark, step_path(stage_prefix, f"round={len(levels)}")):
            levels.append(spark.read.parquet(step_path(stage_prefix, f"round={len(levels)}")))
    if not levels:
        seeds = counted_seeds(edges, sources).select("id", F.lit(0).alias("distance"))
        levels.append(_keep(seeds, stage_prefix, 0))
    start_round = len(levels)

    frontier = levels[-1]
    for hop in range(start_round, max_hops + 1):
        if frontier.isEmpty():
            break
        # Destinations of frontier edges, merged with everything seen so far in one aggregation:
        # a vertex is new exactly when its smallest distance is this round's.
        candidates = (layout.join_state(frontier.select("id"), how="left_semi")
                      .select(F.col("dst").alias("id"), F.lit(hop).alias("distance")))
        best = (_union(levels).unionByName(candidates)
                .groupBy("id").agg(F.min("distance").alias("distance")))
        frontier = _keep(best.where(F.col("distance") == hop), stage_prefix, hop)
        levels.append(frontier)
    if own_layout:
        layout.release()
    return _union(levels)


def _keep(df: DataFrame, stage_prefix: str | None, hop: int) -> DataFrame:
    if stage_prefix is None:
        return cut_lineage(df)
    path = step_path(stage_prefix, f"round={hop}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _union(levels: list[DataFrame]) -> DataFrame:
    out = levels[0]
    for df in levels[1:]:
        out = out.unionByName(df)
    return out.select("id", F.col("distance").cast("int").alias("distance"))


def reached(state: DataFrame, distance: str = "distance") -> DataFrame:
    """Vertices with a finite distance (NULL and infinity mean unreached)."""
    d = F.col(distance)
    return state.where(d.isNotNull() & (d < F.lit(float("inf"))))


def expand(adjacency_state: DataFrame) -> DataFrame:
    """One relaxation over adjacency lists ``(id, distance, neighbors)``.

    Each vertex emits its own distance and, when it is reached, ``distance + 1`` for every
    neighbour; the smallest candidate per vertex is its new distance.  Vertices that are neither
    reached nor anyone's neighbour keep their (unreached) row.
    """
    own = adjacency_state.select("id", F.col("distance").cast("double").alias("distance"))
    via = (reached(adjacency_state)
           .select(F.explode("neighbors").alias("id"), (F.col("distance") + 1).cast("double").alias("distance")))
    return own.unionByName(via).groupBy("id").agg(F.min("distance").alias("distance"))
