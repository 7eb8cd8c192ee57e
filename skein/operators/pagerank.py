"""PageRank over a directed multigraph of ``(src, dst)`` edges, in two modes.

Let S(v) = sum over edges u -> v of rank(u) / outdeg(u), with the previous round's ranks and
parallel edges counted separately, and a the damping factor.

* ``retained`` (as the original job codes it): N = number of vertices with an out-edge; every
  vertex starts at 1/N; each round a vertex with in-edges becomes (1 - a)/N + a * S(v), and a
  vertex without in-edges keeps 1/N.
* ``formula`` (as the method is documented): N = number of vertices; every vertex becomes
  (1 - a)/N + a * S(v) each round, with S(v) = 0 without in-edges.

Rank held by sinks is not redistributed and nothing is normalised in either mode.

Plan per round: parallel edges are collapsed once into ``(src, dst, weight = multiplicity /
outdeg(src))`` and laid out on the source (hot sources split, see ``EdgeLayout``).  Only vertices
with in-edges ever change rank; every other vertex holds a constant (1/N when retained,
(1 - a)/N in the formula).  The state is therefore the table of in-edge sums alone: a round
left-joins it to the edge layout on the source (a missing source takes the constant),
multiplies, and sums per destination with a partial aggregation, so a hugely followed account
costs one partial row per partition.  No vertex-sized join runs inside the loop; the full vertex
table is joined once at the end.  The state is checkpointed every few rounds, which bounds the
lineage and the recomputation after a lost executor.  Only N reaches the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.arithmetic import damped
from skein.operators.degrees import vertex_ids
from skein.operators.layout import EdgeLayout
from skein.operators.skew import hot_keys, salted_join, split_threshold
from skein.session import cut_lineage, shuffle_partitions

MODES = ("retained", "formula")


def weighted_out_edges(edges: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: parallel edges collapsed, weight = multiplicity / out-degree."""
    pairs = cut_lineage(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult")))
    deg = cut_lineage(pairs.groupBy("src").agg(F.sum("mult").alias("outdeg"), F.count(F.lit(1)).alias("pairs")))
    total = deg.agg(F.sum("pairs")).first()[0] or 0
    # A source with a large share of all pairs is split over several join tasks.
    hot = hot_keys(deg, "src", "pairs", split_threshold(total, shuffle_partitions(edges.sparkSession)))
    return (salted_join(pairs, deg.drop("pairs"), "src", hot)
            .select("src", "dst", (F.col("mult") / F.col("outdeg")).alias("weight")))


def pagerank(edges: DataFrame, damping: float = 0.85, iterations: int = 10,
             mode: str = "retained", layout: EdgeLayout | None = None,
             checkpoint_every: int = 5) -> DataFrame:
    """``(id, rank)`` for every endpoint of ``edges`` after ``iterations`` rounds.

    Rounds need no convergence test, so they are chained lazily and the state is checkpointed
    every ``checkpoint_every`` rounds (and at the end): lineage stays bounded, a lost executor
    costs at most that many rounds of recomputation, and Spark runs the rounds in between as one
    job instead of one job each.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    own_layout = layout is None
    if own_layout:
        layout = EdgeLayout.build(edges, shares=True)
    # The stored layout already holds every edge once per linked pair: read vertices from it.
    vertices = vertex_ids(layout.edges).persist(StorageLevel.MEMORY_AND_DISK)
    if mode == "retained":
        n = layout.n_sources if layout.n_sources is not None else layout.edges.select("src").distinct().count()
    else:
        n = vertices.count()
    if not n:
        vertices.unpersist()
        empty = cut_lineage(vertices.select("id", F.lit(None).cast("double").alias("rank")))
        if own_layout:
            layout.release()
        return empty
    init = 1.0 / n
    base = (1.0 - damping) / n

    # Rank of a vertex that has no in-edge: it keeps 1/N (retained) or gets (1 - a)/N (formula).
    constant = init if mode == "retained" else base
    # State: (id, rank) for vertices with in-edges only.  Before round 1 every vertex holds 1/N,
    # so the first round starts from an empty state whose sources all read the start rank.
    state = None
    for i in range(iterations):
        fallback = init if i == 0 else constant
        if state is None:
            joined = layout.edges.select("dst", "weight", F.lit(fallback).alias("rank"))
        else:
            joined = (layout.join_state(state, how="left_outer")
                      .select("dst", "weight", F.coalesce(F.col("rank"), F.lit(fallback)).alias("rank")))
        state = (joined.groupBy(F.col("dst").alias("id"))
                 .agg(damped(F.sum(F.col("rank") * F.col("weight")), F.lit(init), damping).alias("rank")))
        if (i + 1) % max(checkpoint_every, 1) == 0:
            state = cut_lineage(state)
    final_constant = init if iterations == 0 else constant
    if state is None:
        ranks = vertices.select("id", F.lit(init).alias("rank"))
    else:
        ranks = (vertices.join(state, "id", "left")
                 .select("id", F.coalesce(F.col("rank"), F.lit(final_constant)).alias("rank")))
    ranks = cut_lineage(ranks)
    vertices.unpersist()
    if own_layout:
        layout.release()
    return ranks


def one_round(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Ranks after a single update from the start state, as coded (``retained`` mode)."""
    return pagerank(edges, damping, iterations=1, mode="retained")
