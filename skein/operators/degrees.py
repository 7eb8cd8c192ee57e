"""Degree statistics and vertex tables of a directed multigraph given as ``(src, dst)`` edges.

Nothing here deduplicates edges: repeated edges and self-loops count toward degrees.  All counts
are plain ``groupBy`` aggregations, which Spark runs as a partial count inside every input
partition followed by a merge of the partial counts after the shuffle.  A vertex that owns a
third of all edges therefore costs one partial row per partition, not a third of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.arithmetic import reciprocal
from skein.session import partitions_for


def out_degrees(edges: DataFrame, src: str = "src") -> DataFrame:
    """``(id, degree)``: number of edges leaving each vertex that has any."""
    return edges.groupBy(F.col(src).alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def degree_histogram(edges: DataFrame, src: str = "src") -> DataFrame:
    """``(degree, n_users)``: how many vertices have each out-degree (no row for degree 0)."""
    return (out_degrees(edges, src).groupBy("degree")
            .agg(F.count(F.lit(1)).alias("n_users")))


def histogram_of(degrees: DataFrame, degree: str = "degree") -> DataFrame:
    """Count of counts over an existing ``(id, degree)`` table."""
    return degrees.groupBy(F.col(degree).alias("degree")).agg(F.count(F.lit(1)).alias("n_users"))


def adjacency(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id, neighbors)``: each source's destinations, sorted, repeats kept."""
    return (edges.groupBy(F.col(src).alias("id"))
            .agg(F.sort_array(F.collect_list(dst)).alias("neighbors")))


def vertex_ids(df: DataFrame, cols: Sequence[str] = ("src", "dst")) -> DataFrame:
    """``(id)``: distinct non-NULL values across the given id columns, read in one scan."""
    return (df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("id"))
            .where(F.col("id").isNotNull()).distinct())


def vertex_count(df: DataFrame, cols: Sequence[str] = ("src", "dst")) -> DataFrame:
    """``(n_vertices)``: exact number of distinct ids."""
    return vertex_ids(df, cols).agg(F.count(F.lit(1)).alias("n_vertices"))


def approx_vertex_count(df: DataFrame, cols: Sequence[str] = ("src", "dst"),
                        rsd: float = 0.01) -> DataFrame:
    """``(n_vertices)`` estimated with HyperLogLog++ (relative standard deviation ``rsd``).

    The sketch is merged per partition and then globally, so no shuffle of ids takes place; the
    estimate depends only on the set of ids, not on row order or partitioning.
    """
    ids = df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("id"))
    return ids.agg(F.approx_count_distinct("id", rsd).cast("bigint").alias("n_vertices"))


def source_count(edges: DataFrame, src: str = "src") -> DataFrame:
    """``(n_sources, init)``: vertices with an out-edge, and 1 / that number (NULL for none)."""
    n = edges.agg(F.count_distinct(F.col(src)).alias("n_sources"))
    return n.select("n_sources", reciprocal(F.col("n_sources")).alias("init"))


def with_out_degree(vertices: DataFrame, edges: DataFrame, src: str = "src") -> DataFrame:
    """``(id, out_degree)`` for every vertex; vertices without out-edges get 0."""
    deg = out_degrees(edges, src)
    return (vertices.join(deg, "id", "left")
            .select("id", F.coalesce(F.col("degree"), F.lit(0)).cast("bigint").alias("out_degree")))


def degree_table(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id, out_degree, in_degree)`` for every endpoint, from one scan of the edges."""
    roles = edges.select(F.explode(F.array(
        F.struct(F.col(src).alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col(dst).alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))).alias("r")).select("r.*")
    return roles.groupBy("id").agg(F.sum("o").cast("bigint").alias("out_degree"),
                                   F.sum("i").cast("bigint").alias("in_degree"))


def graph_profile(follows: DataFrame, src: str = "follower_id", dst: str = "user_id") -> DataFrame:
    """One row describing a follow table: edges, vertices, sources, sinks, vertices without
    in-edges, duplicate edges, self-loops and rows without a follower.

    One linear pipeline over one scan: rows are counted per ``(src, dst)`` pair (which also
    separates rows without a follower); each pair then reports to its two endpoints, the source
    carrying the pair's figures; a per-vertex aggregation settles each vertex's roles; and one
    global aggregation adds everything up.

    Pairs are nearly as many as rows, so rows are dealt out by pair before they are counted, to as many
    tasks as the table needs.
    """
    dealt = follows.select(src, dst).repartition(partitions_for(follows.sparkSession, follows.count()), src, dst)
    pairs = dealt.groupBy(F.col(src).alias("s"), F.col(dst).alias("d")).agg(F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("bigint")
    as_source = F.struct(F.col("s").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("inn"),
                         F.col("n").alias("rows"), F.lit(1).cast("bigint").alias("pairs"),
                         F.when(F.col("s") == F.col("d"), F.col("n")).otherwise(zero).alias("loops"))
    as_target = F.struct(F.col("d").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("inn"),
                         zero.alias("rows"), zero.alias("pairs"), zero.alias("loops"))
    # Rows without a follower are not edges: they report once, under a NULL id.
    reports = F.when(F.col("s").isNull(), F.array(as_source)).otherwise(F.array(as_source, as_target))
    per_vertex = (pairs.select(F.explode(reports).alias("r")).select("r.*")
                  .groupBy("id").agg(F.max("out").alias("out"), F.max("inn").alias("inn"),
                                     F.sum("rows").alias("rows"), F.sum("pairs").alias("pairs"),
                                     F.sum("loops").alias("loops")))
    known = F.col("id").isNotNull()

    def total(col, where=known):
        return F.coalesce(F.sum(F.when(where, F.col(col))), zero).cast("bigint")

    out = per_vertex.agg(
        total("rows").alias("n_edges"),
        F.count(F.when(known, 1)).cast("bigint").alias("n_vertices"),
        total("out").alias("n_sources"),
        F.count(F.when(known & (F.col("out") == 0), 1)).cast("bigint").alias("n_sinks"),
        F.count(F.when(known & (F.col("inn") == 0), 1)).cast("bigint").alias("n_no_in_edge"),
        (total("rows") - total("pairs")).alias("n_duplicate_edges"),
        total("loops").alias("n_self_loops"),
        total("rows", F.col("id").isNull()).alias("n_null_follower"),
    )
    return out
