"""Hop-distance queries over the follow graph: who is within a few follow hops of the seeds.

Seeds are the accounts 1 and 14701391 (one per original data set); a seed counts only when it
follows someone.  Distances count edges on the shortest directed path; at most five hops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.formatting import tuple_line
from skein.operators.relational import sort_by
from skein.operators.traversal import direct_neighbours
from skein.operators.traversal import hop_distances as hop_distances_of
from skein.sources.tables import follow_edges

# The seed accounts and hop limit of the original hop-distance job.
SEEDS = (1, 14701391)
MAX_HOPS = 5


def hop_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account within 5 follow hops of a counted seed, with its distance."""
    return hop_distances_of(follow_edges(spark, tables_dir), SEEDS, MAX_HOPS)


def _hops_sql(max_hops: int) -> str:
    return f"""
WITH RECURSIVE e AS (SELECT DISTINCT follower_id AS s, user_id AS d FROM follow_edges
                     WHERE follower_id IS NOT NULL),
seeds AS (SELECT DISTINCT s AS id FROM e WHERE s IN (1, 14701391)),
r(id, dist) AS (SELECT id, 0 FROM seeds
                UNION
                SELECT e.d, r.dist + 1 FROM r JOIN e ON e.s = r.id WHERE r.dist < {max_hops})
SELECT id, CAST(min(dist) AS INTEGER) AS distance FROM r GROUP BY id
"""


HOP_DISTANCES_SQL = _hops_sql(MAX_HOPS)


def one_hop_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counted seeds (distance 0) and every account they follow directly (distance 1)."""
    return direct_neighbours(follow_edges(spark, tables_dir), SEEDS)


ONE_HOP_EXPANSION_SQL = _hops_sql(1)


def hop_distances_sorted_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hop distances as ``(id,distance)`` lines in ascending id order."""
    d = hop_distances(spark, tables_dir)
    return sort_by(d.select("id", "distance", tuple_line("id", "distance").alias("line")), "id")


HOP_DISTANCES_SORTED_REPORT_SQL = (
    "SELECT id, distance, '(' || id || ',' || distance || ')' AS line FROM ("
    + HOP_DISTANCES_SQL + ") ORDER BY id")


def hop_distance_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many accounts sit at each hop distance from the seeds."""
    return (hop_distances(spark, tables_dir).groupBy("distance")
            .agg(F.count(F.lit(1)).alias("n_vertices")))


HOP_DISTANCE_DISTRIBUTION_SQL = (
    "SELECT distance, count(*) AS n_vertices FROM (" + HOP_DISTANCES_SQL + ") GROUP BY distance")


def chained_hop_job(spark: SparkSession, input_path: str, intermediate_path: str, output_path: str,
                    sources=SEEDS, max_hops: int = MAX_HOPS) -> DataFrame:
    """The whole hop-distance job with restartable steps.

    The deduplicated adjacency (edge pairs without self-loops) is staged under
    ``intermediate/adjacency`` and every round's newly reached vertices under
    ``intermediate/rounds/round=<k>``.  Rerunning with the same intermediate path reuses every
    completed step, so a stopped job resumes after its last completed round.  Reached vertices
    are written as ``id<TAB>distance`` part files.
    """
    from skein.operators.layout import EdgeLayout
    from skein.sources.sinks import write_delimited
    from skein.sources.staging import is_complete, path_exists
    from skein.sources.tables import follows_as_edges

    if path_exists(spark, output_path):
        raise FileExistsError(f"output path already exists: {output_path}")
    edges = follows_as_edges(spark.read.parquet(input_path))
    adjacency_path = f"{intermediate_path.rstrip('/')}/adjacency"
    if not is_complete(spark, adjacency_path):
        (edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
         .write.mode("overwrite").parquet(adjacency_path))
    layout = EdgeLayout.build(spark.read.parquet(adjacency_path))
    result = hop_distances_of(edges, sources, max_hops, stage_prefix=f"{intermediate_path.rstrip('/')}/rounds",
                              layout=layout)
    write_delimited(result, output_path, sep="\t")
    layout.release()
    return result


def hop_distances_chained_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chained hop-distance job over ``follow_edges``, staging each round."""
    from skein.session import scratch_path
    from skein.sources.tables import table_path

    work = scratch_path(spark, "hop-job")
    return chained_hop_job(spark, table_path(tables_dir, "follow_edges"), f"{work}/intermediate",
                           f"{work}/output")
