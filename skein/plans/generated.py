"""Synthetic log-normal graphs sized after the real ones, and the shortest-path example on them.

The generated graph has as many vertices as the graph it stands in for, so its size follows the
data: the follow graph for the generator query, the weighted link graph for the shortest-path
example.  Degrees are log-normal with mu 4.0 and sigma 1.3; the seed is fixed, so the graph is
the same on every run and at any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.degrees import vertex_ids
from skein.operators.generate import lognormal_graph
from skein.operators.paths import shortest_paths
from skein.sources.tables import read_table

# Log-normal parameters of the graph generator, the example's source vertex and the seed.
MU = 4.0
SIGMA = 1.3
SOURCE = 42
SEED = 0


def lognormal_graph_generate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A log-normal random graph with as many vertices as the follow graph."""
    n = vertex_ids(read_table(spark, tables_dir, "follow_edges"), ("user_id", "follower_id")).count()
    return lognormal_graph(spark, n, MU, SIGMA, SEED)


def generated_sssp_job(spark: SparkSession, n: int, source: int = SOURCE, seed: int = SEED) -> DataFrame:
    """Generate a log-normal graph on n vertices and return unit-weight distances from ``source``."""
    edges = lognormal_graph(spark, n, MU, SIGMA, seed)
    vertices = spark.range(0, n).select(F.col("id"))
    return shortest_paths(edges, source, vertices=vertices)


def sssp_generated_graph_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shortest-path example on a generated graph as large as the weighted link graph."""
    n = vertex_ids(read_table(spark, tables_dir, "weighted_links")).count()
    return generated_sssp_job(spark, n)
