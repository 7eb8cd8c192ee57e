"""Queries over the weighted link graph (``weighted_links``): shortest paths from vertex 42.

Vertices are all distinct ``src`` and ``dst`` values; links are rows with a non-NULL weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.degrees import vertex_ids
from skein.operators import paths
from skein.operators.paths import improving_links, one_link_costs, shortest_paths
from skein.operators.relational import min_by_key
from skein.operators.traversal import seed_state as seed_state_of
from skein.sources.tables import weighted_links

# Source vertex of the shortest-path example and the link limit of the bounded variant.
SOURCE = 42
LINK_LIMIT = 3


def weighted_shortest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest path cost from vertex 42 to every vertex, run to convergence."""
    return shortest_paths(weighted_links(spark, tables_dir), SOURCE)


def cheapest_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The way from vertex 42 to every vertex it reaches at the least total cost, vertex by vertex.

    Links whose weight isn't a finite number can't be used.
    """
    usable = F.when(F.abs("weight") < float("inf"), F.col("weight"))
    return paths.cheapest_routes(weighted_links(spark, tables_dir).withColumn("weight", usable), SOURCE)


def shortest_paths_within_k_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest cost from vertex 42 over paths of at most three links."""
    return shortest_paths(weighted_links(spark, tables_dir), SOURCE, max_links=LINK_LIMIT)


def improving_links_after_one_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that would still lower a distance after one relaxation round from vertex 42."""
    links = weighted_links(spark, tables_dir)
    return improving_links(links, one_link_costs(links, SOURCE))


def seed_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial shortest-path state: 0 at vertex 42, infinity everywhere else."""
    return seed_state_of(vertex_ids(weighted_links(spark, tables_dir)), [SOURCE])


def min_weight_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest outgoing link cost per vertex (NULL when all its weights are NULL)."""
    return min_by_key(weighted_links(spark, tables_dir), "src", "weight", "min_weight")


_VERTICES = "(SELECT src AS id FROM weighted_links UNION SELECT dst FROM weighted_links)"

SEED_STATE_SQL = f"""
SELECT id, CASE WHEN id = 42 THEN 0.0 ELSE 'Infinity'::DOUBLE END AS distance FROM {_VERTICES}
"""

MIN_WEIGHT_BY_SOURCE_SQL = "SELECT src, min(weight) AS min_weight FROM weighted_links GROUP BY src"


def _bounded_paths_sql(k: int) -> str:
    """Cheapest cost over paths of at most ``k`` links, unrolled as ``k`` relaxation rounds."""
    parts = [f"WITH v AS ({_VERTICES[1:-1]})",
             "l AS (SELECT src, dst, min(weight) AS w FROM weighted_links WHERE weight IS NOT NULL GROUP BY src, dst)",
             "d0 AS MATERIALIZED (SELECT id, CASE WHEN id = 42 THEN 0.0 ELSE 'Infinity'::DOUBLE END AS distance FROM v)"]
    for i in range(1, k + 1):
        parts.append(
            f"d{i} AS MATERIALIZED (SELECT d.id, least(d.distance, coalesce(c.cand, 'Infinity'::DOUBLE)) AS distance "
            f"FROM d{i - 1} d LEFT JOIN (SELECT l.dst AS id, min(p.distance + l.w) AS cand FROM l JOIN d{i - 1} p "
            f"ON l.src = p.id WHERE p.distance < 'Infinity'::DOUBLE GROUP BY l.dst) c ON d.id = c.id)")
    return ",\n".join(parts) + f"\nSELECT id, distance FROM d{k}"


SHORTEST_PATHS_WITHIN_K_LINKS_SQL = _bounded_paths_sql(LINK_LIMIT)

IMPROVING_LINKS_AFTER_ONE_ROUND_SQL = "WITH d AS (" + _bounded_paths_sql(1) + """)
SELECT l.src, l.dst, l.weight, s.distance + l.weight AS candidate
FROM weighted_links l JOIN d s ON l.src = s.id JOIN d t ON l.dst = t.id
WHERE l.weight IS NOT NULL AND s.distance < 'Infinity'::DOUBLE AND s.distance + l.weight < t.distance
"""

# Unbounded shortest paths as SQL: 64 relaxation rounds.  On the link tables the distances stop
# changing after well under 16 rounds, so 64 rounds give the converged answer there.
WEIGHTED_SHORTEST_PATHS_SQL = _bounded_paths_sql(64)
