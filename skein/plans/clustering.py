"""k-means queries over ``points(point_id, x, y)`` starting from ``centroids(cluster, x, y)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import clustering as km
from skein.sources.tables import read_table

# Step limit of the training loop.
MAX_STEPS = 50


def _inputs(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "points"), km.collect_centroids(read_table(spark, tables_dir, "centroids"))


def kmeans_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable point paired with every centroid and its squared distance."""
    points, cents = _inputs(spark, tables_dir)
    return km.candidates(points, cents)


def kmeans_assign_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable point's nearest centroid (ties to the smaller cluster id)."""
    points, cents = _inputs(spark, tables_dir)
    return km.assign(points, cents)


def kmeans_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One update: centroids move to the mean of their points; empty clusters stay put."""
    points, cents = _inputs(spark, tables_dir)
    new, counts = km.step(points, cents)
    return km.as_table(spark, new, counts)


def kmeans_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps until assignments stop changing (at most 50): final centroids and steps run."""
    points, cents = _inputs(spark, tables_dir)
    final, counts, steps = km.train(points, cents, MAX_STEPS)
    return km.as_table(spark, final, counts, steps)


KMEANS_CANDIDATES_SQL = """
SELECT p.point_id, p.x, p.y,
       list({'cluster': c.cluster, 'distance': (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y),
             'cx': c.x, 'cy': c.y} ORDER BY c.cluster) AS candidates
FROM points p, centroids c
WHERE p.x IS NOT NULL AND p.y IS NOT NULL
GROUP BY p.point_id, p.x, p.y
"""

KMEANS_ASSIGN_POINTS_SQL = """
SELECT point_id, cluster, distance FROM (
  SELECT p.point_id, c.cluster, (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) AS distance,
         row_number() OVER (PARTITION BY p.point_id
                            ORDER BY (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y), c.cluster) AS rn
  FROM points p, centroids c WHERE p.x IS NOT NULL AND p.y IS NOT NULL)
WHERE rn = 1
"""

KMEANS_STEP_SQL = """
WITH a AS (""" + KMEANS_ASSIGN_POINTS_SQL + """)
SELECT c.cluster, coalesce(avg(p.x), c.x) AS x, coalesce(avg(p.y), c.y) AS y, count(p.point_id) AS n_points
FROM centroids c LEFT JOIN a ON a.cluster = c.cluster LEFT JOIN points p ON p.point_id = a.point_id
GROUP BY c.cluster, c.x, c.y
"""
