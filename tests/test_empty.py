"""Empty inputs give empty (or zero) results and never divide by zero."""

from __future__ import annotations

from skein.operators import degrees
from skein.operators.pagerank import pagerank
from skein.operators.paths import shortest_paths
from skein.operators.traversal import hop_distances


def test_empty_graph(spark):
    edges = spark.createDataFrame([], "src long, dst long")
    assert degrees.degree_histogram(edges).count() == 0
    assert degrees.source_count(edges).collect() == [(0, None)]
    assert degrees.vertex_count(edges).collect() == [(0,)]
    assert pagerank(edges, mode="retained").count() == 0
    assert pagerank(edges, mode="formula").count() == 0
    assert hop_distances(edges, [1], 5).count() == 0
    links = spark.createDataFrame([], "src long, dst long, weight double")
    assert shortest_paths(links, 42).count() == 0


def test_graph_profile_of_empty_table(spark):
    follows = spark.createDataFrame([], "user_id long, follower_id long")
    row = degrees.graph_profile(follows).first()
    assert tuple(row) == (0, 0, 0, 0, 0, 0, 0, 0)
