"""Property-graph helpers: defaults for missing endpoints, collapsed vertex rows, triplets."""

from __future__ import annotations

from pyspark.sql import functions as F

from skein.operators.graph import attach_source, build_graph, filter_triplets, triplets


def test_build_graph_defaults_and_triplets(spark):
    edges = spark.createDataFrame([(1, 2, 5.0), (1, 3, 1.0), (3, 2, 1.0)], "src long, dst long, weight double")
    attrs = spark.createDataFrame([(1, 0.0), (1, 0.0), (3, 1.0)], "id long, distance double")
    g = build_graph(edges, attrs, {"distance": float("inf")})
    got = {r.id: r.distance for r in g.vertices.collect()}
    assert got == {1: 0.0, 2: float("inf"), 3: 1.0}
    t = triplets(g).collect()
    assert len(t) == 3 and all(r.src.id in (1, 3) for r in t)
    improving = filter_triplets(g, F.col("src.distance") + F.col("edge.weight") < F.col("dst.distance"))
    assert sorted((r.src.id, r.dst.id) for r in improving.collect()) == [(1, 2), (3, 2)]
    g2 = g.map_vertices(distance=F.col("distance") * 2).map_edges(weight=F.lit(1.0))
    assert g2.edges.count() == 3 and {r.weight for r in g2.edges.collect()} == {1.0}


def test_attach_source_drops_sources_without_state(spark):
    edges = spark.createDataFrame([(1, 2), (3, 2)], "src long, dst long")
    state = spark.createDataFrame([(1, 7)], "id long, degree long")
    rows = attach_source(edges, state).collect()
    assert [(r.src, r.dst, r.src_degree) for r in rows] == [(1, 2, 7)]
