"""Hop distances, PageRank and message passing: worked examples and SQL over real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skein.operators.degrees import vertex_ids
from skein.operators.layout import EdgeLayout
from skein.operators.pagerank import pagerank
from skein.operators.pregel import propagate
from skein.operators.traversal import hop_distances
from skein.plans import ranking, traversals
from tests.compare import assert_same_rows, duck

# Lines (user, follower): 20,10 30,10 30,20 40,30 40,30 10,40 50,40 30,60 as (src, dst) edges.
EXAMPLE = [(10, 20), (10, 30), (20, 30), (30, 40), (30, 40), (40, 10), (40, 50), (60, 30)]
# The nine-edge graph with a cycle, a sink (6) and a vertex without in-edges (7).
NINE = [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (3, 5), (4, 6), (5, 1), (7, 3)]


def edges_of(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def as_dict(df, col):
    return {r.id: r[col] for r in df.collect()}


def test_hop_example(spark):
    got = as_dict(hop_distances(edges_of(spark, EXAMPLE), [10], 5), "distance")
    assert got == {10: 0, 20: 1, 30: 1, 40: 2, 50: 3}


def test_hop_nine_edge_golden(spark):
    got = as_dict(hop_distances(edges_of(spark, NINE), [1, 14701391], 5), "distance")
    assert got == {1: 0, 2: 1, 3: 1, 4: 2, 5: 2, 6: 3}


def test_hop_limit_seed_rules_and_two_seeds(spark):
    chain = [(i, i + 1) for i in range(1, 8)]
    assert set(as_dict(hop_distances(edges_of(spark, chain), [1], 5), "distance")) == {1, 2, 3, 4, 5, 6}
    assert hop_distances(edges_of(spark, [(2, 1)]), [1], 5).count() == 0
    got = as_dict(hop_distances(edges_of(spark, [(1, 2), (2, 3), (9, 3)]), [1, 9], 5), "distance")
    assert got == {1: 0, 9: 0, 2: 1, 3: 1}


def test_hop_with_split_hot_sources_matches(spark):
    # A hub with many out-edges, laid out with a tiny split threshold so it is salted.
    pairs = [(1, i) for i in range(2, 300)] + [(i, 1000 + i % 7) for i in range(2, 300)] + [(1006, 5000)]
    edges = edges_of(spark, pairs)
    layout = EdgeLayout.build(edges, split_rows=10)
    assert layout.hot_map and max(layout.hot_map.values()) > 1
    salted = as_dict(hop_distances(edges, [1], 5, layout=layout), "distance")
    plain = as_dict(hop_distances(edges, [1], 5), "distance")
    assert salted == plain and salted[5000] == 3


def test_pagerank_examples(spark):
    e = edges_of(spark, EXAMPLE)
    want_r = {10: 0.173710, 20: 0.102650, 30: 0.359641, 40: 0.337525, 50: 0.173710, 60: 0.2}
    want_f = {10: 0.087877, 20: 0.061803, 30: 0.135367, 40: 0.143331, 50: 0.087877, 60: 0.025}
    want_1 = {10: 0.115, 20: 0.115, 30: 0.455, 40: 0.2, 50: 0.115, 60: 0.2}
    for mode, rounds, want in (("retained", 10, want_r), ("formula", 10, want_f), ("retained", 1, want_1)):
        got = as_dict(pagerank(e, 0.85, rounds, mode), "rank")
        assert got.keys() == want.keys()
        for k in want:
            assert got[k] == pytest.approx(want[k], abs=1e-6), (mode, k)


def test_pagerank_nine_edge_values(spark):
    e = edges_of(spark, NINE)
    r = as_dict(pagerank(e, 0.85, 10, "retained"), "rank")
    f = as_dict(pagerank(e, 0.85, 10, "formula"), "rank")
    assert r[3] == pytest.approx(0.262676, abs=1e-6) and r[7] == pytest.approx(0.166667, abs=1e-6)
    assert f[6] == pytest.approx(0.094933, abs=1e-6) and f[7] == pytest.approx(0.021429, abs=1e-6)


def test_pagerank_salted_layout_matches(spark):
    from skein.operators.pagerank import weighted_out_edges
    pairs = [(1, i) for i in range(2, 200)] + [(i, 1) for i in range(2, 200, 3)] + [(5, 7), (5, 7)]
    e = edges_of(spark, pairs)
    layout = EdgeLayout.build(weighted_out_edges(e), split_rows=8)
    a = as_dict(pagerank(e, 0.85, 10, "retained", layout=layout), "rank")
    b = as_dict(pagerank(e, 0.85, 10, "retained"), "rank")
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], rel=1e-12) for k in a)


def test_message_passing_equals_pagerank(spark, sf001):
    a = as_dict(ranking.message_passing_pagerank(spark, sf001), "rank")
    b = as_dict(ranking.pagerank_retained(spark, sf001), "rank")
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], rel=1e-9) for k in a)


@pytest.mark.parametrize("active", ["either", "out"])
def test_messages_are_the_same_with_and_without_the_destination(spark, active):
    """Smallest reachable id, with a vertex whose value falls late; both forms must pass the same messages."""
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 2), (9, 4), (9, 9), (7, 8), (0, 9)], "src long, dst long")
    vertices = vertex_ids(edges).select("id", F.col("id").alias("attr"))
    runs = [propagate(vertices, edges, F.lit(None).cast("long"), lambda attr, msg: F.least(attr, msg) + F.when(msg.isNull(), 0).otherwise(1),
                      lambda s, e, d: s, F.min, max_iter=5, active=active, uses_dst=uses_dst) for uses_dst in (True, False)]
    with_dst, without = ({r.id: r.attr for r in state.collect()} for state, _ in runs)
    assert with_dst == without and runs[0][1] == runs[1][1]


CASES = [
    (traversals.hop_distances, traversals.HOP_DISTANCES_SQL, False),
    (traversals.one_hop_expansion, traversals.ONE_HOP_EXPANSION_SQL, False),
    (traversals.hop_distances_sorted_report, traversals.HOP_DISTANCES_SORTED_REPORT_SQL, True),
    (traversals.hop_distance_distribution, traversals.HOP_DISTANCE_DISTRIBUTION_SQL, False),
    (ranking.pagerank_retained, ranking.PAGERANK_RETAINED_SQL, False),
    (ranking.pagerank_formula, ranking.PAGERANK_FORMULA_SQL, False),
    (ranking.pagerank_one_round, ranking.PAGERANK_ONE_ROUND_SQL, False),
    (ranking.pagerank_top30_report, ranking.PAGERANK_TOP30_REPORT_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, query, sql, ordered):
    tables = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables), duck(tables, sql), digits=9, ordered=ordered)


def test_expand_over_adjacency_lists(spark):
    from skein.operators.traversal import expand
    inf = float("inf")
    state = spark.createDataFrame([(1, 0.0, [2, 3]), (2, inf, [3, 4]), (3, 1.0, [4]), (5, inf, [])],
                                  "id long, distance double, neighbors array<long>")
    got = {r.id: r.distance for r in expand(state).collect()}
    assert got == {1: 0.0, 2: 1.0, 3: 1.0, 4: 2.0, 5: inf}


def test_many_hot_sources(spark):
    pairs = [(s, 1000 + (s * 7 + i) % 50) for s in range(1, 5) for i in range(40)] + [(1050, 7), (1003, 2)]
    edges = edges_of(spark, pairs)
    layout = EdgeLayout.build(edges, split_rows=10)
    assert len(layout.hot_map) == 4
    assert as_dict(hop_distances(edges, [1], 5, layout=layout), "distance") == \
        as_dict(hop_distances(edges, [1], 5), "distance")


@pytest.mark.parametrize("split_rows", [None, 5])
def test_shares_are_weighed_where_edges_are_stored(spark, split_rows):
    from skein.operators.pagerank import weighted_out_edges
    edges = spark.createDataFrame([(s, d % 9) for s in range(6) for d in range(3 * s + 1)] + [(7, 7)] * 12, "src long, dst long")
    layout = EdgeLayout.build(edges, split_rows=split_rows, shares=True)
    got = sorted(tuple(r) for r in layout.edges.select("src", "dst", "weight").collect())
    layout.release()
    assert bool(layout.hot_map) or split_rows is None
    assert got == sorted(tuple(r) for r in weighted_out_edges(edges).collect())
