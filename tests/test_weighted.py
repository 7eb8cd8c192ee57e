"""Shortest paths: worked examples, the negative-cycle error and SQL over real tables."""

from __future__ import annotations

import math

import pytest

from skein.operators.layout import EdgeLayout
from skein.operators.paths import Distances, NegativeCycleError, cheapest_routes, improving_links, relax_round, shortest_paths
from skein.operators.traversal import hop_distances
from skein.plans import weighted
from skein.session import cut_lineage
from tests.compare import assert_same_rows, duck


def links_of(spark, rows):
    return spark.createDataFrame(rows, "src long, dst long, weight double")


def dist(df):
    return {r.id: r.distance for r in df.collect()}


def test_example_with_parallel_links_and_self_loop(spark):
    rows = [(7, 8, 4.0), (7, 9, 1.5), (9, 8, 2.0), (8, 7, 1.0), (10, 7, 0.5), (9, 9, 0.0), (7, 8, 9.0)]
    assert dist(shortest_paths(links_of(spark, rows), 7)) == {7: 0.0, 8: 3.5, 9: 1.5, 10: math.inf}


def test_fixture_graph_and_null_weights(spark):
    rows = [(1, 2, 5.0), (1, 3, 1.0), (3, 2, 1.0), (4, 1, 1.0), (1, 5, None)]
    got = dist(shortest_paths(links_of(spark, rows), 1))
    assert got == {1: 0.0, 2: 2.0, 3: 1.0, 4: math.inf, 5: math.inf}


def test_negative_cycle_fails(spark):
    with pytest.raises(NegativeCycleError):
        shortest_paths(links_of(spark, [(1, 2, 1.0), (2, 1, -2.0)]), 1).collect()


def test_small_negative_cycle_in_a_large_graph_fails_early(spark):
    spokes = spark.range(3, 10_000).selectExpr("1L AS src", "id AS dst", "1D AS weight")
    cycle = links_of(spark, [(1, 2, 1.0), (2, 3, -2.0), (3, 2, 1.5)])
    with pytest.raises(NegativeCycleError):
        shortest_paths(spokes.union(cycle), 1)


def test_negative_weights_without_negative_cycle(spark):
    rows = [(i, i + 1, -1.0) for i in range(12)] + [(12, 5, 7.0)]
    assert dist(shortest_paths(links_of(spark, rows), 0)) == {i: -float(i) for i in range(13)}


def test_link_limit_and_missing_source(spark):
    chain = [(1, 2, 1.0), (2, 3, 1.0), (3, 4, 1.0), (4, 5, 1.0), (1, 5, 10.0)]
    got = dist(shortest_paths(links_of(spark, chain), 1, max_links=3))
    assert got[4] == 3.0 and got[5] == 10.0
    assert set(dist(shortest_paths(links_of(spark, chain), 99)).values()) == {math.inf}


def test_unit_weights_agree_with_hops(spark, sf001):
    from pyspark.sql import functions as F

    from skein.operators.traversal import counted_seeds
    from skein.sources.tables import follow_edges
    edges = follow_edges(spark, sf001)
    hops = {r.id: r.distance for r in hop_distances(edges, [1, 14701391], 5).collect()}
    seeds = [r.id for r in counted_seeds(edges, [1, 14701391]).collect()]
    assert seeds
    unit = edges.withColumn("weight", F.lit(1.0))
    best: dict[int, float] = {}
    for s in seeds:
        for v, d in dist(shortest_paths(unit, s)).items():
            best[v] = min(best.get(v, math.inf), d)
    assert hops == {v: int(d) for v, d in best.items() if d <= 5}


def test_improving_links_filter(spark):
    rows = [(1, 2, 5.0), (1, 3, 1.0), (3, 2, 1.0), (2, 4, 1.0)]
    links = links_of(spark, rows)
    d1 = shortest_paths(links, 1, max_links=1)
    got = sorted(tuple(r) for r in improving_links(links, d1).collect())
    assert got == [(2, 4, 1.0, 6.0), (3, 2, 1.0, 2.0)]


CASES = [
    (weighted.weighted_shortest_paths, weighted.WEIGHTED_SHORTEST_PATHS_SQL),
    (weighted.shortest_paths_within_k_links, weighted.SHORTEST_PATHS_WITHIN_K_LINKS_SQL),
    (weighted.improving_links_after_one_round, weighted.IMPROVING_LINKS_AFTER_ONE_ROUND_SQL),
    (weighted.seed_state, weighted.SEED_STATE_SQL),
    (weighted.min_weight_by_source, weighted.MIN_WEIGHT_BY_SOURCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables), duck(tables, sql), digits=9)


def test_a_round_stores_only_what_it_improved(spark):
    """A star of 3,000 vertices with a short chain behind it: later rounds change one vertex each."""
    star = [(0, i, 1.0) for i in range(1, 3_001)]
    chain = [(i, i + 1, 0.25) for i in range(5_000, 5_012)]
    layout = EdgeLayout.build(links_of(spark, star + chain + [(1, 5_000, 1.0), (5_001, 2, -0.0)]))
    frontier = cut_lineage(spark.createDataFrame([(0, 0.0)], "id long, distance double"))
    known, sizes = Distances(frontier), []
    for _ in range(12):
        frontier = cut_lineage(relax_round(layout, frontier, known))
        known.add(frontier)
        sizes.append(frontier.count())
    layout.release()
    assert sizes == [3_000] + [1] * 11
    assert known.current().count() == 3_012 and len(known.tables) < 8


def test_route_example(spark):
    links = links_of(spark, [(42, 8, 4.0), (42, 9, 1.5), (9, 8, 2.0), (7, 8, 0.5), (8, 42, 0.0), (9, 9, 0.0), (42, 5, None)])
    got = {r.id: (r.cost, r.route) for r in cheapest_routes(links, 42).collect()}
    assert got == {42: (0.0, [42]), 8: (3.5, [42, 9, 8]), 9: (1.5, [42, 9])}
    assert cheapest_routes(links, 1).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_routes_add_up_to_the_least_cost(spark, request, folder):
    tables = request.getfixturevalue(folder)
    least = {r[0]: r[1] for r in duck(tables, weighted.WEIGHTED_SHORTEST_PATHS_SQL).rows if r[1] < math.inf}
    links = {(a, b): w for a, b, w in duck(tables, "SELECT src, dst, min(weight) FROM weighted_links WHERE isfinite(weight) GROUP BY ALL").rows}
    routes = {r.id: r for r in weighted.cheapest_routes(spark, tables).collect()}
    assert set(routes) == set(least)
    for i, r in routes.items():
        assert r.route[0] == 42 and r.route[-1] == i and len(set(r.route)) == len(r.route)
        assert math.isclose(sum(links[step] for step in zip(r.route, r.route[1:])), r.cost, abs_tol=1e-6)
        assert math.isclose(r.cost, least[i], abs_tol=1e-6)
