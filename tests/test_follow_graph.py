"""Follow-graph queries against SQL over the same tables, on clean and odd data."""

from __future__ import annotations

import pytest

from skein.plans import follow_graph as fg
from tests.compare import assert_same_rows, duck

CASES = [
    (fg.degree_histogram, fg.DEGREE_HISTOGRAM_SQL, False),
    (fg.degree_histogram_partial_counts, fg.DEGREE_HISTOGRAM_SQL, False),
    (fg.degree_histogram_sorted_report, fg.DEGREE_HISTOGRAM_SORTED_REPORT_SQL, True),
    (fg.format_histogram_lines, fg.FORMAT_HISTOGRAM_LINES_SQL, False),
    (fg.degree_histogram_invariants, fg.DEGREE_HISTOGRAM_INVARIANTS_SQL, False),
    (fg.out_degrees, fg.OUT_DEGREES_SQL, False),
    (fg.top_k_out_degree, fg.TOP_K_OUT_DEGREE_SQL, True),
    (fg.adjacency_lists, fg.ADJACENCY_LISTS_SQL, False),
    (fg.vertex_set, fg.VERTEX_SET_SQL, False),
    (fg.vertex_count, fg.VERTEX_COUNT_SQL, False),
    (fg.source_count, fg.SOURCE_COUNT_SQL, False),
    (fg.graph_vertices_with_defaults, fg.GRAPH_VERTICES_WITH_DEFAULTS_SQL, False),
    (fg.edges_with_source_degree, fg.EDGES_WITH_SOURCE_DEGREE_SQL, False),
    (fg.edge_triplets, fg.EDGE_TRIPLETS_SQL, False),
    (fg.graph_profile, fg.GRAPH_PROFILE_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, query, sql, ordered):
    tables = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables), duck(tables, sql), digits=9, ordered=ordered)


def test_histogram_laws_hold(spark, odd):
    row = fg.degree_histogram_invariants(spark, odd).first()
    assert row.ok and row.hist_edges == row.n_edges


def test_partial_counts_do_not_depend_on_partitioning(spark, sf001):
    from skein.operators.degrees import histogram_of
    from skein.operators.relational import merge_counts, partial_counts
    from skein.sources.tables import follow_edges
    edges = follow_edges(spark, sf001)
    want = sorted(fg.degree_histogram(spark, sf001).collect())
    for n in (1, 3, 17):
        per = merge_counts(partial_counts(edges.repartition(n), "src"), "src", alias="degree")
        assert sorted(histogram_of(per).collect()) == want


def test_approx_vertex_count_within_bound(spark, sf01):
    exact = fg.vertex_count(spark, sf01).first()[0]
    approx = fg.approx_vertex_count(spark, sf01).first()[0]
    assert abs(approx - exact) <= 0.05 * exact


def test_histogram_example_from_definition(spark):
    # Lines (user, follower): 20,10 30,10 30,20 40,30 40,30 10,40 50,40 30,60.
    from skein.operators.degrees import degree_histogram
    edges = spark.createDataFrame(
        [(10, 20), (10, 30), (20, 30), (30, 40), (30, 40), (40, 10), (40, 50), (60, 30)], "src long, dst long")
    assert sorted(degree_histogram(edges).collect()) == [(1, 2), (2, 3)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flat_map_out_degrees_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(fg.flat_map_user_function(spark, tables), duck(tables, fg.OUT_DEGREES_SQL))


def test_approx_vertex_count_ignores_order_and_partitioning(spark, sf01):
    from pyspark.sql import functions as F

    from skein.operators.degrees import approx_vertex_count
    from skein.sources.tables import read_table
    raw = read_table(spark, sf01, "follow_edges")
    cols = ("user_id", "follower_id")
    base = approx_vertex_count(raw, cols).first()[0]
    for n in (1, 7, 13):
        shuffled = raw.repartition(n).orderBy(F.rand(n))
        assert approx_vertex_count(shuffled, cols).first()[0] == base
