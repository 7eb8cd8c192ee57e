"""Physical plans: pruned scans, partial aggregation, the chosen join strategies, top-k without a
full sort, and no Python evaluation in the core queries."""

from __future__ import annotations

import pytest

from skein.plans import follow_graph, traversals


def plan_of(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_histogram_reads_one_column_and_aggregates_partially(spark, sf001):
    plan = plan_of(follow_graph.degree_histogram(spark, sf001))
    assert "ReadSchema: struct<follower_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(follower_id)]" in plan
    assert plan.count("partial_count") >= 2


def test_top_k_uses_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(follow_graph.top_k_out_degree(spark, sf001))


def test_employee_join_broadcasts_departments(spark, sf001):
    from skein.plans.departments import _matched, tagged_inputs
    from skein.sources.tables import table_path
    df = _matched(tagged_inputs(spark, table_path(sf001, "employees"), table_path(sf001, "departments")))
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("query", [follow_graph.degree_histogram, follow_graph.graph_profile,
                                   follow_graph.edge_triplets, follow_graph.vertex_count,
                                   traversals.hop_distance_distribution])
def test_core_queries_stay_in_the_jvm(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_layout_join_shuffles_only_the_state(spark, sf001):
    from pyspark.sql import functions as F

    from skein.operators.layout import EdgeLayout
    from skein.sources.tables import follow_edges
    layout = EdgeLayout.build(follow_edges(spark, sf001))
    state = spark.range(0, 100_000).select(F.col("id"), F.lit(1.0).alias("rank"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(layout.join_state(state))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        layout.release()
    assert "SortMergeJoin" in plan
    # The bucketed edge scan feeds the join directly: the only exchange is the state's.
    assert "Bucketed: true" in plan
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_messages_that_ignore_the_destination_join_edges_once(spark, sf001):
    from pyspark.sql import functions as F

    from skein.operators.layout import EdgeLayout
    from skein.operators.pregel import messages_along_edges, messages_from_sources
    from skein.sources.tables import follow_edges
    layout = EdgeLayout.build(follow_edges(spark, sf001))
    state = spark.range(0, 100).select("id", F.lit(1.0).alias("attr"), (F.col("id") % 2 == 0).alias("fresh"))
    joins = [plan_of(f(layout, state, [], lambda s, e, d: s, F.sum, "either")).count("Left keys [1]: [dst")
             for f in (messages_from_sources, messages_along_edges)]
    layout.release()
    assert joins == [0, 1]


def test_message_passing_shuffles_messages_but_not_the_state(spark):
    from pyspark.sql import functions as F

    from skein.operators.layout import EdgeLayout
    from skein.operators.pregel import messages_from_sources, stored_state
    layout = EdgeLayout.build(spark.range(1000).selectExpr("id % 500 AS src", "id % 7 AS dst"))
    rows = spark.range(0, 1000).select("id", F.lit(1.0).alias("attr"), F.lit(True).alias("fresh"))
    state = spark.table(stored_state(rows, layout.partitions))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(state.join(messages_from_sources(layout, state, [], lambda s, e, d: s, F.sum, "either"), "id", "left"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        layout.release()
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_account_attributes_meet_in_one_grouping(spark, sf001):
    from skein.plans import accounts
    assert "FullOuter" not in plan_of(accounts.account_graph_attributes(spark, sf001))


def test_triangles_send_lists_instead_of_pairs(spark, sf001):
    """A row for every pair to try would be joined on both of its accounts."""
    from skein.plans import accounts
    plan = plan_of(accounts.triangle_count(spark, sf001))
    assert "Left keys [1]" in plan and "Left keys [2]" not in plan


def test_profile_is_dealt_to_more_tasks_as_the_table_grows(spark, monkeypatch):
    from skein import session
    from skein.operators.degrees import graph_profile
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    plan = plan_of(graph_profile(spark.range(1000).selectExpr("id AS user_id", "id % 7 AS follower_id")))
    assert ", 50), REPARTITION_BY_NUM" in plan


def test_follower_growth_is_dealt_to_more_tasks_as_the_table_grows(spark, monkeypatch, scratch):
    from skein import session
    from skein.plans import accounts
    spark.range(1000).selectExpr("id AS user_id", "id % 7 AS follower_id", "timestamp_seconds(id) AS followed_at").write.parquet(
        f"{scratch}/follow_edges.parquet")
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    assert plan_of(accounts.follower_growth_daily(spark, scratch)).count(", 50), REPARTITION_BY_NUM") == 3
