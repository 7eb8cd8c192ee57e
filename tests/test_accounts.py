"""Account queries against SQL or plain Python over the same tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from skein.operators import components
from skein.operators.relational import quartiles_by
from skein.operators.skew import join_in_place
from skein.plans import accounts, measurements
from tests.compare import assert_same_rows, duck
from tests.test_plans import plan_of

CASES = [
    (accounts.in_degree_histogram, accounts.IN_DEGREE_HISTOGRAM_SQL),
    (accounts.follower_growth_daily, accounts.FOLLOWER_GROWTH_DAILY_SQL),
    (accounts.follow_bursts, accounts.FOLLOW_BURSTS_SQL),
    (measurements.measurement_spikes, measurements.MEASUREMENT_SPIKES_SQL),
    (accounts.who_to_follow, accounts.WHO_TO_FOLLOW_SQL),
    (accounts.triangle_count, accounts.TRIANGLE_COUNT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables), duck(tables, sql))


def test_components_match_plain_search(spark, odd):
    follows = duck(odd, "SELECT user_id, follower_id FROM follow_edges").rows
    least: dict[int, int] = {}

    def find(x):
        while least.setdefault(x, x) != x:
            least[x] = x = least[least[x]]
        return x

    for user, follower in follows:
        a, b = find(user), find(follower if follower is not None else user)
        least[max(a, b)] = min(a, b)
    got = {r.id: r.component for r in accounts.account_components(spark, odd).collect()}
    assert got == {v: find(v) for v in list(least)}


def test_links_of_a_hub_stay_in_place(spark, monkeypatch):
    """Everyone hangs together with account 1, whose links must not meet in one task."""
    hot = []

    def watched(big, small, key, keys, *args, **more):
        hot.extend(r.hot_key for r in keys.collect())
        return join_in_place(big, small, key, keys, *args, **more)

    monkeypatch.setattr(components, "join_in_place", watched)
    links = spark.range(2, 2000).selectExpr("id AS a", "1L AS b").union(spark.createDataFrame([(5000, 5001), (5001, 5002)], "a long, b long"))
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert 1 in hot and got == {**{v: 1 for v in range(2, 2000)}, 5001: 5000, 5002: 5000}


def test_joint_attributes(spark, sf001):
    rows = accounts.account_graph_attributes(spark, sf001).collect()
    want = duck(sf001, """SELECT count(*) FROM (SELECT user_id FROM follow_edges UNION SELECT follower_id FROM follow_edges
                          WHERE follower_id IS NOT NULL UNION SELECT src FROM weighted_links UNION SELECT dst FROM weighted_links)""").rows
    follows = duck(sf001, "SELECT count(*) FROM follow_edges WHERE follower_id IS NOT NULL").rows[0][0]
    assert len(rows) == len({r.id for r in rows}) == want[0][0]
    assert sum(r.n_follows for r in rows) == sum(r.n_followers for r in rows) == follows
    assert all(r["rank"] is not None and r.cost is not None for r in rows)
    assert {r.hops for r in rows if r.id == 1} == {0} and {r.cost for r in rows if r.id == 42} == {0.0}


def test_quartiles_match_sorting(spark):
    """Few and many values a key, ties, and one key with most of the rows."""
    rng = random.Random(3)
    rows = [(key, float(rng.randrange(spread))) for key, n, spread in
            [(1, 1, 9), (2, 2, 9), (3, 3, 9), (4, 5, 2), (5, 5000, 10**6), (6, 400, 3), (7, 101, 10**6)] for _ in range(n)]
    rows += [(8, None), (5, None)]
    values = {k: sorted(v for key, v in rows if key == k and v is not None) for k in range(1, 8)}
    got = {r.key: (r.q1, r.q3) for r in quartiles_by(spark.createDataFrame(rows, "key int, value double"), "key", "value").collect()}
    assert got == {k: (v[(len(v) + 3) // 4 - 1], v[(3 * len(v) + 3) // 4 - 1]) for k, v in values.items()}


def test_suggestions_send_lists_not_a_row_per_candidate(spark, sf001):
    shuffles = [line for line in plan_of(accounts.who_to_follow(spark, sf001)).splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("candidate" in line for line in shuffles)


@pytest.mark.parametrize("task_rows", [3, 1_000_000])
def test_common_follows_of_busy_accounts_and_wide_ids(spark, task_rows):
    ids = [-(2**63), -(2**40) - 1, -1, 0, 1, 2**31, 2**32 - 1, 2**32, 2**40 + 7, 2**63 - 1]
    pairs = {(a, b) for i, a in enumerate(ids) for j, b in enumerate(ids) if i != j and (i * j + i) % 3 != 1}
    want = Counter((a, c) for a, b in pairs for b2, c in pairs if b == b2 and a != c and (a, c) not in pairs)
    got = accounts.common_follows(spark.createDataFrame(sorted(pairs), "src long, dst long"), task_rows)
    assert want and {(r.id, r.candidate): r.n_common for r in got.collect()} == want


def test_long_lists_are_cut(spark):
    lists = accounts.packed_lists(spark.range(1, 101).selectExpr("0L AS src", "id AS dst"), longest=10).collect()
    assert max(len(r.lows) for r in lists) < 40 and sum(len(r.lows) for r in lists) == 100
