"""Graph generator: determinism across partitionings, degree law, and shortest paths on it
checked against a breadth-first search in plain Python."""

from __future__ import annotations

import math
from collections import Counter, deque

from pyspark.sql import functions as F

from skein.operators.generate import lognormal_degrees, lognormal_graph
from skein.plans.generated import generated_sssp_job


def test_same_graph_at_any_partitioning(spark):
    a = Counter(tuple(r) for r in lognormal_graph(spark, 300, seed=7, partitions=2).collect())
    b = Counter(tuple(r) for r in lognormal_graph(spark, 300, seed=7, partitions=9).collect())
    assert a == b and sum(a.values()) > 0
    c = Counter(tuple(r) for r in lognormal_graph(spark, 300, seed=8, partitions=2).collect())
    assert a != c


def test_degrees_are_lognormal_and_below_n(spark):
    n = 20000
    deg = lognormal_degrees(spark, n, seed=1)
    stats = deg.agg(F.count("*").alias("n"), F.max("degree").alias("mx"),
                    F.percentile_approx("degree", 0.5).alias("med"),
                    F.avg(F.log(F.col("degree") + 1)).alias("mlog")).first()
    assert stats.n == n and stats.mx < n
    assert 48 <= stats.med <= 62  # exp(4.0) = 54.6
    assert abs(stats.mlog - 4.0) < 0.1


def test_small_n_forces_redraws_and_degrees_match_edges(spark):
    n = 100
    deg = {r.id: r.degree for r in lognormal_degrees(spark, n, seed=3).collect()}
    assert len(deg) == n and max(deg.values()) < n
    out = Counter(r.src for r in lognormal_graph(spark, n, seed=3).collect())
    assert all(out.get(v, 0) == d for v, d in deg.items())


def test_sssp_on_generated_graph_matches_bfs(spark):
    n = 100
    edges = [(r.src, r.dst) for r in lognormal_graph(spark, n).collect()]
    adj: dict[int, list[int]] = {}
    for s, d in edges:
        adj.setdefault(s, []).append(d)
    want = {v: math.inf for v in range(n)}
    want[42] = 0.0
    queue = deque([42])
    while queue:
        u = queue.popleft()
        for w in adj.get(u, []):
            if want[w] == math.inf:
                want[w] = want[u] + 1
                queue.append(w)
    got = {r.id: r.distance for r in generated_sssp_job(spark, n).collect()}
    assert got == want
