"""Graph operators against plain-Python implementations on seeded random graphs that include
repeated edges, self-loops, parallel links, zero weights, sinks and unreferenced vertices."""

from __future__ import annotations

import heapq
import math
import random
from collections import Counter, defaultdict, deque

import pytest

from skein.operators import degrees
from skein.operators.layout import EdgeLayout
from skein.operators.pagerank import pagerank, weighted_out_edges
from skein.operators.paths import shortest_paths
from skein.operators.traversal import hop_distances


def random_edges(seed: int, n: int = 40, m: int = 160) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
    edges += [(0, 0), (0, 0), edges[0], edges[1], (n + 5, 1)]  # self-loops, repeats, a far source
    # A hub that follows many, so small split thresholds salt it.
    edges += [(1, rng.randrange(n)) for _ in range(60)]
    return edges


def py_pagerank(edges, mode, rounds=10, a=0.85):
    out = Counter(s for s, _ in edges)
    verts = {v for e in edges for v in e}
    n = len(out) if mode == "retained" else len(verts)
    has_in = {d for _, d in edges}
    rank = {v: 1.0 / n for v in verts}
    for _ in range(rounds):
        s = defaultdict(float)
        for u, v in edges:
            s[v] += rank[u] / out[u]
        if mode == "retained":
            rank = {v: ((1 - a) / n + a * s[v]) if v in has_in else 1.0 / n for v in verts}
        else:
            rank = {v: (1 - a) / n + a * s[v] for v in verts}
    return rank


def py_hops(edges, seeds, max_hops):
    adj = defaultdict(set)
    for s, d in edges:
        adj[s].add(d)
    dist = {s: 0 for s in seeds if s in adj}
    queue = deque(dist)
    while queue:
        u = queue.popleft()
        if dist[u] == max_hops:
            continue
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist


def py_dijkstra(links, source):
    adj = defaultdict(list)
    verts = set()
    for s, d, w in links:
        verts |= {s, d}
        if w is not None:
            adj[s].append((d, w))
    dist = {v: math.inf for v in verts}
    if source not in verts:
        return dist
    dist[source] = 0.0
    heap = [(0.0, source)]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist[u]:
            continue
        for v, w in adj[u]:
            if d + w < dist[v]:
                dist[v] = d + w
                heapq.heappush(heap, (d + w, v))
    return dist


@pytest.mark.parametrize("seed", [1, 2])
def test_pagerank_matches_python(spark, seed):
    pairs = random_edges(seed)
    df = spark.createDataFrame(pairs, "src long, dst long")
    layout = EdgeLayout.build(weighted_out_edges(df), split_rows=5)
    for mode in ("retained", "formula"):
        want = py_pagerank(pairs, mode)
        got = {r.id: r.rank for r in pagerank(df, mode=mode, layout=layout, checkpoint_every=3).collect()}
        assert got.keys() == want.keys()
        assert all(got[v] == pytest.approx(want[v], rel=1e-9) for v in want), mode
    layout.release()


@pytest.mark.parametrize("seed", [3, 4])
def test_hops_match_bfs(spark, seed):
    pairs = random_edges(seed, n=60, m=90)
    df = spark.createDataFrame(pairs, "src long, dst long")
    for max_hops in (1, 3, 5):
        got = {r.id: r.distance for r in hop_distances(df, [0, 7, 999], max_hops).collect()}
        assert got == py_hops(pairs, [0, 7, 999], max_hops)


@pytest.mark.parametrize("seed", [5, 6])
def test_shortest_paths_match_dijkstra(spark, seed):
    rng = random.Random(seed)
    links = [(s, d, rng.choice([None, 0.0, round(rng.uniform(0, 9), 2)])) for s, d in random_edges(seed, 50, 150)]
    links += [(3, 4, 0.5), (3, 4, 7.0)]  # parallel links: the cheaper one counts
    df = spark.createDataFrame(links, "src long, dst long, weight double")
    for source in (0, 3, 42):
        got = {r.id: r.distance for r in shortest_paths(df, source).collect()}
        want = py_dijkstra(links, source)
        assert got.keys() == want.keys()
        assert all(got[v] == pytest.approx(want[v]) for v in want)


def test_profile_and_histogram_match_python(spark):
    rows = [(d, s) for s, d in random_edges(8)] + [(5, None), (6, None), (5, None)]
    follows = spark.createDataFrame(rows, "user_id long, follower_id long")
    edges = [(f, u) for u, f in rows if f is not None]
    out = Counter(s for s, _ in edges)
    verts = {v for e in edges for v in e}
    want = (len(edges), len(verts), len(out), len(verts) - len(out), len(verts - {d for _, d in edges}),
            len(edges) - len(set(edges)), sum(1 for s, d in edges if s == d), 3)
    assert tuple(degrees.graph_profile(follows).first()) == want
    hist = Counter(out.values())
    df = spark.createDataFrame(edges, "src long, dst long")
    assert sorted(tuple(r) for r in degrees.degree_histogram(df).collect()) == sorted(hist.items())
