"""k-means: the worked example, SQL for the pairing, assignment and step, and training checked
against a direct NumPy implementation of the same loop."""

from __future__ import annotations

import numpy as np
import pytest

from skein.operators import clustering as km
from skein.plans import clustering as kp
from tests.compare import assert_same_rows, duck


def test_step_example(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 4.0), (3, 6.0, 0.0), (4, 6.0, 4.0), (5, 20.0, 20.0),
                                 (6, None, 1.0)], "point_id long, x double, y double")
    cents = [km.Centroid(0, 1.0, 1.0), km.Centroid(1, 5.0, 1.0), km.Centroid(2, 50.0, 50.0)]
    new, counts = km.step(pts, cents)
    assert [(c.cluster, c.x, c.y) for c in new] == [(0, 0.0, 2.0), (1, pytest.approx(32 / 3), 8.0), (2, 50.0, 50.0)]
    assert counts == {0: 2, 1: 3, 2: 0}


def test_ties_go_to_smaller_cluster(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0)], "point_id long, x double, y double")
    cents = [km.Centroid(3, 1.0, 0.0), km.Centroid(1, -1.0, 0.0)]
    assert km.assign(pts, cents).first().cluster == 1


CASES = [
    (kp.kmeans_candidates, kp.KMEANS_CANDIDATES_SQL),
    (kp.kmeans_assign_points, kp.KMEANS_ASSIGN_POINTS_SQL),
    (kp.kmeans_step, kp.KMEANS_STEP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables), duck(tables, sql))


def _numpy_train(xy, cents, max_steps=50):
    ids = np.array([c[0] for c in cents])
    c = np.array([[c[1], c[2]] for c in cents], dtype=float)
    prev = None
    steps = 0
    while steps < max_steps:
        d = ((xy[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        best = np.array([min(range(len(ids)), key=lambda j: (row[j], ids[j])) for row in d])
        steps += 1
        counts = np.bincount(best, minlength=len(ids))
        newc = c.copy()
        for j in range(len(ids)):
            if counts[j]:
                newc[j] = xy[best == j].mean(axis=0)
        done = prev is not None and np.array_equal(prev, best)
        prev, c = best, newc
        if done:
            break
    return {int(ids[j]): (c[j][0], c[j][1], int(counts[j])) for j in range(len(ids))}, steps


def test_train_matches_numpy(spark, sf001):
    pts = duck(sf001, "SELECT x, y FROM points WHERE x IS NOT NULL AND y IS NOT NULL").rows
    cents = duck(sf001, "SELECT cluster, x, y FROM centroids ORDER BY cluster").rows
    want, steps = _numpy_train(np.array(pts, dtype=float), cents)
    got = kp.kmeans_train(spark, sf001).collect()
    assert {r.rounds for r in got} == {steps}
    for r in got:
        x, y, n = want[r.cluster]
        assert r.n_points == n and r.x == pytest.approx(x, rel=1e-9) and r.y == pytest.approx(y, rel=1e-9)


def test_many_centroids(spark):
    cents = [km.Centroid(i, float(i), 0.0) for i in range(1_500)]
    points = spark.range(1_500).selectExpr("id AS point_id", "id + 0.25D AS x", "1D AS y")
    assert km.assign(points, cents).where("cluster != point_id").isEmpty()


def test_many_centroids_match_brute_force_and_points_meet_few(spark):
    rng = np.random.default_rng(11)
    xy = np.vstack([rng.normal(size=(3_000, 2)) * 30, rng.integers(-5, 5, (500, 2)), [[1e6, -1e6], [0, 0]]]).astype(float)
    centres = np.vstack([rng.normal(size=(1_400, 2)) * 30, rng.integers(-5, 5, (100, 2))])
    cents = [km.Centroid(i, float(x), float(y)) for i, (x, y) in enumerate(centres)]
    points = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(xy)] + [(9_000, float("nan"), 1.0), (9_001, None, 1.0)],
                                   "point_id long, x double, y double")
    got = {r.point_id: r.cluster for r in km.assign(points, cents).collect()}
    # Repeated centroids tie; argmin takes the first, which has the smallest cluster id.
    want = (((xy[:, None] - centres) ** 2).sum(2)).argmin(1)
    assert got == dict(enumerate(want.tolist())) | {9_000: 0}
    near = xy[:3_000]
    box = km.Box(*near.min(0), *(near.max(0) - near.min(0)))
    lists = km.reachable(cents, box, 39)
    cells = np.minimum((near - near.min(0)) / (near.max(0) - near.min(0)) * 39, 38).astype(int) @ [39, 1]
    assert np.mean([len(lists[c]) for c in cells]) < 60
