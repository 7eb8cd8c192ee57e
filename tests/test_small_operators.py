"""Sinks, staging, line styles, ordering and vertex defaults on small hand-made rows."""

from __future__ import annotations

import os
from skein.operators.degrees import with_out_degree


def test_out_degree_defaults_to_zero(spark):
    vertices = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    edges = spark.createDataFrame([(1, 2), (1, 3), (1, 3), (3, 3)], "src long, dst long")
    assert sorted(tuple(r) for r in with_out_degree(vertices, edges).collect()) == [(1, 3), (2, 0), (3, 1)]
