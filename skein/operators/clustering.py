"""k-means on DataFrames: candidate pairing, nearest-centroid assignment, one update step and
training to convergence.

The driver holds the centroids and sends them along as one broadcast row: no shuffle of points, and
the same compiled code in every step.  The row also holds a grid over the points, with about as many
cells as there are centroids; each cell lists those that can be nearest to a point in it.  So a point
meets only a few centroids, however many there are, and the result is exact.  Each step then aggregates sums and counts per cluster (a partial aggregation with one row
per cluster per partition), and only the new centroids return to the driver for the next step.

Distances are squared Euclidean.  Ties go to the smaller cluster id (the distance/cluster pair is
compared as a struct).  Points with a NULL coordinate are left out; points with equal
coordinates count separately; a cluster that receives no point keeps its coordinates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.arithmetic import squared_distance


@dataclass(frozen=True)
class Centroid:
    """One cluster centre."""

    cluster: int
    x: float
    y: float


def collect_centroids(centroids: DataFrame) -> list[Centroid]:
    """The centroid rows in the order of their clusters."""
    rows = centroids.select("cluster", "x", "y").orderBy("cluster").collect()
    return [Centroid(int(r.cluster), float(r.x), float(r.y)) for r in rows]


def usable_points(points: DataFrame) -> DataFrame:
    """Points with both coordinates present."""
    return points.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def with_centroids(points: DataFrame, cents: list[Centroid], column: str = "cents") -> DataFrame:
    """``points`` with all centroids as an array of structs in every row."""
    row = points.sparkSession.createDataFrame([([(c.cluster, c.x, c.y) for c in cents],)],
                                              f"{column} array<struct<cluster:int,x:double,y:double>>")
    return points.crossJoin(F.broadcast(row))


@dataclass(frozen=True)
class Box:
    """The least rectangle that holds all points with finite coordinates."""

    x: float
    y: float
    width: float
    height: float

    @classmethod
    def of(cls, points: DataFrame) -> "Box":
        finite = lambda c: F.when(~F.isnan(c) & (F.abs(c) < float("inf")), F.col(c))
        low_x, high_x, low_y, high_y = points.agg(*(f(finite(c)) for c in ("x", "y") for f in (F.min, F.max))).first()
        if low_x is None or low_y is None:
            return cls(0.0, 0.0, 1.0, 1.0)
        return cls(low_x, low_y, (high_x - low_x) or 1.0, (high_y - low_y) or 1.0)


def reachable(cents: list[Centroid], box: Box, side: int) -> list[list[int]]:
    """Per cell of a grid of ``side`` by ``side`` over ``box``: the places of centroids nearest to some point.

    A centroid is listed unless another one is closer to the whole cell than it is to any of its
    points.  One more list, for points outside the grid, holds all centroids.
    """
    x, y = np.array([c.x for c in cents]), np.array([c.y for c in cents])

    def gaps(at: np.ndarray, start: float, length: float) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest distance of each centroid to each strip of the grid along one axis."""
        step = length / side
        # A little wider than the strip, as rounding may put a point next door.
        low = start + step * (np.arange(side)[:, None] - 1e-6)
        high = low + step * (1 + 2e-6)
        return np.maximum(np.maximum(low - at, at - high), 0), np.maximum(np.abs(at - low), np.abs(at - high))

    (near_x, far_x), (near_y, far_y) = gaps(x, box.x, box.width), gaps(y, box.y, box.height)
    lists = []
    for i in range(side):
        least = near_x[i] ** 2 + near_y**2
        surely = (far_x[i] ** 2 + far_y**2).min(1, keepdims=True)
        lists += [np.flatnonzero(row).tolist() for row in ~(least > surely * (1 + 1e-9))]
    return [*lists, list(range(len(cents)))]


def _distance(c: Column) -> Column:
    return squared_distance(F.col("x"), F.col("y"), c["x"], c["y"])


def candidates(points: DataFrame, cents: list[Centroid]) -> DataFrame:
    """``(point_id, x, y, candidates)``: each point with every centroid and its distance."""
    cand = F.transform("cents", lambda c: F.struct(c["cluster"].alias("cluster"), _distance(c).alias("distance"),
                                                   c["x"].alias("cx"), c["y"].alias("cy")))
    return with_centroids(usable_points(points), cents).select("point_id", "x", "y", cand.alias("candidates"))


def _nearest(box: Box, side: int) -> Column:
    """``struct(distance, cluster)`` of the centroid nearest to ``(x, y)``, among those its cell lists.

    Structs compare field by field, so the least one has the smallest distance and, among equal
    distances, the smallest cluster id.
    """

    def strip(at: str, start: float, length: float) -> Column:
        return F.least(F.floor((F.col(at) - start) / length * side), F.lit(side - 1))

    def measured(place: Column) -> Column:
        own = F.col("_cents")[place]
        return F.struct(_distance(own).alias("distance"), own["cluster"].alias("cluster"))

    inside = F.col("x").between(box.x, box.x + box.width) & F.col("y").between(box.y, box.y + box.height)
    cell = F.when(inside, strip("x", box.x, box.width) * side + strip("y", box.y, box.height)).otherwise(side * side)
    return F.array_min(F.transform(F.col("_cells")[cell.cast("int")], measured))


@dataclass(frozen=True)
class Grid:
    """The grid in which points look for their nearest of ``side * side`` centroids or so."""

    box: Box
    side: int
    nearest: Column

    @classmethod
    def over(cls, points: DataFrame, n_centroids: int) -> "Grid":
        box, side = Box.of(points), max(1, round(n_centroids**0.5))
        return cls(box, side, _nearest(box, side))

    def find(self, points: DataFrame, cents: list[Centroid], column: str = "nearest") -> DataFrame:
        """``points`` with ``struct(distance, cluster)`` of their nearest centroid."""
        row = points.sparkSession.createDataFrame(
            [([(c.cluster, c.x, c.y) for c in cents], reachable(cents, self.box, self.side))],
            "_cents array<struct<cluster:int,x:double,y:double>>, _cells array<array<int>>", verifySchema=False)
        return points.crossJoin(F.broadcast(row)).select(*points.columns, self.nearest.alias(column))


def assign(points: DataFrame, cents: list[Centroid]) -> DataFrame:
    """``(point_id, cluster, distance)``: each usable point's nearest centroid."""
    points = usable_points(points)
    return (Grid.over(points, len(cents)).find(points, cents)
            .select("point_id", F.col("nearest.cluster").alias("cluster"), F.col("nearest.distance").alias("distance")))


def _cluster_stats(points: DataFrame, cents: list[Centroid], grid: Grid) -> list:
    """Per cluster under ``cents``: point count, mean x and y."""
    if not cents:
        raise ValueError("k-means needs at least one centroid")
    return (grid.find(points, cents).select(F.col("nearest.cluster").alias("cluster"), "x", "y")
            .groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"))
            .collect())


def _same_assignment(points: DataFrame, cents: list[Centroid], previous: list[Centroid], grid: Grid) -> bool:
    """True if every point has the same nearest centroid in both lists."""
    both = grid.find(grid.find(points, cents), previous, "before")
    return both.where(F.col("nearest.cluster") != F.col("before.cluster")).isEmpty()


def _moved(cents: list[Centroid], stats: list) -> tuple[list[Centroid], dict[int, int]]:
    by = {r.cluster: r for r in stats}
    new = [Centroid(c.cluster, by[c.cluster].mx, by[c.cluster].my) if c.cluster in by else c for c in cents]
    counts = {c.cluster: (by[c.cluster].n if c.cluster in by else 0) for c in cents}
    return new, counts


def step(points: DataFrame, cents: list[Centroid]) -> tuple[list[Centroid], dict[int, int]]:
    """One Lloyd step: new centroids (means of their points) and the point count per cluster."""
    points = usable_points(points)
    return _moved(cents, _cluster_stats(points, cents, Grid.over(points, len(cents))))


def train(points: DataFrame, cents: list[Centroid], max_steps: int = 50):
    """Repeat steps until a step assigns every point as the step before did, or ``max_steps``.

    Returns the final centroids, their point counts and the number of steps run.
    """
    previous: list[Centroid] | None = None
    counts: dict[int, int] = {}
    steps = 0
    # Every step reads the same points: keep the usable coordinates cached while training.
    points = usable_points(points).select("x", "y").persist()
    grid = Grid.over(points, len(cents))
    while steps < max_steps:
        before = counts
        new, counts = _moved(cents, _cluster_stats(points, cents, grid))
        steps += 1
        # Points can only have stayed where they were if no cluster's count has changed.
        unchanged = previous is not None and counts == before and _same_assignment(points, cents, previous, grid)
        previous, cents = cents, new
        if unchanged:
            break
    points.unpersist()
    return cents, counts, steps


def as_table(spark, cents: list[Centroid], counts: dict[int, int], rounds: int | None = None) -> DataFrame:
    """Centroids, their point counts and (optionally) the steps run, as a small DataFrame."""
    rows = [(c.cluster, c.x, c.y, int(counts.get(c.cluster, 0))) + ((rounds,) if rounds is not None else ())
            for c in cents]
    schema = "cluster int, x double, y double, n_points bigint" + (", rounds int" if rounds is not None else "")
    return spark.createDataFrame(rows, schema)
