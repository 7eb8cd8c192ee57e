"""Weighted shortest paths from one source (Bellman-Ford on DataFrames).

Synchronous rounds: round k relaxes the out-links of the vertices whose distance changed in round
k - 1, using their distances from round k - 1.  After k rounds every distance is the cheapest
over paths of at most k links, so ``max_links=k`` gives the k-link answer directly.  Without a
limit the loop runs until nothing changes.

Only negative weights can make a negative cycle, which would keep the loop running.  With such
weights each vertex also keeps its predecessor on the best path found.  A reachable negative cycle
shows as a cycle of predecessors after some rounds and from then on, so the job looks for one after
8, 16, 32, ... rounds and fails instead of returning rows.

Links with a NULL weight are not links; parallel links are collapsed to the cheapest before the
loop.  Only reached vertices have a stored distance, and a round stores only those it improved; the
result gives every vertex of the graph a row, with positive infinity when it is unreachable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.degrees import vertex_ids
from skein.operators.layout import EdgeLayout
from skein.session import cut_lineage

INFINITY = float("inf")


class NegativeCycleError(RuntimeError):
    """A cycle of negative total weight is reachable from the source."""


def cheapest_links(links: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: one row per linked pair with its smallest non-NULL weight."""
    return (links.where(F.col("weight").isNotNull())
            .groupBy("src", "dst").agg(F.min("weight").alias("weight")))


class Distances:
    """The best distance of every reached vertex, kept as the rows that each round improved.

    A round stores only what it changed.  ``FAN`` tables of one level are merged into one of the next,
    so a lookup reads few tables and a row is written again only once a level.  Rows are
    ``(id, distance)`` and maybe ``via``, the vertex that the best path comes from.
    """

    FAN = 8

    def __init__(self, start: DataFrame) -> None:
        self.tables: list[tuple[int, DataFrame]] = [(0, start)]

    def add(self, improved: DataFrame) -> None:
        """Take the stored rows of a round, each with a lower distance than its vertex had."""
        self.tables.append((0, improved))
        while len(last := self.tables[-self.FAN:]) == self.FAN and last[0][0] == last[-1][0]:
            self.tables[-self.FAN:] = [(last[0][0] + 1, cut_lineage(self._best([table for _, table in last])))]

    @staticmethod
    def _best(tables: list[DataFrame]) -> DataFrame:
        rows = reduce(DataFrame.union, tables)
        via = [F.min_by("via", "distance").alias("via")] if "via" in rows.columns else []
        return rows.groupBy("id").agg(F.min("distance").alias("distance"), *via)

    def current(self) -> DataFrame:
        """One row per reached vertex."""
        return self._best([table for _, table in self.tables])


def relax_round(layout: EdgeLayout, frontier: DataFrame, known: Distances) -> DataFrame:
    """One synchronous round: the vertices whose distance drops, with the new distance.

    The vertices in ``frontier`` (those that changed last round) relax their out-links.  Candidates are
    reduced to one minimum per destination (a partial aggregation) and compared with the known distances.
    """
    traced = "via" in frontier.columns
    start = frontier.select("id", F.col("distance").alias("d"), *([F.col("id").alias("from")] if traced else []))
    cost = F.col("d") + F.col("weight")
    candidates = (layout.join_state(start).groupBy(F.col("dst").alias("id"))
                  .agg(F.min(cost).alias("cand"), *([F.min_by("from", cost).alias("cand_via")] if traced else [])))
    old = known.current().select("id", "distance")
    return (candidates.join(old, "id", "left")
            .where(F.col("distance").isNull() | (F.col("cand") < F.col("distance")))
            .select("id", F.col("cand").alias("distance"), *([F.col("cand_via").alias("via")] if traced else [])))


def has_cycle(steps: DataFrame) -> bool:
    """True if following ``via`` from some ``id`` never ends.

    Steps double in length until they would be longer than any path without a cycle.
    """
    steps = cut_lineage(steps.where(F.col("via").isNotNull()).select("id", "via"))
    length, longest = 1, steps.count()
    while length <= longest and not steps.isEmpty():
        steps = cut_lineage(steps.join(steps.select(F.col("id").alias("via"), F.col("via").alias("next")), "via")
                            .select("id", F.col("next").alias("via")))
        length *= 2
    return not steps.isEmpty()


def reached_vertices(links: DataFrame, source: int, vertices: DataFrame, max_links: int | None = None,
                     traced: bool = False) -> DataFrame:
    """``(id, distance)`` of the vertices that ``source`` reaches, itself included if it is in ``vertices``.

    With ``traced`` also ``via``, the vertex before ``id`` on a cheapest path (NULL for the source).
    """
    layout = EdgeLayout.build(cheapest_links(links))
    lowest = layout.edges.agg(F.min("weight")).first()[0] if max_links is None else None
    negative = lowest is not None and lowest < 0
    before = [F.lit(None).cast("long").alias("via")] if traced or negative else []
    frontier = cut_lineage(vertices.where(F.col("id") == F.lit(source)).select("id", F.lit(0.0).alias("distance"), *before))
    known = Distances(frontier)
    rounds, check_at = 0, 8
    while not frontier.isEmpty() and (max_links is None or rounds < max_links):
        frontier = cut_lineage(relax_round(layout, frontier, known))
        known.add(frontier)
        rounds += 1
        if negative and rounds == check_at:
            check_at *= 2
            if has_cycle(known.current()):
                layout.release()
                raise NegativeCycleError(f"a negative cycle is reachable from vertex {source}")
    layout.release()
    return known.current().select("id", "distance", *(["via"] if traced else []))


def shortest_paths(links: DataFrame, source: int, max_links: int | None = None,
                   vertices: DataFrame | None = None) -> DataFrame:
    """``(id, distance)`` for every vertex: the cheapest cost from ``source``.

    ``vertices`` defaults to every ``src`` and ``dst`` of ``links`` (whatever the weight).
    """
    if vertices is None:
        vertices = vertex_ids(links)
    return (vertices.join(reached_vertices(links, source, vertices, max_links), "id", "left")
            .select("id", F.coalesce(F.col("distance"), F.lit(INFINITY)).alias("distance")))


def cheapest_routes(links: DataFrame, source: int) -> DataFrame:
    """``(id, cost, route)``: the vertices of a cheapest path from ``source`` to each vertex it reaches.

    Every vertex starts with itself as the end of its route.  A round puts the piece known for the vertex
    before it in front, which doubles the pieces, so long routes take few rounds.
    """
    tree = reached_vertices(links, source, vertex_ids(links), traced=True)
    routes = cut_lineage(tree.select("id", F.col("distance").alias("cost"), "via", F.array("id").alias("route")))
    while not routes.where("via IS NOT NULL").isEmpty():
        front = routes.select(F.col("id").alias("via"), F.col("via").alias("before"), F.col("route").alias("front"))
        routes = cut_lineage(
            routes.where("via IS NOT NULL").join(front, "via")
            .select("id", "cost", F.col("before").alias("via"), F.concat("front", "route").alias("route"))
            .union(routes.where("via IS NULL")))
    return routes.select("id", "cost", "route")


def one_link_costs(links: DataFrame, source: int) -> DataFrame:
    """``(id, distance)`` of ``source`` and what it reaches by one link; reads only its own links."""
    own = links.where(F.col("src") == source)
    start = (links.where((F.col("src") == source) | (F.col("dst") == source)).limit(1)
             .select(F.lit(source).cast("long").alias("id"), F.lit(0.0).alias("distance")))
    direct = own.where(F.col("weight").isNotNull()).select(F.col("dst").alias("id"), F.col("weight").alias("distance"))
    return start.union(direct).groupBy("id").agg(F.min("distance").alias("distance"))


def improving_links(links: DataFrame, dist: DataFrame) -> DataFrame:
    """Links that would still lower a distance: finite d(src) and d(src) + weight < d(dst).

    ``dist`` holds ``(id, distance)`` with infinity (or no row) for unreached vertices.  Only the
    finite part of ``dist`` is joined on the source, so unreached sources drop out early.
    """
    finite = dist.where(F.col("distance") < F.lit(INFINITY))
    src_d = finite.select(F.col("id").alias("src"), F.col("distance").alias("d_src"))
    dst_d = finite.select(F.col("id").alias("dst"), F.col("distance").alias("d_dst"))
    cand = F.col("d_src") + F.col("weight")
    return (links.where(F.col("weight").isNotNull())
            .join(src_d, "src")
            .join(dst_d, "dst", "left")
            .where(cand < F.coalesce(F.col("d_dst"), F.lit(INFINITY)))
            .select("src", "dst", "weight", cand.alias("candidate")))
