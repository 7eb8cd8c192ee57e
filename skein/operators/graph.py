"""A property graph as two DataFrames, and the table operations on it.

``Graph.vertices`` has ``id`` plus attribute columns; ``Graph.edges`` has ``src``, ``dst`` plus
attribute columns.  Building a graph collapses repeated vertex rows and gives every endpoint that
has no attribute row a default, so each edge always finds both endpoints.  Topology never changes
when attributes are mapped.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.operators.degrees import vertex_ids


@dataclass(frozen=True)
class Graph:
    """Vertex and edge DataFrames of one property graph."""

    vertices: DataFrame
    edges: DataFrame

    def map_vertices(self, **cols: Column) -> "Graph":
        """New or recomputed vertex attributes; edges untouched."""
        return Graph(self.vertices.withColumns(cols), self.edges)

    def map_edges(self, **cols: Column) -> "Graph":
        """New or recomputed edge attributes; vertices untouched."""
        return Graph(self.vertices, self.edges.withColumns(cols))


def with_defaults(ids: DataFrame, attrs: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Left-join attributes onto ids; a missing attribute takes its default."""
    joined = ids.join(attrs, "id", "left")
    return joined.select("id", *[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
                                 for c in attrs.columns if c != "id"])


def build_graph(edges: DataFrame, attrs: DataFrame | None = None,
                defaults: Mapping[str, object] | None = None) -> Graph:
    """A graph from edges and partial vertex attributes.

    Vertex rows repeating an id collapse to one (an arbitrary one of them, as duplicate vertex
    rows are expected to agree); endpoints without a row get ``defaults``.
    """
    ids = vertex_ids(edges)
    if attrs is None:
        return Graph(ids, edges)
    return Graph(with_defaults(ids, attrs.dropDuplicates(["id"]), defaults or {}), edges)


def attach_source(edges: DataFrame, state: DataFrame, prefix: str = "src_") -> DataFrame:
    """Each edge with its source vertex's attributes (inner join: sources without state drop)."""
    renamed = state.select(F.col("id").alias("src"),
                           *[F.col(c).alias(prefix + c) for c in state.columns if c != "id"])
    return edges.join(renamed, "src")


def triplets(graph: Graph) -> DataFrame:
    """Every edge with both endpoints' attributes packed as structs ``src``, ``edge``, ``dst``."""
    v_cols = [c for c in graph.vertices.columns if c != "id"]
    e_cols = [c for c in graph.edges.columns if c not in ("src", "dst")]
    vs = graph.vertices.select(F.col("id").alias("_sid"), F.struct("id", *v_cols).alias("src_attr"))
    vd = graph.vertices.select(F.col("id").alias("_did"), F.struct("id", *v_cols).alias("dst_attr"))
    e = graph.edges.select("src", "dst", F.struct(*[F.col(c) for c in e_cols]).alias("edge"))
    return (e.join(vs, e["src"] == vs["_sid"]).join(vd, e["dst"] == vd["_did"])
            .select(F.col("src_attr").alias("src"), "edge", F.col("dst_attr").alias("dst")))


def filter_triplets(graph: Graph, where: Column) -> DataFrame:
    """Triplets that satisfy a predicate over ``src``, ``edge`` and ``dst``."""
    return triplets(graph).where(where)
