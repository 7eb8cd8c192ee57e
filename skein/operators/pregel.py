"""User-defined iterative message passing (the Pregel model) on DataFrames.

A graph is a vertex table ``(id, attr)`` and an edge table ``(src, dst, ...)``.  The caller gives
three column-level callbacks, so every step stays a native Spark expression:

* ``update(attr, msg) -> Column``: the new attribute of a vertex that received ``msg``;
* ``send(src, edge, dst) -> Column``: the message an edge sends to its destination, or NULL for
  none.  ``src`` and ``dst`` are the endpoint attributes, ``edge`` a struct of the edge columns;
* ``merge(Column) -> Column``: an aggregate that combines the messages for one vertex and skips NULLs
  (``F.sum``, ``F.min``, ...), so messages are combined inside each partition before the shuffle.

Semantics: ``update`` first runs on every vertex with ``initial_msg``.  Each round then sends along
the active edges, merges per destination and updates only the vertices that received a message.
After the first round an edge is active when its source (``active="out"``) or either endpoint
(``active="either"``) received a message in the round before.  The loop ends when no message is
sent or after ``max_iter`` rounds.  State is stored every round.

Callbacks are ordinary expressions, and the optimizer may evaluate them on rows that a later
filter or join would drop (a ``msg IS NOT NULL`` filter is pushed below the join, for instance).
Guard divisions with ``F.try_divide`` rather than relying on the graph's shape.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.operators.layout import EdgeLayout
from skein.session import cut_lineage, scratch_table


Send = Callable[[Column, Column, Column], Column]
Merge = Callable[[Column], Column]


def stored_state(state: DataFrame, partitions: int) -> str:
    """Name of a new table with ``state``, bucketed on ``id`` as the edges are on their source.

    A round then joins it with the merged messages, and with the edges unless some sources are split,
    without shuffling it.
    """
    name = scratch_table(state.sparkSession, "vertex_state")
    state.write.bucketBy(partitions, "id").saveAsTable(name)
    return name


def _sources(state: DataFrame) -> DataFrame:
    return state.select("id", F.col("attr").alias("src_attr"), F.col("fresh").alias("src_fresh"))


def _edge(edge_cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in edge_cols]) if edge_cols else F.struct(F.lit(None).alias("_"))


def messages_from_sources(layout: EdgeLayout, state: DataFrame, edge_cols: list[str], send: Send, merge: Merge,
                          active: str) -> DataFrame:
    """``(id, whole, news)``: the merged messages of all sources, and of those updated last round.

    For sends that ignore the destination.  Whether a destination was updated itself decides only
    which of the two it takes, so no edge has to meet its destination's state.
    """
    trip = layout.join_state(_sources(state if active == "either" else state.where("fresh")))
    msg = send(F.col("src_attr"), _edge(edge_cols), F.lit(None))
    sent = trip.select(F.col("dst").alias("id"), msg.alias("msg"), "src_fresh").where(F.col("msg").isNotNull())
    news = merge(F.when(F.col("src_fresh"), F.col("msg")))
    return sent.groupBy("id").agg((merge(F.col("msg")) if active == "either" else news).alias("whole"), news.alias("news"))


def messages_along_edges(layout: EdgeLayout, state: DataFrame, edge_cols: list[str], send: Send, merge: Merge,
                         active: str) -> DataFrame:
    """``(id, whole, news)``, both the merged messages of the active edges, for sends that use both ends."""
    ends = state.select(F.col("id").alias("dst"), F.col("attr").alias("dst_attr"), F.col("fresh").alias("dst_fresh"))
    trip = layout.join_state(_sources(state)).join(ends, "dst", "left")
    live = F.col("src_fresh") if active == "out" else F.col("src_fresh") | F.coalesce("dst_fresh", F.lit(False))
    msg = send(F.col("src_attr"), _edge(edge_cols), F.col("dst_attr"))
    return (trip.where(live).select(F.col("dst").alias("id"), msg.alias("msg")).where(F.col("msg").isNotNull())
            .groupBy("id").agg(merge(F.col("msg")).alias("whole")).withColumn("news", F.col("whole")))


def propagate(vertices: DataFrame, edges: DataFrame, initial_msg: Column,
              update: Callable[[Column, Column], Column], send: Send, merge: Merge,
              max_iter: int | None = None, active: str = "either",
              uses_dst: bool = True) -> tuple[DataFrame, int]:
    """Run message passing; returns the final ``(id, attr)`` table and the number of rounds.

    ``uses_dst=False`` promises that ``send`` ignores the destination attribute.  Then edges are joined
    only with their sources, and messages reach the vertex table already merged.
    """
    if active not in ("either", "out"):
        raise ValueError("active must be 'either' or 'out'")
    edge_cols = [c for c in edges.columns if c not in ("src", "dst")]
    layout = EdgeLayout.build(edges.select("src", "dst", *edge_cols))
    tables: list[str] = []

    def stored(rows: DataFrame) -> DataFrame:
        tables.append(stored_state(rows, layout.partitions))
        return rows.sparkSession.table(tables[-1])

    state = stored(vertices.select("id", update(F.col("attr"), initial_msg).alias("attr"), F.lit(True).alias("fresh")))
    messages = messages_along_edges if uses_dst else messages_from_sources
    rounds = 0
    while max_iter is None or rounds < max_iter:
        msgs = messages(layout, state, edge_cols, send, merge, active)
        taken = state.join(msgs, "id", "left").select("id", "attr", F.when(F.col("fresh"), F.col("whole")).otherwise(F.col("news")).alias("msg"))
        got = F.col("msg").isNotNull()
        updated = stored(taken.select(
            "id", F.when(got, update(F.col("attr"), F.col("msg"))).otherwise(F.col("attr")).alias("attr"), got.alias("fresh")))
        if updated.where(F.col("fresh")).isEmpty():
            break
        rounds += 1
        state = updated
    layout.release()
    result = cut_lineage(state.select("id", "attr"))
    for name in tables:
        result.sparkSession.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})
    return result, rounds
