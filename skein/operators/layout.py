"""Edge layout for iterative graph jobs: edges stored once, split on hot sources.

Every round of a traversal or of PageRank joins the edge table with a per-vertex state table on
the edge source.  Two things make that join expensive at scale, and the layout deals with both:

* Re-shuffling the edges every round.  The layout writes the edges once as a table bucketed on
  ``(src, salt)`` under the checkpoint folder; a bucketed scan reports its hash partitioning, so
  each round shuffles only the (much smaller) state to match, and a small state is broadcast.
  The stored table also cuts lineage and survives the loss of executors.
* Hot sources.  One account may follow a third of everyone, which would put a third of all edges
  into a single join task.  Sources with more than ``split_rows`` edges are split: their edges
  are spread over ``n_salts`` buckets by a hash of the destination, and their state row is
  repeated once per bucket.  At most ``total_edges / split_rows`` sources can be hot (by
  construction), so their salt counts are a small broadcast table.

The table is managed in a database of its own under the checkpoint folder; ``release`` drops it
with its files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.skew import split_threshold
from skein.session import scratch_table, shuffle_partitions


@dataclass
class EdgeLayout:
    """Edges with a ``salt`` column, bucketed on ``(src, salt)``, plus the hot sources."""

    edges: DataFrame
    hot_map: dict[int, int]
    partitions: int
    split_rows: int
    table: str | None = None
    n_sources: int | None = None

    @classmethod
    def build(cls, edges: DataFrame, partitions: int | None = None,
              split_rows: int | None = None, shares: bool = False) -> "EdgeLayout":
        """Lay out ``edges`` (with ``src`` and ``dst`` and any extra columns).

        With ``shares``, parallel edges become one with ``weight``, their part of all edges of the source.
        They are counted where they are stored, so edges are shuffled once.
        """
        spark = edges.sparkSession
        p = partitions or shuffle_partitions(spark)
        # The input (often itself an aggregate) is read for the counts and again for the write,
        # and the per-source counts twice (total, then hot sources): compute each once.
        # Edges to be merged are plain pairs, quicker to read again than to keep.
        edges = edges.select("src", "dst") if shares else edges.persist()
        counts = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).persist()
        figures = counts.agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("sources")).first()
        if split_rows is None:
            split_rows = split_threshold(figures["total"] or 0, p)
        # At most total/split_rows sources can exceed split_rows edges, so this is a short list.
        hot_rows = (counts.where(F.col("n") > split_rows)
                    .select("src", F.least(F.ceil(F.col("n") / F.lit(split_rows)), F.lit(4 * p))
                            .cast("int").alias("n_salts")).collect())
        hot_map = {int(r.src): int(r.n_salts) for r in hot_rows}
        layout = cls(edges, hot_map, p, split_rows, n_sources=int(figures["sources"]))
        salted = (layout._with_salts(edges, "src")
                  .withColumn("salt", F.pmod(F.xxhash64("dst"), F.col("_n_salts")).cast("int")).drop("_n_salts"))
        name = scratch_table(spark, "edge_layout")
        # Without hot sources every salt is 0; bucketing on the source alone keeps the join key
        # identical to the bucket key (a constant salt would be folded out of the join).
        keys = ["src", "salt"] if hot_map else ["src"]
        placed = salted.repartition(p, *keys)
        if shares:
            merged = placed.groupBy(*keys, "dst").agg(F.count(F.lit(1)).alias("_n"))
            totals = layout.spread(counts, "src").select(*keys, "n")
            placed = merged.join(totals, keys).select("src", "dst", (F.col("_n") / F.col("n")).alias("weight"),
                                                      F.col("salt") if hot_map else F.lit(0).alias("salt"))
        placed.write.bucketBy(p, *keys).saveAsTable(name)
        counts.unpersist()
        edges.unpersist()
        layout.edges = spark.table(name)
        layout.table = name
        return layout

    def _with_salts(self, df: DataFrame, key: str) -> DataFrame:
        """``df`` with ``_n_salts``, the number of buckets of the vertex in column ``key``."""
        if not self.hot_map:
            return df.withColumn("_n_salts", F.lit(1))
        hot = df.sparkSession.createDataFrame(sorted(self.hot_map.items()), "_hot_id bigint, _n_salts int")
        return (df.join(F.broadcast(hot), F.col(key) == F.col("_hot_id"), "left").drop("_hot_id")
                .withColumn("_n_salts", F.coalesce("_n_salts", F.lit(1))))

    def spread(self, state: DataFrame, key: str = "id") -> DataFrame:
        """Repeat the state rows of hot vertices once per salt bucket (others get salt 0)."""
        if not self.hot_map:
            return state.withColumn("salt", F.lit(0))
        return (self._with_salts(state, key)
                .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("_n_salts") - 1))).drop("_n_salts"))

    def join_state(self, state: DataFrame, key: str = "id", how: str = "inner") -> DataFrame:
        """Edges joined with ``state`` on ``src = key``; the result keeps the edge columns and,
        for inner and outer joins, the state columns (without ``key`` and ``salt``)."""
        if not self.hot_map:
            out = self.edges.join(state, F.col("src") == F.col(key), how)
            if how in ("left_semi", "left_anti"):
                return out.drop("salt")
            return out.drop("salt", key)
        s = self.spread(state, key).withColumnRenamed("salt", "_salt")
        cond = (F.col("src") == F.col(key)) & (F.col("salt") == F.col("_salt"))
        out = self.edges.join(s, cond, how)
        if how in ("left_semi", "left_anti"):
            return out.drop("salt")
        return out.drop("salt", "_salt", key)

    def release(self) -> None:
        """Drop the layout's table with its files."""
        if self.table:
            self.edges.sparkSession.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": self.table})
