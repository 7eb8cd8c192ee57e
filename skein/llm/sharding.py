"""Sharding by a k-d tree over document metadata.

The set of rows is split again and again at a weighted median along its widest metadata dimension
until every leaf holds the target number of bytes.  Medians are found in two distributed passes: a
row's place along the dimension, refined by a tie value, is a 32-bit number, and bytes are summed
by its upper and then its lower half.  Rows with equal dimensions and tie value stay together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.session import cut_lineage
from skein.sources.tables import read_table

SLOT_BINS = 4096


def _by_node(values: dict[int, object], otherwise: Column) -> Column:
    """The value of the row's node; nodes are bounded by the number of shards."""
    return reduce(lambda c, kv: c.when(F.col("node") == kv[0], kv[1]), values.items(),
                  F.when(F.lit(False), otherwise)).otherwise(otherwise)


def _crossings(sums: DataFrame, part: str, goals: dict[int, float]) -> dict[int, tuple[int, float, float]]:
    """For each node the ``part`` in which its running sum of bytes reaches the goal, and the sums
    before and after it."""
    upto = Window.partitionBy("node").orderBy(part)
    found = (sums.withColumn("upto", F.sum("bytes").over(upto))
             .where(F.col("upto") >= _by_node({n: F.lit(float(g)) for n, g in goals.items()}, F.lit(float("inf"))))
             .groupBy("node").agg(F.min(part).alias("at"), F.min(F.col("upto")).alias("upto"),
                                  F.min_by("bytes", part).alias("bytes")))
    return {r.node: (r["at"], r.upto - r.bytes, r.upto) for r in found.collect()}


def kd_shards(rows: DataFrame, dims: list[str], size: str, tie: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` from 0 to ``shards - 1``, near equal in the sum of ``size``.

    ``dims`` are numeric columns, nulls counting as 0; ``tie`` is any column that parts equal
    places.  A group of equal rows is never split, so its size is the limit of evenness.
    """
    place = [f"_place{i}" for i in range(len(dims))]
    limits = rows.agg(*[f(F.coalesce(F.col(d).cast("double"), F.lit(0.0))).alias(f"{f.__name__}{i}")
                        for i, d in enumerate(dims) for f in (F.min, F.max)]).first()

    def scaled(i: int) -> Column:
        low, high = limits[f"min{i}"] or 0.0, limits[f"max{i}"] or 0.0
        width = (high - low) or 1.0
        return ((F.coalesce(F.col(dims[i]).cast("double"), F.lit(0.0)) - low) / width * 65535).cast("int")

    points = cut_lineage(rows.select("*", *[scaled(i).alias(p) for i, p in enumerate(place)],
                                     F.pmod(F.xxhash64(tie), F.lit(65536)).cast("int").alias("_tie")))
    cells = cut_lineage(points.groupBy(*place, "_tie").agg(F.sum(size).alias("bytes")))
    node: Column = F.lit(0)
    leaves = {0: shards}
    while any(n > 1 for n in leaves.values()):
        tree = cells.withColumn("node", node)
        facts = {r.node: r for r in tree.groupBy("node").agg(
            F.sum("bytes").alias("bytes"), *[(F.max(p) - F.min(p)).alias(p) for p in place]).collect()}
        split = {n: k for n, k in leaves.items() if k > 1 and n in facts}
        widest = {n: max(place, key=lambda p, n=n: facts[n][p]) for n in split}
        along = _by_node({n: F.col(p) for n, p in widest.items()}, F.lit(None).cast("int"))
        tree = tree.withColumn("along", along).where(F.col("along").isNotNull())
        goals = {n: facts[n]["bytes"] * (k // 2) / k for n, k in split.items()}
        upper = _crossings(tree.groupBy("node", "along").agg(F.sum("bytes").alias("bytes")), "along", goals)
        on_edge = tree.where(F.col("along") == _by_node({n: F.lit(at) for n, (at, _, _) in upper.items()}, F.lit(-1)))
        rest = {n: goals[n] - before for n, (_, before, _) in upper.items()}
        lower = _crossings(on_edge.groupBy("node", "_tie").agg(F.sum("bytes").alias("bytes")), "_tie", rest)
        # The tie value in which the goal is reached goes to the side that it leaves more even.
        ties = {n: at if after - rest[n] <= rest[n] - before else at - 1 for n, (at, before, after) in lower.items()}
        right = F.lit(False)
        for n, p in widest.items():
            right = F.when(node == n, (F.col(p) > upper[n][0])
                           | ((F.col(p) == upper[n][0]) & (F.col("_tie") > ties[n]))).otherwise(right)
        # A node's right half is numbered after the leaves of its left half.
        moved = {n: n + k // 2 for n, k in split.items()}
        node = F.when(right, reduce(lambda c, kv: c.when(node == kv[0], kv[1]), moved.items(),
                                    F.when(F.lit(False), 0)).otherwise(node)).otherwise(node)
        nodes = cells.select(*place, "_tie", "bytes", node.alias("node"))
        cells, node = cut_lineage(nodes), F.col("node")
        leaves = {m: j for n, k in leaves.items() for m, j in (((n, k // 2), (n + k // 2, k - k // 2)) if n in split else ((n, 1),))}
    shard = cells.select(*place, "_tie", node.cast("int").alias("shard"))
    return points.join(shard, [*place, "_tie"]).drop(*place, "_tie")


def with_slots(rows: DataFrame, shard: str, order: str) -> DataFrame:
    """``rows`` with ``slot``, gapless from 0 within each shard.

    Rows are numbered within hashed bins of the shard and bins start where the last one ends, so
    no task sorts a whole shard.
    """
    rows = rows.withColumn("_bin", F.pmod(F.xxhash64(order), F.lit(SLOT_BINS)))
    starts = (rows.groupBy(shard, "_bin").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.sum("_n").over(Window.partitionBy(shard).orderBy("_bin")) - F.col("_n")).drop("_n"))
    number = F.row_number().over(Window.partitionBy(shard, "_bin").orderBy(order))
    return (rows.withColumn("_number", number).join(starts, [shard, "_bin"])
            .withColumn("slot", F.col("_start") + F.col("_number") - 1).drop("_bin", "_start", "_number"))


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """All ``documents`` in shards of near equal bytes, similar ones together.

    The dimensions are facts of the text alone (length, bytes a character, words a character), so
    equal texts share a shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), F.ln(chars).alias("length"), (F.octet_length(text) / chars).alias("script"),
        ((chars - F.length(F.translate(text, " ", ""))) / chars).alias("blanks"))
    placed = with_slots(cut_lineage(kd_shards(rows, ["length", "script", "blanks"], "size", "text_hash", shards)), "shard", "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
