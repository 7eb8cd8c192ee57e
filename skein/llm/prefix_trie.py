"""A trie of conversation prefixes, built by collapsing whole sequences.

Conversations that agree in their first turns can share the work of training on them.  Every
distinct run of first turns is a node of a trie.  Most conversations repeat or are few turns long,
so the trie is built from whole sequences: identical conversations become one sequence with a weight
and a list of the conversations that end there; sequences that are proper prefixes of others are
dropped by an anti-join, which leaves the leaves; and the weighted prefixes are summed per node.

A turn is known by a digest of its place, role and text, and a prefix by the exclusive or of its
turns' digests (128 bits), so a running window computes all prefixes and texts never travel with
them.  A node's ``conv_id`` is its smallest member, which is also the sequence that carries the node's
own figures; with the depth it names the node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.session import cut_lineage

NODE = ["depth", "key_a", "key_b"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _digest(seed: int, *columns: Column | str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, depth, key_a, key_b, up_a, up_b, chars)``: every prefix of every conversation.

    ``up_a, up_b`` are the keys of the prefix one turn shorter, ``chars`` the code points of the last
    text.  Each conversation starts with a row of depth 0.
    """
    empty = F.lit("")
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.lit(1).alias("begun"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where(F.col("conv_id").isNotNull()))
    starts = ids.distinct().select("conv_id", F.lit(0).alias("begun"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                                   empty.alias("role"), empty.alias("text"))
    order = Window.partitionBy("conv_id").orderBy("begun", "turn", "role", "text")
    placed = (said.union(starts).withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
              .select("conv_id", "depth", F.length("text").cast("long").alias("chars"),
                      *(F.when(F.col("depth") == 0, 0).otherwise(_digest(seed, "depth", "role", "text")).alias(name)
                        for seed, name in ((1, "turn_a"), (2, "turn_b")))))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return (placed.select("conv_id", "depth", "chars", "turn_a", "turn_b",
                          F.bit_xor("turn_a").over(so_far).alias("key_a"), F.bit_xor("turn_b").over(so_far).alias("key_b"))
            .select("conv_id", *NODE, F.col("key_a").bitwiseXOR(F.col("turn_a")).alias("up_a"),
                    F.col("key_b").bitwiseXOR(F.col("turn_b")).alias("up_b"), "chars"))


def ends_digests(ended: DataFrame) -> DataFrame:
    """``(*NODE, ends_sha256)`` from rows ``(conv_id, *NODE)``: the digest of each node's sorted ids.

    Ids go through the digest as a stream in sorted order, so a node may have any number of them.
    """
    schema = "depth long, key_a long, key_b long, ends_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conv_id, *own in zip(*(column.to_pylist() for column in batch.columns)):
                if own == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append([*node, digest.hexdigest()])
                    node, digest = own, hashlib.sha256()
                digest.update(str(conv_id).encode())
            yield _rows(done)
        if node is not None:
            yield _rows([[*node, digest.hexdigest()]])

    def _rows(rows: list[list]) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [[], [], [], []]
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                          [*NODE, "ends_sha256"])

    return (ended.select("conv_id", *NODE).repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(run, schema))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns go by ``turn`` (null first), rows of one turn by role and text, and repeated rows stay.  A
    null role or text is empty; rows with a null ``conv_id`` belong to no conversation and are left
    out.  ``conversations`` may name further ``conv_id``s, of conversations without turns.  Returns per
    node, the textless root included: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``
    (null for the root), ``n_convs`` (conversations that start so), ``n_children``, ``n_leaves``
    (childless nodes at or below it), ``saved_tokens`` (code points that its members would repeat at
    or below it) and ``ends_sha256`` (digest of the ids that end there).  No conversations, no nodes.
    """
    every = cut_lineage(prefixes(turns, conversations))
    last = every.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node")).select("conv_id", "node.*")
    last = cut_lineage(last)
    sequences = last.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))
    sequences = cut_lineage(sequences)
    paths = every.join(sequences.select("conv_id", "weight", F.col("depth").alias("length")), "conv_id")
    inner = paths.where(F.col("depth") < F.col("length")).select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    paths = cut_lineage(paths.drop("length").join(leaves, "conv_id", "left"))
    nodes = cut_lineage(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.first("chars").alias("chars"), F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b")))

    # Each node's own saving lies on one path; from there it counts for all nodes above it.
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    saved = (paths.select("conv_id", *NODE).join(own, ["conv_id", "depth"], "left")
             .withColumn("saved", F.sum(F.coalesce("saved", F.lit(0))).over(below))
             .groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens")))
    up = [(F.col("depth") - 1).alias("depth"), F.col("up_a").alias("key_a"), F.col("up_b").alias("key_b")]
    children = nodes.where("depth > 0").select(*up).groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("up_a"), F.col("key_b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(saved, NODE).join(children, NODE, "left").join(ends_digests(last), NODE, "left")
            .join(parents, ["depth", "up_a", "up_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
