"""Near-duplicate documents by bottom-k sketches of one hash function.

A document is its set of word shingles; two are linked when the sets' Jaccard similarity is at
least ``SIMILAR`` percent.

1. Documents with equal sets are one class.  A class keeps the ``SKETCH`` smallest hashes of its set.
2. Inverted lists of the retained values bring similar classes together.  Similar classes share at
   least ``SHARED`` retained values (but for some five in a hundred billion pairs at the very
   threshold), so two of them must meet in one of the rarest ``SKETCH - SHARED + 1`` values of
   either; common passages, whose values are frequent, bring nobody together.
3. Within a list the sketch of two classes' union estimates their similarity.  Classes that such
   estimates connect form a neighbourhood, and full sets confirm the links within it.

Lists and neighbourhoods may be large.  They are cut into blocks of bounded size, each with the
group's leader added, and pairs of blocks are compared only where that left a group in parts.  Pairs
that are connected already aren't tried again, so a group of copies costs as many rows as it has members.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.components import connected_components
from skein.llm.words import shingle_hashes, small_batches, word_hashes
from skein.session import cut_lineage
from skein.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR = 75
SKETCH = 64
# Seven standard deviations below the expected SKETCH * SIMILAR / 100.
SHARED = 24
# Sets up to this size only resemble sets that the sketch holds whole.
SMALL = SKETCH * SIMILAR // 100
# Sizes of the blocks that large groups are cut into.
BLOCK_SHINGLES = 1_000_000
BLOCK_SKETCHES = 5_000


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    words, bounds = word_hashes(texts)
    for a, b in zip(bounds, bounds[1:]):
        yield np.unique(shingle_hashes(words[a:b], SHINGLE_WORDS))


def _set_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sketches(docs: DataFrame) -> DataFrame:
    """``(doc_id, row_id, n_shingles, set_id, sketch)`` of rows ``doc_id, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, ids, least = [], [], []
            for shingles in _sets(batch.column(2)):
                sizes.append(len(shingles))
                ids.append(_set_id(shingles))
                least.append(shingles[:SKETCH].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(least, pa.list_(pa.int64()))], ["doc_id", "row_id", "n_shingles", "set_id", "sketch"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_id"), "text").mapInArrow(
        run, "doc_id long, row_id long, n_shingles long, set_id binary, sketch array<long>")


def inverted_lists(classes: DataFrame) -> DataFrame:
    """``(value, set_id)``: the lists in which similar classes meet, one of those with equal members."""
    entries = classes.select("set_id", "n_shingles", F.explode("sketch").alias("value"))
    shared = entries.groupBy("value").agg(F.count(F.lit(1)).alias("lists")).where("lists > 1")
    kept = F.least("n_shingles", F.lit(SKETCH))
    needed = F.when(F.col("n_shingles") <= SMALL, F.ceil(F.col("n_shingles") * SIMILAR / 100)).otherwise(F.lit(SHARED))
    # Values that no other class has are the rarest of all and take their places in the order.
    places = (kept - needed + 1 - (kept - F.size("held"))).cast("int")
    rare = cut_lineage(entries.join(shared, "value").groupBy("set_id", "n_shingles")
                       .agg(F.sort_array(F.collect_list(F.struct("lists", "value"))).alias("held"))
                       .select("set_id", F.explode(F.slice("held", F.lit(1), F.greatest(F.lit(0), places))).alias("held"))
                       .select("set_id", F.col("held.value").alias("value")))
    members = [F.count(F.lit(1)).alias("n"), *(F.bit_xor(F.xxhash64("set_id", F.lit(i))).alias(f"h{i}") for i in (0, 1))]
    different = (rare.groupBy("value").agg(*members).where("n > 1")
                 .groupBy("n", "h0", "h1").agg(F.min("value").alias("value")).select("value"))
    return rare.join(different, "value")


def _connect(part: np.ndarray, block: np.ndarray, sizes: np.ndarray, retained: np.ndarray,
             confirm: Callable[[int, int], bool]) -> Iterator[tuple[int, int]]:
    """Pairs that their sketches call similar and ``confirm`` does too, as far as they join two parts.

    Items with equal ``part`` are connected from the start; those of one ``block`` (but -1) have been
    compared before.  ``retained`` holds a sketch a row, filled up with the largest value.
    """
    part = np.unique(part, return_inverse=True)[1]
    none, place = np.uint64(2**64 - 1), np.arange(1, SKETCH + 1)
    for a in range(len(part) - 1):
        other = np.arange(a + 1, len(part))
        other = other[(part[a + 1:] != part[a]) & ((block[a + 1:] != block[a]) | (block[a] < 0))
                      & (100 * np.minimum(sizes[a + 1:], sizes[a]) >= SIMILAR * np.maximum(sizes[a + 1:], sizes[a]))]
        if not len(other):
            continue
        own = retained[a][retained[a] != none]
        theirs = retained[other]
        below = np.searchsorted(own, theirs, side="right")
        common = (below > 0) & (own[below - 1] == theirs)
        # Place of each common value in the sorted union of both sketches.
        rank = place + below - np.cumsum(common, axis=1)
        seen = (common & (rank <= SKETCH)).sum(axis=1)
        for b in other[(seen >= SHARED) | (np.minimum(sizes[other], sizes[a]) <= SMALL) & (seen > 0)]:
            if part[a] != part[b] and confirm(a, b):
                part[part == part[b]] = part[a]
                yield a, b


def _pairs(found: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([pair[side] for pair in found], pa.binary()) for side in (0, 1)], ["a", "b"])


def _whole_places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rows ordered by ``place`` in batches that hold each place whole, with the places' bounds."""
    held = []
    for batch in itertools.chain(batches, [None]):
        if batch is not None and not batch.num_rows:
            continue
        held += [] if batch is None else [batch]
        if not held:
            continue
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        place = rows.column("place").to_numpy()
        bounds = np.flatnonzero(np.append(True, place[1:] != place[:-1])).tolist()
        # The last place may go on in the next batch.
        if batch is None:
            bounds.append(len(rows))
        held = [rows.slice(bounds[-1])] if batch is not None else []
        yield rows, bounds


def _estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links by sketches alone, of rows ``place, set_id, part, block, n_shingles, sketch``."""
    for rows, bounds in _whole_places(batches):
        ids, part = rows.column("set_id").to_pylist(), np.array(rows.column("part").to_pylist(), object)
        block, sizes = rows.column("block").to_numpy(), rows.column("n_shingles").to_numpy()
        sketch = rows.column("sketch")
        retained = np.full((len(rows), SKETCH), 2**64 - 1, np.uint64)
        retained[np.arange(SKETCH) < np.diff(sketch.offsets.to_numpy())[:, None]] = sketch.flatten().to_numpy().view(np.uint64)
        yield _pairs([(ids[at + i], ids[at + j]) for at, to in itertools.pairwise(bounds) for i, j in _connect(
            part[at:to], block[at:to], sizes[at:to], retained[at:to], lambda *_: True)])


def _confirmed(table: pa.Table) -> pa.Table:
    """Links by full sets, of one group's rows ``set_id, part, block, text``."""
    rows, ids = {}, table.column("set_id").to_pylist()
    parts, blocks = table.column("part").to_pylist(), table.column("block").to_pylist()
    for at, shingles in enumerate(_sets(table.column("text").combine_chunks())):
        if ids[at] == _set_id(shingles):
            rows.setdefault(ids[at], (shingles, parts[at], blocks[at]))
    sets = [s for s, _, _ in rows.values()]
    sizes = np.array([len(s) for s in sets], np.int64)
    retained = np.full((len(sets), SKETCH), 2**64 - 1, np.uint64)
    for at, s in enumerate(sets):
        retained[at, :min(len(s), SKETCH)] = s[:SKETCH]

    def similar(a: int, b: int) -> bool:
        both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        return 100 * both >= SIMILAR * (sizes[a] + sizes[b] - both)

    ids, parts = list(rows), np.array([p for _, p, _ in rows.values()], object)
    blocks = np.array([b for _, _, b in rows.values()])
    return pa.Table.from_batches([_pairs([(ids[a], ids[b]) for a, b in _connect(parts, blocks, sizes, retained, similar)])])


def grouped_links(members: DataFrame, weight: Column, limit: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(a, b)``: links that ``compare`` finds within the groups of ``members`` (``group, set_id, ..``).

    ``compare`` gets the members with ``place``, which numbers the rows to compare with each other,
    ``part`` and ``block`` (see ``_connect``).  A place's weight is about twice ``limit`` at most.
    """
    groups = members.groupBy("group").agg(F.ceil(F.sum(weight) / limit).cast("int").alias("blocks"), F.min("set_id").alias("leader"))
    dealt = members.join(groups, "group").withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    links = cut_lineage(compare(
        dealt.withColumn("at", F.explode(F.when(F.col("set_id") == F.col("leader"), every).otherwise(F.array("own"))))
        .withColumn("place", F.struct("group", "at", F.col("at").alias("with")))
        .withColumns({"part": F.col("set_id"), "block": F.lit(-1)}).drop("group", "blocks", "leader", "own", "at")))
    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return links
    parts = connected_components(links).select(F.col("node").alias("set_id"), "component")
    named = cut_lineage(large.join(parts, "set_id", "left").withColumn("part", F.coalesce("component", "set_id")).drop("component"))
    apart = named.groupBy("group").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("group")
    crossed = (named.join(apart, "group", "left_semi").withColumn("with", F.explode(every)).where("with != own")
               .withColumn("place", F.struct("group", F.least("own", "with").alias("at"), F.greatest("own", "with").alias("with")))
               .withColumn("block", F.col("own")).drop("group", "blocks", "leader", "own", "with"))
    return links.union(cut_lineage(compare(crossed)))


def neighbourhoods(classes: DataFrame) -> DataFrame:
    """``(set_id, group)``: classes that similar sketches connect."""
    members = cut_lineage(inverted_lists(classes).withColumnRenamed("value", "group"))
    known = classes.select("set_id", "n_shingles", "sketch")

    def compare(rows: DataFrame) -> DataFrame:
        place = F.xxhash64("place")
        return (rows.join(known, "set_id").select(place.alias("place"), "set_id", "part", "block", "n_shingles", "sketch")
                .repartition("place").sortWithinPartitions("place").mapInArrow(_estimated, "a binary, b binary"))

    found = connected_components(grouped_links(members, F.lit(1), BLOCK_SKETCHES, compare))
    return found.select(F.col("node").alias("set_id"), F.col("component").alias("group")).union(
        found.select("component", "component").distinct())


def similar_links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``(a, b)``: links between classes that connect every group of near-duplicates."""
    members = cut_lineage(classes.join(neighbourhoods(classes), "set_id").select("group", "set_id", "row_id", "n_shingles"))
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row_id"), "text")

    def compare(rows: DataFrame) -> DataFrame:
        return (texts.join(rows, "row_id").select("place", "set_id", "part", "block", "text")
                .groupBy("place").applyInArrow(_confirmed, "a binary, b binary"))

    return grouped_links(members, F.col("n_shingles"), BLOCK_SHINGLES, compare)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, row_id, n_shingles, component_id, kept)``, a row for each row ``doc_id, text``.

    ``component_id`` is the smallest id among documents reachable by links; ``kept`` says that it is
    the row's own.  Documents without words are linked with nothing.  Null ids are ignored for the
    smallest, so such a row is kept only where all ids of its group are null.
    """
    docs = docs.select("doc_id", "text")
    rows = cut_lineage(sketches(docs))
    classes = cut_lineage(rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.min("row_id").alias("row_id"),
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))
    parts = connected_components(cut_lineage(similar_links(docs, classes)))
    rooted = (classes.select("set_id", "first_id").join(parts.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("root", F.coalesce("component", "set_id")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = cut_lineage(rooted.join(least, "root").select("set_id", "component_id"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (rows.join(named, "set_id", "left").withColumn("component_id", own)
            .select("doc_id", "row_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each of the ``documents`` belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).drop("row_id")
