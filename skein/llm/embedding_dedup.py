"""Near-duplicate vectors through an inverted multi-index.

Vectors are split in halves and each half gets a codebook of its own; a vector lies in the cell
that its two nearest codes name.  A search visits cells by the sum of both codes' distances, nearest
first.  How many cells it takes to meet the target share of true neighbours is measured on a
bounded sample, against all vectors and against made-up ones that are just similar enough.  Every candidate is then verified by its cosine in double
precision.  Vectors are compared only within their label, and equal ones only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.components import connected_components
from skein.llm.words import small_batches
from skein.session import cut_lineage
from skein.sources.tables import read_table

SIMILAR = 0.93
TARGET_RECALL = 0.995
# Vectors on which the number of cells to visit is measured.
MEASURED = 500
# Made-up neighbours of each of them.
SHIFTS = 8
CELL_VECTORS = 32
BLOCK_VECTORS = 2_000


def _matrix(lists: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def usable_classes(vectors: DataFrame) -> DataFrame:
    """``(class_id, first_id, copies, label, unit)``: different vectors per label, scaled to length 1.

    Vectors that are null, zero, or hold null or non-finite parts, and those without label, are left out.
    """
    parts = F.transform("embedding", lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate(parts, F.lit(0.0), lambda s, x: s + x * x))
    return (vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull())
            .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .withColumn("length", length).where((F.col("length") > 0) & (F.col("length") < float("inf")))
            .groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                                               F.first("length").alias("length"))
            .select(F.xxhash64("label", "embedding").alias("class_id"), "first_id", "copies", "label",
                    F.transform("embedding", lambda x: x.cast("double") / F.col("length")).alias("unit")))


class MultiIndex:
    """Two codebooks and the order in which a vector's search visits their cells."""

    def __init__(self, first: np.ndarray, second: np.ndarray) -> None:
        self.codes = (first, second)

    @classmethod
    def fit(cls, classes: DataFrame, width: int, rows: int) -> MultiIndex:
        """Codebooks that put some ``CELL_VECTORS`` of ``rows`` vectors in a cell."""
        k, half = max(2, round((rows / CELL_VECTORS) ** 0.5)), width // 2

        def book(start: int, length: int) -> np.ndarray:
            part = classes.select(array_to_vector(F.slice("unit", start, length)).alias("features"))
            return np.array(KMeans(k=k, maxIter=8, seed=start, initMode="random").fit(part).clusterCenters())

        return cls(book(1, half), book(half + 1, width - half))

    def distances(self, unit: np.ndarray) -> list[np.ndarray]:
        """Squared distances of each half to the codes of its book."""
        half = self.codes[0].shape[1]
        return [(p**2).sum(1)[:, None] - 2 * p @ c.T + (c**2).sum(1) for p, c in zip((unit[:, :half], unit[:, half:]), self.codes)]

    def cells(self, unit: np.ndarray) -> np.ndarray:
        a, b = self.distances(unit)
        return a.argmin(1) * len(self.codes[1]) + b.argmin(1)

    def visits(self, unit: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` nearest cells of each vector, nearest first.

        The cell of the i-th nearest first code and the j-th nearest second one has i * j - 1 cells
        before it, so only those with i * j up to ``most`` can be visited.
        """
        a, b = self.distances(unit)
        near_a, near_b = a.argsort(1), b.argsort(1)
        i, j = np.nonzero(np.outer(np.arange(1, a.shape[1] + 1), np.arange(1, b.shape[1] + 1)) <= most)
        total = np.take_along_axis(a, near_a, 1)[:, i] + np.take_along_axis(b, near_b, 1)[:, j]
        order = total.argsort(1, kind="stable")[:, :most]
        return near_a[np.arange(len(a))[:, None], i[order]] * b.shape[1] + near_b[np.arange(len(a))[:, None], j[order]]

    def visits_to(self, unit: np.ndarray, cell: np.ndarray) -> np.ndarray:
        """How many cells each vector's search visits until it has been to its ``cell``."""
        a, b = self.distances(unit)
        rows = np.arange(len(unit))
        far = (a[rows, cell // b.shape[1]] + b[rows, cell % b.shape[1]])[:, None]
        return sum(((code[:, None] + b) <= far).sum(1) for code in a.T)


def shifted(units: np.ndarray, cosine: float = SIMILAR) -> np.ndarray:
    """Vectors of length 1 in random directions from ``units``, at ``cosine`` to them."""
    aside = np.random.default_rng(1).normal(size=units.shape)
    aside -= (aside * units).sum(1, keepdims=True) * units
    return cosine * units + (1 - cosine**2) ** 0.5 * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)


def _reaching(visits: np.ndarray, weights: np.ndarray, share: float) -> int:
    """The least number of visits that ``share`` of the weight gets by with."""
    order = visits.argsort()
    total = weights[order].cumsum()
    return int(visits[order][np.searchsorted(total, share * total[-1] * (1 - 1e-9))])


def visits_needed(classes: DataFrame, index: MultiIndex, rows: int, recall: float = TARGET_RECALL) -> int:
    """Cells a search must visit to meet the share ``recall`` of true neighbours, by a sample.

    The share is met twice.  Once it is the mean over the sampled vectors that have neighbours, each
    counting the same however many it has; a vector is no neighbour of its own.  And once it is that
    of made-up neighbours of all sampled vectors, no more similar than they must be, so that it also
    holds for vectors whose like are too rare to be sampled.
    """
    share = min(1.0, MEASURED / max(rows, 1))
    sample = classes.where(F.pmod(F.xxhash64("class_id"), F.lit(1_000_000)) < share * 1_000_000).select("class_id", "label", "unit").toPandas()
    if not len(sample):
        return len(index.codes[0]) * len(index.codes[1])
    units, labels, ids = np.stack(sample["unit"].tolist()), sample["label"].to_numpy(), sample["class_id"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column(2), batch.num_rows)
            near = ((units @ own.T >= SIMILAR) & (labels[:, None] == batch.column(1).to_numpy())
                    & (ids[:, None] != batch.column(0).to_numpy()))
            query, found = np.nonzero(near)
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(index.cells(own)[found], pa.int64())], ["query", "cell"])

    # A pair is found if either of its vectors visits the other's cell.
    bases = np.repeat(units, SHIFTS, 0)
    others = shifted(bases)
    made_up = np.minimum(index.visits_to(bases, index.cells(others)), index.visits_to(others, index.cells(bases)))
    needed = _reaching(made_up, np.ones(len(made_up)), recall)
    true = (classes.select("class_id", "label", "unit").mapInArrow(run, "query int, cell long")
            .groupBy("query", "cell").count().toPandas())
    if len(true):
        query, count = true["query"].to_numpy(), true["count"].to_numpy()
        visits = index.visits_to(units[query], true["cell"].to_numpy())
        needed = max(needed, _reaching(visits, count / np.bincount(query, count)[query], recall))
    return needed


def _pairs(table: pa.Table) -> pa.Table:
    """Similar pairs of a cell's own vectors with those that visit it."""
    visiting = table.column("visiting").to_numpy()
    ids, units = table.column("class_id").to_numpy(), _matrix(table.column("unit"), len(visiting))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    own, own_ids = units[~visiting], ids[~visiting]
    guests, guest_ids = units[visiting], ids[visiting]
    for at in range(0, len(guests) if len(own) else 0, 1_000):
        guest, host = np.nonzero(guests[at:at + 1_000] @ own.T >= SIMILAR)
        a, b = guest_ids[at + guest], own_ids[host]
        found.append((np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]))
    a, b = (np.concatenate([np.empty(0, np.int64), *side]) for side in (zip(*found) if found else ((), ())))
    return pa.table({"a": a, "b": b})


def similar_pairs(classes: DataFrame) -> DataFrame:
    """``(a, b)``: pairs of classes of one label with a cosine of ``SIMILAR`` or more."""
    facts = classes.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("unit")).alias("width")).first()
    if facts.n < 2:
        return classes.select(F.col("class_id").alias("a"), F.col("class_id").alias("b")).limit(0)
    index = MultiIndex.fit(classes, facts.width, facts.n)
    visits = visits_needed(classes, index, facts.n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            near = index.visits(_matrix(batch.column("unit"), batch.num_rows), visits)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(near) + 1) * near.shape[1], pa.int32()),
                                             pa.array(near.ravel().astype(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "cells"])

    # The nearest cell is the vector's own.
    placed = cut_lineage(classes.select("class_id", "label", "unit").mapInArrow(
        run, "class_id long, label long, unit array<double>, cells array<long>"))
    own = placed.withColumn("cell", F.col("cells")[0])
    # A full cell is dealt out as pairs of blocks: its own vectors by rows, its visitors by columns.
    blocks = own.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    keep = ["class_id", "unit", "label", "cell"]
    hosts = own.join(blocks, ["label", "cell"]).select(*keep, F.lit(False).alias("visiting"), block.alias("row"), every.alias("column"))
    guests = (placed.select("class_id", "unit", "label", F.explode("cells").alias("cell")).join(blocks, ["label", "cell"])
              .select(*keep, F.lit(True).alias("visiting"), every.alias("row"), block.alias("column")))
    return hosts.union(guests).groupBy("label", "cell", "row", "column").applyInArrow(_pairs, "a long, b long").distinct()


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, a row for each row ``vec_id, embedding, label``.

    ``n_links`` counts the other vectors linked directly, copies included; ``component_id`` is the
    smallest id reachable.  Vectors of different widths are taken for different labels' and fail.
    """
    vectors = vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("label"))
    classes = cut_lineage(usable_classes(vectors))
    pairs = cut_lineage(similar_pairs(classes))
    both = pairs.union(pairs.select("b", "a"))
    sizes = classes.select(F.col("class_id").alias("b"), "copies")
    links = both.join(sizes, "b").groupBy(F.col("a").alias("class_id")).agg(F.sum("copies").alias("others"))
    parts = connected_components(pairs)
    rooted = (classes.select("class_id", "first_id", "copies").join(parts.withColumnRenamed("node", "class_id"), "class_id", "left")
              .withColumn("root", F.coalesce("component", "class_id")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    facts = cut_lineage(rooted.join(least, "root").join(links, "class_id", "left").select(
        "class_id", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    named = vectors.select("vec_id", F.when(F.col("label").isNotNull() & F.col("embedding").isNotNull(),
                                            F.xxhash64("label", "embedding")).alias("class_id"))
    return (named.join(facts, "class_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicates among all ``embeddings``."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
