"""Whitening vectors along their principal components, found by a block Jacobi-Davidson method.

The covariance matrix is never formed.  All that is asked of it is its product with a few directions
at a time, which Spark computes from the centred vectors, block by block, and sums.  On the driver
there are only such directions:

* Rayleigh-Ritz picks the best approximate components from a growing subspace.
* A component whose residual has reached double precision is locked, and the search goes on beside it.
* For each of the others, a few steps of MINRES solve the correction equation, projected off the locked
  components and off the approximation itself.  All equations advance together, so a step is one pass.

Entries become whole numbers, ``floor(1024 * c) + 100000``, so sums over them are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import cut_lineage
from skein.sources.tables import read_table

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
INNER_STEPS = 5
MAX_ROUNDS = 200
EPS = np.finfo(np.float64).eps
# Entries beyond this have no exact whole number.
LARGEST = 2.0**52 / SCALE


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the vectors that are not null and have finite entries only.

    Entries beyond ``LARGEST`` count as not finite.  Vectors without entries, or of another width than
    most, are left out too.
    """
    fine = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.size("embedding") > 0)
            .where(F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))))
    width = fine.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return fine.where(F.size("embedding") == (width.width if width else 0))


def _whole(column: pa.Array, rows: int) -> np.ndarray:
    """A column of vectors as a matrix of whole numbers."""
    return np.floor(column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1) * SCALE).astype(np.int64) + SHIFT


@dataclass
class Spread:
    """Stored vectors with their number, exact sums and width; multiplies by their covariance."""

    blocks: DataFrame
    n: int
    sums: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame) -> Spread:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield pa.RecordBatch.from_arrays([pa.array([_whole(batch.column(0), batch.num_rows).tobytes()], pa.binary()),
                                                      pa.array([batch.num_rows], pa.int64())], ["block", "rows"])

        blocks = cut_lineage(vectors.select("embedding").mapInArrow(pack, "block binary, rows long"))
        n = blocks.agg(F.sum("rows")).first()[0] or 0

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, rows in zip(batch.column(0), batch.column(1).to_pylist()):
                    sums = np.frombuffer(block.as_buffer(), np.int64).reshape(rows, -1).sum(0)
                    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums)), pa.int64()), pa.array(sums)], ["place", "total"])

        sums = blocks.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
        return cls(blocks, n, np.array([total for _, total in sorted(sums)], np.int64))

    def times(self, directions: np.ndarray) -> tuple[np.ndarray, float]:
        """The covariance times each column of ``directions``, and the covariance's trace."""
        mean, shape = self.sums / self.n, directions.shape

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, squares = np.zeros(shape), 0.0
            for batch in batches:
                for block in batch.column(0):
                    centred = np.frombuffer(block.as_buffer(), np.int64).reshape(-1, shape[0]) - mean
                    total += centred.T @ (centred @ directions)
                    squares += float((centred**2).sum())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size + 1), pa.int64()),
                                              pa.array(np.append(total.ravel(), squares))], ["place", "value"])

        rows = self.blocks.select("block").mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
        values = np.array([value for _, value in sorted(rows)]) / self.n
        return values[:-1].reshape(shape), float(values[-1])


def _norms(columns: np.ndarray) -> np.ndarray:
    return np.linalg.norm(columns, axis=0)


def minres(times: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system per column, all advanced by ``steps`` together."""
    tiny = np.finfo(np.float64).tiny
    found = np.zeros_like(right)
    before, w_before, w = np.zeros((3, *right.shape))
    beta = _norms(right)
    now, left = right / np.maximum(beta, tiny), beta
    (c_before, c), (s_before, s) = np.ones((2, right.shape[1])), np.zeros((2, right.shape[1]))
    for _ in range(steps):
        image = times(now)
        alpha = (now * image).sum(0)
        new = image - alpha * now - beta * before
        new_beta = _norms(new)
        # Two earlier rotations act on the new column of the tridiagonal matrix, then a third clears it.
        corner = c * alpha - c_before * s * beta
        size = np.maximum(np.hypot(corner, new_beta), tiny)
        step = (now - (s * alpha + c_before * c * beta) * w - s_before * beta * w_before) / size
        c_before, s_before, c, s = c, s, corner / size, new_beta / size
        found += c * left * step
        left = -s * left
        before, now, beta = now, new / np.maximum(new_beta, tiny), new_beta
        w_before, w = w, step
    return found


def _beside(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the spans of the orthonormal ``known``."""
    basis = np.hstack(known)
    new = new / np.maximum(_norms(new), np.finfo(np.float64).tiny)
    added: list[np.ndarray] = []
    for column in new.T:
        for _ in range(3):
            column = column - basis @ (basis.T @ column)
            size = np.linalg.norm(column)
            if size < 1e-10:
                break
            column = column / size
        else:
            basis = np.column_stack([basis, column])
            added.append(column)
    return np.array(added).reshape(-1, len(new)).T


def principal_components(spread: Spread, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``count`` largest eigenvalues of the covariance, their unit vectors (columns) and its trace.

    Fewer if the vectors spread in fewer directions.  Every residual is at the rounding error of a
    product.  Fails if that is not reached within ``MAX_ROUNDS`` rounds.
    """
    width = len(spread.sums)
    count = min(count, width)
    most = max(3 * count, min(width, 8 * count))
    locked, values = np.zeros((width, 0)), np.zeros(0)
    space = _beside(np.random.default_rng(7).normal(size=(width, count)), locked)
    image, trace = spread.times(space)
    for _ in range(MAX_ROUNDS):
        inner = space.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        wanted = count - len(values)
        residual = image[:, :wanted] - space[:, :wanted] * ritz[:wanted]
        residual -= locked @ (locked.T @ residual)
        largest = max(*values, *ritz) if len(values) else ritz[0]
        # Once the space holds all directions, nothing is left to correct.
        complete = space.shape[1] + len(values) == width
        open_ = np.flatnonzero(_norms(residual) > width * EPS * max(largest, 0)) if not complete else []
        done = open_[0] if len(open_) else wanted
        locked, values = np.hstack([locked, space[:, :done]]), np.append(values, ritz[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            real = order[values[order] > width * EPS * trace]
            return values[real], locked[:, real], trace
        space, image, ritz, residual = space[:, done:], image[:, done:], ritz[done:], residual[:, done:]
        wanted -= done
        if space.shape[1] + wanted > most:
            space = space[:, :2 * wanted]
            image, _ = spread.times(space)
        near, shift = space[:, :wanted], ritz[:wanted]

        def project(columns: np.ndarray) -> np.ndarray:
            columns = columns - locked @ (locked.T @ columns)
            return columns - near * (near * columns).sum(0)

        correction = minres(lambda t: project(spread.times(t)[0] - shift * t), -project(residual), INNER_STEPS)
        new = _beside(correction, locked, space)
        if not new.shape[1]:
            new = _beside(np.random.default_rng(len(values)).normal(size=(width, wanted)), locked, space)
        space, image = np.hstack([space, new]), np.hstack([image, spread.times(new)[0]])
    raise RuntimeError(f"principal components did not converge in {MAX_ROUNDS} rounds")


def whiten(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Each usable vector of ``vectors`` (``vec_id, embedding``) along each principal component.

    Returns ``vec_id, component`` (from 1, by falling spread), ``n`` (usable vectors), ``deviation`` (exact
    squared distance from the mean, times ``n`` squared; null if it has no 64-bit form), ``whitened``,
    ``explained`` (the component's share of all spread) and ``identity_error`` (largest absolute entry
    of the whitened covariance minus the identity).  Directions without spread are no components, so
    equal vectors, or a single one, give no rows.  See ``usable_vectors`` for those left out.
    """
    schema = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    usable = usable_vectors(vectors)
    spread = Spread.of(usable)
    if not spread.n:
        return vectors.sparkSession.createDataFrame([], schema)
    values, directions, trace = principal_components(spread, count)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums, scaled, k = spread.n, spread.sums, directions / np.sqrt(values), len(values)
    error = float(np.abs(scaled.T @ spread.times(scaled)[0] - np.eye(k)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _whole(batch.column(1), batch.num_rows)
            about = ((x * float(n) - sums) ** 2).sum(1)
            fits = about < 2.0**63 * (1 - 1e-9)
            deviation = np.zeros(len(x), np.int64)
            deviation[fits] = ((n * x[fits] - sums) ** 2).sum(1)
            repeat = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(repeat)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(repeat), n)), pa.array(deviation[repeat], mask=~fits[repeat]),
                pa.array(((x - sums / n) @ scaled).ravel()), pa.array(np.tile(values / trace, len(x))),
                pa.array(np.full(len(repeat), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All usable ``embeddings`` along their eight principal components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
