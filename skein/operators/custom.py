"""Escape hatches for user code: per-row flat maps, per-key reducers and co-grouped functions.

All three run user functions over Arrow batches as pandas DataFrames, so Python sees whole
batches, never single rows.

* ``flat_map``: one function over each batch of a partition, with optional per-partition state
  that is created at the start and flushed at the end (the in-mapper combining pattern).
  ``RunningCounts`` is such a state for counting: it merges batches in bulk and holds a bounded number of ids.
* ``reduce_groups``: a function over all rows of one key.  With ``partial`` given it runs in two
  phases: ``partial`` on the rows of a key that lie in one input partition, then the final function
  on the partial results of that key.  A key holding a third of all rows is then spread over many
  tasks instead of being loaded into one.
* ``cogroup``: a function over one key's rows from two tables.  With ``partials`` given it also runs in
  two phases: a partial function per table condenses each key's rows batch by batch where they lie,
  and the final function gets both tables' partial results.  Without, it loads both groups of a key at
  once, which suits keys of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PandasFn = Callable[[pd.DataFrame], pd.DataFrame]


def summed(ids: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``ids`` in ascending order, each with the sum of its ``n``."""
    if not len(ids):
        return ids, n
    order = np.argsort(ids, kind="stable")
    ids, n = ids[order], n[order]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return ids[first], np.add.reduceat(n, first)


class RunningCounts:
    """Rows per id over many batches, in bounded memory.

    Batches wait until they hold as many rows as there are ids so far and are then merged at once, so the work
    grows with the rows however many ids differ.  Beyond ``most`` ids, ``add`` hands the counts over and
    starts anew: they are partial counts, to be summed per id.
    """

    def __init__(self, most: int = 2_000_000):
        self.most = most
        self._start()

    def _start(self) -> None:
        self.ids, self.n = np.empty(0, "int64"), np.empty(0, "int64")
        self.waiting: list[np.ndarray] = []
        self.rows = 0

    def add(self, ids: pd.Series) -> tuple[np.ndarray, np.ndarray] | None:
        """Count one batch of ids, none of them null; returns ``(ids, counts)`` when too many are held."""
        self.waiting.append(ids.to_numpy("int64"))
        self.rows += len(ids)
        if self.rows >= max(len(self.ids), 100_000):
            self._merge()
        return self.take() if len(self.ids) > self.most else None

    def _merge(self) -> None:
        ones = np.ones(self.rows, "int64")
        self.ids, self.n = summed(np.concatenate([self.ids, *self.waiting]), np.concatenate([self.n, ones]))
        self.waiting, self.rows = [], 0

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """The counts held, which are then forgotten."""
        self._merge()
        held = self.ids, self.n
        self._start()
        return held


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame, object], pd.DataFrame], schema: str,
             init: Callable[[], object] | None = None,
             flush: Callable[[object], pd.DataFrame] | None = None) -> DataFrame:
    """Turn each batch of rows into zero or more output rows.

    ``fn(batch, state)`` returns the rows for one batch (possibly empty); ``state`` comes from
    ``init()`` once per partition, and ``flush(state)`` emits what it holds at the partition's end.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = init() if init is not None else None
        for batch in batches:
            out = fn(batch, state)
            if out is not None and len(out):
                yield out
        if flush is not None:
            out = flush(state)
            if out is not None and len(out):
                yield out

    return df.mapInPandas(run, schema)


def reduce_groups(df: DataFrame, key: str, fn: PandasFn, schema: str,
                  partial: PandasFn | None = None, partial_schema: str | None = None) -> DataFrame:
    """Apply ``fn`` to the rows of each key (or, with ``partial``, to each key's partial results)."""
    if partial is None:
        return df.groupBy(key).applyInPandas(fn, schema)
    if partial_schema is None:
        raise ValueError("partial_schema is required with partial")
    sliced = df.withColumn("_slice", F.spark_partition_id())
    partial_cols = [f.split()[0] for f in partial_schema.split(",")]

    def run_partial(pdf: pd.DataFrame) -> pd.DataFrame:
        return partial(pdf.drop(columns=["_slice"]))

    partials = sliced.groupBy(key, "_slice").applyInPandas(run_partial, partial_schema)
    return partials.select(*partial_cols).groupBy(key).applyInPandas(fn, schema)


def _condensed(df: DataFrame, key: str, partial: PandasFn, schema: str) -> DataFrame:
    """``partial`` applied to each key's rows of each batch; no row is shuffled."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.concat([partial(rows) for _, rows in batch.groupby(key, dropna=False)])

    return df.mapInPandas(run, schema)


def cogroup(left: DataFrame, right: DataFrame, key: str,
            fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str,
            partials: tuple[PandasFn, PandasFn] | None = None,
            partial_schemas: tuple[str, str] | None = None) -> DataFrame:
    """Apply ``fn(left_rows, right_rows)`` to each key's rows from both tables.

    ``fn`` is also called for keys that only one table has, with no rows for the other; null keys are one
    key.  With ``partials``, one function per table, ``fn`` gets their results (which keep the key column)
    instead of the rows, and a busy key's rows are spread over all tasks that read them.
    """
    if partials is not None:
        if partial_schemas is None:
            raise ValueError("partial_schemas is required with partials")
        left, right = (_condensed(df, key, partial, columns)
                       for df, partial, columns in zip((left, right), partials, partial_schemas))
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(fn, schema)
