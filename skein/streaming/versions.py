"""Exactly-once tables for ``foreachBatch`` sinks.

A streaming query may hand the same micro-batch to ``foreachBatch`` twice (after a failure between
the sink's write and the query's own commit).  ``BatchVersions`` makes the sink idempotent: each
batch writes its tables under ``v=<batch_id>`` and then records ``batch_id`` in a commit log; a
batch already in the log is skipped, and readers only ever see committed versions.  All paths
live under one root on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.sources.staging import path_exists


class BatchVersions:
    """Committed per-batch versions of a sink's tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> str:
        return f"{self.root}/_commits"

    def committed(self) -> list[int]:
        if not path_exists(self.spark, self._log()):
            return []
        rows = self.spark.read.schema("batch_id bigint, entry bigint").parquet(self._log()).collect()
        return sorted(int(r.batch_id) for r in rows)

    def latest(self) -> int | None:
        done = self.committed()
        return done[-1] if done else None

    def path(self, batch_id: int, name: str) -> str:
        return f"{self.root}/v={batch_id}/{name}"

    def read(self, name: str, schema: str, batch_id: int | None = None) -> DataFrame:
        """The named table as of ``batch_id`` (default: the latest committed batch)."""
        b = self.latest() if batch_id is None else batch_id
        if b is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(b, name))

    def write(self, batch_id: int, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id, name))

    def commit(self, batch_id: int) -> None:
        (self.spark.createDataFrame([(batch_id,)], "batch_id bigint")
         .write.mode("overwrite").parquet(f"{self._log()}/entry={batch_id}"))


def drain(batch: DataFrame) -> None:
    """Run a micro-batch to completion without using its rows.

    A replayed batch must still execute: stateful operators upstream commit their state for the
    batch only when its plan runs.  The rows are discarded through the no-op sink.
    """
    batch.write.format("noop").mode("overwrite").save()


def replace_rows(current: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """``current`` with the rows of ``updates`` replacing (or adding) rows of the same key."""
    return current.join(updates.select(key), key, "left_anti").unionByName(updates)


def one_file_glob(path: str) -> str:
    """A glob that matches exactly one file.

    A file stream source watches a folder or a glob pattern; wrapping the last character of a
    file name in brackets turns the single file into a pattern that matches only itself.
    """
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def read_stream(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of Parquet rows with a fixed schema, optionally a few files per batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_available(query_writer, checkpoint: str):
    """Start a query that processes everything available now and wait for it to finish."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q

