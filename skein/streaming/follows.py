"""Streams over follow rows: the degree histogram, per-follower counts and hourly event counts.

Histogram.  Rows are counted per follower where they are read, so a busy follower reaches its state as
one row per partition.  Each follower's running row count lives in Spark's state store, kept by a stateful
operator (``applyInPandasWithState``) that emits, for every follower touched by a micro-batch,
its old and new count.  Followers are dealt to a fixed number of slots, each with one packed state, so a
function call serves many followers at once.  The sink turns those into bucket moves (-1 at the old degree, +1 at the
new) and merges them into the histogram table, so buckets never hold stale counts, empty buckets
disappear, and a micro-batch costs work in proportion to the slots it touches, at most one pass over the
packed counts.  The state is checkpointed with the query; the sink writes one committed version
per batch (see ``BatchVersions``), so replaying a batch is a no-op and a restarted query
continues without losing or double-counting rows.

Per-follower counts.  Each micro-batch's per-follower counts are added to the count table
(upsert: add to an existing follower, insert a new one), one committed version per batch.

Hourly counts.  Event time is ``followed_at`` with a 72-hour watermark: a row up to 72 hours
older than the latest event time seen still lands in its hour, and an hour's count is final once
event time passes its end by 72 hours.  Updated hours replace their rows in the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.custom import RunningCounts, summed
from skein.session import scratch_path
from skein.sources.tables import table_path
from skein.streaming.versions import BatchVersions, drain, one_file_glob, read_stream, replace_rows, run_available

FOLLOW_SCHEMA = "user_id bigint, follower_id bigint, followed_at timestamp"
COUNTS_SCHEMA = "id bigint, degree bigint"
HISTOGRAM_SCHEMA = "degree bigint, n_users bigint"
HOURLY_SCHEMA = "window_start timestamp, n_follows bigint"
LATENESS = "72 hours"
# Followers share this many states; the number must stay the same for as long as a checkpoint is used.
SLOTS = 4096


def apply_count_batch(versions: BatchVersions, batch: DataFrame, batch_id: int) -> None:
    """Upsert one micro-batch's per-follower row counts into the count table."""
    if batch_id in versions.committed():
        return
    counts = versions.read("counts", COUNTS_SCHEMA)
    delta = (batch.where(F.col("follower_id").isNotNull())
             .groupBy(F.col("follower_id").alias("id")).agg(F.count(F.lit(1)).alias("n")))
    updated = (delta.join(counts, "id", "left")
               .select("id", (F.coalesce(F.col("degree"), F.lit(0)) + F.col("n")).alias("degree")))
    versions.write(batch_id, "counts", replace_rows(counts, updated, "id"))
    versions.commit(batch_id)


def stream_follower_counts(spark: SparkSession, source: str, root: str,
                           files_per_batch: int | None = None) -> BatchVersions:
    """Consume every follow row available at ``source`` into the count table under ``root``."""
    versions = BatchVersions(spark, f"{root}/tables")
    rows = read_stream(spark, source, FOLLOW_SCHEMA, files_per_batch).select("follower_id")
    writer = rows.writeStream.foreachBatch(lambda df, batch_id: apply_count_batch(versions, df, batch_id))
    run_available(writer, f"{root}/checkpoint")
    return versions


def _count_in_place(batches):
    """Rows per follower of each partition of a micro-batch, before any shuffle."""
    import pandas as pd

    counts = RunningCounts()
    for batch in batches:
        full = counts.add(batch["follower_id"])
        if full is not None:
            yield pd.DataFrame({"follower_id": full[0], "n": full[1]})
    ids, n = counts.take()
    yield pd.DataFrame({"follower_id": ids, "n": n})


def _count_moves(key, batches, state):
    """Stateful step for one slot of followers: add this micro-batch's rows to their running counts and
    report each touched follower's count before and after.

    The state holds the slot's followers in ascending order and their counts, both as packed 64-bit integers.
    """
    import numpy as np
    import pandas as pd

    new = [(b["follower_id"].to_numpy("int64"), b["n"].to_numpy("int64")) for b in batches]
    ids, n = summed(np.concatenate([i for i, _ in new]), np.concatenate([c for _, c in new]))
    known, counts = (np.frombuffer(bytes(packed), "int64") for packed in (state.get if state.exists else (b"", b"")))
    old = np.zeros(len(ids), "int64")
    _, here, there = np.intersect1d(ids, known, assume_unique=True, return_indices=True)
    old[here] = counts[there]
    known, counts = summed(np.concatenate([known, ids]), np.concatenate([counts, n]))
    state.update((known.tobytes(), counts.tobytes()))
    yield pd.DataFrame({"id": ids, "old": old, "new": old + n})


def apply_histogram_moves(versions: BatchVersions, moves: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of (old, new) follower counts into the histogram table."""
    if batch_id in versions.committed():
        drain(moves)
        return
    hist = versions.read("histogram", HISTOGRAM_SCHEMA)
    change = (moves.select(F.explode(F.array(
                  F.struct(F.col("old").alias("degree"), F.lit(-1).alias("d")),
                  F.struct(F.col("new").alias("degree"), F.lit(1).alias("d")))).alias("m"))
              .select("m.*").where(F.col("degree") > 0)
              .groupBy("degree").agg(F.sum("d").alias("change")))
    new_hist = (hist.join(change, "degree", "full_outer")
                .select("degree", (F.coalesce(F.col("n_users"), F.lit(0))
                                   + F.coalesce(F.col("change"), F.lit(0))).cast("bigint").alias("n_users"))
                .where(F.col("n_users") > 0))
    versions.write(batch_id, "histogram", new_hist)
    versions.commit(batch_id)


def stream_degree_histogram(spark: SparkSession, source: str, root: str,
                            files_per_batch: int | None = None) -> BatchVersions:
    """Consume every follow row available at ``source`` into the histogram under ``root``."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    versions = BatchVersions(spark, f"{root}/tables")
    rows = (read_stream(spark, source, FOLLOW_SCHEMA, files_per_batch)
            .where(F.col("follower_id").isNotNull()).select("follower_id"))
    counts = rows.mapInPandas(_count_in_place, "follower_id bigint, n bigint")
    slot = F.pmod(F.xxhash64("follower_id"), F.lit(SLOTS))
    moves = counts.withColumn("slot", slot).groupBy("slot").applyInPandasWithState(
        _count_moves, "id bigint, old bigint, new bigint", "ids binary, counts binary", "append", GroupStateTimeout.NoTimeout)
    writer = moves.writeStream.outputMode("append").foreachBatch(
        lambda df, batch_id: apply_histogram_moves(versions, df, batch_id))
    run_available(writer, f"{root}/checkpoint")
    return versions


def degree_histogram_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follow-degree histogram kept current while ``follow_edges`` arrives as a stream."""
    source = one_file_glob(table_path(tables_dir, "follow_edges"))
    versions = stream_degree_histogram(spark, source, scratch_path(spark, "histogram-stream"))
    return versions.read("histogram", HISTOGRAM_SCHEMA)


def out_degree_streaming_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-follower counts upserted batch by batch while ``follow_edges`` arrives as a stream."""
    source = one_file_glob(table_path(tables_dir, "follow_edges"))
    versions = stream_follower_counts(spark, source, scratch_path(spark, "out-degree-stream"))
    return versions.read("counts", COUNTS_SCHEMA)


def apply_hourly_batch(versions: BatchVersions, updates: DataFrame, batch_id: int) -> None:
    """Replace the rows of the hours whose count changed in this micro-batch."""
    if batch_id in versions.committed():
        drain(updates)
        return
    current = versions.read("hourly", HOURLY_SCHEMA)
    versions.write(batch_id, "hourly", replace_rows(current, updates, "window_start"))
    versions.commit(batch_id)


def stream_hourly_counts(spark: SparkSession, source: str, root: str,
                         files_per_batch: int | None = None) -> BatchVersions:
    """Consume every follow row available at ``source`` into the hourly count table."""
    versions = BatchVersions(spark, f"{root}/tables")
    rows = read_stream(spark, source, FOLLOW_SCHEMA, files_per_batch).select("followed_at")
    hourly = (rows.where(F.col("followed_at").isNotNull())
              .withWatermark("followed_at", LATENESS)
              .groupBy(F.window("followed_at", "1 hour"))
              .agg(F.count(F.lit(1)).alias("n_follows"))
              .select(F.col("window.start").alias("window_start"), "n_follows"))
    writer = hourly.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: apply_hourly_batch(versions, df, batch_id))
    run_available(writer, f"{root}/checkpoint")
    return versions


def follows_per_hour_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow events per UTC hour of event time, tolerating rows up to three days late."""
    source = one_file_glob(table_path(tables_dir, "follow_edges"))
    return stream_hourly_counts(spark, source, scratch_path(spark, "hourly-stream")).read("hourly", HOURLY_SCHEMA)


FOLLOWS_PER_HOUR_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, followed_at::TIMESTAMP) AS window_start, count(*) AS n_follows
FROM follow_edges WHERE followed_at IS NOT NULL GROUP BY 1
"""
