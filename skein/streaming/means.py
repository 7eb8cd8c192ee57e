"""Streaming per-key means of measurements.

The mean is a streaming aggregation whose running sums and counts live in Spark's checkpointed
state store; every micro-batch emits the keys it changed, and those rows replace the keys' rows
in the output table (one committed version per batch, see ``BatchVersions``).  NULL values are
skipped, an all-NULL key has a NULL mean and a NaN value makes its key's mean NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import scratch_path
from skein.sources.tables import table_path
from skein.streaming.versions import BatchVersions, drain, one_file_glob, read_stream, replace_rows, run_available

MEASUREMENT_SCHEMA = "key int, value double"
MEANS_SCHEMA = "key int, mean double"


def apply_mean_batch(versions: BatchVersions, updates: DataFrame, batch_id: int) -> None:
    """Replace the rows of the keys whose mean changed in this micro-batch."""
    if batch_id in versions.committed():
        drain(updates)
        return
    current = versions.read("means", MEANS_SCHEMA)
    versions.write(batch_id, "means", replace_rows(current, updates, "key"))
    versions.commit(batch_id)


def stream_means(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> BatchVersions:
    """Consume every measurement row available at ``source`` into the means table under ``root``."""
    versions = BatchVersions(spark, f"{root}/tables")
    means = (read_stream(spark, source, MEASUREMENT_SCHEMA, files_per_batch)
             .groupBy("key").agg(F.avg("value").alias("mean")))
    writer = means.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: apply_mean_batch(versions, df, batch_id))
    run_available(writer, f"{root}/checkpoint")
    return versions


def keyed_mean_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-key means kept current while ``measurements`` arrives as a stream."""
    source = one_file_glob(table_path(tables_dir, "measurements"))
    return stream_means(spark, source, scratch_path(spark, "mean-stream")).read("means", MEANS_SCHEMA)
