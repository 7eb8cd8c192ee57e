"""Session helpers: the shared folder for checkpoints and staged tables.

Iterative jobs cut lineage with reliable checkpoints and staged Parquet tables.  Both live
under the folder the cluster names in ``spark.checkpoint.dir``; on a cluster that folder must be
shared storage, so it is read from the session and never invented.  Only a local session without
one gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Rows that one task groups at most, so that its memory stays the same however large a table is.
TASK_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, configuring it from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skein-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: iterative jobs need a folder that every executor can reach"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for one run's staged tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def scratch_table(spark: SparkSession, name: str) -> str:
    """A new, unique name for a managed table whose files lie under the checkpoint folder.

    Dropping the table deletes its files.
    """
    root = checkpoint_root(spark).rstrip("/")
    database = "scratch_" + hashlib.md5(root.encode()).hexdigest()[:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/tables'")
    return f"{database}.{name}_{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(spark: SparkSession, rows: int) -> int:
    """How many partitions hold ``rows`` with ``TASK_ROWS`` in each; at least the session's count."""
    return max(shuffle_partitions(spark), math.ceil(rows / TASK_ROWS))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint so later plans start from stored data.

    The stored data survives the loss of executors and its size is known to the planner, so a
    small state can be broadcast in the next round.  (Its partitioning is not kept under adaptive
    execution; co-located joins use bucketed tables instead, see ``EdgeLayout``.)
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
