"""Reading the Parquet tables of a data folder, and the follow graph's typed edge view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def follows_as_edges(follows: DataFrame) -> DataFrame:
    """Follow rows as directed edges ``src`` (the follower) -> ``dst`` (the followed user).

    A row ``(user_id, follower_id)`` says that ``follower_id`` follows ``user_id``.  Rows without a
    follower are not edges.  Repeated rows and self-loops stay: nothing is deduplicated.
    """
    return (follows.where(F.col("follower_id").isNotNull())
            .select(F.col("follower_id").alias("src"), F.col("user_id").alias("dst")))


def follow_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``follow_edges`` table as ``(src, dst)`` edges."""
    return follows_as_edges(read_table(spark, tables_dir, "follow_edges"))


def weighted_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``weighted_links`` table: ``(src, dst, weight)``; a NULL weight is not a link."""
    return read_table(spark, tables_dir, "weighted_links").select("src", "dst", "weight")
