"""Keyed measurement queries (``measurements(key, value)``): means, sums and user reducers.

NULL values are skipped; a key whose values are all NULL gets NULL; a NaN value makes that key's
result NaN.  Repeated rows count each time.  All aggregates are partial-then-final, so the hot
key (a large share of all rows) costs one partial row per partition.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.custom import reduce_groups
from skein.operators.relational import mean_by, quartiles_by, sum_by
from skein.session import cut_lineage, scratch_path
from skein.sources.sinks import write_delimited
from skein.sources.tables import read_table, table_path


def keyed_mean_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """The whole mean job: mean value per key, written as ``key<TAB>mean`` part files."""
    means = cut_lineage(mean_by(spark.read.parquet(input_path), "key", "value"))
    write_delimited(means, output_path, sep="\t")
    return means


def keyed_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean job over ``measurements``, writing ``key<TAB>mean`` lines to a scratch folder."""
    return keyed_mean_job(spark, table_path(tables_dir, "measurements"), scratch_path(spark, "keyed-mean"))


KEYED_MEAN_SQL = "SELECT key, avg(value) AS mean FROM measurements GROUP BY key"


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total of the measured values per key."""
    return sum_by(read_table(spark, tables_dir, "measurements"), "key", "value")


SUM_BY_KEY_SQL = "SELECT key, sum(value) AS total FROM measurements GROUP BY key"


def _partial_moments(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per slice of one key: rows, non-NULL values, their sum (NaN aside) and NaN presence.

    NULL and NaN both arrive as NaN in pandas, so the flags computed in Spark tell them apart.
    """
    present = ~pdf["is_null"]
    finite = present & ~pdf["is_nan"]
    return pd.DataFrame({
        "key": [pdf["key"].iloc[0]],
        "n_rows": [len(pdf)],
        "n_values": [int(present.sum())],
        "total": [float(pdf.loc[finite, "value"].sum())],
        "has_nan": [bool(pdf["is_nan"].any())],
    })


def _final_moments(pdf: pd.DataFrame) -> pd.DataFrame:
    """Combine one key's slices into row count, value count and mean."""
    n_values = int(pdf["n_values"].sum())
    mean = float(pdf["total"].sum()) / n_values if n_values else None
    # A NaN leaving pandas would arrive as NULL, so NaN is flagged and restored in Spark.
    return pd.DataFrame({"key": [pdf["key"].iloc[0]], "n_rows": [int(pdf["n_rows"].sum())],
                         "n_values": [n_values], "mean": [mean], "is_nan": [bool(pdf["has_nan"].any())]})


def reduce_groups_user_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user reducer over each key's values (row count, value count, mean), run in two phases
    so that a key holding a large share of the rows is split over many tasks."""
    v = F.col("value")
    rows = read_table(spark, tables_dir, "measurements").select(
        "key", "value", v.isNull().alias("is_null"), F.coalesce(F.isnan(v), F.lit(False)).alias("is_nan"))
    out = reduce_groups(
        rows, "key", _final_moments, "key int, n_rows bigint, n_values bigint, mean double, is_nan boolean",
        partial=_partial_moments,
        partial_schema="key int, n_rows bigint, n_values bigint, total double, has_nan boolean")
    return out.select("key", "n_rows", "n_values",
                      F.when(F.col("is_nan"), F.lit(float("nan"))).otherwise(F.col("mean")).alias("mean"))


REDUCE_GROUPS_USER_FUNCTION_SQL = """
SELECT key, count(*) AS n_rows, count(value) AS n_values, avg(value) AS mean
FROM measurements GROUP BY key
"""


def measurement_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured values more than three quartile distances outside their key's quartiles.

    Only finite values count.  ``low`` and ``high`` are the limits, which are no spikes themselves.
    """
    finite = read_table(spark, tables_dir, "measurements").where(F.abs("value") < float("inf")).select("key", "value")
    reach = 3 * (F.col("q3") - F.col("q1"))
    limits = quartiles_by(finite, "key", "value").select("key", (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))
    return finite.join(limits, "key").where("value < low OR value > high").select("key", "value", "low", "high")


MEASUREMENT_SPIKES_SQL = """
WITH f AS (SELECT key, value FROM measurements WHERE isfinite(value)),
s AS (SELECT key, count(*) AS n, list(value ORDER BY value) AS v FROM f GROUP BY key),
q AS (SELECT key, v[(n + 3) // 4] AS q1, v[(3 * n + 3) // 4] AS q3 FROM s),
l AS (SELECT key, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high FROM q)
SELECT key, value, low, high FROM f JOIN l USING (key) WHERE value < low OR value > high
"""
