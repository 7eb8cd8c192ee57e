"""Catalog tables: create, drop, overwrite-load and insert by position, plus parameterised SQL.

Tables are external Parquet tables at an explicit location, so their files live wherever the
caller says (on a cluster, shared storage) rather than in a session-local warehouse folder.
Inserts go by column position and cast to the table's types under ANSI rules, so a value that
does not fit (a count above the INT range, say) fails instead of wrapping.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table; dropping one that does not exist is not an error."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})


def create_table(spark: SparkSession, name: str, schema: StructType | str, location: str,
                 fmt: str = "parquet") -> DataFrame:
    """Create an external table at ``location`` unless a table of that name exists."""
    st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source=fmt, schema=st)
    return spark.table(name)


def insert_into(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Append (or replace with) ``df``'s rows, matched to the table's columns by position."""
    df.write.insertInto(name, overwrite=overwrite)


def load_table(df: DataFrame, name: str) -> None:
    """Replace a table's contents with ``df``; loading the same rows again changes nothing."""
    insert_into(df, name, overwrite=True)


def run_sql(spark: SparkSession, statements: Sequence[str],
            params: Mapping[str, object] | None = None) -> DataFrame:
    """Run statements in order with named parameters (``:name``) and return the last result."""
    result = None
    for stmt in statements:
        used = {k: v for k, v in (params or {}).items() if f":{k}" in stmt}
        result = spark.sql(stmt, args=used or None)
    if result is None:
        raise ValueError("no statements to run")
    return result
