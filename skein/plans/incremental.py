"""Incremental maintenance of the per-follower count table, one day of follow rows at a time.

A batch is the rows of one UTC calendar day of ``followed_at``; rows without a time form one last
batch.  Batches are merged in day order.

The table under ``table_root`` is kept merge-on-read: merging a batch writes that day's
per-follower row counts as its own delta (``deltas/day=<day>``), and the table's value is the sum
of all deltas per follower.  Spark's commit protocol writes a delta's ``_SUCCESS`` marker only
after all its files are in place, so the marker is the ledger entry that says the batch is
merged.  Consequently:

* a merged batch is skipped when it is offered again, so a replay never counts it twice;
* a run stopped at any point resumes at the first batch without a marker (a half-written delta
  is simply written again);
* merging a batch costs work proportional to that day's rows, not to the whole table.

Late rows.  About one follow in fifty arrives days after it happened, when its day is merged already.
Every run compares each day's rows in the input with the rows its deltas hold.  Where they differ, the
day is counted again and the difference per follower is written as a *correction*, a further delta
``deltas/day=<day>.<k>`` with positive and, for withdrawn rows, negative counts.  What was written
before stays as it is, so corrections also work for days that a base covers.  A day whose rows changed
but not their number is not noticed.

Compaction keeps reads cheap: once ``compact_every`` deltas are not yet folded in, their sum with the
previous base is written as a new base (``base=<n>/counts``) together with the list of deltas it
covers (``base=<n>/days``, written last, so a base without it is ignored).  A read takes the latest
complete base plus the deltas that it does not cover.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import scratch_path, shuffle_partitions
from skein.sources.staging import is_complete, path_exists
from skein.sources.tables import table_path

NO_DAY = "none"
COUNTS_SCHEMA = "id bigint, degree bigint"


def delta_path(table_root: str, day: str) -> str:
    return f"{table_root.rstrip('/')}/deltas/day={day}"


def merged_batches(spark: SparkSession, table_root: str, days: list[str]) -> set[str]:
    """Those of ``days`` whose delta is complete (has its success marker).

    File listings hide ``_SUCCESS`` markers, so each day's marker is looked up by name; the
    lookups run concurrently.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        flags = list(pool.map(lambda d: is_complete(spark, delta_path(table_root, d)), days))
    return {d for d, ok in zip(days, flags) if ok}


def stored_deltas(spark: SparkSession, table_root: str, days: list[str]) -> dict[str, list[str]]:
    """The complete deltas of each of ``days`` that has any: its first one, then its corrections."""
    found = {day: [day] for day in sorted(merged_batches(spark, table_root, days))}
    open_days = list(found)
    while open_days:
        following = {f"{day}.{len(found[day])}": day for day in open_days}
        more = merged_batches(spark, table_root, list(following))
        for name in more:
            found[following[name]].append(name)
        open_days = [following[name] for name in more]
    return found


def latest_base(spark: SparkSession, table_root: str) -> tuple[int, set[str]]:
    """Number of the latest complete base (0 for none) and the deltas it covers."""
    root = table_root.rstrip("/")
    n = 0
    while is_complete(spark, f"{root}/base={n + 1}/days"):
        n += 1
    if not n:
        return 0, set()
    days = spark.read.schema("day string").parquet(f"{root}/base={n}/days").collect()
    return n, {r.day for r in days}


def read_deltas(spark: SparkSession, table_root: str, names: list[str]) -> DataFrame:
    """``(id, degree, day)``: the rows of the named deltas, corrections under the day they correct."""
    root = table_root.rstrip("/")
    if not names:
        return spark.createDataFrame([], COUNTS_SCHEMA + ", day string")
    return (spark.read.schema(COUNTS_SCHEMA + ", day string").option("basePath", f"{root}/deltas")
            .parquet(*[delta_path(root, name) for name in names])
            .withColumn("day", F.substring_index("day", ".", 1)))


def read_counts(spark: SparkSession, table_root: str, days: list[str]) -> DataFrame:
    """The table's value: per follower, the latest base plus the deltas of ``days`` it lacks."""
    root = table_root.rstrip("/")
    base, covered = latest_base(spark, root)
    names = [name for own in stored_deltas(spark, root, days).values() for name in own if name not in covered]
    counts = read_deltas(spark, root, names).select("id", "degree")
    if base:
        counts = counts.union(spark.read.schema(COUNTS_SCHEMA).parquet(f"{root}/base={base}/counts"))
    return (counts.groupBy("id").agg(F.sum("degree").cast("bigint").alias("degree"))
            .where(F.col("degree") != 0))


def compact(spark: SparkSession, table_root: str, days: list[str]) -> None:
    """Fold every delta into a new base table."""
    root = table_root.rstrip("/")
    base, covered = latest_base(spark, root)
    merged = sorted(covered.union(*stored_deltas(spark, root, days).values()))
    read_counts(spark, root, days).write.mode("overwrite").parquet(f"{root}/base={base + 1}/counts")
    (spark.createDataFrame([(d,) for d in merged], "day string").coalesce(1)
     .write.mode("overwrite").parquet(f"{root}/base={base + 1}/days"))


def merge_daily_batches(spark: SparkSession, input_path: str, table_root: str,
                        compact_every: int = 32) -> DataFrame:
    """Bring the count table under ``table_root`` up to date with every day of ``input_path``
    (a follow table) and return its contents ``(id, degree)``."""
    root = table_root.rstrip("/")
    # UTC calendar day from the instant itself, whatever the session time zone is.
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("followed_at") / F.lit(86_400_000_000)).cast("int"))
    rows = (spark.read.parquet(input_path).where(F.col("follower_id").isNotNull())
            .select(F.col("follower_id").alias("src"), F.coalesce(utc_day.cast("string"), F.lit(NO_DAY)).alias("day")))
    offered = {r.day: r.rows for r in rows.groupBy("day").agg(F.count(F.lit(1)).alias("rows")).collect()}
    batches = sorted(offered, key=lambda day: (day == NO_DAY, day))
    stored = stored_deltas(spark, root, batches)
    counted = {r.day: r.rows for r in read_deltas(spark, root, [name for own in stored.values() for name in own])
               .groupBy("day").agg(F.sum("degree").alias("rows")).collect()}
    pending = [day for day in batches if offered[day] != counted.get(day, 0)]
    if pending:
        changes = rows.where(F.col("day").isin(pending)).select("day", F.col("src").alias("id"), F.lit(1).cast("bigint").alias("degree"))
        known = [name for day in pending for name in stored.get(day, [])]
        if known:
            changes = changes.union(read_deltas(spark, root, known).select("day", "id", -F.col("degree")))
        staged = scratch_path(spark, "counted-days")
        (changes.groupBy("day", "id").agg(F.sum("degree").alias("degree")).where(F.col("degree") != 0)
         .repartition("day", F.pmod("id", F.lit(shuffle_partitions(spark)))).write.partitionBy("day").parquet(staged))
        for day in pending:
            name = f"{day}.{len(stored[day])}" if day in stored else day
            (spark.read.schema(COUNTS_SCHEMA).parquet(f"{staged}/day={day}")
             .write.mode("overwrite").parquet(delta_path(root, name)))
            stored.setdefault(day, []).append(name)
    _, covered = latest_base(spark, root)
    if sum(name not in covered for own in stored.values() for name in own) >= compact_every:
        compact(spark, root, batches)
    return read_counts(spark, root, batches)


def out_degree_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-follower counts maintained by merging the follow rows one day at a time."""
    return merge_daily_batches(spark, table_path(tables_dir, "follow_edges"),
                               scratch_path(spark, "out-degree-table"))
