"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight (Efraimidis-Spirakis), so
taking a source's documents by ascending key is a quality-weighted sample.  A source whose target
exceeds its size is taken whole as often as it fits; the rest is filled by key until the sizes
taken add up to the target.

The running sum over a source is never one sorted list.  Keys fall into bins of equal width on a
log scale, where the logarithm of a weighted exponential has a density of at most 1/e at any
weight: no bin can hold more than a small share of a source.  Sums per bin find the one bin in
which the target is reached, and only that bin is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.session import cut_lineage
from skein.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SHARES = (5, 2, 1)
MOST_EPOCHS = 3
BINS_PER_UNIT = 4096


def word_count(text: Column) -> Column:
    """Number of words parted by ASCII blanks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A plain quality weight from 0.05 to 1: the share of characters that are neither digits,
    signs nor control characters."""
    odd = F.length(text) - F.length(F.translate(text, "0123456789#$%&*+/<=>@[\\]^_`{|}~\x00", ""))
    return F.greatest(F.lit(0.05), F.coalesce(1 - F.try_divide(odd, F.length(text)), F.lit(0.05)))


def sampling_key(weight: Column, *identity: Column, seed: int = 0) -> Column:
    """An exponential variable divided by ``weight``, fixed by ``identity`` and ``seed``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + 0.5) / float(1 << 53)
    return -F.ln(uniform) / weight


def source_targets(sources: DataFrame, shares: tuple[int, ...] = SHARES,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``sources`` (``source, source_size``) with ``target``; the targets add up to all sizes.

    Sources by code point, null last, weigh ``shares`` in turn.  A target stops at ``most_epochs``
    times its source's size and the excess is shared out again by weight, which is the same as one
    level for all that don't stop: target = weight * level.  Sources stop in the order of size per
    weight, and a level that lets too many of them stop comes out too low: the largest one that
    keeps to the limit of its own source holds.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit", "rank")
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    ranked = (sources.withColumn("rank", F.row_number().over(every) - 1)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, shares)), F.col("rank") % len(shares) + 1))
              .withColumn("most", most_epochs * F.col("source_size"))
              .withColumn("limit", F.col("most") / F.col("weight")))
    levels = ranked.withColumn("level", (total - F.coalesce(F.sum("most").over(before), F.lit(0)))
                               / F.sum("weight").over(rest))
    level = F.max(F.when(F.col("level") <= F.col("limit"), F.col("level"))).over(Window.partitionBy())
    return (levels.withColumn("level", level)
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def mix_sources(docs: DataFrame, shares: tuple[int, ...] = SHARES, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``docs`` (``source, size, sort_key`` and others) with ``source_size, target, epochs``.

    ``epochs`` says how often the mix takes a row: whole passes over its source, and one more for
    rows whose middle lies within what is then missing.  So a source misses its target by half a
    document at most.  Empty documents and sources of size 0 are taken with the rows around them.
    A null source is a source of its own.
    """
    docs = cut_lineage(docs.withColumn("bin", F.floor(F.ln("sort_key") * BINS_PER_UNIT)))
    bins = docs.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    sources = cut_lineage(source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")),
                                         shares, most_epochs)
                          .withColumn("passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
                          .withColumn("missing", F.col("target") - F.col("passes") * F.col("source_size"))
                          .withColumnRenamed("source", "_source"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    upto = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    last = (bins.withColumn("before", F.coalesce(F.sum("bin_size").over(upto), F.lit(0)))
            .join(sources, same)
            .where((F.col("before") <= F.col("missing")) & (F.col("missing") < F.col("before") + F.col("bin_size")))
            .groupBy("_source").agg(F.min("bin").alias("last_bin"), F.min_by("before", "bin").alias("before")))
    plan = cut_lineage(sources.join(last.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s")), "left")
                       .drop("_s"))
    joined = docs.join(plan, same).drop("_source")
    inner = Window.partitionBy("source", "bin").orderBy("sort_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    whole = joined.where(~F.col("bin").eqNullSafe(F.col("last_bin"))).withColumn(
        "more", (F.col("missing") > 0) & (F.col("last_bin").isNull() | (F.col("bin") < F.col("last_bin"))))
    split = joined.where(F.col("bin") == F.col("last_bin")).withColumn(
        "more", F.col("before") + F.coalesce(F.sum("size").over(inner), F.lit(0)) + F.col("size") / 2 <= F.col("missing"))
    return (whole.unionByName(split).withColumn("epochs", (F.col("passes") + F.col("more").cast("int")).cast("int"))
            .drop("bin", "passes", "missing", "last_bin", "before", "more", "sort_key"))


def sized(docs: DataFrame, *more: str) -> DataFrame:
    """What the mix needs of documents: id, source, size in words and sampling key."""
    return docs.select("doc_id", "source", *more, word_count(F.col("text")).alias("size"),
                       sampling_key(letter_share(F.col("text")), F.col("doc_id")).alias("sort_key"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each of the ``documents``, repeats counted."""
    mix = mix_sources(sized(read_table(spark, tables_dir, "documents")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size")).alias("taken"))
