r"""Dropping lines that many documents share, such as navigation, notices and footers.

Lines are counted batch by batch, as documents arrive.  A batch leaves a *run*: a table of its lines'
hashes, each with the number of documents that hold it, sorted and bucketed by hash.  Runs stand in
levels; once a level has ``FAN`` of them they are merged into one run of the next level, so there
are few runs however many batches came, and a line is rewritten once a level.  A new batch is
merge-anti-joined with the runs: lines that a run already knows to be shared by enough documents
need no more counting, and the new run holds only the others.

A line's key is the line without blanks ([\x20\x09-\x0D]) at its ends, A-Z in lower case; keys are
compared by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.words import small_batches
from skein.session import cut_lineage, scratch_table, shuffle_partitions
from skein.sources.tables import read_table

MIN_DOCUMENTS = 10
MIN_CHARS = 1
FAN = 3
# Parts in which a whole table is counted.
BATCHES = 4
KEY = ["key_a", "key_b"]


def line_keys(text: Column) -> Column:
    """The keys of a text's lines, in order; a null or empty text is one empty line."""
    upper = "".join(map(chr, range(65, 91)))
    lines = F.split(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()), "\n")
    return F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")))


def _hashed(key: str) -> list[Column]:
    return [F.xxhash64(F.lit(seed), key).alias(name) for seed, name in enumerate(KEY)]


def _merged(one: DataFrame, other: DataFrame) -> DataFrame:
    """Two runs as one.  Both are sorted and bucketed alike, so a merge join needs no shuffle."""
    added = other.withColumnRenamed("documents", "more")
    return (one.join(added.hint("merge"), KEY, "full")
            .select(*KEY, (F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("documents")))


class LineRuns:
    """The lines of all documents added so far, with how many documents hold them."""

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> None:
        self.spark, self.min_documents, self.min_chars = spark, min_documents, min_chars
        self.buckets = shuffle_partitions(spark)
        self.levels: list[list[str]] = []

    def _write(self, counts: DataFrame, level: int) -> None:
        name = scratch_table(self.spark, f"lines_{level}")
        (counts.repartition(self.buckets, *KEY).sortWithinPartitions(*KEY)
         .write.bucketBy(self.buckets, *KEY).sortBy(*KEY).saveAsTable(name))
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(name)

    def _drop(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})

    def _total(self, names: list[str]) -> DataFrame:
        return reduce(_merged, map(self.spark.table, names))

    def add(self, texts: DataFrame, text: str = "text") -> None:
        """Count the lines of another batch; each row is a document of its own."""
        counts = (texts.select(F.explode(F.array_distinct(line_keys(F.col(text)))).alias("line"))
                  .where(F.length("line") >= self.min_chars).select(*_hashed("line"))
                  .groupBy(*KEY).agg(F.count(F.lit(1)).alias("documents")))
        for name in (name for level in self.levels for name in level):
            shared = self.spark.table(name).where(F.col("documents") >= self.min_documents)
            counts = counts.join(shared.hint("merge"), KEY, "left_anti")
        self._write(counts, 0)
        self.compact()

    def compact(self) -> None:
        """Merge the runs of each full level into one of the next."""
        for level, names in enumerate(self.levels):
            if len(names) >= FAN:
                self.levels[level] = []
                self._write(self._total(names), level + 1)
                self._drop(names)

    def shared(self) -> DataFrame:
        """``(key_a, key_b)``: the lines that at least ``min_documents`` documents hold."""
        names = [name for level in self.levels for name in level]
        return self._total(names).where(F.col("documents") >= self.min_documents).select(*KEY)

    def release(self) -> None:
        """Drop all runs with their files."""
        self._drop([name for level in self.levels for name in level])
        self.levels = []


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, text, places`` as ``doc_id, text, n_lines, n_dropped``, the lines at ``places`` gone."""
    for batch in small_batches(batches):
        texts, counts, dropped = [], [], []
        for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            lines, gone = (text or "").split("\n"), set(places or ())
            texts.append("\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else text or "")
            counts.append(len(lines))
            dropped.append(len(gone))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
            ["doc_id", "text", "n_lines", "n_dropped"])


def drop_lines(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)``: each row of ``docs`` without the lines in ``shared``.

    ``n_lines`` counts lines before dropping.  A null text counts as empty, and an empty text is one
    empty line.  Rows may repeat and ``doc_id`` may be null; other columns are left out.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    lines = (docs.select("row", F.posexplode(line_keys(F.col("text"))).alias("place", "line"))
             .select("row", "place", *_hashed("line")))
    # A set: rows that repeat find each place once.
    places = (lines.join(cut_lineage(shared), KEY, "left_semi").groupBy("row")
              .agg(F.collect_set("place").alias("places")))
    return (docs.join(places, "row", "left").select("doc_id", "text", "places")
            .mapInArrow(_without_lines, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_lines long, n_dropped long"))


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS,
                      batches: int = BATCHES) -> DataFrame:
    """``drop_lines`` of all lines that at least ``min_documents`` rows of ``docs`` hold."""
    runs = LineRuns(docs.sparkSession, min_documents, min_chars)
    for part in range(batches):
        runs.add(docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)) == part))
    shared = cut_lineage(runs.shared())
    runs.release()
    return drop_lines(docs, shared)


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` with the digest of what is left of them."""
    return drop_shared_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
