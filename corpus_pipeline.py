"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)`` and returns documents
with the columns it was given; the last one adds their token ids.  ``tables_dir`` holds the labels
that the toxicity filter learns from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import bpe, exact_dedup, near_dedup, source_mix, toxicity
from skein.session import cut_lineage
from skein.sources.tables import read_table


def _packed(docs: DataFrame, row: Column) -> DataFrame:
    """``(row, doc)``: all columns in one, so that none can clash with those that a stage adds."""
    return docs.select(row.alias("row"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))


def _only(docs: DataFrame, row: Column, kept: DataFrame) -> DataFrame:
    """The ``docs`` whose ``row`` is among ``kept`` (one column), each such row once."""
    return (_packed(docs, row).join(kept.toDF("row").distinct(), "row", "left_semi")
            .dropDuplicates(["row"]).select("doc.*"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model learned from ``labels`` doesn't call toxic."""
    learnable = toxicity.fold(F.col("doc_id"), 3) != 1
    model = toxicity.ToxicityModel.fit(docs, read_table(spark, tables_dir, "labels"), learnable)
    rest = [c for c in docs.columns if c != "text"]
    scored = model.score(docs.select("text", F.struct(*(F.col(f"`{c}`") for c in rest)).alias("rest")))
    return (scored.where(F.col("score") < toxicity.THRESHOLD)
            .select(*(F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns)))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, runs of blanks counting as one space."""
    plain = exact_dedup.one_blank(F.col("text"))
    found = exact_dedup.exact_duplicates(docs.select("doc_id", plain.alias("text")))
    return _only(docs, F.struct("doc_id", F.sha2(plain, 256).alias("text_sha256")),
                 found.where("kept").select(F.struct("doc_id", "text_sha256")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _only(docs, F.xxhash64("doc_id", "text"), near_dedup.near_duplicates(docs).where("kept").select("row_id"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; equal rows are taken alike."""
    row = F.xxhash64("doc_id", "source", "text")
    sized = source_mix.sized(docs.select("doc_id", row.alias("row"), "source", "text"), "row")
    taken = source_mix.mix_sources(sized).groupBy("row").agg(F.max("epochs").alias("epochs")).where("epochs > 0")
    return (_packed(docs, row).join(taken, "row").select("doc", F.explode(F.sequence(F.lit(1), F.col("epochs"))))
            .select("doc.*"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with ``ids``, their tokens, and as ``text`` what these decode to."""
    return bpe.encode(docs, bpe.default_vocabulary(), decoded="text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is stored before the next begins."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
