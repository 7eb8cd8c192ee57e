"""Toxicity scores: gradient-boosted trees over a few dense features, with isotonic calibration.

Features are rates over a text's words or characters: words of a learned lexicon, as written and
with disguised letters (``1d10t``) undone; lexicon words close to a second-person pronoun;
capitals; punctuation; and words that mix letters with other signs.  The lexicon is learned too:
words that a good share of toxic texts hold and clean ones hardly do.  Every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from skein.llm.words import small_batches, text_bytes, word_hashes
from skein.session import cut_lineage
from skein.sources.tables import read_table

# Labelled rows that trees and calibration are fitted on, and those of each label that the lexicon is
# learned from, at most and give or take the chance of the draw; taken by a hash of the id.
FIT_ROWS = 20_000
LEXICON_ROWS = 100_000
THRESHOLD = 0.7
# A lexicon word stands in this share of toxic texts at least, so the lexicon's size is bounded by
# the mean number of different words of a text divided by it; and it is so many times rarer in
# clean texts.
LEXICON_SHARE = 0.01
LEXICON_RATIO = 5.0
NEAR_WORDS = 5
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos ti tú usted tus su"
FEATURES = ["lexicon", "disguised", "near_you", "capitals", "marks", "mixed"]


def _letters(disguises: dict[str, str]) -> np.ndarray:
    """Words of letters: everything else in ASCII parts words, but for disguised letters."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 0
    table[65:91] = table[97:123] = np.arange(97, 123)
    for sign, letter in disguises.items():
        table[ord(sign)] = ord(letter)
    return table


PLAIN = _letters({})
UNDISGUISED = _letters({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _features(texts: pa.Array, lexicon: np.ndarray, second: np.ndarray) -> np.ndarray:
    data, offsets = text_bytes(texts)
    chars = np.maximum(np.diff(offsets), 1)
    words, bounds = word_hashes(texts, PLAIN)
    n = np.maximum(np.diff(bounds), 1)
    bad, you = np.isin(words, lexicon), np.isin(words, second)
    near = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(you)
    np.add.at(near, np.maximum(at - NEAR_WORDS, 0), 1)
    np.add.at(near, np.minimum(at + NEAR_WORDS + 1, len(words)), -1)
    open_words, open_bounds = word_hashes(texts, UNDISGUISED)
    letter = PLAIN[data] != 0
    sign = ~letter & (data > 32)
    inner = np.zeros(len(data), bool)
    inner[1:-1] = sign[1:-1] & letter[:-2] & letter[2:]
    return np.stack([
        _per_text(bad, bounds) / n,
        np.maximum(_per_text(np.isin(open_words, lexicon), open_bounds) - _per_text(bad, bounds), 0) / n,
        _per_text(bad & (np.cumsum(near)[:-1] > 0), bounds) / n,
        _per_text((data >= 65) & (data <= 90), offsets) / chars,
        _per_text(sign, offsets) / chars,
        _per_text(inner, offsets) / n,
    ], axis=1)


def with_features(docs: DataFrame, lexicon: list[int], text: str = "text") -> DataFrame:
    """``docs`` with ``_features``, an array of doubles; null counts as empty."""
    known = np.array(sorted(lexicon), np.int64).view(np.uint64)
    second = word_hashes(pa.array([SECOND_PERSON]), PLAIN)[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = _features(batch.column(batch.schema.get_field_index(text)), known, second)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(FEATURES), pa.int32()),
                                             pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "_features"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("_features", ArrayType(DoubleType()))]))


def learn_lexicon(labelled: DataFrame) -> list[int]:
    """Hashes of the words that mark toxic texts, from rows ``text, toxic``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = word_hashes(batch.column(0), PLAIN)
            lists = [np.unique(words[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.int64())), batch.column(1)], ["words", "toxic"])

    sizes = {r.toxic: r.n for r in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = (labelled.select("text", "toxic").mapInArrow(run, "words array<long>, toxic int")
              .select(F.explode("words").alias("word"), "toxic").groupBy("word")
              .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    found = counts.where((F.col("toxic") >= max(3, LEXICON_SHARE * toxic))
                         & (F.col("toxic") / max(toxic, 1) > LEXICON_RATIO * (F.col("clean") + 1) / max(clean, 1)))
    return [r.word for r in found.select("word").collect()]


class ToxicityModel:
    """A fitted lexicon, its trees and their calibration.  ``fit`` learns it, ``score`` applies it."""

    def __init__(self, lexicon: list[int], trees: object, calibration: object, rate: float) -> None:
        self.lexicon, self.trees, self.calibration, self.rate = lexicon, trees, calibration, rate

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, usable: Column, most_rows: int = FIT_ROWS) -> ToxicityModel:
        """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``) where ``usable``.

        A document labelled more than once is toxic if any label says so; null labels don't count.
        The lexicon learns from up to ``LEXICON_ROWS`` rows of each label, but for those of the calibration;
        trees and calibration learn from a sample of ``most_rows``, four fifths and one.  Both kinds of
        label get half of the sample, or what there is of them, and calibration weighs them by their
        true share.  Rows are drawn by their ids and labels alone and sent to the texts, so no text is
        shuffled.  Without two rows of each kind the model gives every text the share of toxic rows.
        """
        own = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & usable)
               .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
        sizes = {r.toxic: r["count"] for r in own.groupBy("toxic").count().collect()}
        toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
        rate = toxic / max(1, toxic + clean)

        def by_kind(if_toxic: float, if_clean: float) -> Column:
            return F.when(F.col("toxic") == 1, F.lit(if_toxic)).otherwise(F.lit(if_clean))

        share = by_kind(*[min(1.0, max(most_rows / 2, most_rows - other) / max(n, 1)) for n, other in ((toxic, clean), (clean, toxic))])
        place = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2**40
        drawn = place < share
        most = by_kind(*[min(1.0, max(LEXICON_ROWS, most_rows) / max(n, 1)) for n in (toxic, clean)])
        sample = cut_lineage(own.where(place < most))
        # Labels may lack their document.
        known = cut_lineage(docs.select("doc_id").join(F.broadcast(sample), "doc_id").distinct())
        labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
        part = F.xxhash64("doc_id", F.lit(1))
        ends = {r.toxic: r for r in known.where(drawn).groupBy("toxic").agg(F.min(part).alias("least"), F.max(part).alias("most")).collect()}
        if len(ends) < 2 or any(r.least == r.most for r in ends.values()):
            return cls([], None, None, rate)
        # The ends make sure that either part has rows of both kinds.
        held_out = drawn & ((part == by_kind(ends[1].least, ends[0].least))
                            | (F.pmod(part, F.lit(5)) == 0) & (part != by_kind(ends[1].most, ends[0].most)))
        lexicon = learn_lexicon(labelled.where(~held_out))
        fit = cut_lineage(with_features(labelled.where(drawn), lexicon).select(
            "doc_id", "toxic", array_to_vector("_features").alias("features"), (1 / share).alias("weight"), held_out.alias("held_out")))
        trees = GBTClassifier(featuresCol="features", labelCol="toxic", maxDepth=4, maxIter=20, stepSize=0.2, seed=1).fit(fit.where("not held_out"))
        held = trees.transform(fit.where("held_out")).select("toxic", "weight", vector_to_array("probability")[1].alias("raw"))
        calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", weightCol="weight", predictionCol="score").fit(held)
        return cls(lexicon, trees, calibration, rate)

    def score(self, docs: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
        """``docs`` with a column ``score``, the calibrated probability that a text is toxic."""
        if self.trees is None:
            return docs.withColumn(score, F.lit(self.rate))
        rows = with_features(docs, self.lexicon, text).withColumn("_vector", array_to_vector("_features"))
        trees = self.trees.copy().setFeaturesCol("_vector").setRawPredictionCol("_raw").setProbabilityCol("_both").setPredictionCol("_class")
        raw = trees.transform(rows).withColumn("_toxic", vector_to_array("_both")[1])
        self.calibration.setFeaturesCol("_toxic").setPredictionCol("_score")
        fair = self.calibration.transform(raw)
        return fair.select(*docs.columns, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_score")).alias(score))


def fold(doc_id: Column, folds: int) -> Column:
    """The fold a document belongs to; null ids are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``; one fold of three is never learned from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = ToxicityModel.fit(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score",
                                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
