"""Scoring texts with a bigram model by deleted interpolation.

A word's probability is a mixture of three estimates: how often it follows the word before it, how
often it stands anywhere, and a uniform one for words never seen.  The mixture depends on how
frequent the word before is: each bucket of context frequencies has weights of its own, learned by
expectation-maximisation on a part of the corpus that is deleted from the counts for it.

Counts are never gathered in one place.  Documents are dealt into blocks.  A block sends each
different word and word pair it holds once, with its own count, to the bucket that its hash belongs
to.  Buckets add up and answer with the corpus counts in the block's order, so the answer is a list
of numbers without keys.  The block then looks up all its texts' words in it.  Keys and counts travel
packed in arrays, not as a row each.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.words import mix, word_hashes
from skein.session import cut_lineage
from skein.sources.tables import read_table

FOLDS = 10
HELD_OUT, DELETED = 0, 1
BLOCK_BYTES = 16 << 20
# Pseudo-count of the plain unigram score that every text gets for comparison.
ADDED = 0.1
EM_ROUNDS = 60
LEAST_WEIGHT = 1e-6
STEPS = 20  # steps per decade in which probabilities are tallied for learning weights
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
WORDS, PAIRS = 0, 1


def pack(values: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers as compressed byte planes, after their count."""
    planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    """What ``pack`` was given."""
    n = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], 8 * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, n).T).view(np.uint64).ravel()


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, of all (previous, token) pairs, and where each text's tokens begin.

    A text's tokens are its words and one end; the first follows a start.
    """
    words, bounds = word_hashes(texts)
    n = len(bounds) - 1
    ends = bounds[1:] + np.arange(n)
    tokens = np.empty(len(words) + n, np.uint64)
    is_word = np.ones(len(tokens), bool)
    is_word[ends] = False
    tokens[is_word], tokens[ends] = words, END
    starts = np.concatenate([[0], ends + 1])
    before = np.concatenate([[START], tokens[:-1]])
    before[starts[:-1]] = START
    return tokens, mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens), starts


def in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """``(doc_id, text, fold, block)``; the deleted fold has blocks of its own, from ``blocks`` on."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS, F.lit(HELD_OUT))
    spread = F.xxhash64("doc_id", F.octet_length("text"))
    return (docs.select("doc_id", "text", fold.cast("int").alias("fold")).withColumn(
        "block", F.when(F.col("fold") == DELETED, blocks + F.pmod(spread, F.lit(math.ceil(blocks / FOLDS))))
        .otherwise(F.pmod(spread, F.lit(blocks))).cast("int")))


def _requests(bits: int) -> Callable[[pa.Table], pa.Table]:
    """A block's different words and pairs with their counts in texts to learn from, by bucket."""

    def run(table: pa.Table) -> pa.Table:
        tokens, pairs, starts = tokens_of(table.column("text").combine_chunks())
        learned = np.repeat(table.column("fold").to_numpy() != HELD_OUT, np.diff(starts))
        block, rows = table.column("block")[0].as_py(), []
        for kind, keys in ((WORDS, tokens), (PAIRS, pairs)):
            order = keys.argsort()
            keys = keys[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            counts = np.add.reduceat(learned[order].astype(np.uint64), first)
            keys = keys[first]
            bucket = (keys >> np.uint64(64 - bits)).astype(np.int64)
            cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(keys)]):
                rows.append((kind, int(bucket[a]), block, pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(counts[a:b])))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                                    ["kind", "bucket", "block", "keys", "counts"])

    return run


def _answers(blocks: int) -> Callable[[pa.Table], pa.Table]:
    """For each block that asked a bucket: corpus counts in its order, with and without the deleted fold."""

    def run(table: pa.Table) -> pa.Table:
        kind, bucket = table.column("kind")[0].as_py(), table.column("bucket")[0].as_py()
        asking = table.column("block").to_numpy()
        keys = [np.cumsum(unpack(k)) for k in table.column("keys").to_pylist()]
        counts = np.concatenate([unpack(c) for c in table.column("counts").to_pylist()]).astype(np.float64)
        sizes = np.array([len(k) for k in keys])
        known, place = np.unique(np.concatenate(keys), return_inverse=True)
        deleted = np.repeat(asking >= blocks, sizes)
        every = np.bincount(place, counts, len(known)).astype(np.uint64)
        rest = np.bincount(place, counts * ~deleted, len(known)).astype(np.uint64)
        cuts = np.cumsum(sizes)[:-1]
        out = [(b, kind, bucket, pack(every[own]), pack(rest[own]) if b >= blocks else None, None, None, None)
               for b, own in zip(asking.tolist(), np.split(place, cuts))]
        out.append((-1, kind, bucket, None, None, int((every > 0).sum()), int(every.sum()), int(rest.sum())))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
            pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))],
            ["block", "kind", "bucket", "every", "rest", "types", "total", "total_rest"])

    return run


def _counts(docs: pa.Table, answers: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a block the counts of itself, its context and both; where texts begin."""
    tokens, pairs, starts = tokens_of(docs.column("text").combine_chunks())
    kinds, buckets, packed = (answers.column(c).to_pylist() for c in ("kind", "bucket", column))
    found = []
    for kind, keys in ((WORDS, tokens), (PAIRS, pairs)):
        own = sorted((b, i) for i, (k, b) in enumerate(zip(kinds, buckets)) if k == kind)
        found.append(np.concatenate([unpack(packed[i]) for _, i in own])[np.unique(keys, return_inverse=True)[1]])
    word, pair = (c.astype(np.float64) for c in found)
    return word, np.concatenate([[0.0], word[:-1]]), pair, starts


def estimates(word: np.ndarray, context: np.ndarray, pair: np.ndarray, total: int, types: int) -> np.ndarray:
    """The three estimates of each token, columns from the most to the least specific."""
    return np.stack([pair / np.maximum(context, 1), word / max(total, 1), np.full(len(word), 1 / (types + 1))], axis=1)


def context_bucket(context: np.ndarray) -> np.ndarray:
    """Contexts by the order of magnitude of their count, to base 2."""
    return np.frexp(context)[1]


def learn_weights(bucket: np.ndarray, given: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Mixture weights for each bucket by expectation-maximisation.

    ``given`` are estimates of tokens of the deleted fold, ``n`` how many tokens have them.  Every
    weight keeps a small share, so that no text becomes impossible.
    """
    weights = np.full((65, 3), 1 / 3)
    for _ in range(EM_ROUNDS):
        shares = weights[bucket] * given
        shares *= (n / shares.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, shares[:, i], 65) for i in range(3)], axis=1) + 1e-3
        weights = np.maximum(sums / sums.sum(axis=1, keepdims=True), LEAST_WEIGHT)
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def _with_start(context: np.ndarray, starts: np.ndarray, texts: int) -> np.ndarray:
    """Contexts where each text's first token follows a start, which every text to learn from has."""
    context[starts[:-1]] = texts
    return context


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of all rows ``doc_id, text``, learned from those outside the held-out fold.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.  Null texts are
    empty and have an end as their only token; null ids belong to the held-out fold.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    bits = max(3, math.ceil(math.log2(blocks)) + 2)
    dealt = in_blocks(docs, blocks)
    answers = cut_lineage(
        dealt.groupBy("block").applyInArrow(_requests(bits), "kind int, bucket long, block int, keys binary, counts binary")
        .groupBy("kind", "bucket").applyInArrow(
            _answers(blocks), "block int, kind int, bucket long, every binary, rest binary, types long, total long, total_rest long"))
    facts = answers.where((F.col("block") == -1) & (F.col("kind") == WORDS)).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("types", "total", "total_rest")]).first()
    types, total, total_rest = facts.types, facts.total, facts.total_rest
    texts = {r.fold: r.n for r in dealt.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    learned = sum(n for fold, n in texts.items() if fold != HELD_OUT)
    left = learned - texts.get(DELETED, 0)

    def tally(docs: pa.Table, answers: pa.Table) -> pa.Table:
        word, context, pair, starts = _counts(docs, answers, "rest")
        context = _with_start(context, starts, left)
        given = estimates(word, context, pair, total_rest, types)[:, :2]
        steps = np.where(given > 0, np.round(np.log10(np.maximum(given, 1e-300)) * STEPS), 1).astype(np.int64)
        rows, n = np.unique(np.column_stack([context_bucket(context), steps]), axis=0, return_counts=True)
        return pa.table({"bucket": rows[:, 0].astype(np.int64), "pair": rows[:, 1], "word": rows[:, 2], "n": n})

    tallies = (dealt.where(F.col("fold") == DELETED).groupBy("block").cogroup(answers.where(F.col("block") >= blocks).groupBy("block"))
               .applyInArrow(tally, "bucket long, pair long, word long, n long")
               .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas())
    given = np.column_stack([np.where(tallies[c] == 1, 0.0, 10.0 ** (tallies[c] / STEPS)) for c in ("pair", "word")]
                            + [np.full(len(tallies), 1 / (types + 1))])
    weights = learn_weights(tallies["bucket"].to_numpy(np.int64), given, tallies["n"].to_numpy(np.float64))

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        word, context, pair, starts = _counts(docs, answers, "every")
        context = _with_start(context, starts, learned)
        mixed = (weights[context_bucket(context)] * estimates(word, context, pair, total, types)).sum(axis=1)
        base = (word + ADDED) / (total + ADDED * (types + 1))
        own = starts[:-1]
        return pa.table({
            "doc_id": docs.column("doc_id"), "held_out": pa.array(docs.column("fold").to_numpy() == HELD_OUT),
            "n_tokens": np.diff(starts).astype(np.int64), "n_known": np.add.reduceat((word > 0).astype(np.int64), own),
            "train_tokens": np.full(len(own), total, np.int64), "base_score": np.add.reduceat(np.log10(base), own),
            "score": np.add.reduceat(np.log10(mixed), own)})

    return (dealt.groupBy("block").cogroup(answers.where("block >= 0").groupBy("block"))
            .applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                 "train_tokens long, base_score double, score double"))


def scored_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every whole text of ``documents``."""
    return score_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
