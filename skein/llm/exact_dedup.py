"""Exact deduplication by content-defined chunk recipes.

A text is cut where a rolling hash of its last bytes hits a pattern, so equal passages give equal
chunks wherever they stand.  A chunk's identifier is a 128-bit digest; ``verify_chunks`` brings
the distinct chunks together once and fails if an identifier stands for two contents.  A document
is then its recipe, the ordered list of chunk identifiers, and documents are equal when recipes
are: only recipes are compared and moved from there on, never texts again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from skein.llm.words import small_batches, text_bytes
from skein.session import cut_lineage
from skein.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
MEAN_CHUNK = 1024
MAX_CHUNK = 16 * MEAN_CHUNK
WINDOW = 16
_GEAR = np.random.Generator(np.random.PCG64(2)).integers(0, 1 << 32, 256, dtype=np.uint32)


def one_blank(text: Column) -> Column:
    """The text with each run of ASCII blanks as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def cut_points(data: np.ndarray) -> np.ndarray:
    """Places in ``data`` right after ``WINDOW`` bytes whose hash hits the pattern."""
    found = []
    step = 1 << 20
    for at in range(0, len(data), step):
        lo = max(0, at - WINDOW + 1)
        h = _GEAR[data[lo:at + step]]
        span = 1
        while span < WINDOW:
            h[span:] += h[:-span] << np.uint32(span)
            span *= 2
        hits = np.flatnonzero(h >> np.uint32(16) & np.uint32(MEAN_CHUNK - 1) == 0) + lo + 1
        found.append(hits[hits > at])
    return np.concatenate(found) if found else np.empty(0, np.int64)


def chunks_of(data: np.ndarray, offsets: np.ndarray) -> Iterator[list[bytes]]:
    """The chunks of each text; windows that reach back into another text don't count."""
    cuts = cut_points(data)
    raw = data.tobytes()
    bounds = np.searchsorted(cuts, offsets)
    for i in range(len(offsets) - 1):
        start, end = int(offsets[i]), int(offsets[i + 1])
        own = cuts[bounds[i]:bounds[i + 1]]
        chunks = []
        for cut in [*own[(own >= start + WINDOW) & (own < end)].tolist(), end]:
            while start < cut:
                to = min(cut, start + MAX_CHUNK)
                chunks.append(raw[start:to])
                start = to
        yield chunks


def _identifier(chunk: bytes) -> bytes:
    return hashlib.blake2b(chunk, digest_size=16).digest()


def recipes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` but with ``recipe`` (array of chunk identifiers) and ``text_sha256``.

    An empty or null text has an empty recipe.
    """
    rest = docs.drop(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, offsets = text_bytes(batch.column(0))
            lists, digests = [], []
            for chunks in chunks_of(data, offsets):
                lists.append([_identifier(c) for c in chunks])
                digests.append(hashlib.sha256(b"".join(chunks)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(lists, pa.list_(pa.binary())), pa.array(digests, pa.string())],
                [*batch.schema.names[1:], "recipe", "text_sha256"])

    fields = StructType([*rest.schema, StructField("recipe", ArrayType(BinaryType())), StructField("text_sha256", StringType())])
    return docs.select(text, *rest.columns).mapInArrow(run, fields)


def chunk_store(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(id, content)``: every distinct chunk once; with the recipes it rebuilds the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            held: dict[bytes, bytes] = {}
            for chunks in chunks_of(*text_bytes(batch.column(0))):
                for chunk in chunks:
                    key = _identifier(chunk)
                    if held.setdefault(key, chunk) != chunk:
                        raise ValueError(f"two chunks share the identifier {key.hex()}")
            yield pa.RecordBatch.from_arrays(
                [pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.binary())], ["id", "content"])

    return docs.select(text).mapInArrow(run, "id binary, content binary").distinct()


def verify_chunks(store: DataFrame) -> None:
    """Fail if an identifier of a chunk store stands for more than one content."""
    clash = store.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").head(1)
    if clash:
        raise ValueError(f"two chunks share the identifier {clash[0].id.hex()}")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key, keep_id, group_size, kept, text_sha256``.

    Texts are compared as given.  Of equal texts one row with the smallest key stays; a null key
    stays only if all keys of the group are null, and of rows that repeat the smallest key one stays.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    verify_chunks(chunk_store(docs))
    rows = cut_lineage(recipes(docs).groupBy("recipe", "text_sha256", "doc_id")
                       .agg(F.count(F.lit(1)).alias("copies")))
    groups = cut_lineage(rows.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"),
                                                    F.sum("copies").alias("group_size")))
    return (rows.join(groups, "recipe")
            .select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .select(F.col("doc_id").alias(key), "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    "text_sha256"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ``documents`` repeat another's text, runs of blanks counting as one space."""
    docs = read_table(spark, tables_dir, "documents")
    return exact_duplicates(docs.select("doc_id", one_blank(F.col("text")).alias("text")))
