"""Byte-level BPE encoding by walking a trie of distinct words, and decoding.

The words of a batch are encoded once each.  Taken in sorted order they are a depth-first walk of
their trie: what two neighbours share stays on the stack, so a shared prefix is encoded once.  The
state at a trie node is just the last token of the encoding of the prefix that ends there.  That
token is the one suffix of the prefix that can follow the state at the place where it starts; two
tokens can follow each other when merging their joined bytes gives back exactly these two.  A
word's tokens are then read off backwards from its end.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from skein.llm.words import small_batches
from skein.sources.tables import read_table

# Contractions, letters, digits, other signs (each with one space before it) and white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_PIECES = 250_000
CACHED_PAIRS = 500_000
SLICE_TOKENS = 1_000_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merge ranks and special tokens of a byte-level BPE file in JSON."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        alphabet = byte_alphabet()
        ids = spec["model"]["vocab"]
        self.bytes_of = {i: bytes(alphabet[c] for c in token) for token, i in ids.items()}
        self.id_of = {b: i for i, b in self.bytes_of.items()}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left], ids[right]] = rank, ids[left + right]
        self.made = {token: (*pair, rank) for pair, (rank, token) in self.merges.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        # The longest token with each ending of up to three bytes.
        self.longest: dict[bytes, int] = {}
        for token in self.id_of:
            self.longest[token[-3:]] = max(self.longest.get(token[-3:], 0), len(token))
        # Of each token the tokens that it ends with, itself included, the longest first, with their lengths.
        self.endings = {token: [(self.id_of[token[at:]], len(token) - at) for at in range(len(token)) if token[at:] in self.id_of]
                        for token in self.id_of}
        # All tokens' bytes in one array, and where each token's begin.
        tokens = [self.bytes_of.get(i, b"") for i in range(max(self.bytes_of) + 1)]
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)
        self.starts = np.cumsum([0, *map(len, tokens)])

    def merge(self, text: bytes) -> list[int]:
        """Tokens of a short byte string by applying the lowest merge until none applies."""
        out = [self.id_of[text[i:i + 1]] for i in range(len(text))]
        none = (len(self.merges), -1)
        while len(out) > 1:
            ranked = [self.merges.get(pair, none) for pair in zip(out, out[1:])]
            best = min(ranked)
            if best is none:
                break
            at = ranked.index(best)
            out[at:at + 2] = [best[1]]
        return out


class TrieEncoder:
    """Encodes batches of distinct words, computing shared prefixes once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        # By the first token times 2**20 plus the second; one number takes less memory than a pair.
        self.fits: dict[int, bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at a token's start (``side`` 0) or end (1) as it grows from bytes, each with the
        rank of the merge that takes it up."""
        made, own = self.vocabulary.made, [(token, float("inf"))]
        while token in made:
            rank, token = made[token][2], made[token][side]
            own.append((token, rank))
        return own[::-1]

    def _can_follow(self, before: int, token: int) -> bool:
        """True if ``token`` may stand after ``before`` (-1: at a word's start).

        That is so if its own bytes merge to it, and no merge across the border comes before those that
        take up what stands on either side of it.  Of equal merges the one further left comes first.
        """
        known = self.fits.get((before << 20) + token)
        if known is not None:
            return known
        v = self.vocabulary
        if before < 0:
            fits = v.merge(v.bytes_of[token]) == [token]
        elif fits := self._can_follow(-1, token):
            left, right = self._edge(before, 1), self._edge(token, 0)
            i = j = 0
            while True:
                (a, a_taken), (b, b_taken) = left[i], right[j]
                across = v.merges.get((a, b))
                if across and across[0] < a_taken and across[0] <= b_taken:
                    fits = False
                    break
                if i + 1 == len(left) and j + 1 == len(right):
                    break
                if a_taken <= b_taken:
                    i += 1
                else:
                    j += 1
        self.fits[(before << 20) + token] = fits
        return fits

    def encode(self, words: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each word with its tokens, in sorted order."""
        if len(self.fits) > CACHED_PAIRS:
            self.fits.clear()
        endings, fits, longest = self.vocabulary.endings, self.fits, self.vocabulary.longest
        path = b""
        last: list[int] = []    # last token of the encoding of each prefix of ``path``
        start: list[int] = []   # where that token starts
        for word in sorted(words):
            depth, most = 0, min(len(path), len(word))
            while depth < most and path[depth] == word[depth]:
                depth += 1
            del last[depth:], start[depth:]
            for end in range(depth + 1, len(word) + 1):
                # No known token ends like this with three bytes or more: at most two are left.
                at = max(0, end - longest.get(word[max(0, end - 3):end], 2))
                while (found := endings.get(word[at:end])) is None:
                    at += 1
                for token, length in found:
                    at = end - length
                    before = last[at - 1] if at else -1
                    ok = fits.get((before << 20) + token)
                    if ok or ok is None and self._can_follow(before, token):
                        last.append(token)
                        start.append(at)
                        break
            path = word
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end - 1])
                end = start[end - 1]
            yield word, tokens[::-1]


class TextEncoder:
    """Encodes Arrow text columns to lists of token ids; keeps the pieces and words it has met.

    A piece reaches from one single space between two visible characters to the next.  The split
    pattern never takes a word across such a space, so pieces are split and encoded on their own.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.trie = TrieEncoder(vocabulary)
        self.special = vocabulary.special
        self.words = regex.compile(SPLIT)
        self.pieces = re.compile(r"(?<=\S) (?=\S)")
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.forget()

    def forget(self) -> None:
        """Drop all pieces; the next texts are encoded afresh.  What tokens can follow each other stays."""
        self.place: dict[str | tuple[str], int] = {}
        self.word_place: dict[str, int] = {}
        self.tokens = array("i")
        self.starts = array("q", [0])
        pa.default_memory_pool().release_unused()

    def _add(self, tokens: Iterable[int]) -> int:
        """Keep a list of tokens; returns its place."""
        self.tokens.extend(tokens)
        self.starts.append(len(self.tokens))
        return len(self.starts) - 2

    def _learn(self, pieces: set[str | tuple[str]]) -> None:
        """Encode new pieces; one in a tuple begins a text, any other follows a space."""
        split = {p: self.words.findall(p[0] if isinstance(p, tuple) else " " + p) for p in pieces}
        known = self.word_place
        new = {w for words in split.values() for w in words}.difference(known)
        for word, tokens in self.trie.encode([w.encode() for w in new]):
            known[word.decode()] = self._add(tokens)
        for piece, words in split.items():
            places = [known[w] for w in words]
            # A piece of one word shares the word's tokens.
            self.place[piece] = places[0] if len(places) == 1 else self._add(
                [t for i in places for t in self.tokens[self.starts[i]:self.starts[i + 1]]])

    def _pieces(self, text: str) -> list[str | tuple[str]]:
        if not text:
            return []
        pieces: list[str | tuple[str]] = self.pieces.split(text)
        pieces[0] = (pieces[0],)
        return pieces

    def _parts(self, text: str) -> list[str | tuple[str]]:
        """The pieces of a text between, and with, its special tokens."""
        if not any(s in text for s in self.special):
            return self._pieces(text)
        return [p for part in self.specials.split(text)
                for p in ([(part, "special")] if part in self.special else self._pieces(part))]

    def encode(self, texts: pa.Array) -> pa.Array:
        if len(self.place) > CACHED_PIECES:
            self.forget()
        if not self.place:
            for content, i in self.special.items():
                self.place[content, "special"] = self._add([i])
        rows = [self._parts(t or "") for t in texts.to_pylist()]
        self._learn({p for own in rows for p in own}.difference(self.place))
        bounds = np.cumsum([0, *map(len, rows)])
        at = np.fromiter(map(self.place.__getitem__, chain.from_iterable(rows)), np.int64, bounds[-1])
        starts = np.array(self.starts)
        sizes = starts[at + 1] - starts[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = np.array(self.tokens, np.int32)[np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], sizes)]
        return pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()), pa.array(flat))


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    """One encoder a worker process, which later tasks find warm."""
    return TextEncoder(_vocabulary(path))


def ship_vocabulary(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to all executors; returns its name there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def _decoded(lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The texts that lists of token ids stand for."""
    ids, starts = lists.flatten().to_numpy(zero_copy_only=False), vocabulary.starts
    raw, sizes = [], starts[ids + 1] - starts[ids]
    for at in range(0, len(ids), SLICE_TOKENS):
        own = sizes[at:at + SLICE_TOKENS]
        ends = np.cumsum(own)
        raw.append(vocabulary.flat[np.arange(ends[-1]) + np.repeat(starts[ids[at:at + SLICE_TOKENS]] - ends + own, own)].tobytes())
    text = b"".join(raw)
    bounds = np.append(0, np.cumsum(sizes))[np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])].tolist()
    return pa.array([text[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])], pa.string())


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids",
           decoded: str | None = None) -> DataFrame:
    """``docs`` with ``text`` replaced by its token ids (array<int>); null counts as empty.

    With ``decoded`` the ids are also decoded again, into a column of that name, by the same worker.

    ``vocabulary`` is the path of a byte-level BPE file.  Special tokens written out in a text
    become their ids, as public tokenizer libraries do by default.
    """
    name = ship_vocabulary(docs.sparkSession, vocabulary)
    more = [decoded] if decoded else []
    rest = docs.drop(text, ids, *more)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        for batch in small_batches(batches, 1_000):
            lists = encoder.encode(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], lists, *[_decoded(lists, encoder.trie.vocabulary) for _ in more]],
                [*batch.schema.names[1:], ids, *more])
        encoder.forget()

    return docs.select(text, *rest.columns).mapInArrow(run, StructType(
        [*rest.schema, StructField(ids, ArrayType(IntegerType())), *[StructField(c, StringType()) for c in more]]))


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with ``ids`` replaced by the text they stand for, special tokens written out."""
    name = ship_vocabulary(encoded.sparkSession, vocabulary)
    rest = encoded.drop(ids, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _vocabulary(SparkFiles.get(name))
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], _decoded(batch.column(0), known)],
                                             [*batch.schema.names[1:], text])

    return encoded.select(ids, *rest.columns).mapInArrow(run, StructType([*rest.schema, StructField(text, StringType())]))


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoding_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every ``documents`` text and decode it again: counts and digests of both results."""
    vocabulary = vocabulary or default_vocabulary()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode(docs, vocabulary, decoded="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
