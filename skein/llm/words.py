"""Words of Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a maximal run of bytes that the ``fold`` table does not map to 0; the table also folds
letters.  Hashes are the same in every task and run.  Work goes through the text in slices, so
memory stays a small multiple of the slice whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is computed from one stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _fold_table(separators: bytes) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


# Words parted by the ASCII blanks; A-Z fold to a-z.
BLANK_PARTED = _fold_table(b" \t\n\x0b\x0c\r\x00")
# NUL is an ordinary character of a word; it folds to a byte that UTF-8 never holds.
BLANK_PARTED[0] = 0xFF


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so different values stay different)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_POWERS = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15 | 1, dtype=np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column in one array, and each text's offsets; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array, fold: np.ndarray = BLANK_PARTED) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: the words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = fold[data] != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + SLICE_BYTES)))
        lo, hi = starts[at], starts[to] if to < len(starts) else len(data)
        own = starts[at:to] - lo
        place = np.arange(hi - lo) - np.repeat(own, np.diff(np.append(own, hi - lo)))
        # Places past the table wrap around with another factor, so long words stay distinct.
        weights = _POWERS[place & 0xFFFF] + (place >> 16).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
        out[at:to] = mix(np.add.reduceat(fold[data[lo:hi]] * weights, own))
        at = to
    return out, bounds


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words make one shorter run, none make nothing."""
    size = min(size, len(words))
    if not size:
        return np.empty(0, np.uint64)
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n])
    return total
