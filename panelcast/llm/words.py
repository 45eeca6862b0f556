"""Word hashing over whole Arrow batches of text.

Words are runs of chosen bytes.  Both word definitions in use keep every byte
from 0x80 up inside words, so UTF-8 text is cut correctly without decoding it.
A to Z are lower-cased, and each word becomes a 64-bit hash of its bytes: a
polynomial in an odd base whose word values come from one running sum over the
batch.  Work is done in pieces of a quarter megabyte, so memory follows the number
of words, not a multiple of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 18
BASE = 0x9E3779B97F4A7C15

BLANK_SEPARATED = np.ones(256, bool)
BLANK_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False

ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x41, 0x5B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 32
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, size: int) -> np.ndarray:
    if len(_powers.get(base, ())) < size:
        steps = np.full(max(size, PIECE + 1024), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task makes of a batch stays small."""
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)


def hash_words(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (one more entry at the end).

    NULL counts as a text without words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = word_bytes[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    first = inside & cut[:-1]
    first[1:] |= inside[1:] & ~inside[:-1]
    last = inside & cut[1:]
    last[:-1] |= inside[:-1] & ~inside[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    inverse = pow(BASE, -1, 2**64)
    done = 0
    while done < len(starts):
        begin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, begin + PIECE, "right")))
        piece = data[begin : ends[upto - 1]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * _powers_of(BASE, len(piece))[: len(piece)], out=sums[1:])
        s, e = starts[done:upto] - begin, ends[done:upto] - begin
        hashes[done:upto] = (sums[e] - sums[s]) * _powers_of(inverse, len(piece))[s]
        done = upto
    return mix(hashes), np.searchsorted(starts, offsets)
