"""Hash the words of whole texts, many bytes at a time.

The functions work on the UTF-8 bytes of an Arrow string column, so no Python
string is made per word. A word's hash is a polynomial over its bytes modulo
2^64 with a random value per byte, mixed afterwards; two different words share
one with a probability of about 2^-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BARE_GAP = np.array([b < 0x80 and not (chr(b).isdigit() or chr(b).islower()) for b in range(256)])
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)
RANDOM = np.random.default_rng(20).integers(1, 1 << 63, 512, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15 & ~7 | 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64 (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the polynomial's base and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, b, dtype=np.uint64)])
                 for b in (BASE, pow(BASE, -1, 1 << 64)))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts in them; null texts are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def hash_slice(data: np.ndarray, firsts: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the words in some bytes; a word also starts at each text's first byte."""
    low = LOWER[data]
    blank = gap[low]
    begins = ~blank
    begins[1:] &= blank[:-1]
    firsts = firsts[firsts < len(data)]
    begins[firsts] = ~blank[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    up, down = powers(max(SLICE_BYTES, 1 << int(len(data)).bit_length()))
    values = RANDOM[low] * up[:len(data)]
    values[blank] = 0
    return mix(np.add.reduceat(values, starts) * down[starts]), starts


def hash_long_text(data: np.ndarray, gap: np.ndarray) -> np.ndarray:
    """The word hashes of one long text, taken in slices that end between words."""
    found, at = [], 0
    while at < len(data):
        stop = min(at + SLICE_BYTES, len(data))
        while stop < len(data):
            gaps = np.flatnonzero(gap[LOWER[data[at:stop]]])
            if len(gaps):
                stop = at + int(gaps[-1]) + 1
                break
            stop = min(stop + SLICE_BYTES, len(data))
        found.append(hash_slice(data[at:stop], np.zeros(1, np.int64), gap)[0])
        at = stop
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def word_hashes(column: pa.Array, gap: np.ndarray) -> Iterator[np.ndarray]:
    """For each text of a string column, in order, the hashes of its words (A-Z count as a-z)."""
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        if stop <= row:
            yield hash_long_text(data[offsets[row]:offsets[row + 1]], gap)
            row += 1
            continue
        stop = min(stop, rows)
        begin = offsets[row]
        hashes, starts = hash_slice(data[begin:offsets[stop]], offsets[row:stop] - begin, gap)
        yield from np.split(hashes, np.searchsorted(starts, offsets[row + 1:stop] - begin))
        row = stop


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``length`` words; a shorter text is one run."""
    if not len(words):
        return words
    length = min(length, len(words))
    runs = np.full(len(words) - length + 1, RANDOM[256 + length % 256], dtype=np.uint64)
    for k in range(length):
        runs += words[k:len(words) - length + 1 + k] * RANDOM[(300 + k) % 512]
    return np.unique(mix(runs))
