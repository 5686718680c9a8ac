"""Vectorised hashing of words and word shingles over Arrow string columns.

A word is a run of bytes outside the six ASCII white-space characters; A-Z
count as a-z. Work runs over blocks of a few megabytes, so memory does not
depend on how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit (splitmix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def utf8_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first row, bytes, row bounds`` of consecutive rows, about ``BLOCK_BYTES`` at a time.

    A null counts as an empty text. A row longer than a block is one block.
    """
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, side="right")) - 1)
        yield row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and for each row the index of its first word (one more at the end)."""
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = bounds[:-1][bounds[:-1] < len(data)]
    begins[inner] = solid[inner]
    first = np.concatenate([[0], np.cumsum(begins)])[bounds]
    letters = _LOWER[data[solid]].astype(np.uint64)
    starts = np.flatnonzero(begins[solid])
    if not len(starts):
        return np.zeros(0, np.uint64), first
    lengths = np.diff(np.append(starts, len(letters)))
    place = np.arange(len(letters), dtype=np.uint64) - np.repeat(starts.astype(np.uint64), lengths)
    return np.add.reduceat(mix((place << np.uint64(8)) | letters), starts), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside each row, and each row's first index.

    A row with fewer words, but at least one, has a single hash of its whole sequence.
    """
    counts = np.diff(first)
    total = np.zeros(len(words), dtype=np.uint64)
    end = np.repeat(first[1:], counts)
    at = np.arange(len(words))
    for j in range(width):
        inside = at + j < end
        factor = mix(np.array([j], dtype=np.uint64))[0] | np.uint64(1)
        total[inside] += words[at[inside] + j] * factor
    kept = at + width <= end
    kept[first[:-1][(counts > 0) & (counts < width)]] = True
    return mix(total[kept]), np.concatenate([[0], np.cumsum(kept)])[first]
