"""Words of Arrow text columns as 64-bit hashes, without a Python object per word.

Words are the runs between ASCII white space (space, tab to carriage return).
A word's hash is a sum over its bytes of a random value per byte times a power
that grows with the position, reduced to the word's start; so all words of a
batch come from a few whole-array numpy operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

SPACES = b"\t\n\v\f\r "
STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
UNSTEP = np.uint64(pow(int(STEP), -1, 1 << 64))

_byte_values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_is_space = np.zeros(256, bool)
_is_space[list(SPACES)] = True
_byte_values[_is_space] = 0
_lower_values = _byte_values.copy()
_lower_values[65:91] = _byte_values[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, factor)]), dtype=np.uint64) for factor in (STEP, UNSTEP)
    )


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of STEP and of its inverse."""
    return _powers(1 << max(20, int(n).bit_length()))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than rows) and UTF-8 bytes of a text column; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets.astype(np.int64), data


def text_chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; a longer text is a range of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, min(end, rows)
        row = end


def word_hashes(offsets: np.ndarray, data: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and the bounds of each text's words in that array.

    ``offsets`` are the byte bounds of consecutive texts in ``data``; ``lower``
    makes A-Z equal to a-z.
    """
    part = data[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    if not len(part):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_is_space[part]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    text_starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[text_starts] = inside[text_starts]
    starts = np.flatnonzero(first)
    word_bounds = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), word_bounds
    up, down = powers(len(part))
    values = (_lower_values if lower else _byte_values)[part] * up[: len(part)]
    return mix(np.add.reduceat(values, starts) * down[starts]), word_bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word shingles of each text, sorted, and their bounds.

    A text with fewer than ``width`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    counts = np.diff(bounds)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled += words[k : k + len(rolled)] * np.uint64(2 * k + 3)
        rolled = mix(rolled)
    found = []
    for start, n in zip(bounds[:-1].tolist(), counts.tolist(), strict=True):
        if n >= width:
            found.append(np.unique(rolled[start : start + n - width + 1]))
        elif n:
            whole = np.uint64(n)
            for word in words[start : start + n]:
                whole = mix(np.array([whole]) * np.uint64(5) + word)[0]
            found.append(np.array([whole], np.uint64))
        else:
            found.append(np.zeros(0, np.uint64))
    return np.concatenate([np.zeros(0, np.uint64), *found]), np.cumsum([0, *map(len, found)])
