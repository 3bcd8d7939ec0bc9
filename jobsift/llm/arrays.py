"""Words and word windows of many texts at once, as NumPy arrays over Arrow string buffers.

Tasks of the text operators read Arrow batches. These helpers cut a batch into slices of
bounded size and hash every word, and every run of consecutive words, without a Python
object per word. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_GAP = np.zeros(256, dtype=bool)
_GAP[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of an odd base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n + 1, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(2 * _BLOCK, 1 << int(n).bit_length()))


class Texts(NamedTuple):
    """Consecutive rows of a batch: their UTF-8 bytes and each text's byte range."""

    row: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of rows of about ``max_bytes`` bytes; nulls become empty.

    A text is never cut, so a slice is larger only when one text is.
    """
    if len(column) == 0:
        return
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        end = min(end, len(column))
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


class Words(NamedTuple):
    """Words of several texts: hashes, byte ranges, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words_of(texts: Texts, fold_case: bool = False) -> Words:
    """Split texts at ASCII white space and hash each word, A-Z lowered if ``fold_case``."""
    data, offsets = texts.data, texts.offsets
    n = len(data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, dtype=np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64))
    solid = ~_GAP[data]
    opens = np.ones(n, dtype=bool)
    opens[1:] = ~solid[:-1]
    opens[offsets[offsets < n]] = True
    closes = np.ones(n, dtype=bool)
    closes[:-1] = ~solid[1:]
    closes[offsets[offsets > 0] - 1] = True
    starts = np.flatnonzero(solid & opens)
    ends = np.flatnonzero(solid & closes) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    word = 0
    while word < len(starts):
        stop = max(word + 1, int(np.searchsorted(ends, starts[word] + _BLOCK, side="right")))
        low, high = starts[word], ends[stop - 1]
        block = data[low:high]
        power, inverse = _powers_for(high - low)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE[_LOWER[block] if fold_case else block] * power[:high - low], out=sums[1:])
        a, b = starts[word:stop] - low, ends[word:stop] - low
        hashes[word:stop] = mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        word = stop
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive values, in order; one per start position."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    power, inverse = _powers_for(len(hashes))
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * power[:len(hashes)], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * inverse[:n] + np.uint64(size))
