"""Words and word n-grams of UTF-8 texts as 64-bit hashes, computed on Arrow batches.

The hashes depend on the bytes alone, so every task of a cluster gives a word the
same one. Texts are handled in slices of a megabyte, which bounds the memory a
task needs; only a single text longer than that makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_classes(inside: str | None = None) -> np.ndarray:
    """Which bytes belong to words: all but space and 0x09-0x0D, or only letters,
    digits and non-ASCII bytes for ``inside="letters"``."""
    codes = np.arange(256)
    if inside == "letters":
        lower = codes | 0x20
        return ((lower >= 97) & (lower <= 122)) | ((codes >= 48) & (codes <= 57)) | (codes >= 128)
    return ~((codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D)))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTES = mixed(np.arange(256, dtype=np.uint64) + np.uint64(0x632BE59BD9B4E019))
_FOLDED = BYTES.copy()
_FOLDED[65:91] = BYTES[97:123]  # A-Z count as a-z
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        factors = np.full((2, max(n, (2 << 20) + 1)), [[_BASE], [_INVERSE]], np.uint64)
        factors[:, 0] = 1
        _powers[:] = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _powers


def span_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The hash of each span of bytes, where every byte counts as its entry in ``values``."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * power[: len(data)], dtype=np.uint64)])
    return mixed((total[end] - total[first]) * inverse[first])


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts as (first row, bytes, offsets) of about ``limit`` bytes; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    column = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, end byte, hash) of each word, and each text's first word."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64)
    within = inside[data]
    before = np.concatenate([[False], within[:-1]])
    after = np.concatenate([within[1:], [False]])
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:] - 1] = False
    first, end = np.flatnonzero(within & ~before), np.flatnonzero(within & ~after) + 1
    return first, end, span_hashes(data, first, end, _FOLDED), np.searchsorted(first, offsets)


def ngram_sets(texts: pa.Array | pa.ChunkedArray, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct word n-grams, as sorted hashes.

    A text with fewer than ``n`` words has its whole sequence as the only one; a text
    without words has none.
    """
    inside = byte_classes()
    weights = mixed(np.arange(1, n + 1, dtype=np.uint64))
    for _, data, offsets in slices(texts):
        _, _, hashes, at = words(data, offsets, inside)
        count = max(0, len(hashes) - n + 1)
        grams = np.zeros(count, np.uint64)
        for k in range(n):
            grams += hashes[k : k + count] * weights[k]
        grams = mixed(grams)
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= n:
                yield np.unique(grams[a : b - n + 1])
            else:
                yield mixed(np.array([(hashes[a:b] * weights[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)], np.uint64))[: b - a]
