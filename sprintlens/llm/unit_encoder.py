"""Encode texts piecewise, each distinct piece once.

Subword tokenizers never join characters across certain places, such as the start of a
new word. Texts are cut at such places only, so the ids of a text are those of its pieces
in a row. Most pieces recur; their ids are kept by a 64-bit hash of their bytes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

from sprintlens.llm.words import BYTES, slices, span_hashes

# Bytes encoded at once: most of a new slice's pieces may be unknown, and the tokenizer's
# answers take hundreds of bytes each.
_SLICE = 2 << 20

Cuts = Callable[[np.ndarray], np.ndarray]
Encode = Callable[[pa.LargeStringArray], tuple[np.ndarray, np.ndarray]]


def counted(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of some lists of ids, and all their ids in a row."""
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return sizes, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))


class UnitEncoder:
    """``cuts`` marks the bytes that a piece may start at; ``encode`` gives each piece's number of ids, and all ids.

    Each of ``tokens`` is a piece by itself wherever a text holds it.
    """

    def __init__(self, cuts: Cuts, encode: Encode, max_kept: int = 500_000, tokens: list[str] | None = None):
        self.cuts, self.encode, self.max_kept = cuts, encode, max_kept
        self.tokens = re.compile(b"|".join(re.escape(t.encode()) for t in sorted(tokens, key=len, reverse=True))) if tokens else None
        self._clear()

    def _clear(self) -> None:
        self.places: dict[int, int] = {}
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, first: np.ndarray, end: np.ndarray) -> None:
        ends = np.concatenate([[0], np.cumsum(end - first)])
        own = data[np.repeat(first - ends[:-1], end - first) + np.arange(ends[-1])]
        sizes, ids = self.encode(pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(own)))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, ids])
        self.places.update(zip(hashes.tolist(), range(len(self.places), len(self.places) + len(hashes))))

    def _set_apart(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> None:
        """Let every token within a text, and what follows it, start a piece."""
        at = 0
        while found := self.tokens.search(data, at):
            first, end = found.span()
            if end > offsets[np.searchsorted(offsets, first, "right")]:  # reaches into the next text
                at = first + 1
                continue
            starts[first:end] = False
            starts[first] = True
            starts[end : end + 1] = True
            at = end

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null is empty."""
        for _, data, offsets in slices(texts, _SLICE):
            if not len(data):
                yield from (np.zeros(0, np.uint32) for _ in offsets[1:])
                continue
            starts = self.cuts(data)
            if self.tokens:
                self._set_apart(data, offsets, starts)
            starts[offsets[:-1][offsets[:-1] < len(data)]] = True
            first = np.flatnonzero(starts)
            end = np.append(first[1:], len(data))
            hashes, at, unit = np.unique(span_hashes(data, first, end, BYTES), return_index=True, return_inverse=True)
            if len(self.places) > self.max_kept:
                self._clear()
            place = np.fromiter(map(self.places.get, hashes.tolist(), repeat(-1)), np.int64, len(hashes))
            if len(new := np.flatnonzero(place < 0)):
                place[new] = np.arange(len(self.places), len(self.places) + len(new))
                self._learn(hashes[new], data, first[at[new]], end[at[new]])
            place = place[unit]
            sizes = self.sizes[place]
            before = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.repeat(self.starts[place] - before[:-1], sizes) + np.arange(before[-1])]
            bounds = before[np.searchsorted(first, offsets)]
            yield from (ids[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


def word_cuts(data: np.ndarray) -> np.ndarray:
    """Where byte-level BPE surely starts a new word: at a space behind anything but white
    space, and at punctuation behind a letter. Letters are those of Latin-1 here; in other
    scripts there are fewer cuts, which changes no id."""
    codes = np.arange(256)
    letter = ((codes | 32) >= 97) & ((codes | 32) <= 122)
    before = np.concatenate([[0, 0], data[:-1]])
    latin = (before[:-1] == 0xC3) & (before[1:] >= 0x80) & (before[1:] != 0x97) & (before[1:] != 0xB7)
    printed = (before[1:] > 32) & (before[1:] < 127)
    punctuation = np.isin(codes, [ord(c) for c in ".,;:!?%$&#*|()\"-"])
    return ((data == 32) & (printed | latin)) | (punctuation[data] & (letter[before[1:]] | latin))


def space_cuts(data: np.ndarray) -> np.ndarray:
    """Where a SentencePiece model without pieces across words surely starts a new one: at
    a space behind anything but a space or the mark that stands for it, U+2581."""
    before = np.concatenate([[32], data[:-1]])
    return (data == 32) & (before != 32) & (before != 0x81)
