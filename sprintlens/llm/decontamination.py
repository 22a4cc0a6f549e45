"""Find passages of benchmark items in a corpus, also where some words were changed.

Spaced seeds: each mask covers a window of words but looks only at some of them, so a
changed word spoils the masks that look at it and leaves the others. The benchmark's
seeds are broadcast in blocks of bounded size and joined with those of every document
inside the scan; around each hit the two texts are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.llm.words import byte_classes, mixed, slices, words

# Six of seven to eleven neighbouring words each. Whichever three of 13 words are changed,
# one of these fits somewhere between them.
MASKS = ("11101011", "110100111", "1101010011", "10110010101", "1110001011", "1111011", "11000011011")
# The same for a quarter of the words of an item that has only eight to twelve.
SHORT_MASKS = ("111", "11011")


def _masks(words: int) -> tuple[str, ...]:
    """The masks for an item of so many words; one of fewer than eight has to match as a whole."""
    if words > 12:
        return MASKS
    return SHORT_MASKS if words > 7 else ("1" * words,) if words else ()


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The mask's seed at every word that has enough words behind it."""
    count = max(0, len(hashes) - len(mask) + 1)
    seeds = np.full(count, len(mask), np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            seeds += hashes[k : k + count] * np.uint64(2 * k + 0x9E3779B1)
    return mixed(seeds)


class _Items:
    """Benchmark items with their seeds, sorted, and a bit table that rules most others out."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids, self.hashes, seeds, places = ids, [], [], []
        inside = byte_classes("letters")
        for _, data, offsets in slices(pa.array(texts, pa.string())):
            _, _, hashes, at = words(data, offsets, inside)
            self.hashes += [hashes[a:b] for a, b in zip(at[:-1], at[1:])]
        self.masks: set[str] = set()
        for item, hashes in enumerate(self.hashes):
            masks = _masks(len(hashes))
            self.masks.update(masks)
            for mask in masks:
                found = _seeds(hashes, mask)
                seeds.append(found)
                places.append(np.stack([np.full(len(found), item), np.arange(len(found))], 1))
        self.seeds = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        order = np.argsort(self.seeds)
        self.seeds, self.places = self.seeds[order], np.concatenate([*places, np.zeros((0, 2), np.int64)])[order]
        self.bits = max(16, int(len(self.seeds)).bit_length() + 4)
        self.maybe = np.zeros(1 << self.bits, bool)
        self.maybe[self.seeds >> np.uint64(64 - self.bits)] = True

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """(word, item, item's word) wherever a seed of the document is one of an item."""
        found = [np.zeros((0, 3), np.int64)]
        for mask in self.masks:
            seeds = _seeds(hashes, mask)
            at = np.flatnonzero(self.maybe[seeds >> np.uint64(64 - self.bits)])
            low, high = (np.searchsorted(self.seeds, seeds[at], side) for side in ("left", "right"))
            n = high - low
            index = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            found.append(np.column_stack([np.repeat(at, n), self.places[index]]))
        return np.concatenate(found)


def _overlap(text: np.ndarray, item: np.ndarray, shift: int, window: int, share: float) -> tuple[int, int, int] | None:
    """The words of ``text`` from the first to the last window, laid over ``item`` at
    ``shift``, with enough equal words; and how many are equal."""
    a, b = max(0, shift), min(len(text), shift + len(item))
    window = min(window, len(item))
    if b - a < window:
        return None
    same = np.concatenate([[0], np.cumsum(text[a:b] == item[a - shift : b - shift])])
    good = np.flatnonzero(same[window:] - same[:-window] >= share * window)
    if not len(good):
        return None
    return a + good[0], a + good[-1] + window, int(same[good[-1] + window] - same[good[0]])


def _matcher(items: Broadcast, window: int, share: float):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, inside = items.value, byte_classes("letters")
        for batch in batches:
            out = []
            for row, data, offsets in slices(batch["text"]):
                first, end, hashes, at = words(data, offsets, inside)
                hits = known.hits(hashes)
                doc = np.searchsorted(at, hits[:, 0], "right") - 1
                shift = hits[:, 0] - hits[:, 2] - at[doc]
                spans: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
                for d, item, s in np.unique(np.column_stack([doc, hits[:, 1], shift]), axis=0).tolist():
                    if found := _overlap(hashes[at[d] : at[d + 1]], known.hashes[item], s, window, share):
                        spans.setdefault((d, item), []).append(found)
                for (d, item), found in spans.items():
                    text = data[offsets[d] : offsets[d + 1]].tobytes()
                    for a, b, same in found:
                        chars = [len(text[: x - offsets[d]].decode()) for x in (first[at[d] + a], end[at[d] + b - 1])]
                        out.append((row + d, known.ids[item], *chars, same, b - a))
            columns = list(zip(*out)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()), *(pa.array(c, pa.int32()) for c in columns[2:])],
                names=["id", "item_id", "start", "end", "same_words", "words"],
            )

    return match


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    share: float = 0.75,
    block_chars: int = 20_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, item_id, start, end, same_words, words): passages of benchmark items in documents.

    A passage is reported where ``window`` words in a row, or all of a shorter item, equal
    the item's in at least ``share`` of the places; ``start`` and ``end`` are character
    offsets. Words are compared without punctuation and A-Z case. The benchmark is
    broadcast in blocks of about ``block_chars`` characters, each joined with all documents
    in a scan of its own. Null and empty texts hold no passage, and items without words are
    in none. Items of fewer than eight words are found only where all their words follow each
    other unchanged. Repeated rows are each reported.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total // block_chars) + 1
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item_id long, start int, end int, same_words int, words int"
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        known = spark.sparkContext.broadcast(_Items([r["item_id"] for r in part], [r["text"] for r in part]))
        found.append(rows.mapInArrow(_matcher(known, window, share), schema))
    return reduce(DataFrame.unionAll, found).withColumnRenamed("id", id_col)
