"""Remove text that an earlier document already holds, by hashing pieces, lines and paragraphs.

Texts are split into pieces at line ends, after sentence ends and before words with a
capital first letter, so that a passage pasted into the middle of a sentence still
starts a piece of its own. Whole lines and paragraphs are units too, compared only with
each other. Units are compared without regard to white space and A-Z case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.llm.tables import matched
from sprintlens.llm.words import byte_classes, mixed, slices, words

_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?"])


def _breaks(data: np.ndarray, first: np.ndarray, end: np.ndarray, opening: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words start a piece, a line and a paragraph; ``opening`` are the texts' first words."""
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    a, b, c, d = (padded[first + k] for k in range(4))
    ascii_lower = lambda x: (x >= 97) & (x <= 122)
    latin = (a == 0xC3) & (b >= 0x80) & (b <= 0x9E) & (ascii_lower(c) | ((c == 0xC3) & (d >= 0x9F)))
    capital = ((a >= 65) & (a <= 90) & (ascii_lower(b) | ((b == 0xC3) & (c >= 0x9F)))) | latin
    count = np.concatenate([[0], np.cumsum(data == 10)])
    ends = np.concatenate([[0], count[first[1:]] - count[end[:-1]]])  # line ends before each word
    ends[opening] = 2
    pieces = capital | (ends > 0)
    pieces[1:] |= _ENDS[data[end[:-1] - 1]]
    return pieces, ends > 0, ends > 1


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside = byte_classes()
    for batch in batches:
        ids = batch["id"]
        for row, data, offsets in slices(batch["text"]):
            first, end, hashes, at = words(data, offsets, inside)
            if not len(first):
                continue
            pieces, lines, paragraphs = _breaks(data, first, end, at[:-1][at[:-1] < at[1:]])
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            for starts, salts in ((pieces, (1, 2)), (lines, (3, 4)), (paragraphs, (3, 4))):
                unit = np.flatnonzero(starts)
                size = np.diff(np.append(unit, len(first)))
                place = np.arange(len(first)) - np.repeat(unit, size)
                digests = [np.add.reduceat(mixed(hashes + np.uint64(salt)) * mixed(place.astype(np.uint64) + np.uint64(salt)), unit) for salt in salts]
                doc = np.searchsorted(at, unit, "right") - 1
                base = chars[offsets[doc]]
                last = np.append(doc[1:] != doc[:-1], True)
                following = np.append(first[unit[1:]], 0)
                stop = np.where(last, end[unit + size - 1], following)
                word = unit - at[doc]
                columns = [row + doc, *(d.view(np.int64) for d in digests), *(x.astype(np.int32) for x in (chars[first[unit]] - base, chars[stop] - base, word, word + size))]
                if starts is paragraphs:  # one of a single line is there as that line
                    several = np.add.reduceat(lines.astype(np.int64), unit) > 1
                    columns = [c[several] for c in columns]
                whole = pa.array(np.full(len(columns[0]), starts is not pieces))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(columns[0])), *map(pa.array, columns[1:]), whole],
                    names=["id", "d1", "d2", "start", "end", "word", "word_end", "whole"],
                )


def _joined(spans: DataFrame, *keys: str) -> DataFrame:
    """Overlapping and touching spans of a document, and of equal ``keys``, as one."""
    in_order = Window.partitionBy("id", *keys).orderBy("start")
    reached = F.max("end").over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.when(reached.isNull() | (reached < F.col("start")), F.col("start")))
    return (
        opened.withColumn("run", F.max("opens").over(in_order.rangeBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", *keys, "run")
        .agg(F.min(F.struct("start", "kept")).alias("head"), F.max("end").alias("end"), F.min("word").alias("word"), F.max("word_end").alias("word_end"))
        .select("id", *keys, "head.start", "head.kept", "end", "word", "word_end")
    )


def repeated_spans(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, end, words, kept_<id>): what to remove from each document.

    The occurrence of a unit with the smallest (id, position) is kept; all others are
    marked, also within one document. Marked lines and paragraphs are returned at any
    length. Neighbouring marked pieces form a passage, returned if it has at least
    ``min_words`` words; shorter ones within a line are common phrases and stay. Spans that
    touch are returned as one, with its character offsets in the original text.
    ``kept_<id>`` names the document that keeps the span's first unit. Rows with a null id
    or a null or empty text take no part. Rows that share an id are seen as copies of one
    document. Other columns are not read.
    """
    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    units = rows.mapInArrow(_units, f"id {kind}, d1 long, d2 long, start int, end int, word int, word_end int, whole boolean")
    # Combined before the shuffle, so a line that every document holds costs one row a task.
    kept = units.groupBy("d1", "d2").agg(F.min(F.struct("id", "start")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    marked = matched(units, kept, ["d1", "d2"], ["id", "start"]).where("struct(id, start) != kept").withColumn("kept", F.col("kept.id")).drop("d1", "d2")
    passages = _joined(marked.repartition("id"), "whole").where(F.col("whole") | (F.col("word_end") - F.col("word") >= min_words))
    return _joined(passages).select(F.col("id").alias(id_col), "start", "end", (F.col("word_end") - F.col("word")).alias("words"), F.col("kept").alias(f"kept_{id_col}"))


def without_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the characters of ``spans`` cut out of the texts; other columns stay."""
    cuts = spans.groupBy(F.col(id_col).alias("_id")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    gaps = F.zip_with(
        F.concat(F.array(F.lit(0)), F.col("_cuts.end")),
        F.concat(F.col("_cuts.start"), F.array(F.length(text_col))),
        lambda a, b: F.substring(F.col(text_col), a + 1, b - a),
    )
    joined = docs.join(cuts, docs[id_col] == cuts["_id"], "left")
    text = F.when(F.col("_cuts").isNull(), docs[text_col]).otherwise(F.array_join(gaps, ""))
    return joined.withColumn(text_col, text).select(*docs.columns)
