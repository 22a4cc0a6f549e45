"""Score text quality by the labels of the nearest documents in a latent-semantic space.

A document is a bag of hashed terms: byte trigrams, the shapes of five neighbouring
characters (capital, small, digit, white space, other), and how often a word repeats one
of the eight before it. A truncated singular value decomposition of the labelled
documents' weighted counts gives the space. The labelled vectors are broadcast - their
number is bounded - and every document is compared with all of them, exactly, in blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlens.llm.words import byte_classes, slices, words

_GRAMS, _SHAPES, _LAGS = 1024, 1024, 8
TERMS = _GRAMS + _SHAPES + _LAGS
_LAG_WEIGHT = 9  # repetition tells more than any one of the other terms
_codes = np.arange(256)
_SHAPE = np.select([(_codes >= 65) & (_codes <= 90), (_codes >= 97) | (_codes >= 128), (_codes >= 48) & (_codes <= 57), _codes <= 32], [0, 1, 2, 3], 4)
_SHAPE[[ord(c) for c in ".,"]] = 5


def _buckets(codes: np.ndarray, size: int) -> np.ndarray:
    return ((codes * 0x9E3779B1) & 0xFFFFFFFF) // (2**32 // size)


def term_shares(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of term frequencies, as square roots of each term's share of its kind."""
    inside = byte_classes()
    for _, data, offsets in slices(texts):
        docs = len(offsets) - 1
        lengths = np.diff(offsets)
        owner = np.repeat(np.arange(docs), lengths)
        counts = np.zeros((docs, TERMS), np.float32)
        x = data.astype(np.int64)
        for at, size, base, values, span in ((0, _GRAMS, 256, x, 3), (_GRAMS, _SHAPES, 6, _SHAPE[data], 5)):
            n = max(0, len(x) - span + 1)
            codes = np.zeros(n, np.int64)
            for k in range(span):
                codes = codes * base + values[k : k + n]
            whole = owner[:n] == owner[span - 1 :]
            flat = owner[:n][whole] * size + _buckets(codes[whole], size)
            counts[:, at : at + size] = np.bincount(flat, minlength=docs * size).reshape(docs, size) / np.maximum(1, lengths)[:, None]
        _, _, hashes, first = words(data, offsets, inside)
        n_words = np.diff(first)
        word_owner = np.repeat(np.arange(docs), n_words)
        for lag in range(1, _LAGS + 1):
            same = (hashes[lag:] == hashes[:-lag]) & (word_owner[lag:] == word_owner[:-lag])
            counts[:, _GRAMS + _SHAPES + lag - 1] = _LAG_WEIGHT * np.bincount(word_owner[lag:][same], minlength=docs) / np.maximum(1, n_words)
        yield np.sqrt(counts)


def _of_length_one(rows: np.ndarray) -> np.ndarray:
    """``rows`` itself, changed in place: the examples' table is the largest thing in the driver's memory."""
    for at in range(0, len(rows), 512):
        part = rows[at : at + 512]
        part /= np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9)
    return rows


class NearestLabels:
    """Labelled documents in a latent-semantic space, and the vote of the nearest ones."""

    def __init__(self, shares: np.ndarray, labels: np.ndarray, dimensions: int = 48, neighbours: int = 15):
        self.neighbours, self.labels = min(neighbours, len(labels)), labels.astype(np.float32)
        self.weights = np.log1p(len(labels) / (1 + (shares > 0).sum(0))).astype(np.float32)
        weighted = self._weighted(shares)
        start = np.random.default_rng(7).standard_normal((TERMS, min(dimensions + 8, len(labels)))).astype(np.float32)
        for _ in range(4):  # subspace iteration towards the leading right singular vectors
            start = np.linalg.qr(weighted.T @ (weighted @ start))[0]
        _, _, axes = np.linalg.svd(weighted @ start, full_matrices=False)
        self.axes = (start @ axes.T)[:, :dimensions]
        self.vectors = self._placed(weighted)

    def _weighted(self, shares: np.ndarray) -> np.ndarray:
        return _of_length_one(shares * self.weights)

    def _placed(self, weighted: np.ndarray) -> np.ndarray:
        return _of_length_one(weighted @ self.axes)

    def score(self, shares: np.ndarray) -> np.ndarray:
        """The share of label 1 among each row's nearest labelled vectors, weighted by cosine."""
        scores = []
        for at in range(0, len(shares), 512):
            cosines = self._placed(self._weighted(shares[at : at + 512])) @ self.vectors.T
            near = np.argpartition(-cosines, self.neighbours - 1, axis=1)[:, : self.neighbours]
            weight = np.maximum(np.take_along_axis(cosines, near, 1), 1e-6) ** 8
            votes = (weight * self.labels[near]).sum(1) / weight.sum(1)
            # A text without terms is near to none; all examples vote alike on it.
            scores.append(np.where(shares[at : at + 512].any(1), votes, self.labels.mean()))
        return np.concatenate([*scores, np.zeros(0)]).astype(np.float64).clip(0, 1)


def held_out(id_col: str = "doc_id") -> Column:
    """Rows kept apart for measuring: those whose id's crc32, as text, leaves 1 over threes."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row.astype(np.float16).tobytes() for part in term_shares(batch["text"]) for row in part]
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(rows, pa.binary())], names=["label", "shares"])


def fit_quality(docs: DataFrame, labels: DataFrame, max_examples: int = 8000, id_col: str = "doc_id", text_col: str = "text") -> NearestLabels | None:
    """Place labelled documents that are not held out in the space.

    ``labels`` holds the id and ``quality`` (0 or 1; other values and null are left out).
    At most about ``max_examples`` are used, drawn by a hash of the id from all of them.
    None if there is no such document.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col)).select(F.col(id_col).alias("_id"), F.col("quality").cast("int").alias("label")).distinct()
    total = known.count()
    draw = F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_examples / max(total, 1)))
    chosen = docs.join(known.where(draw), docs[id_col] == F.col("_id")).select("_id", "label", F.coalesce(docs[text_col], F.lit("")).alias("text"))
    rows = chosen.select("label", "text").mapInArrow(_shares, "label int, shares binary").toArrow()
    if not len(rows):
        return None
    labels_of_rows = rows["label"].to_numpy()
    shares = np.frombuffer(b"".join(rows["shares"].to_pylist()), np.float16).reshape(len(rows), TERMS)
    del rows
    order = np.argsort([zlib.crc32(x.astype(np.float32).tobytes()) for x in shares], kind="stable")  # the same model whatever order rows arrive in
    return NearestLabels(shares[order], labels_of_rows[order])


def score_quality(docs: DataFrame, model: NearestLabels | None, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` and its ``score``; a higher one makes label 1 likelier.

    A null text counts as empty. Rows are scored each for itself, repeated ones alike.
    Without a model, which needs examples, every score is 0.5.
    """
    if model is None:
        return docs.select(*keep, F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(part) for part in term_shares(batch.column(0))]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.concatenate([*scores, np.zeros(0)]))], names=[*keep, "score"])

    rows = docs.select(F.col(text_col).alias("_text"), *keep)
    return rows.mapInArrow(score, T.StructType([*rows.schema.fields[1:], T.StructField("score", T.DoubleType())]))
