"""Whiten embedding vectors with a covariance that is exact until its last step.

Entries become whole numbers, so sums of squares are exact whatever order rows arrive in.
Only squares are summed: those of every centred dimension and of every sum of two centred
dimensions. As ``var(a + b) - var(a) - var(b) = 2 cov(a, b)``, their differences give all
cross-covariances (polarisation), from which the principal directions follow.

Sums reach the driver as one number a pair of dimensions, however many rows there are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlens.llm.tables import saved

_ROWS = 1024  # rows handled at once, so that their numbers stay in the processor's cache
_LOW = 1 << 64
_FLAT = 1e-12  # a direction with less than this share of the variance has none


@dataclass(frozen=True)
class Whitening:
    """How vectors of one length are whitened.

    ``count`` and ``sums`` describe the distinct vectors it was fitted on; ``directions``
    has a column for each component, already divided by its standard deviation, or NaN
    where the vectors don't vary. ``error`` is how far the whitened vectors' covariance is
    from the identity, null if nothing varies.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    error: float | None = None

    def coordinates(self, offsets: np.ndarray) -> np.ndarray:
        """Whitened coordinates from :meth:`offsets`."""
        return (offsets / self.count).astype(np.float64) @ self.directions

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """``count * x - sums``, exactly; Python's own integers take over where a long is too short."""
        most = max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))
        if self.count * most + max(abs(int(s)) for s in self.sums) < 1 << 62:
            return self.count * x - self.sums.astype(np.int64)
        return self.count * x.astype(object) - self.sums


def fixed_point(column: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors as (row numbers, matrix of ``floor(scale * entry)``), by vector length.

    Null and empty vectors, and those with null or non-finite entries, are left out. An
    entry beyond the range of a long is held at its end.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        entries = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
        usable = np.isfinite(entries).all(1)
        with np.errstate(over="ignore"):
            yield rows[usable], np.floor(scale * entries[usable]).clip(-(2.0**63), 2.0**63 - 1024).astype(np.int64)


def _whole_vectors(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """(length, x): each distinct vector once, as the bytes of its whole numbers."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in fixed_point(batch.column(0), scale):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), x.shape[1], np.int32)), pa.array([row.tobytes() for row in x], pa.binary())], names=["length", "x"])

    return vectors.select(column).mapInArrow(whole, "length int, x binary").distinct()


def _sums(fitted: DataFrame, values: Callable[[np.ndarray], np.ndarray]) -> dict[int, list[int]]:
    """For each vector length, the exact sums that ``values`` gives of each matrix of vectors.

    Sums travel in two parts, as no column type holds any whole number.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(1, object))
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                rows = batch["x"].take(pa.array(np.flatnonzero(lengths == length))).to_pylist()
                for at in range(0, len(rows), _ROWS):
                    totals[int(length)] = totals[int(length)] + values(np.frombuffer(b"".join(rows[at : at + _ROWS]), np.int64).reshape(-1, length)).astype(object)
        for length, total in totals.items():
            parts = [divmod(int(value), _LOW) for value in total]
            yield pa.RecordBatch.from_arrays(
                [pa.array([length] * len(parts), pa.int32()), pa.array(range(len(parts)), pa.int32()), *(pa.array([Decimal(part[k]) for part in parts], pa.decimal128(28, 0)) for k in (0, 1))],
                names=["length", "k", "high", "low"],
            )

    parts = fitted.mapInArrow(add, "length int, k int, high decimal(28,0), low decimal(28,0)").groupBy("length", "k").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    found: dict[int, dict[int, int]] = defaultdict(dict)
    for row in parts.collect():
        found[row["length"]][row["k"]] = int(row["high"]) * _LOW + int(row["low"])
    return {length: [sums[k] for k in range(len(sums))] for length, sums in found.items()}


def _counts(x: np.ndarray) -> np.ndarray:
    high, low = x >> 32, x & 0xFFFFFFFF  # neither half's sum can overflow
    return np.concatenate([[len(x)], high.sum(0).astype(object) * (1 << 32) + low.sum(0)])


def _pair_squares(x: np.ndarray, middle: np.ndarray) -> np.ndarray:
    """For dimensions i <= j in order, the sum of ``(y_i + y_j) ** 2`` with ``y = x - middle``."""
    most = max(abs(int(x.max())), abs(int(x.min()))) + max(abs(int(m)) for m in middle)
    small = len(x) * (2 * most) ** 2 < 1 << 63
    y = np.ascontiguousarray((x - middle.astype(np.int64) if small else x.astype(object) - middle).T)
    squares = []
    for i in range(len(y)):
        pairs = y[i:] + y[i]
        squares.append((pairs * pairs).sum(1))
    return np.concatenate(squares)


def _covariance(count: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix from sums of pairs; ``rest`` is what centring at whole numbers has left in each sum."""
    size = len(rest)
    spread = np.zeros((size, size), object)
    spread[np.triu_indices(size)] = squares
    spread = np.triu(spread) + np.triu(spread, 1).T
    spread = count * spread - np.add.outer(np.array(rest, object), np.array(rest, object)) ** 2  # count ** 2 * var(a + b)
    own = spread.diagonal() // 4
    twice = spread - own[:, None] - own[None, :]
    return np.array([[value / (2 * count * count) for value in row] for row in twice], np.float64)


def fit_whitening(vectors: DataFrame, column: str, components: int = 4, scale: int = 256) -> dict[int, Whitening]:
    """Find the ``components`` directions of most variance, over each distinct vector once.

    Vectors of different lengths can't be compared, so each length has its own result.
    """
    fitted = saved(_whole_vectors(vectors, column, scale))
    found = {length: (sums[0], np.array(sums[1:], object)) for length, sums in _sums(fitted, _counts).items()}
    middles = {length: sums // count for length, (count, sums) in found.items()}
    squares = _sums(fitted, lambda x: _pair_squares(x, middles[x.shape[1]]))
    fits = {}
    for length, (count, sums) in found.items():
        values, directions = np.linalg.eigh(_covariance(count, list(sums - count * middles[length]), squares[length]))
        total, order = values.clip(0).sum(), np.argsort(-values, kind="stable")[:components]
        values = np.where(values[order] > _FLAT * total, values[order], np.nan)
        fits[length] = Whitening(count, sums, directions[:, order] / np.sqrt(values), np.nan_to_num(values) / (total or 1.0))
    return {length: replace(fits[length], error=error) for length, error in _errors(fitted, fits, components).items()}


def _errors(fitted: DataFrame, fits: dict[int, Whitening], components: int) -> dict[int, float | None]:
    """The largest entry of the whitened vectors' covariance minus the identity, measured on all of them."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                rows = batch["x"].take(pa.array(np.flatnonzero(lengths == length))).to_pylist()
                x = np.frombuffer(b"".join(rows), np.int64).reshape(-1, length)
                fit = fits[int(length)]
                w = fit.coordinates(fit.offsets(x))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), length, np.int32)), pa.array(list(w), pa.list_(pa.float64()), from_pandas=True)], names=["length", "w"])

    at = [F.get("w", F.lit(k)) for k in range(components)]
    gaps = [F.abs(F.covar_pop(at[i], at[j]) - float(i == j)) for i in range(components) for j in range(i + 1)]
    rows = fitted.mapInArrow(project, "length int, w array<double>").groupBy("length").agg(F.array_max(F.array(*gaps)).alias("error"))
    return {row["length"]: row["error"] for row in rows.collect()}


def whitened(vectors: DataFrame, fits: dict[int, Whitening], column: str, keep: list[str], scale: int = 256) -> DataFrame:
    """The columns ``keep`` of every usable vector, once for each component, with

    ``component`` (from 1, most variance first), ``n`` (distinct vectors fitted on),
    ``deviation`` (the squares of ``n * x - sum``, summed over dimensions; null beyond 38
    digits), ``whitened`` (null where the vectors don't vary), ``explained`` (the
    component's share of the variance) and ``identity_error`` (see :class:`Whitening`).

    Repeated rows all come out. Vectors that :func:`fixed_point` leaves out, and lengths
    that ``fits`` doesn't know, give no row. ``keep`` must not hold the names above.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(fits)
    rows = vectors.select(F.col(column).alias("_vector"), *keep)
    results = T._parse_datatype_string("component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, x in fixed_point(batch.column(0), scale):
                fit = shared.value.get(x.shape[1])
                if fit is None or not len(x):
                    continue
                offsets, size = fit.offsets(x), len(fit.explained)
                most = max(abs(int(offsets.max())), abs(int(offsets.min())))
                exact = offsets if most**2 * x.shape[1] < 1 << 63 else offsets.astype(object)
                deviation = [Decimal(v) if v < 10**38 else None for v in (exact * exact).sum(1).tolist()]
                each = pa.array(np.repeat(np.arange(len(x)), size))
                columns = [
                    *(c.take(pa.array(index)).take(each) for c in batch.columns[1:]),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), fit.count, np.int64)),
                    pa.array(deviation, pa.decimal128(38, 0)).take(each),
                    pa.array(fit.coordinates(offsets).ravel(), from_pandas=True),
                    pa.array(np.tile(fit.explained, len(x))),
                    pa.array([fit.error] * len(each), pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, *results.names])

    return rows.mapInArrow(project, T.StructType([*rows.schema.fields[1:], *results.fields]))
