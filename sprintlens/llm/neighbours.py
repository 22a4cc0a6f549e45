"""Nearest neighbours by Euclidean distance through low-dimensional stable projections.

Vectors are projected on a few Gaussian directions. The squared projected distance of two
vectors, over their squared true distance, follows a chi-square distribution, so once the
projected distance of what is left exceeds the best true distance by a large enough
factor, a nearer vector is unlikely and the search stops. Projected vectors are indexed by
a kd-tree: its top levels, fitted on a bounded sample, split all rows into cells that Spark
deals out; below them each cell has a tree of its own. A query first searches its own cell,
and then only the cells that the stopping test doesn't rule out.
"""

from __future__ import annotations

from functools import reduce
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTED = 8
_LEAF = 128


def chi_square_quantile(probability: float, degrees: int = PROJECTED) -> float:
    """Where the chi-square distribution with an even number of degrees reaches ``probability``."""

    def below(x: float) -> float:
        term = total = 1.0
        for i in range(1, degrees // 2):
            term *= x / 2 / i
            total += term
        return 1 - exp(-x / 2) * total

    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


def _box_distances(query: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    gap = np.maximum(np.maximum(low - query, query - high), 0)
    return (gap * gap).sum(-1)


class Cells:
    """The top of the kd-tree: splits of the projected space, and each cell's box."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.splits: list[tuple[np.ndarray, np.ndarray]] = []
        low, high = np.full((1, PROJECTED), -np.inf), np.full((1, PROJECTED), np.inf)
        cell = np.zeros(len(sample), np.int64)
        for _ in range(depth):
            axes, at = np.zeros(len(low), np.int64), np.zeros(len(low))
            for c in range(len(low)):
                if len(own := sample[cell == c]):
                    axes[c] = own.std(0).argmax()
                    at[c] = np.median(own[:, axes[c]])
            self.splits.append((axes, at))
            cell = self._step(sample, cell, axes, at)
            low, high = np.repeat(low, 2, 0), np.repeat(high, 2, 0)
            k = np.arange(len(axes))
            high[2 * k, axes], low[2 * k + 1, axes] = at, at
        self.low, self.high = low, high

    @staticmethod
    def _step(points: np.ndarray, cell: np.ndarray, axes: np.ndarray, at: np.ndarray) -> np.ndarray:
        return 2 * cell + (points[np.arange(len(points)), axes[cell]] > at[cell])

    def of(self, points: np.ndarray) -> np.ndarray:
        cell = np.zeros(len(points), np.int64)
        for axes, at in self.splits:
            cell = self._step(points, cell, axes, at)
        return cell


class _Tree:
    """The kd-tree within a cell, as its leaves and their boxes."""

    def __init__(self, points: np.ndarray):
        self.leaves, todo = [], [np.arange(len(points))]
        while todo:
            rows = todo.pop()
            own = points[rows]
            axis = np.ptp(own, axis=0).argmax()
            if len(rows) <= _LEAF or np.ptp(own[:, axis]) == 0:
                self.leaves += np.array_split(rows, -(-len(rows) // _LEAF))
                continue
            order = np.argpartition(own[:, axis], len(rows) // 2)
            todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
        self.low = np.array([points[rows].min(0) for rows in self.leaves])
        self.high = np.array([points[rows].max(0) for rows in self.leaves])


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _search(k: int, quantile: float, directions: np.ndarray):
    """For one cell: each query's nearest vectors, seen in the order of their projections."""

    def search(key: tuple, queries: pa.Table, points: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if len(points) and len(queries):
            ids, vectors = points["id"].to_numpy(), _vectors(points["vector"])
            placed = vectors @ directions
            tree = _Tree(placed)
            bounds = queries["bound"].to_numpy()
            for query_id, query, bound in zip(queries["id"].to_numpy(), _vectors(queries["vector"]), bounds):
                at = query @ directions
                apart = _box_distances(at, tree.low, tree.high)
                best_ids, best = np.zeros(0, np.int64), np.zeros(0)
                for leaf in np.argsort(apart):
                    if apart[leaf] > quantile * bound * bound:
                        break
                    rows = tree.leaves[leaf]
                    rows = rows[ids[rows] != query_id]
                    rows = rows[((placed[rows] - at) ** 2).sum(1) <= quantile * bound * bound]
                    best = np.concatenate([best, np.sqrt(((vectors[rows] - query) ** 2).sum(1))])
                    best_ids = np.concatenate([best_ids, ids[rows]])
                    order = np.lexsort((best_ids, best))[:k]
                    best, best_ids = best[order], best_ids[order]
                    if len(best) == k:
                        bound = min(bound, best[-1])
                out += [(query_id, i, d) for i, d in zip(best_ids, best)]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return search


def usable(vector: Column) -> Column:
    """Vectors that aren't null or zero and hold only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(
    vectors: DataFrame,
    queries: Column,
    k: int = 10,
    confidence: float = 0.97,
    cell_rows: int = 20_000,
    query_block: int = 20_000,
    sample_rows: int = 100_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of the rows that ``queries`` marks.

    Each true neighbour is found with a probability of at least about ``confidence``.
    Nearest come first, ties by the smaller id; fewer rows than ``k`` give all of them.
    Vectors that aren't :func:`usable` take no part. Only vectors of the same length have a
    distance, so each length is searched by itself. Of equal vectors only the ``k`` + 1 with
    the smallest ids can be among a result, and only those are searched. Repeated rows count
    once. A cell with more than ``query_block`` queries is searched by several tasks, so
    neither side of a task grows.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), queries.alias("asked"))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("asked").alias("asked")).where("asked > 0").orderBy("size").collect()
    found = [_nearest_of_length(rows.where(F.size("vector") == s["size"]), s["size"], s["n"], k, confidence, cell_rows, query_block, sample_rows) for s in sizes]
    return reduce(DataFrame.unionAll, found or [spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")])


def _nearest_of_length(rows: DataFrame, size: int, n: int, k: int, confidence: float, cell_rows: int, query_block: int, sample_rows: int) -> DataFrame:
    """:func:`nearest` for the ``n`` ``rows`` (id, vector, asked), whose vectors all have ``size`` numbers."""
    directions = np.random.default_rng(11).standard_normal((size, PROJECTED))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample_rows / n))).select("vector").toArrow()
    depth = max(0, int(np.ceil(np.log2(n / cell_rows))))
    cells = Cells(_vectors(sample["vector"]) @ directions if len(sample) else np.zeros((0, PROJECTED)), depth)
    quantile = chi_square_quantile(confidence)

    def place(batches):
        for batch in batches:
            yield batch.append_column("cell", pa.array(cells.of(_vectors(batch["vector"]) @ directions)))

    def route(batches):
        """Each query to all cells but its own that may hold something nearer than its bound."""
        for batch in batches:
            at = _vectors(batch["vector"]) @ directions
            own = batch["cell"].to_numpy()
            reach = quantile * batch["bound"].to_numpy() ** 2
            row, cell = [], []
            for i in range(len(at)):
                near = np.flatnonzero(_box_distances(at[i], cells.low, cells.high) <= reach[i])
                near = near[near != own[i]]
                row += [i] * len(near)
                cell += near.tolist()
            yield batch.take(pa.array(row, pa.int64())).set_column(2, "cell", pa.array(cell, pa.int64()))

    kind = rows.schema["vector"].dataType.simpleString()
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    points = rows.select("id", "vector").withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    points = points.mapInArrow(place, f"id long, vector {kind}, cell long")
    asked = rows.where("asked").select("id", "vector").dropDuplicates(["id"]).mapInArrow(place, f"id long, vector {kind}, cell long")
    infinite = F.lit(float("inf")).alias("bound")
    search = _search(k, quantile, directions)

    def searched(some: DataFrame) -> DataFrame:
        """The queries in their cells, whose vectors are repeated only for each further block of queries."""
        blocks = F.broadcast(some.groupBy("cell").agg(F.ceil(F.count("*") / query_block).cast("int").alias("blocks")))  # no longer than the list of cells
        dealt = some.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).drop("blocks")
        repeated = points.join(blocks, "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
        return dealt.groupBy("cell", "block").cogroup(repeated.groupBy("cell", "block")).applyInArrow(search, "query_id long, vec_id long, score double")

    first = searched(asked.select("id", "vector", "cell", infinite)).checkpoint()
    bounds = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.max("score")).alias("bound"))
    further = asked.join(bounds, "id", "left").select("id", "vector", "cell", F.coalesce("bound", infinite).alias("bound"))
    further = further.mapInArrow(route, f"id long, vector {kind}, cell long, bound double").checkpoint()
    found = first.unionAll(searched(further)).dropDuplicates(["query_id", "vec_id"])
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
