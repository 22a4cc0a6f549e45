"""Deal documents into shards of nearly equal bytes, tokens and rows.

Documents with equal texts form a group, which goes to one shard and stands together there.
A group too large for that is cut into parts first. Parts are placed one after another,
large ones first, each where the dot product of its sizes with what the shards have left is
highest (vector bin packing).

Only parts that matter to a whole shard are placed in one task, and the number of shards
bounds theirs. The others fill up what is left in many tasks at once, each of which has an
equal share of every shard's rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.llm.tables import listed, saved

SIZES = ["bytes", "tokens", "rows"]
ROW_BYTES = 16  # what a row takes besides its text
# Groups above this share of a shard, or with more rows than this, are cut.
CUT_SHARE, CUT_ROWS = 0.25, 50_000
# Parts above this share of a shard are placed together: at most 3,000 for each shard.
LARGE_SHARE = 0.001
# So many smaller parts share a task.
TASK_PARTS = 10_000


def _totals(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(size).alias(size) for size in SIZES])


def _placed(parts: DataFrame, rest: np.ndarray) -> DataFrame:
    """``parts`` with the ``shard`` of each, and how many rows its task has put there ``before``.

    ``rest`` is what each shard has left for the parts of one task, in the order of ``SIZES``.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, left, rows = None, rest, np.zeros(len(rest), np.int64)
        for batch in batches:
            sizes = np.column_stack([batch[f"{size}_share"].to_numpy() for size in SIZES])
            shards, before = np.empty(len(sizes), np.int32), np.empty(len(sizes), np.int64)
            for k, (own, count, size) in enumerate(zip(batch["task"].to_pylist(), batch["rows"].to_pylist(), sizes)):
                if own != task:
                    task, left, rows = own, rest.copy(), np.zeros(len(rest), np.int64)
                shards[k] = best = int((left @ size).argmax())
                before[k] = rows[best]
                left[best] -= size
                rows[best] += count
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in ("group", "part", "task", *SIZES)), pa.array(shards), pa.array(before)], names=["group", "part", "task", *SIZES, "shard", "before"])

    ordered = parts.repartition("task").sortWithinPartitions("task", F.desc("share"), "group", "part")
    return saved(ordered.mapInArrow(place, "group string, part long, task long, bytes long, tokens long, rows long, shard int, before long"))


def packed(docs: DataFrame, shards: int, keep: list[str], text_col: str = "text", tokens: Column | None = None) -> DataFrame:
    """The columns ``keep`` of every row, its ``size`` in bytes, its ``shard`` and its ``slot``.

    Shards count from 0 to ``shards`` - 1; slots count the rows of a shard from 0 without
    gaps. ``tokens`` tells how many tokens a row has, its words if not given. A null text is
    empty, and all empty texts are one group. Repeated rows all come out. No rows give
    none. ``keep`` must not hold the names of the results.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.regexp_count(text, F.lit(r"\S+"))
    sizes = {"bytes": F.octet_length(text) + ROW_BYTES, "tokens": words if tokens is None else F.coalesce(tokens, F.lit(0)), "rows": F.lit(1)}
    rows = saved(
        docs.select(
            F.struct(*keep).alias("kept"),
            F.md5(text.cast("binary")).alias("group"),
            F.monotonically_increasing_id().alias("row"),  # fixed once it is saved
            *[size.cast("long").alias(name) for name, size in sizes.items()],
        )
    )
    groups = saved(_totals(rows, "group"))
    total = np.array([max(x or 0, 1) for x in _totals(groups).first()], np.float64)
    share = {f"{name}_share": F.col(name) * float(shards / all_of_it) for name, all_of_it in zip(SIZES, total)}

    pieces = F.least("rows", F.ceil(F.greatest(*[s / CUT_SHARE for s in share.values()], F.col("rows") / CUT_ROWS)))
    cut = groups.select("group", pieces.alias("pieces")).where("pieces > 1")
    rows = rows.join(listed(cut), "group", "left").withColumn("part", F.pmod(F.xxhash64("row"), F.coalesce("pieces", F.lit(1)))).drop("pieces")

    parts = _totals(rows, "group", "part").withColumns(share).withColumn("share", F.greatest(*share))
    parts = saved(parts)
    large = _placed(parts.where(F.col("share") > LARGE_SHARE).withColumn("task", F.lit(-1).cast("long")), np.ones((shards, len(SIZES))))
    rest = np.ones((shards, len(SIZES)))
    for shard, *used in _totals(large, "shard").collect():
        rest[shard] -= np.array(used) * shards / total
    small = parts.where(F.col("share") <= LARGE_SHARE)
    tasks = -(-small.count() // TASK_PARTS)
    small = _placed(small.withColumn("task", F.pmod(F.xxhash64("group", "part"), F.lit(max(tasks, 1)))), rest / max(tasks, 1))

    placed = large.unionAll(small)
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "task").agg(F.sum("rows").alias("n")).select("shard", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    placed = placed.join(starts, ["shard", "task"]).select("group", "part", "shard", (F.col("start") + F.col("before")).alias("first"))
    place = F.row_number().over(Window.partitionBy("group", "part").orderBy("row")) - 1
    return rows.join(placed, ["group", "part"]).select("kept.*", F.col("bytes").alias("size"), "shard", (F.col("first") + place).alias("slot"))


def write_shards(rows: DataFrame, folder: str, file_rows: int = 1_000_000) -> None:
    """Write rows from :func:`packed` to a folder for each shard, in files of at most ``file_rows`` in slot order."""
    file = F.floor(F.col("slot") / file_rows)
    rows.repartition("shard", file).sortWithinPartitions("shard", "slot").write.partitionBy("shard").option("maxRecordsPerFile", file_rows).parquet(folder)
