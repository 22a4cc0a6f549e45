"""Rows kept between the steps of a job, and selections by long lists of ids."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.store.paths import checkpoint_root

# This many ids fit in every executor; more are matched by a shuffle.
BROADCAST_IDS = 2_000_000
# A key with more rows than this is joined by several tasks, as long as such keys are few.
_TASK_ROWS, _LARGE_KEYS = 20_000, 200_000


def saved(rows: DataFrame) -> DataFrame:
    """``rows`` written to the session's shared folder and read back, which cuts their lineage."""
    path = f"{checkpoint_root(rows.sparkSession)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def matched(rows: DataFrame, found: DataFrame, keys: list[str], place: list[str]) -> DataFrame:
    """``rows`` whose ``keys`` are in ``found``, with its other columns.

    ``found`` holds each key once, and in ``n`` how many of ``rows`` have it. The rows of a
    very common key are dealt out by the columns ``place``, so no task gets them all.
    """
    found = saved(found)
    most = max(_TASK_ROWS, (found.agg(F.sum("n")).first()[0] or 0) // _LARGE_KEYS)
    parts = F.ceil(F.col("n") / most).cast("int")
    # The counts add up to at most _LARGE_KEYS times ``most``, so no more keys than that are broadcast.
    large = F.broadcast(found.where(F.col("n") > most).select(*keys, parts.alias("_parts")))
    part = F.pmod(F.xxhash64(*place), F.coalesce("_parts", F.lit(1))).cast("int")
    dealt = rows.join(large, keys, "left").withColumn("_part", part).drop("_parts")
    copies = found.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("n")
    return dealt.join(copies, [*keys, "_part"]).drop("_part")


def listed(ids: DataFrame) -> DataFrame:
    """``ids``, marked for broadcast if they are few enough for that."""
    ids = saved(ids)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def only(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is in the one column of ``ids``, which has the same name."""
    return rows.join(listed(ids), ids.columns[0], "left_semi")


def without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id isn't in the one column of ``ids``; those with a null id stay."""
    return rows.join(listed(ids), ids.columns[0], "left_anti")
