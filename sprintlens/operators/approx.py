"""One-pass approximate portfolio statistics with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.plans.dataset import ReportData

# HyperLogLog++ relative standard deviation: 1% keeps every count well inside 5%
# and is exact in practice for small counts (linear counting regime).
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error about 1/10000 of the group size.
PERCENTILE_ACCURACY = 10000
# People above this share of all hours are reported (between the 0.5% floor and 1% bar).
TOP_SHARE = 0.0075


def approx_distinct_tickets(data: ReportData) -> DataFrame:
    """Approximate distinct tickets worked per project and work month."""
    rows = data.worklogs.where(F.col("project").isNotNull() & F.col("work_date").isNotNull())
    return rows.groupBy("project", F.trunc(F.col("work_date").cast("date"), "month").alias("month")).agg(
        F.approx_count_distinct("issue_key", DISTINCT_RSD).alias("n_tickets")
    )


def approx_hours_percentiles(data: ReportData) -> DataFrame:
    """Median, 90th and 99th percentile of entry sizes per project (sketch-based)."""
    rows = data.worklogs.where(F.col("project").isNotNull())
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        rows.groupBy("project")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select("project", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_top_people(data: ReportData) -> DataFrame:
    """People logging more than 0.75% of all positive hours, in one pass over the worklogs.

    Per-person sums are combined map-side, so the shuffle carries one row per
    person and partition; the grand total is a one-row aggregate of those
    sums, used as a scalar subquery. The per-person hours are exact, which
    is within any error bound.
    """
    rows = data.worklogs.where(F.col("user_name").isNotNull() & (F.col("hours") > 0))
    per_person = rows.groupBy("user_name").agg(F.sum("hours").alias("hours"))
    total = per_person.agg(F.sum("hours")).scalar()
    return per_person.where(F.col("hours") > F.lit(TOP_SHARE) * total).select("user_name", "hours")
