"""Logged effort: capacity use, time per project and priority, and portfolio
views of hours across uploads, teams, people and months.

Worklogs are the largest table and one meetings ticket holds about a tenth of
its rows, so every query here aggregates on the worklog side first (partial
aggregation happens before the shuffle) and joins the small results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlens import config
from sprintlens.functions import hours_to_days, priority_rank, round_even, safe_pct
from sprintlens.plans.dataset import ReportData


def logged_hours(data: ReportData) -> DataFrame:
    """Sum of hours per upload over every canonical worklog row."""
    return data.ticket_hours.groupBy("upload_id").agg(F.sum("hours").alias("logged_hours"))


def capacity_utilization(data: ReportData) -> DataFrame:
    """Logged hours against team capacity; may exceed 100 or be negative."""
    hours = F.coalesce(F.col("logged_hours"), F.lit(0.0))
    return data.accepted.join(logged_hours(data), "upload_id", "left").select(
        "upload_id",
        "capacity_hours",
        hours.alias("logged_hours"),
        hours_to_days(hours).alias("logged_days"),
        round_even(hours / F.col("capacity_hours") * F.lit(100.0)).alias("utilization_pct"),
    )


def time_per_project(data: ReportData) -> DataFrame:
    """Hours, days and share of the upload total per project (rows without a project dropped)."""
    per_project = (
        data.ticket_hours.where(F.col("project").isNotNull())
        .groupBy("upload_id", "project")
        .agg(round_even(F.sum("hours")).alias("hours"))
    )
    upload = Window.partitionBy("upload_id")
    return (
        per_project.withColumn("total", F.sum("hours").over(upload))
        .withColumn("days", hours_to_days("hours"))
        .select(
            "upload_id",
            "project",
            "hours",
            "days",
            safe_pct("hours", "total").alias("pct"),
            F.row_number().over(upload.orderBy(F.desc("days"), F.asc("project"))).alias("ordinal"),
        )
    )


def project_totals(data: ReportData) -> DataFrame:
    """Sum of the rounded project hours per upload (the share denominator)."""
    return time_per_project(data).groupBy("upload_id").agg(F.sum("hours").alias("total"))


def time_per_project_priority(data: ReportData) -> DataFrame:
    """Hours by project and End-sheet priority per Scrum upload.

    A key listed twice on the End sheet doubles its hours; worklogs of keys
    not on the End sheet go to 'Unknown'. Hours are summed per key first, so
    the join sees one row per ticket instead of one per worklog entry.
    """
    end = data.end_issues.where(F.col("has_priority"))
    key_hours = (
        data.ticket_hours.where(F.col("project").isNotNull())
        .join(end.select("upload_id").distinct(), "upload_id", "left_semi")
        .select("upload_id", "issue_key", "project", F.col("hours").alias("key_hours"))
    )
    priorities = end.select("upload_id", "issue_key", "priority")
    paired = key_hours.join(priorities, ["upload_id", "issue_key"], "left").withColumn(
        "priority", F.coalesce(F.col("priority"), F.lit(config.UNKNOWN_PRIORITY))
    )
    grouped = paired.groupBy("upload_id", "project", "priority").agg(round_even(F.sum("key_hours")).alias("hours"))
    upload = Window.partitionBy("upload_id")
    order = upload.orderBy(
        F.asc("project"), priority_rank("priority", config.PRIORITY_SCALE_B), F.asc("priority")
    )
    return grouped.join(project_totals(data), "upload_id", "left").select(
        "upload_id",
        "project",
        "priority",
        "hours",
        hours_to_days("hours").alias("days"),
        safe_pct("hours", F.coalesce(F.col("total"), F.lit(0.0))).alias("pct"),
        F.row_number().over(order).alias("ordinal"),
    )


def ticket_hours_concentration(data: ReportData) -> DataFrame:
    """Share of each upload's logged time that went to its busiest ticket."""
    per_key = data.ticket_hours.select("upload_id", "issue_key", F.col("hours").alias("h"))
    return (
        per_key.groupBy("upload_id")
        .agg(
            F.sum("h").alias("total_hours"),
            F.max("h").alias("top_hours"),
            F.min_by("issue_key", F.struct((-F.col("h")).alias("neg"), F.col("issue_key"))).alias("top_key"),
        )
        .select(
            "upload_id",
            "top_key",
            "top_hours",
            "total_hours",
            safe_pct("top_hours", "total_hours", zero_when_empty=False).alias("top_share_pct"),
        )
    )


def _month(c: str) -> F.Column:
    return F.trunc(F.col(c).cast("date"), "month")


def project_hours_by_month(data: ReportData) -> DataFrame:
    """Hours, entries, people and teams per project and work month, across all uploads."""
    rows = data.worklogs.where(F.col("project").isNotNull() & F.col("work_date").isNotNull()).join(
        data.accepted.select("upload_id", "team"), "upload_id"
    )
    return rows.groupBy("project", _month("work_date").alias("month")).agg(
        F.sum("hours").alias("hours"),
        F.count("*").alias("n_entries"),
        F.count_distinct("user_name").alias("n_people"),
        F.count_distinct("team").alias("n_teams"),
    )


def person_weekly_hours(data: ReportData) -> DataFrame:
    """Hours per person and week (Monday on or before the work date), across teams."""
    rows = data.worklogs.where(F.col("user_name").isNotNull() & F.col("work_date").isNotNull()).join(
        data.accepted.select("upload_id", "team"), "upload_id"
    )
    week = F.date_trunc("week", F.col("work_date")).cast("date")
    return rows.groupBy("user_name", week.alias("week")).agg(
        F.sum("hours").alias("hours"),
        F.count("*").alias("n_entries"),
        F.count_distinct("team").alias("n_teams"),
    )


def effort_rollup(data: ReportData) -> DataFrame:
    """Hours by team, project and month with every subtotal level in one result.

    A roll-up copies each of its rows once per level, so worklogs are summed
    per upload, project and month before it.
    """
    rows = (
        data.worklogs.where(F.col("project").isNotNull() & F.col("work_date").isNotNull())
        .groupBy("upload_id", "project", _month("work_date").alias("month"))
        .agg(F.sum("hours").alias("hours"), F.count("*").alias("n_entries"))
        .join(data.accepted.select("upload_id", "team"), "upload_id")
    )
    level = (
        F.when(F.grouping_id() == 0, F.lit("team_project_month"))
        .when(F.grouping_id() == 1, F.lit("team_project"))
        .when(F.grouping_id() == 3, F.lit("team"))
        .otherwise(F.lit("total"))
    )
    return (
        rows.rollup("team", "project", "month")
        .agg(level.alias("level"), F.sum("hours").alias("hours"), F.sum("n_entries").alias("n_entries"))
        .select("level", "team", "project", "month", "hours", "n_entries")
    )


def top_tickets_by_hours(data: ReportData, n: int = 10) -> DataFrame:
    """The ``n`` tickets with the most logged hours across all uploads (a top-k report)."""
    per_key = data.worklogs.groupBy("issue_key").agg(
        F.sum("hours").alias("hours"),
        F.count_distinct("upload_id").alias("n_uploads"),
        F.count_distinct("user_name").alias("n_people"),
    )
    top = per_key.orderBy(F.desc("hours"), F.asc("issue_key")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("hours"), F.asc("issue_key"))).alias("rank"),
        "issue_key",
        "hours",
        "n_uploads",
        "n_people",
    )


def future_dated_worklogs(data: ReportData) -> DataFrame:
    """Worklogs dated after their upload was made, per upload."""
    rows = data.worklogs.join(data.accepted.select("upload_id", "uploaded_at"), "upload_id").where(
        F.col("work_date") > F.col("uploaded_at")
    )
    return rows.groupBy("upload_id").agg(
        F.count("*").alias("n_rows"),
        F.sum("hours").alias("hours"),
        F.max("work_date").alias("latest_work_date"),
    )


def duplicate_worklogs(worklog_entries: DataFrame) -> DataFrame:
    """Worklog ids that occur in more than one row, over all raw rows.

    Upload and row number identify a sheet row, so rows equal in both are exact
    copies. One scan of three narrow columns tells them apart; texts aren't read.
    """
    sheet_rows = (
        worklog_entries.where(F.col("worklog_id").isNotNull())
        .groupBy("worklog_id", "upload_id", "row_no")
        .agg(F.count("*").alias("copies"))
    )
    per_id = sheet_rows.groupBy("worklog_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count_distinct("upload_id").alias("n_uploads"),
        F.sum(F.col("copies") - 1).alias("n_exact_copies"),
    )
    return per_id.where(F.col("n_rows") > 1)
