"""Canonical, typed tables of accepted uploads.

Cleaning happens once here: keys, names and statuses are trimmed of Unicode
white space, numbers and dates are parsed, and rows without a key are dropped.
Every metric reads these tables, never the raw exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens import config
from sprintlens.functions import clean_text, is_done, project_of, to_datetime, to_number, to_number_or_null


def canonical_worklogs(worklog_entries: DataFrame, accepted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed worklog rows of accepted uploads, with the columns ``keep`` as they are; repeated rows are kept."""
    return (
        worklog_entries.join(accepted.select("upload_id"), "upload_id", "left_semi")
        .withColumn("issue_key", clean_text("issue_key"))
        .where(F.col("issue_key").isNotNull())
        .select(
            "upload_id",
            "row_no",
            "issue_key",
            project_of("issue_key").alias("project"),
            to_number("hours").alias("hours"),
            to_datetime("work_date").alias("work_date"),
            clean_text("full_name").alias("user_name"),
            clean_text("issue_status").alias("issue_status"),
            clean_text("issue_type").alias("issue_type"),
            to_number_or_null("issue_original_estimate").alias("original_estimate"),
            *keep,
        )
    )


def canonical_end_issues(end_issues: DataFrame, scrum_accepted: DataFrame, flags: DataFrame) -> DataFrame:
    """Typed End-sheet tickets of accepted Scrum uploads; repeated keys keep every row."""
    flag_cols = [F.coalesce(F.col(f), F.lit(False)).alias(f) for f in config.END_FIELD_FLAGS]
    return (
        end_issues.join(scrum_accepted.select("upload_id"), "upload_id", "left_semi")
        .withColumn("issue_key", clean_text("issue_key"))
        .where(F.col("issue_key").isNotNull())
        .join(flags, "upload_id", "left")
        .select(
            "upload_id",
            "row_no",
            "issue_key",
            project_of("issue_key").alias("project"),
            "summary",
            clean_text("status").alias("status"),
            is_done("status").alias("done"),
            clean_text("assignee").alias("assignee"),
            clean_text("issue_type").alias("issue_type"),
            clean_text("priority").alias("priority"),
            to_number_or_null("original_estimate").alias("original_estimate"),
            F.col("resolved").alias("resolved_raw"),
            to_datetime("resolved").alias("resolved_at"),
            F.col("resolution"),
            *flag_cols,
        )
    )


def canonical_start_issues(start_issues: DataFrame, scrum_accepted: DataFrame) -> DataFrame:
    """Cleaned Start-sheet tickets of accepted Scrum uploads."""
    return (
        start_issues.join(scrum_accepted.select("upload_id"), "upload_id", "left_semi")
        .withColumn("issue_key", clean_text("issue_key"))
        .where(F.col("issue_key").isNotNull())
        .select(
            "upload_id",
            "row_no",
            "issue_key",
            "summary",
            clean_text("status").alias("status"),
            clean_text("assignee").alias("assignee"),
            to_number_or_null("original_estimate").alias("original_estimate"),
        )
    )


def latest_ticket_state(worklogs: DataFrame, kanban_accepted: DataFrame) -> DataFrame:
    """Current state of each Kanban ticket: its entry with the latest work date.

    Undated entries lose to dated ones; ties go to the highest row number.
    Written as a max over an ordered struct so the hot meeting ticket is
    combined on the map side instead of sorted in a single task.
    """
    latest = F.max(
        F.struct(
            F.col("work_date").isNotNull().alias("dated"),
            F.col("work_date"),
            F.col("row_no"),
            F.col("project"),
            F.col("issue_status"),
            F.col("issue_type"),
            F.col("original_estimate"),
            F.col("user_name"),
        )
    ).alias("s")
    return (
        worklogs.join(kanban_accepted.select("upload_id"), "upload_id", "left_semi")
        .groupBy("upload_id", "issue_key")
        .agg(latest)
        .select(
            "upload_id",
            "issue_key",
            F.col("s.row_no").alias("row_no"),
            F.col("s.project").alias("project"),
            F.col("s.issue_status").alias("issue_status"),
            is_done(F.col("s.issue_status")).alias("done"),
            F.col("s.issue_type").alias("issue_type"),
            F.col("s.original_estimate").alias("original_estimate"),
            F.col("s.work_date").alias("work_date"),
            F.col("s.user_name").alias("user_name"),
        )
    )
