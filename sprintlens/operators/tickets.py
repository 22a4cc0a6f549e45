"""Ticket counts and lists: throughput, work in progress, missing estimates,
unplanned work, tickets without worklogs, and sprint-over-sprint views.

Counts are of rows unless stated. Every accepted upload gets a row, with 0
when nothing qualifies, so counts are aggregated first and then left-joined
from the accepted uploads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlens.functions import clean_text
from sprintlens.plans.dataset import ReportData

DETAIL_COLUMNS = ["upload_id", "row_no", "issue_key", "status", "assignee", "issue_type", "priority"]


def resolved_rule() -> Column:
    """Whether a ticket counts as resolved.

    Scrum: the unparsed Resolved cell is non-null when the End sheet has that
    column; else a non-blank Resolution; else a finished status. Kanban
    tickets carry only a status.
    """
    return (
        F.when(F.col("has_resolved"), F.col("resolved_raw").isNotNull())
        .when(F.col("has_resolution"), clean_text("resolution").isNotNull())
        .when(F.col("has_status"), F.col("done"))
        .otherwise(F.lit(False))
    )


def wip_rule() -> Column:
    """Not finished; a null status is in progress. Needs a status column."""
    return F.col("has_status") & ~F.col("done")


def no_estimate_rule() -> Column:
    """Estimate missing, unreadable or zero. Needs an estimate column."""
    return F.col("has_estimate") & F.coalesce(F.col("original_estimate") == 0, F.lit(True))


def _per_upload(base: DataFrame, counts: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join per-upload counts onto ``base`` and turn missing counts into 0."""
    out = base.join(counts, "upload_id", "left")
    return out.select(*[c for c in base.columns], *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns])


def ticket_counts(data: ReportData) -> DataFrame:
    """Throughput, WIP and no-estimate counts per accepted upload, in one pass."""
    counts = data.tickets.groupBy("upload_id").agg(
        F.count_if(resolved_rule()).alias("throughput"),
        F.count_if(wip_rule()).alias("wip"),
        F.count_if(no_estimate_rule()).alias("no_estimate"),
    )
    return _per_upload(data.accepted.select("upload_id", "mode"), counts, ["throughput", "wip", "no_estimate"])


def throughput(data: ReportData) -> DataFrame:
    return ticket_counts(data).select("upload_id", "mode", "throughput")


def wip(data: ReportData) -> DataFrame:
    return ticket_counts(data).select("upload_id", "mode", "wip")


def no_estimate(data: ReportData) -> DataFrame:
    return ticket_counts(data).select("upload_id", "mode", "no_estimate")


def wip_tickets(data: ReportData) -> DataFrame:
    """Tickets still in progress at period end."""
    return data.tickets.where(wip_rule()).select(*DETAIL_COLUMNS)


def no_estimate_tickets(data: ReportData) -> DataFrame:
    """Tickets with no usable original estimate, finished or not."""
    return data.tickets.where(no_estimate_rule()).select(*DETAIL_COLUMNS)


def _distinct_keys(df: DataFrame) -> DataFrame:
    return df.select("upload_id", "issue_key").distinct()


def unplanned_tickets(data: ReportData) -> DataFrame:
    """End rows whose key was not planned on the Start sheet."""
    return data.end_issues.join(_distinct_keys(data.start_issues), ["upload_id", "issue_key"], "left_anti").select(
        *DETAIL_COLUMNS
    )


def sprint_scope_change(data: ReportData) -> DataFrame:
    """Each Scrum sprint's keys as four sorted lists: planned at its start, added since,
    removed since, and finished. The lists are those of one sheet's tickets."""
    none = F.lit(False)
    rows = data.start_issues.select("upload_id", "issue_key", F.lit(True).alias("start"), none.alias("end"), none.alias("done"))
    rows = rows.unionByName(data.end_issues.select("upload_id", "issue_key", none.alias("start"), F.lit(True).alias("end"), resolved_rule().alias("done")))
    keys = rows.groupBy("upload_id", "issue_key").agg(*[F.bool_or(c).alias(c) for c in ("start", "end", "done")])
    lists = {
        "planned": F.col("start"),
        "added": F.col("end") & ~F.col("start"),
        "removed": F.col("start") & ~F.col("end"),
        "finished": F.col("done"),
    }
    found = keys.groupBy("upload_id").agg(
        *[F.array_sort(F.collect_list(F.when(rule, F.col("issue_key")))).alias(name) for name, rule in lists.items()]
    )
    empty = F.array().cast("array<string>")
    return data.scrum.select("upload_id").join(found, "upload_id", "left").select(
        "upload_id", *[F.coalesce(name, empty).alias(name) for name in lists]
    )


def unplanned(data: ReportData) -> DataFrame:
    """Distinct unplanned keys, and the End rows carrying them, per Scrum upload."""
    per_key = unplanned_tickets(data).groupBy("upload_id", "issue_key").agg(F.count("*").alias("rows"))
    counts = per_key.groupBy("upload_id").agg(F.count("*").alias("unplanned"), F.sum("rows").alias("unplanned_rows"))
    return _per_upload(data.scrum.select("upload_id"), counts, ["unplanned", "unplanned_rows"])


def no_worklog_tickets(data: ReportData) -> DataFrame:
    """End rows of Scrum uploads whose key has no worklog row in the same upload."""
    logged = data.ticket_hours.select("upload_id", "issue_key")
    return data.end_issues.join(logged, ["upload_id", "issue_key"], "left_anti").select(*DETAIL_COLUMNS)


def no_worklog(data: ReportData) -> DataFrame:
    """Distinct End keys nobody logged time on; always 0 for Kanban."""
    counts = _distinct_keys(no_worklog_tickets(data)).groupBy("upload_id").agg(F.count("*").alias("no_worklog"))
    return _per_upload(data.accepted.select("upload_id", "mode"), counts, ["no_worklog"])


def removed_from_sprint(data: ReportData) -> DataFrame:
    """Distinct planned keys per Scrum upload, and those missing at sprint end."""
    planned = _distinct_keys(data.start_issues)
    ended = _distinct_keys(data.end_issues).withColumn("ended", F.lit(True))
    counts = (
        planned.join(ended, ["upload_id", "issue_key"], "left")
        .groupBy("upload_id")
        .agg(F.count("*").alias("planned"), F.count_if(F.col("ended").isNull()).alias("removed"))
    )
    return _per_upload(data.scrum.select("upload_id"), counts, ["planned", "removed"])


def carryover_tickets(data: ReportData) -> DataFrame:
    """Tickets a team left unfinished at the end of at least two sprints."""
    open_rows = (
        data.end_issues.where(~F.col("done"))
        .select("upload_id", "issue_key")
        .distinct()
        .join(data.scrum.select("upload_id", "team", "uploaded_at"), "upload_id")
    )
    return (
        open_rows.groupBy("team", "issue_key")
        .agg(
            F.count("*").alias("n_sprints"),
            F.min("uploaded_at").alias("first_seen"),
            F.max("uploaded_at").alias("last_seen"),
        )
        .where(F.col("n_sprints") >= 2)
    )


def estimate_vs_logged(data: ReportData) -> DataFrame:
    """Each Scrum ticket's estimate (from its first End row) against its logged hours."""
    first_row = data.end_issues.groupBy("upload_id", "issue_key").agg(
        F.min_by("original_estimate", "row_no").alias("estimate_seconds")
    )
    logged = data.ticket_hours.select("upload_id", "issue_key", F.col("hours").alias("logged_hours"))
    estimate = F.col("estimate_seconds") / F.lit(3600.0)
    return first_row.join(logged, ["upload_id", "issue_key"], "left").select(
        "upload_id",
        "issue_key",
        estimate.alias("estimate_hours"),
        F.coalesce(F.col("logged_hours"), F.lit(0.0)).alias("logged_hours"),
        F.when(estimate != 0, F.coalesce(F.col("logged_hours"), F.lit(0.0)) / estimate).alias("ratio"),
    )
