"""What successive exports say about the same entries and tickets over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.plans.canonical import canonical_worklogs
from sprintlens.plans.dataset import ReportData


def merged_worklogs(data: ReportData) -> DataFrame:
    """Every time-log entry once, in the version of the latest upload that holds it.

    A version is taken whole: what it lacks is never filled from an older one. Entries are
    shuffled once, by their id; both the versions within an upload and those across uploads
    are then found where they are.
    """
    rows = canonical_worklogs(data.tables.worklog_entries, data.accepted, keep=("worklog_id",))
    version = ("issue_key", "project", "hours", "work_date", "user_name")
    latest = rows.repartition("worklog_id").groupBy("worklog_id", "upload_id").agg(F.max(F.struct("row_no", *version)).alias("row"))
    uploads = data.accepted.select("upload_id", "uploaded_at", "team")
    return (
        latest.join(uploads, "upload_id")
        .groupBy("worklog_id")
        .agg(F.max(F.struct("uploaded_at", "upload_id", "row", "team")).alias("e"), F.count("*").alias("n_uploads"))
        .select("worklog_id", "e.upload_id", "e.row.row_no", "e.team", *[f"e.row.{c}" for c in version], "n_uploads")
    )


def ticket_status_history(data: ReportData, periods: DataFrame) -> DataFrame:
    """The unbroken runs of one status of each ticket, with the dates between which it held.

    An upload tells its tickets' status as of the end of its period. Of several for one
    date, the latest upload counts. ``valid_to`` is null while a status still holds.
    """
    seen = (
        data.tickets.where("has_status")
        .select("upload_id", "issue_key", "row_no", F.lower("status").alias("status"))
        .join(periods.select("upload_id", "period_end"), "upload_id")
        .join(data.accepted.select("upload_id", "uploaded_at"), "upload_id")
        .groupBy("issue_key", "period_end")
        .agg(F.max(F.struct("uploaded_at", "upload_id", "row_no", "status"))["status"].alias("status"))
    )
    ticket = Window.partitionBy("issue_key")
    ordered = ticket.orderBy("period_end")
    starts = seen.select(
        "issue_key",
        "period_end",
        "status",
        F.row_number().over(ordered).alias("n"),
        F.count("*").over(ticket).alias("total"),
        F.lag("status").over(ordered).eqNullSafe(F.col("status")).alias("same"),
    ).where((F.col("n") == 1) | ~F.col("same"))
    after = F.coalesce(F.lead("n").over(ordered), F.col("total") + 1)
    return starts.select("issue_key", F.col("period_end").alias("valid_from"), F.lead("period_end").over(ordered).alias("valid_to"), "status", (after - F.col("n")).cast("long").alias("n_seen"))


def sprint_burndown(data: ReportData, periods: DataFrame) -> DataFrame:
    """Open tickets and logged hours of each Scrum sprint at the end of each of its days.

    Tickets and worklogs are first summed to changes by day. With a row for each calendar day
    added, running totals fill the days without changes. What happened before the sprint
    counts on its first day.
    """
    sprints = data.uploads.where("reason is null and mode = 'scrum'").select("upload_id", "has_resolved").join(periods, "upload_id")
    scope = data.end_issues.groupBy("upload_id", "issue_key").agg(F.min("resolved_at").cast("date").alias("day"))
    scope = scope.groupBy("upload_id", "day").agg(F.count("*").alias("tickets"))
    hours = data.worklogs.where("work_date is not null").groupBy("upload_id", F.to_date("work_date").alias("day")).agg(F.sum("hours").alias("hours"))
    # A ticket that is never resolved has no day; it counts for the scope alone.
    changes = scope.unionByName(hours, allowMissingColumns=True).join(sprints, "upload_id").where("day is null or day <= period_end")
    events = changes.select("upload_id", "period_start", F.greatest("day", "period_start").alias("at"), F.col("day").isNotNull().alias("dated"), "tickets", "hours")
    calendar = sprints.select("upload_id", F.explode(F.sequence("period_start", "period_end")).alias("day"))
    by_day = events.where("dated").groupBy("upload_id", F.col("at").alias("day")).agg(F.sum("tickets").alias("closed"), F.sum("hours").alias("hours"))
    totals = scope.groupBy("upload_id").agg(F.sum("tickets").alias("scope"))
    so_far = Window.partitionBy("upload_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = calendar.join(by_day, ["upload_id", "day"], "left").join(totals, "upload_id", "left").join(sprints.select("upload_id", "has_resolved"), "upload_id")
    count = F.coalesce("scope", F.lit(0)).cast("long")
    return days.select(
        "upload_id",
        "day",
        count.alias("scope"),
        F.when(F.col("has_resolved"), count - F.coalesce(F.sum("closed").over(so_far), F.lit(0))).alias("remaining"),
        F.coalesce(F.sum("hours").over(so_far), F.lit(0.0)).alias("logged_hours"),
    )
