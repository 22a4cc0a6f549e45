"""The KPI summary of each upload and the views built on it: the long form
shown on the report page, team-by-month roll-ups and re-upload comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintlens import config
from sprintlens.functions import days_between, hours_to_days, project_of, round_even
from sprintlens.operators import effort, tickets
from sprintlens.plans.dataset import ReportData

SUMMARY_COLUMNS = [
    "upload_id",
    "mode",
    "capacity_days",
    "capacity_hours",
    "logged_hours",
    "logged_days",
    "utilization_pct",
    "throughput",
    "wip",
    "no_estimate",
    "no_worklog",
    "unplanned",
    "support_load_pct",
    "avg_resolution_days",
]

SUMMARY_SCHEMA = (
    "upload_id bigint, mode string, capacity_days double, capacity_hours double, logged_hours double, "
    "logged_days double, utilization_pct double, throughput bigint, wip bigint, no_estimate bigint, "
    "no_worklog bigint, unplanned bigint, support_load_pct double, avg_resolution_days double"
)


def support_load(data: ReportData) -> DataFrame:
    """Unplanned tickets as a share of throughput (Scrum); null for Kanban or no throughput."""
    counts = tickets.ticket_counts(data).join(tickets.unplanned(data), "upload_id", "left")
    pct = round_even(F.col("unplanned") / F.col("throughput") * F.lit(100.0))
    return counts.select(
        "upload_id",
        "mode",
        F.when((F.col("mode") == "scrum") & (F.col("throughput") > 0), pct).alias("support_load_pct"),
    )


def _ticket_facts(data: ReportData) -> DataFrame:
    """One row per ticket of an upload, from the tickets it reports on, its planned keys and its logged hours."""

    def count(rule: Column) -> Column:
        return rule.cast("int")

    listed = data.tickets.select(
        "upload_id",
        "issue_key",
        F.lit(True).alias("listed"),
        count(tickets.resolved_rule()).alias("throughput"),
        count(tickets.wip_rule()).alias("wip"),
        count(tickets.no_estimate_rule()).alias("no_estimate"),
        "resolved_at",
        ((F.col("mode") == "kanban") & F.col("done")).alias("ends_with_work"),
    )
    planned = data.start_issues.select("upload_id", "issue_key", F.lit(True).alias("planned"))
    logged = data.ticket_hours.select("upload_id", "issue_key", "hours", "first_work_date", "last_work_date")
    rows = listed.unionByName(planned, allowMissingColumns=True).unionByName(logged, allowMissingColumns=True)
    # All that follows groups by upload, or more finely: one shuffle serves it.
    return (
        rows.repartition("upload_id")
        .groupBy("upload_id", "issue_key")
        .agg(
            *[F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in ("listed", "planned", "ends_with_work")],
            *[F.sum(c).alias(c) for c in ("throughput", "wip", "no_estimate", "hours")],
            F.min("first_work_date").alias("first"),
            F.max("last_work_date").alias("last"),
            F.collect_list("resolved_at").alias("resolved"),
        )
    )


def kpi_summary(data: ReportData) -> DataFrame:
    """One record of delivery KPIs per accepted upload, both modes together.

    Resolution days are rounded before their mean and summed as whole hundredths, so
    that the mean doesn't depend on the order of rows."""
    ends = F.when(F.col("ends_with_work"), F.array("last")).otherwise(F.col("resolved"))
    hundredths = F.transform(ends, lambda end: F.rint(days_between("first", end) * 100).cast("bigint"))
    facts = _ticket_facts(data).withColumn("days", F.filter(hundredths, lambda d: d >= 0))
    totals = facts.groupBy("upload_id").agg(
        *[F.sum(c).alias(c) for c in ("throughput", "wip", "no_estimate")],
        F.sum("hours").alias("hours"),
        F.count_if(F.col("listed") & F.col("hours").isNull()).alias("no_worklog"),
        F.count_if(F.col("listed") & ~F.col("planned")).alias("unplanned"),
        F.sum(F.aggregate("days", F.lit(0).cast("bigint"), lambda total, d: total + d)).alias("days"),
        F.sum(F.size("days")).alias("n_days"),
    )
    scrum, hours = F.col("mode") == "scrum", F.coalesce("hours", F.lit(0.0))
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("throughput", "wip", "no_estimate", "no_worklog", "unplanned")}
    return data.accepted.join(totals, "upload_id", "left").select(
        "upload_id",
        "mode",
        "capacity_days",
        "capacity_hours",
        round_even(hours).alias("logged_hours"),
        hours_to_days(hours).alias("logged_days"),
        round_even(hours / F.col("capacity_hours") * F.lit(100.0)).alias("utilization_pct"),
        *[counts[c].alias(c) for c in ("throughput", "wip", "no_estimate")],
        F.when(scrum, counts["no_worklog"]).otherwise(F.lit(0)).cast("bigint").alias("no_worklog"),
        F.when(scrum, counts["unplanned"]).alias("unplanned"),
        F.when(scrum & (F.col("throughput") > 0), round_even(counts["unplanned"] / F.col("throughput") * F.lit(100.0))).alias("support_load_pct"),
        F.when(F.col("n_days") > 0, round_even(F.col("days") / F.col("n_days") / F.lit(100.0))).alias("avg_resolution_days"),
    )


def kpi_summary_long(summary: DataFrame) -> DataFrame:
    """The summary as eight ordered (kpi, value) rows per upload."""
    stack = ", ".join(f"{i + 1}, '{k}', cast({k} as double)" for i, k in enumerate(config.SUMMARY_KPIS))
    return summary.selectExpr(
        "upload_id", f"stack({len(config.SUMMARY_KPIS)}, {stack}) as (ordinal, kpi, value)"
    ).select("upload_id", F.col("ordinal").cast("int"), "kpi", "value")


def team_monthly_kpis(data: ReportData, summary: DataFrame | None = None) -> DataFrame:
    """Each team's reports rolled up by calendar month of upload."""
    summary = kpi_summary(data) if summary is None else summary
    rows = summary.join(data.accepted.select("upload_id", "team", "uploaded_at"), "upload_id")
    month = F.trunc(F.col("uploaded_at").cast("date"), "month")
    return (
        rows.groupBy("team", month.alias("month"))
        .agg(
            F.count("*").alias("n_reports"),
            F.sum("logged_hours").alias("logged_hours"),
            F.sum("capacity_hours").alias("capacity_hours"),
            F.sum("throughput").alias("throughput"),
            F.sum("wip").alias("wip"),
            F.sum("unplanned").alias("unplanned"),
        )
        .select(
            "team",
            "month",
            "n_reports",
            "logged_hours",
            "capacity_hours",
            round_even(F.col("logged_hours") / F.col("capacity_hours") * F.lit(100.0)).alias("utilization_pct"),
            "throughput",
            "wip",
            "unplanned",
        )
    )


def reupload_changes(data: ReportData, summary: DataFrame | None = None) -> DataFrame:
    """Changes in logged hours, throughput and WIP when a team uploads the same file again."""
    summary = kpi_summary(data) if summary is None else summary
    rows = summary.join(data.accepted.select("upload_id", "team", "file_name", "uploaded_at"), "upload_id")
    same_file = Window.partitionBy("team", "file_name").orderBy("uploaded_at", "upload_id")
    prev = {c: F.lag(c).over(same_file) for c in ("upload_id", "logged_hours", "throughput", "wip")}
    return (
        rows.select(
            "upload_id",
            prev["upload_id"].alias("prev_upload_id"),
            "team",
            "file_name",
            (F.col("logged_hours") - prev["logged_hours"]).alias("d_logged_hours"),
            (F.col("throughput") - prev["throughput"]).alias("d_throughput"),
            (F.col("wip") - prev["wip"]).alias("d_wip"),
        )
        .where(F.col("prev_upload_id").isNotNull())
    )


def team_hours_regression(data: ReportData, summary: DataFrame | None = None) -> DataFrame:
    """Least-squares line of logged hours on declared capacity hours, per team."""
    summary = kpi_summary(data) if summary is None else summary
    rows = summary.join(data.accepted.select("upload_id", "team"), "upload_id")
    y, x = F.col("logged_hours"), F.col("capacity_hours")
    fitted = rows.groupBy("team").agg(
        F.count("*").alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
        (F.min(x) == F.max(x)).alias("flat_x"),
        (F.min(y) == F.max(y)).alias("flat_y"),
    )
    line_ok = (F.col("n") >= 2) & ~F.col("flat_x")
    return fitted.select(
        "team",
        "n",
        F.when(line_ok, F.col("slope")).alias("slope"),
        F.when(line_ok, F.col("intercept")).alias("intercept"),
        F.when(line_ok & ~F.col("flat_y"), F.col("r2")).alias("r2"),
    )


def kpi_summary_by_project(data: ReportData) -> DataFrame:
    """Resolved tickets, work in progress and hours of each project within an upload.

    Tickets and worklogs whose key has no project are left out."""
    counted = (
        data.tickets.withColumn("project", project_of("issue_key"))
        .where(F.col("project").isNotNull())
        .groupBy("upload_id", "project")
        .agg(F.count_if(tickets.resolved_rule()).alias("throughput"), F.count_if(tickets.wip_rule()).alias("wip"))
    )
    hours = effort.time_per_project(data).select("upload_id", "project", "hours")
    return (
        counted.join(hours, ["upload_id", "project"], "full")
        .join(data.accepted.select("upload_id", "mode"), "upload_id")
        .select(
            "upload_id",
            "project",
            "mode",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("throughput", "wip")],
            F.coalesce("hours", F.lit(0.0)).alias("hours"),
        )
    )
