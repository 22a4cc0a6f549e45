"""Per-person measures of each upload: hours, resolved tickets, project split
and issue types, and cross-team people views.

The per-upload measures start from the worklogs summed per person and ticket
(one pass over the worklogs per report run) and aggregate that further;
there is no per-person rescan of the worklogs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.functions import hours_to_days, round_even, safe_pct
from sprintlens.plans.dataset import ReportData


def _person_ok(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.lower(F.col(c)) != F.lit("nan"))


def user_list(data: ReportData) -> DataFrame:
    """People of each accepted upload: worklog authors and (Scrum) End assignees."""
    authors = data.person_ticket_hours.select("upload_id", "user_name").where(_person_ok("user_name"))
    assignees = data.end_issues.select("upload_id", F.col("assignee").alias("user_name")).where(_person_ok("user_name"))
    return authors.unionByName(assignees).distinct()


def user_total_hours(data: ReportData) -> DataFrame:
    """Total hours each person logged per upload (0 for assignees who logged nothing)."""
    totals = data.person_ticket_hours.groupBy("upload_id", "user_name").agg(F.sum("hours").alias("h"))
    return user_list(data).join(totals, ["upload_id", "user_name"], "left").select(
        "upload_id", "user_name", round_even(F.coalesce(F.col("h"), F.lit(0.0))).alias("total_hours")
    )


def _resolved_scrum_rows(data: ReportData) -> DataFrame:
    return data.end_issues.where(F.col("has_resolved") & F.col("resolved_raw").isNotNull()).withColumnRenamed(
        "assignee", "user_name"
    )


def user_resolved_scrum(data: ReportData) -> DataFrame:
    """Resolved End rows assigned to each person of a Scrum upload."""
    counts = _resolved_scrum_rows(data).groupBy("upload_id", "user_name").agg(F.count("*").alias("resolved_count"))
    people = user_list(data).join(data.scrum.select("upload_id"), "upload_id", "left_semi")
    return people.join(counts, ["upload_id", "user_name"], "left").select(
        "upload_id", "user_name", F.coalesce(F.col("resolved_count"), F.lit(0)).cast("bigint").alias("resolved_count")
    )


def user_hours_by_project(data: ReportData) -> DataFrame:
    """Each person's hours per project with shares of their own project time (1 decimal)."""
    per_project = (
        data.person_ticket_hours.where(F.col("project").isNotNull() & _person_ok("user_name"))
        .groupBy("upload_id", "user_name", "project")
        .agg(round_even(F.sum("hours")).alias("hours"))
    )
    person = Window.partitionBy("upload_id", "user_name")
    return per_project.withColumn("total", F.sum("hours").over(person)).select(
        "upload_id",
        "user_name",
        "project",
        "hours",
        hours_to_days("hours").alias("days"),
        safe_pct("hours", "total", places=1).alias("pct"),
        F.row_number().over(person.orderBy(F.desc("hours"), F.asc("project"))).alias("ordinal"),
    )


def _type_counts(rows: DataFrame) -> DataFrame:
    person = Window.partitionBy("upload_id", "user_name").orderBy(F.desc("n"), F.asc("issue_type"))
    return (
        rows.where(F.col("issue_type").isNotNull())
        .groupBy("upload_id", "user_name", "issue_type")
        .agg(F.count("*").alias("n"))
        .withColumn("ordinal", F.row_number().over(person))
    )


def user_issue_types_scrum(data: ReportData) -> DataFrame:
    """Issue types of each person's resolved Scrum tickets."""
    return _type_counts(_resolved_scrum_rows(data).where(_person_ok("user_name")))


def _kanban_touched(data: ReportData) -> DataFrame:
    """Latest Kanban ticket states joined to every person who logged time on them."""
    contributors = (
        data.person_ticket_hours.where(_person_ok("user_name"))
        .join(data.kanban.select("upload_id"), "upload_id", "left_semi")
        .select("upload_id", "issue_key", "user_name")
        .distinct()
    )
    tickets = data.latest_ticket_state.select("upload_id", "issue_key", "done", "issue_type")
    return contributors.join(tickets, ["upload_id", "issue_key"])


def user_resolved_kanban(data: ReportData) -> DataFrame:
    """Finished Kanban tickets each person logged time on (shared tickets count for each)."""
    counts = _kanban_touched(data).groupBy("upload_id", "user_name").agg(F.count_if("done").alias("resolved_count"))
    people = user_list(data).join(data.kanban.select("upload_id"), "upload_id", "left_semi")
    return people.join(counts, ["upload_id", "user_name"], "left").select(
        "upload_id", "user_name", F.coalesce(F.col("resolved_count"), F.lit(0)).cast("bigint").alias("resolved_count")
    )


def user_issue_types_kanban(data: ReportData) -> DataFrame:
    """Current issue types of every Kanban ticket each person logged time on."""
    return _type_counts(_kanban_touched(data))


def user_kpis(data: ReportData) -> DataFrame:
    """One record per person and upload with hours, resolved count, project split and types."""
    resolved = user_resolved_scrum(data).unionByName(user_resolved_kanban(data))
    projects = (
        user_hours_by_project(data)
        .groupBy("upload_id", "user_name")
        .agg(F.array_sort(F.collect_list(F.struct("ordinal", "project", "hours", "days", "pct"))).alias("p"))
    )
    types = (
        user_issue_types_scrum(data)
        .unionByName(user_issue_types_kanban(data))
        .groupBy("upload_id", "user_name")
        .agg(F.array_sort(F.collect_list(F.struct("ordinal", "issue_type", "n"))).alias("t"))
    )
    empty_projects = F.array().cast("array<struct<project:string,hours:double,days:double,pct:double>>")
    empty_types = F.array().cast("array<struct<issue_type:string,n:bigint>>")
    keys = ["upload_id", "user_name"]
    return (
        user_total_hours(data)
        .join(resolved, keys, "left")
        .join(projects, keys, "left")
        .join(types, keys, "left")
        .select(
            "upload_id",
            "user_name",
            "total_hours",
            F.coalesce(F.col("resolved_count"), F.lit(0)).cast("bigint").alias("resolved_count"),
            F.coalesce(
                F.transform("p", lambda x: F.struct(x["project"].alias("project"), x["hours"].alias("hours"), x["days"].alias("days"), x["pct"].alias("pct"))),
                empty_projects,
            ).alias("hours_by_project"),
            F.coalesce(
                F.transform("t", lambda x: F.struct(x["issue_type"].alias("issue_type"), x["n"].alias("n"))),
                empty_types,
            ).alias("issue_types"),
        )
    )


def people_across_teams(data: ReportData) -> DataFrame:
    """People whose logged time spreads over two or more teams."""
    per_team = (
        data.worklogs.where(F.col("user_name").isNotNull())
        .join(data.accepted.select("upload_id", "team"), "upload_id")
        .groupBy("user_name", "team")
        .agg(F.sum("hours").alias("h"))
    )
    return (
        per_team.groupBy("user_name")
        .agg(
            F.count("*").alias("n_teams"),
            F.sum("h").alias("hours"),
            F.min_by("team", F.struct((-F.col("h")).alias("neg"), F.col("team"))).alias("main_team"),
            F.max("h").alias("main_hours"),
        )
        .where(F.col("n_teams") >= 2)
        .select(
            "user_name",
            "n_teams",
            "hours",
            "main_team",
            safe_pct("main_hours", "hours", zero_when_empty=False).alias("main_share_pct"),
        )
    )


def worklog_hours_outliers(data: ReportData, k: float = 5.0) -> DataFrame:
    """Worklog entries far from a person's usual entry size (median absolute deviation).

    Entry sizes have few distinct values, so both exact medians come from the
    number of entries per person and size; worklogs are joined to them once.
    """
    rows = data.worklogs.where(F.col("user_name").isNotNull()).select("upload_id", "row_no", "user_name", "hours")
    sizes = rows.groupBy("user_name", "hours").agg(F.count("*").alias("n"))
    medians = sizes.groupBy("user_name").agg(F.percentile("hours", 0.5, F.col("n")).alias("m"))
    deviations = sizes.join(medians, "user_name").withColumn("dev", F.abs(F.col("hours") - F.col("m")))
    usual = deviations.groupBy("user_name", "m").agg(F.percentile("dev", 0.5, F.col("n")).alias("d"))
    return (
        rows.join(usual.where(F.col("d") > 0), "user_name")
        .withColumn("dev", F.abs(F.col("hours") - F.col("m")))
        .where(F.col("dev") > F.lit(k) * F.col("d"))
        .select(
            "upload_id",
            "row_no",
            "user_name",
            "hours",
            F.col("m").alias("median_hours"),
            (F.col("dev") / F.col("d")).alias("score"),
        )
    )
