"""Ready-to-run reports over a folder of export tables.

Every function takes the Spark session and the folder that holds the five
export tables (``report_uploads``, ``sheet_head_rows``, ``start_issues``,
``end_issues``, ``worklog_entries`` as Parquet) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.models import delivery
from sprintlens.operators import approx, collaboration, effort, summary, tickets, timeline, users
from sprintlens.plans.dataset import ReportData
from sprintlens.sources.tables import ExportTables, read_periods
from sprintlens.sources.workbooks import decode_files


def _data(spark: SparkSession, base_dir: str) -> ReportData:
    return ReportData.read(spark, base_dir)


# --- layout discovery and canonical tables ---------------------------------
def sheet_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).sheet_roles


def detect_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).detect_mode


def header_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).header_rows


def resolve_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).resolve_columns


def detect_key_column(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).detect_key_column


def rejected_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).rejected


def upload_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).upload_capacity


def canonical_worklogs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).worklogs


def canonical_end_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).end_issues


def canonical_start_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).start_issues


def latest_ticket_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).latest_ticket_state


# --- ticket counts and lists -----------------------------------------------
def throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.throughput(_data(spark, base_dir))


def wip(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.wip(_data(spark, base_dir))


def no_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.no_estimate(_data(spark, base_dir))


def sprint_scope_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.sprint_scope_change(_data(spark, base_dir))


def kpi_summary_by_project(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.kpi_summary_by_project(_data(spark, base_dir))


def unplanned(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.unplanned(_data(spark, base_dir))


def no_worklog(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.no_worklog(_data(spark, base_dir))


def wip_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.wip_tickets(_data(spark, base_dir))


def no_estimate_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.no_estimate_tickets(_data(spark, base_dir))


def no_worklog_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.no_worklog_tickets(_data(spark, base_dir))


def unplanned_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.unplanned_tickets(_data(spark, base_dir))


def removed_from_sprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.removed_from_sprint(_data(spark, base_dir))


def carryover_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.carryover_tickets(_data(spark, base_dir))


def estimate_vs_logged(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.estimate_vs_logged(_data(spark, base_dir))


# --- effort ------------------------------------------------------------------
def capacity_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    return effort.capacity_utilization(_data(spark, base_dir))


def time_per_project(spark: SparkSession, base_dir: str) -> DataFrame:
    return effort.time_per_project(_data(spark, base_dir))


def time_per_project_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    return effort.time_per_project_priority(_data(spark, base_dir))


def ticket_hours_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return effort.ticket_hours_concentration(_data(spark, base_dir))


def project_hours_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return effort.project_hours_by_month(_data(spark, base_dir))


def person_weekly_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return effort.person_weekly_hours(_data(spark, base_dir))


def effort_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return effort.effort_rollup(_data(spark, base_dir))


def top_tickets_by_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return effort.top_tickets_by_hours(_data(spark, base_dir))


def future_dated_worklogs(spark: SparkSession, base_dir: str) -> DataFrame:
    return effort.future_dated_worklogs(_data(spark, base_dir))


def duplicate_worklogs(spark: SparkSession, base_dir: str) -> DataFrame:
    return effort.duplicate_worklogs(ExportTables.read(spark, base_dir).worklog_entries)


# --- people --------------------------------------------------------------------
def user_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.user_list(_data(spark, base_dir))


def user_total_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.user_total_hours(_data(spark, base_dir))


def user_resolved_scrum(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.user_resolved_scrum(_data(spark, base_dir))


def user_hours_by_project(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.user_hours_by_project(_data(spark, base_dir))


def user_issue_types_scrum(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.user_issue_types_scrum(_data(spark, base_dir))


def user_resolved_kanban(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.user_resolved_kanban(_data(spark, base_dir))


def user_issue_types_kanban(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.user_issue_types_kanban(_data(spark, base_dir))


def user_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.user_kpis(_data(spark, base_dir))


def people_across_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.people_across_teams(_data(spark, base_dir))


def worklog_hours_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.worklog_hours_outliers(_data(spark, base_dir))


# --- summary -------------------------------------------------------------------
def support_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.support_load(_data(spark, base_dir))


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.kpi_summary(_data(spark, base_dir))


def kpi_summary_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.kpi_summary_long(summary.kpi_summary(_data(spark, base_dir)))


def team_monthly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.team_monthly_kpis(_data(spark, base_dir))


def reupload_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.reupload_changes(_data(spark, base_dir))


def team_hours_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.team_hours_regression(_data(spark, base_dir))


# --- approximate statistics, collaboration graph, models -----------------------
def approx_distinct_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_tickets(_data(spark, base_dir))


def approx_hours_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_hours_percentiles(_data(spark, base_dir))


def approx_top_people(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_top_people(_data(spark, base_dir))


def collaboration_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return collaboration.collaboration_components(_data(spark, base_dir))


def ticket_done_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.ticket_done_classifier(_data(spark, base_dir))


def resolution_days_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.resolution_days_model(_data(spark, base_dir))


def sprint_hours_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.sprint_hours_forecast(_data(spark, base_dir))


# --- uploads over time and their quality ------------------------------------
def sprint_burndown(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeline.sprint_burndown(_data(spark, base_dir), read_periods(spark, base_dir))


def scan_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cells of every file in ``workbook_files``; ``source_file`` is its id, a slash and its name."""
    files = spark.read.parquet(f"{base_dir.rstrip('/')}/workbook_files.parquet")
    return decode_files(files.select(F.concat_ws("/", F.col("workbook_id").cast("string"), "file_name").alias("path"), "content"))
