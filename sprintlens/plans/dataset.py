"""One object that builds the lazy plans shared by every report.

Nothing here runs a job: each property returns a DataFrame plan, created on
first use so that the many metrics built from one ``ReportData`` share the
same logical sub-plans (Spark then reuses identical exchanges).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens import config
from sprintlens.plans import canonical, discovery
from sprintlens.sources.tables import ExportTables
from sprintlens.store.paths import checkpoint_root


class ReportData:
    """Discovery results and canonical tables of a set of uploads.

    With ``materialize`` (the default) four small, much-reused results are
    checkpointed to the session's checkpoint folder the first time they are
    needed: the per-upload classification (one row per upload, but it depends
    on the whole layout discovery), the canonical End tickets, the worklog sums
    per ticket and per person and ticket, and the latest Kanban ticket states
    (all at ticket grain, far smaller than the worklogs). A metric such as the KPI summary reads each of them several
    times; materialising them once replaces repeated worklog scans with reads
    of ticket-grain tables, and keeps every plan short.
    """

    def __init__(self, tables: ExportTables, materialize: bool = True):
        self.tables = tables
        self.materialize = materialize

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str, materialize: bool = True) -> "ReportData":
        return cls(ExportTables.read(spark, base_dir), materialize)

    @property
    def spark(self) -> SparkSession:
        return self.tables.report_uploads.sparkSession

    # --- discovery -------------------------------------------------------
    @cached_property
    def uploads_with_roles(self) -> DataFrame:
        return discovery.with_role_sheets(self.tables.report_uploads)

    @cached_property
    def sheet_roles(self) -> DataFrame:
        return discovery.sheet_roles(self.uploads_with_roles)

    @cached_property
    def detect_mode(self) -> DataFrame:
        return discovery.detect_mode(self.uploads_with_roles)

    @cached_property
    def header_rows(self) -> DataFrame:
        return discovery.header_rows(self.tables.sheet_head_rows)

    @cached_property
    def role_headers(self) -> DataFrame:
        return discovery.role_headers(self.sheet_roles, self.header_rows)

    @cached_property
    def resolve_columns(self) -> DataFrame:
        return discovery.resolve_columns(self.role_headers)

    @cached_property
    def detect_key_column(self) -> DataFrame:
        return discovery.detect_key_column(self.tables, self.sheet_roles, self.role_headers)

    @cached_property
    def uploads(self) -> DataFrame:
        """Every upload with mode, capacity, rejection reason (null when accepted)
        and the End-sheet field flags."""
        keys = discovery.sheet_keys_and_fields(self.tables, self.sheet_roles, self.role_headers)
        return self.saved(discovery.classify_uploads(self.uploads_with_roles, keys))

    def saved(self, df: DataFrame) -> DataFrame:
        """``df``, computed once if results are materialised."""
        if not self.materialize:
            return df
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    @cached_property
    def rejected(self) -> DataFrame:
        return self.uploads.where(F.col("reason").isNotNull()).select("upload_id", "file_name", "reason")

    @cached_property
    def accepted(self) -> DataFrame:
        """Accepted uploads: upload_id, team, file_name, uploaded_at, mode, capacity_days, capacity_hours."""
        return self.uploads.where(F.col("reason").isNull()).select(
            "upload_id",
            "team",
            "file_name",
            "uploaded_at",
            "mode",
            "capacity_days",
            (F.col("capacity_days") * F.lit(8.0)).alias("capacity_hours"),
        )

    @cached_property
    def upload_capacity(self) -> DataFrame:
        return self.accepted.select("upload_id", "team", "uploaded_at", "mode", "capacity_days", "capacity_hours")

    @cached_property
    def scrum(self) -> DataFrame:
        return self.accepted.where(F.col("mode") == "scrum")

    @cached_property
    def kanban(self) -> DataFrame:
        return self.accepted.where(F.col("mode") == "kanban")

    # --- canonical tables ------------------------------------------------
    @cached_property
    def worklogs(self) -> DataFrame:
        return canonical.canonical_worklogs(self.tables.worklog_entries, self.accepted)

    @cached_property
    def ticket_hours(self) -> DataFrame:
        """Worklogs summed per ticket: (upload_id, issue_key, project, hours,
        n_entries, first_work_date, last_work_date), dates over dated entries.

        Most measures need worklogs only at ticket grain; they all read this one
        aggregate, which Spark computes once per query (map-side combined, then
        checkpointed when ``materialize`` is on).
        """
        return self.saved(
            self.worklogs.groupBy("upload_id", "issue_key", "project").agg(
                F.sum("hours").alias("hours"),
                F.count("*").alias("n_entries"),
                F.min("work_date").alias("first_work_date"),
                F.max("work_date").alias("last_work_date"),
            )
        )

    @cached_property
    def person_ticket_hours(self) -> DataFrame:
        """Worklogs summed per person and ticket: (upload_id, user_name, issue_key,
        project, hours, n_entries). Every per-person measure reads this one
        aggregate (checkpointed when ``materialize`` is on)."""
        return self.saved(
            self.worklogs.groupBy("upload_id", "user_name", "issue_key", "project").agg(
                F.sum("hours").alias("hours"), F.count("*").alias("n_entries")
            )
        )

    @cached_property
    def end_issues(self) -> DataFrame:
        flags = self.uploads.select("upload_id", *config.END_FIELD_FLAGS)
        return self.saved(canonical.canonical_end_issues(self.tables.end_issues, self.scrum, flags))

    @cached_property
    def start_issues(self) -> DataFrame:
        return canonical.canonical_start_issues(self.tables.start_issues, self.scrum)

    @cached_property
    def latest_ticket_state(self) -> DataFrame:
        return self.saved(canonical.latest_ticket_state(self.worklogs, self.kanban))

    @cached_property
    def tickets(self) -> DataFrame:
        """The tickets an upload reports on: End rows (Scrum) or latest Kanban states.

        Columns: upload_id, mode, row_no, issue_key, status, done, assignee,
        issue_type, priority, original_estimate, resolved_raw, resolved_at, resolution and
        the End-sheet field flags (always true for Kanban).
        """
        scrum = self.end_issues.select(
            "upload_id",
            F.lit("scrum").alias("mode"),
            "row_no",
            "issue_key",
            "status",
            "done",
            "assignee",
            "issue_type",
            "priority",
            "original_estimate",
            "resolved_raw",
            "resolved_at",
            "resolution",
            "has_resolved",
            "has_resolution",
            "has_status",
            "has_estimate",
        )
        kanban = self.latest_ticket_state.select(
            "upload_id",
            F.lit("kanban").alias("mode"),
            "row_no",
            "issue_key",
            F.col("issue_status").alias("status"),
            "done",
            F.lit(None).cast("string").alias("assignee"),
            "issue_type",
            F.lit(None).cast("string").alias("priority"),
            "original_estimate",
            F.lit(None).cast("string").alias("resolved_raw"),
            F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
            F.lit(None).cast("string").alias("resolution"),
            F.lit(False).alias("has_resolved"),
            F.lit(False).alias("has_resolution"),
            F.lit(True).alias("has_status"),
            F.lit(True).alias("has_estimate"),
        )
        return scrum.unionByName(kanban)
