"""Saved reports: summaries, detail sections, per-person records, documents
and the run history, kept as Parquet/JSON datasets under one store folder.

Layout (every dataset is partitioned by ``report_month``, the yyyymm month
of the upload, so dropping or replacing reports rewrites only the months they sit
in):

    <store>/summary/          one row per report (the KPI summary)
    <store>/sections/<name>/  detail rows of each report section, as text
    <store>/people/           one row per person and report
    <store>/documents/        one JSON document per report
    <store>/history/          one entry per report and run

    <store>/dropped/          tombstones of dropped reports (append-only)

Writes use dynamic partition overwrite, so a rerun over the same uploads
replaces their rows instead of adding copies, and a lost executor only
retries tasks: nothing becomes visible before the job commits. Nothing is
ever deleted by hand: drops are tombstones that readers apply.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from sprintlens.functions import display_date, display_text
from sprintlens.operators import effort, resolution, summary, tickets, users
from sprintlens.plans.dataset import ReportData
from sprintlens.store.paths import checkpoint_root

_TICKET = ("row_no", "issue_key", "status", "assignee", "issue_type", "priority")
# The columns of each section, all text.
SECTION_COLUMNS = {
    "summary": ("ordinal", "kpi", "value"),
    "wip": _TICKET,
    "no_estimate": _TICKET,
    "no_worklog": _TICKET,
    "resolution": ("ordinal", "issue_key", "project", "priority", "first_work_date", "resolved_date", "last_work_date", "resolution_days"),
    "project_totals": ("ordinal", "project", "hours", "days", "pct"),
    "project_priority": ("ordinal", "project", "priority", "hours", "days", "pct"),
}
SECTIONS = tuple(SECTION_COLUMNS)
PEOPLE_SCHEMA = (
    "upload_id bigint, user_name string, total_hours double, resolved_count bigint, "
    "hours_by_project array<struct<project:string,hours:double,days:double,pct:double>>, "
    "issue_types array<struct<issue_type:string,n:bigint>>"
)
PART = "report_month"


def month_of(c: str) -> F.Column:
    """Partition value: the month as a yyyymm integer (types cleanly on read)."""
    return (F.year(F.col(c)) * 100 + F.month(F.col(c))).cast("int")


def upload_months(data: ReportData) -> DataFrame:
    """(upload_id, report_month) of every upload, rejected ones included."""
    return data.uploads.select("upload_id", month_of("uploaded_at").alias(PART))


def _write(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PART)
        .parquet(path)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_dataset(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame | None:
    """Read a saved dataset, or None when it was never written."""
    if not _exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        return reader.schema(schema).parquet(path)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        # A dataset written with no rows holds no data files to read a schema from.
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the session's shared checkpoint folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def section_frames(data: ReportData, summary_df: DataFrame) -> dict[str, DataFrame]:
    """Every report section as display rows: dates as yyyy-MM-dd, nulls as empty text."""
    frames = {
        "summary": summary.kpi_summary_long(summary_df),
        "wip": tickets.wip_tickets(data),
        "no_estimate": tickets.no_estimate_tickets(data),
        "no_worklog": tickets.no_worklog_tickets(data),
        "resolution": _resolution_union(resolution.resolution_time_scrum(data), resolution.resolution_time_kanban(data)),
        "project_totals": effort.time_per_project(data),
        "project_priority": effort.time_per_project_priority(data),
    }
    return {
        name: frames[name].select(
            "upload_id", *[(display_date(c) if c.endswith("_date") else display_text(c)).alias(c) for c in cols]
        )
        for name, cols in SECTION_COLUMNS.items()
    }


def _resolution_union(rts: DataFrame, rtk: DataFrame) -> DataFrame:
    cols = {
        "ordinal": "int",
        "issue_key": "string",
        "project": "string",
        "priority": "string",
        "first_work_date": "timestamp_ntz",
        "resolved_date": "timestamp_ntz",
        "last_work_date": "timestamp_ntz",
        "resolution_days": "double",
    }

    def pick(df: DataFrame) -> DataFrame:
        return df.select(
            "upload_id", *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in cols.items()]
        )

    return pick(rts).unionByName(pick(rtk))


class ReportStore:
    """A folder of saved reports (see the module docstring for its layout).

    Saving merges by upload: the months a save touches are rewritten with the
    saved uploads' new rows plus every other upload's rows, so reports saved
    by other runs survive. Dropping appends tombstones (upload_id, dropped_at,
    and the dataset if only one is meant) instead of deleting files; readers hide
    rows saved before their upload's latest tombstone, and the next save of a month
    compacts them away. A report saved again after a drop is visible again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.saved_at = datetime.now(timezone.utc).replace(tzinfo=None)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # --- visibility ----------------------------------------------------
    def _tombstones(self) -> DataFrame | None:
        return read_dataset(self.spark, self.path("dropped"), "upload_id bigint, dropped_at timestamp_ntz, dataset string")

    def visible(self, df: DataFrame, name: str) -> DataFrame:
        """Rows of dataset ``name`` not hidden by a later drop of their upload."""
        if "saved_at" not in df.columns:
            df = df.withColumn("saved_at", F.lit(None).cast("timestamp_ntz"))
        tombs = self._tombstones()
        if tombs is None:
            return df
        latest = tombs.where(F.col("dataset").isNull() | (F.col("dataset") == name)).groupBy("upload_id").agg(F.max("dropped_at").alias("dropped_at"))
        cond = (df["upload_id"] == latest["upload_id"]) & (latest["dropped_at"] >= df["saved_at"])
        return df.join(latest, cond, "left_anti")

    # --- writing -------------------------------------------------------
    def _merge(self, rows: DataFrame, name: str, data: ReportData) -> None:
        """Save rows keyed by upload_id, in place of all that the dataset holds of the uploads in ``data``."""
        ensure_checkpoint_dir(self.spark)
        path = self.path(name)
        saved = upload_months(data)
        rows = rows.join(saved, "upload_id").withColumn("saved_at", F.lit(self.saved_at).cast("timestamp_ntz"))
        existing = read_dataset(self.spark, path)
        if existing is not None:
            existing = existing.unionByName(rows.limit(0), allowMissingColumns=True)
            others = (
                self.visible(existing, name)
                .join(saved.select(PART).distinct(), PART, "left_semi")
                .join(saved.select("upload_id"), "upload_id", "left_anti")
            )
            rows = others.select(*rows.columns).unionByName(rows)
        # Materialise before replacing the month folders the rows were read from.
        _write(rows.checkpoint(eager=True), path)
        if existing is not None:
            self._hide_older(name, saved)

    def _hide_older(self, name: str, saved: DataFrame) -> None:
        """Hide what earlier saves left of these uploads: a month that has no rows any more keeps its files."""
        rows = self.dataset(name)
        if rows is not None:
            older = rows.where(F.col("saved_at") < F.lit(self.saved_at).cast("timestamp_ntz"))
            older = older.join(saved, "upload_id", "left_semi").select("upload_id")
            if not older.isEmpty():
                self._bury(older, self.saved_at - timedelta(microseconds=1), name)

    def save_summary(self, data: ReportData, summary_df: DataFrame) -> None:
        self._merge(summary_df, "summary", data)

    def save_sections(self, data: ReportData, summary_df: DataFrame) -> None:
        for name, frame in section_frames(data, summary_df).items():
            self._merge(frame, f"sections/{name}", data)

    def save_people(self, data: ReportData) -> None:
        self._merge(users.user_kpis(data), "people", data)

    def save_documents(self, data: ReportData, summary_df: DataFrame, sections: dict[str, DataFrame], people: DataFrame) -> None:
        self._merge(report_documents(summary_df, sections, people), "documents", data)

    def append_history(self, data: ReportData, run_id: str) -> None:
        """One history entry per report for this run; rerunning a run replaces its entries."""
        entries = data.accepted.select(
            F.lit(run_id).alias("run_id"),
            "upload_id",
            "file_name",
            "uploaded_at",
            "capacity_days",
            F.lit(self.saved_at).cast("timestamp_ntz").alias("created_at"),
            F.lit(self.saved_at).cast("timestamp_ntz").alias("saved_at"),
            month_of("uploaded_at").alias(PART),
        )
        (
            entries.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PART, "run_id")
            .parquet(self.path("history"))
        )

    # --- reading -------------------------------------------------------
    def dataset(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """A saved dataset with dropped reports hidden, or None when never written."""
        df = read_dataset(self.spark, self.path(name), schema)
        return None if df is None else self.visible(df, name)

    def summary(self) -> DataFrame:
        df = self.dataset("summary")
        if df is None:
            return self.spark.createDataFrame([], summary.SUMMARY_SCHEMA)
        return df.select(*summary.SUMMARY_COLUMNS)

    def _saved(self, name: str, schema: str) -> DataFrame:
        """A saved dataset's rows; none when it was never written."""
        columns = self.spark.createDataFrame([], schema).columns
        schema = f"{schema}, saved_at timestamp_ntz, {PART} int"
        df = self.dataset(name, schema)
        return (self.spark.createDataFrame([], schema) if df is None else df).select(columns)

    def section(self, name: str) -> DataFrame:
        """The rows of one of ``SECTIONS``, all reports together."""
        return self._saved(f"sections/{name}", ", ".join(["upload_id bigint", *[f"{c} string" for c in SECTION_COLUMNS[name]]]))

    def people(self) -> DataFrame:
        """One record per report and person."""
        return self._saved("people", PEOPLE_SCHEMA)

    def documents(self) -> DataFrame:
        """(upload_id, document): each report as one JSON text."""
        return self._saved("documents", "upload_id bigint, document string")

    def history(self) -> DataFrame | None:
        return self.dataset("history")

    # --- dropping ------------------------------------------------------
    def drop(self, upload_ids: DataFrame) -> None:
        """Drop the given reports from every dataset by appending tombstones."""
        self._bury(upload_ids, datetime.now(timezone.utc).replace(tzinfo=None), None)

    def _bury(self, upload_ids: DataFrame, stamp: datetime, name: str | None) -> None:
        tombs = upload_ids.select(F.col("upload_id").cast("bigint")).distinct().select(
            "upload_id", F.lit(stamp).cast("timestamp_ntz").alias("dropped_at"), F.lit(name).cast("string").alias("dataset")
        )
        tombs.write.mode("append").parquet(self.path("dropped"))


def report_documents(summary_df: DataFrame, sections: dict[str, DataFrame], people: DataFrame) -> DataFrame:
    """One self-contained JSON document per report in ``summary_df``: KPIs, six detail
    lists, the person list and per-person records.

    ``sections`` are as :func:`section_frames` gives them or the store reads them back, and
    ``people`` holds the per-person records; rows of other reports are left out.
    """
    doc = summary_df.select("upload_id", F.struct(*[c for c in summary_df.columns if c != "upload_id"]).alias("kpis"))
    for name in ("wip", "no_estimate", "no_worklog", "resolution", "project_totals", "project_priority"):
        frame = sections[name]
        cols = [c for c in frame.columns if c != "upload_id"]
        place = F.col(cols[0]).cast("long").alias("place")  # row_no or ordinal
        lists = frame.groupBy("upload_id").agg(F.array_sort(F.collect_list(F.struct(place, F.struct(*cols).alias("row"))))["row"].alias(name))
        doc = doc.join(lists, "upload_id", "left")
    person_lists = people.groupBy("upload_id").agg(
        F.array_sort(F.collect_list("user_name")).alias("users"),
        F.array_sort(F.collect_list(F.struct("user_name", "total_hours", "resolved_count", "hours_by_project", "issue_types"))).alias(
            "per_user"
        ),
    )
    doc = doc.join(person_lists, "upload_id", "left")
    body = F.struct(
        *[
            F.col(c) if c in ("upload_id", "kpis") else F.coalesce(F.col(c), F.array().cast(doc.schema[c].dataType)).alias(c)
            for c in doc.columns
        ]
    )
    return doc.select("upload_id", F.to_json(body).alias("document"))
