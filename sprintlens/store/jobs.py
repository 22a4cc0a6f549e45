"""End-to-end jobs over a folder of export tables.

Each job takes the Spark session and the folder holding the five export
tables; where it writes, the output folder is an argument that defaults to a
folder inside the session's shared checkpoint folder, keyed by the input.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens import config
from sprintlens.operators import summary, timeline, users
from sprintlens.plans.dataset import ReportData
from sprintlens.plans.received import received_reports
from sprintlens.sources.tables import ExportTables, read_periods
from sprintlens.sources.workbooks import decode_uploads
from sprintlens.store.compaction import SavedTables
from sprintlens.store.paths import default_location, input_tag
from sprintlens.store.reports import PART, SECTIONS, ReportStore, ensure_checkpoint_dir, read_dataset, section_frames, upload_months
from sprintlens.store.snapshots import Snapshots


def _store(spark: SparkSession, base_dir: str, store_root: str | None) -> ReportStore:
    """The saved reports of an input folder; all jobs share them."""
    return ReportStore(spark, store_root or default_location(spark, "reports", base_dir))


def write_canonical(data: ReportData, out: str) -> dict[str, DataFrame]:
    """Write the uploads, the quarantine and the canonical tables; return each as read back.

    Tables are partitioned by upload month and sorted by upload within it, so one upload is
    read without the rest of its month. Only rows of this run are returned: a month that
    has lost all its rows since an earlier run keeps its files, but not in the result.
    """
    spark = data.spark
    now = F.lit(datetime.now(timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    tables = {
        "reports": data.uploads.drop("has_worklog_sheet"),
        "quarantine": data.rejected,
        "start_issues": data.start_issues,
        "end_issues": data.end_issues,
        "worklogs": data.worklogs,
    }
    for name, table in tables.items():
        rows = table.join(upload_months(data), "upload_id").withColumn("saved_at", now)
        (
            rows.repartitionByRange(PART, "upload_id")
            .sortWithinPartitions(PART, "upload_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PART)
            .parquet(f"{out}/{name}")
        )
        written = spark.read.schema(rows.schema).parquet(f"{out}/{name}")
        tables[name] = written.where(F.col("saved_at") == now).select(table.columns)
    return tables


def ingest_uploads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify and validate every upload, quarantine rejected ones and write the
    canonical tables (see :func:`write_canonical`). Rerunning replaces them; a stopped
    run is simply run again.

    Returns one row per upload: status, reason, mode and canonical row counts.
    """
    tables = write_canonical(ReportData.read(spark, base_dir), out_dir or default_location(spark, "ingest", base_dir))

    def counts(name: str, col: str) -> DataFrame:
        return tables[name].groupBy("upload_id").agg(F.count("*").alias(col))

    result = tables["reports"].select(
        "upload_id",
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        "mode",
    )
    for name, col in (("start_issues", "n_start"), ("end_issues", "n_end"), ("worklogs", "n_worklogs")):
        result = result.join(counts(name, col), "upload_id", "left").withColumn(
            col, F.coalesce(F.col(col), F.lit(0)).cast("bigint")
        )
    return result


def kpi_report_job(
    spark: SparkSession, base_dir: str, store_root: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Full report run: write the quarantine and the canonical tables, compute every KPI
    of every accepted upload from them, and persist summaries, detail sections, per-person
    records, documents and one history entry per report. A rerun over the same uploads
    replaces all that was saved of them, never duplicates.

    Returns the saved summary rows of this run's uploads.
    """
    store = _store(spark, base_dir, store_root)
    data = ReportData.read(spark, base_dir)
    tables = write_canonical(data, store.path("canonical"))
    data.start_issues, data.end_issues, data.worklogs = (tables[t] for t in ("start_issues", "end_issues", "worklogs"))
    ensure_checkpoint_dir(spark)
    # The summary feeds three writes; checkpoint it once to a reliable folder.
    summary_df = summary.kpi_summary(data).checkpoint(eager=True)
    store.save_summary(data, summary_df)
    store.save_sections(data, summary_df)
    store.save_people(data)
    store.save_documents(data, summary_df, {name: store.section(name) for name in SECTIONS}, store.people())
    store.append_history(data, run_id or input_tag(base_dir))
    return store.summary().join(data.accepted.select("upload_id"), "upload_id", "left_semi")


def report_details_export(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Write each report's sections and list the non-empty ones with their row counts."""
    store = _store(spark, base_dir, store_root)
    data = ReportData.read(spark, base_dir)
    summary_df = summary.kpi_summary(data)
    store.save_sections(data, summary_df)
    counts = []
    for name in SECTIONS:
        counts.append(store.section(name).groupBy("upload_id").agg(F.count("*").alias("n_rows")).select("upload_id", F.lit(name).alias("section"), "n_rows"))
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out.join(data.accepted.select("upload_id"), "upload_id", "left_semi")


def report_document_export(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Write one JSON document per report and return (upload_id, document) read back."""
    store = _store(spark, base_dir, store_root)
    data = ReportData.read(spark, base_dir)
    summary_df = summary.kpi_summary(data)
    store.save_documents(data, summary_df, section_frames(data, summary_df), users.user_kpis(data))
    return store.documents().join(data.accepted.select("upload_id"), "upload_id", "left_semi")


def recent_reports(history: DataFrame, n: int = config.HISTORY_LENGTH) -> DataFrame:
    """The ``n`` newest reports of a history table (a top-k read; the table is never cut)."""
    latest = history.groupBy("upload_id").agg(
        F.max_by(F.struct("file_name", "uploaded_at", "capacity_days"), "created_at").alias("e")
    )
    top = latest.orderBy(F.desc("e.uploaded_at"), F.desc("upload_id")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("e.uploaded_at"), F.desc("upload_id"))).alias("rank"),
        "upload_id",
        F.col("e.file_name").alias("file_name"),
        F.col("e.uploaded_at").alias("uploaded_at"),
        F.col("e.capacity_days").alias("capacity_days"),
    )


def report_history(
    spark: SparkSession, base_dir: str, n: int = config.HISTORY_LENGTH, store_root: str | None = None
) -> DataFrame:
    """Record this input's reports in the run history, then list the ``n`` newest."""
    store = _store(spark, base_dir, store_root)
    data = ReportData.read(spark, base_dir)
    store.append_history(data, input_tag(base_dir))
    return recent_reports(store.history(), n)


def read_saved_report(
    spark: SparkSession, base_dir: str, upload_id: int | None = None, store_root: str | None = None
) -> DataFrame:
    """Reload one saved summary from storage without recomputing it.

    When the store holds no report yet, the report job for ``base_dir`` saves
    them first; the returned row is always read back from the store alone, so
    a dropped report reads as no row. With no ``upload_id``, the newest report
    in the history is read.
    """
    store = _store(spark, base_dir, store_root)
    if read_dataset(spark, store.path("summary")) is None:
        kpi_report_job(spark, base_dir, store.root)
    if upload_id is None:
        newest = recent_reports(store.history(), 1).select("upload_id").collect()
        if not newest:
            return store.summary().limit(0)
        upload_id = newest[0]["upload_id"]
    return store.summary().where(F.col("upload_id") == F.lit(upload_id).cast("bigint"))


def drop_reports(
    spark: SparkSession, base_dir: str, upload_ids: DataFrame | None = None, store_root: str | None = None
) -> DataFrame:
    """Remove chosen reports and all their saved outputs; return the remaining summary.

    ``upload_ids`` is a DataFrame with an ``upload_id`` column. By default the reports of
    the earliest month ever saved are dropped, so a repeated call drops no more. Only an
    empty store is filled first; otherwise nothing is computed and nothing dropped returns.
    """
    store = _store(spark, base_dir, store_root)
    if read_dataset(spark, store.path("summary")) is None:
        kpi_report_job(spark, base_dir, store.root)
    if upload_ids is None:
        saved = read_dataset(spark, store.path("summary"))
        upload_ids = saved.join(saved.agg(F.min(PART).alias(PART)), PART, "left_semi").select("upload_id")
    store.drop(upload_ids)
    return store.summary()


def kpi_summary_upsert(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Keep a saved summary current as uploads arrive.

    Each call computes the uploads that have arrived since the last one, whatever their
    number and month, and merges their rows by ``upload_id`` into the saved table. They are
    listed as merged only afterwards, so a stopped call is made up for by the next.
    """
    store = ReportStore(spark, store_root or default_location(spark, "upsert", base_dir))
    ensure_checkpoint_dir(spark)
    tables = ExportTables.read(spark, base_dir)
    arrived = tables.report_uploads.select("upload_id")
    merged = read_dataset(spark, store.path("merged"))
    if merged is not None:
        arrived = arrived.join(merged, "upload_id", "left_anti")
    arrived = arrived.checkpoint(eager=True)
    if not arrived.isEmpty():
        data = ReportData(tables.restrict(arrived))
        store.save_summary(data, summary.kpi_summary(data))
        arrived.write.mode("append").parquet(store.path("merged"))
    return store.summary()


def workbook_kpi_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report on the workbook files in the table ``workbook_files`` as they were received.

    Writes the planned tickets, tickets and worklogs of accepted workbooks and the quarantine of the others,
    each with its reason, and returns one row per file: its reason, or its KPI summary
    as computed from the written tables. No damaged file stops the others.
    """
    files = spark.read.parquet(f"{base_dir.rstrip('/')}/workbook_files.parquet").withColumnRenamed("workbook_id", "upload_id")
    ensure_checkpoint_dir(spark)
    data = received_reports(files.select("upload_id", "file_name", "capacity_input"), decode_uploads(files).checkpoint())
    written = Snapshots(spark, out_dir or default_location(spark, "workbooks", base_dir)).commit(
        {"planned_tickets": data.start_issues, "tickets": data.tickets, "worklogs": data.worklogs, "quarantine": data.rejected}
    )
    data.start_issues, data.worklogs = written["planned_tickets"], written["worklogs"]
    report = data.uploads.select("upload_id", "reason").join(summary.kpi_summary(data), "upload_id", "left")
    return report.withColumnRenamed("upload_id", "workbook_id")


def merged_worklogs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the company-wide time log, which holds every entry once; the log as read back."""
    log = timeline.merged_worklogs(ReportData.read(spark, base_dir))
    return Snapshots(spark, out_dir or default_location(spark, "time_log", base_dir)).commit({"worklogs": log})["worklogs"]


def ticket_status_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write when each ticket had which status; the table as read back."""
    history = timeline.ticket_status_history(ReportData.read(spark, base_dir), read_periods(spark, base_dir))
    return Snapshots(spark, out_dir or default_location(spark, "status_history", base_dir)).commit({"statuses": history})["statuses"]


def compact_saved_tables(
    spark: SparkSession, base_dir: str, dropped: DataFrame | None = None, target: int = 128 << 20, out_dir: str | None = None
) -> DataFrame:
    """Save the canonical tables as arriving uploads leave them, then merge their many small files.

    ``dropped`` (upload_id) lists reports whose rows are cleared out on the way. Returns a row for each
    table: what it holds afterwards, and its files before and after.
    """
    data = ReportData.read(spark, base_dir)
    tables = {"canonical_start_issues": data.start_issues, "canonical_end_issues": data.end_issues, "canonical_worklogs": data.worklogs}
    saved = SavedTables(spark, out_dir or default_location(spark, "compacted", base_dir), {name: rows.schema for name, rows in tables.items()})
    saved.save_uploads(tables)
    before = {name: saved.files(name)[0] for name in tables}
    saved.compact(dropped, target)
    saved.clean()
    results = []
    for name in tables:
        files, size = saved.files(name)
        counts = saved.read(name).agg(F.count("*").alias("n_rows"), F.count_distinct("upload_id").alias("n_uploads"))
        facts = {"files_before": before[name], "files_after": files, "bytes_after": size}
        results.append(counts.select(F.lit(name).alias("table_name"), "n_rows", "n_uploads", *[F.lit(v).cast("long").alias(k) for k, v in facts.items()]))
    return results[0].unionByName(results[1]).unionByName(results[2])
