"""Structured Streaming jobs over arriving worklog rows.

Worklog rows arrive as Parquet files in a landing folder (any order, any
batch size); the upload table is static. Every job keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off:

* every sink writes a micro-batch into a partition named by its batch id,
  replacing that partition if the batch is replayed after a failure, so the
  output holds each batch exactly once;
* aggregate sinks write only the keys a batch changed, and readers take the
  newest batch's row per key: an upsert that survives restarts.

``run_to_completion`` drives a job with an ``availableNow`` trigger: it
processes everything that has arrived and stops, which is how a scheduled
run (or a test) uses these streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sprintlens.functions import is_done, round_even
from sprintlens.plans.canonical import canonical_worklogs
from sprintlens.plans.dataset import ReportData
from sprintlens.sources.tables import SCHEMAS, ExportTables
from sprintlens.store.paths import default_location
from sprintlens.store.reports import read_dataset

BATCH = "batch_id"

CANONICAL_WORKLOGS = (
    "upload_id long, row_no int, issue_key string, project string, hours double, work_date timestamp_ntz, "
    "user_name string, issue_status string, issue_type string, original_estimate double"
)
TICKET_STATES = (
    "upload_id long, issue_key string, row_no int, project string, issue_status string, done boolean, "
    "issue_type string, original_estimate double, work_date timestamp_ntz, user_name string"
)


def worklog_stream(spark: SparkSession, landing: str, max_files: int | None = None, table: str = "worklog_entries") -> DataFrame:
    """Worklog rows, or those of another export table, as a stream, read with the declared schema.

    ``landing`` is a folder of Parquet files; ``folder::glob`` restricts the
    files taken from it (for example one table file among others).
    """
    landing, _, glob = landing.partition("::")
    reader = spark.readStream.schema(SCHEMAS[table])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an availableNow query to drain its input, then surface any error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _upsert_batches(path: str, keys: list[str]):
    """foreachBatch writer: the batch's changed rows go to partition batch_id=<id>."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame | None:
    """Current value of an upserted table: the newest batch's row for each key.

    Before any batch has brought rows, the result is an empty table of ``schema``, or None without one."""
    df = read_dataset(spark, path)
    if df is None:
        return spark.createDataFrame([], schema) if schema else None
    newest = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
    return df.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n", BATCH)


def ingest_worklogs(
    spark: SparkSession, landing: str, data: ReportData, out_dir: str, max_files: int | None = None
) -> StreamingQuery:
    """Stream worklog rows into the canonical worklog table (exactly once).

    Rows of accepted uploads are cleaned and appended to ``<out>/worklogs``;
    rows of rejected uploads, and of uploads that aren't listed, go to
    ``<out>/quarantine`` with the reason and nowhere else.
    Both are written per batch id, so a replayed batch replaces itself.
    """
    rows = worklog_stream(spark, landing, max_files)
    accepted = data.accepted.select("upload_id")
    listed = data.uploads.select("upload_id", F.coalesce("reason", F.lit("")).alias("reason"))

    def write(batch: DataFrame, batch_id: int) -> None:
        clean = canonical_worklogs(batch, accepted)
        reasons = batch.join(listed, "upload_id", "left").withColumn("reason", F.coalesce("reason", F.lit("unknown upload")))
        quarantined = reasons.where(F.col("reason") != "")
        for frame, name in ((clean, "worklogs"), (quarantined, "quarantine")):
            (
                frame.withColumn(BATCH, F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH)
                .parquet(f"{out_dir}/{name}")
            )

    return (
        rows.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/ingest")
        .trigger(availableNow=True)
        .start()
    )


def _clean_stream(spark: SparkSession, landing: str, data: ReportData, max_files: int | None) -> DataFrame:
    return canonical_worklogs(worklog_stream(spark, landing, max_files), data.accepted)


def project_hours(spark: SparkSession, landing: str, data: ReportData, out_dir: str, max_files: int | None = None) -> StreamingQuery:
    """Running hours and entry counts per upload and project (update mode, upserted)."""
    agg = (
        _clean_stream(spark, landing, data, max_files)
        .where(F.col("project").isNotNull())
        .groupBy("upload_id", "project")
        .agg(F.sum("hours").alias("hours"), F.count("*").alias("n_entries"))
    )
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(_upsert_batches(f"{out_dir}/project_hours", ["upload_id", "project"]))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/project_hours")
        .trigger(availableNow=True)
        .start()
    )


def daily_person_hours(
    spark: SparkSession, landing: str, data: ReportData, out_dir: str, max_files: int | None = None
) -> StreamingQuery:
    """Hours per person and work day. No watermark: a late row still updates its day."""
    agg = (
        _clean_stream(spark, landing, data, max_files)
        .where(F.col("user_name").isNotNull() & F.col("work_date").isNotNull())
        .groupBy("user_name", F.window("work_date", "1 day").alias("w"))
        .agg(F.sum("hours").alias("hours"), F.count("*").alias("n_entries"))
        .select("user_name", F.col("w.start").cast("date").alias("day"), "hours", "n_entries")
    )
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(_upsert_batches(f"{out_dir}/daily_person_hours", ["user_name", "day"]))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/daily_person_hours")
        .trigger(availableNow=True)
        .start()
    )


def ticket_state(spark: SparkSession, landing: str, data: ReportData, out_dir: str, max_files: int | None = None) -> StreamingQuery:
    """Current state of each Kanban ticket: the entry with the latest work date
    (dated beats undated, then the highest row number). An older entry
    arriving later never replaces a newer one, because the state is a max."""
    latest = F.max(
        F.struct(
            F.col("work_date").isNotNull().alias("dated"),
            "work_date",
            "row_no",
            "project",
            "issue_status",
            "issue_type",
            "original_estimate",
            "user_name",
        )
    ).alias("s")
    agg = (
        canonical_worklogs(worklog_stream(spark, landing, max_files), data.kanban)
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
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(_upsert_batches(f"{out_dir}/ticket_state", ["upload_id", "issue_key"]))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/ticket_state")
        .trigger(availableNow=True)
        .start()
    )


def capacity_alerts(spark: SparkSession, landing: str, data: ReportData, out_dir: str, max_files: int | None = None) -> StreamingQuery:
    """Running logged hours per upload; an alert is recorded the first time an
    upload's total passes its capacity, and never again (also across restarts)."""
    totals = (
        _clean_stream(spark, landing, data, max_files)
        .groupBy("upload_id")
        .agg(F.sum("hours").alias("logged_hours"))
    )
    capacity = data.accepted.select("upload_id", "capacity_hours")
    totals_path = f"{out_dir}/upload_hours"
    alerts_path = f"{out_dir}/capacity_alerts"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _upsert_batches(totals_path, ["upload_id"])(batch, batch_id)
        over = batch.join(capacity, "upload_id").where(F.col("logged_hours") > F.col("capacity_hours"))
        earlier = read_dataset(spark, alerts_path)
        if earlier is not None:
            over = over.join(earlier.where(F.col(BATCH) < batch_id).select("upload_id"), "upload_id", "left_anti")
        (
            over.select("upload_id", F.col("logged_hours").alias("alert_hours"))
            .withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(alerts_path)
        )
        batch.unpersist()

    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/capacity_alerts")
        .trigger(availableNow=True)
        .start()
    )


# --- ready-to-run jobs over a folder of export tables -------------------------
def _landing(spark: SparkSession, base_dir: str, name: str = "worklog_entries") -> str:
    """Where a table's files are: its folder, or its single file in ``base_dir``."""
    table = f"{base_dir.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return table
    return f"{base_dir.rstrip('/')}::{name}.parquet"


def table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the export tables in ``base_dir`` as a stream."""
    return worklog_stream(spark, _landing(spark, base_dir, name), table=name)


def _out(spark: SparkSession, job: str, base_dir: str, out_dir: str | None) -> str:
    return out_dir or default_location(spark, job, base_dir)


def streaming_worklog_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the worklog table into the canonical worklog table; return that table."""
    out = _out(spark, "stream_ingest", base_dir, out_dir)
    data = ReportData(ExportTables.read(spark, base_dir))
    run_to_completion(ingest_worklogs(spark, _landing(spark, base_dir), data, out))
    rows = read_dataset(spark, f"{out}/worklogs")
    return spark.createDataFrame([], CANONICAL_WORKLOGS) if rows is None else rows.drop(BATCH)


def streaming_project_hours(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "stream_project_hours", base_dir, out_dir)
    data = ReportData(ExportTables.read(spark, base_dir))
    run_to_completion(project_hours(spark, _landing(spark, base_dir), data, out))
    return latest_per_key(spark, f"{out}/project_hours", ["upload_id", "project"], "upload_id long, project string, hours double, n_entries long")


def streaming_daily_person_hours(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "stream_daily_person_hours", base_dir, out_dir)
    data = ReportData(ExportTables.read(spark, base_dir))
    run_to_completion(daily_person_hours(spark, _landing(spark, base_dir), data, out))
    return latest_per_key(spark, f"{out}/daily_person_hours", ["user_name", "day"], "user_name string, day date, hours double, n_entries long")


def streaming_ticket_state(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "stream_ticket_state", base_dir, out_dir)
    data = ReportData(ExportTables.read(spark, base_dir))
    run_to_completion(ticket_state(spark, _landing(spark, base_dir), data, out))
    return latest_per_key(spark, f"{out}/ticket_state", ["upload_id", "issue_key"], TICKET_STATES)


def streaming_capacity_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerted uploads whose final logged hours exceed their capacity."""
    out = _out(spark, "stream_capacity_alerts", base_dir, out_dir)
    data = ReportData(ExportTables.read(spark, base_dir))
    run_to_completion(capacity_alerts(spark, _landing(spark, base_dir), data, out))
    totals = latest_per_key(spark, f"{out}/upload_hours", ["upload_id"], "upload_id long, logged_hours double")
    alerts = read_dataset(spark, f"{out}/capacity_alerts")
    capacity = data.accepted.select("upload_id", "capacity_hours")
    final = totals.join(capacity, "upload_id").where(F.col("logged_hours") > F.col("capacity_hours"))
    if alerts is None:
        final = final.limit(0)
    else:
        final = final.join(alerts.select("upload_id").distinct(), "upload_id", "left_semi")
    return final.select(
        "upload_id",
        "capacity_hours",
        "logged_hours",
        round_even(F.col("logged_hours") / F.col("capacity_hours") * F.lit(100.0)).alias("utilization_pct"),
    )
