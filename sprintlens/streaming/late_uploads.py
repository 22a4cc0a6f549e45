"""Time-log rows and the uploads they belong to, both arriving as streams, in any order.

All rows are kept as they arrive. Each batch decides anew about the uploads it touches,
from all that has arrived of them, and admits the rows of accepted ones: those that have come
since rows of the upload were last admitted. Rows of rejected uploads, and of uploads not
listed yet, stay in quarantine. What a batch writes lies in folders named by its number
and depends only on earlier batches, so a batch repeated after a stop replaces itself.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sprintlens.plans.canonical import canonical_worklogs
from sprintlens.plans.dataset import ReportData
from sprintlens.sources.tables import REPORT_UPLOADS, WORKLOG_ENTRIES, ExportTables
from sprintlens.store.paths import default_location
from sprintlens.store.reports import read_dataset
from sprintlens.streaming.worklogs import BATCH, CANONICAL_WORKLOGS, run_to_completion, table_stream

DECISIONS = "upload_id long, reason string, admitted_until long"


class LateUploads:
    """The tables below one folder: arrived rows, listed uploads, decisions and admitted worklogs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        """Rows of all batches; none if no batch has been written yet."""
        schema = f"{schema}, {BATCH} long"
        rows = read_dataset(self.spark, f"{self.root}/{name}", schema)
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def _write(self, rows: DataFrame, name: str, batch: int) -> None:
        rows = rows.withColumn(BATCH, F.lit(batch).cast("long"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(f"{self.root}/{name}")

    def arrived(self) -> DataFrame:
        return self._read("arrived", _ddl(WORKLOG_ENTRIES))

    def listed(self) -> DataFrame:
        return self._read("listed", _ddl(REPORT_UPLOADS))

    def decisions(self, before: int | None = None) -> DataFrame:
        """The last decision about each upload: why it is rejected, if it is, and up to which batch its rows are admitted."""
        rows = self._read("decisions", DECISIONS)
        rows = rows if before is None else rows.where(F.col(BATCH) < before)
        return rows.groupBy("upload_id").agg(F.max_by(F.struct("reason", "admitted_until"), BATCH).alias("d")).select("upload_id", "d.*")

    def worklogs(self) -> DataFrame:
        """The canonical worklogs of uploads that are accepted by now."""
        accepted = self.decisions().where("reason is null").select("upload_id")
        return self._read("worklogs", CANONICAL_WORKLOGS).drop(BATCH).join(accepted, "upload_id", "left_semi")

    def quarantine(self) -> DataFrame:
        """The rows, as they arrived, of uploads that aren't listed or are rejected."""
        accepted = self.decisions().where("reason is null").select("upload_id")
        return self.arrived().drop(BATCH).join(accepted, "upload_id", "left_anti")

    def add(self, entries: DataFrame, uploads: DataFrame, tables: ExportTables, batch: int) -> None:
        """Take in a batch of worklog rows and uploads; ``tables`` gives their sheets."""
        self._write(entries, "arrived", batch)
        self._write(uploads, "listed", batch)
        # Later batches exist only while this one is repeated; they must play no part.
        arrived, listed = self.arrived().where(F.col(BATCH) <= batch), self.listed().where(F.col(BATCH) <= batch)
        # The batch as written: only its ids are read, and nothing of it is held in memory.
        touched = arrived.select("upload_id", BATCH).union(listed.select("upload_id", BATCH)).where(F.col(BATCH) == batch).select("upload_id").distinct()
        known = replace(tables, report_uploads=listed.drop(BATCH), worklog_entries=arrived.drop(BATCH)).restrict(touched)
        data = ReportData(known)
        now = data.uploads.select("upload_id", "reason").join(self.decisions(batch).drop("reason"), "upload_id", "left")
        now = data.saved(now.withColumn("admitted_until", F.coalesce("admitted_until", F.lit(-1).cast("long"))))
        accepted = now.where("reason is null")
        new = arrived.join(accepted, "upload_id").where(F.col(BATCH) > F.col("admitted_until"))
        self._write(canonical_worklogs(new.select(WORKLOG_ENTRIES.names), accepted), "worklogs", batch)
        until = F.when(F.col("reason").isNull(), F.lit(batch)).otherwise(F.col("admitted_until")).cast("long")
        self._write(now.select("upload_id", "reason", until.alias("admitted_until")), "decisions", batch)

    def run(self, entries: DataFrame, uploads: DataFrame, tables: ExportTables) -> StreamingQuery:
        """Take in all that the two streams hold by now. A later call goes on where this one ends."""

        def write(batch: DataFrame, batch_id: int) -> None:
            self.add(batch.where("is_entry").select("entry.*"), batch.where("not is_entry").select("upload.*"), tables, batch_id)

        both = entries.select(F.lit(True).alias("is_entry"), F.struct("*").alias("entry")).unionByName(
            uploads.select(F.lit(False).alias("is_entry"), F.struct("*").alias("upload")), allowMissingColumns=True
        )
        return both.writeStream.foreachBatch(write).option("checkpointLocation", f"{self.root}/_checkpoint").trigger(availableNow=True).start()

    def report(self) -> DataFrame:
        """Of each upload in either stream: its state, and how many of its rows are admitted or held."""
        admitted = self.worklogs().groupBy("upload_id").agg(F.count("*").alias("n_admitted"), F.sum("hours").alias("hours"))
        held = self.quarantine().groupBy("upload_id").agg(F.count("*").alias("n_held"))
        seen = self.arrived().select("upload_id").union(self.listed().select("upload_id")).distinct()
        decided = self.decisions().select("upload_id", "reason", F.lit(True).alias("listed"))
        state = F.when(F.col("listed").isNull(), "unlisted").when(F.col("reason").isNull(), "accepted").otherwise("rejected")
        return (
            seen.join(decided, "upload_id", "left")
            .join(admitted, "upload_id", "left")
            .join(held, "upload_id", "left")
            .select(
                "upload_id",
                state.alias("state"),
                "reason",
                F.coalesce("n_admitted", F.lit(0)).cast("long").alias("n_admitted"),
                F.coalesce("hours", F.lit(0.0)).alias("hours"),
                F.coalesce("n_held", F.lit(0)).cast("long").alias("n_held"),
            )
        )


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)


def streaming_late_uploads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream worklog rows and uploads into the tables above; the state of every upload."""
    tables = LateUploads(spark, out_dir or default_location(spark, "late_uploads", base_dir))
    entries, uploads = (table_stream(spark, base_dir, name) for name in ("worklog_entries", "report_uploads"))
    run_to_completion(tables.run(entries, uploads, ExportTables.read(spark, base_dir)))
    return tables.report()
