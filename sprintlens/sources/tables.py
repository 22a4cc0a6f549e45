"""The five export tables, read with declared schemas.

An upload is one workbook sent by a team after a sprint (Scrum) or a period
(Kanban). Its sheets arrive already split into rows: the top rows of each
sheet up to the header line, and the body rows of the Start, End and worklog
sheets. Every body cell is text exactly as exported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPORT_UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("uploaded_by", T.StringType()),
    T.StructField("capacity_input", T.StringType()),
    T.StructField("sheet_names", T.ArrayType(T.StringType())),
])

SHEET_HEAD_ROWS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("sheet_idx", T.IntegerType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

START_ISSUES = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("issue_key", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("assignee", T.StringType()),
    T.StructField("original_estimate", T.StringType()),
])

END_ISSUES = T.StructType(START_ISSUES.fields + [
    T.StructField("resolved", T.StringType()),
    T.StructField("issue_type", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("resolution", T.StringType()),
])

WORKLOG_ENTRIES = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("worklog_id", T.LongType()),
    T.StructField("issue_key", T.StringType()),
    T.StructField("hours", T.StringType()),
    T.StructField("work_date", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("issue_summary", T.StringType()),
    T.StructField("issue_status", T.StringType()),
    T.StructField("issue_type", T.StringType()),
    T.StructField("issue_original_estimate", T.StringType()),
    T.StructField("work_description", T.StringType()),
])

# The first and last day that an upload covers; not every upload has them.
UPLOAD_PERIODS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
])

SCHEMAS = {
    "report_uploads": REPORT_UPLOADS,
    "sheet_head_rows": SHEET_HEAD_ROWS,
    "start_issues": START_ISSUES,
    "end_issues": END_ISSUES,
    "worklog_entries": WORKLOG_ENTRIES,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one export table as Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(UPLOAD_PERIODS).parquet(f"{base_dir.rstrip('/')}/upload_periods.parquet")


@dataclass(frozen=True)
class ExportTables:
    """The five raw export tables of a set of uploads."""

    report_uploads: DataFrame
    sheet_head_rows: DataFrame
    start_issues: DataFrame
    end_issues: DataFrame
    worklog_entries: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "ExportTables":
        return cls(*(read_table(spark, base_dir, name) for name in SCHEMAS))

    def restrict(self, upload_ids: DataFrame) -> "ExportTables":
        """Keep only the rows of the given uploads (a DataFrame with ``upload_id``)."""
        ids = upload_ids.select("upload_id")
        return ExportTables(*(getattr(self, name).join(ids, "upload_id", "left_semi") for name in SCHEMAS))
