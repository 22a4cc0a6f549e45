"""From the cells of received workbooks to the export tables that all reports start from.

Every file has columns of its own. The header lines tell which column of which sheet feeds
which field; each row below them then gives its cells in those columns as a typed table row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlens import config
from sprintlens.functions import clean_text
from sprintlens.plans import discovery
from sprintlens.plans.dataset import ReportData
from sprintlens.sources.tables import SCHEMAS, ExportTables

# The fields that fill the columns of a body table, where their names differ.
WORKLOG_FIELDS = {
    "full_name": "user_name",
    "issue_summary": "summary",
    "issue_original_estimate": "original_estimate",
}


def head_rows(rows: DataFrame) -> DataFrame:
    """The top rows of each sheet as arrays, in which empty cells are null."""
    line = F.transform(F.sequence(F.lit(0), F.array_max(F.map_keys("cells"))), lambda k: F.try_element_at("cells", k))
    top = rows.where(F.col("row_idx").between(0, config.HEADER_SCAN_ROWS - 1))
    return top.select("upload_id", "sheet_idx", "sheet_name", "row_idx", line.alias("cells"))


def key_columns(body: DataFrame) -> DataFrame:
    """(upload_id, role, col_idx): the leftmost column whose first values look like ticket keys."""
    first = Window.partitionBy("upload_id", "role", "col_idx").orderBy("row_idx")
    looks_like_key = F.coalesce(clean_text("value").rlike(config.KEY_PATTERN), F.lit(False))
    return (
        body.withColumn("rn", F.row_number().over(first))
        .where(F.col("rn") <= config.KEY_SAMPLE_SIZE)
        .groupBy("upload_id", "role", "col_idx")
        .agg(F.count("*").alias("n"), F.count_if(looks_like_key).alias("hits"))
        .where(F.col("hits") >= F.least(F.lit(config.KEY_MIN_MATCHES), "n"))
        .groupBy("upload_id", "role")
        .agg(F.min("col_idx").alias("col_idx"))
    )


def received_reports(files: DataFrame, sheet_rows: DataFrame) -> ReportData:
    """The reports of received workbooks.

    ``files`` has a row for each workbook (upload_id, file_name, capacity_input); ``sheet_rows`` are
    theirs from :func:`sprintlens.sources.workbooks.decode_uploads`, saved, since they are read
    several times. A workbook that can't be opened, or whose damage touches a sheet that its mode
    needs, is rejected as ``unreadable``, which comes after a bad extension or capacity.
    """
    sheets = sheet_rows.where("row_idx = -1")
    names = sheets.where("sheet_idx is not null").groupBy("upload_id").agg(F.array_sort(F.collect_list(F.struct("sheet_idx", "sheet_name")))["sheet_name"].alias("sheet_names"))
    given = {"upload_id", "file_name", "capacity_input", "sheet_names"}
    uploads = files.join(names, "upload_id", "left").withColumn("sheet_names", F.coalesce("sheet_names", F.array().cast("array<string>")))
    uploads = uploads.select(*[(F.col(f.name) if f.name in given else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["report_uploads"]])

    with_roles = discovery.with_role_sheets(uploads).checkpoint()
    roles = discovery.sheet_roles(with_roles).where("sheet_idx is not null").select("upload_id", "role", "sheet_idx")
    heads = head_rows(sheet_rows)
    headers = discovery.header_rows(heads).checkpoint()
    fields = discovery.resolve_columns(discovery.role_headers(roles, headers)).select("upload_id", "role", "field", "col_idx")
    places = roles.join(headers.select("upload_id", "sheet_idx", "header_row"), ["upload_id", "sheet_idx"])

    def below(places: DataFrame) -> DataFrame:
        """The rows below the header of the given role sheets."""
        return sheet_rows.join(places, ["upload_id", "sheet_idx"]).where("row_idx > header_row")

    labelled = fields.where("field = 'issue_key'").select("upload_id", "role")
    unlabelled = below(places.join(labelled, ["upload_id", "role"], "left_anti"))
    values = unlabelled.select("upload_id", "role", "row_idx", F.explode("cells").alias("col_idx", "value"))
    by_content = key_columns(values).select("upload_id", "role", F.lit("issue_key").alias("field"), "col_idx")
    fields = fields.unionByName(by_content).checkpoint()

    names_of_fields = sorted({field for field, _ in config.FIELD_ALIASES})
    columns_of_fields = fields.groupBy("upload_id", "role").agg(*[F.max(F.when(F.col("field") == f, F.col("col_idx"))).alias(f"{f}_idx") for f in names_of_fields])
    # All body tables come from these rows, which are therefore saved.
    rows = (
        below(places.join(columns_of_fields, ["upload_id", "role"]))
        .select("upload_id", "role", "row_idx", *[F.try_element_at("cells", F.col(f"{f}_idx")).alias(f) for f in names_of_fields])
        .where(F.coalesce(*names_of_fields).isNotNull())
        .checkpoint()
    )

    def table(role: str) -> DataFrame:
        columns = []
        for f in SCHEMAS[discovery.ROLE_TABLE[role]]:
            field = WORKLOG_FIELDS.get(f.name, f.name) if role == "worklog" else f.name
            source = {"row_no": "row_idx", "upload_id": "upload_id"}.get(field, field if field in names_of_fields else None)
            columns.append((F.lit(None) if source is None else F.col(source)).cast(f.dataType).alias(f.name))
        return rows.where(F.col("role") == role).select(*columns)

    data = ReportData(ExportTables(uploads, heads, table("start"), table("end"), table("worklog")))
    keys = fields.groupBy("upload_id", "role").agg(
        F.max(F.when(F.col("field") == "issue_key", "label")).alias("method"),
        *[F.bool_or(F.col("field") == field).alias(flag) for flag, field in config.END_FIELD_FLAGS.items()],
    )
    found = discovery.classify_uploads(with_roles, keys)
    damaged = (
        sheets.where("damaged")
        .join(roles, ["upload_id", "sheet_idx"], "left")
        .join(found.select("upload_id", "mode"), "upload_id")
        .where("sheet_idx is null or role = 'worklog' or (role is not null and mode = 'scrum')")
        .select("upload_id", F.lit(True).alias("damaged"))
        .distinct()
    )
    unreadable = F.col("damaged").isNotNull() & ~F.coalesce(F.col("reason").isin("extension", "capacity"), F.lit(False))
    found = found.join(damaged, "upload_id", "left").withColumn("reason", F.when(unreadable, "unreadable").otherwise(F.col("reason"))).drop("damaged")
    data.uploads = data.saved(found)
    return data
