"""Layout discovery: which sheet plays which role, where the header is, which
column carries which field, and whether an upload can be reported at all.

Sheet names arrive as an array per upload; role matching explodes them and
groups per upload. Header detection and column resolution group the small
head-row table per sheet. Only key detection by content touches sheet bodies,
and only for the few sheets whose key column has no known label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlens import config
from sprintlens.functions import clean_text, label_text, lower_label
from sprintlens.sources.tables import ExportTables
from sprintlens.store.paths import checkpoint_root

ROLE_TABLE = {"start": "start_issues", "end": "end_issues", "worklog": "worklog_entries"}

# This many (upload, role) pairs fit in every executor.
BROADCAST_SHEETS = 1_000_000


def _role_tier(name: Column, norm: Column, canonical: str, keywords: tuple[str, ...], excluded: tuple[str, ...]) -> Column:
    """Match tier (1 best .. 4) of a sheet name for one role; null when it does not match.

    ``norm`` is the name with no-break spaces as spaces, trimmed and lower-cased.
    """
    target = canonical.lower()
    has_keyword = F.lit(False)
    for kw in keywords:
        has_keyword = has_keyword | norm.contains(kw)
    has_excluded = F.lit(False)
    for ex in excluded:
        has_excluded = has_excluded | norm.contains(ex)
    return (
        F.when(name == F.lit(canonical), 1)
        .when(norm == F.lit(target), 2)
        .when(F.replace(norm, F.lit(" "), F.lit("")) == F.lit(target.replace(" ", "")), 3)
        .when(has_keyword & ~has_excluded, 4)
    )


def with_role_sheets(uploads: DataFrame) -> DataFrame:
    """Add a ``roles`` array column: one struct (role, sheet_idx, sheet_name, tier) per role.

    Sheet names are exploded to one row per sheet, each sheet gets its tier
    for every role with plain column expressions, and the best sheet per role
    is a ``min`` over (tier, position) grouped by upload.
    """
    others = [c for c in uploads.columns if c != "upload_id"]
    sheets = uploads.select(*uploads.columns, F.posexplode_outer("sheet_names").alias("idx", "name")).withColumn(
        "norm", lower_label("name")
    )
    best = [
        F.min(
            F.when(
                F.col(f"tier_{role}").isNotNull(),
                F.struct(F.col(f"tier_{role}").alias("tier"), F.col("idx").alias("sheet_idx"), F.col("name").alias("sheet_name")),
            )
        ).alias(f"best_{role}")
        for role, *_ in config.SHEET_ROLES
    ]
    tiers = [_role_tier(F.col("name"), F.col("norm"), c, k, e).alias(f"tier_{r}") for r, c, k, e in config.SHEET_ROLES]
    # The upload's own columns repeat on each of its sheet rows; first() carries them
    # through the grouping, so no join back to the uploads is needed.
    matched = (
        sheets.select(*uploads.columns, "idx", "name", *tiers)
        .groupBy("upload_id")
        .agg(*[F.first(c).alias(c) for c in others], *best)
    )
    roles = F.array(
        *[
            F.struct(
                F.lit(role).alias("role"),
                F.col(f"best_{role}.sheet_idx").alias("sheet_idx"),
                F.col(f"best_{role}.sheet_name").alias("sheet_name"),
                F.col(f"best_{role}.tier").alias("tier"),
            )
            for role, *_ in config.SHEET_ROLES
        ]
    )
    return matched.select(*uploads.columns, roles.alias("roles"))


def sheet_roles(uploads_with_roles: DataFrame) -> DataFrame:
    """One row per upload and role with the sheet that plays it (nulls when none)."""
    return uploads_with_roles.select("upload_id", F.inline("roles")).select(
        "upload_id", "role", "sheet_idx", "sheet_name", "tier"
    )


def mode_columns(roles: Column) -> list[Column]:
    """``mode`` (scrum when Start and End sheets are both found) and ``has_worklog_sheet``."""

    def found(i: int) -> Column:
        return roles[i]["sheet_idx"].isNotNull()

    return [
        F.when(found(0) & found(1), F.lit("scrum")).otherwise(F.lit("kanban")).alias("mode"),
        found(2).alias("has_worklog_sheet"),
    ]


def detect_mode(uploads_with_roles: DataFrame) -> DataFrame:
    """Scrum when both a Start and an End sheet are found, else Kanban."""
    return uploads_with_roles.select("upload_id", *mode_columns(F.col("roles")))


def header_rows(sheet_head_rows: DataFrame) -> DataFrame:
    """Header line of every non-empty sheet: the first of the top 20 rows with
    at least three header keywords, else row 0."""
    keywords = list(config.HEADER_KEYWORDS)
    score = F.size(F.filter("cells", lambda c: lower_label(c).isin(*keywords)))
    hit = F.when(
        (F.col("row_idx") < config.HEADER_SCAN_ROWS) & (score >= config.HEADER_MIN_MATCHES),
        F.struct("row_idx", "cells"),
    )
    return (
        sheet_head_rows.groupBy("upload_id", "sheet_idx")
        .agg(
            F.first("sheet_name").alias("sheet_name"),
            F.min(hit).alias("hit"),
            F.first(F.when(F.col("row_idx") == 0, F.col("cells")), ignorenulls=True).alias("row0"),
        )
        .select(
            "upload_id",
            "sheet_idx",
            "sheet_name",
            F.coalesce(F.col("hit.row_idx"), F.lit(0)).alias("header_row"),
            F.coalesce(F.col("hit.cells"), F.col("row0"), F.array().cast("array<string>")).alias("header_cells"),
        )
    )


def alias_table(spark: SparkSession) -> DataFrame:
    """Constant table of (field, alias, pref, alias_lower): about thirty rows,
    planned as a local relation from inline VALUES."""

    def quoted(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    rows = ", ".join(
        f"({quoted(field)}, {quoted(alias)}, {pref}, {quoted(alias.lower())})"
        for field, aliases in config.FIELD_ALIASES
        for pref, alias in enumerate(aliases)
    )
    return spark.sql(f"SELECT * FROM VALUES {rows} AS aliases(field, alias, pref, alias_lower)")


def role_headers(roles: DataFrame, headers: DataFrame) -> DataFrame:
    """Header labels of every role sheet: (upload_id, role, sheet_idx, col_idx, label)."""
    roles = roles.where(F.col("sheet_idx").isNotNull())
    heads = headers.select("upload_id", "sheet_idx", "header_cells")
    return (
        roles.join(heads, ["upload_id", "sheet_idx"])
        .select("upload_id", "role", "sheet_idx", F.posexplode("header_cells").alias("col_idx", "raw"))
        .where(F.col("raw").isNotNull())
        .select("upload_id", "role", "sheet_idx", "col_idx", label_text("raw").alias("label"))
    )


def resolve_columns(labels: DataFrame) -> DataFrame:
    """Column of each canonical field in each role sheet: an exact label in
    alias order wins, else a case-insensitive label, leftmost column first."""
    spark = labels.sparkSession
    aliases = F.broadcast(alias_table(spark))
    pairs = labels.join(aliases, F.lower(labels["label"]) == aliases["alias_lower"])
    exact = pairs["label"] == pairs["alias"]
    choice = F.struct(
        F.when(exact, 1).otherwise(2).alias("tier"),
        F.when(exact, pairs["pref"]).otherwise(pairs["col_idx"]).alias("k1"),
        F.when(exact, pairs["col_idx"]).otherwise(pairs["pref"]).alias("k2"),
        pairs["col_idx"].alias("col_idx"),
        pairs["label"].alias("label"),
    )
    return (
        pairs.groupBy("upload_id", "role", "field")
        .agg(F.min(choice).alias("c"))
        .select("upload_id", "role", "field", F.col("c.col_idx").alias("col_idx"), F.col("c.label").alias("label"))
    )


def key_content_stats(tables: ExportTables, sheets: DataFrame) -> DataFrame:
    """Whether each body table's key column looks like ticket keys, per upload:
    at least min(3, n) of its first n <= 10 non-null values (in row order),
    trimmed, match the key pattern.

    ``sheets`` (upload_id, role) lists the sheets to judge. Other rows are left out
    first; of the rest, ten per sheet are kept on each partition before the shuffle.
    """
    bodies = [
        getattr(tables, table)
        .select("upload_id", "row_no", "issue_key")
        .where(F.col("issue_key").isNotNull())
        .withColumn("role", F.lit(role))
        for role, table in ROLE_TABLE.items()
    ]
    body = bodies[0].unionByName(bodies[1]).unionByName(bodies[2]).join(sheets, ["upload_id", "role"], "left_semi")
    first = Window.partitionBy("upload_id", "role").orderBy("row_no")
    looks_like_key = F.coalesce(clean_text("issue_key"), F.lit("")).rlike(config.KEY_PATTERN)
    return (
        body.withColumn("rn", F.row_number().over(first))
        .where(F.col("rn") <= config.KEY_SAMPLE_SIZE)
        .groupBy("upload_id", "role")
        .agg(F.count("*").alias("n"), F.count_if(looks_like_key).alias("hits"))
        .select(
            "upload_id",
            "role",
            ((F.col("n") > 0) & (F.col("hits") >= F.least(F.lit(config.KEY_MIN_MATCHES), F.col("n")))).alias(
                "qualifies"
            ),
        )
    )


def detect_key_column(tables: ExportTables, roles: DataFrame, headers: DataFrame) -> DataFrame:
    """Ticket key column of each role sheet, by label or else by content.

    ``roles`` are the sheet roles and ``headers`` the role-sheet labels. The
    key label is resolved like any field (exact alias first, then
    case-insensitive, leftmost). Without one, the body key column sits under
    the leftmost label that names no known field, and it counts when its
    values look like ticket keys.
    """
    return sheet_keys_and_fields(tables, roles, headers).select("upload_id", "role", "method", "col_idx")


def sheet_keys_and_fields(tables: ExportTables, roles: DataFrame, headers: DataFrame) -> DataFrame:
    """:func:`detect_key_column` plus, per role sheet, which optional End fields
    it labels (the ``config.END_FIELD_FLAGS`` columns), from one pass over the labels."""
    spark = roles.sparkSession
    roles = roles.where(F.col("sheet_idx").isNotNull()).select("upload_id", "role")
    aliases = F.broadcast(alias_table(spark))
    pairs = headers.join(aliases, F.lower(headers["label"]) == aliases["alias_lower"], "left")
    exact = pairs["label"] == pairs["alias"]
    key_choice = F.struct(
        F.when(exact, 1).otherwise(2).alias("tier"),
        F.when(exact, pairs["pref"]).otherwise(pairs["col_idx"]).alias("k1"),
        F.when(exact, pairs["col_idx"]).otherwise(pairs["pref"]).alias("k2"),
        pairs["col_idx"].alias("col_idx"),
    )
    checkpoint_root(spark)
    per_sheet = pairs.groupBy("upload_id", "role").agg(
        F.min(F.when(pairs["field"] == "issue_key", key_choice)).alias("key"),
        F.min(F.when(pairs["alias"].isNull() & (pairs["label"] != ""), pairs["col_idx"])).alias("unknown_idx"),
        *[F.bool_or(pairs["field"] == field).alias(flag) for flag, field in config.END_FIELD_FLAGS.items()],
    ).checkpoint()
    # Sheets whose key column only their content can tell. They are few, so the bodies
    # are filtered by a broadcast list; a list too long for that is joined by a shuffle.
    unlabelled = per_sheet.where(F.col("key").isNull() & F.col("unknown_idx").isNotNull()).select("upload_id", "role")
    if unlabelled.count() <= BROADCAST_SHEETS:
        unlabelled = F.broadcast(unlabelled)
    base = roles.join(per_sheet, ["upload_id", "role"], "left").join(
        key_content_stats(tables, unlabelled), ["upload_id", "role"], "left"
    )
    label_idx = F.col("key.col_idx")
    by_content = label_idx.isNull() & F.col("unknown_idx").isNotNull() & F.coalesce(F.col("qualifies"), F.lit(False))
    return base.select(
        "upload_id",
        "role",
        F.when(label_idx.isNotNull(), F.lit("label"))
        .when(by_content, F.lit("content"))
        .otherwise(F.lit("none"))
        .alias("method"),
        F.when(label_idx.isNotNull(), label_idx).when(by_content, F.col("unknown_idx")).cast(T.IntegerType()).alias("col_idx"),
        *[F.coalesce(F.col(flag), F.lit(False)).alias(flag) for flag in config.END_FIELD_FLAGS],
    )


def capacity_days(c: Column | str) -> Column:
    """Capacity typed by the team, in days, when it is a plain decimal number."""
    text = clean_text(c)
    return F.when(text.rlike(config.DECIMAL_PATTERN), text.try_cast("double"))


def classify_uploads(uploads_with_roles: DataFrame, key_columns: DataFrame) -> DataFrame:
    """Every upload with its mode and, when it cannot be reported, the first
    reason that applies: extension, capacity, no_worklog_sheet, no_key_column.

    ``key_columns`` comes from :func:`sheet_keys_and_fields`; the End sheet's
    field flags are carried into the result."""
    uploads = uploads_with_roles.select(
        "upload_id", "team", "file_name", "uploaded_at", "capacity_input", *mode_columns(F.col("roles"))
    )
    keys = key_columns.groupBy("upload_id").agg(
        *[F.max(F.when(F.col("role") == r, F.col("method"))).alias(f"{r}_key") for r in ROLE_TABLE],
        *[F.bool_or(F.when(F.col("role") == "end", F.col(flag))).alias(flag) for flag in config.END_FIELD_FLAGS],
    )
    ext = F.lower(F.col("file_name")).rlike(r"\.(" + "|".join(config.WORKBOOK_EXTENSIONS) + r")$")
    cap = capacity_days("capacity_input")
    tickets_key = F.when(F.col("mode") == "scrum", F.col("end_key")).otherwise(F.col("worklog_key"))
    no_key = (F.coalesce(tickets_key, F.lit("none")) == "none") | (
        (F.col("mode") == "scrum") & (F.coalesce(F.col("start_key"), F.lit("none")) == "none")
    )
    reason = (
        F.when(~ext, F.lit("extension"))
        .when(cap.isNull() | (cap <= 0), F.lit("capacity"))
        .when(~F.col("has_worklog_sheet"), F.lit("no_worklog_sheet"))
        .when(no_key, F.lit("no_key_column"))
    )
    return uploads.join(keys, "upload_id", "left").select(
        "upload_id",
        "team",
        "file_name",
        "uploaded_at",
        "mode",
        "has_worklog_sheet",
        F.when(reason.isNull(), cap).alias("capacity_days"),
        reason.alias("reason"),
        *[F.coalesce(F.col(flag), F.lit(False)).alias(flag) for flag in config.END_FIELD_FLAGS],
    )
