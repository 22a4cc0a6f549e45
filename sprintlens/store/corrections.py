"""Keep a saved KPI summary current while uploads arrive, are corrected or disappear.

Each upload has a fingerprint of all its rows. Only uploads whose fingerprint is new or has
changed are computed again; the saved rows of the others are carried over as they are. The
summary and the fingerprints it stands for are committed together, so a stopped run
leaves both as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.operators import summary
from sprintlens.plans.dataset import ReportData
from sprintlens.sources.tables import SCHEMAS, ExportTables
from sprintlens.store.reports import ensure_checkpoint_dir
from sprintlens.store.snapshots import Snapshots

FINGERPRINTS = "upload_id long, listed boolean, n_rows long, h1 decimal(38,0), h2 decimal(38,0)"


def fingerprints(tables: ExportTables) -> DataFrame:
    """(upload_id, listed, n_rows, h1, h2): sums of two hashes of each upload's rows in all tables.

    Sums don't depend on the order of rows, but on their number. Nulls count by their place.
    ``listed`` tells whether the upload itself is among the uploads.
    """
    hashed = []
    for name in SCHEMAS:
        rows = getattr(tables, name)
        values = [F.lit(name), *[x for c in rows.columns for x in (F.col(c).isNull(), F.col(c))]]
        hashes = [F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)").alias(h) for seed, h in enumerate(("h1", "h2"))]
        hashed.append(rows.select("upload_id", F.lit(name == "report_uploads").alias("listed"), *hashes))
    union = hashed[0]
    for rows in hashed[1:]:
        union = union.unionAll(rows)
    return union.groupBy("upload_id").agg(F.bool_or("listed").alias("listed"), F.count("*").alias("n_rows"), *[F.sum(h).cast("decimal(38,0)").alias(h) for h in ("h1", "h2")])


def refresh_summary(spark: SparkSession, tables: ExportTables, root: str) -> DataFrame:
    """Bring the summary saved under ``root`` up to date with ``tables``.

    Returns the saved summary with the ``state`` of each upload: ``new``, ``corrected`` or
    ``unchanged`` since the last call. Uploads that are gone or no longer accepted have no row.
    """
    ensure_checkpoint_dir(spark)
    saved = Snapshots(spark, root)
    current = saved.current()

    def read(name: str, schema: str) -> DataFrame:
        return spark.createDataFrame([], schema) if current is None else spark.read.schema(schema).parquet(f"{current}/{name}")

    old, known = read("summary", summary.SUMMARY_SCHEMA), read("fingerprints", FINGERPRINTS)
    found = fingerprints(tables).checkpoint()
    same = ["upload_id", "listed", "n_rows", "h1", "h2"]
    before = known.where("listed").select("upload_id", F.lit(True).alias("known"))
    changed = (
        found.join(known, same, "left_anti")
        .join(before, "upload_id", "left")
        .select("upload_id", F.when(F.col("known"), "corrected").otherwise("new").alias("state"))
        .checkpoint()
    )
    gone = known.join(found, "upload_id", "left_anti")
    rows = old
    if not changed.isEmpty() or not gone.isEmpty():
        kept = old.join(found, "upload_id", "left_semi").join(changed, "upload_id", "left_anti")
        fresh = summary.kpi_summary(ReportData(tables.restrict(changed)))
        rows = saved.commit({"summary": kept.unionByName(fresh.select(kept.columns)), "fingerprints": found})["summary"]
    return rows.join(changed, "upload_id", "left").select("upload_id", F.coalesce("state", F.lit("unchanged")).alias("state"), *summary.SUMMARY_COLUMNS[1:])
