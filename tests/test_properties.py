"""Properties: reports do not depend on which other uploads run alongside
them, nor on how the data is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from sprintlens.operators import summary, tickets
from sprintlens.plans.dataset import ReportData
from sprintlens.sources.tables import ExportTables
from tests.compare import rows_of_spark


def test_uploads_together_equal_uploads_apart(spark, data_root):
    tables = ExportTables.read(spark, f"{data_root}/sf0.001")
    together = rows_of_spark(summary.kpi_summary(ReportData(tables)))
    ids = [r["upload_id"] for r in tables.report_uploads.select("upload_id").collect()]
    apart = {}
    for upload_id in ids:
        one = tables.restrict(tables.report_uploads.where(F.col("upload_id") == upload_id))
        apart.update(rows_of_spark(summary.kpi_summary(ReportData(one))))
    assert apart == together


def test_partitioning_does_not_change_results(spark, data_root):
    base = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(rows_of_spark(summary.kpi_summary(ReportData.read(spark, base))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_wip_plus_done_is_every_ticket_with_a_status(spark, data_root):
    data = ReportData.read(spark, f"{data_root}/sf0.01")
    counts = {r["upload_id"]: r["wip"] for r in tickets.wip(data).collect()}
    per_upload = (
        data.tickets.where(F.col("has_status"))
        .groupBy("upload_id")
        .agg(F.count("*").alias("n"), F.count_if("done").alias("done"))
        .collect()
    )
    for r in per_upload:
        assert counts[r["upload_id"]] + r["done"] == r["n"]
