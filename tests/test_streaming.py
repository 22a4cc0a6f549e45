"""Streams over worklog files arriving in several batches, with restarts,
end up equal to the batch results."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sprintlens import queries as q
from sprintlens.plans.dataset import ReportData
from sprintlens.sources.tables import SCHEMAS, ExportTables
from sprintlens.streaming import worklogs as streams
from tests.compare import rows_of_spark
from tests.fixtures import KANBAN, WORKLOGS, write_fixture


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("exports")))


def _land(spark, landing, rows, name):
    spark.createDataFrame(rows, SCHEMAS["worklog_entries"]).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{name}")


@pytest.fixture()
def landing(spark, tmp_path):
    """Worklog rows arriving out of order in three files; the last one lands after a restart."""
    path = str(tmp_path / "landing")
    rows = list(reversed(WORKLOGS))
    _land(spark, path, rows[:6], "part1")
    _land(spark, path, rows[6:11], "part2")
    return path, rows[11:]


def _restart_with_rest(spark, landing, start_query):
    path, rest = landing
    streams.run_to_completion(start_query(f"{path}/*"))
    streams.run_to_completion(start_query(f"{path}/*"))  # restart with nothing new
    _land(spark, path, rest, "part3")
    streams.run_to_completion(start_query(f"{path}/*"))


def test_ingest_exactly_once(spark, folder, landing, tmp_path):
    data = ReportData(ExportTables.read(spark, folder))
    out = str(tmp_path / "out")
    _restart_with_rest(spark, landing, lambda src: streams.ingest_worklogs(spark, src, data, out, max_files=1))
    got = spark.read.parquet(f"{out}/worklogs").drop(streams.BATCH)
    assert rows_of_spark(got) == rows_of_spark(q.canonical_worklogs(spark, folder))
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert [r["reason"] for r in quarantined.collect()] == ["extension"]


def test_project_hours_and_daily_hours(spark, folder, landing, tmp_path):
    data = ReportData(ExportTables.read(spark, folder))
    out = str(tmp_path / "out")
    _restart_with_rest(spark, landing, lambda src: streams.project_hours(spark, src, data, out, max_files=1))
    got = streams.latest_per_key(spark, f"{out}/project_hours", ["upload_id", "project"])
    want = (
        data.worklogs.where(F.col("project").isNotNull())
        .groupBy("upload_id", "project")
        .agg(F.sum("hours").alias("hours"), F.count("*").alias("n_entries"))
    )
    assert rows_of_spark(got) == rows_of_spark(want)


def test_ticket_state_matches_batch(spark, folder, landing, tmp_path):
    data = ReportData(ExportTables.read(spark, folder))
    out = str(tmp_path / "out")
    _restart_with_rest(spark, landing, lambda src: streams.ticket_state(spark, src, data, out, max_files=1))
    got = streams.latest_per_key(spark, f"{out}/ticket_state", ["upload_id", "issue_key"])
    assert rows_of_spark(got.select(*data.latest_ticket_state.columns)) == rows_of_spark(data.latest_ticket_state)


def test_capacity_alerts(spark, folder):
    rows = streams.streaming_capacity_alerts(spark, folder).collect()
    util = {r["upload_id"]: r for r in q.capacity_utilization(spark, folder).collect()}
    over = {k for k, r in util.items() if r["logged_hours"] > r["capacity_hours"]}
    assert {r["upload_id"] for r in rows} == over


def test_daily_person_hours_over_several_batches(spark, folder, landing, tmp_path):
    data = ReportData(ExportTables.read(spark, folder))
    out = str(tmp_path / "out")
    _restart_with_rest(spark, landing, lambda src: streams.daily_person_hours(spark, src, data, out, max_files=1))
    got = streams.latest_per_key(spark, f"{out}/daily_person_hours", ["user_name", "day"])
    dated = data.worklogs.where("user_name is not null and work_date is not null")
    want = dated.groupBy("user_name", F.to_date("work_date").alias("day")).agg(F.sum("hours").alias("hours"), F.count("*").alias("n_entries"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_alerts_come_once_over_several_batches(spark, folder, landing, tmp_path):
    tables = ExportTables.read(spark, folder)
    tight = ReportData(replace(tables, report_uploads=tables.report_uploads.withColumn("capacity_input", F.when(F.col("capacity_input") == "3", "1").otherwise(F.col("capacity_input")))))
    out = str(tmp_path / "out")
    _restart_with_rest(spark, landing, lambda src: streams.capacity_alerts(spark, src, tight, out, max_files=1))
    assert [r["upload_id"] for r in spark.read.parquet(f"{out}/capacity_alerts").collect()] == [KANBAN]


def test_streams_without_rows_give_empty_tables(spark, tmp_path):
    empty = write_fixture(spark, str(tmp_path / "in"), worklog_entries=[])
    jobs = ("worklog_ingest", "project_hours", "daily_person_hours", "ticket_state", "capacity_alerts")
    for job in jobs:
        assert getattr(streams, f"streaming_{job}")(spark, empty, f"{tmp_path}/{job}").collect() == []
