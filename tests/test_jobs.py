"""Saved reports: reruns replace, reads come from storage, drops hide every output."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from sprintlens import queries as q
from sprintlens.store import jobs
from sprintlens.store.reports import SECTIONS, ReportStore
from tests.compare import rows_of_spark
from tests.fixtures import BAD_CAPACITY, END, KANBAN, SCRUM, UPLOADS, write_fixture


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("exports")))


@pytest.fixture(scope="module")
def expected(spark, folder):
    return rows_of_spark(q.kpi_summary(spark, folder))


def test_rerun_with_changed_input_leaves_nothing_stale(spark, tmp_path):
    """The corrected End sheet has only finished tickets, so its month has no open ones any more."""
    store = ReportStore(spark, str(tmp_path / "store"))
    exports = write_fixture(spark, str(tmp_path / "exports"))
    jobs.report_details_export(spark, exports, store.root)
    assert store.section("wip").where(F.col("upload_id") == SCRUM).count() == 3
    others = store.section("wip").where(F.col("upload_id") == KANBAN).count()
    write_fixture(spark, exports, end_issues=[(*row[:4], "Done", *row[5:]) for row in END])
    counts = jobs.report_details_export(spark, exports, store.root)
    assert counts.where((F.col("upload_id") == SCRUM) & (F.col("section") == "wip")).count() == 0
    assert {r["upload_id"] for r in store.section("wip").collect()} == ({KANBAN} if others else set())
    assert store.people().count() == store.documents().count() == 0  # never written here


def test_report_job_rerun_replaces(spark, folder, expected, tmp_path):
    store = str(tmp_path / "store")
    first = jobs.kpi_report_job(spark, folder, store)
    assert rows_of_spark(first) == expected
    jobs.kpi_report_job(spark, folder, store)
    saved = ReportStore(spark, store)
    assert rows_of_spark(saved.summary()) == expected
    history = saved.history()
    assert history.count() == 2 and history.select("upload_id").distinct().count() == 2
    people = saved.people()
    assert people.count() == q.user_kpis(spark, folder).count()
    quarantine = spark.read.parquet(saved.path("canonical", "quarantine"))
    assert {r["upload_id"]: r["reason"] for r in quarantine.collect()}[BAD_CAPACITY] == "capacity"
    docs = saved.documents()
    assert sorted(r["upload_id"] for r in docs.collect()) == [SCRUM, KANBAN]


def test_details_export_counts(spark, folder, tmp_path):
    counts = {(r["upload_id"], r["section"]): r["n_rows"] for r in jobs.report_details_export(spark, folder, str(tmp_path)).collect()}
    assert counts[(SCRUM, "summary")] == 8
    assert counts[(SCRUM, "wip")] == 3
    assert counts[(SCRUM, "no_worklog")] == 2
    assert counts[(KANBAN, "resolution")] == 2
    assert (KANBAN, "no_worklog") not in counts and (KANBAN, "project_priority") not in counts
    wip = ReportStore(spark, str(tmp_path)).section("wip")
    assert "" in {r["assignee"] for r in wip.collect()}  # nulls shown as empty text


def test_read_saved_and_drop(spark, folder, expected, tmp_path):
    store = str(tmp_path / "store")
    one = jobs.read_saved_report(spark, folder, SCRUM, store)
    assert rows_of_spark(one) == {k: v for k, v in expected.items() if k[0] == SCRUM}
    ids = spark.createDataFrame([(SCRUM,), (BAD_CAPACITY,), (12345,)], "upload_id bigint")
    remaining = jobs.drop_reports(spark, folder, ids, store)
    assert rows_of_spark(remaining) == {k: v for k, v in expected.items() if k[0] != SCRUM}
    saved = ReportStore(spark, store)
    for name in ["people", "documents", "history"] + [f"sections/{s}" for s in SECTIONS]:
        df = saved.dataset(name)
        if df is not None:
            assert df.where(F.col("upload_id") == SCRUM).count() == 0, name
    assert jobs.read_saved_report(spark, folder, SCRUM, store).count() == 0
    # A second drop doesn't bring back the first.
    assert jobs.drop_reports(spark, folder, spark.createDataFrame([(KANBAN,)], "upload_id bigint"), store).count() == 0
    # Saving the report again brings it back; the other report is untouched.
    jobs.kpi_report_job(spark, folder, store)
    assert rows_of_spark(ReportStore(spark, store).summary()) == expected


def test_saves_from_other_inputs_survive(spark, folder, expected, tmp_path):
    """Two input folders saved into one store: each save keeps the other's reports."""
    store = str(tmp_path / "shared")
    jobs.kpi_report_job(spark, folder, store)
    other = write_fixture(spark, str(tmp_path / "other"))
    ids = spark.createDataFrame([(KANBAN,)], "upload_id bigint")
    jobs.kpi_report_job(spark, other, store)
    ReportStore(spark, store).drop(ids)
    assert rows_of_spark(ReportStore(spark, store).summary()) == {k: v for k, v in expected.items() if k[0] == SCRUM}


def test_history_lists_newest_first(spark, folder, tmp_path):
    rows = jobs.report_history(spark, folder, n=5, store_root=str(tmp_path)).collect()
    assert [(r["rank"], r["upload_id"]) for r in rows] == [(1, KANBAN), (2, SCRUM)]
    assert rows[1]["capacity_days"] == 5.0


def test_upsert_merges_what_has_arrived(spark, expected, tmp_path):
    """The second delivery adds an upload to a month that is merged already."""
    store = str(tmp_path / "upsert")
    exports = write_fixture(spark, str(tmp_path / "exports"), report_uploads=[u for u in UPLOADS if u[0] != SCRUM])
    first = jobs.kpi_summary_upsert(spark, exports, store)
    assert rows_of_spark(first) == {k: v for k, v in expected.items() if k[0] == KANBAN}
    write_fixture(spark, exports)
    assert rows_of_spark(jobs.kpi_summary_upsert(spark, exports, store)) == expected
    assert rows_of_spark(jobs.kpi_summary_upsert(spark, exports, store)) == expected
    merged = spark.read.parquet(f"{store}/merged")
    assert sorted(r["upload_id"] for r in merged.collect()) == sorted(u[0] for u in UPLOADS)  # each computed once


def test_ingest_is_idempotent(spark, folder, tmp_path):
    out = str(tmp_path / "ingest")
    first = {r["upload_id"]: r.asDict() for r in jobs.ingest_uploads(spark, folder, out).collect()}
    assert first[SCRUM]["status"] == "accepted" and first[SCRUM]["n_end"] == 7 and first[SCRUM]["n_start"] == 5
    assert first[KANBAN]["n_worklogs"] == 7
    assert first[BAD_CAPACITY]["status"] == "rejected" and first[BAD_CAPACITY]["n_worklogs"] == 0
    second = {r["upload_id"]: r.asDict() for r in jobs.ingest_uploads(spark, folder, out).collect()}
    assert first == second
    assert spark.read.parquet(f"{out}/worklogs").count() == 15


def test_a_whole_report_document(spark, folder, tmp_path):
    documents = {r["upload_id"]: json.loads(r["document"]) for r in jobs.report_document_export(spark, folder, str(tmp_path / "store")).collect()}
    assert set(documents) == {SCRUM, KANBAN}
    jobs.kpi_report_job(spark, folder, str(tmp_path / "job"))  # builds them from saved sections
    assert {r["upload_id"]: json.loads(r["document"]) for r in ReportStore(spark, str(tmp_path / "job")).documents().collect()} == documents
    doc = documents[SCRUM]
    kpis = q.kpi_summary(spark, folder).where(F.col("upload_id") == SCRUM).first().asDict()
    assert doc["kpis"] == {k: v for k, v in kpis.items() if k != "upload_id" and v is not None}
    keys = {name: [row["issue_key"] for row in doc[name]] for name in ("wip", "no_estimate", "no_worklog", "resolution")}
    assert keys == {  # in the order of the sheet, or that of the report
        "wip": ["CORE-2", "WEB-2", "WEB-3"],
        "no_estimate": ["CORE-2", "WEB-1", "WEB-2"],
        "no_worklog": ["WEB-1", "WEB-3"],
        "resolution": ["CORE-3", "CORE-1", "misc-7"],
    }
    assert doc["wip"][0] == {"row_no": "2", "issue_key": "CORE-2", "status": "In Progress", "assignee": "ben", "issue_type": "Bug", "priority": "Highest"}
    assert [(p["ordinal"], p["project"], p["hours"]) for p in doc["project_totals"]] == [("1", "CORE", "19.0"), ("2", "OPS", "3.0"), ("3", "WEB", "1.0")]
    assert [p["ordinal"] for p in doc["project_priority"]] == [str(k + 1) for k in range(len(doc["project_priority"]))]
    assert doc["users"] == sorted(p["user_name"] for p in doc["per_user"]) == [p["user_name"] for p in doc["per_user"]] == ["ana", "ben", "cy", "dee"]
    assert {p["user_name"]: p["total_hours"] for p in doc["per_user"]} == {"ana": 9.0, "ben": 13.0, "cy": 0.0, "dee": 3.0}
