"""Compaction keeps the content of saved tables; the saved summary follows corrections."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from sprintlens import queries as q
from sprintlens.sources.tables import ExportTables
from sprintlens.store import corrections
from sprintlens.store.corrections import refresh_summary
from sprintlens.store.jobs import compact_saved_tables
from tests.compare import rows_of_spark
from tests.fixtures import BAD_CAPACITY, KANBAN, SCRUM, write_fixture


def test_compaction_job(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path / "in"))
    rows = {r["table_name"]: r for r in compact_saved_tables(spark, folder, out_dir=str(tmp_path / "out")).collect()}
    assert [rows[f"canonical_{t}"]["n_uploads"] for t in ("start_issues", "end_issues", "worklogs")] == [1, 1, 2]
    assert rows["canonical_worklogs"]["files_before"] == 2 and rows["canonical_worklogs"]["files_after"] == 1


def test_only_corrected_uploads_are_computed_again(spark, tmp_path, monkeypatch):
    folder, root = write_fixture(spark, str(tmp_path / "in")), str(tmp_path / "out")
    tables = ExportTables.read(spark, folder)
    computed = []
    whole = corrections.summary.kpi_summary
    monkeypatch.setattr(corrections.summary, "kpi_summary", lambda data: (computed.append({r[0] for r in data.uploads.select("upload_id").collect()}), whole(data))[1])

    def states(now):
        result = refresh_summary(spark, now, root)
        assert rows_of_spark(result.drop("state")) == rows_of_spark(whole(q.ReportData(now)))
        return {r["upload_id"]: r["state"] for r in result.collect()}

    assert states(tables) == {SCRUM: "new", KANBAN: "new"}
    assert states(tables) == {SCRUM: "unchanged", KANBAN: "unchanged"} and len(computed) == 1
    # A null that moves to another column, and a row that is repeated.
    moved = replace(tables, end_issues=tables.end_issues.withColumns({"priority": F.col("resolution"), "resolution": F.col("priority")}))
    assert states(moved) == {SCRUM: "corrected", KANBAN: "unchanged"} and computed[-1] == {SCRUM, BAD_CAPACITY}  # both have End rows
    kanban = tables.worklog_entries.where(F.col("upload_id") == KANBAN)
    assert states(replace(moved, worklog_entries=tables.worklog_entries.union(kanban.limit(1)))) == {SCRUM: "unchanged", KANBAN: "corrected"}
    gone = replace(tables, report_uploads=tables.report_uploads.where(F.col("upload_id") != SCRUM))
    assert states(gone) == {KANBAN: "corrected"}
    assert states(tables) == {SCRUM: "new", KANBAN: "unchanged"}
