"""Worklog rows and uploads arriving in any order, with restarts, end up as in one batch."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sprintlens import queries as q
from sprintlens.sources.tables import SCHEMAS, ExportTables
from sprintlens.streaming.late_uploads import LateUploads, streaming_late_uploads
from sprintlens.streaming.worklogs import run_to_completion, worklog_stream
from tests.compare import rows_of_spark
from tests.fixtures import HEAD_ROWS, KANBAN, UPLOADS, WORKLOGS, write_fixture

# A Kanban sheet whose key column only its content can tell (made up for the test).
BY_CONTENT = 6
HEADS = HEAD_ROWS + [(BY_CONTENT, 0, "Tempo", 0, ["Ref", "Issue Status", "Hours", "Work date", "Full Name"])]
ENTRIES = WORKLOGS + [(BY_CONTENT, k, 6000 + k, key, "1", None, "ana", None, "Done", None, None, None) for k, key in enumerate(["x", "y", "AB-1", "AB-2", "AB-3"])]
LISTED = UPLOADS + [(BY_CONTENT, *UPLOADS[1][1:])]


def wanted(spark, folder):
    """The result stated by the batch queries."""
    rejected = {r["upload_id"]: r["reason"] for r in q.rejected_uploads(spark, folder).collect()}
    tables = ExportTables.read(spark, folder)
    listed = {r[0] for r in tables.report_uploads.select("upload_id").collect()}
    arrived = {r[0]: r[1] for r in tables.worklog_entries.groupBy("upload_id").count().collect()}
    admitted = {r[0]: (r[1], r[2]) for r in q.canonical_worklogs(spark, folder).groupBy("upload_id").agg(F.count("*"), F.sum("hours")).collect()}
    return {
        (u, "unlisted" if u not in listed else "rejected" if u in rejected else "accepted", rejected.get(u), *admitted.get(u, (0, 0.0)), arrived.get(u, 0) if u in rejected or u not in listed else 0)
        for u in listed | set(arrived)
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_gives_the_same_tables(spark, tmp_path, seed):
    pick = random.Random(seed)
    entries = ENTRIES + [(99, 1, 1, "CORE-1", "1", None, "ana", None, None, None, None, None)] * 2
    folder = write_fixture(spark, str(tmp_path / "all"), report_uploads=LISTED, sheet_head_rows=HEADS, worklog_entries=entries)
    tables, landing = ExportTables.read(spark, folder), {name: str(tmp_path / name) for name in ("worklog_entries", "report_uploads")}
    rows = pick.sample(entries, len(entries))
    parts = [("worklog_entries", rows[k::3]) for k in range(3)] + [("report_uploads", LISTED[k::2]) for k in range(2)]
    pick.shuffle(parts)
    for name in landing:  # both folders exist before the first run
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{landing[name]}/none")
    for k, (name, part) in enumerate(parts):
        spark.createDataFrame(part, SCHEMAS[name]).coalesce(1).write.parquet(f"{landing[name]}/part{k}")
        streams = [worklog_stream(spark, f"{landing[n]}/*", table=n) for n in landing]
        run_to_completion(LateUploads(spark, str(tmp_path / "out")).run(*streams, tables))  # each run is a restart
    late = LateUploads(spark, str(tmp_path / "out"))
    assert {tuple(r) for r in late.report().collect()} == wanted(spark, folder)
    assert rows_of_spark(late.worklogs()) == rows_of_spark(q.canonical_worklogs(spark, folder))


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path / "all"))
    tables, late = ExportTables.read(spark, folder), LateUploads(spark, str(tmp_path / "out"))
    entries, uploads = tables.worklog_entries, tables.report_uploads
    first = (entries.where("row_no % 2 = 0"), uploads.where(F.col("upload_id") == KANBAN))
    second = (entries.where("row_no % 2 = 1"), uploads.where(F.col("upload_id") != KANBAN))
    late.add(*first, tables, 0)
    late.add(*second, tables, 1)
    late.add(*second, tables, 1)
    assert {tuple(r) for r in late.report().collect()} == wanted(spark, folder)


def test_batches_are_not_held_in_memory(spark, tmp_path, monkeypatch):
    folder, held, add = write_fixture(spark, str(tmp_path / "all")), [], LateUploads.add

    def cached():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    before = cached()
    monkeypatch.setattr(LateUploads, "add", lambda *args: (add(*args), held.append(cached() - before)))
    streaming_late_uploads(spark, folder, str(tmp_path / "out"))
    assert held and not any(held)


def test_given_tables(spark, data_root, tmp_path):
    for folder in ("odd", "sf0.01"):
        base = f"{data_root}/{folder}"
        assert {tuple(r) for r in streaming_late_uploads(spark, base, f"{tmp_path}/{folder}").collect()} == wanted(spark, base)


def test_nothing_has_arrived(spark, tmp_path):
    assert LateUploads(spark, str(tmp_path / "out")).report().collect() == []
