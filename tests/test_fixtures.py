"""Known answers on the hand-made Scrum and Kanban exports."""

from __future__ import annotations

import pytest

from sprintlens.functions import to_datetime
from sprintlens import queries as q
from tests.fixtures import BAD_CAPACITY, BAD_EXTENSION, KANBAN, NO_WORKLOG, SCRUM, write_fixture


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("exports")))


def _by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_rejections_and_modes(spark, folder):
    rejected = {r["upload_id"]: r["reason"] for r in q.rejected_uploads(spark, folder).collect()}
    assert rejected == {BAD_CAPACITY: "capacity", BAD_EXTENSION: "extension", NO_WORKLOG: "no_worklog_sheet"}
    modes = {r["upload_id"]: r["mode"] for r in q.detect_mode(spark, folder).collect()}
    assert modes[SCRUM] == "scrum" and modes[KANBAN] == "kanban"
    headers = _by(q.header_rows(spark, folder), "upload_id", "sheet_idx")
    assert headers[(SCRUM, 0)]["header_row"] == 1


def test_scrum_summary(spark, folder):
    s = _by(q.kpi_summary(spark, folder), "upload_id")[SCRUM]
    assert (s["capacity_hours"], s["logged_hours"], s["logged_days"], s["utilization_pct"]) == (40.0, 25.0, 3.12, 62.5)
    assert (s["throughput"], s["wip"], s["no_estimate"], s["no_worklog"], s["unplanned"]) == (4, 3, 3, 2, 3)
    assert s["support_load_pct"] == 75.0
    assert s["avg_resolution_days"] == 1.17


def test_kanban_summary(spark, folder):
    s = _by(q.kpi_summary(spark, folder), "upload_id")[KANBAN]
    assert (s["logged_hours"], s["logged_days"], s["utilization_pct"]) == (18.0, 2.25, 75.0)
    assert (s["throughput"], s["wip"], s["no_estimate"], s["no_worklog"]) == (3, 1, 2, 0)
    assert s["unplanned"] is None and s["support_load_pct"] is None
    assert s["avg_resolution_days"] == 1.25


def test_latest_ticket_state(spark, folder):
    state = {r["issue_key"]: r["issue_status"] for r in q.latest_ticket_state(spark, folder).collect()}
    assert state == {"KAN-1": "Done", "KAN-2": "Done", "OPS-5": "In Progress", "OPS-6": "Canceled"}


def test_time_per_project(spark, folder):
    rows = _by(q.time_per_project(spark, folder), "upload_id", "project")
    assert (rows[(SCRUM, "CORE")]["hours"], rows[(SCRUM, "CORE")]["days"], rows[(SCRUM, "CORE")]["pct"]) == (19.0, 2.38, 82.61)
    assert (rows[(SCRUM, "WEB")]["days"], rows[(SCRUM, "WEB")]["pct"]) == (0.12, 4.35)
    assert (rows[(KANBAN, "KAN")]["pct"], rows[(KANBAN, "OPS")]["pct"]) == (55.56, 44.44)
    prio = _by(q.time_per_project_priority(spark, folder), "project", "priority")
    assert {k: (r["hours"], r["pct"], r["ordinal"]) for k, r in prio.items()} == {
        ("CORE", "High"): (9.0, 39.13, 1),
        ("CORE", "Highest"): (10.0, 43.48, 2),
        ("OPS", "Unknown"): (3.0, 13.04, 3),
        ("WEB", "Unknown"): (1.0, 4.35, 4),
    }


def test_people(spark, folder):
    kpis = _by(q.user_kpis(spark, folder), "upload_id", "user_name")
    ana = kpis[(SCRUM, "ana")]
    assert (ana["total_hours"], ana["resolved_count"]) == (9.0, 3)
    assert [(p["project"], p["hours"], p["days"], p["pct"]) for p in ana["hours_by_project"]] == [
        ("CORE", 6.0, 0.75, 85.7),
        ("WEB", 1.0, 0.12, 14.3),
    ]
    assert [(t["issue_type"], t["n"]) for t in ana["issue_types"]] == [("Bug", 1), ("Story", 1), ("Task", 1)]
    assert (kpis[(SCRUM, "ben")]["total_hours"], kpis[(SCRUM, "ben")]["resolved_count"]) == (13.0, 0)
    cy = kpis[(SCRUM, "cy")]
    assert (cy["total_hours"], cy["resolved_count"], cy["hours_by_project"]) == (0.0, 1, [])
    assert {(u, r["resolved_count"]) for (up, u), r in kpis.items() if up == KANBAN} == {("ana", 2), ("ben", 1), ("cy", 1)}
    assert [(t["issue_type"], t["n"]) for t in kpis[(KANBAN, "ben")]["issue_types"]] == [("Story", 1), ("Task", 1)]
    assert kpis[(KANBAN, "cy")]["issue_types"] == []


def test_summary_long_order(spark, folder):
    rows = [r for r in q.kpi_summary_long(spark, folder).collect() if r["upload_id"] == KANBAN]
    assert [r["kpi"] for r in sorted(rows, key=lambda r: r["ordinal"])] == [
        "capacity_days", "logged_days", "utilization_pct", "throughput", "wip", "no_estimate", "no_worklog",
        "avg_resolution_days",
    ]


def test_dates_do_not_depend_on_the_session_zone(spark):
    """Times that New York's clock changes skip or repeat, in every layout."""
    texts = ["2024-03-10 02:30:00", "2024-11-03 01:30:00", "10/Mar/24 2:30 AM", "3/10/2024 02:30", "soon", None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_datetime("t").cast("string").alias("d"))
            found.append([r["d"] for r in rows.collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    skipped = "2024-03-10 02:30:00"
    assert found[0] == found[1] == [skipped, "2024-11-03 01:30:00", skipped, skipped, None, None]
