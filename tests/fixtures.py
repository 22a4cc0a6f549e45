"""Small hand-made exports (made up for the tests): one Scrum and one Kanban
upload with known answers, plus uploads that must be rejected."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from sprintlens.sources.tables import SCHEMAS

SCRUM, KANBAN, BAD_CAPACITY, BAD_EXTENSION, NO_WORKLOG = 1, 2, 3, 4, 5
NBSP = " "

UPLOADS = [
    (SCRUM, "Team A", "a_sprint_1.xlsx", datetime(2024, 3, 11, 9, 0), "ana", " 5 ", ["Start", "End Sprint", "Worklogs"]),
    (KANBAN, "Team B", "b_board_1.XLSX", datetime(2024, 4, 8, 9, 0), "ben", "3", ["Tempo"]),
    (BAD_CAPACITY, "Team A", "a_sprint_2.xlsx", datetime(2024, 3, 25, 9, 0), "ana", "4,5", ["Start", "End Sprint", "Worklogs"]),
    (BAD_EXTENSION, "Team B", "b_board_2.xlsx.bak", datetime(2024, 4, 22, 9, 0), "ben", "3", ["Worklogs"]),
    (NO_WORKLOG, "Team C", "c_board_1.xlsx", datetime(2024, 4, 22, 9, 0), "cy", "3", ["Time Log"]),
]

START_HEADER = ["Key", "Summary", "Status", "Assignee", "Original Estimate"]
END_HEADER = START_HEADER + ["Resolved", "Issue Type", "Priority"]
SCRUM_WORKLOG_HEADER = ["Issue Key", "Hours", "Work date", "Full Name"]
KANBAN_HEADER = ["Issue Key", "Issue Status", "Issue Type", "Issue Original Estimate", "Hours", "Work date", "Full Name"]

HEAD_ROWS = [
    (SCRUM, 0, "Start", 0, ["Sprint export", None, None]),
    (SCRUM, 0, "Start", 1, START_HEADER),
    (SCRUM, 1, "End Sprint", 0, END_HEADER),
    (SCRUM, 2, "Worklogs", 0, SCRUM_WORKLOG_HEADER),
    (KANBAN, 0, "Tempo", 0, KANBAN_HEADER),
    (BAD_CAPACITY, 0, "Start", 0, START_HEADER),
    (BAD_CAPACITY, 1, "End Sprint", 0, END_HEADER),
    (BAD_CAPACITY, 2, "Worklogs", 0, SCRUM_WORKLOG_HEADER),
    (BAD_EXTENSION, 0, "Worklogs", 0, KANBAN_HEADER),
    (NO_WORKLOG, 0, "Time Log", 0, KANBAN_HEADER),
]

START = [
    (SCRUM, 1, "CORE-1", "s", "To Do", "ana", "28800"),
    (SCRUM, 2, f"{NBSP}CORE-2", "s", "To Do", "ben", "0"),
    (SCRUM, 3, "CORE-3", "s", "To Do", "ana", "14400"),
    (SCRUM, 4, "WEB-1", "s", "To Do", "ben", None),
    (SCRUM, 5, "OPS-9", "s", "To Do", "dee", "3600"),
    (SCRUM, 6, "  ", "blank key row", "To Do", None, None),
    (BAD_CAPACITY, 1, "CORE-1", "s", "To Do", "ana", "1"),
]

END = [
    (SCRUM, 1, "CORE-1", "s", "Done", "ana", "28800", "2024-03-06 12:00:00", "Story", "High", None),
    (SCRUM, 2, "CORE-2", "s", "In Progress", "ben", "0", None, "Bug", "Highest", None),
    (SCRUM, 3, "CORE-3", "s", " CLOSED ", "ana", "14400", "05/Mar/24 12:00 AM", "Bug", "Highest", None),
    (SCRUM, 4, "WEB-1", "s", "Customer Pending", "ben", None, None, "Task", "Low", None),
    (SCRUM, 5, "WEB-2", "s", "Resolved", "cy", "2d", "3/4/2024 00:00", "Bug", None, None),
    (SCRUM, 6, "WEB-3\t", "s", None, None, "3600", None, "Task", "Medium", None),
    (SCRUM, 7, "misc-7", "s", "Released", "ana ", "3600", "2024-03-08 00:00:00", "Task", "Low", None),
    (BAD_CAPACITY, 1, "CORE-1", "s", "Done", "ana", "1", None, "Story", "High", None),
]


def _wl(upload, row, key, hours, date, name, status=None, itype=None, estimate=None):
    return (upload, row, 1000 * upload + row, key, hours, date, name, None, status, itype, estimate, None)


WORKLOGS = [
    _wl(SCRUM, 1, "CORE-1", "4", "2024-03-04 00:00:00", "ana"),
    _wl(SCRUM, 2, "CORE-1", "5", "2024-03-05 00:00:00", "ben"),
    _wl(SCRUM, 3, "CORE-2", "8", "2024-03-05 00:00:00", "ben"),
    _wl(SCRUM, 4, "CORE-3", "2", "2024-03-05 00:05:00", "ana"),
    _wl(SCRUM, 5, "WEB-2", "1", "2024-03-06 00:00:00", "ana"),
    _wl(SCRUM, 6, "OPS-9", "3", "2024-03-04 00:00:00", "dee"),
    _wl(SCRUM, 7, "misc-7", "2", "2024-03-07 00:00:00", "ana"),
    _wl(SCRUM, 8, "CORE-2", None, "2024-03-06 00:00:00", "ben"),
    _wl(KANBAN, 1, "KAN-1", "3", "2024-04-01 09:00:00", "ana", "In Progress", "Story", "8"),
    _wl(KANBAN, 2, "KAN-1", "2", "03/Apr/24 9:00 PM", "ben", "Done", "Story", "8"),
    _wl(KANBAN, 3, "KAN-1", "1", None, "ana", "Open", "Story", "8"),
    _wl(KANBAN, 4, "KAN-2", "4", "2024-04-02 09:00:00", "ana", "Done", "Bug", "0"),
    _wl(KANBAN, 5, "OPS-5", "1", "2024-04-01 09:00:00", "ben", "Done", "Task", None),
    _wl(KANBAN, 6, "OPS-5", "5", "4/4/2024 09:00", "ben", "In Progress", "Task", None),
    _wl(KANBAN, 7, "OPS-6", "2", "n/a", "cy", "Canceled", None, "2"),
    _wl(BAD_EXTENSION, 1, "KAN-9", "7", "2024-04-01 09:00:00", "ana", "Done", "Story", "1"),
]


def write_fixture(spark: SparkSession, folder: str, **changed: list[tuple]) -> str:
    """Write the five tables under ``folder`` and return it; ``changed`` gives other rows for some of them."""
    rows = {
        "report_uploads": UPLOADS,
        "sheet_head_rows": HEAD_ROWS,
        "start_issues": START,
        "end_issues": END,
        "worklog_entries": WORKLOGS,
    }
    for name, data in {**rows, **changed}.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
