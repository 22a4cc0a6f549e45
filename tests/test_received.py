"""KPIs from received workbooks against plain Python over their cells, and damage to single sheets."""

from __future__ import annotations

import io
import re
import zipfile
from collections import defaultdict

import pytest

from sprintlens import config
from sprintlens.sources.workbooks import _DAMAGED, decode_sheets, decode_uploads
from sprintlens.store import jobs

ROLES = {
    "start": lambda name: name.strip() == "start" or (any(k in name for k in config.SHEET_ROLES[0][2]) and "end" not in name and "fin" not in name),
    "end": lambda name: "end" in name or "fin" in name,
    "worklog": lambda name: "worklog" in name or "tempo" in name,
}


def number(text: str | None) -> float | None:
    return float(text) if text and re.fullmatch(r"\s*[-+.0-9eE]+\s*", text) and re.search(r"\d", text) else None


def rows_below_header(cells: list[tuple[int, int, str]]) -> tuple[set[str], list[dict]]:
    """The sheet's fields, and its rows by field."""
    grid = defaultdict(dict)
    for row, col, value in cells:
        grid[row][col] = value
    label = lambda text: text.replace(config.NBSP, " ").strip()
    head = next((r for r in sorted(grid) if r < 20 and sum(label(v).lower() in config.HEADER_KEYWORDS for v in grid[r].values()) >= 3), 0)
    columns = {}
    for field, aliases in config.FIELD_ALIASES:
        exact = [c for alias in aliases for c, v in sorted(grid[head].items()) if label(v) == alias]
        loose = [c for c, v in sorted(grid[head].items()) if label(v).lower() in {a.lower() for a in aliases}]
        columns.update({field: (exact or loose)[0]} if exact or loose else {})
    body = [grid[r] for r in sorted(grid) if r > head]
    if "issue_key" not in columns:
        for c in sorted({c for row in body for c in row}):
            first = [row[c].strip() for row in body if c in row][:10]
            if "issue_key" not in columns and sum(bool(re.fullmatch("[A-Z][A-Z0-9]+-[0-9]+", v)) for v in first) >= min(3, len(first)):
                columns["issue_key"] = c
    rows = [{f: row.get(c) for f, c in columns.items()} for row in body]
    return set(columns), [{**row, "issue_key": row["issue_key"].strip()} for row in rows if (row.get("issue_key") or "").strip()]


def expected(content: bytes | None) -> dict | None:
    """Some KPIs of a workbook whose sheets can all be read; None otherwise."""
    try:
        sheets = [(name.replace(config.NBSP, " ").lower(), cells) for _, name, cells in decode_sheets(content)]
    except _DAMAGED:
        return None
    if any(cells is None for _, cells in sheets):
        return None
    found = {role: next((rows_below_header(cells) for name, cells in sheets if fits(name)), None) for role, fits in ROLES.items()}
    if not found["worklog"]:
        return None
    hours = sum(number(r.get("hours")) or 0 for r in found["worklog"][1])
    if not (found["start"] and found["end"]):
        return {"mode": "kanban", "logged_hours": hours}
    fields, tickets = found["end"]
    done = lambda r: (r.get("status") or "").strip().lower() in config.DONE_STATUSES
    resolved = lambda r: r["resolved"] is not None if "resolved" in fields else bool((r["resolution"] or "").strip()) if "resolution" in fields else done(r)
    return {
        "mode": "scrum",
        "logged_hours": hours,
        "throughput": sum(map(resolved, tickets)),
        "wip": sum(not done(r) for r in tickets) if "status" in fields else 0,
        "no_estimate": sum(not number(r["original_estimate"]) for r in tickets) if "original_estimate" in fields else 0,
        "unplanned": len({r["issue_key"] for r in tickets} - {r["issue_key"] for r in found["start"][1]}),
        "no_worklog": len({r["issue_key"] for r in tickets} - {r["issue_key"] for r in found["worklog"][1]}),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_kpis_match_plain_python(spark, data_root, folder, tmp_path):
    base = f"{data_root}/{folder}"
    rows = {r["workbook_id"]: r for r in jobs.workbook_kpi_report(spark, base, str(tmp_path)).collect()}
    files = spark.read.parquet(f"{base}/workbook_files.parquet").collect()
    assert len(rows) == len(files)
    compared = 0
    for file in files:
        row, want = rows[file["workbook_id"]], expected(file["content"])
        if row["reason"] is not None:
            assert all(v is None for k, v in row.asDict().items() if k not in ("workbook_id", "reason"))
            assert want is None or row["reason"] != "unreadable"
        elif want:
            assert {k: row[k] for k in want} == want, file["file_name"]
            compared += 1
    assert compared > 0.8 * len(files)


def without_crc(content: bytes, part: str) -> bytes:
    """The workbook with wrong bytes in the middle of one of its parts."""
    with zipfile.ZipFile(io.BytesIO(content)) as file:
        info = file.getinfo(part)
    at = info.header_offset + 30 + len(part) + info.compress_size // 2
    return content[:at] + bytes(b ^ 0xFF for b in content[at : at + 8]) + content[at + 8 :]


def test_only_damage_to_a_needed_sheet_rejects_a_workbook(spark, data_root, tmp_path):
    file = next(
        f for f in spark.read.parquet(f"{data_root}/sf0.01/workbook_files.parquet").collect()
        if (expected(f["content"]) or {}).get("mode") == "scrum"
    )
    names = [name for _, name, _ in decode_sheets(file["content"])]
    rows = [(1, "a.xlsx", "5", file["content"]), (2, "a.xlsx", "x", b"no workbook"), (3, "a.xlsx", "5", None), (4, "a.doc", "5", None)]
    with zipfile.ZipFile(io.BytesIO(file["content"])) as book:
        parts = [n for n in book.namelist() if n.startswith("xl/worksheets/sheet")]
    rows += [(10 + k, "a.xlsx", "5", without_crc(file["content"], part)) for k, part in enumerate(parts)]
    spark.createDataFrame(rows, "workbook_id long, file_name string, capacity_input string, content binary").write.parquet(f"{tmp_path}/workbook_files.parquet")
    found = {r["workbook_id"]: r["reason"] for r in jobs.workbook_kpi_report(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert [found[k] for k in (1, 2, 3, 4)] == [None, "capacity", "unreadable", "extension"]
    needed = sum(any(fits(name.replace(config.NBSP, " ").lower()) for fits in ROLES.values()) for name in names)
    assert sorted(found[10 + k] or "" for k in range(len(parts))).count("unreadable") == needed


def test_each_sheet_row_is_decoded_into_one_row(spark):
    main, links = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {  # a workbook made up for the test, with two cells in one place
        "workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{links}"><sheets><sheet name="Tempo" r:id="a"/></sheets></workbook>',
        "_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="a" Target="s.xml"/></Relationships>',
        "s.xml": f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1"><v>1</v></c><c r="A1"><v>2</v></c><c><v>3</v></c></row>'
        '<row><c r="AB2"><v>4</v></c></row></sheetData></worksheet>',
    }
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as book:
        for name, text in parts.items():
            book.writestr(f"xl/{name}", text)
    files = spark.createDataFrame([(1, file.getvalue()), (2, None)], "upload_id long, content binary")
    found = {tuple(r)[:5]: r["cells"] for r in decode_uploads(files).collect()}
    assert found == {
        (1, False, 0, "Tempo", -1): {},
        (1, False, 0, "Tempo", 0): {0: "1", 1: "3"},
        (1, False, 0, "Tempo", 1): {27: "4"},
        (2, True, None, None, -1): {},
    }
