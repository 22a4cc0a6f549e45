"""Workbook decoding: a hand-made .xlsx with every cell kind, and broken files."""

from __future__ import annotations

import io
import zipfile

from sprintlens.sources.workbooks import decode_workbook, scan_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _xlsx(date1904: bool = False, compression: int = zipfile.ZIP_STORED, first_text: str = "0", inline: str = "") -> bytes:
    """A two-sheet workbook (made up for the test): shared and inline strings,
    a number, a boolean, a date-formatted serial, a formula with a cached value,
    and an empty second sheet whose name has a no-break space."""
    buf = io.BytesIO()
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    with zipfile.ZipFile(buf, "w", compression) as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>'
            '<sheet name="Worklogs" sheetId="1" r:id="rId1"/><sheet name="End Sprint" sheetId="2" r:id="rId2"/>'
            "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        )
        z.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{MAIN}"><si><t>Issue Key</t></si><si><r><t>AB</t></r><r><t>-1</t></r></si></sst>',
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="2"/></cellXfs></styleSheet>',
        )
        z.writestr(
            "xl/worksheets/sheet1.xml",
            f'<worksheet xmlns="{MAIN}"><sheetData>'
            f'<row r="1"><c r="A1" t="s"><v>{first_text}</v></c><c r="B1" t="inlineStr"><is><t>Hours</t></is></c>'
            '<c r="C1" t="inlineStr"><is><t>Work date</t></is></c></row>'
            '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="B3"><v>1.75</v></c><c r="C3" s="1"><v>45357.5</v></c>'
            '<c r="D3" t="b"><v>1</v></c><c r="E3" s="2"><f>B3*2</f><v>3.5</v></c><c r="F3"><v>8</v></c>'
            f'<c r="G3" t="inlineStr"><is><t>{inline}</t></is></c></row>'
            "</sheetData></worksheet>",
        )
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')
    return buf.getvalue()


def test_decode_every_cell_kind():
    rows = list(decode_workbook("file:/x/team_sprint.XLSX", _xlsx()))
    cells = {(r[2], r[4], r[5]): r[6] for r in rows if r[4] is not None and r[4] >= 0}
    assert {r[1] for r in rows} == {"ok"}
    assert cells[(0, 0, 0)] == "Issue Key"
    assert cells[(0, 0, 1)] == "Hours"
    assert cells[(0, 2, 0)] == "AB-1"
    assert cells[(0, 2, 1)] == "1.75"
    assert cells[(0, 2, 2)] == "2024-03-06 12:00:00"
    assert cells[(0, 2, 3)] == "TRUE"
    assert cells[(0, 2, 4)] == "3.5"
    assert cells[(0, 2, 5)] == "8"
    assert (0, 2, 6) not in cells  # empty text is no cell
    markers = [(r[2], r[3]) for r in rows if r[4] == -1]
    assert markers == [(0, "Worklogs"), (1, "End Sprint")]


def test_1904_date_system():
    rows = list(decode_workbook("a.xlsx", _xlsx(date1904=True)))
    cells = {(r[2], r[4], r[5]): r[6] for r in rows if r[4] is not None and r[4] >= 0}
    assert cells[(0, 2, 2)] == "2028-03-07 12:00:00"


def test_rejects_other_and_broken_files():
    assert list(decode_workbook("a.csv", b"x,y")) == [("a.csv", "unsupported", None, None, None, None, None)]
    assert list(decode_workbook("a.xlsx.bak", _xlsx()))[0][1] == "unsupported"
    # Deliberately corrupted bytes, made up for the test.
    assert list(decode_workbook("b.xlsx", b"PK\x03\x04 not a zip"))[0][1] == "unreadable"
    assert list(decode_workbook("c.xlsx", b""))[0][1] == "unreadable"
    whole = _xlsx(compression=zipfile.ZIP_DEFLATED)
    for at in range(40, len(whole), 97):
        damaged = whole[:at] + b"\xff" * 8 + whole[at + 8 :]
        assert {r[1] for r in decode_workbook("d.xlsx", damaged)} in ({"ok"}, {"unreadable"})
    assert list(decode_workbook("e.xlsx", _xlsx(first_text="7")))[0][1] == "unreadable"  # no such shared string


def test_missing_value_texts_are_no_cells():
    rows = list(decode_workbook("a.xlsx", _xlsx(inline="None")))
    assert "None" not in {r[6] for r in rows}
    assert "none" in {r[6] for r in decode_workbook("a.xlsx", _xlsx(inline="none"))}


def test_scan_on_spark(spark, tmp_path):
    (tmp_path / "one.xlsx").write_bytes(_xlsx())
    (tmp_path / "two.Xlsx").write_bytes(_xlsx())
    (tmp_path / "three.ods").write_bytes(b"not a workbook")
    rows = scan_workbooks(spark, str(tmp_path)).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"].rsplit("/", 1)[-1], []).append(r)
    assert len(by_file["one.xlsx"]) == len(by_file["two.Xlsx"]) == 11
    assert [r["status"] for r in by_file["three.ods"]] == ["unsupported"]
