"""Decode uploaded ``.xlsx`` workbooks into long cell rows, on the executors.

Files are listed with Spark's ``binaryFile`` source; each file is one row and
is decoded where it lands by ``mapInArrow`` (a workbook is a zip archive and
cannot be split, so parallelism is per file). Decoding uses only the Python
standard library: the zip container, the sheet list, shared and inline
strings, cached formula values, date formats and the 1900/1904 date systems.

Output rows, one per non-empty cell plus one marker row per sheet
(``row_idx = -1``) so that empty sheets are still listed:

    source_file, status, sheet_idx, sheet_name, row_idx, col_idx, value

``status`` is ``ok`` for decoded cells, ``unsupported`` for a file whose
extension is not ``.xlsx`` (in any case) and ``unreadable`` for a file that
is not a valid workbook; those files give one row with null positions. Texts that
stand for a missing value (``config.MISSING_TEXTS``) are no cells.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cached_property, lru_cache
from itertools import accumulate
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sprintlens import config

CELL_SCHEMA = (
    "source_file string, status string, sheet_idx int, sheet_name string, row_idx int, col_idx int, value string"
)

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]
_R_ID = "{%s}id" % _NS["r"]

# Built-in number formats that show dates or times (ECMA-376 part 1, 18.8.30).
_BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_DATE_TOKENS = re.compile(r"[dmyhs]", re.IGNORECASE)
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')


# What reading a damaged, truncated or encrypted archive, or one with wrong references, raises.
_DAMAGED = (
    zipfile.BadZipFile, zlib.error, EOFError, RuntimeError, ET.ParseError,
    LookupError, ValueError, TypeError, AttributeError, OverflowError,
)


@lru_cache(maxsize=20_000)
def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    idx = 0
    for ch in letters.upper():
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _row_index(ref: str) -> int:
    return int("".join(ch for ch in ref if ch.isdigit())) - 1


def _position(ref: str) -> tuple[int, int]:
    """Row and column of a reference such as ``AB12``."""
    letters = ref.rstrip("0123456789")
    return int(ref[len(letters) :]) - 1 if letters.isalpha() else _row_index(ref), _column_index(letters)


def _is_date_format(code: str) -> bool:
    return bool(_DATE_TOKENS.search(_QUOTED.sub("", code)))


def _serial_to_text(serial: float, date1904: bool) -> str:
    epoch = datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30)
    stamp = epoch + timedelta(days=serial)
    stamp = stamp.replace(microsecond=0) if stamp.microsecond < 500000 else (stamp + timedelta(seconds=1)).replace(microsecond=0)
    return stamp.strftime("%Y-%m-%d %H:%M:%S")


def _number_text(raw: str) -> str:
    value = float(raw)
    return str(int(value)) if value.is_integer() else format(Decimal(repr(value)), "f")


def _text_of(node: ET.Element | None) -> str:
    if node is None:
        return ""
    runs = [t for run in node.findall(_M + "r") for t in run.findall(_M + "t")]
    return "".join([t.text or "" for t in node.findall(_M + "t") + runs])


class _Workbook:
    """An opened workbook. Its parts are read when a sheet needs them, so that damage to one harms no other."""

    def __init__(self, data: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(data))
        book = ET.fromstring(self.zip.read("xl/workbook.xml"))
        pr = book.find("m:workbookPr", _NS)
        self.date1904 = pr is not None and pr.get("date1904") in ("1", "true")
        rels = ET.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        self.targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
        self.sheets = [(sheet.get("name"), sheet.get(_R_ID)) for sheet in book.find("m:sheets", _NS).findall("m:sheet", _NS)]

    @cached_property
    def shared(self) -> list[str]:
        if "xl/sharedStrings.xml" not in self.zip.namelist():
            return []
        return [_text_of(si) for si in ET.fromstring(self.zip.read("xl/sharedStrings.xml")).findall("m:si", _NS)]

    @cached_property
    def date_styles(self) -> set[int]:
        if "xl/styles.xml" not in self.zip.namelist():
            return set()
        styles = ET.fromstring(self.zip.read("xl/styles.xml"))
        custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in styles.findall("m:numFmts/m:numFmt", _NS)}
        xfs = styles.find("m:cellXfs", _NS)
        formats = [int(xf.get("numFmtId", "0")) for xf in (xfs if xfs is not None else ())]
        return {i for i, f in enumerate(formats) if f in _BUILTIN_DATE_FORMATS or _is_date_format(custom.get(f, ""))}

    def _value(self, cell: ET.Element) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            return _text_of(cell.find(_M + "is"))
        v = cell.find(_M + "v")
        if v is None or v.text is None:
            return None
        if kind == "s":
            return self.shared[int(v.text)]
        if kind == "b":
            return "TRUE" if v.text == "1" else "FALSE"
        if kind == "d":
            return datetime.fromisoformat(v.text).strftime("%Y-%m-%d %H:%M:%S")
        if kind in ("str", "e"):
            return v.text
        style = int(cell.get("s", "0"))
        return _serial_to_text(float(v.text), self.date1904) if style and style in self.date_styles else _number_text(v.text)

    def cells(self, rel_id: str) -> Iterator[tuple[int, int, str]]:
        """(row, column, text) of each filled cell. Cells and rows without a reference follow the one before."""
        target = self.targets[rel_id].lstrip("/")
        row = -1
        with self.zip.open(target if target.startswith("xl/") else f"xl/{target}") as stream:
            for _, el in ET.iterparse(stream):
                if el.tag != _M + "row":
                    continue
                row, col = int(el.get("r", row + 2)) - 1, -1
                for cell in el.iterfind(_M + "c"):
                    ref = cell.get("r")
                    at, col = _position(ref) if ref else (row, col + 1)
                    value = self._value(cell)
                    if value is not None and value not in config.MISSING_TEXTS:
                        yield at, col, value
                el.clear()


def decode_sheets(data: bytes | None) -> Iterator[tuple[int, str, list[tuple[int, int, str]] | None]]:
    """(position, name, cells) of each sheet; no cells at all, not even a list, if it can't be read in full.

    Raises one of ``_DAMAGED`` for what is no workbook."""
    book = _Workbook(data or b"")
    for position, (name, rel_id) in enumerate(book.sheets):
        try:
            cells = list(book.cells(rel_id))
        except _DAMAGED:
            cells = None
        yield position, name, cells


def decode_workbook(source: str, data: bytes) -> Iterator[tuple]:
    """Cell rows of one file (see the module docstring for the columns)."""
    if not source.lower().endswith(".xlsx"):
        yield (source, "unsupported", None, None, None, None, None)
        return
    try:
        sheets = list(decode_sheets(data))
    except _DAMAGED:
        sheets = [(0, "", None)]
    if any(cells is None for _, _, cells in sheets):
        yield (source, "unreadable", None, None, None, None, None)
        return
    for position, name, cells in sheets:
        yield (source, "ok", position, name, -1, None, None)
        yield from ((source, "ok", position, name, *cell) for cell in cells)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["source_file", "status", "sheet_idx", "sheet_name", "row_idx", "col_idx", "value"]
    types = [pa.string(), pa.string(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.string()]
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            rows = list(decode_workbook(path.as_py(), content.as_py() or b""))
            columns = list(zip(*rows)) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(col), type=t) for col, t in zip(columns, types)], names=names
            )


def decode_files(files: DataFrame) -> DataFrame:
    """Decode files given as rows of ``path`` and ``content`` into cell rows; null content is unreadable."""
    return files.mapInArrow(_decode_batches, CELL_SCHEMA)


SHEET_ROWS = "upload_id long, damaged boolean, sheet_idx int, sheet_name string, row_idx int, cells map<int, string>"


def _sheet_rows(upload: int, content: bytes | None) -> Iterator[tuple]:
    """Rows of ``SHEET_ROWS`` of one workbook. Of two cells in one place, the first counts."""
    try:
        for position, name, cells in decode_sheets(content):
            yield upload, cells is None, position, name, -1, {}
            rows: dict[int, dict[int, str]] = {}
            for row, col, value in cells or ():
                rows.setdefault(row, {}).setdefault(col, value)
            for row, filled in rows.items():
                yield upload, False, position, name, row, filled
    except _DAMAGED:
        yield upload, True, None, None, -1, {}


def _decode_sheet_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {"upload_id": pa.int64(), "damaged": pa.bool_(), "sheet_idx": pa.int32(), "sheet_name": pa.string(), "row_idx": pa.int32()}
    for batch in batches:
        for upload, content in zip(batch["upload_id"].to_pylist(), batch["content"]):
            *columns, filled = list(zip(*_sheet_rows(upload, content.as_py()))) or [()] * (len(types) + 1)
            ends = pa.array([0, *accumulate(map(len, filled))], pa.int32())
            keys, values = pa.array([k for f in filled for k in f], pa.int32()), pa.array([v for f in filled for v in f.values()], pa.string())
            arrays = [pa.array(c, t) for c, t in zip(columns, types.values())]
            yield pa.RecordBatch.from_arrays([*arrays, pa.MapArray.from_arrays(ends, keys, values)], names=[*types, "cells"])


def decode_uploads(files: DataFrame) -> DataFrame:
    """The rows of workbooks given as ``upload_id`` and ``content``, whatever their names: each row's filled cells by column.

    Each sheet also has a row with ``row_idx`` -1, which tells whether it is damaged; what
    is no workbook has only one such row, without a sheet. Decoding a file takes far longer than
    moving it, so the files are dealt out evenly first.
    """
    return files.select("upload_id", "content").repartition("upload_id").mapInArrow(_decode_sheet_batches, SHEET_ROWS)


def scan_workbooks(spark: SparkSession, location: str, glob: str = "*") -> DataFrame:
    """Decode every file under ``location`` (recursively, matching ``glob``) into cell rows."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(location)
        .select("path", "content")
    )
    # binaryFile packs whole files into scan partitions up to
    # spark.sql.files.maxPartitionBytes, which bounds the bytes a task holds;
    # the files are decoded where they are read, without a shuffle.
    return decode_files(files)
