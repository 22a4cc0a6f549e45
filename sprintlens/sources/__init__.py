"""Inputs: the export tables and workbook files."""

from sprintlens.sources.tables import SCHEMAS, ExportTables, read_table

__all__ = ["SCHEMAS", "ExportTables", "read_table"]
