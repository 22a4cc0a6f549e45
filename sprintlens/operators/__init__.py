"""Metric operators: each takes a ``ReportData`` and returns a lazy DataFrame."""
