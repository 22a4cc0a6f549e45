"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never cross into Python.
"""

from sprintlens.functions.columns import (
    clean_text,
    days_between,
    display_date,
    display_text,
    hours_to_days,
    is_done,
    label_text,
    lower_label,
    priority_rank,
    project_of,
    round_even,
    safe_pct,
    to_datetime,
    to_number,
    to_number_or_null,
)

__all__ = [
    "clean_text",
    "days_between",
    "display_date",
    "display_text",
    "hours_to_days",
    "is_done",
    "label_text",
    "lower_label",
    "priority_rank",
    "project_of",
    "round_even",
    "safe_pct",
    "to_datetime",
    "to_number",
    "to_number_or_null",
]
