"""Delivery KPIs for issue-tracker and time-log exports, computed with Spark.

Teams upload workbooks exported after each Scrum sprint or Kanban period.
This library discovers each workbook's layout, cleans its sheets into
canonical tables and computes capacity use, throughput, work in progress,
unplanned work, resolution time and effort by project, priority and person,
for any number of uploads in one Spark job.
"""

from sprintlens.plans.dataset import ReportData
from sprintlens.sources.tables import ExportTables

__all__ = ["ExportTables", "ReportData"]
