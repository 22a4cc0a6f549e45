"""Plans shared by every report: layout discovery and canonical tables."""

from sprintlens.plans.dataset import ReportData

__all__ = ["ReportData"]
