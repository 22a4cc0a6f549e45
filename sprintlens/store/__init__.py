"""Saved reports and end-to-end jobs."""
