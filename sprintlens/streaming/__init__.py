"""Streaming jobs over arriving worklog rows."""
