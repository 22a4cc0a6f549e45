"""Fixed vocabularies of the issue-tracker exports.

Every value here must match the exports exactly; they are stated in their
natural order so a reader can compare them with an export at a glance.
"""

from __future__ import annotations

# Characters that count as white space when a cell is trimmed: the Unicode
# white-space set of Python's str.strip (tabs, line breaks, no-break space,
# the typographic spaces, ideographic space). Written as a regex class that
# both the JVM regex engine and RE2 understand.
WHITESPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same set as individual characters, for Spark's character-set trim.
WHITESPACE_CHARS = "".join(
    chr(c)
    for c in (
        0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
        0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
        0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    )
)

NBSP = "\u00a0"

# Sheet roles: canonical sheet name, name keywords, names to exclude.
SHEET_ROLES = (
    ("start", "Start", ("start", "début", "debut", "démarrage", "demarrage"), ("end", "fin")),
    ("end", "End Sprint", ("end", "fin", "sprint end", "end sprint"), ()),
    ("worklog", "Worklogs", ("worklog", "worklogs", "tempo"), ()),
)

# Header cells that mark the header line of a sheet (lower case).
HEADER_KEYWORDS = (
    "key", "summary", "status", "issue key", "hours",
    "project", "issue type", "priority", "assignee",
    "resolution", "reporter", "created", "resolved",
    "work date", "username", "full name",
)
HEADER_SCAN_ROWS = 20
HEADER_MIN_MATCHES = 3

# Canonical fields and the header labels that carry them, in preference order.
FIELD_ALIASES = (
    ("issue_key", ("Key", "Issue Key", "Issue_Key", "Clé", "Clé du ticket", "Ticket Key", "Issue ID")),
    ("hours", ("Hours", "Time Spent", "Heures")),
    ("work_date", ("Work date", "Date")),
    ("user_name", ("Full Name", "Username", "Assignee", "Author")),
    ("status", ("Status", "Issue Status")),
    ("issue_status", ("Issue Status", "Status")),
    ("resolved", ("Resolved", "Resolution Date")),
    ("resolution", ("Resolution",)),
    ("original_estimate", ("Issue Original Estimate", "Original Estimate", "Σ Original Estimate")),
    ("priority", ("Priority", "Priorité")),
    ("assignee", ("Assignee",)),
    ("issue_type", ("Issue Type", "Type")),
    ("summary", ("Summary", "Issue summary")),
)

# Optional End-sheet fields whose presence changes the metrics: flag -> field.
END_FIELD_FLAGS = {
    "has_resolved": "resolved",
    "has_resolution": "resolution",
    "has_status": "status",
    "has_estimate": "original_estimate",
    "has_priority": "priority",
}

# Shape of a ticket key when the key column has to be found by content.
KEY_PATTERN = r"^[A-Z][A-Z0-9]+-[0-9]+$"
KEY_SAMPLE_SIZE = 10
KEY_MIN_MATCHES = 3

# Project prefix of a ticket key.
PROJECT_PATTERN = r"^([A-Z][A-Z0-9]*)-"

# Statuses (lower case, trimmed) that mean a ticket is finished.
DONE_STATUSES = ("closed", "customer pending", "released", "canceled", "done")

# Text accepted as a number: anything else reads as 0 (or null for estimates).
NUMBER_PATTERN = r"^[-+.0-9eE]+$"
# A capacity must be a plain decimal number; a decimal comma is invalid.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Date-time layouts found in exports, tried in order (no time zone), each with a
# loose shape test so the parser only sees text that can be of that layout.
DATETIME_PATTERNS = ("yyyy-MM-dd HH:mm:ss", "dd/MMM/yy h:mm a", "M/d/yyyy HH:mm")
DATETIME_SHAPES = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$",
    r"^[0-9]{1,2}/[A-Za-z]{3}/[0-9]{2} [0-9]{1,2}:[0-9]{2} [AaPp][Mm]$",
    r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$",
)

# Cell texts that mean a missing value, exactly as written.
MISSING_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Accepted workbook extensions (compared in lower case).
WORKBOOK_EXTENSIONS = ("xlsx", "xls")

HOURS_PER_DAY = 8
SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# Priority sort scales. Scale A orders resolution lists, scale B the
# project/priority effort table. Unknown priorities rank 99.
PRIORITY_SCALE_A = ("highest", "high", "medium", "low", "lowest")
PRIORITY_SCALE_B = ("blocker", "critical", "high", "medium", "low", "minor", "trivial")
PRIORITY_UNKNOWN_RANK = 99
UNKNOWN_PRIORITY = "Unknown"

# Order of the long-form summary on the report page.
SUMMARY_KPIS = (
    "capacity_days", "logged_days", "utilization_pct", "throughput",
    "wip", "no_estimate", "no_worklog", "avg_resolution_days",
)

HISTORY_LENGTH = 5
