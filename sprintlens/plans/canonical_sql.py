"""The layout discovery and canonical tables restated as plain SQL (DuckDB
dialect), over views named like the five export tables.

It is an independent second statement of the same rules, used by the tests
to check the Spark plans. ``CANONICAL_CTES`` ends inside a WITH clause, so a
query appends its final SELECT to it.
"""

from __future__ import annotations

from sprintlens import config

W = config.WHITESPACE_CLASS


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{W}+|{W}+$', '', 'g')"


def _clean(expr: str) -> str:
    return f"nullif({_strip(expr)}, '')"


def _number(expr: str) -> str:
    t = _strip(expr)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{config.NUMBER_PATTERN[1:-1]}') "
        f"AND isfinite(try_cast({t} AS DOUBLE)) THEN try_cast({t} AS DOUBLE) END)"
    )


def _datetime(expr: str) -> str:
    t = _strip(expr)
    return (
        f"coalesce(try_strptime({t}, '%Y-%m-%d %H:%M:%S'), try_strptime({t}, '%d/%b/%y %I:%M %p'), "
        f"try_strptime({t}, '%m/%d/%Y %H:%M'))"
    )


def _done(expr: str) -> str:
    statuses = ", ".join(f"'{s}'" for s in config.DONE_STATUSES)
    return f"coalesce(lower({_strip(expr)}) IN ({statuses}), false)"


def _project(expr: str) -> str:
    return f"nullif(regexp_extract({expr}, '{config.PROJECT_PATTERN}', 1), '')"


def _role_selects() -> str:
    parts = []
    for role, canonical, keywords, excluded in config.SHEET_ROLES:
        kw = " OR ".join(f"contains(norm, '{k}')" for k in keywords)
        ex = " OR ".join(f"contains(norm, '{e}')" for e in excluded) or "false"
        target = canonical.lower()
        parts.append(
            f"SELECT upload_id, '{role}' AS role, idx, name, CASE "
            f"WHEN name = '{canonical}' THEN 1 WHEN norm = '{target}' THEN 2 "
            f"WHEN replace(norm, ' ', '') = '{target.replace(' ', '')}' THEN 3 "
            f"WHEN ({kw}) AND NOT ({ex}) THEN 4 END AS tier FROM sheets"
        )
    return " UNION ALL ".join(parts)


def _alias_values() -> str:
    rows = [
        f"('{field}', '{alias}', {pref})"
        for field, aliases in config.FIELD_ALIASES
        for pref, alias in enumerate(aliases)
    ]
    return ", ".join(rows)


_KEYWORDS = ", ".join(f"'{k}'" for k in config.HEADER_KEYWORDS)
_ROLES = ", ".join(f"('{r}')" for r, *_ in config.SHEET_ROLES)

CANONICAL_CTES = f"""
WITH
sheets AS (
  SELECT upload_id, idx - 1 AS idx, name, lower({_strip("replace(name, chr(160), ' ')")}) AS norm
  FROM (SELECT upload_id, unnest(sheet_names) AS name, generate_subscripts(sheet_names, 1) AS idx FROM report_uploads)
),
role_tiers AS ({_role_selects()}),
role_pick AS (
  SELECT upload_id, role, idx AS sheet_idx, name AS sheet_name, tier FROM (
    SELECT *, row_number() OVER (PARTITION BY upload_id, role ORDER BY tier, idx) AS rn
    FROM role_tiers WHERE tier IS NOT NULL) WHERE rn = 1
),
roles AS (SELECT * FROM (VALUES {_ROLES}) v(role)),
sheet_roles AS (
  SELECT u.upload_id, r.role, p.sheet_idx, p.sheet_name, p.tier
  FROM report_uploads u CROSS JOIN roles r
  LEFT JOIN role_pick p ON p.upload_id = u.upload_id AND p.role = r.role
),
modes AS (
  SELECT upload_id,
    CASE WHEN count(*) FILTER (WHERE role IN ('start', 'end') AND sheet_idx IS NOT NULL) = 2 THEN 'scrum' ELSE 'kanban' END AS mode,
    count(*) FILTER (WHERE role = 'worklog' AND sheet_idx IS NOT NULL) > 0 AS has_worklog_sheet
  FROM sheet_roles GROUP BY upload_id
),
scored AS (
  SELECT DISTINCT upload_id, sheet_idx, sheet_name, row_idx, cells,
    len(list_filter(cells, lambda c: lower({_strip("replace(c, chr(160), ' ')")}) IN ({_KEYWORDS}))) AS score
  FROM sheet_head_rows
),
header_rows AS (
  SELECT upload_id, sheet_idx, any_value(sheet_name) AS sheet_name,
    coalesce(min(row_idx) FILTER (WHERE row_idx < {config.HEADER_SCAN_ROWS} AND score >= {config.HEADER_MIN_MATCHES}), 0) AS header_row
  FROM scored GROUP BY upload_id, sheet_idx
),
header_cells AS (
  SELECT h.upload_id, h.sheet_idx, h.sheet_name, h.header_row, coalesce(s.cells, []::VARCHAR[]) AS header_cells
  FROM header_rows h LEFT JOIN (SELECT DISTINCT upload_id, sheet_idx, row_idx, cells FROM sheet_head_rows) s
    ON s.upload_id = h.upload_id AND s.sheet_idx = h.sheet_idx AND s.row_idx = h.header_row
),
labels AS (
  SELECT r.upload_id, r.role, c.col_idx - 1 AS col_idx, {_strip("replace(c.raw, chr(160), ' ')")} AS label
  FROM sheet_roles r JOIN header_cells h ON h.upload_id = r.upload_id AND h.sheet_idx = r.sheet_idx,
  LATERAL (SELECT unnest(h.header_cells) AS raw, generate_subscripts(h.header_cells, 1) AS col_idx) c
  WHERE c.raw IS NOT NULL
),
aliases AS (SELECT * FROM (VALUES {_alias_values()}) v(field, alias, pref)),
resolve_pairs AS (
  SELECT l.upload_id, l.role, a.field, l.col_idx, l.label,
    CASE WHEN l.label = a.alias THEN 1 ELSE 2 END AS tier,
    CASE WHEN l.label = a.alias THEN a.pref ELSE l.col_idx END AS k1,
    CASE WHEN l.label = a.alias THEN l.col_idx ELSE a.pref END AS k2
  FROM labels l JOIN aliases a ON lower(l.label) = lower(a.alias)
),
resolve_columns AS (
  SELECT upload_id, role, field, col_idx, label FROM (
    SELECT *, row_number() OVER (PARTITION BY upload_id, role, field ORDER BY tier, k1, k2) AS rn FROM resolve_pairs
  ) WHERE rn = 1
),
unknown_labels AS (
  SELECT upload_id, role, min(col_idx) AS unknown_idx FROM labels l
  WHERE label <> '' AND NOT EXISTS (SELECT 1 FROM aliases a WHERE lower(a.alias) = lower(l.label))
  GROUP BY upload_id, role
),
bodies AS (
  SELECT upload_id, 'start' AS role, row_no, issue_key FROM start_issues WHERE issue_key IS NOT NULL
  UNION ALL SELECT upload_id, 'end', row_no, issue_key FROM end_issues WHERE issue_key IS NOT NULL
  UNION ALL SELECT upload_id, 'worklog', row_no, issue_key FROM worklog_entries WHERE issue_key IS NOT NULL
),
key_content AS (
  SELECT upload_id, role, count(*) AS n,
    count(*) FILTER (WHERE regexp_full_match(coalesce({_clean("issue_key")}, ''), '{config.KEY_PATTERN[1:-1]}')) AS hits
  FROM (SELECT *, row_number() OVER (PARTITION BY upload_id, role ORDER BY row_no) AS rn FROM bodies)
  WHERE rn <= {config.KEY_SAMPLE_SIZE} GROUP BY upload_id, role
),
detect_key_column AS (
  SELECT r.upload_id, r.role,
    CASE WHEN k.col_idx IS NOT NULL THEN 'label'
         WHEN u.unknown_idx IS NOT NULL AND c.n > 0 AND c.hits >= least({config.KEY_MIN_MATCHES}, c.n) THEN 'content'
         ELSE 'none' END AS method,
    CAST(CASE WHEN k.col_idx IS NOT NULL THEN k.col_idx
         WHEN u.unknown_idx IS NOT NULL AND c.n > 0 AND c.hits >= least({config.KEY_MIN_MATCHES}, c.n) THEN u.unknown_idx END AS INTEGER) AS col_idx
  FROM sheet_roles r
  LEFT JOIN resolve_columns k ON k.upload_id = r.upload_id AND k.role = r.role AND k.field = 'issue_key'
  LEFT JOIN unknown_labels u ON u.upload_id = r.upload_id AND u.role = r.role
  LEFT JOIN key_content c ON c.upload_id = r.upload_id AND c.role = r.role
  WHERE r.sheet_idx IS NOT NULL
),
classified AS (
  SELECT u.upload_id, u.team, u.file_name, u.uploaded_at, m.mode, m.has_worklog_sheet,
    CASE WHEN regexp_full_match({_clean("u.capacity_input")}, '{config.DECIMAL_PATTERN[1:-1]}')
         THEN try_cast({_clean("u.capacity_input")} AS DOUBLE) END AS cap,
    (SELECT min(method) FILTER (WHERE role = 'start') FROM detect_key_column d WHERE d.upload_id = u.upload_id) AS start_key,
    (SELECT min(method) FILTER (WHERE role = 'end') FROM detect_key_column d WHERE d.upload_id = u.upload_id) AS end_key,
    (SELECT min(method) FILTER (WHERE role = 'worklog') FROM detect_key_column d WHERE d.upload_id = u.upload_id) AS worklog_key
  FROM report_uploads u JOIN modes m USING (upload_id)
),
uploads AS (
  SELECT upload_id, team, file_name, uploaded_at, mode, cap,
    CASE
      WHEN NOT regexp_matches(lower(file_name), '\\.(xlsx|xls)$') THEN 'extension'
      WHEN cap IS NULL OR cap <= 0 THEN 'capacity'
      WHEN NOT has_worklog_sheet THEN 'no_worklog_sheet'
      WHEN coalesce(CASE WHEN mode = 'scrum' THEN end_key ELSE worklog_key END, 'none') = 'none'
        OR (mode = 'scrum' AND coalesce(start_key, 'none') = 'none') THEN 'no_key_column'
    END AS reason
  FROM classified
),
accepted AS (
  SELECT upload_id, team, file_name, uploaded_at, mode, cap AS capacity_days, cap * 8 AS capacity_hours
  FROM uploads WHERE reason IS NULL
),
end_flags AS (
  SELECT upload_id,
    bool_or(field = 'resolved') AS has_resolved, bool_or(field = 'resolution') AS has_resolution,
    bool_or(field = 'status') AS has_status, bool_or(field = 'original_estimate') AS has_estimate,
    bool_or(field = 'priority') AS has_priority
  FROM resolve_columns WHERE role = 'end' GROUP BY upload_id
),
worklogs AS (
  SELECT upload_id, row_no, {_clean("issue_key")} AS issue_key, {_project(_clean("issue_key"))} AS project,
    coalesce({_number("hours")}, 0.0) AS hours, {_datetime("work_date")} AS work_date,
    {_clean("full_name")} AS user_name, {_clean("issue_status")} AS issue_status, {_clean("issue_type")} AS issue_type,
    {_number("issue_original_estimate")} AS original_estimate
  FROM worklog_entries WHERE upload_id IN (SELECT upload_id FROM accepted) AND {_clean("issue_key")} IS NOT NULL
),
end_rows AS (
  SELECT e.upload_id, e.row_no, {_clean("e.issue_key")} AS issue_key, {_project(_clean("e.issue_key"))} AS project,
    e.summary, {_clean("e.status")} AS status, {_done("e.status")} AS done, {_clean("e.assignee")} AS assignee,
    {_clean("e.issue_type")} AS issue_type, {_clean("e.priority")} AS priority,
    {_number("e.original_estimate")} AS original_estimate, e.resolved AS resolved_raw, {_datetime("e.resolved")} AS resolved_at,
    e.resolution, coalesce(f.has_resolved, false) AS has_resolved, coalesce(f.has_resolution, false) AS has_resolution,
    coalesce(f.has_status, false) AS has_status, coalesce(f.has_estimate, false) AS has_estimate,
    coalesce(f.has_priority, false) AS has_priority
  FROM end_issues e LEFT JOIN end_flags f USING (upload_id)
  WHERE e.upload_id IN (SELECT upload_id FROM accepted WHERE mode = 'scrum') AND {_clean("e.issue_key")} IS NOT NULL
),
start_rows AS (
  SELECT upload_id, row_no, {_clean("issue_key")} AS issue_key, summary, {_clean("status")} AS status,
    {_clean("assignee")} AS assignee, {_number("original_estimate")} AS original_estimate
  FROM start_issues
  WHERE upload_id IN (SELECT upload_id FROM accepted WHERE mode = 'scrum') AND {_clean("issue_key")} IS NOT NULL
),
latest_state AS (
  SELECT upload_id, issue_key, row_no, project, issue_status, {_done("issue_status")} AS done, issue_type,
    original_estimate, work_date, user_name FROM (
    SELECT w.*, row_number() OVER (PARTITION BY upload_id, issue_key
      ORDER BY work_date IS NOT NULL DESC, work_date DESC, row_no DESC) AS rn
    FROM worklogs w WHERE upload_id IN (SELECT upload_id FROM accepted WHERE mode = 'kanban')
  ) WHERE rn = 1
),
tickets AS (
  SELECT upload_id, 'scrum' AS mode, row_no, issue_key, status, done, assignee, issue_type, priority,
    original_estimate, resolved_raw, resolution, has_resolved, has_resolution, has_status, has_estimate FROM end_rows
  UNION ALL
  SELECT upload_id, 'kanban', row_no, issue_key, issue_status, done, NULL, issue_type, NULL,
    original_estimate, NULL, NULL, false, false, true, true FROM latest_state
),
ticket_counts AS (
  SELECT a.upload_id, a.mode,
    count(t.upload_id) FILTER (WHERE CASE WHEN t.has_resolved THEN t.resolved_raw IS NOT NULL
      WHEN t.has_resolution THEN {_clean("t.resolution")} IS NOT NULL WHEN t.has_status THEN t.done ELSE false END) AS throughput,
    count(t.upload_id) FILTER (WHERE t.has_status AND NOT t.done) AS wip,
    count(t.upload_id) FILTER (WHERE t.has_estimate AND coalesce(t.original_estimate = 0, true)) AS no_estimate
  FROM accepted a LEFT JOIN tickets t USING (upload_id) GROUP BY a.upload_id, a.mode
)
"""
