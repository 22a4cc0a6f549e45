"""SQL statements (DuckDB dialect) that state what the metric operators return.

Each constant is named for the result it computes and runs over views named
like the five export tables. They are a second, independent statement of the
rules, used by the tests to check the Spark plans.
"""

from __future__ import annotations

from sprintlens import config
from sprintlens.plans.canonical_sql import CANONICAL_CTES, _clean, _datetime, _number, _project

_DETAIL = "upload_id, row_no, issue_key, status, assignee, issue_type, priority"
_RANK_A = " ".join(f"WHEN '{p}' THEN {i}" for i, p in enumerate(config.PRIORITY_SCALE_A))
_RANK_B = " ".join(f"WHEN '{p}' THEN {i}" for i, p in enumerate(config.PRIORITY_SCALE_B))


def _q(body: str) -> str:
    return CANONICAL_CTES + body


SHEET_ROLES_SQL = _q("SELECT upload_id, role, CAST(sheet_idx AS INTEGER) AS sheet_idx, sheet_name, tier FROM sheet_roles")
DETECT_MODE_SQL = _q("SELECT upload_id, mode, has_worklog_sheet FROM modes")
HEADER_ROWS_SQL = _q("SELECT upload_id, sheet_idx, sheet_name, header_row, header_cells FROM header_cells")
RESOLVE_COLUMNS_SQL = _q("SELECT upload_id, role, field, CAST(col_idx AS INTEGER) AS col_idx, label FROM resolve_columns")
DETECT_KEY_COLUMN_SQL = _q("SELECT upload_id, role, method, col_idx FROM detect_key_column")
REJECTED_UPLOADS_SQL = _q("SELECT upload_id, file_name, reason FROM uploads WHERE reason IS NOT NULL")
UPLOAD_CAPACITY_SQL = _q("SELECT upload_id, team, uploaded_at, mode, capacity_days, capacity_hours FROM accepted")
CANONICAL_WORKLOGS_SQL = _q(
    "SELECT upload_id, row_no, issue_key, project, hours, work_date, user_name, issue_status, issue_type, "
    "original_estimate FROM worklogs"
)
CANONICAL_END_ISSUES_SQL = _q(
    "SELECT upload_id, row_no, issue_key, project, summary, status, done, assignee, issue_type, priority, "
    "original_estimate, resolved_raw, resolved_at, resolution, has_resolved, has_resolution, has_status, "
    "has_estimate, has_priority FROM end_rows"
)
CANONICAL_START_ISSUES_SQL = _q(
    "SELECT upload_id, row_no, issue_key, summary, status, assignee, original_estimate FROM start_rows"
)
LATEST_TICKET_STATE_SQL = _q(
    "SELECT upload_id, issue_key, row_no, project, issue_status, done, issue_type, original_estimate, work_date, "
    "user_name FROM latest_state"
)
THROUGHPUT_SQL = _q("SELECT upload_id, mode, throughput FROM ticket_counts")
WIP_SQL = _q("SELECT upload_id, mode, wip FROM ticket_counts")
NO_ESTIMATE_SQL = _q("SELECT upload_id, mode, no_estimate FROM ticket_counts")
WIP_TICKETS_SQL = _q(f"SELECT {_DETAIL} FROM tickets WHERE has_status AND NOT done")
NO_ESTIMATE_TICKETS_SQL = _q(
    f"SELECT {_DETAIL} FROM tickets WHERE has_estimate AND coalesce(original_estimate = 0, true)"
)
UNPLANNED_TICKETS_SQL = _q(
    f"SELECT {_DETAIL} FROM end_rows e WHERE NOT EXISTS "
    "(SELECT 1 FROM start_rows s WHERE s.upload_id = e.upload_id AND s.issue_key = e.issue_key)"
)
UNPLANNED_SQL = _q(
    "SELECT a.upload_id, count(DISTINCT e.issue_key) AS unplanned, count(e.issue_key) AS unplanned_rows "
    "FROM accepted a LEFT JOIN end_rows e ON e.upload_id = a.upload_id AND NOT EXISTS "
    "(SELECT 1 FROM start_rows s WHERE s.upload_id = e.upload_id AND s.issue_key = e.issue_key) "
    "WHERE a.mode = 'scrum' GROUP BY a.upload_id"
)
NO_WORKLOG_TICKETS_SQL = _q(
    f"SELECT {_DETAIL} FROM end_rows e WHERE NOT EXISTS "
    "(SELECT 1 FROM worklogs w WHERE w.upload_id = e.upload_id AND w.issue_key = e.issue_key)"
)
NO_WORKLOG_SQL = _q(
    "SELECT a.upload_id, a.mode, count(DISTINCT e.issue_key) AS no_worklog "
    "FROM accepted a LEFT JOIN end_rows e ON e.upload_id = a.upload_id AND NOT EXISTS "
    "(SELECT 1 FROM worklogs w WHERE w.upload_id = e.upload_id AND w.issue_key = e.issue_key) "
    "GROUP BY a.upload_id, a.mode"
)
CAPACITY_UTILIZATION_SQL = _q(
    "SELECT a.upload_id, a.capacity_hours, coalesce(sum(w.hours), 0.0) AS logged_hours, "
    "round_even(coalesce(sum(w.hours), 0.0) / 8 * 100, 0) / 100 AS logged_days, "
    "round_even(coalesce(sum(w.hours), 0.0) / a.capacity_hours * 100 * 100, 0) / 100 AS utilization_pct "
    "FROM accepted a LEFT JOIN worklogs w USING (upload_id) GROUP BY a.upload_id, a.capacity_hours"
)
TIME_PER_PROJECT_SQL = _q(
    """, per_project AS (
      SELECT upload_id, project, round_even(sum(hours) * 100, 0) / 100 AS hours
      FROM worklogs WHERE project IS NOT NULL GROUP BY upload_id, project)
    SELECT upload_id, project, hours, round_even(hours / 8 * 100, 0) / 100 AS days,
      CASE WHEN sum(hours) OVER (PARTITION BY upload_id) > 0
        THEN round_even(hours / sum(hours) OVER (PARTITION BY upload_id) * 100 * 100, 0) / 100 ELSE 0.0 END AS pct,
      CAST(row_number() OVER (PARTITION BY upload_id ORDER BY round_even(hours / 8 * 100, 0) / 100 DESC, project) AS INTEGER) AS ordinal
    FROM per_project"""
)
TIME_PER_PROJECT_PRIORITY_SQL = _q(
    f""", per_project AS (
      SELECT upload_id, round_even(sum(hours) * 100, 0) / 100 AS hours
      FROM worklogs WHERE project IS NOT NULL GROUP BY upload_id, project),
    totals AS (SELECT upload_id, sum(hours) AS total FROM per_project GROUP BY upload_id),
    prio AS (SELECT * FROM end_rows WHERE has_priority),
    paired AS (
      SELECT w.upload_id, w.project, coalesce(e.priority, '{config.UNKNOWN_PRIORITY}') AS priority, w.hours
      FROM worklogs w LEFT JOIN prio e ON e.upload_id = w.upload_id AND e.issue_key = w.issue_key
      WHERE w.project IS NOT NULL AND w.upload_id IN (SELECT upload_id FROM prio)),
    grouped AS (
      SELECT upload_id, project, priority, round_even(sum(hours) * 100, 0) / 100 AS hours
      FROM paired GROUP BY upload_id, project, priority)
    SELECT g.upload_id, g.project, g.priority, g.hours, round_even(g.hours / 8 * 100, 0) / 100 AS days,
      CASE WHEN coalesce(t.total, 0) > 0 THEN round_even(g.hours / t.total * 100 * 100, 0) / 100 ELSE 0.0 END AS pct,
      CAST(row_number() OVER (PARTITION BY g.upload_id ORDER BY g.project,
        CASE lower(g.priority) {_RANK_B} ELSE {config.PRIORITY_UNKNOWN_RANK} END, g.priority) AS INTEGER) AS ordinal
    FROM grouped g LEFT JOIN totals t USING (upload_id)"""
)
RESOLUTION_TIME_SCRUM_SQL = _q(
    f""", spans AS (
      SELECT upload_id, issue_key, min(work_date) AS first_work_date FROM worklogs
      WHERE work_date IS NOT NULL GROUP BY upload_id, issue_key),
    rows AS (
      SELECT e.upload_id, e.row_no, e.issue_key, e.project, e.priority, s.first_work_date, e.resolved_at AS resolved_date,
        round_even(epoch_us(e.resolved_at - s.first_work_date) / 1e6 / 86400 * 100, 0) / 100 + 0.0 AS resolution_days
      FROM end_rows e JOIN spans s USING (upload_id, issue_key) WHERE e.resolved_at IS NOT NULL)
    SELECT *, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY project ASC NULLS LAST,
      CASE lower(priority) {_RANK_A} ELSE {config.PRIORITY_UNKNOWN_RANK} END, resolution_days DESC, issue_key, row_no) AS INTEGER) AS ordinal
    FROM rows WHERE resolution_days >= 0"""
)
RESOLUTION_TIME_KANBAN_SQL = _q(
    """, spans AS (
      SELECT upload_id, issue_key, min(work_date) AS first_work_date, max(work_date) AS last_work_date FROM worklogs
      WHERE work_date IS NOT NULL GROUP BY upload_id, issue_key),
    rows AS (
      SELECT l.upload_id, l.issue_key, l.project, s.first_work_date, s.last_work_date,
        round_even(epoch_us(s.last_work_date - s.first_work_date) / 1e6 / 86400 * 100, 0) / 100 + 0.0 AS resolution_days
      FROM latest_state l JOIN spans s USING (upload_id, issue_key) WHERE l.done)
    SELECT *, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY project ASC NULLS LAST, resolution_days DESC, issue_key) AS INTEGER) AS ordinal
    FROM rows"""
)
USER_LIST_SQL = _q(
    """SELECT DISTINCT upload_id, user_name FROM (
      SELECT upload_id, user_name FROM worklogs UNION ALL SELECT upload_id, assignee FROM end_rows)
    WHERE user_name IS NOT NULL AND lower(user_name) <> 'nan'"""
)
USER_TOTAL_HOURS_SQL = _q(
    """, people AS (SELECT DISTINCT upload_id, user_name FROM (
      SELECT upload_id, user_name FROM worklogs UNION ALL SELECT upload_id, assignee FROM end_rows)
      WHERE user_name IS NOT NULL AND lower(user_name) <> 'nan')
    SELECT p.upload_id, p.user_name,
      round_even(coalesce((SELECT sum(hours) FROM worklogs w WHERE w.upload_id = p.upload_id AND w.user_name = p.user_name), 0.0) * 100, 0) / 100 AS total_hours
    FROM people p"""
)
FUTURE_DATED_WORKLOGS_SQL = _q(
    "SELECT w.upload_id, count(*) AS n_rows, sum(w.hours) AS hours, max(w.work_date) AS latest_work_date "
    "FROM worklogs w JOIN accepted a USING (upload_id) WHERE w.work_date > a.uploaded_at GROUP BY w.upload_id"
)
DUPLICATE_WORKLOGS_SQL = """
SELECT worklog_id, count(*) AS n_rows, count(DISTINCT upload_id) AS n_uploads,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM worklog_entries d WHERE d.worklog_id = w.worklog_id)) AS n_exact_copies
FROM worklog_entries w GROUP BY worklog_id HAVING count(*) > 1
"""

# --- measures built on the core results ---------------------------------------
_RESOLUTION_CTES = f""", spans AS (
  SELECT upload_id, issue_key, min(work_date) AS first_work_date, max(work_date) AS last_work_date
  FROM worklogs WHERE work_date IS NOT NULL GROUP BY upload_id, issue_key),
rts AS (
  SELECT * FROM (
    SELECT e.upload_id, e.row_no, e.issue_key, e.project, e.priority,
      round_even(epoch_us(e.resolved_at - s.first_work_date) / 1e6 / 86400 * 100, 0) / 100 + 0.0 AS resolution_days
    FROM end_rows e JOIN spans s USING (upload_id, issue_key) WHERE e.resolved_at IS NOT NULL)
  WHERE resolution_days >= 0),
rtk AS (
  SELECT l.upload_id, l.issue_key, l.project,
    round_even(epoch_us(s.last_work_date - s.first_work_date) / 1e6 / 86400 * 100, 0) / 100 + 0.0 AS resolution_days
  FROM latest_state l JOIN spans s USING (upload_id, issue_key) WHERE l.done),
avg_res AS (
  SELECT a.upload_id, a.mode, count(r.upload_id) AS n_tickets,
    round_even(sum(round_even(r.resolution_days * 100, 0)) / count(r.upload_id) / 100 * 100, 0) / 100 AS avg_resolution_days
  FROM accepted a LEFT JOIN (SELECT upload_id, resolution_days FROM rts UNION ALL SELECT upload_id, resolution_days FROM rtk) r
    USING (upload_id) GROUP BY a.upload_id, a.mode),
unplanned_counts AS (
  SELECT e.upload_id, count(DISTINCT e.issue_key) AS unplanned FROM end_rows e WHERE NOT EXISTS
    (SELECT 1 FROM start_rows s WHERE s.upload_id = e.upload_id AND s.issue_key = e.issue_key) GROUP BY e.upload_id),
no_worklog_counts AS (
  SELECT e.upload_id, count(DISTINCT e.issue_key) AS no_worklog FROM end_rows e WHERE NOT EXISTS
    (SELECT 1 FROM worklogs w WHERE w.upload_id = e.upload_id AND w.issue_key = e.issue_key) GROUP BY e.upload_id),
logged AS (SELECT upload_id, sum(hours) AS h FROM worklogs GROUP BY upload_id),
summary AS (
  SELECT a.upload_id, a.mode, a.capacity_days, a.capacity_hours,
    round_even(coalesce(l.h, 0.0) * 100, 0) / 100 AS logged_hours,
    round_even(coalesce(l.h, 0.0) / 8 * 100, 0) / 100 AS logged_days,
    round_even(coalesce(l.h, 0.0) / a.capacity_hours * 100 * 100, 0) / 100 AS utilization_pct,
    t.throughput, t.wip, t.no_estimate,
    CASE WHEN a.mode = 'scrum' THEN coalesce(n.no_worklog, 0) ELSE 0 END AS no_worklog,
    CASE WHEN a.mode = 'scrum' THEN coalesce(u.unplanned, 0) END AS unplanned,
    CASE WHEN a.mode = 'scrum' AND t.throughput > 0
      THEN round_even(coalesce(u.unplanned, 0) / t.throughput * 100 * 100, 0) / 100 END AS support_load_pct,
    r.avg_resolution_days
  FROM accepted a LEFT JOIN logged l USING (upload_id) JOIN ticket_counts t USING (upload_id)
  LEFT JOIN no_worklog_counts n USING (upload_id) LEFT JOIN unplanned_counts u USING (upload_id)
  JOIN avg_res r USING (upload_id))
"""


def _s(body: str) -> str:
    return CANONICAL_CTES + _RESOLUTION_CTES + body


AVG_RESOLUTION_TIME_SQL = _s("SELECT upload_id, mode, n_tickets, avg_resolution_days FROM avg_res")
SUPPORT_LOAD_SQL = _s("SELECT upload_id, mode, support_load_pct FROM summary")
KPI_SUMMARY_SQL = _s("SELECT * FROM summary")
KPI_SUMMARY_LONG_SQL = _s(
    "SELECT upload_id, CAST(o AS INTEGER) AS ordinal, kpi, value FROM summary, LATERAL (VALUES "
    + ", ".join(f"({i + 1}, '{k}', CAST({k} AS DOUBLE))" for i, k in enumerate(config.SUMMARY_KPIS))
    + ") v(o, kpi, value)"
)
RESOLUTION_TIME_BY_PRIORITY_SQL = _s(
    "SELECT project, priority, count(*) AS n, "
    "round_even(sum(round_even(resolution_days * 100, 0)) / count(*) / 100 * 100, 0) / 100 AS avg_days, "
    "max(resolution_days) AS max_days FROM rts GROUP BY project, priority"
)
TEAM_MONTHLY_KPIS_SQL = _s(
    "SELECT a.team, CAST(date_trunc('month', a.uploaded_at) AS DATE) AS month, count(*) AS n_reports, "
    "sum(s.logged_hours) AS logged_hours, sum(s.capacity_hours) AS capacity_hours, "
    "round_even(sum(s.logged_hours) / sum(s.capacity_hours) * 100 * 100, 0) / 100 AS utilization_pct, "
    "CAST(sum(s.throughput) AS BIGINT) AS throughput, CAST(sum(s.wip) AS BIGINT) AS wip, "
    "CAST(sum(s.unplanned) AS BIGINT) AS unplanned "
    "FROM summary s JOIN accepted a USING (upload_id) GROUP BY 1, 2"
)
REUPLOAD_CHANGES_SQL = _s(
    """SELECT * FROM (
      SELECT s.upload_id,
        lag(s.upload_id) OVER w AS prev_upload_id, a.team, a.file_name,
        s.logged_hours - lag(s.logged_hours) OVER w AS d_logged_hours,
        s.throughput - lag(s.throughput) OVER w AS d_throughput,
        s.wip - lag(s.wip) OVER w AS d_wip
      FROM summary s JOIN accepted a USING (upload_id)
      WINDOW w AS (PARTITION BY a.team, a.file_name ORDER BY a.uploaded_at, s.upload_id))
    WHERE prev_upload_id IS NOT NULL"""
)
REMOVED_FROM_SPRINT_SQL = _q(
    """SELECT a.upload_id, count(DISTINCT s.issue_key) AS planned,
      count(DISTINCT s.issue_key) FILTER (WHERE NOT EXISTS
        (SELECT 1 FROM end_rows e WHERE e.upload_id = s.upload_id AND e.issue_key = s.issue_key)) AS removed
    FROM accepted a LEFT JOIN start_rows s USING (upload_id) WHERE a.mode = 'scrum' GROUP BY a.upload_id"""
)
CARRYOVER_TICKETS_SQL = _q(
    """SELECT a.team, e.issue_key, count(DISTINCT e.upload_id) AS n_sprints,
      min(a.uploaded_at) AS first_seen, max(a.uploaded_at) AS last_seen
    FROM (SELECT DISTINCT upload_id, issue_key FROM end_rows WHERE NOT done) e JOIN accepted a USING (upload_id)
    GROUP BY a.team, e.issue_key HAVING count(DISTINCT e.upload_id) >= 2"""
)
ESTIMATE_VS_LOGGED_SQL = _q(
    """, firsts AS (
      SELECT upload_id, issue_key, arg_min_null(original_estimate, row_no) AS est FROM end_rows GROUP BY upload_id, issue_key),
    logged AS (SELECT upload_id, issue_key, sum(hours) AS h FROM worklogs GROUP BY upload_id, issue_key)
    SELECT f.upload_id, f.issue_key, f.est / 3600 AS estimate_hours, coalesce(l.h, 0.0) AS logged_hours,
      CASE WHEN f.est / 3600 <> 0 THEN coalesce(l.h, 0.0) / (f.est / 3600) END AS ratio
    FROM firsts f LEFT JOIN logged l USING (upload_id, issue_key)"""
)
TICKET_HOURS_CONCENTRATION_SQL = _q(
    """, per_key AS (SELECT upload_id, issue_key, sum(hours) AS h FROM worklogs GROUP BY upload_id, issue_key)
    SELECT upload_id, arg_min(issue_key, (-h, issue_key)) AS top_key, max(h) AS top_hours, sum(h) AS total_hours,
      CASE WHEN sum(h) > 0 THEN round_even(max(h) / sum(h) * 100 * 100, 0) / 100 END AS top_share_pct
    FROM per_key GROUP BY upload_id"""
)
PROJECT_HOURS_BY_MONTH_SQL = _q(
    """SELECT w.project, CAST(date_trunc('month', w.work_date) AS DATE) AS month, sum(w.hours) AS hours,
      count(*) AS n_entries, count(DISTINCT w.user_name) AS n_people, count(DISTINCT a.team) AS n_teams
    FROM worklogs w JOIN accepted a USING (upload_id)
    WHERE w.project IS NOT NULL AND w.work_date IS NOT NULL GROUP BY 1, 2"""
)
PERSON_WEEKLY_HOURS_SQL = _q(
    """SELECT w.user_name, CAST(date_trunc('week', w.work_date) AS DATE) AS week, sum(w.hours) AS hours,
      count(*) AS n_entries, count(DISTINCT a.team) AS n_teams
    FROM worklogs w JOIN accepted a USING (upload_id)
    WHERE w.user_name IS NOT NULL AND w.work_date IS NOT NULL GROUP BY 1, 2"""
)
EFFORT_ROLLUP_SQL = _q(
    """SELECT CASE grouping(a.team, w.project, CAST(date_trunc('month', w.work_date) AS DATE))
        WHEN 0 THEN 'team_project_month' WHEN 1 THEN 'team_project' WHEN 3 THEN 'team' ELSE 'total' END AS level,
      a.team, w.project, CAST(date_trunc('month', w.work_date) AS DATE) AS month, sum(w.hours) AS hours, count(*) AS n_entries
    FROM worklogs w JOIN accepted a USING (upload_id)
    WHERE w.project IS NOT NULL AND w.work_date IS NOT NULL
    GROUP BY ROLLUP (a.team, w.project, CAST(date_trunc('month', w.work_date) AS DATE))"""
)
TOP_TICKETS_BY_HOURS_SQL = _q(
    """SELECT CAST(row_number() OVER (ORDER BY hours DESC, issue_key) AS INTEGER) AS rank, * FROM (
      SELECT issue_key, sum(hours) AS hours, count(DISTINCT upload_id) AS n_uploads, count(DISTINCT user_name) AS n_people
      FROM worklogs GROUP BY issue_key ORDER BY hours DESC, issue_key LIMIT 10)"""
)
_PEOPLE = """, people AS (SELECT DISTINCT upload_id, user_name FROM (
      SELECT upload_id, user_name FROM worklogs UNION ALL SELECT upload_id, assignee FROM end_rows)
      WHERE user_name IS NOT NULL AND lower(user_name) <> 'nan')"""
USER_RESOLVED_SCRUM_SQL = _q(
    _PEOPLE
    + """ SELECT p.upload_id, p.user_name, count(e.upload_id) AS resolved_count
    FROM people p JOIN accepted a ON a.upload_id = p.upload_id AND a.mode = 'scrum'
    LEFT JOIN end_rows e ON e.upload_id = p.upload_id AND e.assignee = p.user_name AND e.has_resolved AND e.resolved_raw IS NOT NULL
    GROUP BY p.upload_id, p.user_name"""
)
USER_HOURS_BY_PROJECT_SQL = _q(
    """, per AS (
      SELECT upload_id, user_name, project, round_even(sum(hours) * 100, 0) / 100 AS hours FROM worklogs
      WHERE project IS NOT NULL AND user_name IS NOT NULL AND lower(user_name) <> 'nan' GROUP BY 1, 2, 3)
    SELECT upload_id, user_name, project, hours, round_even(hours / 8 * 100, 0) / 100 AS days,
      CASE WHEN sum(hours) OVER w > 0 THEN round_even(hours / sum(hours) OVER w * 100 * 10, 0) / 10 ELSE 0.0 END AS pct,
      CAST(row_number() OVER (PARTITION BY upload_id, user_name ORDER BY hours DESC, project) AS INTEGER) AS ordinal
    FROM per WINDOW w AS (PARTITION BY upload_id, user_name)"""
)
USER_ISSUE_TYPES_SCRUM_SQL = _q(
    """SELECT upload_id, assignee AS user_name, issue_type, count(*) AS n,
      CAST(row_number() OVER (PARTITION BY upload_id, assignee ORDER BY count(*) DESC, issue_type) AS INTEGER) AS ordinal
    FROM end_rows WHERE has_resolved AND resolved_raw IS NOT NULL AND issue_type IS NOT NULL
      AND assignee IS NOT NULL AND lower(assignee) <> 'nan'
    GROUP BY upload_id, assignee, issue_type"""
)
_TOUCHED = """, touched AS (
      SELECT DISTINCT w.upload_id, w.user_name, l.issue_key, l.done, l.issue_type
      FROM worklogs w JOIN latest_state l USING (upload_id, issue_key)
      WHERE w.user_name IS NOT NULL AND lower(w.user_name) <> 'nan')"""
USER_RESOLVED_KANBAN_SQL = _q(
    _PEOPLE
    + _TOUCHED
    + """ SELECT p.upload_id, p.user_name, count(t.issue_key) FILTER (WHERE t.done) AS resolved_count
    FROM people p JOIN accepted a ON a.upload_id = p.upload_id AND a.mode = 'kanban'
    LEFT JOIN touched t ON t.upload_id = p.upload_id AND t.user_name = p.user_name
    GROUP BY p.upload_id, p.user_name"""
)
USER_ISSUE_TYPES_KANBAN_SQL = _q(
    _TOUCHED
    + """ SELECT upload_id, user_name, issue_type, count(*) AS n,
      CAST(row_number() OVER (PARTITION BY upload_id, user_name ORDER BY count(*) DESC, issue_type) AS INTEGER) AS ordinal
    FROM touched WHERE issue_type IS NOT NULL GROUP BY upload_id, user_name, issue_type"""
)
PEOPLE_ACROSS_TEAMS_SQL = _q(
    """, per AS (SELECT w.user_name, a.team, sum(w.hours) AS h FROM worklogs w JOIN accepted a USING (upload_id)
      WHERE w.user_name IS NOT NULL GROUP BY 1, 2)
    SELECT user_name, count(*) AS n_teams, sum(h) AS hours, arg_min(team, (-h, team)) AS main_team,
      CASE WHEN sum(h) > 0 THEN round_even(max(h) / sum(h) * 100 * 100, 0) / 100 END AS main_share_pct
    FROM per GROUP BY user_name HAVING count(*) >= 2"""
)
TEAM_HOURS_REGRESSION_SQL = _s(
    """, points AS (SELECT a.team, s.capacity_hours AS x, s.logged_hours AS y FROM summary s JOIN accepted a USING (upload_id))
    SELECT team, count(*) AS n,
      CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope,
      CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
      CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r2
    FROM points GROUP BY team"""
)
WORKLOG_HOURS_OUTLIERS_SQL = _q(
    """, med AS (SELECT user_name, quantile_cont(hours, 0.5) AS m FROM worklogs WHERE user_name IS NOT NULL GROUP BY 1),
    dev AS (SELECT w.upload_id, w.row_no, w.user_name, w.hours, m.m, abs(w.hours - m.m) AS d
      FROM worklogs w JOIN med m USING (user_name)),
    mad AS (SELECT user_name, quantile_cont(d, 0.5) AS mad FROM dev GROUP BY 1)
    SELECT upload_id, row_no, user_name, hours, m AS median_hours, d / mad AS score
    FROM dev JOIN mad USING (user_name) WHERE mad > 0 AND d > 5 * mad"""
)

# --- saved reports and streams: what they hold once written --------------------
SAVED_SUMMARY_SQL = KPI_SUMMARY_SQL
NEWEST_SAVED_REPORT_SQL = _s(
    "SELECT * FROM summary WHERE upload_id = (SELECT upload_id FROM accepted ORDER BY uploaded_at DESC, upload_id DESC LIMIT 1)"
)
SUMMARY_WITHOUT_FIRST_MONTH_SQL = _s(
    "SELECT s.* FROM summary s JOIN accepted a USING (upload_id) "
    "WHERE date_trunc('month', a.uploaded_at) > (SELECT min(date_trunc('month', uploaded_at)) FROM accepted)"
)
REPORT_HISTORY_SQL = _q(
    """SELECT CAST(row_number() OVER (ORDER BY uploaded_at DESC, upload_id DESC) AS INTEGER) AS rank,
      upload_id, file_name, uploaded_at, capacity_days
    FROM accepted ORDER BY uploaded_at DESC, upload_id DESC LIMIT 5"""
)
INGEST_UPLOADS_SQL = _q(
    """SELECT u.upload_id, CASE WHEN u.reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, u.reason, u.mode,
      (SELECT count(*) FROM start_rows s WHERE s.upload_id = u.upload_id) AS n_start,
      (SELECT count(*) FROM end_rows e WHERE e.upload_id = u.upload_id) AS n_end,
      (SELECT count(*) FROM worklogs w WHERE w.upload_id = u.upload_id) AS n_worklogs
    FROM uploads u"""
)
STREAMED_PROJECT_HOURS_SQL = _q(
    "SELECT upload_id, project, sum(hours) AS hours, count(*) AS n_entries FROM worklogs "
    "WHERE project IS NOT NULL GROUP BY upload_id, project"
)
STREAMED_DAILY_PERSON_HOURS_SQL = _q(
    "SELECT user_name, CAST(work_date AS DATE) AS day, sum(hours) AS hours, count(*) AS n_entries FROM worklogs "
    "WHERE user_name IS NOT NULL AND work_date IS NOT NULL GROUP BY 1, 2"
)
CAPACITY_ALERTS_SQL = _q(
    """SELECT a.upload_id, a.capacity_hours, sum(w.hours) AS logged_hours,
      round_even(sum(w.hours) / a.capacity_hours * 100 * 100, 0) / 100 AS utilization_pct
    FROM accepted a JOIN worklogs w USING (upload_id) GROUP BY a.upload_id, a.capacity_hours
    HAVING sum(w.hours) > a.capacity_hours"""
)
_RESOLVED = """CASE WHEN has_resolved THEN resolved_raw IS NOT NULL
  WHEN has_resolution THEN trim(resolution) <> '' WHEN has_status THEN done ELSE false END"""
SPRINT_SCOPE_CHANGE_SQL = _q(
    f"""SELECT a.upload_id,
      coalesce((SELECT list_sort(list(DISTINCT issue_key)) FROM start_rows s WHERE s.upload_id = a.upload_id), []) AS planned,
      coalesce((SELECT list_sort(list(DISTINCT issue_key)) FROM end_rows e WHERE e.upload_id = a.upload_id
        AND (upload_id, issue_key) NOT IN (SELECT (upload_id, issue_key) FROM start_rows)), []) AS added,
      coalesce((SELECT list_sort(list(DISTINCT issue_key)) FROM start_rows s WHERE s.upload_id = a.upload_id
        AND (upload_id, issue_key) NOT IN (SELECT (upload_id, issue_key) FROM end_rows)), []) AS removed,
      coalesce((SELECT list_sort(list(DISTINCT issue_key)) FROM tickets t WHERE t.upload_id = a.upload_id AND {_RESOLVED}), []) AS finished
    FROM accepted a WHERE a.mode = 'scrum'"""
)
KPI_SUMMARY_BY_PROJECT_SQL = _q(
    f""", parts AS (
      SELECT upload_id, nullif(regexp_extract(issue_key, '{config.PROJECT_PATTERN}', 1), '') AS project,
        CAST({_RESOLVED} AS INTEGER) AS resolved, CAST(has_status AND NOT done AS INTEGER) AS open, 0.0::DOUBLE AS hours FROM tickets
      UNION ALL SELECT upload_id, project, 0, 0, hours FROM worklogs)
    SELECT p.upload_id, p.project, a.mode, CAST(coalesce(sum(resolved), 0) AS BIGINT) AS throughput,
      CAST(coalesce(sum(open), 0) AS BIGINT) AS wip, round_even(sum(hours) * 100, 0) / 100 AS hours
    FROM parts p JOIN accepted a USING (upload_id) WHERE p.project IS NOT NULL GROUP BY ALL"""
)


MERGED_WORKLOGS_SQL = _q(f"""
SELECT worklog_id, upload_id, row_no, team, issue_key, project, hours, work_date, user_name, n_uploads FROM (
  SELECT w.worklog_id, w.upload_id, w.row_no, a.team, {_clean("w.issue_key")} AS issue_key,
    {_project(_clean("w.issue_key"))} AS project, coalesce({_number("w.hours")}, 0.0) AS hours,
    {_datetime("w.work_date")} AS work_date, {_clean("w.full_name")} AS user_name,
    (SELECT count(DISTINCT o.upload_id) FROM worklog_entries o JOIN accepted USING (upload_id)
     WHERE o.worklog_id = w.worklog_id AND {_clean("o.issue_key")} IS NOT NULL) AS n_uploads,
    row_number() OVER (PARTITION BY w.worklog_id ORDER BY a.uploaded_at DESC, w.upload_id DESC, w.row_no DESC) AS rn
  FROM worklog_entries w JOIN accepted a USING (upload_id) WHERE {_clean("w.issue_key")} IS NOT NULL
) WHERE rn = 1""")

TICKET_STATUS_HISTORY_SQL = _q("""
, seen AS (
  SELECT t.issue_key, p.period_end, lower(t.status) AS status, row_number() OVER (PARTITION BY t.issue_key, p.period_end
    ORDER BY a.uploaded_at DESC, t.upload_id DESC, t.row_no DESC) AS rn
  FROM tickets t JOIN accepted a USING (upload_id) JOIN upload_periods p USING (upload_id) WHERE t.has_status
),
changes AS (
  SELECT issue_key, period_end, status, CASE WHEN row_number() OVER w = 1
    OR status IS DISTINCT FROM lag(status) OVER w THEN 1 ELSE 0 END AS starts
  FROM seen WHERE rn = 1 WINDOW w AS (PARTITION BY issue_key ORDER BY period_end)
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY issue_key ORDER BY period_end) AS run FROM changes),
grouped AS (
  SELECT issue_key, run, min(period_end) AS valid_from, any_value(status) AS status, count(*) AS n_seen FROM runs GROUP BY issue_key, run
)
SELECT issue_key, valid_from, lead(valid_from) OVER (PARTITION BY issue_key ORDER BY valid_from) AS valid_to, status, n_seen FROM grouped""")

SPRINT_BURNDOWN_SQL = _q("""
, days AS (
  SELECT a.upload_id, CAST(unnest(generate_series(p.period_start, p.period_end, INTERVAL 1 DAY)) AS DATE) AS day
  FROM accepted a JOIN upload_periods p USING (upload_id) WHERE a.mode = 'scrum'
)
SELECT d.upload_id, d.day, (SELECT count(DISTINCT issue_key) FROM end_rows e WHERE e.upload_id = d.upload_id) AS scope,
  CASE WHEN (SELECT has_resolved FROM end_flags f WHERE f.upload_id = d.upload_id) THEN
    (SELECT count(DISTINCT issue_key) FROM end_rows e WHERE e.upload_id = d.upload_id) -
    (SELECT count(DISTINCT issue_key) FROM end_rows e WHERE e.upload_id = d.upload_id AND e.resolved_at < d.day + INTERVAL 1 DAY) END AS remaining,
  coalesce((SELECT sum(hours) FROM worklogs w WHERE w.upload_id = d.upload_id AND w.work_date < d.day + INTERVAL 1 DAY), 0.0) AS logged_hours
FROM days d""")


def _quality(role: str, table: str, field: str, column: str, read: str, mode: str) -> str:
    return f"""SELECT a.upload_id, '{role}' AS role, '{field}' AS field, count(t.upload_id) AS n_rows,
  count(*) FILTER (WHERE t.upload_id IS NOT NULL AND {_clean("t." + column)} IS NULL) AS n_missing,
  count(*) FILTER (WHERE {_clean("t." + column)} IS NOT NULL AND {read} IS NULL) AS n_unreadable
FROM accepted a LEFT JOIN {table} t USING (upload_id) WHERE a.mode IN ({mode}) GROUP BY a.upload_id"""


UPLOAD_QUALITY_REPORT_SQL = _q(" UNION ALL ".join([
    _quality("start", "start_issues", "issue_key", "issue_key", _project(_clean("t.issue_key")), "'scrum'"),
    _quality("start", "start_issues", "original_estimate", "original_estimate", _number("t.original_estimate"), "'scrum'"),
    _quality("end", "end_issues", "issue_key", "issue_key", _project(_clean("t.issue_key")), "'scrum'"),
    _quality("end", "end_issues", "original_estimate", "original_estimate", _number("t.original_estimate"), "'scrum'"),
    _quality("end", "end_issues", "resolved", "resolved", _datetime("t.resolved"), "'scrum'"),
    _quality("worklog", "worklog_entries", "issue_key", "issue_key", _project(_clean("t.issue_key")), "'scrum', 'kanban'"),
    _quality("worklog", "worklog_entries", "hours", "hours", _number("t.hours"), "'scrum', 'kanban'"),
    _quality("worklog", "worklog_entries", "work_date", "work_date", _datetime("t.work_date"), "'scrum', 'kanban'"),
    _quality("worklog", "worklog_entries", "user_name", "full_name", "t.full_name", "'scrum', 'kanban'"),
    _quality("worklog", "worklog_entries", "original_estimate", "issue_original_estimate", _number("t.issue_original_estimate"), "'kanban'"),
]))

MISSING_TIME_ENTRIES_SQL = _q("""
, expected AS (
  SELECT DISTINCT w.user_name, a.team, CAST(d.day AS DATE) AS day
  FROM worklogs w JOIN accepted a USING (upload_id) JOIN upload_periods p USING (upload_id),
    LATERAL (SELECT unnest(generate_series(p.period_start, p.period_end, INTERVAL 1 DAY)) AS day) d
  WHERE w.user_name IS NOT NULL AND isodow(d.day) <= 5
),
missing AS (
  SELECT user_name, day, list(team) AS teams FROM expected e
  WHERE NOT EXISTS (SELECT 1 FROM worklogs w WHERE w.user_name = e.user_name AND CAST(w.work_date AS DATE) = e.day) GROUP BY user_name, day
),
starts AS (
  SELECT *, CASE WHEN lag(day) OVER w = day - CASE WHEN isodow(day) = 1 THEN 3 ELSE 1 END THEN 0 ELSE 1 END AS starts
  FROM missing WINDOW w AS (PARTITION BY user_name ORDER BY day)
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY user_name ORDER BY day) AS run FROM starts)
SELECT user_name, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, list_sort(list_distinct(flatten(list(teams)))) AS teams
FROM runs GROUP BY user_name, run""")

RESOLUTION_CURVE_SQL = _q("""
, last_rows AS (
  SELECT e.issue_key, lower(e.priority) AS priority, e.resolved_at, p.period_end, row_number() OVER (PARTITION BY e.issue_key
    ORDER BY p.period_end DESC, a.uploaded_at DESC, e.upload_id DESC, e.row_no DESC) AS rn
  FROM end_rows e JOIN accepted a USING (upload_id) JOIN upload_periods p USING (upload_id) WHERE e.has_resolved
),
aged AS (
  SELECT priority, resolved_at, CAST(floor(epoch(coalesce(resolved_at, CAST(period_end + 1 AS TIMESTAMP)) - b.begun) / 86400) AS BIGINT) AS age_days
  FROM last_rows JOIN (SELECT issue_key, min(work_date) AS begun FROM worklogs GROUP BY issue_key) b USING (issue_key)
  WHERE rn = 1 AND b.begun IS NOT NULL
),
counted AS (
  SELECT r.priority, r.age_days, count(*) AS resolved, (SELECT count(*) FROM aged o
    WHERE o.priority IS NOT DISTINCT FROM r.priority AND o.age_days >= r.age_days) AS at_risk
  FROM aged r WHERE r.resolved_at IS NOT NULL AND r.age_days >= 0 GROUP BY r.priority, r.age_days
)
SELECT c.priority, c.age_days, c.at_risk, c.resolved, 100 * (SELECT product(1 - o.resolved / o.at_risk) FROM counted o
  WHERE o.priority IS NOT DISTINCT FROM c.priority AND o.age_days <= c.age_days) AS open_pct
FROM counted c""")
