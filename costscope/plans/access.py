"""Named access-control and audit queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.operators import access, access_replay
from costscope.operators.maintenance import append_batch, previous_state, write_state
from costscope.plans.common import DEFAULT_AS_OF, cost_basis, cost_ctes, date_minus, sql_with, start_of
from costscope.session import fresh_output_dir
from costscope.sources.tables import Tables

COST_VIEW = ["project_id", "usage_date", "region", "compute_type", "total_cost"]
COST_KEY = ["project_id", "usage_date", "region", "compute_type"]
TS7 = f"TIMESTAMPTZ '{date_minus(DEFAULT_AS_OF, 7)} 00:00:00+00'"
TS30 = f"TIMESTAMPTZ '{date_minus(DEFAULT_AS_OF, 30)} 00:00:00+00'"
TS90 = f"TIMESTAMPTZ '{date_minus(DEFAULT_AS_OF, 90)} 00:00:00+00'"

BUSIEST_GRANTEE_SQL = ("chosen_user", """
SELECT user_id FROM (
  SELECT user_id, count(*) AS n FROM user_permissions
  WHERE is_active AND permission_level IS DISTINCT FROM 'admin' GROUP BY user_id)
ORDER BY n DESC, user_id LIMIT 1
""")

PERMISSION_STATE_SQL = ("state", """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, project_id
                               ORDER BY granted_at DESC, coalesce(is_active, false) DESC) AS rn
  FROM user_permissions) WHERE rn = 1
""")

ADMINS_SQL = ("admins", """
SELECT DISTINCT user_id FROM user_permissions WHERE is_active AND permission_level = 'admin'
""")


def _costs_view(spark: SparkSession, source_dir: str, perms: DataFrame, user: str | DataFrame) -> DataFrame:
    """Cost rows built from only the usage and infra lines that the user may see."""
    basis = cost_basis(spark, source_dir).filtered(access.row_filter(perms, user))
    return basis.project_costs.select(*COST_VIEW)


def visible_rows(spark: SparkSession, source_dir: str, user: str | None = None) -> DataFrame:
    """Cost rows one user may see; by default the user with the most grants."""
    perms = Tables(spark, source_dir).user_permissions
    who = user if user is not None else access.busiest_grantee(perms)
    return _costs_view(spark, source_dir, perms, who)


MAY_SEE_SQL = """
(EXISTS (SELECT 1 FROM user_permissions p JOIN chosen_user u ON p.user_id = u.user_id
         WHERE p.is_active AND p.permission_level = 'admin')
 OR project_id IN (SELECT p.project_id FROM user_permissions p JOIN chosen_user u ON p.user_id = u.user_id
                   WHERE p.is_active))
"""

VISIBLE_ROWS_SQL = sql_with(f"""
SELECT project_id, usage_date, region, compute_type, total_cost FROM project_costs WHERE {MAY_SEE_SQL}
""", *cost_ctes(), BUSIEST_GRANTEE_SQL)


def _visible_records(spark: SparkSession, source_dir: str, table: str, user: str | None) -> DataFrame:
    t = Tables(spark, source_dir)
    who = user if user is not None else access.busiest_grantee(t.user_permissions)
    return access.visible_rows(getattr(t, table), t.user_permissions, who)


def visible_anomalies(spark: SparkSession, source_dir: str, user: str | None = None) -> DataFrame:
    """Anomalies one user may see; by default the user with the most grants."""
    return _visible_records(spark, source_dir, "anomaly_records", user)


VISIBLE_ANOMALIES_SQL = sql_with(f"SELECT * FROM anomaly_records WHERE {MAY_SEE_SQL}", BUSIEST_GRANTEE_SQL)


def visible_forecasts(spark: SparkSession, source_dir: str, user: str | None = None) -> DataFrame:
    """Forecasts one user may see; by default the user with the most grants."""
    return _visible_records(spark, source_dir, "forecast_records", user)


VISIBLE_FORECASTS_SQL = sql_with(f"SELECT * FROM forecast_records WHERE {MAY_SEE_SQL}", BUSIEST_GRANTEE_SQL)


def visible_recommendations(spark: SparkSession, source_dir: str, user: str | None = None) -> DataFrame:
    """Recommendations one user may see; by default the user with the most grants."""
    return _visible_records(spark, source_dir, "recommendation_records", user)


VISIBLE_RECOMMENDATIONS_SQL = sql_with(f"SELECT * FROM recommendation_records WHERE {MAY_SEE_SQL}", BUSIEST_GRANTEE_SQL)


RECORD_TABLES = {"anomalies": ("anomaly_records", "anomaly_id"), "forecasts": ("forecast_records", "forecast_id"),
                 "optimization_recommendations": ("recommendation_records", "recommendation_id")}


def visible_records(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, user: str | None = None,
                    output_dir: str | None = None) -> DataFrame:
    """Ids of the stored anomalies, forecasts and recommendations that one user
    may see; by default the user with the most grants who is no administrator.
    The anomalies seen are logged in the audit log."""
    t = Tables(spark, source_dir)
    who = user if user is not None else access.busiest_limited_user(t.user_permissions)
    _, audit = access.audited_read(t.anomaly_records, t.user_permissions, who, start_of(as_of), ["project_id", "anomaly_id"], "anomalies")
    append_batch(spark, audit, output_dir or fresh_output_dir(spark, "audit"), "audit_logs", ["audit_id"])
    stored = [getattr(t, table).select(F.lit(name).alias("table_name"), F.col(key).alias("record_id"), "project_id")
              for name, (table, key) in RECORD_TABLES.items()]
    return access.visible_rows(reduce(DataFrame.unionByName, stored), t.user_permissions, who)


VISIBLE_RECORDS_SQL = sql_with("SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {key} AS record_id, project_id FROM {table}" for name, (table, key) in RECORD_TABLES.items())
    + f") WHERE {MAY_SEE_SQL}", ("chosen_user", """
SELECT user_id FROM user_permissions WHERE is_active AND user_id IS NOT NULL GROUP BY user_id
HAVING count(*) FILTER (WHERE permission_level = 'admin') = 0 ORDER BY count(*) DESC, user_id LIMIT 1
"""))


def apply_grants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next permission table after accepted grant requests."""
    t = Tables(spark, source_dir)
    return access.apply_grants(t.user_permissions, t.access_requests)


def grant_request_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted or rejected message per access request."""
    t = Tables(spark, source_dir)
    return access.request_outcomes(t.user_permissions, t.access_requests)


APPLY_GRANTS_SQL = sql_with("""
SELECT coalesce(s.user_id, r.user_id) AS user_id, coalesce(s.project_id, r.project_id) AS project_id,
       CASE WHEN r.request_id IS NOT NULL THEN coalesce(r.permission_level, 'read') ELSE s.permission_level END
         AS permission_level,
       CASE WHEN r.request_id IS NOT NULL THEN coalesce(s.granted_at, r.requested_at) ELSE s.granted_at END
         AS granted_at,
       CASE WHEN r.request_id IS NOT NULL THEN r.requested_by ELSE s.granted_by END AS granted_by,
       CASE WHEN r.request_id IS NOT NULL THEN true ELSE s.is_active END AS is_active
FROM state s FULL OUTER JOIN req r ON s.user_id = r.user_id AND s.project_id = r.project_id
""", PERMISSION_STATE_SQL, ADMINS_SQL, ("req", """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, project_id ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM access_requests WHERE request_type = 'grant' AND requested_by IN (SELECT user_id FROM admins))
WHERE rn = 1
"""))


def apply_revocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next permission table after accepted revoke requests."""
    t = Tables(spark, source_dir)
    return access.apply_revocations(t.user_permissions, t.access_requests)


APPLY_REVOCATIONS_SQL = sql_with("""
SELECT s.user_id, s.project_id, s.permission_level, s.granted_at, s.granted_by,
       CASE WHEN EXISTS (SELECT 1 FROM access_requests r
                         WHERE r.request_type = 'revoke' AND r.user_id = s.user_id
                           AND r.project_id = s.project_id
                           AND r.requested_by IN (SELECT user_id FROM admins))
            THEN false ELSE s.is_active END AS is_active
FROM state s
""", PERMISSION_STATE_SQL, ADMINS_SQL)


def access_request_run(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                       output_dir: str | None = None) -> DataFrame:
    """Work through all access requests in time order and write the next permission table.

    Administrators made or unmade by one request are taken into account by the
    next. Starts from the table that the run of an earlier date stored, at first
    from the source folder's. The outcome of every request is stored beside it.
    """
    root = output_dir or fresh_output_dir(spark, "access-requests")
    t = Tables(spark, source_dir)
    before = previous_state(spark, f"{root}/user_permissions", as_of, t.user_permissions)
    after, outcomes = access_replay.replay_requests(before, t.access_requests)
    write_state(spark, outcomes, f"{root}/access_request_outcomes", as_of)
    return write_state(spark, after, f"{root}/user_permissions", as_of)


def audit_events(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Record each access request in the audit log; returns the audit rows."""
    root = output_dir or fresh_output_dir(spark, "audit")
    return append_batch(spark, access.audit_events(Tables(spark, source_dir).access_requests), root, "audit_logs", ["audit_id"])


def audited_read(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                 user: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Serve the visible cost rows to one user and log them; returns the audit rows."""
    audit = audited_read_with_rows(spark, source_dir, as_of, user)[1]
    return append_batch(spark, audit, output_dir or fresh_output_dir(spark, "audit"), "audit_logs", ["audit_id"])


def audited_read_with_rows(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                           user: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The visible cost rows and their audit rows."""
    perms = Tables(spark, source_dir).user_permissions
    who = user if user is not None else access.busiest_grantee(perms)
    return access.audited_read(_costs_view(spark, source_dir, perms, who), perms, who, start_of(as_of), COST_KEY)


def access_logs(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Audit events of the last week with access date and hour."""
    return access.access_logs(Tables(spark, source_dir).audit_logs, as_of)


ACCESS_LOGS_SQL = f"""
SELECT *, CAST(timezone('UTC', accessed_at) AS DATE) AS access_date,
       CAST(hour(timezone('UTC', accessed_at)) AS INTEGER) AS access_hour
FROM audit_logs WHERE accessed_at >= {TS7}
ORDER BY accessed_at DESC, audit_id
"""


def mask_audit_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit rows with e-mail, IP address and user agent masked."""
    return access.mask_audit_logs(Tables(spark, source_dir).audit_logs)


MASK_AUDIT_LOGS_SQL = """
SELECT audit_id,
       CASE WHEN contains(user_id, '@') THEN split_part(user_id, '@', 1) || '@***' ELSE user_id END AS user_id,
       action, resource_type, resource_id,
       CASE WHEN length(ip_address) - length(replace(ip_address, '.', '')) >= 2
            THEN split_part(ip_address, '.', 1) || '.' || split_part(ip_address, '.', 2) || '.***.***'
            ELSE ip_address END AS ip_address,
       split_part(user_agent, ' ', 1) || ' ***' AS user_agent,
       accessed_at
FROM audit_logs
"""


def access_patterns(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per user, action and resource type access statistics of the last 30 days."""
    return access.access_patterns(Tables(spark, source_dir).audit_logs, as_of)


ACCESS_PATTERNS_SQL = f"""
SELECT user_id, action, resource_type, count(*) AS access_count, min(accessed_at) AS first_access,
       max(accessed_at) AS last_access, count(DISTINCT CAST(timezone('UTC', accessed_at) AS DATE)) AS active_days
FROM audit_logs WHERE accessed_at >= {TS30}
GROUP BY user_id, action, resource_type
"""


def suspicious_activity(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """User-hours of the last week with unusually many audit events."""
    return access.suspicious_activity(Tables(spark, source_dir).audit_logs, as_of)


SUSPICIOUS_ACTIVITY_SQL = f"""
WITH h AS (
  SELECT user_id, date_trunc('hour', accessed_at) AS access_hour, count(*) AS event_count
  FROM audit_logs WHERE accessed_at >= {TS7} AND user_id IS NOT NULL GROUP BY ALL
), s AS (
  SELECT user_id, avg(event_count) AS user_mean, stddev_samp(event_count) AS user_sd FROM h GROUP BY user_id
)
SELECT h.user_id, h.access_hour, h.event_count, s.user_mean, s.user_sd,
       CASE WHEN h.event_count > s.user_mean + 2 * s.user_sd THEN 'HIGH' ELSE 'MEDIUM' END AS risk_level
FROM h JOIN s ON h.user_id = s.user_id
WHERE s.user_sd IS NOT NULL AND h.event_count > s.user_mean + s.user_sd
"""


def permission_audit_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """All permission rows labelled ACTIVE or REVOKED, newest grant first."""
    return access.permission_audit_trail(Tables(spark, source_dir).user_permissions)


PERMISSION_AUDIT_TRAIL_SQL = """
SELECT *, CASE WHEN is_active THEN 'ACTIVE' ELSE 'REVOKED' END AS grant_status
FROM user_permissions ORDER BY granted_at DESC NULLS LAST
"""


def orphaned_permissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active grants on projects without cost rows."""
    return access.orphaned_permissions(Tables(spark, source_dir).user_permissions,
                                       cost_basis(spark, source_dir).usage_projects)


ORPHANED_PERMISSIONS_SQL = sql_with("""
SELECT * FROM user_permissions p
WHERE p.is_active AND NOT EXISTS (SELECT 1 FROM project_costs c WHERE c.project_id = p.project_id)
""", *cost_ctes())


def excessive_permissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users with more than 10 active projects or an active admin grant."""
    return access.excessive_permissions(Tables(spark, source_dir).user_permissions)


EXCESSIVE_PERMISSIONS_SQL = """
SELECT user_id, count(DISTINCT project_id) AS active_projects,
       count(*) FILTER (WHERE permission_level = 'admin') AS admin_grants, max(granted_at) AS last_grant
FROM user_permissions WHERE is_active GROUP BY user_id
HAVING count(DISTINCT project_id) > 10 OR count(*) FILTER (WHERE permission_level = 'admin') > 0
"""


def policy_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each protected table currently returns rows."""
    t = Tables(spark, source_dir)
    return access.policy_status({"project_costs": cost_basis(spark, source_dir).usage_projects,
                                 "anomalies": t.anomaly_records, "forecasts": t.forecast_records})


POLICY_STATUS_SQL = sql_with("""
SELECT 'project_costs' AS table_name,
       CASE WHEN EXISTS (SELECT 1 FROM project_costs) THEN 'ACTIVE' ELSE 'NOT_APPLIED' END AS policy_status
UNION ALL SELECT 'anomalies', CASE WHEN EXISTS (SELECT 1 FROM anomaly_records) THEN 'ACTIVE' ELSE 'NOT_APPLIED' END
UNION ALL SELECT 'forecasts', CASE WHEN EXISTS (SELECT 1 FROM forecast_records) THEN 'ACTIVE' ELSE 'NOT_APPLIED' END
""", *cost_ctes())


def security_alerts(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                    output_dir: str | None = None) -> DataFrame:
    """Store open security alerts for the suspicious user-hours of the last week; returns them."""
    alerts = access.security_alerts(suspicious_activity(spark, source_dir, as_of), start_of(as_of))
    return append_batch(spark, alerts, output_dir or fresh_output_dir(spark, "security-alerts"), "security_alerts", ["alert_id"])


def rotate_permissions(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                       output_dir: str | None = None) -> DataFrame:
    """Write the next permission table, with grants of dormant users deactivated, and return it."""
    t = Tables(spark, source_dir)
    path = f"{output_dir or fresh_output_dir(spark, 'permissions')}/user_permissions"
    stored = previous_state(spark, path, as_of, t.user_permissions)
    return write_state(spark, access.rotate_permissions(stored, t.audit_logs, as_of), path, as_of)


ROTATE_PERMISSIONS_SQL = f"""
SELECT p.user_id, p.project_id, p.permission_level, p.granted_at, p.granted_by,
       CASE WHEN d.user_id IS NOT NULL AND p.permission_level IS DISTINCT FROM 'admin' THEN false
            ELSE p.is_active END AS is_active
FROM user_permissions p
LEFT JOIN (SELECT user_id FROM audit_logs WHERE user_id IS NOT NULL GROUP BY user_id
           HAVING max(accessed_at) < {TS90}) d ON p.user_id = d.user_id
"""


def monthly_security_report(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly audit figures of the last 12 months."""
    return access.monthly_security_report(Tables(spark, source_dir).audit_logs, as_of)


MONTHLY_SECURITY_REPORT_SQL = f"""
SELECT CAST(date_trunc('month', timezone('UTC', accessed_at)) AS DATE) AS month, count(DISTINCT user_id) AS unique_users,
       count(*) AS total_events, count(DISTINCT resource_type) AS resource_types,
       count(*) FILTER (WHERE action = 'dashboard_view') AS views,
       count(*) FILTER (WHERE action = 'data_export') AS exports,
       count(*) FILTER (WHERE action = 'anomaly_acknowledge') AS acknowledgements
FROM audit_logs WHERE accessed_at >= TIMESTAMPTZ '{DEFAULT_AS_OF} 00:00:00+00' - INTERVAL 12 MONTH
GROUP BY ALL
"""
