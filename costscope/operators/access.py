"""Access control and audit analytics.

Permission changes are expressed as joins that return the next table state
(no row-level updates), and the row filter is a data operator: a condition made
from the user's granted projects, or none for administrators.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.functions.columns import stable_id, to_date, to_datetime, ts_since

PERMISSION_COLUMNS = ["user_id", "project_id", "permission_level", "granted_at", "granted_by", "is_active"]
AUDIT_COLUMNS = ["audit_id", "user_id", "action", "resource_type", "resource_id", "ip_address",
                 "user_agent", "accessed_at"]


def is_active() -> F.Column:
    """A grant is active only when ``is_active`` is true; null is not active."""
    return F.coalesce(F.col("is_active"), F.lit(False))


def is_admin() -> F.Column:
    return F.col("permission_level") == "admin"


def _user_frame(perms: DataFrame, user: str | DataFrame) -> DataFrame:
    if isinstance(user, DataFrame):
        return user.select("user_id")
    return perms.sparkSession.createDataFrame([(user,)], "user_id string")


def busiest_grantee(perms: DataFrame) -> DataFrame:
    """One-row frame: the user with the most active non-admin grant rows
    (ties: smallest id). A bounded top-1 over per-user counts."""
    counts = (perms.filter(is_active() & ~F.coalesce(is_admin(), F.lit(False)))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    return counts.orderBy(F.col("n").desc(), F.col("user_id").asc()).limit(1).select("user_id")


def busiest_limited_user(perms: DataFrame) -> DataFrame:
    """One-row frame: the user with the most active grants among those who hold
    no active admin grant, and so see only some projects (ties: smallest id)."""
    counts = (perms.filter(is_active() & F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.bool_or(is_admin()), F.lit(False)).alias("admin")))
    return counts.filter(~F.col("admin")).orderBy(F.desc("n"), "user_id").limit(1).select("user_id")


def row_filter(perms: DataFrame, user: str | DataFrame, listed: int = 10_000) -> Callable[[DataFrame], DataFrame]:
    """A filter that leaves the rows one user may see of any table with a ``project_id``.

    The user's grants are looked up once, here. An administrator sees a table as
    it is. For others, up to ``listed`` projects become a condition on the rows,
    which runs in the scan, before any shuffle; more of them become a semi join.
    """
    who = _user_frame(perms, user)
    mine = (perms.join(who, "user_id", "left_semi").filter(is_active())
            .select("project_id", F.coalesce(is_admin(), F.lit(False)).alias("admin")).distinct())
    found = mine.orderBy(F.desc("admin")).limit(listed + 1).collect()
    if found and found[0].admin:
        return lambda df: df
    if len(found) <= listed:
        projects = [row.project_id for row in found if row.project_id is not None]
        return lambda df: df.filter(F.col("project_id").isin(projects) if projects else F.lit(False))
    return lambda df: df.join(mine.select("project_id"), "project_id", "left_semi").select(*df.columns)


def visible_rows(df: DataFrame, perms: DataFrame, user: str | DataFrame) -> DataFrame:
    """Rows of ``df`` the user may see: an active grant on the row's project,
    or an active admin grant on any project (then every row)."""
    return row_filter(perms, user)(df)


def permission_state(perms: DataFrame) -> DataFrame:
    """One row per user and project: the latest grant (ties: active first)."""
    order = F.struct("granted_at", is_active().cast("int"))
    latest = (perms.groupBy("user_id", "project_id")
              .agg(F.max_by(F.struct(*PERMISSION_COLUMNS[2:]), order).alias("s")))
    return latest.select("user_id", "project_id", "s.*")


def active_admins(perms: DataFrame) -> DataFrame:
    return perms.filter(is_active() & is_admin()).select("user_id").distinct()


def _accepted(requests: DataFrame, perms: DataFrame, request_type: str) -> DataFrame:
    admins = active_admins(perms).withColumnRenamed("user_id", "requested_by")
    return (requests.filter(F.col("request_type") == request_type)
            .join(admins, "requested_by", "left_semi"))


def request_outcomes(perms: DataFrame, requests: DataFrame) -> DataFrame:
    """Accepted or rejected message for every grant and revoke request."""
    admins = active_admins(perms).select(F.col("user_id").alias("__admin"))
    joined = requests.join(admins, requests["requested_by"] == admins["__admin"], "left")
    ok = F.col("__admin").isNotNull() & F.col("request_type").isin("grant", "revoke")
    return joined.select(
        "request_id", "request_type", "user_id", "project_id", "requested_by",
        F.when(ok, "accepted").otherwise("rejected").alias("outcome"),
        F.when(ok, F.format_string("%s of %s on %s by %s accepted", F.col("request_type"),
                                   F.col("user_id"), F.col("project_id"), F.col("requested_by")))
        .otherwise(F.format_string("%s rejected: %s holds no active admin grant",
                                   F.col("request_type"), F.col("requested_by"))).alias("message"))


def apply_grants(perms: DataFrame, requests: DataFrame) -> DataFrame:
    """Upsert accepted grant requests into the permission state.

    Per user and project only the latest request counts (ties: larger id).
    The level defaults to 'read'; an existing pair keeps its ``granted_at``.
    """
    accepted = _accepted(requests, perms, "grant")
    latest = (accepted.groupBy("user_id", "project_id")
              .agg(F.max_by(F.struct("permission_level", "requested_by", "requested_at"),
                            F.struct("requested_at", "request_id")).alias("r"))
              .select("user_id", "project_id", F.col("r.permission_level").alias("req_level"),
                      "r.requested_by", "r.requested_at"))
    state = permission_state(perms)
    merged = state.join(latest, ["user_id", "project_id"], "full_outer")
    hit = F.col("requested_at").isNotNull()
    return merged.select(
        "user_id", "project_id",
        F.when(hit, F.coalesce("req_level", F.lit("read"))).otherwise(F.col("permission_level"))
        .alias("permission_level"),
        F.when(hit, F.coalesce("granted_at", "requested_at")).otherwise(F.col("granted_at")).alias("granted_at"),
        F.when(hit, F.col("requested_by")).otherwise(F.col("granted_by")).alias("granted_by"),
        F.when(hit, F.lit(True)).otherwise(F.col("is_active")).alias("is_active"))


def apply_revocations(perms: DataFrame, requests: DataFrame) -> DataFrame:
    """Deactivate state rows named by accepted revoke requests; rows are kept."""
    targets = (_accepted(requests, perms, "revoke").select("user_id", "project_id").distinct()
               .withColumn("__revoked", F.lit(True)))
    state = permission_state(perms)
    joined = state.join(targets, ["user_id", "project_id"], "left")
    return joined.select(
        *PERMISSION_COLUMNS[:5],
        F.when(F.col("__revoked"), F.lit(False)).otherwise(F.col("is_active")).alias("is_active"))


def audit_events(requests: DataFrame) -> DataFrame:
    """One audit row per access request; ids are stable across reruns."""
    return requests.select(
        stable_id(F.lit("access_request"), "request_id").alias("audit_id"),
        F.col("requested_by").alias("user_id"),
        F.concat(F.lit("permission_"), F.col("request_type")).alias("action"),
        F.lit("user_permissions").alias("resource_type"),
        F.col("project_id").alias("resource_id"),
        F.lit(None).cast("string").alias("ip_address"),
        F.lit(None).cast("string").alias("user_agent"),
        F.col("requested_at").alias("accessed_at"))


def audited_read(df: DataFrame, perms: DataFrame, user: str | DataFrame, now: str | dt.datetime,
                 key: list[str], resource_type: str = "project_costs") -> tuple[DataFrame, DataFrame]:
    """Visible rows and one ``dashboard_view`` audit row per returned row.

    The caller appends the audit rows explicitly; reading has no side effect.
    """
    who = _user_frame(perms, user)
    rows = visible_rows(df, perms, who)
    now_ts = to_datetime(now)
    user_col = F.lit(user) if isinstance(user, str) else who.scalar()
    audit = rows.select(*key).withColumn("__user", user_col).select(
        stable_id("__user", *key, F.lit(str(now_ts))).alias("audit_id"),
        F.col("__user").alias("user_id"),
        F.lit("dashboard_view").alias("action"),
        F.lit(resource_type).alias("resource_type"),
        F.col("project_id").alias("resource_id"),
        F.lit(now_ts).alias("accessed_at"))
    return rows, audit


def access_logs(audit: DataFrame, as_of: str | dt.date, days: int = 7) -> DataFrame:
    return (audit.filter(ts_since("accessed_at", as_of, days))
            .select(*AUDIT_COLUMNS, F.to_date("accessed_at").alias("access_date"),
                    F.hour("accessed_at").alias("access_hour"))
            .orderBy(F.col("accessed_at").desc(), "audit_id"))


def mask_audit_logs(audit: DataFrame) -> DataFrame:
    """Mask e-mail local parts, the last two IPv4 octets and user-agent details."""
    user, ip, agent = F.col("user_id"), F.col("ip_address"), F.col("user_agent")
    dots = F.length(ip) - F.length(F.replace(ip, F.lit("."), F.lit("")))
    return audit.select(
        "audit_id",
        F.when(user.contains("@"), F.concat(F.substring_index(user, "@", 1), F.lit("@***")))
        .otherwise(user).alias("user_id"),
        "action", "resource_type", "resource_id",
        F.when(dots >= 2, F.concat(F.substring_index(ip, ".", 2), F.lit(".***.***")))
        .otherwise(ip).alias("ip_address"),
        F.concat(F.substring_index(agent, " ", 1), F.lit(" ***")).alias("user_agent"),
        "accessed_at")


def access_patterns(audit: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    return (audit.filter(ts_since("accessed_at", as_of, days))
            .groupBy("user_id", "action", "resource_type")
            .agg(F.count(F.lit(1)).alias("access_count"),
                 F.min("accessed_at").alias("first_access"),
                 F.max("accessed_at").alias("last_access"),
                 F.countDistinct(F.to_date("accessed_at")).alias("active_days")))


def suspicious_activity(audit: DataFrame, as_of: str | dt.date, days: int = 7) -> DataFrame:
    """User-hours with more events than the user's hourly mean plus one sd.

    Events are counted per user-hour first; the per-user statistics are a
    second aggregate joined back, so a heavy user never becomes one window
    partition holding raw events.
    """
    hourly = (audit.filter(ts_since("accessed_at", as_of, days) & F.col("user_id").isNotNull())
              .groupBy("user_id", F.date_trunc("hour", "accessed_at").alias("access_hour"))
              .agg(F.count(F.lit(1)).alias("event_count")))
    stats = (hourly.groupBy("user_id")
             .agg(F.avg(F.col("event_count").cast("double")).alias("user_mean"),
                  F.stddev_samp(F.col("event_count").cast("double")).alias("user_sd")))
    joined = hourly.join(stats, "user_id").filter(
        F.col("user_sd").isNotNull() & (F.col("event_count") > F.col("user_mean") + F.col("user_sd")))
    return joined.select(
        "user_id", "access_hour", "event_count", "user_mean", "user_sd",
        F.when(F.col("event_count") > F.col("user_mean") + 2 * F.col("user_sd"), "HIGH")
        .otherwise("MEDIUM").alias("risk_level"))


def permission_audit_trail(perms: DataFrame) -> DataFrame:
    return (perms.select(*PERMISSION_COLUMNS,
                         F.when(is_active(), "ACTIVE").otherwise("REVOKED").alias("grant_status"))
            .orderBy(F.col("granted_at").desc_nulls_last()))


def orphaned_permissions(perms: DataFrame, costs: DataFrame) -> DataFrame:
    projects = costs.select("project_id").distinct()
    return perms.filter(is_active()).join(projects, "project_id", "left_anti").select(*PERMISSION_COLUMNS)


def excessive_permissions(perms: DataFrame, max_projects: int = 10) -> DataFrame:
    per_user = (perms.filter(is_active()).groupBy("user_id")
                .agg(F.countDistinct("project_id").alias("active_projects"),
                     F.count(F.when(is_admin(), 1)).alias("admin_grants"),
                     F.max("granted_at").alias("last_grant")))
    return per_user.filter((F.col("active_projects") > max_projects) | (F.col("admin_grants") > 0))


def policy_status(tables: dict[str, DataFrame]) -> DataFrame:
    """'ACTIVE' for each table that returns at least one row, else 'NOT_APPLIED'.

    Each probe reads at most one row of its table.
    """
    probes = [df.select(F.lit(1).alias("x")).limit(1)
              .agg((F.count(F.lit(1)) > 0).alias("any_row"))
              .select(F.lit(name).alias("table_name"),
                      F.when(F.col("any_row"), "ACTIVE").otherwise("NOT_APPLIED").alias("policy_status"))
              for name, df in tables.items()]
    out = probes[0]
    for p in probes[1:]:
        out = out.unionByName(p)
    return out


def security_alerts(findings: DataFrame, now: str | dt.datetime) -> DataFrame:
    now_ts = to_datetime(now)
    return findings.select(
        stable_id(F.lit("suspicious_activity"), "user_id", "access_hour").alias("alert_id"),
        F.lit("suspicious_activity").alias("alert_type"),
        F.concat(F.lit("ALERT: suspicious_activity - "),
                 F.format_string("%s made %d requests in the hour starting %s (mean %.1f)",
                                 F.col("user_id"), F.col("event_count"),
                                 F.date_format("access_hour", "yyyy-MM-dd HH:mm"),
                                 F.col("user_mean"))).alias("alert_message"),
        F.when(F.col("risk_level") == "HIGH", "high").otherwise("medium").alias("severity"),
        F.lit(now_ts).alias("created_at"),
        F.lit("open").alias("status"),
        "user_id", "access_hour")


def rotate_permissions(perms: DataFrame, audit: DataFrame, as_of: str | dt.date,
                       days: int = 90) -> DataFrame:
    """Deactivate non-admin grants of users whose latest access is older than
    ``days``; users without audit rows are left as they are."""
    cutoff = to_datetime(to_date(as_of) - dt.timedelta(days=days))
    dormant = (audit.filter(F.col("user_id").isNotNull()).groupBy("user_id")
               .agg(F.max("accessed_at").alias("__last"))
               .filter(F.col("__last") < F.lit(cutoff)).select("user_id", F.lit(True).alias("__dormant")))
    joined = perms.join(dormant, "user_id", "left")
    deactivate = F.coalesce(F.col("__dormant"), F.lit(False)) & ~F.coalesce(is_admin(), F.lit(False))
    return joined.select(*PERMISSION_COLUMNS[:5],
                         F.when(deactivate, F.lit(False)).otherwise(F.col("is_active")).alias("is_active"))


def monthly_security_report(audit: DataFrame, as_of: str | dt.date, months: int = 12) -> DataFrame:
    start = F.add_months(F.lit(to_date(as_of)), -months)
    return (audit.filter(F.col("accessed_at") >= start.cast("timestamp"))
            .groupBy(F.date_trunc("month", "accessed_at").cast("date").alias("month"))
            .agg(F.countDistinct("user_id").alias("unique_users"),
                 F.count(F.lit(1)).alias("total_events"),
                 F.countDistinct("resource_type").alias("resource_types"),
                 F.count(F.when(F.col("action") == "dashboard_view", 1)).alias("views"),
                 F.count(F.when(F.col("action") == "data_export", 1)).alias("exports"),
                 F.count(F.when(F.col("action") == "anomaly_acknowledge", 1)).alias("acknowledgements")))
