"""Access control and audit queries against their reference SQL and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from costscope.operators import access as ops
from costscope.plans import access as q
from costscope.plans.common import cost_basis
from costscope.sources.tables import Tables
from tests.compare import assert_matches_sql, spark_rows
from tests.conftest import duck_views

CASES = [
    (q.visible_rows, q.VISIBLE_ROWS_SQL, False),
    (q.visible_anomalies, q.VISIBLE_ANOMALIES_SQL, False),
    (q.visible_forecasts, q.VISIBLE_FORECASTS_SQL, False),
    (q.visible_recommendations, q.VISIBLE_RECOMMENDATIONS_SQL, False),
    (q.visible_records, q.VISIBLE_RECORDS_SQL, False),
    (q.apply_grants, q.APPLY_GRANTS_SQL, False),
    (q.apply_revocations, q.APPLY_REVOCATIONS_SQL, False),
    (q.access_logs, q.ACCESS_LOGS_SQL, True),
    (q.mask_audit_logs, q.MASK_AUDIT_LOGS_SQL, False),
    (q.access_patterns, q.ACCESS_PATTERNS_SQL, False),
    (q.suspicious_activity, q.SUSPICIOUS_ACTIVITY_SQL, False),
    (q.permission_audit_trail, q.PERMISSION_AUDIT_TRAIL_SQL, False),
    (q.orphaned_permissions, q.ORPHANED_PERMISSIONS_SQL, False),
    (q.excessive_permissions, q.EXCESSIVE_PERMISSIONS_SQL, False),
    (q.policy_status, q.POLICY_STATUS_SQL, False),
    (q.rotate_permissions, q.ROTATE_PERMISSIONS_SQL, False),
    (q.monthly_security_report, q.MONTHLY_SECURITY_REPORT_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql, ordered):
    source = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, source), duck_views(source), sql, ordered=ordered)


def _perms(spark, rows):
    """Permission rows; the users and grants passed in are made up for the tests."""
    return spark.createDataFrame(rows, "user_id string, project_id string, permission_level string, "
                                       "granted_at timestamp, granted_by string, is_active boolean")


def test_admin_sees_everything_and_stranger_nothing(spark, sf_small):
    costs = cost_basis(spark, sf_small).project_costs.select(*q.COST_VIEW)
    import datetime as dt
    t0 = dt.datetime(2025, 1, 1)
    perms = _perms(spark, [("boss@x.io", "p-none", "admin", t0, None, True),
                           ("ex@x.io", "p-none", "admin", t0, None, None)])
    assert ops.visible_rows(costs, perms, "boss@x.io").count() == costs.count()
    assert ops.visible_rows(costs, perms, "ex@x.io").count() == 0
    assert ops.visible_rows(costs, perms, "nobody@x.io").count() == 0


def test_grant_after_revoke_reactivates_and_keeps_time(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    perms = _perms(spark, [("admin@x.io", "p1", "admin", t0, None, True),
                           ("u@x.io", "p1", "write", t0, "admin@x.io", False)])
    reqs = spark.createDataFrame(
        [("r1", "grant", "u@x.io", "p1", None, "admin@x.io", t1),
         ("r2", "grant", "u@x.io", "p2", "read", "u@x.io", t1)],
        "request_id string, request_type string, user_id string, project_id string, "
        "permission_level string, requested_by string, requested_at timestamp")
    out = {(r.user_id, r.project_id): r for r in ops.apply_grants(perms, reqs).collect()}
    assert out[("u@x.io", "p1")].is_active is True
    assert out[("u@x.io", "p1")].permission_level == "read"
    assert out[("u@x.io", "p1")].granted_at == t0
    assert ("u@x.io", "p2") not in out
    outcomes = {r.request_id: r.outcome for r in ops.request_outcomes(perms, reqs).collect()}
    assert outcomes == {"r1": "accepted", "r2": "rejected"}


def test_audit_rows_match_visible_rows(spark, sf_small):
    rows, audit = q.audited_read_with_rows(spark, sf_small)
    assert audit.count() == rows.count()
    assert audit.select("audit_id").distinct().count() == audit.count()
    assert audit.filter(F.col("action") != "dashboard_view").count() == 0


def test_audit_events_and_alert_ids_unique(spark, sf_small):
    events = q.audit_events(spark, sf_small)
    assert events.select("audit_id").distinct().count() == events.count()
    assert events.count() == spark.read.parquet(f"{sf_small}/access_requests.parquet").count()
    alerts = q.security_alerts(spark, sf_small)
    assert alerts.count() == q.suspicious_activity(spark, sf_small).count()
    assert alerts.filter(~F.col("alert_message").startswith("ALERT: suspicious_activity - ")).count() == 0


def test_masking_edge_cases(spark):
    # Made-up audit rows for the masking rules.
    audit = spark.createDataFrame(
        [("a1", "jane.doe@corp.example", "10.1.2.3", "Mozilla/5.0 (X11)"),
         ("a2", "svc-principal-42", None, "curl"),
         ("a3", None, "2001:db8::1", None)],
        "audit_id string, user_id string, ip_address string, user_agent string")
    for c in ["action", "resource_type", "resource_id"]:
        audit = audit.withColumn(c, F.lit(None).cast("string"))
    audit = audit.withColumn("accessed_at", F.current_timestamp())
    got = spark_rows(ops.mask_audit_logs(audit), ["audit_id", "user_id", "ip_address", "user_agent"])
    assert sorted(got) == [("a1", "jane.doe@***", "10.1.***.***", "Mozilla/5.0 ***"),
                           ("a2", "svc-principal-42", None, "curl ***"),
                           ("a3", None, "2001:db8::1", None)]


def test_audit_events_match_requests(spark, sf_small):
    sql = """SELECT requested_by AS user_id, 'permission_' || request_type AS action,
                    'user_permissions' AS resource_type, project_id AS resource_id,
                    NULL::VARCHAR AS ip_address, NULL::VARCHAR AS user_agent, requested_at AS accessed_at
             FROM access_requests"""
    cols = ["user_id", "action", "resource_type", "resource_id", "ip_address", "user_agent", "accessed_at"]
    assert_matches_sql(q.audit_events(spark, sf_small), duck_views(sf_small), sql, columns=cols)


def test_security_alerts_follow_findings(spark, sf_small):
    sql = f"""SELECT user_id, access_hour, CASE WHEN risk_level = 'HIGH' THEN 'high' ELSE 'medium' END AS severity,
                     'suspicious_activity' AS alert_type, 'open' AS status
              FROM ({q.SUSPICIOUS_ACTIVITY_SQL}) s"""
    cols = ["user_id", "access_hour", "severity", "alert_type", "status"]
    assert_matches_sql(q.security_alerts(spark, sf_small), duck_views(sf_small), sql, columns=cols)


def test_row_filter_drops_other_projects_before_the_first_shuffle(spark, sf_small):
    perms = Tables(spark, sf_small).user_permissions
    limited, basis = ops.busiest_limited_user(perms), cost_basis(spark, sf_small)
    by_list = basis.filtered(ops.row_filter(perms, limited)).project_costs
    plan = by_list._jdf.queryExecution().optimizedPlan().toString().splitlines()
    above_scans = [before for before, line in zip(plan, plan[1:]) if "Relation" in line and "tags#" in line]
    assert len(above_scans) == 2 and all("Filter" in line and ("plat-" in line or "INSET" in line) for line in above_scans)
    by_join = basis.filtered(ops.row_filter(perms, limited, listed=1)).project_costs
    assert sorted(spark_rows(by_list), key=repr) == sorted(spark_rows(by_join), key=repr)
    admin = perms.filter("is_active and permission_level = 'admin'").select("user_id").limit(1)
    rows = spark.range(5).withColumn("project_id", F.lit("anything"))
    assert ops.row_filter(perms, admin)(rows) is rows
