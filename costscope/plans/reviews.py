"""Named queries that look back on outages, accesses, anomalies, recommendations and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costscope.operators import reviews
from costscope.plans.common import (
    CURRENT_CONFIG_SQL,
    DEFAULT_AS_OF,
    RATE_SQL,
    cost_basis,
    cost_ctes,
    infra_export_sql,
    sql_with,
    start_of,
)
from costscope.sources.tables import Tables


def pipeline_outages(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Outages of each pipeline, and whether it recovered within two hours."""
    return reviews.pipeline_outages(Tables(spark, source_dir).pipeline_logs, start_of(as_of))


PIPELINE_OUTAGES_SQL = f"""
WITH runs AS (
  SELECT *, coalesce(sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END) OVER (
              PARTITION BY pipeline_name ORDER BY start_time, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS part
  FROM (SELECT DISTINCT ON (log_id) * FROM pipeline_logs)),
outages AS (
  SELECT pipeline_name, arg_min(log_id, (start_time, log_id)) FILTER (status = 'failed') AS first_log_id,
         min(start_time) FILTER (status = 'failed') AS started_at, min(start_time) FILTER (status = 'success') AS recovered_at,
         count(*) FILTER (status = 'failed') AS failed_runs
  FROM runs GROUP BY pipeline_name, part HAVING count(*) FILTER (status = 'failed') > 0),
timed AS (
  SELECT *, (epoch_us(coalesce(recovered_at, TIMESTAMPTZ '{DEFAULT_AS_OF} 00:00:00+00')) - epoch_us(started_at)) / 3.6e9 AS outage_hours
  FROM outages)
SELECT t.*, outage_hours <= 2 AS within_limit, r.error_message FROM timed t JOIN runs r ON r.log_id = t.first_log_id
"""


def unauthorized_access(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logged accesses to projects for which the user held no active grant at that time."""
    t = Tables(spark, source_dir)
    return reviews.unauthorized_access(t.audit_logs, t.user_permissions)


UNAUTHORIZED_ACCESS_SQL = """
WITH held AS (
  SELECT a.audit_id, p.project_id = a.resource_id AS own, p.permission_level, coalesce(p.is_active, false) AS active,
         row_number() OVER (PARTITION BY a.audit_id, p.project_id ORDER BY p.granted_at DESC, coalesce(p.is_active, false) DESC,
                            coalesce(p.permission_level = 'admin', false) DESC) AS rn
  FROM audit_logs a JOIN user_permissions p ON p.user_id = a.user_id AND p.granted_at <= a.accessed_at),
counted AS (SELECT audit_id, bool_or(active) AS allowed FROM held WHERE rn = 1 AND (own OR permission_level = 'admin') GROUP BY audit_id)
SELECT a.audit_id, a.user_id, a.resource_id AS project_id, a.action, a.resource_type, a.accessed_at,
       CASE WHEN c.audit_id IS NULL THEN 'no_grant' ELSE 'inactive_grant' END AS reason
FROM audit_logs a LEFT JOIN counted c ON a.audit_id = c.audit_id
WHERE a.user_id IS NOT NULL AND a.resource_id IS NOT NULL AND NOT coalesce(c.allowed, false)
"""


def anomaly_cost_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored anomaly, the clusters whose cost that day differed most from their week before."""
    return reviews.anomaly_cost_drivers(Tables(spark, source_dir).anomaly_records, cost_basis(spark, source_dir).valid_usage)


ANOMALY_COST_DRIVERS_SQL = sql_with("""
SELECT *, rank() OVER (PARTITION BY anomaly_id ORDER BY abs(change) DESC) AS driver_rank
FROM (SELECT *, day_cost - usual_cost AS change
      FROM (SELECT a.anomaly_id, a.project_id, a.usage_date, u.workspace_id, u.cluster_id, u.compute_type,
                   coalesce(round(sum(u.dbu_cost) FILTER (u.usage_date = a.usage_date), 2), 0)::DECIMAL(18,2) AS day_cost,
                   coalesce(round(sum(u.dbu_cost) FILTER (u.usage_date < a.usage_date) / 7, 2), 0)::DECIMAL(18,2) AS usual_cost
            FROM anomaly_records a JOIN valid_usage u ON u.project_id = a.project_id
             AND u.usage_date BETWEEN a.usage_date - 7 AND a.usage_date
            GROUP BY ALL))
""", *cost_ctes())


def recommendation_savings(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whether implemented recommendations lowered their project's daily cost as promised."""
    basis = cost_basis(spark, source_dir)
    return reviews.recommendation_savings(Tables(spark, source_dir).recommendation_records, basis.valid_usage, basis.infra_daily, as_of)


RECOMMENDATION_SAVINGS_SQL = sql_with(f"""
SELECT *, cost_before - cost_after AS realized_savings FROM (
  SELECT recommendation_id, project_id, recommendation_type, potential_savings,
         round(coalesce((SELECT sum(cost) FROM spent s WHERE s.project_id = r.project_id AND s.usage_date BETWEEN done - 7 AND done - 1), 0) / 7,
               2)::DECIMAL(18,2) AS cost_before,
         days_after,
         CASE WHEN days_after > 0 THEN round(coalesce((SELECT sum(cost) FROM spent s WHERE s.project_id = r.project_id
           AND s.usage_date BETWEEN done + 1 AND done + days_after), 0) / days_after, 2)::DECIMAL(18,2) END AS cost_after
  FROM (SELECT *, least(7, greatest(0, DATE '{DEFAULT_AS_OF}' - done - 1))::INT AS days_after
        FROM (SELECT *, CAST(timezone('UTC', implemented_at) AS DATE) AS done FROM recommendation_records
              WHERE status = 'implemented' AND implemented_at IS NOT NULL)) r)
""", *cost_ctes(), ("spent", """
SELECT project_id, usage_date, dbu_cost AS cost FROM valid_usage
UNION ALL SELECT project_id, usage_date, infra_cost FROM valid_infra
"""))


def monthly_chargeback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's compute and infra money billed to projects."""
    t = Tables(spark, source_dir)
    return reviews.monthly_chargeback(t.billing_usage, t.workspace_config, cost_basis(spark, source_dir).infra_export)


MONTHLY_CHARGEBACK_SQL = sql_with("""
SELECT month, project_id, min(team) AS team, round(coalesce(sum(dbu), 0), 2) AS dbu_cost,
       round(coalesce(sum(dbu) FILTER (inferred), 0), 2) AS inferred_cost, round(coalesce(sum(infra), 0), 2) AS infra_cost,
       round(coalesce(sum(dbu), 0) + coalesce(sum(infra), 0), 2) AS total_cost
FROM (SELECT date_trunc('month', usage_date)::DATE AS month, coalesce(r.project_id, o.project_id) AS project_id, team,
             usage_quantity * rate AS dbu, r.project_id IS NULL AND o.project_id IS NOT NULL AS inferred, NULL AS infra
      FROM rated r LEFT JOIN owners o ON r.cluster_id = o.cluster_id WHERE usage_quantity >= 0 AND usage_quantity * rate >= 0
      UNION ALL
      SELECT date_trunc('month', usage_date)::DATE, nullif(lower(trim(project_id)), ''), NULL, NULL, false, infra_cost
      FROM infra_export WHERE infra_cost >= 0)
GROUP BY month, project_id
""", ("current_config", CURRENT_CONFIG_SQL), ("infra_export", infra_export_sql()), ("records", """
SELECT DISTINCT ON (record_id) *, nullif(lower(trim(tags['ProjectID'])), '') AS project_id, tags['Team'] AS team FROM billing_usage
"""), ("rated", f"""
SELECT u.*, {RATE_SQL} AS rate FROM records u JOIN current_config c ON u.workspace_id = c.workspace_id WHERE c.is_active
"""), ("owners", """
SELECT cluster_id, project_id FROM (
  SELECT cluster_id, project_id, row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, project_id) AS rn
  FROM records WHERE cluster_id IS NOT NULL AND project_id IS NOT NULL GROUP BY cluster_id, project_id) WHERE rn = 1
"""))
