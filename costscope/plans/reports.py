"""Named dashboard report queries and readers of the stored records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costscope.operators import records, reports
from costscope.plans.common import (
    DEFAULT_AS_OF,
    cost_basis,
    cost_ctes,
    current_forecasts_sql,
    date_minus,
    sql_with,
)
from costscope.session import fresh_output_dir
from costscope.sources.tables import Tables

D7 = date_minus(DEFAULT_AS_OF, 7)
D30 = date_minus(DEFAULT_AS_OF, 30)
D90 = date_minus(DEFAULT_AS_OF, 90)
NEXT7 = date_minus(DEFAULT_AS_OF, -7)
TS30 = f"TIMESTAMPTZ '{D30} 00:00:00+00'"
TS7 = f"TIMESTAMPTZ '{D7} 00:00:00+00'"


def _costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return cost_basis(spark, source_dir).project_costs


def _costs_of(spark: SparkSession, source_dir: str, anomalies: DataFrame) -> DataFrame:
    """Cost rows without infra for the projects and days of ``anomalies`` only."""
    day = ["project_id", "usage_date"]
    days = anomalies.select(*day).distinct()
    return cost_basis(spark, source_dir).filtered(lambda rows: rows.join(days, day, "left_semi")).usage_costs


def _current(spark: SparkSession, source_dir: str) -> DataFrame:
    return records.current_forecasts(Tables(spark, source_dir).forecast_records)


def daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily cost per project and region with distinct cluster counts."""
    return reports.daily_summary(cost_basis(spark, source_dir))


DAILY_SUMMARY_SQL = sql_with("""
SELECT c.project_id, c.usage_date, c.region, c.dbu_cost, c.infra_cost, c.total_cost,
       coalesce(k.cluster_count, 0) AS cluster_count
FROM (SELECT project_id, usage_date, region, sum(dbu_cost) AS dbu_cost, sum(infra_cost) AS infra_cost,
             sum(total_cost) AS total_cost
      FROM project_costs GROUP BY project_id, usage_date, region) c
LEFT JOIN (SELECT project_id, usage_date, region, count(DISTINCT cluster_id) AS cluster_count
           FROM valid_usage GROUP BY project_id, usage_date, region) k
  ON c.project_id = k.project_id AND c.usage_date = k.usage_date AND c.region IS NOT DISTINCT FROM k.region
""", *cost_ctes())


def open_anomalies(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open anomalies of the last 30 days with region and compute type of their cost rows."""
    anomalies = Tables(spark, source_dir).anomaly_records
    return reports.open_anomalies(anomalies, _costs_of(spark, source_dir, reports.recent_open(anomalies, as_of)), as_of)


OPEN_ANOMALIES_SQL = sql_with(f"""
SELECT a.anomaly_id, a.project_id, a.usage_date, c.region, c.compute_type, a.actual_cost,
       a.expected_cost, a.anomaly_type, a.severity, a.detected_at
FROM anomaly_records a JOIN project_costs c ON a.project_id = c.project_id AND a.usage_date = c.usage_date
WHERE a.status = 'open' AND a.detected_at >= {TS30}
""", *cost_ctes())


def cost_trends(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Last 30 days of daily summaries with previous-row totals and a 7-row mean."""
    return reports.cost_trends(daily_summary(spark, source_dir), as_of)


COST_TRENDS_SQL = sql_with(f"""
SELECT project_id, usage_date, region, total_cost,
       lag(total_cost, 1) OVER w AS prev_day_cost,
       lag(total_cost, 7) OVER w AS prev_week_cost,
       avg(CAST(total_cost AS DOUBLE)) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7
FROM (SELECT project_id, usage_date, region, sum(total_cost) AS total_cost
      FROM project_costs WHERE usage_date >= DATE '{D30}' GROUP BY project_id, usage_date, region) d
WINDOW w AS (PARTITION BY project_id ORDER BY usage_date, region NULLS FIRST)
""", *cost_ctes())


def cost_trends_with_forecast(spark: SparkSession, source_dir: str,
                              as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Last-30-day actual costs with changes and moving means, then next-week forecasts."""
    return reports.cost_trends_with_forecast(_costs(spark, source_dir), _current(spark, source_dir), as_of)


COST_TRENDS_WITH_FORECAST_SQL = sql_with(f"""
SELECT project_id, usage_date AS cost_date, region, compute_type, 'actual' AS data_type,
       total_cost AS cost, lag(total_cost, 1) OVER w AS lag_1, lag(total_cost, 7) OVER w AS lag_7,
       avg(CAST(total_cost AS DOUBLE)) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7,
       avg(CAST(total_cost AS DOUBLE)) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30,
       CASE WHEN lag(total_cost, 1) OVER w > 0 THEN 100.0 * CAST(total_cost - lag(total_cost, 1) OVER w AS DOUBLE)
            / CAST(lag(total_cost, 1) OVER w AS DOUBLE) END AS day_change_pct,
       CASE WHEN lag(total_cost, 7) OVER w > 0 THEN 100.0 * CAST(total_cost - lag(total_cost, 7) OVER w AS DOUBLE)
            / CAST(lag(total_cost, 7) OVER w AS DOUBLE) END AS week_change_pct
FROM project_costs WHERE usage_date >= DATE '{D30}'
WINDOW w AS (PARTITION BY project_id ORDER BY usage_date, region NULLS FIRST, compute_type NULLS FIRST)
UNION ALL
SELECT project_id, forecast_date, NULL, NULL, 'forecast', predicted_cost, NULL, NULL, NULL, NULL, NULL, NULL
FROM current_forecasts WHERE forecast_date BETWEEN DATE '{DEFAULT_AS_OF}' AND DATE '{NEXT7}'
""", *cost_ctes(), current_forecasts_sql())


def compute_breakdown(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Last-week spend per compute type and region, largest first."""
    return reports.compute_breakdown(cost_basis(spark, source_dir), as_of)


COMPUTE_BREAKDOWN_SQL = sql_with(f"""
SELECT c.*, coalesce(k.cluster_count, 0) AS cluster_count
FROM (SELECT compute_type, region, sum(dbu_cost) AS dbu_cost, sum(infra_cost) AS infra_cost,
             sum(total_cost) AS total_cost, count(DISTINCT project_id) AS project_count,
             avg(CAST(total_cost AS DOUBLE)) AS avg_cost
      FROM project_costs WHERE usage_date >= DATE '{D7}' GROUP BY compute_type, region) c
LEFT JOIN (SELECT compute_type, region, count(DISTINCT cluster_id) AS cluster_count
           FROM valid_usage WHERE usage_date >= DATE '{D7}' GROUP BY compute_type, region) k
  ON c.compute_type = k.compute_type AND c.region IS NOT DISTINCT FROM k.region
ORDER BY c.total_cost DESC
""", *cost_ctes())


def anomaly_details(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Last-30-day anomalies with cost context, deviation and severity score."""
    anomalies = Tables(spark, source_dir).anomaly_records
    return reports.anomaly_details(anomalies, _costs_of(spark, source_dir, reports.recently_detected(anomalies, as_of)), as_of)


ANOMALY_DETAILS_SQL = sql_with(f"""
SELECT a.anomaly_id, a.project_id, a.usage_date, c.region, c.compute_type, a.actual_cost,
       a.expected_cost,
       CASE WHEN a.expected_cost > 0 THEN 100.0 * CAST(a.actual_cost - a.expected_cost AS DOUBLE)
            / CAST(a.expected_cost AS DOUBLE) END AS deviation_pct,
       a.severity,
       CASE a.severity WHEN 'critical' THEN 4 WHEN 'high' THEN 3 WHEN 'medium' THEN 2
                       WHEN 'low' THEN 1 ELSE 0 END AS severity_score,
       a.status, a.detected_at
FROM anomaly_records a
LEFT JOIN project_costs c ON a.project_id = c.project_id AND a.usage_date = c.usage_date
WHERE a.detected_at >= {TS30}
ORDER BY a.detected_at DESC, severity_score DESC
""", *cost_ctes())


def project_summary(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per project and region: last-week statistics, open anomalies and forecast figures."""
    t = Tables(spark, source_dir)
    return reports.project_summary(cost_basis(spark, source_dir), t.anomaly_records,
                                   _current(spark, source_dir), as_of)


PROJECT_SUMMARY_SQL = sql_with(f"""
SELECT s.project_id, s.region, s.active_days, s.dbu_cost, s.infra_cost, s.total_cost, s.avg_cost,
       s.max_cost, s.min_cost, s.sd_cost, coalesce(k.cluster_count, 0) AS cluster_count, s.last_date,
       coalesce(a.open_anomalies, 0) AS open_anomalies,
       coalesce(a.high_severity_anomalies, 0) AS high_severity_anomalies, a.last_detected,
       f.forecast_avg, f.forecast_sum, f.forecast_min, f.forecast_max,
       CASE WHEN f.forecast_avg > 0 AND s.avg_cost > 0
            THEN 100.0 * (f.forecast_avg - s.avg_cost) / s.avg_cost END AS forecast_change_pct,
       CASE WHEN s.sd_cost IS NULL OR s.avg_cost = 0 THEN 0.0
            ELSE 100.0 * s.sd_cost / s.avg_cost END AS volatility_pct
FROM (SELECT project_id, region, count(DISTINCT usage_date) AS active_days, sum(dbu_cost) AS dbu_cost,
             sum(infra_cost) AS infra_cost, sum(total_cost) AS total_cost,
             avg(CAST(total_cost AS DOUBLE)) AS avg_cost, max(total_cost) AS max_cost,
             min(total_cost) AS min_cost, stddev_samp(CAST(total_cost AS DOUBLE)) AS sd_cost,
             max(usage_date) AS last_date
      FROM project_costs WHERE usage_date >= DATE '{D7}' GROUP BY project_id, region) s
LEFT JOIN (SELECT project_id, region, count(DISTINCT cluster_id) AS cluster_count
           FROM valid_usage WHERE usage_date >= DATE '{D7}' GROUP BY project_id, region) k
  ON s.project_id = k.project_id AND s.region IS NOT DISTINCT FROM k.region
LEFT JOIN (SELECT project_id, count(*) AS open_anomalies, max(detected_at) AS last_detected,
                  count(*) FILTER (severity IN ('high', 'critical')) AS high_severity_anomalies
           FROM anomaly_records WHERE status = 'open' AND usage_date >= DATE '{D7}' GROUP BY project_id) a ON s.project_id = a.project_id
LEFT JOIN (SELECT project_id, avg(CAST(predicted_cost AS DOUBLE)) AS forecast_avg,
                  sum(predicted_cost) AS forecast_sum, min(predicted_cost) AS forecast_min,
                  max(predicted_cost) AS forecast_max
           FROM current_forecasts WHERE forecast_date BETWEEN DATE '{DEFAULT_AS_OF}' AND DATE '{NEXT7}'
           GROUP BY project_id) f ON s.project_id = f.project_id
""", *cost_ctes(), current_forecasts_sql())


def regional_analysis(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Last-week spend per region with distinct projects, clusters and compute types."""
    return reports.regional_analysis(cost_basis(spark, source_dir), as_of)


REGIONAL_ANALYSIS_SQL = sql_with(f"""
SELECT c.region, c.project_count, coalesce(k.cluster_count, 0) AS cluster_count, c.compute_types,
       c.dbu_cost, c.infra_cost, c.total_cost, c.avg_cost, c.last_date
FROM (SELECT region, count(DISTINCT project_id) AS project_count,
             count(DISTINCT compute_type) AS compute_types, sum(dbu_cost) AS dbu_cost,
             sum(infra_cost) AS infra_cost, sum(total_cost) AS total_cost,
             avg(CAST(total_cost AS DOUBLE)) AS avg_cost, max(usage_date) AS last_date
      FROM project_costs WHERE usage_date >= DATE '{D7}' GROUP BY region) c
LEFT JOIN (SELECT region, count(DISTINCT cluster_id) AS cluster_count
           FROM valid_usage WHERE usage_date >= DATE '{D7}' GROUP BY region) k
  ON c.region IS NOT DISTINCT FROM k.region
""", *cost_ctes())


def approx_regional_analysis(spark: SparkSession, source_dir: str,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Regional spend with approximate distinct project and cluster counts."""
    return reports.approx_regional_analysis(cost_basis(spark, source_dir), as_of)


def pending_recommendations(spark: SparkSession, source_dir: str,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Pending recommendations of the last week by priority, then savings."""
    return records.pending_recommendations(Tables(spark, source_dir).recommendation_records, as_of)


PENDING_RECOMMENDATIONS_SQL = f"""
SELECT recommendation_id, project_id, recommendation_type, title, potential_savings, priority,
       CASE priority WHEN 'high' THEN 3 WHEN 'medium' THEN 2 WHEN 'low' THEN 1 ELSE 0 END AS priority_score,
       created_at
FROM recommendation_records WHERE status = 'pending' AND created_at >= {TS7}
ORDER BY priority_score DESC, potential_savings DESC NULLS LAST, recommendation_id
"""


def weekly_cost_summary(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Weekly spend per project, region and compute type over the last 90 days."""
    return reports.weekly_cost_summary(cost_basis(spark, source_dir), as_of)


WEEKLY_COST_SUMMARY_SQL = sql_with(f"""
SELECT c.*, coalesce(k.cluster_count, 0) AS cluster_count
FROM (SELECT project_id, region, compute_type, CAST(date_trunc('week', usage_date) AS DATE) AS week_start,
             sum(dbu_cost) AS dbu_cost, sum(infra_cost) AS infra_cost, sum(total_cost) AS total_cost,
             avg(CAST(total_cost AS DOUBLE)) AS avg_cost, count(DISTINCT usage_date) AS active_days
      FROM project_costs WHERE usage_date >= DATE '{D90}' GROUP BY ALL) c
LEFT JOIN (SELECT project_id, region, compute_type,
                  CAST(date_trunc('week', usage_date) AS DATE) AS week_start,
                  count(DISTINCT cluster_id) AS cluster_count
           FROM valid_usage WHERE usage_date >= DATE '{D90}' GROUP BY ALL) k
  ON c.project_id = k.project_id AND c.region IS NOT DISTINCT FROM k.region
 AND c.compute_type = k.compute_type AND c.week_start = k.week_start
""", *cost_ctes())


def project_directory(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Projects active in the last 30 days per region."""
    return reports.project_directory(_costs(spark, source_dir), as_of)


PROJECT_DIRECTORY_SQL = sql_with(f"""
SELECT project_id, region, max(usage_date) AS last_activity, count(DISTINCT usage_date) AS active_days
FROM project_costs WHERE usage_date >= DATE '{D30}' GROUP BY project_id, region
""", *cost_ctes())


def region_directory(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Regions active in the last 30 days."""
    return reports.region_directory(_costs(spark, source_dir), as_of)


REGION_DIRECTORY_SQL = sql_with(f"""
SELECT region, count(DISTINCT project_id) AS project_count, max(usage_date) AS last_activity
FROM project_costs WHERE usage_date >= DATE '{D30}' GROUP BY region
""", *cost_ctes())


def bi_export(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Last-30-day cost rows with per-project anomaly, forecast and savings figures."""
    t = Tables(spark, source_dir)
    return reports.bi_export(_costs(spark, source_dir), t.anomaly_records, t.forecast_records,
                             t.recommendation_records, as_of)


BI_EXPORT_SQL = sql_with(f"""
SELECT c.project_id, c.usage_date, c.region, c.compute_type, c.dbu_cost, c.infra_cost, c.total_cost,
       a.anomaly_count, f.forecast_mean, f.forecast_sum, r.pending_savings, r.pending_count
FROM project_costs c
LEFT JOIN (SELECT project_id, count(*) AS anomaly_count FROM anomaly_records
           WHERE usage_date >= DATE '{D7}' GROUP BY project_id) a ON c.project_id = a.project_id
LEFT JOIN (SELECT project_id, avg(CAST(predicted_cost AS DOUBLE)) AS forecast_mean,
                  sum(predicted_cost) AS forecast_sum
           FROM forecast_records WHERE forecast_date >= DATE '{DEFAULT_AS_OF}' GROUP BY project_id) f
  ON c.project_id = f.project_id
LEFT JOIN (SELECT project_id, sum(potential_savings) AS pending_savings, count(*) AS pending_count
           FROM recommendation_records WHERE status = 'pending' GROUP BY project_id) r
  ON c.project_id = r.project_id
WHERE c.usage_date >= DATE '{D30}'
""", *cost_ctes())


# Stored anomaly and forecast readers.

def high_severity_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored anomalies of severity high or critical."""
    return records.high_severity_anomalies(Tables(spark, source_dir).anomaly_records)


HIGH_SEVERITY_ANOMALIES_SQL = """
SELECT anomaly_id, project_id, usage_date, actual_cost, expected_cost, anomaly_score, anomaly_type,
       severity, status, detected_at
FROM anomaly_records WHERE severity IN ('high', 'critical')
"""


def recent_anomalies(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                     project: str | None = None, severity: str | None = None) -> DataFrame:
    """Anomalies detected in the last week, newest first."""
    return records.recent_anomalies(Tables(spark, source_dir).anomaly_records, as_of, project, severity)


RECENT_ANOMALIES_SQL = f"""
SELECT anomaly_id, project_id, usage_date, actual_cost, expected_cost, anomaly_score, anomaly_type,
       severity, status, detected_at
FROM anomaly_records WHERE detected_at >= {TS7}
ORDER BY detected_at DESC, anomaly_id
"""


def anomaly_summary(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Counts and means of last-30-day anomalies by severity and type."""
    return records.anomaly_summary(Tables(spark, source_dir).anomaly_records, as_of)


ANOMALY_SUMMARY_SQL = f"""
SELECT severity, anomaly_type, count(*) AS anomaly_count,
       avg(CAST(actual_cost AS DOUBLE)) AS avg_actual, avg(CAST(expected_cost AS DOUBLE)) AS avg_expected,
       avg(CAST(anomaly_score AS DOUBLE)) AS avg_score
FROM anomaly_records WHERE detected_at >= {TS30}
GROUP BY severity, anomaly_type
ORDER BY severity NULLS FIRST, anomaly_count DESC
"""


def project_forecasts(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                      project: str | None = None) -> DataFrame:
    """Current forecasts for the next 7 days."""
    return records.project_forecasts(_current(spark, source_dir), as_of, project)


PROJECT_FORECASTS_SQL = sql_with(f"""
SELECT forecast_id, project_id, forecast_date, predicted_cost, confidence_lower, confidence_upper,
       model_version, created_at
FROM current_forecasts WHERE forecast_date BETWEEN DATE '{DEFAULT_AS_OF}' AND DATE '{NEXT7}'
ORDER BY project_id, forecast_date, forecast_id
""", current_forecasts_sql())


def forecast_summary(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per project figures of the next week's current forecasts."""
    return records.forecast_summary(_current(spark, source_dir), as_of)


FORECAST_SUMMARY_SQL = sql_with(f"""
SELECT project_id, count(*) AS forecast_days, avg(CAST(predicted_cost AS DOUBLE)) AS avg_predicted,
       min(predicted_cost) AS min_predicted, max(predicted_cost) AS max_predicted,
       sum(predicted_cost) AS total_predicted
FROM current_forecasts WHERE forecast_date BETWEEN DATE '{DEFAULT_AS_OF}' AND DATE '{NEXT7}'
GROUP BY project_id ORDER BY total_predicted DESC, project_id
""", current_forecasts_sql())


def forecast_accuracy(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Last week's current forecasts against actual daily totals."""
    return records.forecast_accuracy(_current(spark, source_dir), _costs(spark, source_dir), as_of)


FORECAST_ACCURACY_SQL = sql_with(f"""
SELECT f.forecast_id, f.project_id, f.forecast_date, f.predicted_cost, a.actual_cost,
       abs(f.predicted_cost - a.actual_cost) AS abs_error,
       CASE WHEN a.actual_cost <> 0 THEN CAST(abs(f.predicted_cost - a.actual_cost) AS DOUBLE)
            / CAST(a.actual_cost AS DOUBLE) * 100 END AS pct_error
FROM current_forecasts f
JOIN (SELECT project_id, usage_date, sum(total_cost) AS actual_cost FROM project_costs
      GROUP BY project_id, usage_date) a
  ON f.project_id = a.project_id AND f.forecast_date = a.usage_date
WHERE f.forecast_date >= DATE '{D7}' AND f.forecast_date < DATE '{DEFAULT_AS_OF}'
""", *cost_ctes(), current_forecasts_sql())


def overall_forecast_accuracy(spark: SparkSession, source_dir: str,
                              as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One-row mean absolute and percentage forecast error."""
    return records.overall_forecast_accuracy(forecast_accuracy(spark, source_dir, as_of))


OVERALL_FORECAST_ACCURACY_SQL = f"""
WITH acc AS ({FORECAST_ACCURACY_SQL})
SELECT avg(CAST(abs_error AS DOUBLE)) AS mean_abs_error, avg(pct_error) AS mean_pct_error,
       count(*) AS compared FROM acc
"""


def cost_report_allocated(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily, weekly, compute, project and regional cost reports over allocated infra cost."""
    basis = cost_basis(spark, source_dir).store_clusters(fresh_output_dir(spark, "cluster-usage"))
    return reports.allocated_cost_report(basis.exact_allocated_costs, as_of)


COST_REPORT_ALLOCATED_SQL = sql_with(f"""
SELECT report, period_start, project_id, region, compute_type, round(sum(dbu), 2) AS dbu_cost, round(sum(infra), 2) AS infra_cost,
       round(sum(dbu + infra), 2) AS total_cost, count(DISTINCT project) AS project_count, avg(dbu + infra) AS avg_cost
FROM (
  SELECT 'daily_summary' AS report, usage_date AS period_start, project_id, region, NULL AS compute_type, project_id AS project, dbu, infra
  FROM allocated
  UNION ALL SELECT 'weekly_cost_summary', CAST(date_trunc('week', usage_date) AS DATE), project_id, region, compute_type, project_id, dbu, infra
  FROM allocated WHERE usage_date >= DATE '{D90}'
  UNION ALL SELECT 'compute_breakdown', NULL, NULL, region, compute_type, project_id, dbu, infra FROM allocated WHERE usage_date >= DATE '{D7}'
  UNION ALL SELECT 'project_summary', NULL, project_id, region, NULL, project_id, dbu, infra FROM allocated WHERE usage_date >= DATE '{D7}'
  UNION ALL SELECT 'regional_analysis', NULL, NULL, region, NULL, project_id, dbu, infra FROM allocated WHERE usage_date >= DATE '{D7}')
GROUP BY report, period_start, project_id, region, compute_type
""", *cost_ctes(), ("usage_rows", """
SELECT project_id, usage_date, region, compute_type, CAST(sum(dbu_cost) AS DOUBLE) AS dbu
FROM valid_usage GROUP BY project_id, usage_date, region, compute_type
"""), ("infra_days", """
SELECT project_id, usage_date, CAST(sum(infra_cost) AS DOUBLE) AS infra FROM valid_infra GROUP BY project_id, usage_date
"""), ("allocated", """
SELECT coalesce(u.project_id, i.project_id) AS project_id, coalesce(u.usage_date, i.usage_date) AS usage_date, region, compute_type,
       coalesce(dbu, 0) AS dbu,
       coalesce(CASE WHEN u.project_id IS NULL THEN infra WHEN day_dbu > 0 THEN infra * dbu / day_dbu ELSE infra / day_rows END, 0) AS infra
FROM (SELECT *, sum(dbu) OVER day AS day_dbu, count(*) OVER day AS day_rows
      FROM usage_rows WINDOW day AS (PARTITION BY project_id, usage_date)) u
FULL JOIN infra_days i ON u.project_id = i.project_id AND u.usage_date = i.usage_date
"""))
