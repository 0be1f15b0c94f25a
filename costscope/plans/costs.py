"""Named queries of cost ingestion, pricing, combination and recommendations.

Each query takes ``(spark, source_dir)`` plus optional run parameters and
returns a lazy DataFrame. Reference SQL constants next to them state the
same results for DuckDB and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costscope.operators import pricing, recommendations
from costscope.operators.costs import CostBasis
from costscope.operators.costs import aggregate_infra_costs as _aggregate_infra_costs
from costscope.operators.costs import aggregate_usage_costs as _aggregate_usage_costs
from costscope.operators.maintenance import append_batch, write_days
from costscope.plans.common import (
    CURRENT_CONFIG_SQL,
    DEFAULT_AS_OF,
    RATE_SQL,
    cost_basis,
    cost_ctes,
    date_minus,
    infra_export_sql,
    sql_with,
    start_of,
)
from costscope.session import fresh_output_dir
from costscope.sources import infra
from costscope.sources.tables import Tables

WEEK = date_minus(DEFAULT_AS_OF, 7)


def active_workspaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workspaces whose current configuration is active."""
    return pricing.active_workspaces(Tables(spark, source_dir).workspace_config)


ACTIVE_WORKSPACES_SQL = sql_with("""
SELECT workspace_id, workspace_name, region, dbu_rate_all_purpose, dbu_rate_jobs,
       dbu_rate_sql_warehouse, updated_at
FROM current_config WHERE is_active
""", ("current_config", CURRENT_CONFIG_SQL))


def extract_usage(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                  days: int = 7) -> DataFrame:
    """Last-week tagged usage of active workspaces, once per record."""
    t = Tables(spark, source_dir)
    return pricing.extract_usage(t.billing_usage, t.workspace_config, as_of, days)


EXTRACT_USAGE_SQL = sql_with("""
SELECT record_id, usage_date, workspace_id, cluster_id, sku_name, usage_quantity,
       project_id, environment, team
FROM priced_usage
""", *cost_ctes(WEEK))


def aggregate_infra_export(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                           days: int = 7) -> DataFrame:
    """Last-week compute-vendor infra cost per day, resource, project and environment."""
    return infra.aggregate_infra_export(Tables(spark, source_dir).infra_cost_lines, as_of, days)


AGGREGATE_INFRA_EXPORT_SQL = infra_export_sql(WEEK)


def parse_infra_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positional rows of the saved cost-query responses as infra cost rows."""
    return infra.parse_infra_rows(Tables(spark, source_dir).infra_responses)


def rejected_infra_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saved responses whose body does not parse as JSON."""
    return infra.rejected_responses(Tables(spark, source_dir).infra_responses)


REJECTED_INFRA_RESPONSES_SQL = """
SELECT response_id, 'invalid_json' AS reason FROM infra_responses WHERE NOT json_valid(body)
"""

PARSE_INFRA_ROWS_SQL = """
WITH ok AS (
  SELECT response_id, CAST(json_extract(body, '$.properties.rows') AS JSON[]) AS rows
  FROM infra_responses WHERE json_valid(body)
), r AS (
  SELECT response_id, UNNEST(rows) AS cells, generate_subscripts(rows, 1) - 1 AS row_index FROM ok
)
SELECT response_id, CAST(row_index AS INTEGER) AS row_index,
       TRY_CAST(split_part(cells->>0, 'T', 1) AS DATE) AS usage_date,
       TRY_CAST(cells->>1 AS DECIMAL(18,4)) AS infra_cost,
       cells->>2 AS project_id, cells->>3 AS environment
FROM r
"""


def classify_compute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute type of every usage record."""
    return pricing.classify_compute(Tables(spark, source_dir).billing_usage)


CLASSIFY_COMPUTE_SQL = """
SELECT DISTINCT ON (record_id) record_id, sku_name,
  CASE WHEN contains(sku_name, 'All-Purpose') THEN 'All-Purpose'
       WHEN contains(sku_name, 'Jobs') THEN 'Jobs'
       WHEN contains(sku_name, 'SQL') THEN 'SQL Warehouse' ELSE 'Unknown' END AS compute_type
FROM billing_usage
"""


def price_usage(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                days: int = 7) -> DataFrame:
    """Last-week usage priced with the workspace region and compute-type rate."""
    t = Tables(spark, source_dir)
    extracted = pricing.extract_usage(t.billing_usage, t.workspace_config, as_of, days)
    return pricing.price_usage(extracted, t.workspace_config)


PRICE_USAGE_SQL = sql_with("""
SELECT record_id, usage_date, workspace_id, region, cluster_id, project_id, environment, team,
       compute_type, usage_quantity, dbu_rate, dbu_cost
FROM priced_usage
""", *cost_ctes(WEEK))


def validate_usage(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                   days: int = 7) -> DataFrame:
    """Priced last-week usage rows that pass validation."""
    return (price_usage(spark, source_dir, as_of, days)
            .filter(pricing.usage_is_valid())
            .select("record_id", "usage_date", "project_id", "region", "compute_type",
                    "usage_quantity", "dbu_cost"))


VALIDATE_USAGE_SQL = sql_with("""
SELECT record_id, usage_date, project_id, region, compute_type, usage_quantity, dbu_cost
FROM valid_usage
""", *cost_ctes(WEEK))


def validate_infra(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                   days: int = 7) -> DataFrame:
    """Last-week aggregated infra rows that pass validation."""
    return pricing.validate_infra(aggregate_infra_export(spark, source_dir, as_of, days))


VALIDATE_INFRA_SQL = sql_with("SELECT * FROM valid_infra", *cost_ctes(WEEK))


def quarantine_invalid(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                       days: int = 7) -> DataFrame:
    """Rejected last-week usage and infra rows with source and reason."""
    return pricing.quarantine_invalid(price_usage(spark, source_dir, as_of, days),
                                      aggregate_infra_export(spark, source_dir, as_of, days))


QUARANTINE_INVALID_SQL = sql_with("""
SELECT 'usage' AS source, record_id AS row_ref,
       CASE WHEN project_id IS NULL THEN 'missing_project'
            WHEN usage_quantity IS NULL THEN 'missing_quantity'
            WHEN usage_quantity < 0 THEN 'negative_quantity'
            WHEN dbu_cost IS NULL THEN 'missing_cost'
            WHEN dbu_cost < 0 THEN 'negative_cost' END AS reason,
       usage_date, project_id, usage_quantity, CAST(dbu_cost AS DECIMAL(24,8)) AS cost
FROM priced_usage
WHERE NOT (project_id IS NOT NULL AND usage_quantity IS NOT NULL AND usage_quantity >= 0
           AND dbu_cost IS NOT NULL AND dbu_cost >= 0)
UNION ALL
SELECT 'infra', concat_ws('|', coalesce(CAST(usage_date AS VARCHAR), ''), coalesce(resource_id, ''),
                          coalesce(project_id, ''), coalesce(environment, '')),
       CASE WHEN project_id IS NULL THEN 'missing_project'
            WHEN infra_cost IS NULL THEN 'missing_cost'
            WHEN infra_cost < 0 THEN 'negative_cost' END,
       usage_date, project_id, NULL, CAST(infra_cost AS DECIMAL(24,8))
FROM infra_export
WHERE NOT (project_id IS NOT NULL AND infra_cost IS NOT NULL AND infra_cost >= 0)
""", *cost_ctes(WEEK))


def aggregate_usage_costs(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                          days: int = 7) -> DataFrame:
    """Valid last-week usage per project, day, region and compute type."""
    valid = price_usage(spark, source_dir, as_of, days).filter(pricing.usage_is_valid())
    return _aggregate_usage_costs(valid)


AGGREGATE_USAGE_COSTS_SQL = sql_with("""
SELECT project_id, usage_date, region, compute_type, round(sum(dbu_cost), 2) AS dbu_cost,
       count(DISTINCT cluster_id) AS active_clusters, min(environment) AS environment,
       min(team) AS team
FROM valid_usage GROUP BY project_id, usage_date, region, compute_type
""", *cost_ctes(WEEK))


def aggregate_infra_costs(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                          days: int = 7) -> DataFrame:
    """Valid last-week infra cost per project and day."""
    return _aggregate_infra_costs(validate_infra(spark, source_dir, as_of, days))


AGGREGATE_INFRA_COSTS_SQL = sql_with("""
SELECT project_id, usage_date, round(sum(infra_cost), 2) AS infra_cost,
       min(environment) AS environment
FROM valid_infra GROUP BY project_id, usage_date
""", *cost_ctes(WEEK))


def project_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily project costs rebuilt from all usage and infra history."""
    return cost_basis(spark, source_dir).project_costs


PROJECT_COSTS_SQL = sql_with("SELECT * FROM project_costs", *cost_ctes())


def _stored_clusters(spark: SparkSession, source_dir: str) -> CostBasis:
    return cost_basis(spark, source_dir).store_clusters(fresh_output_dir(spark, "cluster-usage"))


def allocated_project_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project costs with each day's infra split by DBU share, infra-only days kept."""
    return _stored_clusters(spark, source_dir).allocated_costs


def cluster_daily_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost rows at cluster grain with infra allocated by DBU share."""
    return _stored_clusters(spark, source_dir).cluster_costs


def idle_cluster_recommendations(spark: SparkSession, source_dir: str,
                                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clusters idle for more than 24 hours at the start of the run date."""
    return recommendations.idle_cluster_recommendations(
        Tables(spark, source_dir).billing_usage, start_of(as_of))


IDLE_CLUSTER_RECOMMENDATIONS_SQL = f"""
SELECT cluster_id, tags['ProjectID'] AS project_id, workspace_id,
       max(last_activity_time) AS last_activity, 'cluster_termination' AS recommendation_type,
       CAST(50.00 AS DECIMAL(18,2)) AS potential_savings, 'high' AS priority,
       'pending' AS status, TIMESTAMPTZ '{DEFAULT_AS_OF} 00:00:00+00' AS created_at
FROM billing_usage
WHERE tags['ProjectID'] IS NOT NULL AND cluster_id IS NOT NULL
GROUP BY cluster_id, tags['ProjectID'], workspace_id
HAVING max(last_activity_time) < TIMESTAMPTZ '{DEFAULT_AS_OF} 00:00:00+00' - INTERVAL 24 HOUR
"""


def high_cost_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projects with three or more daily cost rows above 200."""
    return recommendations.high_cost_recommendations(cost_basis(spark, source_dir).project_costs)


HIGH_COST_RECOMMENDATIONS_SQL = sql_with("""
SELECT project_id, count(*) AS high_rows,
       round(sum(total_cost) * 0.3 / count(*), 2) AS potential_savings,
       'cost_review' AS recommendation_type, 'medium' AS priority, 'pending' AS status
FROM project_costs WHERE total_cost > 200
GROUP BY project_id HAVING count(*) >= 3
""", *cost_ctes())


def optimization_recommendations(spark: SparkSession, source_dir: str,
                                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Idle-cluster and high-cost recommendations in one table."""
    now = start_of(as_of)
    return recommendations.optimization_recommendations(
        idle_cluster_recommendations(spark, source_dir, as_of),
        high_cost_recommendations(spark, source_dir), now)



PROJECT_COSTS_WEEK_SQL = sql_with(f"SELECT * FROM project_costs WHERE usage_date >= DATE '{WEEK}'", *cost_ctes())


def spend_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed records per day and workspace: counted in project costs, or left out and why."""
    t = Tables(spark, source_dir)
    return pricing.spend_coverage(t.billing_usage, t.workspace_config)


SPEND_COVERAGE_SQL = sql_with(f"""
SELECT usage_date, workspace_id, outcome, count(*) AS records, sum(usage_quantity) AS usage_quantity,
       round(sum(usage_quantity * rate), 2) AS dbu_cost
FROM (SELECT u.usage_date, u.workspace_id, u.usage_quantity, {RATE_SQL} AS rate,
             CASE WHEN c.workspace_id IS NULL THEN 'unknown_workspace'
                  WHEN c.is_active IS DISTINCT FROM true THEN 'inactive_workspace'
                  WHEN u.tags['ProjectID'] IS NULL THEN 'missing_project'
                  WHEN u.usage_quantity >= 0 AND u.usage_quantity * ({RATE_SQL}) >= 0 THEN 'counted'
                  ELSE 'invalid_cost' END AS outcome
      FROM (SELECT DISTINCT ON (record_id) * FROM billing_usage) u
      LEFT JOIN current_config c ON u.workspace_id = c.workspace_id)
GROUP BY ALL
""", ("current_config", CURRENT_CONFIG_SQL))


def infra_cost_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild the daily infra cost table from all saved responses; returns it as written.

    Only the days that responses name are replaced. Invalid rows go to
    ``infra_quarantine`` and responses that do not parse to ``rejected_responses``.
    """
    root = output_dir or fresh_output_dir(spark, "infra-costs")
    responses = Tables(spark, source_dir).infra_responses
    rows = infra.response_rows(responses)
    append_batch(spark, infra.invalid_rows(rows), root, "infra_quarantine", ["response_id", "row_index"])
    append_batch(spark, infra.rejected_responses(responses), root, "rejected_responses", ["response_id"])
    latest = infra.latest_infra_costs(rows)
    write_days(latest, f"{root}/infra_costs")
    return spark.read.schema(latest.schema).parquet(f"{root}/infra_costs").select(latest.columns)


INFRA_COST_REFRESH_SQL = f"""
WITH valid AS (
  SELECT p.*, r.fetched_at FROM (SELECT DISTINCT * FROM ({PARSE_INFRA_ROWS_SQL})) p
  JOIN (SELECT DISTINCT response_id, fetched_at FROM infra_responses) r ON p.response_id = r.response_id
  WHERE usage_date IS NOT NULL AND project_id IS NOT NULL AND infra_cost >= 0
)
SELECT usage_date, project_id, environment, sum(infra_cost) AS infra_cost, any_value(response_id) AS response_id
FROM (SELECT *, dense_rank() OVER (PARTITION BY usage_date, project_id, environment
                                   ORDER BY fetched_at DESC NULLS LAST, response_id DESC) AS age FROM valid)
WHERE age = 1 GROUP BY usage_date, project_id, environment
"""
