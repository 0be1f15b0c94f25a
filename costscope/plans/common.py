"""Shared pieces of the named queries: run date, cost basis and the
reference SQL building blocks used to test the queries with DuckDB."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from costscope.functions.columns import to_date, to_datetime
from costscope.operators.costs import CostBasis
from costscope.sources.tables import Tables

# Run date of the bundled sample tables; scheduled runs pass their own date.
DEFAULT_AS_OF = "2026-01-01"


def start_of(as_of: str | dt.date) -> dt.datetime:
    """Midnight UTC of the run date, the ``now`` of a scheduled run."""
    return to_datetime(to_date(as_of))


def cost_basis(spark: SparkSession, source_dir: str, as_of: str | dt.date | None = None,
               days: int = 7) -> CostBasis:
    """Cost basis over all history, or over ``usage_date >= as_of - days``."""
    t = Tables(spark, source_dir)
    return CostBasis(t.billing_usage, t.workspace_config, t.infra_cost_lines, as_of, days)


def date_minus(as_of: str | dt.date, days: int) -> str:
    return str(to_date(as_of) - dt.timedelta(days=days))


def sql_with(body: str, *ctes: tuple[str, str]) -> str:
    """Prefix ``body`` with named common table expressions."""
    if not ctes:
        return body
    parts = ",\n".join(f"{name} AS (\n{text.strip()}\n)" for name, text in ctes)
    return f"WITH {parts}\n{body.strip()}"


# Reference SQL building blocks (DuckDB dialect) that state the cost rules
# independently of the DataFrame code.

CURRENT_CONFIG_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY workspace_id
                               ORDER BY updated_at DESC, dbu_rate_all_purpose DESC) AS rn
  FROM workspace_config) WHERE rn = 1
"""

COMPUTE_TYPE_SQL = """CASE WHEN contains(sku_name, 'All-Purpose') THEN 'All-Purpose'
       WHEN contains(sku_name, 'Jobs') THEN 'Jobs'
       WHEN contains(sku_name, 'SQL') THEN 'SQL Warehouse' ELSE 'Unknown' END"""

RATE_SQL = """CASE WHEN contains(sku_name, 'All-Purpose') THEN c.dbu_rate_all_purpose
       WHEN contains(sku_name, 'Jobs') THEN c.dbu_rate_jobs
       WHEN contains(sku_name, 'SQL') THEN c.dbu_rate_sql_warehouse ELSE c.dbu_rate_all_purpose END"""


def priced_usage_sql(since: str | None = None) -> str:
    window = f"WHERE usage_date >= DATE '{since}'" if since else ""
    return f"""
SELECT u.record_id, u.usage_date, u.workspace_id, c.region, u.cluster_id, u.sku_name,
       u.project_id, u.environment, u.team, {COMPUTE_TYPE_SQL} AS compute_type, u.usage_quantity,
       {RATE_SQL} AS dbu_rate,
       u.usage_quantity * ({RATE_SQL}) AS dbu_cost
FROM (SELECT DISTINCT ON (record_id) record_id, usage_date, workspace_id, cluster_id, sku_name,
             usage_quantity, tags['ProjectID'] AS project_id, tags['Environment'] AS environment,
             tags['Team'] AS team
      FROM billing_usage {window}) u
JOIN current_config c ON u.workspace_id = c.workspace_id
WHERE u.project_id IS NOT NULL AND c.is_active
"""


VALID_USAGE_SQL = """
SELECT * FROM priced_usage
WHERE usage_quantity IS NOT NULL AND usage_quantity >= 0 AND dbu_cost IS NOT NULL AND dbu_cost >= 0
"""


def infra_export_sql(since: str | None = None) -> str:
    window = f"AND usage_date >= DATE '{since}'" if since else ""
    return f"""
SELECT usage_date, resource_id, tags['ProjectID'] AS project_id,
       tags['Environment'] AS environment, sum(cost) AS infra_cost
FROM (SELECT DISTINCT ON (line_id) * FROM infra_cost_lines) l
WHERE tags['vendor'] = 'databricks' {window}
GROUP BY usage_date, resource_id, tags['ProjectID'], tags['Environment']
"""


VALID_INFRA_SQL = """
SELECT * FROM infra_export WHERE project_id IS NOT NULL AND infra_cost IS NOT NULL AND infra_cost >= 0
"""

PROJECT_COSTS_SQL = """
SELECT u.project_id, u.usage_date, u.region, u.compute_type, u.environment, u.team, u.dbu_cost,
       u.active_clusters, coalesce(i.infra_cost, 0) AS infra_cost,
       u.dbu_cost + coalesce(i.infra_cost, 0) AS total_cost
FROM (SELECT project_id, usage_date, region, compute_type, round(sum(dbu_cost), 2) AS dbu_cost,
             count(DISTINCT cluster_id) AS active_clusters, min(environment) AS environment,
             min(team) AS team
      FROM valid_usage GROUP BY project_id, usage_date, region, compute_type) u
LEFT JOIN (SELECT project_id, usage_date, round(sum(infra_cost), 2) AS infra_cost
           FROM valid_infra GROUP BY project_id, usage_date) i
  ON u.project_id = i.project_id AND u.usage_date = i.usage_date
"""


def cost_ctes(since: str | None = None) -> tuple[tuple[str, str], ...]:
    """CTEs defining ``priced_usage``, ``valid_usage``, ``infra_export``,
    ``valid_infra`` and ``project_costs`` over all history or a window."""
    return (
        ("current_config", CURRENT_CONFIG_SQL),
        ("priced_usage", priced_usage_sql(since)),
        ("valid_usage", VALID_USAGE_SQL),
        ("infra_export", infra_export_sql(since)),
        ("valid_infra", VALID_INFRA_SQL),
        ("project_costs", PROJECT_COSTS_SQL),
    )


def current_forecasts_sql() -> tuple[str, str]:
    return ("current_forecasts", """
SELECT * FROM forecast_records f
WHERE created_at = (SELECT max(created_at) FROM forecast_records g
                    WHERE g.project_id = f.project_id AND g.forecast_date = f.forecast_date)
""")
