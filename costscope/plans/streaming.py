"""Named streaming queries: the incrementally maintained cost table and live cost alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costscope.plans.common import cost_ctes, sql_with
from costscope.session import fresh_output_dir
from costscope.sources.tables import Tables, table_path
from costscope.streaming.alerts import LiveCostAlerts
from costscope.streaming.incremental import IncrementalProjectCosts, single_file_pattern


def incremental_project_costs(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                              usage_path: str | None = None) -> DataFrame:
    """Consume the usage stream (by default the source folder's usage table)
    and return the maintained cost table."""
    t = Tables(spark, source_dir)
    job = IncrementalProjectCosts(spark, output_dir or fresh_output_dir(spark, "incremental-costs"),
                                  t.workspace_config, t.infra_cost_lines)
    job.run(usage_path or single_file_pattern(table_path(source_dir, "billing_usage")))
    return job.table()


def live_cost_alerts(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                     usage_path: str | None = None) -> DataFrame:
    """Consume the usage stream and return an alert for every project's day that
    went over 1000, with the moment it did."""
    job = LiveCostAlerts(spark, output_dir or fresh_output_dir(spark, "cost-alerts"), Tables(spark, source_dir).workspace_config)
    job.run(usage_path or single_file_pattern(table_path(source_dir, "billing_usage")))
    return job.alerts()


LIVE_COST_ALERTS_SQL = sql_with("""
SELECT project_id, usage_date, min(ingested_at) AS crossed_at, round(min(so_far), 2) AS cost_at_crossing
FROM (SELECT v.project_id, v.usage_date, r.ingested_at,
             sum(v.dbu_cost) OVER (PARTITION BY v.project_id, v.usage_date ORDER BY r.ingested_at) AS so_far
      FROM valid_usage v JOIN (SELECT DISTINCT record_id, ingested_at FROM billing_usage) r ON v.record_id = r.record_id)
WHERE so_far > 1000 GROUP BY project_id, usage_date
""", *cost_ctes())
