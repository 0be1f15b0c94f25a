"""Scheduled jobs: written tables, run log and rerun behaviour."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from costscope.plans import costs, jobs
from costscope.sources.schemas import PROJECT_COSTS
from tests.compare import assert_matches_sql, spark_rows
from tests.conftest import duck_views, scale_dir


def _table(spark, path):
    return sorted(spark_rows(spark.read.schema(PROJECT_COSTS).parquet(path), jobs.PROJECT_COSTS_COLUMNS), key=repr)


def test_detection_and_forecast_jobs(spark, sf_small):
    detected = jobs.anomaly_detection_job(spark, sf_small)
    assert detected.select("anomaly_id").distinct().count() == detected.count()
    assert detected.filter(~F.col("anomaly_type").isin("spike", "pattern_anomaly", "trend_change")).count() == 0
    batch = jobs.cost_forecast_job(spark, sf_small)
    assert batch.filter(F.col("model_version") != "ensemble_v1.0").count() == 0
    assert batch.select("project_id", "forecast_date").distinct().count() == batch.count()


def test_run_log_records_failures_and_skips(spark):
    log = jobs.StageLog()
    log.run("extract_usage", lambda: 5)

    def broken() -> int:
        raise ValueError("bad input file")

    log.run("extract_infra", broken)
    log.run("validate_usage", lambda: 7)
    rows = {r.pipeline_name: r for r in log.frame(spark).collect()}
    assert (rows["extract_usage"].status, rows["extract_usage"].rows_processed) == ("success", 5)
    assert rows["extract_infra"].status == "failed" and "bad input file" in rows["extract_infra"].error_message
    assert rows["validate_usage"].status == "failed" and rows["validate_usage"].rows_processed is None
    assert len({r.log_id for r in rows.values()}) == 3 and len({r.execution_id for r in rows.values()}) == 1
    assert log.failed


def test_first_late_repair_sums_usage_once(spark, sf_small, tmp_path):
    jobs.late_cost_repair(spark, sf_small, str(tmp_path))
    assert len(list(tmp_path.glob("_staging/*/cluster_usage"))) == 1


def test_logged_run_keeps_stored_clusters_small(spark, tmp_path):
    log = jobs.stage_run_log(spark, scale_dir("sf0.001"), output_dir=str(tmp_path))
    assert {row.pipeline_name for row in log.collect()} == set(jobs.ETL_STAGES)
    assert dict(spark.read.parquet(f"{tmp_path}/usage_parts").dtypes)["clusters"] == "bigint"
