"""Outages, accesses without a grant, anomaly drivers and savings against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from costscope.operators import reviews as ops
from costscope.plans import reviews as q
from costscope.plans.common import cost_basis
from costscope.sources.schemas import PIPELINE_LOGS
from costscope.sources.tables import Tables
from tests.compare import assert_matches_sql, assert_same_rows, spark_rows
from tests.conftest import duck_views

CASES = [(q.pipeline_outages, q.PIPELINE_OUTAGES_SQL), (q.unauthorized_access, q.UNAUTHORIZED_ACCESS_SQL),
         (q.anomaly_cost_drivers, q.ANOMALY_COST_DRIVERS_SQL), (q.recommendation_savings, q.RECOMMENDATION_SAVINGS_SQL),
         (q.monthly_chargeback, q.MONTHLY_CHARGEBACK_SQL)]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[case[0].__name__ for case in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    source = request.getfixturevalue(folder)
    found = query(spark, source)
    assert found.count() > 0
    assert_matches_sql(found, duck_views(source), sql)


def test_an_outage_spans_days_and_unfinished_runs(spark):
    # made-up runs of one pipeline
    runs = [("a", 1, "failed"), ("b", 1, "partial"), ("c", 2, "failed"), ("d", 3, "success"), ("e", 4, "success"), ("f", 5, "failed"), ("g", 6, None)]
    rows = [(name, "p", "x", dt.datetime(2025, 12, day, 6), None, status, None, f"{name} broke", None, dt.datetime(2025, 12, day, 7)) for name, day, status in runs]
    found = ops.pipeline_outages(spark.createDataFrame(rows, PIPELINE_LOGS), "2025-12-06 06:00:00").orderBy("started_at").collect()
    assert [(row.first_log_id, row.failed_runs, row.outage_hours, row.error_message) for row in found] == [("a", 2, 48.0, "a broke"), ("f", 1, 24.0, "f broke")]
    assert found[1].recovered_at is None


def test_drivers_are_found_once_for_all_anomalies_of_a_day(spark, sf_small, capsys):
    # made-up anomalies: each stored one is found three times
    t = Tables(spark, sf_small)
    found = ops.anomaly_cost_drivers(t.anomaly_records, cost_basis(spark, sf_small).valid_usage)
    thrice = t.anomaly_records.withColumn("anomaly_id", F.explode(F.transform(F.sequence(F.lit(1), F.lit(3)), lambda i: F.concat("anomaly_id", i.cast("string")))))
    repeated = ops.anomaly_cost_drivers(thrice, cost_basis(spark, sf_small).valid_usage)
    assert repeated.count() == 3 * found.count() > 0
    assert_same_rows(spark_rows(repeated.drop("anomaly_id").distinct()), spark_rows(found.drop("anomaly_id").distinct()), found.columns[1:])
    repeated.explain()
    assert "hashpartitioning(anomaly_id" not in capsys.readouterr().out   # the rows of single anomalies are never shuffled
