"""Anomaly detection: native signals against reference SQL, the forest on planted outliers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from costscope.operators import anomalies as ops
from tests.compare import assert_matches_sql
from tests.conftest import duck_views


def _daily(spark, totals, start=dt.date(2025, 12, 1)):
    rows = [("p1", start + dt.timedelta(days=i), v, 0.0, v) for i, v in enumerate(totals)]
    df = spark.createDataFrame(rows, "project_id string, usage_date date, dbu_cost double, "
                                     "infra_cost double, total_cost double")
    return df.select("project_id", "usage_date", *[F.col(c).cast("decimal(18,2)").alias(c)
                                                  for c in ["dbu_cost", "infra_cost", "total_cost"]])


def test_slope_exactly_ten_is_not_a_trend(spark):
    slopes = [r.slope for r in ops.cost_trend_slope(_daily(spark, [10.0 * i for i in range(1, 9)])).collect()]
    assert slopes[0] is None and slopes[-1] == 10.0


def test_planted_spike_is_classified(spark):
    totals = [100.0 + (i % 3) for i in range(31)]
    totals[28] = 900.0
    scored = ops.score_detection_rows(_daily(spark, totals), "2026-01-01", trees=50)
    out = ops.classify_anomalies(scored, "2026-01-01 00:00:00")
    spikes = out.filter(F.col("anomaly_type") == "spike").collect()
    assert [r.usage_date for r in spikes] == [dt.date(2025, 12, 29)]
    assert spikes[0].severity == "critical"
    assert out.select("anomaly_id").distinct().count() == out.count()


def test_constant_series_has_no_z_flags(spark):
    split = ops.split_train_detect(_daily(spark, [50.0] * 31), "2026-01-01")
    z = ops.zscore_anomalies(split)
    assert z.filter(F.col("total_flag")).count() == 0


def _classify(flag, total, expected, score, prediction, slope):
    if flag:
        rise = None if not expected else (total - expected) / expected
        grade = "low"
        for bound, label in [(1.0, "critical"), (0.5, "high"), (0.25, "medium")]:
            if rise is not None and rise > bound:
                grade = label
                break
        return "spike", grade
    if prediction == -1:
        a = abs(score)
        return "pattern_anomaly", "high" if a > 0.5 else "medium" if a > 0.3 else "low"
    if slope is not None and abs(slope) > 10:
        return "trend_change", "medium"
    return None


def test_classification_matches_plain_rules(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(300):
        total = round(float(rng.uniform(0, 400)), 2)
        expected = float(rng.choice([0.0, rng.uniform(50, 200)]))
        rows.append((f"p{i}", dt.date(2025, 12, 28), total, bool(rng.random() < 0.3), expected,
                     float(rng.uniform(-0.8, 0.3)), int(rng.choice([-1, 1])),
                     None if rng.random() < 0.1 else float(rng.uniform(-20, 20))))
    scored = spark.createDataFrame(rows, "project_id string, usage_date date, total_cost double, total_flag boolean, "
                                         "expected_7 double, anomaly_score double, prediction int, slope double") \
        .withColumn("total_cost", F.col("total_cost").cast("decimal(18,2)"))
    got = {r.project_id: (r.anomaly_type, r.severity)
           for r in ops.classify_anomalies(scored, "2026-01-01 00:00:00").collect()}
    want = {}
    for p, _, total, flag, expected, score, pred, slope in rows:
        out = _classify(flag, total, expected, score, pred, slope)
        if out:
            want[p] = out
    assert got == want
