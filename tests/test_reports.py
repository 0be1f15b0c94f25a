"""Dashboard reports and stored-record readers against their reference SQL."""

from __future__ import annotations

import pytest

from costscope.plans import reports as q
from tests.compare import assert_matches_sql, duck_rows, spark_rows
from tests.conftest import duck_views

CASES = [
    (q.daily_summary, q.DAILY_SUMMARY_SQL, False),
    (q.open_anomalies, q.OPEN_ANOMALIES_SQL, False),
    (q.cost_trends, q.COST_TRENDS_SQL, False),
    (q.cost_trends_with_forecast, q.COST_TRENDS_WITH_FORECAST_SQL, False),
    (q.compute_breakdown, q.COMPUTE_BREAKDOWN_SQL, False),
    (q.anomaly_details, q.ANOMALY_DETAILS_SQL, False),
    (q.project_summary, q.PROJECT_SUMMARY_SQL, False),
    (q.regional_analysis, q.REGIONAL_ANALYSIS_SQL, False),
    (q.pending_recommendations, q.PENDING_RECOMMENDATIONS_SQL, True),
    (q.weekly_cost_summary, q.WEEKLY_COST_SUMMARY_SQL, False),
    (q.project_directory, q.PROJECT_DIRECTORY_SQL, False),
    (q.region_directory, q.REGION_DIRECTORY_SQL, False),
    (q.bi_export, q.BI_EXPORT_SQL, False),
    (q.high_severity_anomalies, q.HIGH_SEVERITY_ANOMALIES_SQL, False),
    (q.recent_anomalies, q.RECENT_ANOMALIES_SQL, True),
    (q.anomaly_summary, q.ANOMALY_SUMMARY_SQL, False),
    (q.project_forecasts, q.PROJECT_FORECASTS_SQL, True),
    (q.forecast_summary, q.FORECAST_SUMMARY_SQL, True),
    (q.forecast_accuracy, q.FORECAST_ACCURACY_SQL, False),
    (q.overall_forecast_accuracy, q.OVERALL_FORECAST_ACCURACY_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql, ordered):
    source = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, source), duck_views(source), sql, ordered=ordered)


def test_anomaly_details_order(spark, sf_small):
    rows = spark_rows(q.anomaly_details(spark, sf_small), ["detected_at", "severity_score"])
    assert rows == sorted(rows, key=lambda r: (r[0], r[1]), reverse=True)


def test_approx_counts_within_ten_percent(spark, sf_small):
    exact = {r.region: r for r in q.regional_analysis(spark, sf_small).collect()}
    approx = q.approx_regional_analysis(spark, sf_small).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r.region]
        assert abs(r.project_count - e.project_count) <= 0.1 * e.project_count
        assert abs(r.cluster_count - e.cluster_count) <= 0.1 * max(e.cluster_count, 1)
        assert r.total_cost == e.total_cost


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_allocated_reports_match_sql_to_the_cent(spark, request, folder):
    source = request.getfixturevalue(folder)
    columns = ["report", "period_start", "project_id", "region", "compute_type",
               "dbu_cost", "infra_cost", "total_cost", "project_count", "avg_cost"]
    got = {row[:5]: row[5:] for row in spark_rows(q.cost_report_allocated(spark, source), columns)}
    want = {row[:5]: row[5:] for row in duck_rows(duck_views(source), q.COST_REPORT_ALLOCATED_SQL, columns)}
    assert got.keys() == want.keys()
    for key, values in got.items():
        assert values == pytest.approx(want[key], abs=0.0101), key
    totals = [sum(values[2] for key, values in got.items() if key[0] == report)
              for report in ("compute_breakdown", "project_summary", "regional_analysis")]
    assert totals == pytest.approx([totals[0]] * 3, abs=0.01 * len(got))
