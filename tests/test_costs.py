"""Cost ingestion, pricing and combination against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from costscope.plans import costs as q
from tests.compare import assert_matches_sql
from tests.conftest import duck_views

CASES = [
    (q.active_workspaces, q.ACTIVE_WORKSPACES_SQL),
    (q.extract_usage, q.EXTRACT_USAGE_SQL),
    (q.aggregate_infra_export, q.AGGREGATE_INFRA_EXPORT_SQL),
    (q.parse_infra_rows, q.PARSE_INFRA_ROWS_SQL),
    (q.classify_compute, q.CLASSIFY_COMPUTE_SQL),
    (q.price_usage, q.PRICE_USAGE_SQL),
    (q.validate_usage, q.VALIDATE_USAGE_SQL),
    (q.validate_infra, q.VALIDATE_INFRA_SQL),
    (q.quarantine_invalid, q.QUARANTINE_INVALID_SQL),
    (q.aggregate_usage_costs, q.AGGREGATE_USAGE_COSTS_SQL),
    (q.aggregate_infra_costs, q.AGGREGATE_INFRA_COSTS_SQL),
    (q.project_costs, q.PROJECT_COSTS_SQL),
    (q.idle_cluster_recommendations, q.IDLE_CLUSTER_RECOMMENDATIONS_SQL),
    (q.high_cost_recommendations, q.HIGH_COST_RECOMMENDATIONS_SQL),
    (q.spend_coverage, q.SPEND_COVERAGE_SQL),
    (q.infra_cost_refresh, q.INFRA_COST_REFRESH_SQL),
]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    source = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, source), duck_views(source), sql)


def test_validation_partitions_priced_rows(spark, sf_small):
    priced = q.price_usage(spark, sf_small)
    valid = q.validate_usage(spark, sf_small)
    rejected = q.quarantine_invalid(spark, sf_small).filter(F.col("source") == "usage")
    assert valid.count() + rejected.count() == priced.count()
    assert valid.join(rejected, valid.record_id == rejected.row_ref).count() == 0


def test_allocation_conserves_infra(spark, sf_small):
    alloc = q.allocated_project_costs(spark, sf_small)
    per_day = alloc.groupBy("project_id", "usage_date").agg(
        F.sum("infra_cost").alias("alloc"), F.count("*").alias("n"))
    con = duck_views(sf_small)
    from costscope.plans.common import cost_ctes, sql_with
    want = dict(((p, d), float(v)) for p, d, v in con.sql(sql_with(
        "SELECT project_id, usage_date, round(sum(infra_cost), 2) FROM valid_infra GROUP BY ALL",
        *cost_ctes())).fetchall())
    got = {(r.project_id, r.usage_date): (float(r.alloc), r.n) for r in per_day.collect()}
    assert set(want) <= set(got)
    for k, total in want.items():
        alloc_sum, n = got[k]
        assert abs(alloc_sum - total) <= 0.01 * n + 1e-9
    totals = alloc.select(F.sum(F.col("total_cost") - F.col("dbu_cost") - F.col("infra_cost"))).first()[0]
    assert float(totals) == 0.0


def test_cluster_grain_reproduces_dbu_cost(spark, sf_small):
    clusters = q.cluster_daily_costs(spark, sf_small)
    costs = q.project_costs(spark, sf_small)
    key = ["project_id", "usage_date", "region", "compute_type"]
    diffs = (clusters.groupBy(key).agg(F.sum("dbu_cost").alias("c"))
             .join(costs.select(*key, "dbu_cost"), key, "full_outer")
             .filter(~(F.abs(F.col("c") - F.col("dbu_cost")) <= F.lit(0.01) * 50)))
    assert diffs.count() == 0


def test_recommendations_union_both_rule_sets(spark, sf_small):
    con = duck_views(sf_small)
    sql = f"""SELECT project_id, recommendation_type, potential_savings, priority, status
              FROM ({q.IDLE_CLUSTER_RECOMMENDATIONS_SQL}) i
              UNION ALL
              SELECT project_id, recommendation_type, potential_savings, priority, status
              FROM ({q.HIGH_COST_RECOMMENDATIONS_SQL}) h"""
    cols = ["project_id", "recommendation_type", "potential_savings", "priority", "status"]
    assert_matches_sql(q.optimization_recommendations(spark, sf_small), con, sql, columns=cols)
