"""Hand-built edge cases for pricing, combination, recommendations, anomalies,
monitoring and access rules. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from costscope.operators import access, anomalies, pricing
from costscope.operators.costs import CostBasis, allocate_infra
from costscope.sources.schemas import (
    AUDIT_LOGS,
    BILLING_USAGE,
    INFRA_COST_LINES,
    WORKSPACE_CONFIG,
)

DAY = dt.date(2025, 12, 28)
T0 = dt.datetime(2025, 12, 28, 10)


def _usage(spark, rows):
    """rows: (record_id, workspace, sku, quantity, cluster, project, last_activity)"""
    full = []
    for rid, ws, sku, qty, cluster, project, last in rows:
        tags = None if project is None else {"ProjectID": project, "Environment": "prod", "Team": "t"}
        full.append((rid, "acct", ws, sku, "DBU", T0, T0, DAY, None if qty is None else Decimal(str(qty)),
                     cluster, tags, last, T0))
    return spark.createDataFrame(full, BILLING_USAGE)


def _config(spark):
    d = Decimal
    return spark.createDataFrame([
        ("w1", "one", "east", d("1.00"), d("0.50"), d("0.25"), True, T0, dt.datetime(2025, 1, 1)),
        ("w1", "one", "east", d("9.00"), d("9.00"), d("9.00"), False, T0, dt.datetime(2024, 1, 1)),
        ("w2", "two", "west", d("1.00"), d("1.00"), d("1.00"), False, T0, dt.datetime(2025, 1, 1)),
    ], WORKSPACE_CONFIG)


def _infra(spark, rows):
    """rows: (line_id, project, cost, vendor)"""
    return spark.createDataFrame(
        [(lid, DAY, "res", "VM", None if c is None else Decimal(str(c)), "USD",
          {"vendor": v, "ProjectID": p, "Environment": "prod"}) for lid, p, c, v in rows], INFRA_COST_LINES)


def test_pricing_rules(spark):
    usage = _usage(spark, [
        ("r1", "w1", "Premium Jobs SQL Compute", 10, "c1", "p1", None),      # Jobs before SQL
        ("r2", "w1", "Model Serving", 10, "c1", "p1", None),                 # unknown pays all-purpose
        ("r3", "w1", "PREMIUM_ALL_PURPOSE_COMPUTE", 10, "c1", "p1", None),   # case-sensitive: unknown
        ("r4", "w1", "Premium SQL Pro", 0, None, "p1", None),                # zero is valid
        ("r5", "w1", "Premium SQL Pro", -1, None, "p1", None),               # negative correction
        ("r6", "w1", "Premium SQL Pro", None, None, "p1", None),             # missing quantity
        ("r7", "w2", "Premium Jobs", 10, "c9", "p1", None),                  # inactive workspace
        ("r8", "w1", "Premium Jobs", 10, "c1", None, None),                  # untagged
        ("r1", "w1", "Premium Jobs SQL Compute", 10, "c1", "p1", None),      # redelivered copy
    ])
    config = _config(spark)
    priced = {r.record_id: r for r in pricing.price_usage(pricing.extract_usage(usage, config), config).collect()}
    assert set(priced) == {"r1", "r2", "r3", "r4", "r5", "r6"}
    assert (priced["r1"].compute_type, priced["r1"].dbu_cost) == ("Jobs", Decimal("5.00000000"))
    assert (priced["r2"].compute_type, priced["r2"].dbu_rate) == ("Unknown", Decimal("1.00"))
    assert priced["r3"].compute_type == "Unknown"
    assert priced["r4"].compute_type == "SQL Warehouse"
    reasons = {r.row_ref: r.reason for r in pricing.quarantine_invalid(
        pricing.price_usage(pricing.extract_usage(usage, config), config),
        spark.createDataFrame([], "usage_date date, resource_id string, project_id string, "
                                  "environment string, infra_cost decimal(24,6)")).collect()}
    assert reasons == {"r5": "negative_quantity", "r6": "missing_quantity"}


def test_combination_repeats_infra_and_drops_infra_only_days(spark):
    usage = _usage(spark, [
        ("r1", "w1", "Premium Jobs", 10, "c1", "p1", None),
        ("r2", "w1", "Premium All-Purpose", 10, "c2", "p1", None),
        ("r3", "w1", "Premium Jobs", 4, "c3", "p2", None),
    ])
    infra = _infra(spark, [("l1", "p1", 3, "databricks"), ("l1", "p1", 3, "databricks"),
                           ("l2", "p3", 7, "databricks"), ("l3", "p1", 100, "Databricks")])
    basis = CostBasis(usage, _config(spark), infra)
    rows = {(r.project_id, r.compute_type): r for r in basis.project_costs.collect()}
    assert rows[("p1", "Jobs")].infra_cost == Decimal("3.00")          # copy counted once, vendor exact
    assert rows[("p1", "All-Purpose")].infra_cost == Decimal("3.00")   # repeated per compute type
    assert rows[("p2", "Jobs")].infra_cost == Decimal("0.00")          # usage without infra
    assert all(p != "p3" for p, _ in rows)                             # infra-only day gives no row
    alloc = {(r.project_id, r.compute_type): r for r in basis.allocated_costs.collect()}
    assert alloc[("p1", "Jobs")].infra_cost + alloc[("p1", "All-Purpose")].infra_cost == Decimal("3.00")
    assert alloc[("p3", None)].infra_cost == Decimal("7.00") and alloc[("p3", None)].dbu_cost == 0


def _daily(spark, totals):
    start = dt.date(2025, 12, 1)
    rows = [("p", start + dt.timedelta(days=i), v) for i, v in enumerate(totals)]
    df = spark.createDataFrame(rows, "project_id string, usage_date date, total_cost double")
    return df.select("project_id", "usage_date", *[F.col("total_cost").cast("decimal(18,2)").alias(c)
                                                  for c in ["dbu_cost", "total_cost"]],
                     F.lit(0).cast("decimal(18,2)").alias("infra_cost"))


@pytest.mark.parametrize("n_detect,flags", [(1, 0), (5, 0), (6, 1)])
def test_few_detection_rows_cannot_flag(spark, n_detect, flags):
    # With n detection rows a z-score is at most (n - 1) / sqrt(n): below 2 until n = 6.
    totals = [100.0] * 30 + [10000.0]
    split = anomalies.split_train_detect(_daily(spark, totals), "2026-01-01", detect_days=n_detect)
    assert split.filter(F.col("role") == "detect").count() == n_detect
    assert anomalies.zscore_anomalies(split).filter(F.col("total_flag")).count() == flags


def test_drop_is_flagged_with_negative_deviation(spark):
    totals = [100.0] * 31
    totals[27] = 1.0
    split = anomalies.split_train_detect(_daily(spark, totals), "2026-01-01", detect_days=8)
    z = anomalies.zscore_anomalies(split).filter(F.col("total_flag")).collect()
    assert len(z) == 1 and z[0].signed_dev_total < 0


@pytest.mark.parametrize("rise,severity", [(0.25, "low"), (0.2501, "medium"), (0.50, "medium"),
                                           (1.00, "high"), (1.01, "critical")])
def test_spike_grades_at_exact_rises(spark, rise, severity):
    expected = 100.0
    row = [("p", DAY, Decimal(str(round(expected * (1 + rise), 2))), True, expected, 0.1, 1, 0.0)]
    scored = spark.createDataFrame(row, "project_id string, usage_date date, total_cost decimal(18,2), "
                                        "total_flag boolean, expected_7 double, anomaly_score double, "
                                        "prediction int, slope double")
    out = anomalies.classify_anomalies(scored, T0).first()
    assert (out.anomaly_type, out.severity) == ("spike", severity)


def _audit(spark, rows):
    return spark.createDataFrame([(f"a{i}", u, "dashboard_view", "project_costs", None, None, None, ts)
                                  for i, (u, ts) in enumerate(rows)], AUDIT_LOGS)


def test_rotation_uses_latest_access(spark):
    old, recent = dt.datetime(2025, 6, 1), dt.datetime(2025, 12, 20)
    audit = _audit(spark, [("mixed@x", old), ("mixed@x", recent), ("gone@x", old)])
    perms = spark.createDataFrame(
        [("mixed@x", "p", "read", old, None, True), ("gone@x", "p", "read", old, None, True),
         ("gone@x", "q", "admin", old, None, True), ("silent@x", "p", "read", old, None, True)],
        "user_id string, project_id string, permission_level string, granted_at timestamp, "
        "granted_by string, is_active boolean")
    out = {(r.user_id, r.project_id): r.is_active for r in access.rotate_permissions(perms, audit, "2026-01-01").collect()}
    assert out == {("mixed@x", "p"): True, ("gone@x", "p"): False, ("gone@x", "q"): True, ("silent@x", "p"): True}


def test_one_active_hour_is_not_suspicious(spark):
    base = dt.datetime(2025, 12, 30, 9)
    rows = [("solo@x", base)] * 50 + [("busy@x", base + dt.timedelta(hours=h)) for h in range(6)] \
        + [("busy@x", base + dt.timedelta(hours=7))] * 30
    out = access.suspicious_activity(_audit(spark, rows), "2026-01-01").collect()
    assert {r.user_id for r in out} == {"busy@x"}
    assert out[0].risk_level == "HIGH" and out[0].event_count == 30


def test_infra_exports_read_from_csv_and_json(spark, sf_small):
    import tempfile

    from costscope.sources.infra import aggregate_infra_export
    from costscope.sources.tables import read_export, read_table
    lines = read_table(spark, sf_small, "infra_cost_lines")
    want = sorted(map(tuple, aggregate_infra_export(lines, "2026-01-01").collect()), key=repr)
    folder = tempfile.mkdtemp(prefix="infra-export-", dir="/tmp")
    lines.write.json(f"{folder}/json")
    flat = lines.select("line_id", "usage_date", "resource_id", "meter_category", "cost", "currency",
                        F.to_json("tags").alias("tags"))
    flat.write.option("header", "true").csv(f"{folder}/csv")
    from_json_files = read_export(spark, f"{folder}/json", INFRA_COST_LINES, "json")
    csv_schema = "line_id string, usage_date date, resource_id string, meter_category string, " \
                 "cost decimal(18,6), currency string, tags string"
    from_csv = read_export(spark, f"{folder}/csv", spark.createDataFrame([], csv_schema).schema, "csv") \
        .withColumn("tags", F.from_json("tags", "map<string,string>"))
    for df in (from_json_files, from_csv):
        got = sorted(map(tuple, aggregate_infra_export(df, "2026-01-01").collect()), key=repr)
        assert got == want


def test_security_alert_retention_keeps_open_and_recent(spark):
    from costscope.operators.maintenance import security_alert_retention
    rows = [("a1", "resolved", dt.datetime(2025, 11, 1)), ("a2", "open", dt.datetime(2025, 11, 1)),
            ("a3", "resolved", dt.datetime(2025, 12, 20)), ("a4", None, dt.datetime(2025, 1, 1)),
            ("a5", "resolved", None)]
    alerts = spark.createDataFrame(rows, "alert_id string, status string, created_at timestamp")
    kept = {r.alert_id for r in security_alert_retention(alerts, "2026-01-01").collect()}
    assert kept == {"a2", "a3", "a4", "a5"}


def test_recommendation_ids_are_stable_and_unique(spark, sf_small):
    from costscope.plans import costs
    first = costs.optimization_recommendations(spark, sf_small)
    ids = [r.recommendation_id for r in first.collect()]
    assert len(ids) == len(set(ids))
    again = [r.recommendation_id for r in costs.optimization_recommendations(spark, sf_small).collect()]
    assert sorted(ids) == sorted(again)
    assert len(first.columns) == 9


def test_combine_modes(spark):
    from costscope.operators.costs import combine_project_costs
    usage = spark.createDataFrame(
        [("p1", DAY, "east", "Jobs", "prod", "t", 3.0, 1), ("p1", DAY, "east", "SQL Warehouse", "prod", "t", 1.0, 0),
         ("p2", DAY, "west", "Jobs", "dev", "t", 0.0, 1), ("p2", DAY, "west", "All-Purpose", "dev", "t", 0.0, 1)],
        "project_id string, usage_date date, region string, compute_type string, environment string, team string, "
        "dbu_cost double, active_clusters long").withColumn("dbu_cost", F.col("dbu_cost").cast("decimal(18,2)"))
    infra = spark.createDataFrame([("p1", DAY, 1.0, "prod"), ("p2", DAY, 0.03, "dev"), ("p3", DAY, 5.0, "dev")],
                                  "project_id string, usage_date date, infra_cost double, environment string") \
        .withColumn("infra_cost", F.col("infra_cost").cast("decimal(18,2)"))
    repeat = {(r.project_id, r.compute_type): r.infra_cost for r in combine_project_costs(usage, infra).collect()}
    assert repeat[("p1", "Jobs")] == repeat[("p1", "SQL Warehouse")] == Decimal("1.00")
    assert ("p3", None) not in repeat
    alloc = {(r.project_id, r.compute_type): r for r in combine_project_costs(usage, infra, "allocate").collect()}
    assert alloc[("p1", "Jobs")].infra_cost == Decimal("0.75")
    assert alloc[("p1", "SQL Warehouse")].infra_cost == Decimal("0.25")
    assert abs(alloc[("p2", "Jobs")].infra_cost + alloc[("p2", "All-Purpose")].infra_cost - Decimal("0.03")) <= Decimal("0.02")
    assert alloc[("p3", None)].infra_cost == Decimal("5.00") and alloc[("p3", None)].total_cost == Decimal("5.00")
    with pytest.raises(ValueError):
        combine_project_costs(usage, infra, "split")


def test_apply_retention_rules(spark):
    from costscope.operators.maintenance import apply_retention
    audit = _audit(spark, [("u@x", dt.datetime(2025, 9, 1)), ("u@x", dt.datetime(2025, 12, 1)), ("u@x", None)])
    assert apply_retention(audit, "audit_logs", "2026-01-01").count() == 2
    with pytest.raises(ValueError):
        apply_retention(audit, "everything", "2026-01-01")


def test_allocation_loses_no_money(spark):
    rows = spark.createDataFrame([("p", i) for i in range(3)], "project_id string, row int").selectExpr(
        "project_id", "date'2026-01-01' as usage_date", "row", "cast(10 as decimal(24,8)) as dbu_exact")
    total = spark.sql("select 'p' as project_id, date'2026-01-01' as usage_date, cast(1000000 as decimal(28,6)) as infra_exact")
    for dbu in ("dbu_exact", "cast(0 as decimal(24,8))"):
        split = allocate_infra(rows.withColumn("dbu_exact", F.expr(dbu)), total)
        shared = split.selectExpr("sum(cast(infra_alloc as decimal(18,2)))").first()[0]
        assert abs(shared - 1000000) <= Decimal("0.03")
