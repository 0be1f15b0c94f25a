"""Property tests against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from costscope.operators.access import mask_audit_logs

TEXT = st.text(alphabet="ab.@ 1-", max_size=8)


def _mask_user(u):
    return u if u is None or "@" not in u else u.split("@", 1)[0] + "@***"


def _mask_ip(ip):
    return ip if ip is None or ip.count(".") < 2 else ".".join(ip.split(".")[:2]) + ".***.***"


def _mask_agent(a):
    return None if a is None else a.split(" ", 1)[0] + " ***"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.none() | TEXT, st.none() | TEXT, st.none() | TEXT), min_size=1, max_size=30))
def test_masking_matches_plain_rules(spark, rows):
    # Generated identifiers, addresses and agents are made up for the test.
    data = [(f"a{i}", u, "dashboard_view", "project_costs", None, ip, agent, dt.datetime(2025, 12, 1))
            for i, (u, ip, agent) in enumerate(rows)]
    audit = spark.createDataFrame(data, "audit_id string, user_id string, action string, resource_type string, "
                                        "resource_id string, ip_address string, user_agent string, "
                                        "accessed_at timestamp")
    got = {r.audit_id: (r.user_id, r.ip_address, r.user_agent)
           for r in mask_audit_logs(audit).select("audit_id", "user_id", "ip_address", "user_agent").collect()}
    want = {f"a{i}": (_mask_user(u), _mask_ip(ip), _mask_agent(a)) for i, (u, ip, a) in enumerate(rows)}
    assert got == want
    assert mask_audit_logs(audit).filter(F.col("action") != "dashboard_view").count() == 0


def _compute_type(sku):
    for needle, label in [("All-Purpose", "All-Purpose"), ("Jobs", "Jobs"), ("SQL", "SQL Warehouse")]:
        if needle in sku:
            return label
    return "Unknown"


SKU_PARTS = st.sampled_from(["Premium", "All-Purpose", "Jobs", "SQL", "jobs", "ALL_PURPOSE", "Compute", " ", "-"])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(SKU_PARTS, max_size=5).map("".join), min_size=1, max_size=30),
       st.lists(st.decimals(min_value=-1000, max_value=1000, places=6, allow_nan=False), min_size=1, max_size=30))
def test_compute_type_and_cents_match_plain_rules(spark, skus, amounts):
    from decimal import ROUND_HALF_UP, Decimal

    from costscope.functions.columns import cents, compute_type
    df = spark.createDataFrame([(i, s) for i, s in enumerate(skus)], "i int, sku_name string")
    got = {r.i: r.t for r in df.select("i", compute_type("sku_name").alias("t")).collect()}
    assert got == {i: _compute_type(s) for i, s in enumerate(skus)}
    money = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "i int, v decimal(18,6)")
    rounded = {r.i: r.c for r in money.select("i", cents("v").alias("c")).collect()}
    assert rounded == {i: Decimal(a).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for i, a in enumerate(amounts)}
