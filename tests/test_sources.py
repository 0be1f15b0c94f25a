"""Source parsing and session helpers on hand-built input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from costscope.session import fresh_output_dir, shared_dir, spread_groups
from costscope.sources.infra import invalid_rows, latest_infra_costs, parse_infra_rows, rejected_responses, response_rows

# Made-up saved responses: full, short and malformed rows, and a truncated body.
BODIES = [
    ("r1", '{"properties": {"rows": [["2025-12-01T00:00:00", 12.5, "p1", "prod"], '
           '["2025-12-02T00:00:00", -3.25, "p1"], ["2025-12-03T00:00:00", null], '
           '["2025-12-04T00:00:00", 1e-2, "p2", "dev"]]}}'),
    ("r2", '{"properties": {"rows": [["2025-12-01T00:00:00", 12.5, "p1", "prod"]]}}'),
    ("r3", '{"properties": {"rows": [["2025-12-01T00:00:00", 4.0, "p9"'),
]


def _responses(spark):
    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(rid, t, body) for rid, body in BODIES],
                                 "response_id string, fetched_at timestamp, body string")


def test_positional_rows(spark):
    rows = {(r.response_id, r.row_index): r for r in parse_infra_rows(_responses(spark)).collect()}
    assert set(rows) == {("r1", 0), ("r1", 1), ("r1", 2), ("r1", 3), ("r2", 0)}
    full = rows[("r1", 0)]
    assert (full.usage_date, full.infra_cost, full.project_id, full.environment) == \
        (dt.date(2025, 12, 1), Decimal("12.5000"), "p1", "prod")
    assert (rows[("r1", 1)].infra_cost, rows[("r1", 1)].environment) == (Decimal("-3.2500"), None)
    assert rows[("r1", 2)].infra_cost is None and rows[("r1", 2)].project_id is None
    assert rows[("r1", 3)].infra_cost == Decimal("0.0100")
    assert [r.response_id for r in rejected_responses(_responses(spark)).collect()] == ["r3"]


def test_shared_dir_uses_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    a, b = fresh_output_dir(spark, "job"), fresh_output_dir(spark, "job")
    assert a != b and a.startswith(configured.rstrip("/"))


def test_spread_groups_keeps_rows_and_spreads(spark):
    df = spark.createDataFrame([(f"p{i % 40}", i) for i in range(400)], "project_id string, v int")
    spread = spread_groups(df, "project_id")
    assert spread.rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism
    assert spread.count() == 400
    per_part = spread.rdd.glom().map(lambda rows: {r.project_id for r in rows}).collect()
    seen = [p for part in per_part for p in part]
    assert len(seen) == len(set(seen)) == 40


def test_later_responses_restate_only_what_they_name(spark):
    # made-up responses: the second restates p1, and one of its rows is invalid
    row = '["2025-12-01T00:00:00", {}, "{}", "prod"]'
    bodies = [[row.format(5, "p1"), row.format(5, "p1"), row.format(7, "p2")],
              [row.format(0, "p1"), row.format(-1, "p2")]]
    rows = [(f"r{i}", dt.datetime(2026, 1, i + 1), '{"properties": {"rows": [' + ", ".join(body) + "]}}")
            for i, body in enumerate(bodies)]
    schema = "response_id string, fetched_at timestamp, body string"
    for order in (rows, rows[::-1], rows + rows):
        parsed = response_rows(spark.createDataFrame(order, schema))
        found = {(r.project_id, float(r.infra_cost), r.response_id) for r in latest_infra_costs(parsed).collect()}
        assert found == {("p1", 0.0, "r1"), ("p2", 7.0, "r0")}
        assert {r.reason for r in invalid_rows(parsed).collect()} == {"negative_cost"}
    only_first = response_rows(spark.createDataFrame(rows[:1], schema))
    assert {float(r.infra_cost) for r in latest_infra_costs(only_first).collect()} == {10.0, 7.0}
