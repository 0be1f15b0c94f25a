"""The streamed cost table equals the batch rebuild, across batches, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from costscope.plans import costs
from costscope.plans.streaming import LIVE_COST_ALERTS_SQL, incremental_project_costs, live_cost_alerts
from costscope.sources.schemas import BILLING_USAGE
from costscope.sources.tables import Tables
from costscope.streaming.alerts import LiveCostAlerts
from costscope.streaming.incremental import single_file_pattern
from tests.compare import assert_matches_sql, spark_rows
from tests.conftest import duck_views

COLS = ["project_id", "usage_date", "region", "compute_type", "environment", "team", "dbu_cost",
        "active_clusters", "infra_cost", "total_cost"]


def _sorted(df):
    return sorted(spark_rows(df, COLS), key=repr)


def test_single_file_pattern():
    assert single_file_pattern("/d/billing_usage.parquet") == "/d/billing_usage.parque[t]"


def test_stream_over_table_equals_rebuild(spark, sf_small):
    got = incremental_project_costs(spark, sf_small)
    assert _sorted(got) == _sorted(costs.project_costs(spark, sf_small))


def _arrivals(spark, source_dir: str, parts: int):
    """The usage table split by ingestion time into ``parts`` successive deliveries."""
    usage = spark.read.schema(BILLING_USAGE).parquet(f"{source_dir}/billing_usage.parquet")
    times = sorted(r.ingested_at for r in usage.select("ingested_at").distinct().collect())
    cuts = [dt.datetime.min] + [times[len(times) * i // parts] for i in range(1, parts)] + [dt.datetime.max]
    return [usage.filter((usage.ingested_at >= lo) & (usage.ingested_at < hi)) for lo, hi in zip(cuts, cuts[1:])]


def test_alerts_do_not_depend_on_batches(spark, sf_small):
    assert_matches_sql(live_cost_alerts(spark, sf_small), duck_views(sf_small), LIVE_COST_ALERTS_SQL)
    job = LiveCostAlerts(spark, tempfile.mkdtemp(prefix="alerts-", dir="/tmp"), Tables(spark, sf_small).workspace_config)
    deliveries = _arrivals(spark, sf_small, 3)
    for batch_id, part in [*enumerate(deliveries), (2, deliveries[2]), (3, deliveries[1])]:   # one replayed, one delivered again
        job.process_batch(part, batch_id)
    assert job.alerts().count() > 0
    assert_matches_sql(job.alerts(), duck_views(sf_small), LIVE_COST_ALERTS_SQL)
