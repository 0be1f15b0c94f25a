"""Scheduled jobs: cost ETL, anomaly detection, forecasting and the daily
health check.

Each job writes its tables under an output folder (by default a new folder
under the session's shared ``spark.checkpoint.dir``) and returns what it
wrote, read back from storage. Reading back cuts the lineage: a lost executor
re-reads written files instead of recomputing the models or the usage scan.
Jobs never overwrite a path their own plan reads.
"""

from __future__ import annotations

import datetime as dt
import time
import traceback
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from costscope.functions.columns import days_before, since, stable_id, to_date, to_datetime
from costscope.operators import anomalies, forecasting, maintenance, monitoring, pricing, recommendations
from costscope.operators.cluster_bitmaps import number_clusters, usage_parts
from costscope.operators.costs import (
    COST_KEY,
    aggregate_infra_costs,
    aggregate_usage_costs,
    cluster_grain,
    combine_project_costs,
)
from costscope.plans import monitoring as monitoring_plans
from costscope.plans.common import DEFAULT_AS_OF, cost_basis, cost_ctes, sql_with, start_of
from costscope.plans.maintenance import stored_table
from costscope.session import fresh_output_dir
from costscope.sources import infra
from costscope.sources.schemas import (
    CLUSTER_NUMBERS,
    COST_UPDATES,
    FORECAST_RECORDS,
    PIPELINE_ALERTS,
    PROJECT_COSTS,
    QUARANTINE,
    RECOMMENDATIONS,
    RUN_LOG,
)
from costscope.sources.tables import Tables

PROJECT_COSTS_COLUMNS = [f.name for f in PROJECT_COSTS.fields]
QUARANTINE_TABLE = StructType(QUARANTINE.fields + [StructField("run_date", DateType())])
CLUSTER_ACTIVITY = StructType([StructField("usage_date", DateType()), StructField("cluster_id", StringType()),
                               StructField("project_id", StringType()), StructField("workspace_id", StringType()),
                               StructField("last_activity", TimestampType())])
REPAIRS = StructType([StructField("seen_until", TimestampType())])
ETL_STAGES = ["extract_usage", "extract_infra", "validate_usage", "validate_infra", "quarantine",
              "project_costs", "recommendations"]


def counted_write(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Write ``df`` and return its row count, observed during the write itself."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


@dataclass
class StageLog:
    """Run-log rows of one execution: one per stage, with measured times."""

    execution_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    rows: list[tuple] = field(default_factory=list)
    failed: bool = False

    def run(self, stage: str, fn: Callable[[], int]) -> None:
        start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        t0 = time.perf_counter()
        rows, status, error = None, "success", None
        if self.failed:
            status, error = "failed", "skipped: an earlier stage failed"
        else:
            try:
                rows = int(fn())
            except Exception as exc:  # the failure is recorded in the run log
                status, error = "failed", "".join(traceback.format_exception_only(exc)).strip()
                self.failed = True
        seconds = round(time.perf_counter() - t0, 2)
        end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.rows.append((stage, start, end, status, rows, error, seconds))

    def frame(self, spark: SparkSession) -> DataFrame:
        df = spark.createDataFrame(self.rows, "pipeline_name string, start_time timestamp, end_time timestamp, "
                                          "status string, rows_processed long, error_message string, "
                                          "execution_time_seconds double")
        return df.select(
            stable_id(F.lit(self.execution_id), "pipeline_name").alias("log_id"), "pipeline_name",
            F.lit(self.execution_id).alias("execution_id"), "start_time", "end_time", "status",
            "rows_processed", "error_message",
            F.col("execution_time_seconds").cast("decimal(10,2)").alias("execution_time_seconds"))


@dataclass
class CostRun:
    """Locations of the tables the cost ETL maintains."""

    root: str

    @property
    def costs(self) -> str:
        return f"{self.root}/project_costs"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def recommendations(self) -> str:
        return f"{self.root}/optimization_recommendations"

    @property
    def usage_parts(self) -> str:
        return f"{self.root}/usage_parts"

    @property
    def cluster_numbers(self) -> str:
        return f"{self.root}/cluster_numbers"

    @property
    def cluster_activity(self) -> str:
        return f"{self.root}/cluster_activity"

    @property
    def cost_updates(self) -> str:
        return f"{self.root}/cost_updates"

    @property
    def run_log(self) -> str:
        return f"{self.root}/run_log"

    def staging(self, execution_id: str, name: str) -> str:
        return f"{self.root}/_staging/{execution_id}/{name}"


def cluster_sums(run: CostRun, valid_usage: DataFrame, *more: str) -> DataFrame:
    """Valid usage summed per cluster and ``more`` keys, as written: every cost table comes from these sums."""
    path = run.staging(uuid.uuid4().hex, "cluster_usage")
    cluster_grain(valid_usage, *more).withColumnRenamed("dbu_exact", "dbu_cost").write.parquet(path)
    return valid_usage.sparkSession.read.parquet(path)


def store_costs(run: CostRun, clusters: DataFrame, infra_costs: DataFrame) -> int:
    """Put the cost rows of the days in ``clusters``, and the clusters behind
    them, in place of the stored ones. Returns the number of cost rows.

    ``clusters`` are sums of usage; a cluster may have several on a day.
    """
    numbered = lambda: maintenance.read_or_empty(clusters.sparkSession, run.cluster_numbers, CLUSTER_NUMBERS)
    maintenance.append_table(number_clusters(clusters, numbered()), run.cluster_numbers)
    maintenance.write_days(usage_parts(clusters, numbered(), COST_KEY), run.usage_parts)
    return counted_write(combine_project_costs(aggregate_usage_costs(clusters), infra_costs),
                         lambda df: maintenance.write_project_costs(df, run.costs))


def project_cost_etl_run(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                         output_dir: str | None = None, days: int = 7,
                         backfill: bool = True) -> tuple[DataFrame, CostRun, str]:
    """Run the scheduled cost ETL once; return the window's cost rows, the
    table locations and the execution id.

    The cost table and the cluster-activity table are partitioned by
    ``usage_date`` and only the produced dates are replaced, so each run's
    work grows with the window, not the history. With ``backfill`` absent
    tables are first built from all history, so recommendations see every
    stored day.
    """
    t = Tables(spark, source_dir)
    run = CostRun(output_dir or fresh_output_dir(spark, "project-cost-etl"))
    log = StageLog()
    now = start_of(as_of)
    run_date = str(as_of)[:10]
    if backfill and not maintenance.table_exists(spark, run.costs):
        history = cost_basis(spark, source_dir)
        store_costs(run, cluster_sums(run, history.valid_usage), aggregate_infra_costs(history.valid_infra))
    if backfill and not maintenance.table_exists(spark, run.cluster_activity):
        maintenance.write_cluster_activity(recommendations.cluster_activity(t.billing_usage), run.cluster_activity)

    def parquet(path: str) -> Callable[[DataFrame], None]:
        return lambda df: df.write.parquet(path)

    usage_extract = run.staging(log.execution_id, "usage_extract")
    infra_extract = run.staging(log.execution_id, "infra_extract")
    valid_usage = run.staging(log.execution_id, "valid_usage")
    valid_infra = run.staging(log.execution_id, "valid_infra")

    def extract_stage() -> int:
        newest = Observation()
        usage = t.billing_usage.filter(since("usage_date", as_of, days)).observe(newest, F.max("ingested_at").alias("last_update"))
        rows = counted_write(pricing.extract_usage(usage, t.workspace_config, as_of, days), parquet(usage_extract))
        maintenance.append_table(spark.createDataFrame([(newest.get["last_update"],)], COST_UPDATES), run.cost_updates)
        return rows

    log.run("extract_usage", extract_stage)
    log.run("extract_infra", lambda: counted_write(
        infra.aggregate_infra_export(t.infra_cost_lines, as_of, days), parquet(infra_extract)))

    def priced() -> DataFrame:
        return pricing.price_usage(spark.read.parquet(usage_extract), t.workspace_config)

    log.run("validate_usage", lambda: counted_write(
        pricing.validate_usage(priced()), parquet(valid_usage)))
    log.run("validate_infra", lambda: counted_write(
        pricing.validate_infra(spark.read.parquet(infra_extract)), parquet(valid_infra)))

    def quarantine_stage() -> int:
        rejects = pricing.quarantine_invalid(priced(), spark.read.parquet(infra_extract)).withColumn(
            "run_date", F.lit(run_date).cast("date"))
        stored = (maintenance.read_or_empty(spark, run.quarantine, QUARANTINE_TABLE)
                  .filter(F.col("run_date") == F.lit(run_date).cast("date")))
        return counted_write(rejects, lambda df: maintenance.append_partitioned(
            maintenance.new_rows_only(stored, df, ["run_date", "source", "row_ref"]), run.quarantine, "run_date"))

    log.run("quarantine", quarantine_stage)

    log.run("project_costs", lambda: store_costs(
        run, cluster_sums(run, spark.read.parquet(valid_usage)), aggregate_infra_costs(spark.read.parquet(valid_infra))))

    def recommendation_stage() -> int:
        window_usage = t.billing_usage.filter(F.col("usage_date") >= days_before(as_of, days))
        maintenance.write_cluster_activity(recommendations.cluster_activity(window_usage), run.cluster_activity)
        stored_costs = spark.read.schema(PROJECT_COSTS).parquet(run.costs)
        activity = spark.read.schema(CLUSTER_ACTIVITY).parquet(run.cluster_activity)
        recs = recommendations.optimization_recommendations(
            recommendations.idle_from_activity(activity, now),
            recommendations.high_cost_recommendations(stored_costs), now)
        stored = (maintenance.read_or_empty(spark, run.recommendations, RECOMMENDATIONS)
                  .filter(F.col("created_at") == F.lit(now)))
        return counted_write(recs, lambda df: maintenance.append_table(
            maintenance.new_rows_only(stored, df, ["recommendation_id"]), run.recommendations))

    log.run("recommendations", recommendation_stage)
    maintenance.append_table(log.frame(spark), run.run_log)
    if log.failed:
        raise RuntimeError(f"cost run {log.execution_id} failed; see {run.run_log}")
    result = (spark.read.schema(PROJECT_COSTS).parquet(run.costs)
              .filter(F.col("usage_date") >= days_before(as_of, days))
              .select(*PROJECT_COSTS_COLUMNS))
    return result, run, log.execution_id


def project_cost_etl(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                     output_dir: str | None = None) -> DataFrame:
    """Scheduled cost run; returns the cost rows of the last week as written."""
    return project_cost_etl_run(spark, source_dir, as_of, output_dir)[0]


def stage_run_log(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                  output_dir: str | None = None) -> DataFrame:
    """The run-log rows one cost run appended, one per stage."""
    _, run, execution_id = project_cost_etl_run(spark, source_dir, as_of, output_dir)
    return (spark.read.schema(RUN_LOG).parquet(run.run_log)
            .filter(F.col("execution_id") == execution_id))


def late_cost_repair(spark: SparkSession, source_dir: str, output_dir: str | None = None, days: int = 7) -> DataFrame:
    """Rebuild the stored cost days that miss usage delivered after the cost
    run's window had passed, in the cost table and in the clusters behind it.

    Returns the cost rows that gained late records, with their stored and their
    repaired DBU cost. Only dates with late records are replaced, and usage that
    an earlier repair has seen is skipped, so repeating the repair leaves the
    same tables. Absent tables are first built from the usage that arrived in time;
    all usage is then read once, and the repair adds the late sums to the others.
    """
    run = CostRun(output_dir or fresh_output_dir(spark, "late-cost-repair"))
    basis, late = cost_basis(spark, source_dir), pricing.is_late(days)
    stage = uuid.uuid4().hex

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(run.staging(stage, name))
        return spark.read.schema(df.schema).parquet(run.staging(stage, name))

    clusters = None
    if not maintenance.table_exists(spark, run.costs):
        clusters = cluster_sums(run, pricing.with_lateness(basis.usage, basis.config, days), "late")
        store_costs(run, clusters.filter(~F.col("late")), aggregate_infra_costs(basis.valid_infra))
    repairs = f"{run.root}/late_cost_repairs"
    seen = maintenance.read_or_empty(spark, repairs, REPAIRS).agg(F.max("seen_until")).first()[0]
    arrived = basis.usage if seen is None else basis.usage.filter(F.col("ingested_at") >= F.lit(seen))
    found = staged(replace(basis, usage=arrived.filter(late)).valid_usage.groupBy(*COST_KEY)
                   .agg(F.count(F.lit(1)).alias("late_records")), "late_records")
    # a few calendar days, as literals that the scans can prune by
    touched = F.col("usage_date").isin([row.usage_date for row in found.select("usage_date").distinct().collect()])
    stored = staged(spark.read.schema(PROJECT_COSTS).parquet(run.costs).filter(touched)
                    .select(*COST_KEY, F.col("dbu_cost").alias("stored_dbu_cost")), "stored")
    of_touched = basis.filtered(lambda rows: rows.filter(touched))
    clusters = cluster_sums(run, of_touched.valid_usage) if clusters is None else clusters.filter(touched)
    store_costs(run, clusters, aggregate_infra_costs(of_touched.valid_infra))
    repaired = spark.read.schema(PROJECT_COSTS).parquet(run.costs).filter(touched).select(*COST_KEY, "dbu_cost")
    # a grouped union instead of joins, as the region can be null
    rows = found.unionByName(stored, allowMissingColumns=True).unionByName(repaired, allowMissingColumns=True)
    report = staged(rows.groupBy(*COST_KEY).agg(*[F.max(c).alias(c) for c in ("late_records", "stored_dbu_cost", "dbu_cost")])
                    .filter("late_records is not null"), "report")
    maintenance.append_table(arrived.agg(F.max("ingested_at").alias("seen_until")).coalesce(1), repairs)
    return report


LATE_COST_REPAIR_SQL = sql_with("""
SELECT project_id, usage_date, region, compute_type, count(*) FILTER (late) AS late_records,
       round(sum(dbu_cost) FILTER (NOT late), 2) AS stored_dbu_cost, round(sum(dbu_cost), 2) AS dbu_cost
FROM (SELECT *, record_id IN (SELECT record_id FROM billing_usage
                              WHERE CAST(timezone('UTC', ingested_at) AS DATE) > usage_date + 7) AS late FROM valid_usage)
GROUP BY project_id, usage_date, region, compute_type HAVING count(*) FILTER (late) > 0
""", *cost_ctes())


def anomaly_detection_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                          output_dir: str | None = None, costs: DataFrame | None = None) -> DataFrame:
    """Detect anomalies for the last 8 days and append them to the anomaly table.

    ``as_of`` may name an hour. Findings stored by earlier runs stay, also those
    of the same day; a run that finds them again adds nothing. Days of detection
    older than 30 days leave the table. ``costs`` are the project costs to look
    at, by default rebuilt from usage. Returns the records detected by this run.
    """
    root = output_dir or fresh_output_dir(spark, "anomaly-detection")
    now, run = to_datetime(as_of), uuid.uuid4().hex
    path = f"{root}/detections/{run}"
    costs = cost_basis(spark, source_dir).project_costs if costs is None else costs
    anomalies.detect_anomalies(costs, to_date(now), now).write.parquet(path)
    detected = spark.read.parquet(path)
    table = stored_table(spark, source_dir, "anomaly_records", root, "detected_at", to_date(now) - dt.timedelta(days=30))
    maintenance.append_records(table, maintenance.fill_anomaly_defaults(detected, now), ["anomaly_id"], run)
    return detected


def cost_forecast_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                      output_dir: str | None = None, costs: DataFrame | None = None) -> DataFrame:
    """Fit both models per project on 60 days, ensemble the next 7 days and
    replace stored forecasts by project and date.

    ``as_of`` may name an hour; ``costs`` are the project costs to learn from, by
    default rebuilt from usage. Returns this run's forecast records, read back
    from storage.
    """
    root = output_dir or fresh_output_dir(spark, "cost-forecast")
    now = to_datetime(as_of)
    path = f"{root}/batches/{uuid.uuid4().hex}"
    costs = cost_basis(spark, source_dir).project_costs if costs is None else costs
    forecasting.forecast_costs(costs, to_date(now), now).write.parquet(path)
    batch = spark.read.schema(FORECAST_RECORDS).parquet(path)
    table = stored_table(spark, source_dir, "forecast_records", root, "forecast_date", to_date(now) - dt.timedelta(days=7))
    maintenance.store_forecasts(table, batch, now)
    return batch


def daily_health_check(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, output_dir: str | None = None,
                       signals: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    """Monitoring run: alerts appended to the alert table, one nested health
    report and the operational recommendations. Returns this run's alerts.

    ``signals`` are run health, freshness and cost breaches, by default from the
    source tables.
    """
    root = output_dir or fresh_output_dir(spark, "daily-health-check")
    now = start_of(as_of)
    health, freshness, breaches = monitoring_plans.materialized_signals(
        spark, source_dir, as_of, f"{root}/runs/{uuid.uuid4().hex}", signals)
    alerts = monitoring.generate_alerts(health, freshness, breaches, now)
    recs = monitoring.health_recommendations(health, freshness, breaches)
    alerts_path = f"{root}/pipeline_alerts"
    stored = maintenance.read_or_empty(spark, alerts_path, PIPELINE_ALERTS)
    maintenance.append_table(maintenance.new_rows_only(stored, alerts, ["alert_id"]), alerts_path)
    maintenance.append_batch(
        spark, recs.withColumn("created_at", F.lit(to_datetime(now))).withColumn(
            "recommendation_id", stable_id("created_at", "recommendation_type", F.coalesce("subject", F.lit("")), "priority")),
        root, "health_recommendations", ["recommendation_id"])
    store_report(spark, monitoring.health_report(spark, health, freshness, breaches, alerts, recs, now),
                 monitoring.report_items(health, breaches, alerts, recs, now), root)
    return (spark.read.schema(PIPELINE_ALERTS).parquet(alerts_path)
            .filter(F.col("created_at") == F.lit(to_datetime(now))))


def store_report(spark: SparkSession, report: DataFrame, items: DataFrame, root: str) -> None:
    """Store a health report and its items. A rerun that finds the same adds
    nothing; one that finds something else adds the next version of the report."""
    path = f"{root}/health_reports"
    found = [f.name for f in report.schema.fields]
    report = maintenance.append_batch(
        spark, report.withColumn("content", F.xxhash64(F.to_json(F.struct(*found)))), f"{root}/_reports", "built", ["report_id", "content"])
    version = 1
    if maintenance.table_exists(spark, path):
        earlier = spark.read.parquet(path).join(report.select("report_id"), "report_id").orderBy(F.desc("version")).first()
        if earlier and earlier.content == report.first().content:
            return
        version = earlier.version + 1 if earlier else 1
    maintenance.append_table(items.withColumn("version", F.lit(version)), f"{root}/health_report_items")
    maintenance.append_table(report.withColumn("version", F.lit(version)), path)
