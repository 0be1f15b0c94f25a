"""Table maintenance: idempotent appends, retention and forecast replacement.

Tables split by day take new rows, replaced days and retention without a rewrite
of anything else. For the others, each operation returns the next table state
as a DataFrame, and the writers put it in a path other than the one the plan
reads. Writers here only add files to, or replace partitions of, the path they
are given.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from costscope.functions.columns import days_before, to_date, to_datetime, ts_since
from costscope.sources.dated_table import DatedTable
from costscope.sources.schemas import PROJECT_COSTS

ANOMALY_TABLE_COLUMNS = ["anomaly_id", "project_id", "usage_date", "actual_cost", "expected_cost",
                         "anomaly_score", "anomaly_type", "severity", "detected_at", "status"]


def fill_anomaly_defaults(rows: DataFrame, now: str | dt.datetime) -> DataFrame:
    """Declared defaults of the anomaly table: status 'open', detected now."""
    return (rows.withColumn("status", F.coalesce("status", F.lit("open")))
            .withColumn("detected_at", F.coalesce("detected_at", F.lit(to_datetime(now)))))


def new_rows_only(stored: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """New rows whose key is not stored yet, once per key."""
    return new.dropDuplicates(key).join(stored.select(*key), key, "left_anti").select(*new.columns)


def keep_since_ts(df: DataFrame, ts_col: str, as_of: str | dt.date, days: int) -> DataFrame:
    """Drop rows older than ``as_of - days``; rows with a null time stay."""
    return df.filter(F.col(ts_col).isNull() | ts_since(ts_col, as_of, days))


def keep_since_date(df: DataFrame, date_col: str, as_of: str | dt.date, days: int) -> DataFrame:
    return df.filter(F.col(date_col).isNull() | (F.col(date_col) >= days_before(as_of, days)))


def anomaly_retention(anomalies: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    return keep_since_ts(anomalies, "detected_at", as_of, days)


def forecast_retention(forecasts: DataFrame, as_of: str | dt.date, keep_days: int = 7) -> DataFrame:
    return keep_since_date(forecasts, "forecast_date", as_of, keep_days)


def audit_retention(audit: DataFrame, as_of: str | dt.date, days: int = 90) -> DataFrame:
    return keep_since_ts(audit, "accessed_at", as_of, days)


def security_alert_retention(alerts: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    """Remove resolved alerts older than ``days``; open ones stay."""
    old = (F.col("status") == "resolved") & ~ts_since("created_at", as_of, days)
    return alerts.filter(~F.coalesce(old, F.lit(False)))


RETENTION_RULES = {
    "anomalies": anomaly_retention,
    "forecasts": forecast_retention,
    "audit_logs": audit_retention,
    "security_alerts": security_alert_retention,
}


def apply_retention(df: DataFrame, rule: str, as_of: str | dt.date) -> DataFrame:
    """The next state of a stored table under its retention rule, with each
    rule's default period; rows whose tested time is null stay."""
    if rule not in RETENTION_RULES:
        raise ValueError(f"unknown retention rule {rule!r}; expected one of {sorted(RETENTION_RULES)}")
    return RETENTION_RULES[rule](df, as_of)


def replace_forecasts(stored: DataFrame, new: DataFrame, as_of: str | dt.date,
                      keep_days: int = 7) -> DataFrame:
    """Upsert by project and date, then drop dates older than the retention.

    Only pairs present in the new batch are replaced, so other projects'
    forecasts for the same dates stay.
    """
    kept = stored.join(new.select("project_id", "forecast_date").distinct(),
                       ["project_id", "forecast_date"], "left_anti").select(*stored.columns)
    return forecast_retention(kept.unionByName(new), as_of, keep_days)


def append_records(table: DatedTable, rows: DataFrame, key: list[str], batch: str) -> None:
    """Add the rows whose key the table doesn't hold yet, once per ``batch``."""
    if not table.has(batch):
        table.append(new_rows_only(table.rows(), rows, key), batch)


def store_forecasts(table: DatedTable, new: DataFrame, as_of: str | dt.date, keep_days: int = 7) -> None:
    """Put new forecasts in place of those for the same projects and dates.

    Only the days of the new batch are rewritten, and dates older than the
    retention leave the table.
    """
    days = [str(row.forecast_date) for row in new.select("forecast_date").distinct().collect()]
    table.replace(days, replace_forecasts(table.rows(days), new, as_of, keep_days))
    table.retire(to_date(as_of) - dt.timedelta(days=keep_days))


def drop_resolved_alerts(table: DatedTable, as_of: str | dt.date, days: int = 30) -> None:
    """Remove resolved alerts older than ``days``; rewrites only the days that hold some."""
    cutoff = to_date(as_of) - dt.timedelta(days=days)
    old = table.rows(day for day in table.days() if day < cutoff.isoformat()).filter(F.col("status") == "resolved")
    touched = [str(row.day) for row in old.select(F.to_date("created_at").alias("day")).distinct().collect()]
    if touched:
        table.replace(touched, security_alert_retention(table.rows(touched), as_of, days))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; resolving a read checks the path eagerly."""
    try:
        spark.read.schema("probe int").parquet(path)
    except AnalysisException:
        return False
    return True


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_project_costs(costs: DataFrame, path: str) -> None:
    """Replace only the date partitions present in ``costs``, rows clustered by
    project within each partition so project filters skip row groups."""
    (costs.select([F.col(f.name).cast(f.dataType) for f in PROJECT_COSTS.fields])
     .hint("rebalance", "usage_date")
     .sortWithinPartitions("project_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("usage_date").parquet(path))


def write_days(rows: DataFrame, path: str) -> None:
    """Replace only the ``usage_date`` partitions present in ``rows``."""
    (rows.hint("rebalance", "usage_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("usage_date").parquet(path))


def write_cluster_activity(activity: DataFrame, path: str) -> None:
    """Replace only the day partitions present in ``activity``."""
    (activity.select("usage_date", "cluster_id", "project_id", "workspace_id", "last_activity")
     .hint("rebalance", "usage_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("usage_date").parquet(path))


def append_batch(spark: SparkSession, rows: DataFrame, root: str, table: str, key: list[str]) -> DataFrame:
    """Append rows whose key is not stored yet to ``root/table`` and return all
    of this batch, read back from storage."""
    staged = f"{root}/_batches/{uuid.uuid4().hex}/{table}"
    rows.write.parquet(staged)
    batch = spark.read.schema(rows.schema).parquet(staged)
    path = f"{root}/{table}"
    append_table(new_rows_only(read_or_empty(spark, path, batch.schema), batch, key), path)
    return batch


def previous_state(spark: SparkSession, path: str, as_of: str | dt.date, first: DataFrame) -> DataFrame:
    """The last state written for a run date before ``as_of``; ``first`` if there is none."""
    if not table_exists(spark, path):
        return first
    states = spark.read.schema(StructType([*first.schema.fields, StructField("run", StringType())])).parquet(path)
    latest = states.where(F.col("run") < str(as_of)[:10]).agg(F.max("run")).first()[0]
    return first if latest is None else states.where(F.col("run") == latest).drop("run")


def write_state(spark: SparkSession, state: DataFrame, path: str, as_of: str | dt.date) -> DataFrame:
    """Add the next state of a table beside the earlier ones and return it as
    written. Nothing that a plan reads is overwritten, and a rerun for the same
    date starts again from the state before it."""
    target = f"{path}/run={str(as_of)[:10]}T{time.time_ns()}"
    state.write.parquet(target)
    return spark.read.schema(state.schema).parquet(target)


def append_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    df.write.mode("append").partitionBy(partition_col).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)

