"""Readers of the stored anomaly, forecast and recommendation records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions.columns import as_date, avg_double, days_before, ts_since

ANOMALY_COLUMNS = ["anomaly_id", "project_id", "usage_date", "actual_cost", "expected_cost",
                   "anomaly_score", "anomaly_type", "severity", "status", "detected_at"]
FORECAST_COLUMNS = ["forecast_id", "project_id", "forecast_date", "predicted_cost",
                    "confidence_lower", "confidence_upper", "model_version", "created_at"]
PRIORITY_SCORE = {"high": 3, "medium": 2, "low": 1}


def current_forecasts(forecasts: DataFrame) -> DataFrame:
    """Forecast rows from the latest run for their project and date (ties kept).

    The partition is one project-date, whose size is the number of runs that
    covered that date, never a project's whole history.
    """
    latest = F.max("created_at").over(Window.partitionBy("project_id", "forecast_date"))
    return forecasts.withColumn("__latest", latest).filter(
        F.col("created_at") == F.col("__latest")).drop("__latest")


def next_days(df: DataFrame, date_col: str, as_of: str | dt.date, horizon: int = 7) -> DataFrame:
    """Rows dated in ``[as_of, as_of + horizon]``, both ends included."""
    return df.filter(F.col(date_col).between(as_date(as_of), days_before(as_of, -horizon)))


def project_forecasts(current: DataFrame, as_of: str | dt.date, project: str | None = None,
                      horizon: int = 7) -> DataFrame:
    rows = next_days(current, "forecast_date", as_of, horizon)
    if project is not None:
        rows = rows.filter(F.col("project_id") == project)
    return rows.select(*FORECAST_COLUMNS).orderBy("project_id", "forecast_date", "forecast_id")


def forecast_summary(current: DataFrame, as_of: str | dt.date, horizon: int = 7) -> DataFrame:
    return (next_days(current, "forecast_date", as_of, horizon).groupBy("project_id")
            .agg(F.count(F.lit(1)).alias("forecast_days"),
                 avg_double("predicted_cost").alias("avg_predicted"),
                 F.min("predicted_cost").alias("min_predicted"),
                 F.max("predicted_cost").alias("max_predicted"),
                 F.sum("predicted_cost").cast("decimal(18,2)").alias("total_predicted"))
            .orderBy(F.col("total_predicted").desc(), "project_id"))


def daily_actuals(costs: DataFrame) -> DataFrame:
    return (costs.groupBy("project_id", "usage_date")
            .agg(F.sum("total_cost").cast("decimal(18,2)").alias("actual_cost")))


def forecast_accuracy(current: DataFrame, costs: DataFrame, as_of: str | dt.date,
                      days: int = 7) -> DataFrame:
    """Last week's current forecasts against actual daily totals."""
    past = current.filter((F.col("forecast_date") >= days_before(as_of, days))
                          & (F.col("forecast_date") < as_date(as_of)))
    actual = daily_actuals(costs.filter((F.col("usage_date") >= days_before(as_of, days))
                                        & (F.col("usage_date") < as_date(as_of))))
    joined = past.join(actual.withColumnRenamed("usage_date", "forecast_date"),
                       ["project_id", "forecast_date"], "inner")
    abs_error = F.abs(F.col("predicted_cost") - F.col("actual_cost")).cast("decimal(18,2)")
    return joined.select(
        "forecast_id", "project_id", "forecast_date", "predicted_cost", "actual_cost",
        abs_error.alias("abs_error"),
        F.when(F.col("actual_cost") != 0,
               abs_error.cast("double") / F.col("actual_cost").cast("double") * 100.0).alias("pct_error"))


def overall_forecast_accuracy(accuracy: DataFrame) -> DataFrame:
    """Exactly one row: a global aggregate returns one row even when empty."""
    return accuracy.agg(avg_double("abs_error").alias("mean_abs_error"),
                        F.avg("pct_error").alias("mean_pct_error"),
                        F.count(F.lit(1)).alias("compared"))


def high_severity_anomalies(anomalies: DataFrame) -> DataFrame:
    return anomalies.filter(F.col("severity").isin("high", "critical")).select(*ANOMALY_COLUMNS)


def recent_anomalies(anomalies: DataFrame, as_of: str | dt.date, project: str | None = None,
                     severity: str | None = None, days: int = 7) -> DataFrame:
    rows = anomalies.filter(ts_since("detected_at", as_of, days))
    if project is not None:
        rows = rows.filter(F.col("project_id") == project)
    if severity is not None:
        rows = rows.filter(F.col("severity") == severity)
    return rows.select(*ANOMALY_COLUMNS).orderBy(F.col("detected_at").desc(), "anomaly_id")


def anomaly_summary(anomalies: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    return (anomalies.filter(ts_since("detected_at", as_of, days))
            .groupBy("severity", "anomaly_type")
            .agg(F.count(F.lit(1)).alias("anomaly_count"),
                 avg_double("actual_cost").alias("avg_actual"),
                 avg_double("expected_cost").alias("avg_expected"),
                 avg_double("anomaly_score").alias("avg_score"))
            .orderBy(F.col("severity").asc(), F.col("anomaly_count").desc()))


def priority_score(c: str = "priority") -> F.Column:
    expr = None
    for label, score in PRIORITY_SCORE.items():
        expr = F.when(F.col(c) == label, score) if expr is None else expr.when(F.col(c) == label, score)
    return expr.otherwise(0).cast("int")


def pending_recommendations(recs: DataFrame, as_of: str | dt.date, days: int = 7) -> DataFrame:
    rows = recs.filter((F.col("status") == "pending") & ts_since("created_at", as_of, days))
    return (rows.select("recommendation_id", "project_id", "recommendation_type", "title",
                        "potential_savings", "priority", priority_score().alias("priority_score"),
                        "created_at")
            .orderBy(F.col("priority_score").desc(), F.col("potential_savings").desc_nulls_last(),
                     "recommendation_id"))
