"""Cost anomaly detection per project.

The detection chain is: daily project totals, a train/detect split, features,
standardisation by training statistics, an isolation forest per project,
z-scores, trailing expected costs and trend slopes, then classification into
typed, graded records. Native window functions compute everything except the
forest; all windows share one ``partitionBy(project_id).orderBy(usage_date)``
spec so Spark sorts once. A window partition is one project's daily rows
(tens of rows), never its raw usage, so a hot project does not make a hot
task. The forest runs in ``groupBy(project_id).applyInPandas`` over the same
daily rows.
"""

from __future__ import annotations

import datetime as dt
import math
import zlib

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions.columns import days_before, stable_id, to_datetime
from costscope.functions.isolation import IsolationForest
from costscope.session import spread_groups

FEATURES = ["total_cost", "dbu_cost", "infra_cost", "dbu_ratio", "dow_sin", "dow_cos"]
COSTS = ["total_cost", "dbu_cost", "infra_cost"]
Z_THRESHOLD = 2.0
SLOPE_THRESHOLD = 10.0
# Spike severity by rise over the 7-row expected cost, highest first.
SPIKE_GRADES = [(1.00, "critical"), (0.50, "high"), (0.25, "medium")]
# Pattern severity by absolute forest score, highest first.
PATTERN_GRADES = [(0.5, "high"), (0.3, "medium")]


def daily_project_costs(costs: DataFrame) -> DataFrame:
    """One row per project and day with the three cost sums."""
    return (costs.groupBy("project_id", "usage_date")
            .agg(*[F.sum(c).cast("decimal(18,2)").alias(c) for c in ["dbu_cost", "infra_cost", "total_cost"]]))


def _project_window() -> Window:
    return Window.partitionBy("project_id").orderBy("usage_date")


def split_train_detect(costs: DataFrame, as_of: str | dt.date, train_days: int = 30,
                       detect_days: int = 7) -> DataFrame:
    """Train on ``[as_of - 30, as_of - 7)``, detect on ``>= as_of - 7``; drop
    projects missing either part.

    The daily rows are spread by project once, here; every later window,
    join and grouped fit of the chain reuses that partitioning.
    """
    daily = spread_groups(
        daily_project_costs(costs.filter(F.col("usage_date") >= days_before(as_of, train_days))), "project_id")
    detect_from = days_before(as_of, detect_days)
    role = F.when(F.col("usage_date") >= detect_from, "detect").otherwise("train")
    project = Window.partitionBy("project_id")
    tagged = daily.withColumn("role", role)
    has_both = (F.max((F.col("role") == "train").cast("int")).over(project)
                + F.max((F.col("role") == "detect").cast("int")).over(project)) == 2
    return (tagged.withColumn("__both", has_both).filter(F.col("__both"))
            .select("project_id", "usage_date", "role", "dbu_cost", "infra_cost", "total_cost"))


def anomaly_features(split: DataFrame) -> DataFrame:
    """Six double features; day of week with Monday = 0."""
    angle = 2.0 * math.pi * F.weekday("usage_date") / 7.0
    total = F.col("total_cost").cast("double")
    return split.select(
        "project_id", "usage_date", "role",
        total.alias("total_cost"),
        F.col("dbu_cost").cast("double").alias("dbu_cost"),
        F.col("infra_cost").cast("double").alias("infra_cost"),
        (F.col("dbu_cost").cast("double") / (total + 1e-8)).alias("dbu_ratio"),
        F.sin(angle).alias("dow_sin"),
        F.cos(angle).alias("dow_cos"))


def standardize_features(features: DataFrame) -> DataFrame:
    """Centre and scale by each project's training mean and population sd (0 -> 1)."""
    project = Window.partitionBy("project_id")
    train = F.col("role") == "train"
    cols = []
    for c in FEATURES:
        mean = F.avg(F.when(train, F.col(c))).over(project)
        sd = F.stddev_pop(F.when(train, F.col(c))).over(project)
        scale = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
        cols.append(((F.col(c) - mean) / scale).alias(c))
    return features.select("project_id", "usage_date", "role", *cols)


def _forest_group(contamination: float, trees: int, seed: int):
    def fit_score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("usage_date")
        train = pdf[pdf["role"] == "train"]
        detect = pdf[pdf["role"] == "detect"]
        if train.empty or detect.empty:
            return pd.DataFrame({"project_id": [], "usage_date": [], "anomaly_score": [], "prediction": []})
        group_seed = seed + zlib.crc32(str(pdf["project_id"].iloc[0]).encode()) % 100_000
        model = IsolationForest(trees=trees, contamination=contamination, seed=group_seed)
        model.fit(train[FEATURES].to_numpy(dtype=float))
        x = detect[FEATURES].to_numpy(dtype=float)
        return pd.DataFrame({
            "project_id": detect["project_id"].to_numpy(),
            "usage_date": detect["usage_date"].to_numpy(),
            "anomaly_score": model.decision_function(x),
            "prediction": model.predict(x).astype("int32"),
        })
    return fit_score


def isolation_scores(standardized: DataFrame, contamination: float = 0.1, trees: int = 100,
                     seed: int = 42) -> DataFrame:
    """Per project: fit on training rows, score detection rows.

    Negative ``anomaly_score`` means more isolated; ``prediction`` is -1 for
    outliers. Each group is one project's daily rows, bounded by the window.
    """
    rows = spread_groups(standardized.select("project_id", "usage_date", "role", *FEATURES), "project_id")
    return (rows.groupBy("project_id")
            .applyInPandas(_forest_group(contamination, trees, seed),
                           "project_id string, usage_date date, anomaly_score double, prediction int"))


def zscore_anomalies(split: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Z-scores of detection rows against the detection rows' own mean and sample sd."""
    detect = split.filter(F.col("role") == "detect")
    project = Window.partitionBy("project_id")
    cols, flags = [], []
    for c, name in [("total_cost", "total"), ("dbu_cost", "dbu"), ("infra_cost", "infra")]:
        x = F.col(c).cast("double")
        z = F.abs(x - F.avg(x).over(project)) / (F.stddev_samp(x).over(project) + 1e-8)
        cols.append(z.alias(f"{name}_z"))
    out = detect.select("project_id", "usage_date", *cols,
                        (F.col("total_cost").cast("double")
                         - F.avg(F.col("total_cost").cast("double")).over(project)).alias("signed_dev_total"))
    for name in ["total", "dbu", "infra"]:
        flags.append(F.coalesce(F.col(f"{name}_z") > threshold, F.lit(False)).alias(f"{name}_flag"))
    return out.select("project_id", "usage_date", "total_z", "dbu_z", "infra_z", *flags, "signed_dev_total")


def expected_costs(daily: DataFrame) -> DataFrame:
    """Trailing 7-row and 30-row mean total cost, current row included."""
    w = _project_window()
    total = F.col("total_cost").cast("double")
    return daily.select("project_id", "usage_date", "total_cost",
                        F.avg(total).over(w.rowsBetween(-6, 0)).alias("expected_7"),
                        F.avg(total).over(w.rowsBetween(-29, 0)).alias("expected_30"))


def cost_trend_slope(daily: DataFrame) -> DataFrame:
    """Least-squares slope of total cost against row number over the trailing 7 rows."""
    w = _project_window()
    numbered = daily.withColumn("__rn", F.row_number().over(w).cast("double"))
    slope = F.regr_slope(F.col("total_cost").cast("double"), F.col("__rn")).over(w.rowsBetween(-6, 0))
    return numbered.select("project_id", "usage_date", "total_cost", F.round(slope, 6).alias("slope"))


def _grade(value: F.Column, grades: list[tuple[float, str]], default: str) -> F.Column:
    expr = None
    for bound, label in grades:
        cond = value > bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def classify_anomalies(scored: DataFrame, detected_at: str | dt.datetime) -> DataFrame:
    """Typed, graded anomaly records; first matching rule wins.

    ``scored`` has per detection row: ``total_cost``, ``total_flag``,
    ``expected_7``, ``anomaly_score``, ``prediction`` and ``slope``. Rows
    matching no rule are dropped. Ids hash project, date and type, so a
    rerun that finds the same anomaly produces the same id.
    """
    actual = F.col("total_cost").cast("double")
    expected = F.col("expected_7")
    rise = F.try_divide(actual - expected, expected)
    spike = F.col("total_flag")
    pattern = F.coalesce(F.col("prediction") == -1, F.lit(False))
    trend = F.coalesce(F.abs(F.col("slope")) > SLOPE_THRESHOLD, F.lit(False))
    kind = F.when(spike, "spike").when(pattern, "pattern_anomaly").when(trend, "trend_change")
    severity = (F.when(spike, _grade(rise, SPIKE_GRADES, "low"))
                .when(pattern, _grade(F.abs(F.col("anomaly_score")), PATTERN_GRADES, "low"))
                .when(trend, "medium"))
    day = F.col("usage_date").cast("string")
    description = (
        F.when(spike, F.format_string("%s paid %.2f on %s, while its days usually cost %.2f", F.col("project_id"), actual, day, expected))
        .when(pattern, F.format_string("%s used its compute on %s unlike in the weeks before", F.col("project_id"), day))
        .when(trend, F.format_string("In the week up to %s, each day of %s cost %.2f %s than the last", day, F.col("project_id"),
                                     F.abs("slope"), F.when(F.col("slope") < 0, "less").otherwise("more"))))
    typed = scored.withColumn("anomaly_type", kind).filter(F.col("anomaly_type").isNotNull())
    return typed.select(
        stable_id("project_id", "usage_date", "anomaly_type").alias("anomaly_id"),
        "project_id", "usage_date",
        F.col("total_cost").cast("decimal(18,2)").alias("actual_cost"),
        F.round(expected, 2).cast("decimal(18,2)").alias("expected_cost"),
        F.round(F.coalesce(F.col("anomaly_score"), F.lit(0.0)), 4).cast("decimal(5,4)").alias("anomaly_score"),
        "anomaly_type", severity.alias("severity"), description.alias("description"),
        F.lit(to_datetime(detected_at)).alias("detected_at"), F.lit("open").alias("status"))


def score_detection_rows(costs: DataFrame, as_of: str | dt.date, contamination: float = 0.1,
                         trees: int = 100, seed: int = 42) -> DataFrame:
    """All signals per detection row, ready for ``classify_anomalies``."""
    split = split_train_detect(costs, as_of)
    w = _project_window()
    total = F.col("total_cost").cast("double")
    trailing = (split
                .withColumn("__rn", F.row_number().over(w).cast("double"))
                .withColumn("expected_7", F.avg(total).over(w.rowsBetween(-6, 0)))
                .withColumn("expected_30", F.avg(total).over(w.rowsBetween(-29, 0)))
                .withColumn("slope", F.round(F.regr_slope(total, F.col("__rn")).over(w.rowsBetween(-6, 0)), 6))
                .drop("__rn"))
    z = zscore_anomalies(split)
    forest = isolation_scores(standardize_features(anomaly_features(split)), contamination, trees, seed)
    detect = trailing.filter(F.col("role") == "detect")
    return (detect.join(z, ["project_id", "usage_date"], "inner")
            .join(forest, ["project_id", "usage_date"], "left"))


def detect_anomalies(costs: DataFrame, as_of: str | dt.date, detected_at: str | dt.datetime,
                     **forest_args) -> DataFrame:
    return classify_anomalies(score_detection_rows(costs, as_of, **forest_args), detected_at)
