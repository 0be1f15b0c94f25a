"""Usage extraction, pricing and validation.

The usage table is the largest input. Its plan is: scan with the date filter
pushed to parquet, lift the three tag values out of the map (so the map is
never shuffled), drop redelivered copies with one hash-partitioned shuffle keyed by the
whole record (uniform even when a project or workspace is hot), then join the small
workspace configuration, which adaptive execution broadcasts once its
aggregated size is measured.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.functions.columns import (
    ENVIRONMENT_TAG,
    PROJECT_TAG,
    TEAM_TAG,
    cents,
    compute_type,
    null_safe_key,
    since,
    tag,
    unit_rate,
)

CONFIG_COLUMNS = ["workspace_id", "workspace_name", "region", "dbu_rate_all_purpose",
                  "dbu_rate_jobs", "dbu_rate_sql_warehouse", "is_active", "updated_at"]


def current_workspace_config(config: DataFrame) -> DataFrame:
    """One row per workspace: the row with the latest ``updated_at``.

    Ties go to the larger all-purpose rate. A grouped ``max_by`` keeps this a
    partial-then-final aggregate rather than a sort per workspace.
    """
    latest = (config.groupBy("workspace_id")
              .agg(F.max_by(F.struct(*CONFIG_COLUMNS[1:]),
                            F.struct("updated_at", "dbu_rate_all_purpose")).alias("c")))
    return latest.select("workspace_id", "c.*")


def active_workspaces(config: DataFrame) -> DataFrame:
    """Workspaces whose current configuration is active (null is not active)."""
    return (current_workspace_config(config)
            .filter(F.col("is_active") == F.lit(True))
            .select("workspace_id", "workspace_name", "region", "dbu_rate_all_purpose",
                    "dbu_rate_jobs", "dbu_rate_sql_warehouse", "updated_at"))


def tagged_usage(usage: DataFrame, *more: str) -> DataFrame:
    """Usage rows with project, environment and team lifted from exact tag keys, and ``more`` of their columns."""
    return usage.select(
        "record_id", "usage_date", "workspace_id", "cluster_id", "sku_name", "usage_quantity",
        "last_activity_time",
        tag("tags", PROJECT_TAG).alias("project_id"),
        tag("tags", ENVIRONMENT_TAG).alias("environment"),
        tag("tags", TEAM_TAG).alias("team"),
        *more,
    )


def once_per_record(rows: DataFrame) -> DataFrame:
    """Drop redelivered usage copies.

    Copies are identical rows, so a distinct over the projected columns is
    the same as keeping one row per ``record_id``; it plans as a hash
    aggregate with map-side partial dedup, and filters on ``usage_date`` (a
    grouping column) still reach the parquet scan.
    """
    return rows.distinct()


def classify_compute(usage: DataFrame) -> DataFrame:
    """Compute type per usage record from the first case-sensitive SKU match."""
    return (usage.select("record_id", "sku_name").distinct()
            .withColumn("compute_type", compute_type("sku_name")))


def extract_usage(usage: DataFrame, config: DataFrame, as_of: str | dt.date | None = None,
                  days: int = 7) -> DataFrame:
    """Tagged usage of active workspaces, once per record.

    With ``as_of`` only rows dated on or after ``as_of - days`` are kept (no
    upper bound, so late future-dated rows are included).
    """
    if as_of is not None:
        usage = usage.filter(since("usage_date", as_of, days))
    rows = once_per_record(tagged_usage(usage).filter(F.col("project_id").isNotNull()).drop("last_activity_time"))
    kept = rows.join(active_workspaces(config).select("workspace_id"), "workspace_id", "left_semi")
    return kept.select("record_id", "usage_date", "workspace_id", "cluster_id", "sku_name", "usage_quantity",
                       "project_id", "environment", "team")


def price_usage(extracted: DataFrame, config: DataFrame) -> DataFrame:
    """Attach region and the compute-type rate; ``dbu_cost`` is exact (scale 8)."""
    rates = current_workspace_config(config).select(
        "workspace_id", "region", "dbu_rate_all_purpose", "dbu_rate_jobs", "dbu_rate_sql_warehouse")
    priced = (extracted.join(rates, "workspace_id", "left")
              .withColumn("compute_type", compute_type("sku_name"))
              .withColumn("dbu_rate", unit_rate("compute_type")))
    return priced.select(
        "record_id", "usage_date", "workspace_id", "region", "cluster_id", "project_id",
        "environment", "team", "compute_type", "usage_quantity", "dbu_rate",
        (F.col("usage_quantity") * F.col("dbu_rate")).cast("decimal(24,8)").alias("dbu_cost"),
    )


def priced_active_usage(usage: DataFrame, config: DataFrame, as_of: str | dt.date | None = None,
                        days: int = 7, once: bool = True, untagged: bool = False, more: tuple[str, ...] = ()) -> DataFrame:
    """Extraction and pricing in one join: the active current config gives
    both the workspace filter and the rates. Without ``once``, redelivered
    copies stay, which saves a shuffle where only existence matters. With
    ``untagged``, usage without a project stays, too. ``more`` names further
    usage columns to keep."""
    if as_of is not None:
        usage = usage.filter(since("usage_date", as_of, days))
    rows = tagged_usage(usage, *more).drop("last_activity_time")
    if not untagged:
        rows = rows.filter(F.col("project_id").isNotNull())
    if once:
        rows = once_per_record(rows)
    rates = active_workspaces(config).select(
        "workspace_id", "region", "dbu_rate_all_purpose", "dbu_rate_jobs", "dbu_rate_sql_warehouse")
    priced = (rows.join(rates, "workspace_id", "inner")
              .withColumn("compute_type", compute_type("sku_name"))
              .withColumn("dbu_rate", unit_rate("compute_type")))
    return priced.select(
        "record_id", "usage_date", "workspace_id", "region", "cluster_id", "project_id",
        "environment", "team", "compute_type", "usage_quantity", "dbu_rate",
        (F.col("usage_quantity") * F.col("dbu_rate")).cast("decimal(24,8)").alias("dbu_cost"), *more,
    )


def is_late(days: int = 7) -> F.Column:
    """Whether a usage row arrived more than ``days`` days after its usage date."""
    return F.coalesce(F.date_diff(F.to_date("ingested_at"), F.col("usage_date")) > days, F.lit(False))


def with_lateness(usage: DataFrame, config: DataFrame, days: int = 7) -> DataFrame:
    """Valid, priced usage once per record, with ``late`` for records of which no copy arrived within ``days`` days."""
    copies = priced_active_usage(usage.withColumn("late", is_late(days)), config, once=False, more=("late",)).filter(usage_is_valid())
    return copies.groupBy(*copies.columns[:-1]).agg(F.min("late").alias("late"))


def spend_coverage(usage: DataFrame, config: DataFrame) -> DataFrame:
    """Every billed record either counted in project costs or left out for a
    reason, summed per day, workspace and outcome.

    The first reason that applies counts. Each record is priced with its
    workspace's current rates whatever its outcome, so the sums show the money
    that a reason leaves out; records of unknown workspaces have no price.
    """
    records = once_per_record(tagged_usage(usage).select(
        "record_id", "usage_date", "workspace_id", "sku_name", "usage_quantity", "project_id"))
    known = current_workspace_config(config).select(
        F.col("workspace_id").alias("__known"), "is_active", "dbu_rate_all_purpose", "dbu_rate_jobs", "dbu_rate_sql_warehouse")
    priced = (records.join(known, records["workspace_id"] == known["__known"], "left")
              .withColumn("dbu_cost", (F.col("usage_quantity") * unit_rate(compute_type("sku_name"))).cast("decimal(24,8)")))
    outcome = (F.when(F.col("__known").isNull(), "unknown_workspace")
               .when(~F.coalesce("is_active", F.lit(False)), "inactive_workspace")
               .when(F.col("project_id").isNull(), "missing_project")
               .when(usage_is_valid(), "counted")
               .otherwise("invalid_cost"))
    return (priced.groupBy("usage_date", "workspace_id", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("usage_quantity").cast("decimal(24,6)").alias("usage_quantity"),
                 cents(F.sum("dbu_cost")).alias("dbu_cost")))


def usage_is_valid() -> F.Column:
    return F.col("project_id").isNotNull() & price_is_valid()


def price_is_valid() -> F.Column:
    return (F.col("usage_quantity").isNotNull() & (F.col("usage_quantity") >= 0)
            & F.col("dbu_cost").isNotNull() & (F.col("dbu_cost") >= 0))


def infra_is_valid() -> F.Column:
    return (F.col("project_id").isNotNull()
            & F.col("infra_cost").isNotNull() & (F.col("infra_cost") >= 0))


def validate_usage(priced: DataFrame) -> DataFrame:
    """Priced rows with a project and non-negative quantity and cost (zero is valid)."""
    return priced.filter(usage_is_valid())


def validate_infra(infra: DataFrame) -> DataFrame:
    """Aggregated infra rows with a project and a non-negative cost."""
    return infra.filter(infra_is_valid())


def _usage_reason() -> F.Column:
    q, c = F.col("usage_quantity"), F.col("dbu_cost")
    return (F.when(F.col("project_id").isNull(), "missing_project")
            .when(q.isNull(), "missing_quantity")
            .when(q < 0, "negative_quantity")
            .when(c.isNull(), "missing_cost")
            .when(c < 0, "negative_cost"))


def _infra_reason() -> F.Column:
    c = F.col("infra_cost")
    return (F.when(F.col("project_id").isNull(), "missing_project")
            .when(c.isNull(), "missing_cost")
            .when(c < 0, "negative_cost"))


def quarantine_invalid(priced: DataFrame, infra: DataFrame) -> DataFrame:
    """Rejected usage and infra rows in one table, with source and first failing test."""
    bad_usage = (priced.withColumn("reason", _usage_reason())
                 .filter(F.col("reason").isNotNull())
                 .select(F.lit("usage").alias("source"), F.col("record_id").alias("row_ref"), "reason",
                         "usage_date", "project_id", "usage_quantity",
                         F.col("dbu_cost").cast("decimal(24,8)").alias("cost")))
    bad_infra = (infra.withColumn("reason", _infra_reason())
                 .filter(F.col("reason").isNotNull())
                 .select(F.lit("infra").alias("source"),
                         null_safe_key("usage_date", "resource_id", "project_id", "environment").alias("row_ref"),
                         "reason", "usage_date", "project_id",
                         F.lit(None).cast("decimal(18,6)").alias("usage_quantity"),
                         F.col("infra_cost").cast("decimal(24,8)").alias("cost")))
    return bad_usage.unionByName(bad_infra)
