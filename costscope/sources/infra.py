"""Infrastructure cost inputs: export lines and saved cost-query responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from costscope.functions.columns import COMPUTE_VENDOR, ENVIRONMENT_TAG, PROJECT_TAG, VENDOR_TAG, since, tag

# Only the part of a response body the parser needs. Every cell is read as
# text, so numbers keep their exact JSON spelling until the decimal cast.
RESPONSE_BODY = StructType([
    StructField("properties", StructType([
        StructField("rows", ArrayType(ArrayType(StringType()))),
    ])),
])


def aggregate_infra_export(lines: DataFrame, as_of: str | dt.date | None = None,
                           days: int = 7) -> DataFrame:
    """Daily compute-vendor cost per resource, project and environment.

    Lines are counted once per ``line_id``: redelivered lines are whole
    copies, so a distinct over the projected columns removes them as a hash
    aggregate; only lines tagged ``vendor = databricks`` exactly are kept.
    Credits net against charges; a group with only null costs sums to null.
    """
    if as_of is not None:
        lines = lines.filter(since("usage_date", as_of, days))
    kept = (lines
            .select("line_id", "usage_date", "resource_id", "cost",
                    tag("tags", VENDOR_TAG).alias("vendor"),
                    tag("tags", PROJECT_TAG).alias("project_id"),
                    tag("tags", ENVIRONMENT_TAG).alias("environment"))
            .filter(F.col("vendor") == COMPUTE_VENDOR)
            .drop("vendor")
            .distinct())
    return (kept.groupBy("usage_date", "resource_id", "project_id", "environment")
            .agg(F.sum("cost").cast("decimal(24,6)").alias("infra_cost")))


def _parsed(responses: DataFrame) -> DataFrame:
    return responses.select(
        "response_id", "fetched_at",
        F.from_json("body", RESPONSE_BODY).alias("doc"),
        F.json_object_keys("body").isNull().alias("malformed"),
    )


def parse_infra_rows(responses: DataFrame) -> DataFrame:
    """Positional rows of saved cost-query responses as typed infra cost rows."""
    return response_rows(responses).drop("fetched_at")


def response_rows(responses: DataFrame) -> DataFrame:
    """Typed infra cost rows with the time at which their response was fetched.

    Position 0 is date-time text (the date is the part before 'T'), 1 the
    cost, 2 the project and 3 the environment; short rows give nulls.
    Bodies that are not valid JSON give no rows (see ``rejected_responses``).
    """
    rows = (_parsed(responses)
            .filter(~F.col("malformed"))
            .select("response_id", "fetched_at", F.posexplode("doc.properties.rows").alias("row_index", "cells")))
    return rows.select(
        "response_id",
        F.col("row_index").cast("int").alias("row_index"),
        F.try_to_date(F.substring_index(F.get("cells", 0), "T", 1)).alias("usage_date"),
        F.get("cells", 1).try_cast("decimal(18,4)").alias("infra_cost"),
        F.get("cells", 2).alias("project_id"),
        F.get("cells", 3).alias("environment"),
        "fetched_at",
    )


def _row_fault() -> F.Column:
    cost = F.col("infra_cost")
    return (F.when(F.col("usage_date").isNull(), "missing_date")
            .when(F.col("project_id").isNull(), "missing_project")
            .when(cost.isNull(), "missing_cost")
            .when(cost < 0, "negative_cost"))


def invalid_rows(rows: DataFrame) -> DataFrame:
    """Response rows without a date, a project or a non-negative cost, with the first fault."""
    return rows.withColumn("reason", _row_fault()).filter(F.col("reason").isNotNull())


def latest_infra_costs(rows: DataFrame) -> DataFrame:
    """Infra cost per day, project and environment as last restated.

    Of all responses with valid rows for a day, project and environment only the
    one fetched last counts (ties: larger id), with the sum of its rows. A saved
    response that is there twice counts once. Both steps are grouped aggregates
    with partial results, so a day that many responses name is not one task.
    """
    group = ["usage_date", "project_id", "environment"]
    totals = (rows.filter(_row_fault().isNull()).distinct()
              .groupBy(*group, "response_id", "fetched_at").agg(F.sum("infra_cost").alias("infra_cost")))
    latest = totals.groupBy(*group).agg(
        F.max_by(F.struct("infra_cost", "response_id"), F.struct("fetched_at", "response_id")).alias("last"))
    return latest.select(*group, F.col("last.infra_cost").cast("decimal(18,4)").alias("infra_cost"), "last.response_id")


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses whose body is not a valid JSON document."""
    return (_parsed(responses).filter(F.col("malformed"))
            .select("response_id", F.lit("invalid_json").alias("reason")))
