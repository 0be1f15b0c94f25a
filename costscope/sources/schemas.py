"""Declared schemas of the input tables and of the tables the jobs write.

Reading with a declared schema keeps column types stable across files and
lets the parquet reader prune columns and push filters without inference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S = StringType()
D = DateType()
TS = TimestampType()
B = BooleanType()
L = LongType()
MONEY = DecimalType(18, 2)
TAGS = MapType(StringType(), StringType())


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BILLING_USAGE = _struct(
    ("record_id", S), ("account_id", S), ("workspace_id", S), ("sku_name", S),
    ("usage_unit", S), ("usage_start_time", TS), ("usage_end_time", TS),
    ("usage_date", D), ("usage_quantity", DecimalType(18, 6)), ("cluster_id", S),
    ("tags", TAGS), ("last_activity_time", TS), ("ingested_at", TS),
)

WORKSPACE_CONFIG = _struct(
    ("workspace_id", S), ("workspace_name", S), ("region", S),
    ("dbu_rate_all_purpose", DecimalType(5, 2)), ("dbu_rate_jobs", DecimalType(5, 2)),
    ("dbu_rate_sql_warehouse", DecimalType(5, 2)), ("is_active", B),
    ("created_at", TS), ("updated_at", TS),
)

INFRA_COST_LINES = _struct(
    ("line_id", S), ("usage_date", D), ("resource_id", S), ("meter_category", S),
    ("cost", DecimalType(18, 6)), ("currency", S), ("tags", TAGS),
)

INFRA_RESPONSES = _struct(("response_id", S), ("fetched_at", TS), ("body", S))

PIPELINE_LOGS = _struct(
    ("log_id", S), ("pipeline_name", S), ("execution_id", S), ("start_time", TS),
    ("end_time", TS), ("status", S), ("rows_processed", L), ("error_message", S),
    ("execution_time_seconds", DecimalType(10, 2)), ("created_at", TS),
)

USER_PERMISSIONS = _struct(
    ("user_id", S), ("project_id", S), ("permission_level", S), ("granted_at", TS),
    ("granted_by", S), ("is_active", B),
)

AUDIT_LOGS = _struct(
    ("audit_id", S), ("user_id", S), ("action", S), ("resource_type", S),
    ("resource_id", S), ("ip_address", S), ("user_agent", S), ("accessed_at", TS),
)

ACCESS_REQUESTS = _struct(
    ("request_id", S), ("request_type", S), ("user_id", S), ("project_id", S),
    ("permission_level", S), ("requested_by", S), ("requested_at", TS),
)

ANOMALY_RECORDS = _struct(
    ("anomaly_id", S), ("project_id", S), ("usage_date", D), ("actual_cost", MONEY),
    ("expected_cost", MONEY), ("anomaly_score", DecimalType(5, 4)), ("anomaly_type", S),
    ("severity", S), ("description", S), ("detected_at", TS), ("status", S),
)

FORECAST_RECORDS = _struct(
    ("forecast_id", S), ("project_id", S), ("forecast_date", D), ("predicted_cost", MONEY),
    ("confidence_lower", MONEY), ("confidence_upper", MONEY), ("model_version", S),
    ("created_at", TS),
)

RECOMMENDATION_RECORDS = _struct(
    ("recommendation_id", S), ("project_id", S), ("recommendation_type", S), ("title", S),
    ("description", S), ("potential_savings", MONEY), ("priority", S), ("status", S),
    ("created_at", TS), ("implemented_at", TS),
)

SECURITY_ALERT_RECORDS = _struct(
    ("alert_id", S), ("alert_type", S), ("alert_message", S), ("severity", S), ("created_at", TS), ("status", S),
)

INPUT_SCHEMAS = {
    "security_alert_records": SECURITY_ALERT_RECORDS,
    "billing_usage": BILLING_USAGE,
    "workspace_config": WORKSPACE_CONFIG,
    "infra_cost_lines": INFRA_COST_LINES,
    "infra_responses": INFRA_RESPONSES,
    "pipeline_logs": PIPELINE_LOGS,
    "user_permissions": USER_PERMISSIONS,
    "audit_logs": AUDIT_LOGS,
    "access_requests": ACCESS_REQUESTS,
    "anomaly_records": ANOMALY_RECORDS,
    "forecast_records": FORECAST_RECORDS,
    "recommendation_records": RECOMMENDATION_RECORDS,
}

# Tables written by the jobs.

PROJECT_COSTS = _struct(
    ("project_id", S), ("usage_date", D), ("region", S), ("compute_type", S),
    ("environment", S), ("team", S), ("dbu_cost", MONEY), ("active_clusters", L),
    ("infra_cost", MONEY), ("total_cost", MONEY),
)

# Cost rows (is_cost_row) with their rounded money, and one row per cluster
# behind each of them.
# Tables behind the stored project costs. Those of the usage stream name the batch that wrote a row.
PRICED_RECORDS = _struct(
    ("record_id", S), ("project_id", S), ("region", S), ("compute_type", S), ("cluster_id", S), ("environment", S),
    ("team", S), ("dbu_cost", DecimalType(24, 8)), ("ingested_at", TS), ("usage_date", D), ("batch_id", L),
)
DAY_TOTALS = _struct(("project_id", S), ("cost", DecimalType(38, 8)), ("usage_date", D), ("batch_id", L))
COST_ALERTS = _struct(
    ("project_id", S), ("crossed_at", TS), ("cost_at_crossing", MONEY), ("usage_date", D), ("batch_id", L),
)
CLUSTER_NUMBERS = _struct(("cluster_id", S), ("number", L))
USAGE_PARTS = _struct(
    ("project_id", S), ("region", S), ("compute_type", S), ("bucket", L), ("dbu_exact", DecimalType(38, 8)),
    ("environment", S), ("team", S), ("clusters", L), ("usage_date", D), ("batch_id", L),
)

RECOMMENDATIONS = _struct(
    ("recommendation_id", S), ("project_id", S), ("recommendation_type", S), ("title", S),
    ("description", S), ("potential_savings", MONEY), ("priority", S), ("status", S),
    ("created_at", TS),
)

QUARANTINE = _struct(
    ("source", S), ("row_ref", S), ("reason", S), ("usage_date", D), ("project_id", S),
    ("usage_quantity", DecimalType(18, 6)), ("cost", DecimalType(24, 8)),
)

RUN_LOG = _struct(
    ("log_id", S), ("pipeline_name", S), ("execution_id", S), ("start_time", TS),
    ("end_time", TS), ("status", S), ("rows_processed", L), ("error_message", S),
    ("execution_time_seconds", DecimalType(10, 2)),
)

# Newest usage record that each cost run has read.
COST_UPDATES = _struct(("last_update", TS))

# Finished stages of each scheduled day.
OPERATIONS = _struct(
    ("run_date", D), ("place", IntegerType()), ("stage", S), ("tables_read", ArrayType(S)),
    ("tables_written", ArrayType(S)), ("result_rows", L),
)

PIPELINE_ALERTS = _struct(
    ("alert_id", S), ("alert_type", S), ("severity", S), ("subject", S), ("message", S),
    ("details", S), ("created_at", TS),
)

SECURITY_ALERTS = _struct(
    ("alert_id", S), ("alert_type", S), ("alert_message", S), ("severity", S),
    ("created_at", TS), ("status", S), ("user_id", S), ("access_hour", TS),
)

FORECAST_POINTS = _struct(
    ("project_id", S), ("ds", D), ("yhat", DoubleType()), ("yhat_lower", DoubleType()),
    ("yhat_upper", DoubleType()),
)

ROW_INDEX = IntegerType()
