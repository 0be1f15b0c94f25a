"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed down where the scan allows it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag keys of billing usage and cost export lines, matched exactly.
PROJECT_TAG = "ProjectID"
ENVIRONMENT_TAG = "Environment"
TEAM_TAG = "Team"
VENDOR_TAG = "vendor"
COMPUTE_VENDOR = "databricks"

# Compute types, tested as case-sensitive substrings of the SKU name in this
# order; the first match wins and anything else is 'Unknown'.
SKU_PATTERNS = [("All-Purpose", "All-Purpose"), ("Jobs", "Jobs"), ("SQL", "SQL Warehouse")]
UNKNOWN_COMPUTE = "Unknown"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag(tags: str | Column, key: str) -> Column:
    """Value under an exact tag key; null when the key or the map is missing."""
    return F.try_element_at(col(tags), F.lit(key))


def compute_type(sku: str | Column = "sku_name") -> Column:
    sku = col(sku)
    expr = None
    for needle, label in SKU_PATTERNS:
        cond = sku.contains(needle)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(UNKNOWN_COMPUTE)


def unit_rate(compute: str | Column = "compute_type") -> Column:
    """The workspace rate for a compute type; unknown SKUs pay the all-purpose rate."""
    compute = col(compute)
    return (F.when(compute == "Jobs", F.col("dbu_rate_jobs"))
            .when(compute == "SQL Warehouse", F.col("dbu_rate_sql_warehouse"))
            .otherwise(F.col("dbu_rate_all_purpose")))


def cents(c: str | Column, precision: int = 18) -> Column:
    """Round half-up to cents and fix the decimal type."""
    return F.round(col(c), 2).cast(f"decimal({precision},2)")


def as_date(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def as_timestamp(value: str | dt.datetime) -> Column:
    return F.lit(str(value)).cast("timestamp")


def days_before(as_of: str | dt.date, days: int) -> Column:
    """``as_of - days`` as a literal date, folded to a constant by the optimizer."""
    return F.lit(to_date(as_of) - dt.timedelta(days=days))


def since(date_col: str | Column, as_of: str | dt.date, days: int) -> Column:
    """Rows dated on or after ``as_of - days``, with no upper bound."""
    return col(date_col) >= days_before(as_of, days)


def ts_since(ts_col: str | Column, as_of: str | dt.date, days: int) -> Column:
    start = dt.datetime.combine(to_date(as_of) - dt.timedelta(days=days), dt.time())
    return col(ts_col) >= F.lit(start)


def to_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def to_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value))


def null_safe_key(*cols: str) -> Column:
    """Pipe-joined natural key with nulls as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def stable_id(*cols: str | Column) -> Column:
    """Deterministic id from a natural key, identical on every rerun."""
    parts = [F.coalesce(col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 32)


def ratio_pct(num: str | Column, base: str | Column) -> Column:
    """``100 * num / base`` as a double, null unless ``base > 0``."""
    base = col(base).cast("double")
    return F.when(base > 0, F.lit(100.0) * col(num).cast("double") / base)


def avg_double(c: str | Column) -> Column:
    """Mean as a double (decimal averages would keep only a few digits)."""
    return F.avg(col(c).cast("double"))
