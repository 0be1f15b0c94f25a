"""Combination of priced usage and infrastructure cost into daily cost tables.

``CostBasis`` builds the valid usage and infra inputs once and derives every
cost table from them:

* ``cluster_usage``: valid usage summed exactly per project, day, workspace,
  region, compute type and cluster. It is the grain that keeps cluster ids,
  so reports can count distinct clusters behind any group of cost rows.
* ``project_costs``: one row per project, day, region and compute type with
  the day's infra total repeated on each row (the stored table's rule).
* ``allocated_costs`` / ``cluster_costs``: infra split by DBU share, which
  conserves the infra total and keeps infra-only days.

Partial aggregation runs before every shuffle, so a hot project costs one
pre-aggregated row per task, not its raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costscope.functions.columns import PROJECT_TAG, cents, tag
from costscope.operators.cluster_bitmaps import count_clusters
from costscope.operators.pricing import priced_active_usage, usage_is_valid, validate_infra
from costscope.sources.infra import aggregate_infra_export
from costscope.sources.schemas import PROJECT_COSTS, USAGE_PARTS

COST_KEY = ["project_id", "usage_date", "region", "compute_type"]
CLUSTER_KEY = ["project_id", "usage_date", "workspace_id", "region", "compute_type", "cluster_id"]


def aggregate_usage_costs(valid: DataFrame) -> DataFrame:
    """Valid priced usage per project, day, region and compute type."""
    return (valid.groupBy(*COST_KEY)
            .agg(cents(F.sum("dbu_cost")).alias("dbu_cost"),
                 F.countDistinct("cluster_id").alias("active_clusters"),
                 F.min("environment").alias("environment"),
                 F.min("team").alias("team")))


def aggregate_infra_costs(valid_infra: DataFrame) -> DataFrame:
    """Valid infra cost per project and day, rounded to cents."""
    return (valid_infra.groupBy("project_id", "usage_date")
            .agg(cents(F.sum("infra_cost")).alias("infra_cost"),
                 F.min("environment").alias("environment")))


def combine_project_costs(usage_agg: DataFrame, infra_agg: DataFrame, infra_mode: str = "repeat") -> DataFrame:
    """Join each usage row to its project-day infra total.

    ``repeat`` (the stored table's rule): the day's infra total, 0 when none,
    repeats on every region and compute-type row of the project, and
    infra-only days give no row. ``allocate``: the total is split over the
    day's rows by DBU share (equally when their DBU cost is 0) and infra-only
    days keep one row with null region and compute type, so no cost is lost.
    """
    if infra_mode == "allocate":
        return _allocate_combined(usage_agg, infra_agg)
    if infra_mode != "repeat":
        raise ValueError(f"infra_mode must be 'repeat' or 'allocate', not {infra_mode!r}")
    infra = infra_agg.select("project_id", "usage_date", "infra_cost")
    joined = usage_agg.join(infra, ["project_id", "usage_date"], "left")
    infra_cost = F.coalesce(F.col("infra_cost"), F.lit(0).cast("decimal(18,2)"))
    return joined.select(
        *COST_KEY, "environment", "team", "dbu_cost", "active_clusters",
        infra_cost.cast("decimal(18,2)").alias("infra_cost"),
        (F.col("dbu_cost") + infra_cost).cast("decimal(18,2)").alias("total_cost"),
    )


def _allocate_combined(usage_agg: DataFrame, infra_agg: DataFrame, dbu_exact: str = "dbu_cost") -> DataFrame:
    totals = infra_agg.select("project_id", "usage_date", F.col("infra_cost").alias("infra_exact"),
                              F.col("environment").alias("infra_environment"))
    rows = allocate_infra(usage_agg, totals, dbu_exact, infra_only=True)
    return rows.select(
        *COST_KEY, F.coalesce("environment", "infra_environment").alias("environment"), "team",
        F.coalesce("dbu_cost", F.lit(0)).cast("decimal(18,2)").alias("dbu_cost"),
        F.coalesce("active_clusters", F.lit(0)).cast("long").alias("active_clusters"),
        cents("infra_alloc").alias("infra_cost"),
    ).withColumn("total_cost", (F.col("dbu_cost") + F.col("infra_cost")).cast("decimal(18,2)"))


def allocate_infra(rows: DataFrame, infra_total: DataFrame, dbu_exact: str = "dbu_exact",
                   infra_only: bool = False) -> DataFrame:
    """Split each project-day infra total over that day's rows by DBU share.

    ``rows`` carries ``project_id``, ``usage_date`` and an exact DBU cost. The
    total is multiplied before it is divided, and all steps are decimal with at
    least six places, so no money is lost; a day whose DBU cost sums to zero
    splits equally. With ``infra_only``, days without usage keep one row that
    holds their whole total. Day totals come from a grouped sum, so no task
    holds all rows of one day.
    """
    day = ["project_id", "usage_date"]
    usage_days = rows.groupBy(*day).agg(F.sum(dbu_exact).alias("__dbu"), F.count(F.lit(1)).alias("__rows"))
    days = infra_total.join(usage_days, day, "left")
    infra = F.col("infra_exact").cast("decimal(18,6)")
    by_dbu = infra * F.col(dbu_exact).cast("decimal(18,8)") / F.col("__dbu").cast("decimal(18,8)")
    equally = infra / F.col("__rows").cast("decimal(10,0)")
    share = F.when(F.col("__rows").isNull(), infra).when(F.col("__dbu") > 0, by_dbu).otherwise(equally)
    return (rows.join(days, day, "full" if infra_only else "left")
            .withColumn("infra_alloc", F.coalesce(share, F.lit(0).cast("decimal(18,6)")))
            .drop("__dbu", "__rows"))


def cluster_grain(valid_usage: DataFrame, *more: str) -> DataFrame:
    """Valid usage summed exactly per project, day, workspace, region, compute type, cluster and ``more`` columns."""
    return (valid_usage.groupBy(*CLUSTER_KEY, *more)
            .agg(F.sum("dbu_cost").alias("dbu_exact"),
                 F.sum("usage_quantity").alias("usage_quantity"),
                 F.count(F.lit(1)).alias("record_count"),
                 F.min("environment").alias("environment"),
                 F.min("team").alias("team")))


def daily_infra(valid_infra: DataFrame) -> DataFrame:
    """Exact valid infra total per project and day."""
    return (valid_infra.groupBy("project_id", "usage_date")
            .agg(F.sum("infra_cost").alias("infra_exact"),
                 F.min("environment").alias("environment")))


def cost_rows_by_cluster(valid_usage: DataFrame, infra_daily: DataFrame) -> DataFrame:
    """Cost rows and the clusters behind them, in one table.

    Rows with ``is_cost_row`` hold the rounded ``row_dbu``, ``row_infra`` and
    ``row_total`` of one project, day, region and compute type; the other rows
    name one cluster each. A report sums money over the first kind and counts
    distinct clusters over the second, in one aggregate and one scan. Every
    usage record counts towards both kinds, and partial sums precede the
    shuffle, so a hot project-day is never one task's window.
    """
    both = valid_usage.withColumn("is_cost_row", F.explode(F.array(F.lit(True), F.lit(False))))
    cluster = F.when(~F.col("is_cost_row"), F.col("cluster_id")).alias("cluster_id")
    rows = (both.groupBy(*COST_KEY, "is_cost_row", cluster)
            .agg(cents(F.sum("dbu_cost")).alias("row_dbu"),
                 F.min("environment").alias("environment"),
                 F.min("team").alias("team")))
    infra = infra_daily.select("project_id", "usage_date", cents("infra_exact").alias("row_infra"))
    row_infra = F.coalesce(F.col("row_infra"), F.lit(0).cast("decimal(18,2)"))
    return (rows.join(infra, ["project_id", "usage_date"], "left")
            .withColumn("row_infra", row_infra)
            .withColumn("row_total", (F.col("row_dbu") + row_infra).cast("decimal(18,2)")))


@dataclass
class StoredCosts:
    """The cost tables that a cost run or the usage stream keeps below ``root``,
    read back as a report basis.

    Reports accept it in place of ``CostBasis``: they then read the written cost
    rows, and the clusters behind them as bitmaps, both pruned by date. No row of
    a single cluster or of raw usage is read.
    """

    spark: SparkSession
    root: str

    @property
    def project_costs(self) -> DataFrame:
        return self._table("project_costs", PROJECT_COSTS)

    @property
    def usage_parts(self) -> DataFrame:
        return self._table("usage_parts", USAGE_PARTS)

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}").select(*schema.names)

    def grouped(self, keys: list[str | F.Column], *figures: F.Column, where: F.Column | None = None,
                clusters: F.Column | None = None) -> DataFrame:
        """See ``CostBasis.grouped``. Clusters are always counted exactly here, as that costs no more."""
        every = F.lit(True) if where is None else where
        rows = self.project_costs.filter(every).groupBy(*keys).agg(*figures)
        counts = count_clusters(self.usage_parts.filter(every), keys)
        names = rows.columns[:len(keys)]
        # a region can be null
        same = reduce(Column.__and__, [rows[name].eqNullSafe(counts[name]) for name in names])
        return (rows.join(counts, same, "left")
                .select(*[rows[name] for name in rows.columns], F.coalesce("cluster_count", F.lit(0)).alias("cluster_count")))


@dataclass
class CostBasis:
    """Valid usage and infra over an optional date window, and the cost
    tables derived from them."""

    usage: DataFrame
    config: DataFrame
    infra_lines: DataFrame
    as_of: str | dt.date | None = None
    days: int = 7

    @cached_property
    def priced_usage(self) -> DataFrame:
        return priced_active_usage(self.usage, self.config, self.as_of, self.days)

    @cached_property
    def valid_usage(self) -> DataFrame:
        return self.priced_usage.filter(usage_is_valid())

    @cached_property
    def infra_export(self) -> DataFrame:
        return aggregate_infra_export(self.infra_lines, self.as_of, self.days)

    @cached_property
    def valid_infra(self) -> DataFrame:
        return validate_infra(self.infra_export)

    @cached_property
    def infra_daily(self) -> DataFrame:
        return daily_infra(self.valid_infra)

    @cached_property
    def cluster_usage(self) -> DataFrame:
        return cluster_grain(self.valid_usage)

    @cached_property
    def usage_costs(self) -> DataFrame:
        """Per cost row: rounded DBU cost, exact DBU cost and distinct clusters."""
        return (self.cluster_usage.groupBy(*COST_KEY)
                .agg(F.sum("dbu_exact").alias("dbu_exact"),
                     F.countDistinct("cluster_id").alias("active_clusters"),
                     F.min("environment").alias("environment"),
                     F.min("team").alias("team"))
                .withColumn("dbu_cost", cents("dbu_exact")))

    @cached_property
    def project_costs(self) -> DataFrame:
        infra = self.infra_daily.select(
            "project_id", "usage_date", cents("infra_exact").alias("infra_cost"))
        return combine_project_costs(self.usage_costs.drop("dbu_exact"), infra)

    @cached_property
    def usage_projects(self) -> DataFrame:
        """A ``project_id`` per valid usage record. Copies of redelivered records
        stay, as it only serves to find out which projects have cost rows."""
        usage = priced_active_usage(self.usage, self.config, self.as_of, self.days, once=False)
        return usage.filter(usage_is_valid()).select("project_id")

    def filtered(self, keep: Callable[[DataFrame], DataFrame]) -> CostBasis:
        """The same basis over the usage and infra lines that ``keep`` retains.

        ``keep`` sees ``project_id`` and ``usage_date``. Cost rows never mix
        projects or days, so a filter on these two gives the same rows here,
        before deduplication and pricing, as on the finished cost table.
        """
        def source(rows: DataFrame) -> DataFrame:
            return keep(rows.withColumn("project_id", tag("tags", PROJECT_TAG))).select(*rows.columns)

        return replace(self, usage=source(self.usage), infra_lines=source(self.infra_lines))

    def store_clusters(self, path: str) -> CostBasis:
        """Write the cluster-grain usage to ``path`` and go on from there, for
        tables that need it twice."""
        self.cluster_usage.write.parquet(path)
        self.cluster_usage = self.usage.sparkSession.read.schema(self.cluster_usage.schema).parquet(path)
        return self

    @cached_property
    def allocated_costs(self) -> DataFrame:
        infra = self.infra_daily.withColumnRenamed("infra_exact", "infra_cost")
        return _allocate_combined(self.usage_costs, infra, "dbu_exact").drop("environment", "team")

    @cached_property
    def exact_allocated_costs(self) -> DataFrame:
        """The rows of ``allocated_costs`` with unrounded amounts, for reports that sum them."""
        rows = allocate_infra(self.usage_costs, self.infra_daily.drop("environment"), infra_only=True)
        return rows.select(*COST_KEY, F.coalesce("dbu_exact", F.lit(0)).alias("dbu_cost"), F.col("infra_alloc").alias("infra_cost"))

    @cached_property
    def cluster_costs(self) -> DataFrame:
        rows = allocate_infra(self.cluster_usage, self.infra_daily.drop("environment"))
        out = rows.select(
            *CLUSTER_KEY,
            F.col("usage_quantity").cast("decimal(24,6)").alias("usage_quantity"),
            "record_count",
            cents("dbu_exact").alias("dbu_cost"),
            cents("infra_alloc").alias("infra_cost"),
        )
        return out.withColumn("total_cost", (F.col("dbu_cost") + F.col("infra_cost")).cast("decimal(18,2)"))

    @cached_property
    def cost_rows_by_cluster(self) -> DataFrame:
        return cost_rows_by_cluster(self.valid_usage, self.infra_daily)

    def grouped(self, keys: list[str | F.Column], *figures: F.Column, where: F.Column | None = None,
                clusters: F.Column | None = None) -> DataFrame:
        """``figures`` over the cost rows per ``keys``, and the clusters behind them as ``cluster_count``.

        ``where`` keeps some of the cost rows. ``clusters`` is the way to count
        values of ``cluster_id``, by default exactly. Usage is read once: money is
        null on the rows that name a cluster, so sums and means pass over them.
        """
        rows = self.cost_rows_by_cluster if where is None else self.cost_rows_by_cluster.filter(where)
        money = {f"{c}_cost": F.when(F.col("is_cost_row"), F.col(f"row_{c}")) for c in ("dbu", "infra", "total")}
        count = F.countDistinct("cluster_id") if clusters is None else clusters
        return rows.withColumns(money).groupBy(*keys).agg(*figures, count.alias("cluster_count"))
