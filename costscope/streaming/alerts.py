"""Alerts as soon as arriving usage takes a project's day over a cost threshold.

Each micro-batch adds its own totals per project and day. A day whose total was
within the threshold before the batch and is over it afterwards crosses in this
batch; only for those days the moments of arrival are looked at. An alert is
written once, with the batch that raised it, and later usage never changes it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions.columns import cents
from costscope.sources.schemas import COST_ALERTS, DAY_TOTALS
from costscope.streaming.incremental import UsageStream

DAY = ["project_id", "usage_date"]


@dataclass
class LiveCostAlerts(UsageStream):
    """Usage has to arrive in order of ``ingested_at``; what arrived at one moment counts together."""

    threshold: int = 1000

    def add(self, new: DataFrame, batch_id: int, on_touched: F.Column) -> None:
        own = new.groupBy(*DAY).agg(F.sum("dbu_cost").cast("decimal(38,8)").alias("cost"))
        self.write(own, "day_totals", batch_id)
        totals = self.read("day_totals", DAY_TOTALS).filter(on_touched & (F.col("batch_id") <= batch_id))
        earlier = F.coalesce(F.sum(F.when(F.col("batch_id") < batch_id, F.col("cost"))), F.lit(0)).cast("decimal(38,8)")
        crossed = (totals.groupBy(*DAY).agg(earlier.alias("earlier"), F.sum("cost").alias("total"))
                   .filter((F.col("earlier") <= self.threshold) & (F.col("total") > self.threshold)).drop("total"))
        moments = new.join(crossed, DAY).groupBy(*DAY, "earlier", "ingested_at").agg(F.sum("dbu_cost").alias("cost"))
        so_far = F.col("earlier") + F.sum("cost").over(Window.partitionBy(*DAY).orderBy("ingested_at"))
        alerts = (moments.withColumn("so_far", so_far).filter(F.col("so_far") > self.threshold)
                  .groupBy(*DAY).agg(F.min(F.struct("ingested_at", "so_far")).alias("first")))
        self.write(alerts.select(*DAY, F.col("first.ingested_at").alias("crossed_at"), cents("first.so_far").alias("cost_at_crossing")),
                   "alerts", batch_id)

    def alerts(self) -> DataFrame:
        return self.read("alerts", COST_ALERTS).select(*DAY, "crossed_at", "cost_at_crossing")
