"""Keep the project cost table current as usage records arrive as a stream.

Each micro-batch adds what it brings to tables that can be merged, and reads no
usage of earlier batches:

1. ``records``: the batch's valid, priced records that no earlier batch
   delivered. Its record ids are the index against repeated delivery, of which
   only the dates of the batch are looked at.
2. ``usage_parts``: their exact costs, and the clusters behind them as bitmaps.
3. the cost table: for the touched dates, the parts of all batches merged and
   joined with the infra cost.

Every batch writes partitions of its own by date, so a replayed batch replaces
what it wrote before. Late records change only their own dates, a redelivered
record changes nothing, and a restart resumes from the stream checkpoint. After
the stream has been consumed the cost table equals the batch rebuild over the
same input.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costscope.functions.columns import cents
from costscope.operators.cluster_bitmaps import merge_parts, number_clusters, usage_parts
from costscope.operators.costs import COST_KEY, combine_project_costs, daily_infra
from costscope.operators.maintenance import append_table, read_or_empty, write_project_costs
from costscope.operators.pricing import priced_active_usage, usage_is_valid, validate_infra
from costscope.sources.infra import aggregate_infra_export
from costscope.sources.schemas import BILLING_USAGE, CLUSTER_NUMBERS, PRICED_RECORDS, PROJECT_COSTS, USAGE_PARTS


def single_file_pattern(path: str) -> str:
    """A glob matching exactly one file, for a stream over a single landed file
    (file streams read folders or globs, not bare file paths)."""
    m = re.search(r"([A-Za-z0-9])([^A-Za-z0-9]*)$", path)
    if not m:
        return path
    return f"{path[:m.start(1)]}[{m.group(1)}]{m.group(2)}"


@dataclass
class UsageStream:
    """Usage that arrives in micro-batches, each record counted once. Tables and the stream checkpoint lie under ``root``."""

    spark: SparkSession
    root: str
    config: DataFrame

    def read(self, name: str, schema: StructType) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/{name}", schema)

    def write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        """Put ``rows`` in place of what this batch wrote to the table before."""
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", "usage_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("usage_date", "batch_id").parquet(f"{self.root}/{name}"))

    def new_records(self, batch: DataFrame, batch_id: int, on_touched: F.Column) -> DataFrame:
        """The batch's valid, priced records that no other batch delivered, stored as ``records``."""
        own, priced = F.col("batch_id") == batch_id, priced_active_usage(batch, self.config, more=("ingested_at",))
        known = self.read("records", PRICED_RECORDS).filter(on_touched & ~own).select("record_id")
        self.write(priced.filter(usage_is_valid()).select("record_id", *COST_KEY, "cluster_id", "environment", "team", "dbu_cost", "ingested_at")
                   .join(known, "record_id", "left_anti"), "records", batch_id)
        return self.read("records", PRICED_RECORDS).filter(on_touched & own)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # a batch covers few calendar days; as literals they prune every scan of stored tables
        touched = [row.usage_date for row in batch.select("usage_date").distinct().collect()]
        if touched:
            on_touched = F.col("usage_date").isin(touched)
            self.add(self.new_records(batch, batch_id, on_touched), batch_id, on_touched)

    def add(self, new: DataFrame, batch_id: int, on_touched: F.Column) -> None:
        """Bring the tables up to date with the batch's ``new`` records."""
        raise NotImplementedError

    def run(self, usage_path: str, max_files_per_trigger: int | None = None) -> None:
        """Consume every file available under ``usage_path`` and stop.

        By default one batch takes them all, so each touched date is written once.
        """
        reader = self.spark.readStream.schema(BILLING_USAGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(usage_path)
        query = (stream.writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", f"{self.root}/_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()


@dataclass
class IncrementalProjectCosts(UsageStream):
    """The project cost table, with the cluster numbers and usage parts behind it."""

    infra_lines: DataFrame

    @property
    def costs(self) -> str:
        return f"{self.root}/project_costs"

    def add(self, new: DataFrame, batch_id: int, on_touched: F.Column) -> None:
        append_table(number_clusters(new, self.read("cluster_numbers", CLUSTER_NUMBERS)), f"{self.root}/cluster_numbers")
        self.write(usage_parts(new, self.read("cluster_numbers", CLUSTER_NUMBERS), COST_KEY), "usage_parts", batch_id)
        usage = merge_parts(self.parts().filter(on_touched), COST_KEY).withColumn("dbu_cost", cents("dbu_exact"))
        infra = daily_infra(validate_infra(aggregate_infra_export(self.infra_lines.filter(on_touched))))
        write_project_costs(combine_project_costs(
            usage, infra.select("project_id", "usage_date", cents("infra_exact").alias("infra_cost"))), self.costs)

    def parts(self) -> DataFrame:
        """The stored usage parts, for ``merge_parts`` over any days and groups."""
        return self.read("usage_parts", USAGE_PARTS)

    def table(self) -> DataFrame:
        return (self.spark.read.schema(PROJECT_COSTS).parquet(self.costs)
                .select(*[f.name for f in PROJECT_COSTS.fields]))
