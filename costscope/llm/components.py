"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.session import fresh_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again, so that later steps
    do not repeat its work and lost executors lose nothing."""
    path = fresh_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b): the smallest node that links lead to.

    Every turn, nodes take the smallest label among their neighbours and then
    the label of that label, so paths shorten by half or more each time.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        moved = labels.join(near, labels.node == near.a).select("node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("after"))
        turned = stored(moved.join(jump, "next", "left").select(
            "node", F.least("next", "after").alias("component"), (F.least("next", "after") != F.col("component")).alias("changed")), "labels")
        labels = turned.select("node", "component")
        if turned.where("changed").isEmpty():
            return labels
