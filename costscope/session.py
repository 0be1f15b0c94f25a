"""Session settings and shared storage locations.

Everything here reads the active session instead of global state, so the
same code runs on a laptop and on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators assume: UTC for every date and hour computation,
# adaptive execution so joins against small dimension tables become
# broadcasts only after their measured size is known, and skew handling for
# hot projects and workspaces.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[*]", app_name: str = "costscope",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written job tables.

    Uses ``spark.checkpoint.dir`` as configured for the cluster. Only a local
    session without that setting gets a fresh private folder; a cluster
    session without it is an error, because a machine-local folder is not
    visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        path = configured
    else:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="costscope-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/costscope/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared folder and read back: later steps reuse it,
    and a lost executor re-reads files instead of repeating the work."""
    path = fresh_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_groups(df: DataFrame, *keys: str, per_core: int = 2) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` over ``per_core`` partitions per core.

    Grouped model fits are CPU-bound while their input is tiny, so adaptive
    execution would coalesce the shuffle into one or two partitions and run
    every group in one Python worker. An explicit partition count keeps the
    groups spread over all cores; the grouped operator that follows reuses
    this partitioning instead of shuffling again.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism * per_core, 1), *keys)
