"""Readers for the input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from costscope.sources.schemas import INPUT_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``source_dir`` (one parquet dataset per table).

    The declared schema means the scan never infers types, and the parquet
    reader prunes to the columns a plan uses and pushes its filters down.
    """
    declared = schema or INPUT_SCHEMAS[name]
    return spark.read.schema(declared).parquet(table_path(source_dir, name))


def read_export(spark: SparkSession, path: str, schema: StructType,
                fmt: str = "parquet", **options: str) -> DataFrame:
    """Read an exported file set (parquet, csv or json) with a declared schema."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(path)


class Tables:
    """Lazy access to the tables of one source folder by attribute name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]
