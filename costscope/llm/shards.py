"""Columnar exchange of hashed keys between documents and key shards.

Exact deduplication asks one question about very many keys: who else holds
this key? Documents are placed in buckets by id, and every bucket sends each
shard one row with the sorted distinct keys that belong there. A frequent key
therefore reaches its shard once per bucket, not once per document, and numpy
handles whole arrays instead of one Spark row per key. The answers return to
the buckets, where the text is already placed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET_BYTES = 8 << 20
UNKNOWN_BYTES = 1 << 60
KEYS_SCHEMA = "bucket int, shard int, keys array<bigint>, holders array<bigint>"


def bucket_count(df: DataFrame) -> int:
    """Buckets for ``df``: about 8 MB of stored input each, and larger ones for
    very large tables, so that rows between buckets and shards grow in
    proportion to the input and not with its square."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    if size > UNKNOWN_BYTES:   # Spark's estimate for data that is not read from files
        size = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    wanted = min(size / BUCKET_BYTES, math.sqrt(size / 1024))
    parallel = df.sparkSession.sparkContext.defaultParallelism
    return int(max(parallel, min(wanted, 400_000)))


def place(docs: DataFrame, buckets: int, carry: Sequence[str] = ()) -> DataFrame:
    """(bucket, doc_id, text) dealt out by document id; rows without an id take no part.

    Columns named in ``carry`` travel along in a struct ``carried``.
    """
    carried = [F.struct(*carry).alias("carried")] if carry else []
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"), *carried)
            .where("doc_id is not null")
            .select(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("bucket"), "*")
            .repartition(buckets, "bucket"))


def texts(table: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """Document ids and texts of one bucket; a null text is empty."""
    return (table["doc_id"].to_numpy(),
            [text or b"" for text in table["text"].to_pylist()])


def longs(column: pa.ChunkedArray) -> np.ndarray:
    """All values of an array<bigint> column, joined."""
    parts = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in column.chunks]
    return np.concatenate(parts) if parts else np.empty(0, np.int64)


def lengths(column: pa.ChunkedArray) -> np.ndarray:
    """The array length of each row."""
    parts = [np.diff(chunk.offsets.to_numpy()) for chunk in column.chunks]
    return np.concatenate(parts) if parts else np.empty(0, np.int64)


def key_rows(bucket: int, keys: np.ndarray, holders: np.ndarray | None, shards: int) -> pa.Table:
    """One row per shard with the keys (and their holders) that belong to it."""
    shard = ((keys.view(np.uint64) >> np.uint64(20)) % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    keys, shard = keys[order], shard[order]
    starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]) if len(shard) else np.empty(0, np.int64)
    return _rows(np.full(len(starts), bucket, np.int32), shard[starts], np.r_[starts, len(keys)], keys,
                 None if holders is None else holders[order])


def _rows(buckets, shards, offsets, keys, holders) -> pa.Table:
    offsets = pa.array(offsets.astype(np.int32))
    values = pa.ListArray.from_arrays(offsets, pa.array(keys))
    held = pa.nulls(len(shards), pa.list_(pa.int64())) if holders is None else \
        pa.ListArray.from_arrays(offsets, pa.array(holders))
    return pa.table({"bucket": pa.array(buckets, pa.int32()), "shard": pa.array(shards, pa.int32()),
                     "keys": values, "holders": held})


def bucket_keys(placed: DataFrame, ask: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Key rows that ``ask`` makes from each bucket's documents."""
    return placed.groupBy("bucket").applyInArrow(ask, KEYS_SCHEMA)


def answer(key_rows_df: DataFrame, shards: int,
           decide: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray | None]]) -> DataFrame:
    """Let each shard ``decide`` about its keys and send answers to the buckets.

    ``decide(keys, holders, rows)`` gets all keys of a shard with the number of
    the row that each came from, and returns a mask of keys to report and the
    value to report with each key (or None).
    """
    def resolve(table: pa.Table) -> pa.Table:
        keys, sizes = longs(table["keys"]), lengths(table["keys"])
        holders = longs(table["holders"]) if table["holders"].null_count == 0 else None
        rows = np.repeat(np.arange(len(sizes)), sizes)
        report, values = decide(keys, holders, rows)
        counts = np.bincount(rows[report], minlength=len(sizes))
        told = counts > 0
        return _rows(table["bucket"].to_numpy()[told], table["shard"].to_numpy()[told],
                     np.r_[0, np.cumsum(counts[told])], keys[report], None if values is None else values[report])

    return key_rows_df.repartition(shards, "shard").groupBy("shard").applyInArrow(resolve, KEYS_SCHEMA)


def held_twice(keys: np.ndarray, holders, rows) -> tuple[np.ndarray, None]:
    """Report the keys that occur more than once among all buckets' rows."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1, None


def with_answers(placed: DataFrame, answers: DataFrame, use: Callable[[pa.Table, pa.Table], pa.Table],
                 schema: str | StructType) -> DataFrame:
    """Run ``use(documents, answers)`` for each bucket; a bucket may have no answers."""
    return placed.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(use, schema)


def member(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``table``."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def smallest_holder(keys: np.ndarray, holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with its smallest holder."""
    order = np.lexsort((holders, keys))
    keys, holders = keys[order], holders[order]
    first = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.empty(0, bool)
    return keys[first], holders[first]


def earlier_holder(keys: np.ndarray, holders: np.ndarray, rows) -> tuple[np.ndarray, np.ndarray]:
    """Report keys that another row holds with a smaller holder, with the smallest one."""
    known, first = smallest_holder(keys, holders)
    first = first[np.searchsorted(known, keys)] if len(keys) else holders
    return first < holders, first


def extremes(keys: np.ndarray, holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and the largest holder of each key; one entry for a key that occurs once."""
    order = np.lexsort((holders, keys))
    keys, holders = keys[order], holders[order]
    edge = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.empty(0, bool)
    edge |= np.r_[edge[1:], True] if len(keys) else edge
    return keys[edge], holders[edge]


def held_differently(keys: np.ndarray, holders: np.ndarray, rows) -> tuple[np.ndarray, None]:
    """Report keys with at least two different holders."""
    known, first = smallest_holder(keys, holders)
    differs = np.unique(keys[first[np.searchsorted(known, keys)] != holders]) if len(keys) else keys
    return member(keys, differs), None


def spread_keys(keys: np.ndarray, holders: np.ndarray, rows) -> tuple[np.ndarray, np.ndarray]:
    """Report keys with at least two different holders, each with the number of its entries."""
    known, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return held_differently(keys, holders, rows)[0], counts[inverse]
