"""Drop lines that an earlier document already holds.

Documents lie in buckets and line keys in shards. Each bucket reports its line
references: per key, the smallest document that holds it and the number of
documents that do. A shard keeps these exact counts per key and bucket behind
a cuckoo filter, so that a line that was never seen is recognised without
reading the table. References can be withdrawn again: when documents are added
to or deleted from a bucket, the bucket's old references go and its new ones
come, and the shard is as if the deleted documents had never been there.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from costscope.llm import shards
from costscope.llm.cuckoo import CuckooFilter

MIN_POINTS = 10
REFERENCES_SCHEMA = "bucket int, shard int, keys array<bigint>, holders array<bigint>, documents array<bigint>, step int, withdrawn boolean"
ANSWER = pa.schema({"bucket": pa.int32(), "shard": pa.int32(), "keys": pa.list_(pa.int64()), "holders": pa.list_(pa.int64())})


class LineIndex:
    """The line keys of one shard: a cuckoo filter before an exact table of
    key -> bucket -> (smallest document, number of documents)."""

    def __init__(self) -> None:
        self.filter = CuckooFilter()
        self.table: dict[int, dict[int, tuple[int, int]]] = {}

    def insert(self, bucket: int, keys: np.ndarray, holders: np.ndarray, documents: np.ndarray) -> None:
        """Add one bucket's references; its keys are distinct."""
        maybe = self.filter.contains(keys)
        fresh = []
        for key, seen, reference in zip(keys.tolist(), maybe.tolist(), zip(holders.tolist(), documents.tolist())):
            if seen and key in self.table:
                self.table[key][bucket] = reference
            else:
                self.table[key] = {bucket: reference}
                fresh.append(key)
        added = np.array(fresh, np.int64)
        crowded = self.filter.size + len(added) > 0.8 * self.filter.marks.size
        if crowded or not self.filter.insert(added):
            self._rebuild()

    def _rebuild(self) -> None:
        """A filter with room for twice the keys of the exact table."""
        keys, capacity = np.fromiter(self.table, np.int64, len(self.table)), 2 * len(self.table)
        while True:
            self.filter = CuckooFilter(capacity)
            if self.filter.insert(keys):
                return
            capacity *= 2

    def remove(self, bucket: int, keys: np.ndarray) -> None:
        """Withdraw a bucket's references to these keys."""
        gone = []
        for key in keys[self.filter.contains(keys)].tolist():
            held = self.table.get(key, {})
            if held.pop(bucket, None) and not held:
                del self.table[key]
                gone.append(key)
        self.filter.delete(np.array(gone, np.int64))

    def documents(self, key: int) -> int:
        """Number of documents that hold the line."""
        return sum(count for _, count in self.table.get(key, {}).values())

    def first(self) -> dict[int, int]:
        """The smallest document that holds each line."""
        return {key: min(held for held, _ in buckets.values()) for key, buckets in self.table.items()}


def _keyed(ids: np.ndarray, texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
    """Lines of each text; and for every line with a key: its key, document and place."""
    lines = [text.split(b"\n") for text in texts]
    keys, holders, places, place = [], [], [], 0
    for doc_id, own in zip(ids.tolist(), lines):
        for line in own:
            key = line.strip().lower()
            if len(key) >= MIN_POINTS and (len(key) >= 4 * MIN_POINTS or len(key.decode()) >= MIN_POINTS):
                keys.append(xxh3_64_intdigest(key))
                holders.append(doc_id)
                places.append(place)
            place += 1
    return lines, np.array(keys, np.uint64).view(np.int64), np.array(holders, np.int64), np.array(places, np.int64)


def line_references(placed: DataFrame, count: int, step: int = 0) -> DataFrame:
    """Exact line references of placed documents: one row per bucket and shard.

    Stored, these rows are the index of a corpus. When documents are added to or
    deleted from some buckets, append ``withdraw`` of those buckets' stored rows
    and the references of their new documents, both under the next ``step``.
    """
    def refer(table: pa.Table) -> pa.Table:
        _, keys, holders, _ = _keyed(*shards.texts(table))
        order = np.lexsort((holders, keys))
        keys, holders = keys[order], holders[order]
        fresh = np.r_[True, (keys[1:] != keys[:-1]) | (holders[1:] != holders[:-1])] if len(keys) else np.empty(0, bool)
        known, first, documents = np.unique(keys[fresh], return_index=True, return_counts=True)
        bucket = table["bucket"][0].as_py()
        rows = shards.key_rows(bucket, known, holders[fresh][first], count)
        counts = shards.key_rows(bucket, known, documents.astype(np.int64), count)["holders"]
        return rows.append_column("documents", counts) \
            .append_column("step", pa.array(np.full(rows.num_rows, step, np.int32))) \
            .append_column("withdrawn", pa.array(np.zeros(rows.num_rows, bool)))

    return placed.groupBy("bucket").applyInArrow(refer, REFERENCES_SCHEMA)


def withdraw(references: DataFrame, step: int) -> DataFrame:
    """The rows that take these references back in the given step."""
    return references.withColumn("step", F.lit(step)).withColumn("withdrawn", F.lit(True))


def earlier_holders(references: DataFrame, count: int) -> DataFrame:
    """Tell each bucket which of its lines a smaller document elsewhere holds."""
    def resolve(table: pa.Table) -> pa.Table:
        index, held = LineIndex(), {}
        table = table.sort_by([("step", "ascending"), ("withdrawn", "descending")])
        for batch in table.to_batches(max_chunksize=1):
            row = pa.Table.from_batches([batch])
            bucket, keys = row["bucket"][0].as_py(), shards.longs(row["keys"])
            if row["withdrawn"][0].as_py():
                index.remove(bucket, keys)
                held.pop(bucket, None)
            else:
                index.insert(bucket, keys, shards.longs(row["holders"]), shards.longs(row["documents"]))
                held[bucket] = keys, shards.longs(row["holders"])
        answers = [pa.table({name: [] for name in ("bucket", "shard", "keys", "holders")}).cast(ANSWER)]
        smallest = index.first()
        for bucket, (keys, holders) in held.items():
            first = np.fromiter((smallest[key] for key in keys.tolist()), np.int64, len(keys))
            earlier = first < holders
            answers.append(shards.key_rows(bucket, keys[earlier], first[earlier], count).cast(ANSWER))
        return pa.concat_tables(answers)

    return references.repartition(count, "shard").groupBy("shard").applyInArrow(resolve, shards.KEYS_SCHEMA)


def drop_repeated_lines(docs: DataFrame, references: DataFrame | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """(doc_id, n_lines, n_dropped, text) without the lines that a document
    with a smaller id holds.

    Lines end at a line feed. They are compared without the white space around
    them and without the case of A to Z; lines with fewer than 10 code points
    always stay, and so do all lines of the smallest document that holds them.
    A null or empty text is one empty line. Rows that share a doc_id count as
    one document and are all returned; rows without a doc_id take no part.
    ``references``, if given, is the stored index of exactly these documents,
    made with the same number of buckets. Columns named in ``carry`` stay with
    their rows, in a struct ``carried``.
    """
    count = shards.bucket_count(docs)
    placed = shards.place(docs, count, carry)
    schema = StructType.fromDDL("doc_id bigint, n_lines bigint, n_dropped bigint, text string")
    if carry:
        schema = schema.add(placed.schema["carried"])

    def drop(table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = shards.texts(table)
        lines, keys, holders, places = _keyed(ids, texts)
        known, first = shards.smallest_holder(np.r_[keys, shards.longs(answers["keys"])],
                                              np.r_[holders, shards.longs(answers["holders"])])
        repeated = set(places[first[np.searchsorted(known, keys)] < holders].tolist()) if len(keys) else set()
        kept, dropped, place = [], [], 0
        for own in lines:
            left = [line for at, line in enumerate(own, place) if at not in repeated]
            place += len(own)
            kept.append(b"\n".join(left))
            dropped.append(len(own) - len(left))
        out = pa.table({"doc_id": ids, "n_lines": pa.array([len(own) for own in lines], pa.int64()),
                        "n_dropped": pa.array(dropped, pa.int64()), "text": pa.array(kept, pa.binary()).cast(pa.string())})
        return out.append_column("carried", table["carried"]) if carry else out

    answers = earlier_holders(line_references(placed, count) if references is None else references, count)
    return shards.with_answers(placed, answers, drop, schema)
