"""Find documents whose texts are identical apart from their white space.

Every text is known by the SHA-256 digest of its normalised form. Documents lie
in buckets by id; a bucket reports each digest it holds once, with the smallest
document and the number of documents behind it, so a text that a third of all
documents share reaches the index once per bucket. Each shard of the index
keeps a cuckoo filter over short keys in front of the stored digests. A key
that the filter does not know is new without a look at the store; one that it
may know is compared with the digests stored under it. References can be taken
back, so the index follows documents that come and go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.llm import shards
from costscope.llm.components import stored
from costscope.llm.cuckoo import CuckooFilter

REFERENCES = "shard int, bucket int, digest binary, first bigint, documents bigint, step int, withdrawn boolean"
GROUPS = "bucket int, digest binary, keep_id bigint, group_size bigint"


class DigestIndex:
    """One shard: digest -> bucket -> (smallest document, number of documents),
    stored under the digest's first eight bytes, which a cuckoo filter guards."""

    def __init__(self, capacity: int = 1024) -> None:
        self.filter = CuckooFilter(capacity)
        self.stored: dict[int, dict[bytes, dict[int, tuple[int, int]]]] = {}

    def insert(self, digests: list[bytes], buckets: list[int], references: list[tuple[int, int]]) -> None:
        keys = self._keys(digests)
        fresh: set[int] = set()
        for key, maybe, digest, bucket, reference in zip(keys.tolist(), self.filter.contains(keys).tolist(), digests, buckets, references):
            if key in fresh or maybe and key in self.stored:
                self.stored[key].setdefault(digest, {})[bucket] = reference
            else:
                self.stored[key] = {digest: {bucket: reference}}
                fresh.add(key)
        added = np.fromiter(fresh, np.int64, len(fresh))
        if self.filter.size + len(added) > 0.8 * self.filter.marks.size or not self.filter.insert(added):
            self._resize()

    def delete(self, digests: list[bytes], buckets: list[int]) -> None:
        keys = self._keys(digests)
        gone = []
        for key, maybe, digest, bucket in zip(keys.tolist(), self.filter.contains(keys).tolist(), digests, buckets):
            held = self.stored.get(key, {}) if maybe else {}
            if held.get(digest, {}).pop(bucket, None) and not held[digest]:
                del held[digest]
                if not held:
                    del self.stored[key]
                    gone.append(key)
        self.filter.delete(np.array(gone, np.int64))

    def groups(self):
        """(digest, buckets, smallest document, number of documents) of texts with several documents."""
        for contents in self.stored.values():
            for digest, held in contents.items():
                size = sum(documents for _, documents in held.values())
                if size > 1:
                    yield digest, list(held), min(first for first, _ in held.values()), size

    def _resize(self) -> None:
        """A filter with room for twice the stored keys."""
        keys, capacity = np.fromiter(self.stored, np.int64, len(self.stored)), max(1024, 2 * len(self.stored))
        while True:
            self.filter = CuckooFilter(capacity)
            if self.filter.insert(keys):
                return
            capacity *= 2

    @staticmethod
    def _keys(digests: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(digest[:8] for digest in digests), np.int64)


def normalised(text: F.Column) -> F.Column:
    """``text`` with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digests(docs: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, bucket, digest) of each document; without an id it lies in no bucket."""
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int")
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.when(F.col("doc_id").isNotNull(), bucket).alias("bucket"),
        F.unhex(F.sha2(normalised(F.col("text")).cast("binary"), 256)).alias("digest"))


def digest_references(digests: DataFrame, count: int, step: int = 0) -> DataFrame:
    """Exact references of documents to texts, one row per bucket and digest.

    Stored, these rows are the index of a corpus. When documents come to or
    leave a bucket, append ``withdrawn`` of its stored rows and the references
    of its present documents, both under the next ``step``.
    """
    shard = F.pmod(F.xxhash64("digest"), F.lit(count)).cast("int")
    return (digests.where("doc_id is not null").groupBy(shard.alias("shard"), "bucket", "digest")
            .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("documents"))
            .withColumns({"step": F.lit(step), "withdrawn": F.lit(False)}))


def withdrawn(references: DataFrame, step: int) -> DataFrame:
    """The rows that take these references back in the given step."""
    return references.withColumns({"step": F.lit(step), "withdrawn": F.lit(True)})


def copied_texts(references: DataFrame, count: int) -> DataFrame:
    """Tell each bucket which of its texts have several documents, the smallest one and their number."""
    def resolve(table: pa.Table) -> pa.Table:
        index = DigestIndex(table.num_rows)
        steps = table["step"].to_numpy()
        for step in np.unique(steps):
            for back in (True, False):
                rows = table.filter(pa.array((steps == step) & (table["withdrawn"].to_numpy() == back)))
                digests, buckets = rows["digest"].to_pylist(), rows["bucket"].to_pylist()
                if back:
                    index.delete(digests, buckets)
                else:
                    index.insert(digests, buckets, list(zip(rows["first"].to_pylist(), rows["documents"].to_pylist())))
        found = [(bucket, digest, first, size) for digest, buckets, first, size in index.groups() for bucket in buckets]
        kinds = (pa.int32(), pa.binary(), pa.int64(), pa.int64())
        columns = zip(*found) if found else [()] * 4
        return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                        names=["bucket", "digest", "keep_id", "group_size"])

    return references.repartition(count, "shard").groupBy("shard").applyInArrow(resolve, GROUPS)


def find_exact_copies(docs: DataFrame, references: DataFrame | None = None, buckets: int | None = None) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for every row of ``docs``.

    Texts are equal when they are identical after each run of ASCII white space
    became one space; of equal texts the document with the smallest id stays. A
    null text is empty, and texts of any length count whole. Rows that repeat a
    doc_id count each and are kept or dropped together; a row without a doc_id
    always stays, stands for itself only and has no keep_id. An empty table
    gives an empty result; other columns of ``docs`` are not read.
    ``references``, if given, is the stored index of exactly these documents,
    made with the same number of ``buckets``.
    """
    count = buckets or shards.bucket_count(docs)
    digests = stored(text_digests(docs, count), "digests")
    groups = copied_texts(digest_references(digests, count) if references is None else references, count)
    keep_id = F.coalesce("keep_id", "doc_id")
    return (digests.join(groups, ["bucket", "digest"], "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                    F.coalesce(F.col("doc_id") == keep_id, F.lit(True)).alias("kept"), "digest"))
