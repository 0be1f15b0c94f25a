"""Exact copies against a plain grouping of made-up texts, and the index under insertion and deletion."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

from costscope.llm import exact_dedup, queries

TEXTS = [None, "", " ", "\t\n", "one text", "one  text", "one\x0b\ttext", " one text", "one text ", "One text",
         "no break", "no break", "long " * 200_000, "long\n" * 200_000, "x\x1cy", "x y"]


def _normalised(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def _expected(rows: list[tuple]) -> list[tuple]:
    ids = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            ids[_normalised(text)].append(doc_id)
    found = []
    for doc_id, text in rows:
        same = ids[_normalised(text)]
        digest = sha256(_normalised(text).encode()).digest()
        found.append((doc_id, min(same), len(same), doc_id == min(same), digest) if doc_id is not None else (None, None, 1, True, digest))
    return sorted(found, key=repr)


def _found(df) -> list[tuple]:
    return sorted(((row.doc_id, row.keep_id, row.group_size, row.kept, bytes(row.digest)) for row in df.collect()), key=repr)


def _documents(seed: int = 5) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(doc_id, rng.choice(TEXTS) if rng.random() < 0.5 else f"text {rng.randrange(60)}") for doc_id in rng.sample(range(1000), 150)]
    return [*rows, *rows[:5], (None, "one text"), (None, None)]


def test_copies_match_a_plain_grouping(spark):
    rows = _documents()
    docs = spark.createDataFrame([(*row, "k", 1) for row in rows], "doc_id long, text string, digest string, bucket int").repartition(5)
    assert _found(exact_dedup.find_exact_copies(docs)) == _expected(rows)


def test_stored_index_follows_documents_that_come_and_go(spark):
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    before, buckets = _documents(), 4
    after = before[40:] + [(2000 + i, text) for i, (_, text) in enumerate(before[:30])]
    refer = lambda rows, step: exact_dedup.digest_references(exact_dedup.text_digests(frame(rows), buckets), buckets, step)
    old, new = refer(before, 0), refer(after, 1)
    index = old.union(exact_dedup.withdrawn(old, 1)).union(new)
    assert _found(exact_dedup.find_exact_copies(frame(after), index, buckets)) == _expected(after)


def test_index_grows_and_shrinks_like_a_dictionary():
    rng, index, held = random.Random(2), exact_dedup.DigestIndex(16), defaultdict(dict)
    digests = [sha256(str(i).encode()).digest() for i in range(3000)]
    digests += [digest[:8] + bytes(24) for digest in digests[:50]]   # same short key, other text
    for _ in range(30):
        came = rng.sample(digests, 400)
        places = [rng.randrange(5) for _ in came]
        references = [(rng.randrange(1000), rng.randrange(1, 3)) for _ in came]
        index.insert(came, places, references)
        for digest, place, reference in zip(came, places, references):
            held[digest][place] = reference
        left = rng.sample(digests, 300)
        places = [rng.randrange(5) for _ in left]
        index.delete(left, places)
        for digest, place in zip(left, places):
            held[digest].pop(place, None)
    expected = {digest: (set(own), min(first for first, _ in own.values()), sum(size for _, size in own.values()))
                for digest, own in held.items() if sum(size for _, size in own.values()) > 1}
    assert {digest: (set(places), first, size) for digest, places, first, size in index.groups()} == expected


def test_empty_table_and_named_query(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.find_exact_copies(empty).count() == 0
    rows = [row for row in _documents() if row[0] is not None]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, queries.identical_documents(spark, str(tmp_path)).collect()))
    assert found == sorted((*row[:4], row[4].hex()) for row in _expected(rows))
