"""Remove byte passages that occur more than once in a corpus.

Every 400-byte string is represented by an anchor that its own content picks
(the position with the smallest fingerprint among its first positions), so
equal strings pick the same anchor wherever they start. Anchors are compared
across the corpus by the 200 bytes that follow them. Where all occurrences of
an anchor also agree on the whole text that its strings cover, all of these
strings repeat. Only where the surroundings differ, at the edges of repeated
passages, is each 400-byte string compared by its own fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from costscope.llm import shards
from costscope.llm.words import covered

LENGTH = 400
FOLLOWING = 200   # bytes after an anchor that identify it
CHOICE = LENGTH - FOLLOWING + 1   # positions of a string that can be its anchor
GRAM = 16         # bytes that rank a position
PART_BYTES = 1 << 20
SAME, DIFFERENT = 1, 2

_BASE = 0xD1342543DE82EF95
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Part:
    """Some whole documents, joined, with fingerprints of any of their substrings."""

    def __init__(self, texts: list[bytes]) -> None:
        self.offsets = np.r_[0, np.cumsum([len(text) for text in texts])].astype(np.int64)
        data = np.frombuffer(b"".join(texts), np.uint8)
        size = 1 << max(int(len(data)).bit_length(), 20)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _powers(size, _BASE)[:len(data)], out=self.sums[1:])
        self.inverse = _powers(size, pow(_BASE, -1, 1 << 64))
        starts = [np.arange(a, b - LENGTH + 1) for a, b in zip(self.offsets, self.offsets[1:]) if b - a >= LENGTH]
        self.starts = np.concatenate(starts) if starts else np.empty(0, np.int64)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        out ^= out >> np.uint64(31)
        out *= _MIX
        out ^= out >> np.uint64(29)
        return out.view(np.int64)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first string of each anchor, the number of every string's anchor,
        and the anchors' positions."""
        grams = np.arange(len(self.sums) - GRAM)
        rank = self.fingerprints(grams, grams + GRAM).view(np.uint64)
        rank = (rank & ~np.uint64(0xFFFFFFFF)) | grams.astype(np.uint64)
        rank = np.r_[rank, np.full(-len(rank) % CHOICE + CHOICE, ~np.uint64(0))].reshape(-1, CHOICE)
        before = np.minimum.accumulate(rank, axis=1).ravel()
        after = np.minimum.accumulate(rank[:, ::-1], axis=1)[:, ::-1].ravel()
        smallest = np.minimum(after[self.starts], before[self.starts + CHOICE - 1])
        chosen = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.r_[True, chosen[1:] != chosen[:-1]]
        return np.flatnonzero(first), np.cumsum(first) - 1, chosen[first]

    def contexts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per anchor: its key, the fingerprint of all text its strings cover,
        and for every string the number of its anchor."""
        if not len(self.starts):
            return (np.empty(0, np.int64),) * 3
        first, number, anchor = self.anchors()
        low = self.starts[first]
        high = self.starts[np.r_[first[1:], len(self.starts)] - 1] + LENGTH
        around = self.fingerprints(low, high) ^ ((anchor - low) << 32) ^ (high - low)
        return self.fingerprints(anchor, anchor + FOLLOWING), around, number


def _parts(texts: list[bytes]) -> Iterator[tuple[_Part, list[bytes]]]:
    """Consecutive documents in parts of about a megabyte."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= PART_BYTES:
            yield _Part(held), held
            held, size = [], 0
    if held:
        yield _Part(held), held


def _twice(keys: np.ndarray) -> np.ndarray:
    """The distinct keys, with those that occur again listed twice."""
    known, counts = np.unique(keys, return_counts=True)
    return np.r_[known, known[counts > 1]]


def _compare(keys: np.ndarray, around: np.ndarray, rows) -> tuple[np.ndarray, np.ndarray]:
    """Report keys that occur again, and whether their surroundings are all the same."""
    if not len(keys):
        return np.empty(0, bool), keys
    order = np.lexsort((around, keys))
    ordered, near = keys[order], around[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    last = np.r_[first[1:], len(ordered)] - 1
    verdict = np.where(last == first, 0, np.where(near[first] == near[last], SAME, DIFFERENT))
    verdict = verdict[np.searchsorted(ordered[first], keys)]
    return verdict > 0, verdict


def _verdicts(keys: np.ndarray, answers: pa.Table) -> np.ndarray:
    told, verdict = shards.smallest_holder(shards.longs(answers["keys"]), shards.longs(answers["holders"]))
    known = shards.member(keys, told)
    out = np.zeros(len(keys), np.int64)
    out[known] = verdict[np.searchsorted(told, keys[known])]
    return out


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) with every byte removed that
    lies in a 400-byte string which also starts anywhere else in the corpus.

    Texts are taken as UTF-8 bytes and a null text is empty; strings never
    cross documents, and all occurrences go, the first included. ``n_spans``
    counts the removed runs and ``kept`` joins the remaining bytes, which can
    split a character. Repeated rows are occurrences like any other; rows
    without a doc_id take no part. Other columns are ignored.
    """
    count = shards.bucket_count(docs)
    placed = shards.place(docs, count)

    def ask_anchors(table: pa.Table) -> pa.Table:
        found = [part.contexts()[:2] for part, _ in _parts(shards.texts(table)[1])]
        keys, around = (np.concatenate(column) for column in zip(*found))
        return shards.key_rows(table["bucket"][0].as_py(), *shards.extremes(keys, around), count)

    def ask_strings(table: pa.Table, answers: pa.Table) -> pa.Table:
        asked = [np.empty(0, np.int64)]
        for part, _ in _parts(shards.texts(table)[1]):
            keys, _, number = part.contexts()
            open_ = part.starts[_verdicts(keys, answers)[number] == DIFFERENT]
            asked.append(part.fingerprints(open_, open_ + LENGTH))
        bucket = table["bucket"][0].as_py() if table.num_rows else 0
        return shards.key_rows(bucket, _twice(np.concatenate(asked)), None, count)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = shards.texts(table)
        about_strings = answers["holders"].is_null()
        repeated_strings = np.unique(shards.longs(answers.filter(about_strings)["keys"]))
        about_anchors = answers.filter(answers["holders"].is_valid())
        rows = []
        for part, held in _parts(texts):
            keys, _, number = part.contexts()
            verdict = _verdicts(keys, about_anchors)[number]
            repeated = verdict == SAME
            open_ = part.starts[verdict == DIFFERENT]
            repeated[verdict == DIFFERENT] = shards.member(part.fingerprints(open_, open_ + LENGTH), repeated_strings)
            gone = covered(part.starts[repeated], LENGTH, len(part.sums) - 1)
            for text, a, b in zip(held, part.offsets, part.offsets[1:]):
                out = gone[a:b]
                spans = int(np.count_nonzero(out[1:] & ~out[:-1])) + int(len(out) > 0 and out[0])
                kept = np.frombuffer(text, np.uint8)[~out].tobytes() if spans else text
                rows.append((len(text), len(text) - len(kept), spans, kept))
        sizes, removed, spans, kept = zip(*rows) if rows else ((), (), (), ())
        return pa.table({"doc_id": ids, "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                         "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    anchors = shards.answer(shards.bucket_keys(placed, ask_anchors), count, _compare)
    strings = shards.answer(shards.with_answers(placed, anchors, ask_strings, shards.KEYS_SCHEMA), count, shards.held_twice)
    return shards.with_answers(placed, anchors.unionByName(strings), remove,
                               "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
