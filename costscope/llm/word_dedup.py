"""Remove word passages that an earlier document already holds.

A difference cover of period 7 is a set of residues such that for any two
positions some shift below 7 puts both on the cover. So whenever two documents
share 13 words, they share a 7-word anchor that starts on the cover in both.
Only anchors on the cover are compared across the corpus (3 positions in 7);
the windows around anchors that two documents share are then extended to the
full 13 words and compared exactly by fingerprint.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from costscope.llm import shards
from costscope.llm.words import covered, window_hashes, window_starts, word_hashes

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1


class _Bucket:
    """Words of one bucket's documents, and the position of each in its document."""

    def __init__(self, table: pa.Table) -> None:
        self.ids, texts = shards.texts(table)
        self.words = [text.split() for text in texts]
        self.hashes, self.offsets = word_hashes(self.words)
        sizes = np.diff(self.offsets)
        self.holder = np.repeat(self.ids, sizes)
        self.position = np.arange(self.offsets[-1]) - np.repeat(self.offsets[:-1], sizes)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and fingerprints of the anchors on the cover."""
        starts = window_starts(self.offsets, ANCHOR)
        starts = starts[np.isin(self.position[starts] % PERIOD, COVER)]
        return starts, window_hashes(self.hashes, ANCHOR)[starts]

    def candidates(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Positions and fingerprints of the windows that contain a shared anchor."""
        starts, keys = self.anchors()
        shared = starts[shards.member(keys, np.unique(shards.longs(answers["keys"])))]
        windows = window_starts(self.offsets, WINDOW)
        near = covered(np.maximum(shared - PERIOD + 1, 0), PERIOD, len(self.hashes))
        windows = windows[near[windows]]
        return windows, window_hashes(self.hashes, WINDOW)[windows]


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, text) with every word removed that lies in
    a 13-word window which also starts in a document with a smaller id.

    Words are separated by space, tab, line feed, vertical tab, form feed and
    carriage return; the kept words are joined by one space. Null, empty and
    short texts lose nothing. Rows that share a doc_id count as one document
    and are all returned; rows without a doc_id take no part. Other columns are
    ignored.
    """
    count = shards.bucket_count(docs)
    placed = shards.place(docs, count)

    def ask_anchors(table: pa.Table) -> pa.Table:
        bucket = _Bucket(table)
        starts, keys = bucket.anchors()
        holders = bucket.holder[starts]
        first_keys, first = shards.smallest_holder(keys, holders)
        again = holders > first[np.searchsorted(first_keys, keys)] if len(keys) else np.empty(0, bool)
        return shards.key_rows(table["bucket"][0].as_py(), np.r_[first_keys, np.unique(keys[again])], None, count)

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return shards.key_rows(0, np.empty(0, np.int64), np.empty(0, np.int64), count)
        bucket = _Bucket(table)
        starts, keys = bucket.candidates(answers)
        return shards.key_rows(table["bucket"][0].as_py(), *shards.smallest_holder(keys, bucket.holder[starts]), count)

    def remove(table: pa.Table, anchors: pa.Table) -> pa.Table:
        """``anchors`` holds the answers to both questions; those about windows name a holder."""
        bucket = _Bucket(table)
        about_windows = anchors["holders"].is_valid()
        starts, keys = bucket.candidates(anchors.filter(anchors["holders"].is_null()))
        told = anchors.filter(about_windows)
        told_keys = np.r_[shards.longs(told["keys"]), keys]
        holders = bucket.holder[starts]
        known, first = shards.smallest_holder(told_keys, np.r_[shards.longs(told["holders"]), holders])
        repeated = first[np.searchsorted(known, keys)] < holders if len(keys) else np.empty(0, bool)
        gone = covered(starts[repeated], WINDOW, len(bucket.hashes))
        kept = [b" ".join(compress(words, ~gone[a:b]))
                for words, a, b in zip(bucket.words, bucket.offsets, bucket.offsets[1:])]
        removed = np.r_[0, np.cumsum(gone)]
        return pa.table({"doc_id": bucket.ids, "n_words": np.diff(bucket.offsets),
                         "n_removed": np.diff(removed[bucket.offsets]).astype(np.int64),
                         "text": pa.array(kept, pa.binary()).cast(pa.string())})

    anchors = shards.answer(shards.bucket_keys(placed, ask_anchors), count, shards.held_twice)
    windows = shards.answer(shards.with_answers(placed, anchors, ask_windows, shards.KEYS_SCHEMA), count,
                            shards.earlier_holder)
    return shards.with_answers(placed, anchors.unionByName(windows), remove,
                               "doc_id bigint, n_words bigint, n_removed bigint, text string")
