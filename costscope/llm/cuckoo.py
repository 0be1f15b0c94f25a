"""A cuckoo filter over 64-bit keys, in numpy."""

from __future__ import annotations

import numpy as np

SLOTS = 4
_MIX = np.uint64(0x9E3779B97F4A7C15)


class CuckooFilter:
    """Approximate membership with deletion (Fan et al., 2014).

    A key's 16-bit mark lies in one of two buckets; the second follows from the
    first and the mark, so marks can move without their keys. ``contains`` has
    no false negatives for inserted keys. Each key must be inserted once and
    can be deleted once. The table doubles when it is full, from the marks'
    keys that the caller holds exactly.
    """

    def __init__(self, capacity: int = 1024) -> None:
        self.buckets = 1 << max(4, int(np.ceil(np.log2(max(capacity, 1) / SLOTS / 0.8))))
        self.marks = np.zeros((self.buckets, SLOTS), np.uint16)
        self.size = 0

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.view(np.uint64)
        marks = ((keys >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        first = ((keys * _MIX) >> np.uint64(24)).astype(np.int64) & (self.buckets - 1)
        return marks, first, self._other(first, marks)

    def _other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return bucket ^ ((marks.astype(np.uint64) * _MIX >> np.uint64(20)).astype(np.int64) & (self.buckets - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """True for every key that was inserted, and rarely for another."""
        marks, first, second = self._places(keys)
        return ((self.marks[first] == marks[:, None]) | (self.marks[second] == marks[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add distinct new keys; False if the table is too full and must be rebuilt."""
        marks, bucket, second = self._places(keys)
        self.size += len(keys)
        pending = self._settle(marks, bucket)
        marks, bucket = marks[pending], second[pending]
        for turn in range(500):
            pending = self._settle(marks, bucket)
            marks, bucket = marks[pending], bucket[pending]
            if not len(marks):
                return True
            # one pending mark per bucket swaps places with a mark that lies there
            _, chosen = np.unique(bucket, return_index=True)
            slot = turn % SLOTS
            moved = self.marks[bucket[chosen], slot].copy()
            self.marks[bucket[chosen], slot] = marks[chosen]
            marks[chosen] = moved
            bucket[chosen] = self._other(bucket[chosen], moved)
        return False

    def _settle(self, marks: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """Put marks into free slots of their buckets; returns which are left over."""
        left = np.arange(len(marks))
        for slot in range(SLOTS):
            free = left[self.marks[bucket[left], slot] == 0]
            _, chosen = np.unique(bucket[free], return_index=True)
            placed = free[chosen]
            self.marks[bucket[placed], slot] = marks[placed]
            left = np.setdiff1d(left, placed, assume_unique=True)
        return left

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted before."""
        for mark, first, second in zip(*self._places(keys)):
            for bucket in (first, second):
                slots = np.flatnonzero(self.marks[bucket] == mark)
                if len(slots):
                    self.marks[bucket, slots[0]] = 0
                    self.size -= 1
                    break
