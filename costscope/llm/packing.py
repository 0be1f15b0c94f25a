"""Pack tokenised documents into sequences of fixed capacity.

Documents are cut into full sequences, and what remains of each is packed with
others by Karmarkar-Karp differencing: partial partitions with opposing
imbalances merge until one partition into nearly equal windows is left. The
number of windows rises with the text, so that it always fits; because windows
are nearly equal, little text has to be cut to level them exactly.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
END = 1           # id that closes every document
POOL = 400        # remainders that are packed together
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
PIECES_SCHEMA = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
                 "token_ids binary")

Piece = tuple[int, int, int, np.ndarray]   # doc_id, start, tokens of the whole document, ids


class ByteBpe:
    """Byte-level BPE from a tokenizer's JSON definition.

    A special token that is written out in a text gets its own id there. The
    vocabulary spells bytes without a visible character as characters from
    U+0100 on, and its ids are in the order of the merges.
    """

    def __init__(self, definition: bytes) -> None:
        model = json.loads(definition)
        self.special = {token["content"]: token["id"] for token in model["added_tokens"]}
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(byte): byte for byte in visible}
        byte_of |= {chr(256 + i): byte for i, byte in enumerate(sorted(set(range(256)) - set(visible)))}
        self.ranks = {bytes(byte_of[c] for c in token): rank for token, rank in model["model"]["vocab"].items()
                      if token not in self.special}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens=self.special)

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        """The same merges over a whole text."""
        return tiktoken.Encoding("byte_bpe_unsplit", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        """The ids of ``text``. The split pattern runs out of stack on about a
        million white space characters in a row, so it doesn't see very long runs.
        It would make one part of each, without the last character where a word follows."""
        parts, start = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end()
            if end < len(text) and not text.startswith(tuple(self.special), end):
                end -= 1
            parts.append(self.encoding.encode_to_numpy(text[start:run.start()], allowed_special="all"))
            parts.append(self.unsplit.encode_to_numpy(text[run.start():end]))
            start = end
        parts.append(self.encoding.encode_to_numpy(text[start:], allowed_special="all"))
        return np.concatenate(parts) if len(parts) > 1 else parts[0]


def differencing(sizes: list[int], ways: int) -> list[list[int]]:
    """Partition items into at most ``ways`` windows with nearly equal sums.

    A partial partition is a list of (excess over its smallest window, items),
    largest first. The two partitions with the largest imbalance merge, the
    fullest windows of one with the emptiest of the other.
    """
    heap = [(-size, i, [(size, (i,))]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    for turn in range(len(sizes), 2 * len(sizes) - 1):
        first, second = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        shared = max(len(first) + len(second) - ways, 0)
        alone = len(first) - shared
        merged = first[:alone] + second[shared:] + [
            (a + b, items + more) for (a, items), (b, more) in zip(reversed(first[alone:]), second[:shared])]
        merged.sort(key=lambda window: -window[0])
        if len(merged) == ways:
            smallest = merged[-1][0]
            merged = [(size - smallest, items) for size, items in merged]
        heapq.heappush(heap, (-merged[0][0], turn, merged))
    return [list(items) for _, items in heap[0][2]] if heap else []


def _cut(piece: Piece, size: int) -> tuple[Piece, Piece]:
    doc_id, start, total, ids = piece
    return (doc_id, start, total, ids[:size]), (doc_id, start + size, total, ids[size:])


def pack(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences from these pieces, and the pieces that fill no further one."""
    sizes = [len(piece[3]) for piece in pieces]
    windows = [[pieces[i] for i in items] for items in differencing(sizes, -(-sum(sizes) // capacity))]
    windows.sort(key=lambda window: -sum(len(piece[3]) for piece in window))
    rest = windows.pop() if windows else []
    for window in windows:
        over = sum(len(piece[3]) for piece in window) - capacity
        while over > 0:
            piece = window.pop()
            if len(piece[3]) > over:
                kept, piece = _cut(piece, len(piece[3]) - over)
                window.append(kept)
            rest.append(piece)
            over -= len(piece[3])
    full = []
    for window in windows:
        room = capacity - sum(len(piece[3]) for piece in window)
        while room > 0 and rest:
            piece = rest.pop()
            if len(piece[3]) > room:
                piece, left = _cut(piece, room)
                rest.append(left)
            window.append(piece)
            room -= len(piece[3])
        if room:
            rest += window
        else:
            full.append(window)
    return full, rest


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of documents with their place in a sequence of at most ``capacity`` tokens.

    Every document is its text's tokens and then id 1; null and empty texts are
    that id alone. Each token lies in one piece, ``token_ids`` holds a piece's
    ids as little-endian unsigned 32-bit numbers, and the pieces of a sequence
    join without gaps. Only the last sequence of each task can be shorter than
    the capacity. Repeated rows are packed like any others, texts of any length
    count whole, and further columns are not read.

    ``tokenizer_file`` (default: byte_bpe_50k.json in the folder TOKENIZER_DIR)
    is read here and sent to the tasks; its size does not depend on the data.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteBpe(definition)
        sequence = TaskContext.get().partitionId() << 33

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            columns: list[list] = [[] for _ in range(7)]
            for pieces in sequences:
                offset = 0
                for doc_id, start, total, ids in pieces:
                    for column, value in zip(columns, (doc_id, start, len(ids), total, sequence, offset, ids.astype("<u4").tobytes())):
                        column.append(value)
                    offset += len(ids)
                sequence += 1
            names = [column.split()[0] for column in PIECES_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns[:6]]
                                              + [pa.array(columns[6], pa.binary())], names)

        pool: list[Piece] = []
        full: list[list[Piece]] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokenizer.ids(text.as_py() or ""), np.uint32(END))
                even = len(ids) - len(ids) % capacity
                full += [[(doc_id, at, len(ids), ids[at:at + capacity])] for at in range(0, even, capacity)]
                if even < len(ids):
                    pool.append((doc_id, even, len(ids), ids[even:]))
                if len(pool) >= POOL:
                    packed, pool = pack(pool, capacity)
                    full += packed
                if len(full) >= POOL:
                    yield rows(full)
                    full = []
        packed, pool = pack(pool, capacity)
        yield rows(full + packed + ([pool] if pool else []))

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, PIECES_SCHEMA)
