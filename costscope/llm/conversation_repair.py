"""Repair the order of speakers in damaged conversations at the lowest cost.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Turns can be kept, deleted or given another
role, and empty turns can be inserted. A Viterbi search reads each conversation
once, in order. It holds one cheapest way for each role that the last turn can
have. These ways form a tree of back pointers; as soon as all of them share an
edit, it is final and leaves the task with its turn. So a conversation of any
length needs memory only for the stretch on which its ways still differ.

Of equally cheap ways, the one whose edit initials come first in ASCII order
wins. Two ways that have read the same turns never continue one another, as both
end with the edit of the latest turn. Their order is therefore settled by the
first edit in which they differ, and a rank carried along with each way stands
for the comparison of all their edits that are not final yet.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
DELETE, REROLE, INSERT, UNFINISHED = 3, 2, 2, 1   # costs; keeping a turn is free, an unfinished one costs 1 more
# Deleting a system turn after an inserted one is the most that one way can
# have to pay for what another way gets free.
LEAD = INSERT + DELETE
SPEAKERS = {"u": "user", "a": "assistant"}
COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}

# The last turn so far (none, system, user, assistant) and the one that may follow.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
Ways = tuple[tuple[str, int], ...]


@lru_cache(maxsize=None)
def _advance(ways: Ways, initial: str, must_go: bool, unfinished: bool) -> tuple[Ways, tuple[tuple[int, str], ...]]:
    """The cheapest ways after one more turn, and for each the way it continues and its new edits.

    ``ways`` are (last speaker, cost above the cheapest way), in the ASCII order
    of their edits. A way that is dearer by more than ``LEAD`` can never win.
    """
    best: dict[str, tuple[int, int, str]] = {}
    for rank, (last, cost) in enumerate(ways):
        for before, speaker, paid in (("", last, cost), ("I", FOLLOWS[last], cost + INSERT)):
            options = [(paid + DELETE, speaker, "D")]
            if not must_go:
                extra = UNFINISHED if unfinished else 0
                options.append((paid + REROLE + extra, FOLLOWS[speaker], "R"))
                if initial == FOLLOWS[speaker] or initial == "s" and speaker == "":
                    options.append((paid + extra, initial, "K"))
            for total, reached, edit in options:
                found = (total, rank, before + edit)
                if reached not in best or found < best[reached]:
                    best[reached] = found
    least = min(total for total, _, _ in best.values())
    order = sorted((rank, edits, total, reached) for reached, (total, rank, edits) in best.items() if total <= least + LEAD)
    return (tuple((reached, total - least) for _, _, total, reached in order),
            tuple((rank, edits) for rank, edits, _, _ in order))


def _finish(ways: Ways) -> tuple[int, str]:
    """Rank of the way to end with, and the turns to insert after it."""
    missing = {"": "", "a": "", "u": "I", "s": "II"}
    _, rank, edits = min((cost + INSERT * len(missing[last]), rank, missing[last]) for rank, (last, cost) in enumerate(ways))
    return rank, edits


class _Node:
    """The edits made at one turn on one way, and the number of ways that go on from them."""

    __slots__ = ("earlier", "edits", "place", "later")

    def __init__(self, earlier: _Node | None, edits: str, place: int) -> None:
        self.earlier, self.edits, self.place, self.later = earlier, edits, place, 0
        if earlier:
            earlier.later += 1


class RepairSearch:
    """The search over one conversation. ``add`` and ``finish`` return the edits
    that became final, as one string for each turn in order."""

    def __init__(self) -> None:
        self.ways: Ways = (("", 0),)
        self.tips: list[_Node | None] = [None]
        self.open: deque[set[_Node]] = deque()   # for each turn without final edits, the nodes that ways go through
        self.first = 0                           # place of the first such turn

    def add(self, initial: str, must_go: bool, unfinished: bool) -> list[str]:
        self.ways, origins = _advance(self.ways, initial, must_go, unfinished)
        before, place = self.tips, self.first + len(self.open)
        self.tips = [_Node(before[rank], edits, place) for rank, edits in origins]
        self.open.append(set(self.tips))
        return self._final(before)

    def finish(self) -> tuple[list[str], str]:
        """Also returns the turns to insert at the end."""
        rank, inserted = _finish(self.ways)
        return self._final(self.tips[:rank] + self.tips[rank + 1:]) if self.open else [], inserted

    def _final(self, ended: list[_Node | None]) -> list[str]:
        """Forget nodes that no way goes on from; give out what all ways share."""
        shared = self.first + len(self.open) - 1 if len(self.open[-1]) == 1 else -1
        for node in ended:
            while node and not node.later and node.place >= self.first:
                left = self.open[node.place - self.first]
                left.remove(node)
                if len(left) == 1:
                    shared = max(shared, node.place)
                node = node.earlier
                if node:
                    node.later -= 1
        if shared < 0:
            return []
        edits, node = [], next(iter(self.open[shared - self.first]))
        top = node
        while node and node.place >= self.first:
            edits.append(node.edits)
            node = node.earlier
        top.earlier, self.first = None, shared + 1
        for _ in edits:
            self.open.popleft()
        return edits[::-1]


ARROW = {"long": pa.int64(), "string": pa.string()}
EDITS = {"place": "long", "edit": "string", "turn": "long", "role": "string", "text": "string",
         "old_role": "string", "fault": "string"}
REPORT = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long",
          "cost": "long", "audit": "string", "repaired_sha256": "string"}
BATCH_CHARS = 4 << 20


def _marked(turns: DataFrame) -> DataFrame:
    """The turns with ``seen``: whether an earlier turn number of the conversation has the same role and text.

    Contents are counted before the shuffle and only repeated ones are joined
    back by their digests, so no task needs to remember a whole conversation.
    """
    content = ["conv_id", "role", "digest"]
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    first = F.when(F.count("turn") == F.count(F.lit(1)), F.min("turn"))   # a turn without a number comes first
    repeated = (rows.groupBy(*content).agg(first.alias("first_turn"), F.count(F.lit(1)).alias("copies"))
                .where("copies > 1").select(*[F.col(name).alias(f"same_{name}") for name in content], "first_turn"))
    same = [rows[name].eqNullSafe(repeated[f"same_{name}"]) for name in content]
    seen = F.col("same_digest").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first_turn"))
    return rows.join(repeated, same, "left").select("conv_id", "turn", "role", "text", seen.alias("seen"))


def _fault(text: str, seen: bool) -> str | None:
    said = text.rstrip(SPACE)
    if not said:
        return "blank"
    if seen:
        return "duplicate"
    return None if said[-1] in ".!?" else "truncated"


def _conversation_edits(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Final edits of one conversation's (turn, role, text, seen) in order."""
    search, waiting, before = RepairSearch(), deque(), None
    last, place = "", 0

    def made(edits: list[str], after: str = "") -> Iterator[tuple]:
        nonlocal last, place
        for edit in chain.from_iterable(edits + [after]):
            if edit == "I":
                last = FOLLOWS[last]
                row = ("I", None, SPEAKERS[last], "", None, None)
            else:
                turn, role, text, fault = waiting.popleft()
                if edit == "R":
                    last = FOLLOWS[last]
                elif edit == "K":
                    last = role[:1]
                row = (edit, turn, SPEAKERS[last] if edit == "R" else role, text, role, fault)
            yield (place, *row)
            place += 1

    for turn, role, text, seen in turns:
        fault = _fault(text, seen or (turn, role, text) == before)
        before = turn, role, text
        waiting.append((turn, role, text, fault))
        yield from made(search.add((role or "")[:1] or " ", fault in ("blank", "duplicate"), fault == "truncated"))
    yield from made(*search.finish())


def _per_conversation(rows: DataFrame, columns: dict[str, str], work: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """(conv_id, *columns) from the rows that ``work`` makes of each run of rows with one conv_id.

    Runs are read as a stream and may go on over many record batches.
    """
    names = rows.columns[1:]
    schema = StructType([rows.schema["conv_id"]])
    for name, kind in columns.items():
        schema = schema.add(name, kind)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kinds = pa.schema([first.schema.field("conv_id"), *((name, ARROW[kind]) for name, kind in columns.items())])
        read = chain.from_iterable(zip(*(batch[name].to_pylist() for name in ["conv_id", *names])) for batch in chain([first], batches))
        held, size = [], 0
        for conv_id, run in groupby(read, itemgetter(0)):
            for row in work(values[1:] for values in run):
                held.append((conv_id, *row))
                size += 100 + sum(len(value) for value in row if isinstance(value, str))
                if size > BATCH_CHARS:
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held), kinds.types)], schema=kinds)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held), kinds.types)], schema=kinds)

    return rows.mapInArrow(stream, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that put each conversation's speakers in order.

    ``turns`` has (conv_id, turn, role, text). Turns are read by number, those
    without one first, and equal numbers by role and text. A turn's fault is
    ``blank`` (no text but white space; null is empty), ``duplicate`` (role and
    text were there before) or ``truncated`` (its last character that is no white
    space is none of ``.!?``). Blank and duplicate turns have to go.

    Returns one row per edit, in order of ``place``: ``K`` keeps a turn, ``R``
    gives it another role, ``D`` deletes it and ``I`` inserts an empty one. The
    repaired conversation is the ``role`` and ``text`` of all rows but ``D``. A
    role other than system, user or assistant, or none, is never kept. Rows with
    a null conv_id form one conversation. An empty table has no edits; further
    columns of ``turns`` are not read. Each task holds whole conversations in
    order, but keeps only turns whose edit is still open, whatever their length.
    """
    ordered = _marked(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return _per_conversation(ordered, EDITS, _conversation_edits)


def _summary(edits: Iterator[tuple]) -> Iterator[tuple]:
    """Figures of one conversation from its edits in order."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    turns, lowest, highest = 0, None, None
    illegal, cost, before = 0, 0, None
    audit, digest, lines = [], sha256(), 0
    for _, edit, turn, role, text, old_role, fault in edits:
        audit.append(edit)
        cost += COSTS[edit] + (UNFINISHED if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
            lines += 1
        if edit == "I":
            continue
        initial = (old_role or "")[:1]
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        if fault:
            faults[fault] += 1
        if turn is not None and turn != highest:
            turns, highest = turns + 1, turn
            lowest = turn if lowest is None else lowest
    gaps = highest - lowest + 1 - turns if turns else 0
    yield (gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest())


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation about its damage and its cheapest repair.

    ``gaps`` counts missing turn numbers between the lowest and the highest;
    ``blank``, ``duplicate`` and ``truncated`` count faulty turns; ``illegal``
    counts neighbours out of order; ``cost`` is the price of the repair, ``audit``
    its edits in order and ``repaired_sha256`` the digest of its ``role:text`` lines.
    """
    return _per_conversation(repair_conversations(turns), REPORT, _summary)
