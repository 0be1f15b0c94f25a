"""Conversation repair against an exhaustive search over all edits of made-up conversations."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import lru_cache
from hashlib import sha256

from costscope.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, edit string, place string"


def _cheapest(turns: tuple) -> tuple[int, str]:
    """Lowest cost and its first edits in ASCII order, for (initial, must go, unfinished) of each turn."""
    @lru_cache(maxsize=None)
    def rest(at: int, last: str, inserted: int) -> tuple[int, str]:
        options = []
        follows = "a" if last == "u" else "u"
        if at == len(turns):
            if last in ("", "a"):
                options.append((0, ""))
        else:
            initial, must_go, unfinished = turns[at]
            options.append((3, "D", at + 1, last, 0))
            if not must_go:
                options.append((2 + unfinished, "R", at + 1, follows, 0))
                if initial == follows or (initial, last) == ("s", ""):
                    options.append((0 + unfinished, "K", at + 1, initial, 0))
        if inserted < 2:
            options.append((2, "I", at, follows, inserted + 1))
        found = []
        for price, edit, *onward in options:
            cost, edits = rest(*onward) if onward else (0, "")
            found.append((price + cost, edit + edits))
        return min(found, default=(10**9, ""))
    return rest(0, "", 0)


def _expected(turns: list[tuple]) -> tuple:
    """The report of one conversation's (turn, role, text)."""
    turns = sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or "", row[2] or ""))
    faults, seen, states = [], set(), []
    for _, role, text in turns:
        said = (text or "").strip(" \t\n\r\x0b\x0c")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        states.append(((role or "")[:1] or " ", fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit = _cheapest(tuple(states))
    lines, last, left = [], "", iter(turns)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            last = role[0] if edit == "K" else "a" if last == "u" else "u"
            lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[last]}:{text}")
    numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [(role or "")[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(name) for name in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            sha256("\n".join(lines).encode()).hexdigest())


def test_reports_match_an_exhaustive_search(spark):
    rng = random.Random(12)
    roles = ["user", "assistant"] * 5 + ["system", "tool", None, "", "ua"]
    texts = ["Yes.", "No!", "Why?", "So it", "And then", "", " \n", None, "Well. \t", "Ünd ß?"]
    rows = []
    for conv_id in range(400):
        for turn in range(rng.randrange(1, 9)):
            text = rng.choice(texts) if rng.random() < 0.4 else f"Turn {rng.randrange(10**6)}."
            rows.append((conv_id, None if rng.random() < 0.05 else turn + rng.randrange(2), rng.choice(roles), text))
        rows += rows[-1:] if rng.random() < 0.2 else []
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(tuple(turn))
    frame = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(4)
    found = {row.conv_id: tuple(row)[1:] for row in repair.report_repairs(frame).collect()}
    assert found == {conv_id: _expected(turns) for conv_id, turns in conversations.items()}


def test_edits_hold_the_repaired_turns(spark):
    # a made-up conversation in which the user speaks twice and one answer is empty
    rows = [(7, 0, "system", "Be brief."), (7, 1, "user", "Hello?"), (7, 2, "user", "Anyone?"), (7, 3, "assistant", " "), (7, 4, "assistant", "Yes.")]
    edits = repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    made = [(row.edit, row.role, row.text, row.old_role, row.fault) for row in edits.orderBy("place").collect()]
    assert [row[0] for row in made] == list("KKIKDK")
    assert made[2] == ("I", "assistant", "", None, None)
    assert made[4] == ("D", "assistant", " ", "assistant", "blank") and made[5] == ("K", "assistant", "Yes.", "assistant", None)


def test_memory_follows_open_edits_only():
    search, rng, longest, final = repair.RepairSearch(), random.Random(1), 0, 0
    for turn in range(50_000):
        final += len(search.add("ua"[turn % 2], rng.random() < 0.05, rng.random() < 0.1))
        longest = max(longest, len(search.open))
    assert longest < 50 and final + len(search.finish()[0]) == 50_000


def test_very_long_texts_and_empty_table(spark):
    rows = [(1, 0, "user", "a" * 3_000_000 + "?"), (1, 1, "assistant", " " * 3_000_000)]
    (row,) = repair.report_repairs(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert (row.blank, row.audit, row.cost) == (1, "KDI", 5)
    assert repair.report_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
