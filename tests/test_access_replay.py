"""Access requests in time order against a plain loop over made-up requests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from costscope.operators.access_replay import replay_requests
from costscope.plans import access
from costscope.sources.tables import Tables

PERMISSIONS = "user_id string, project_id string, permission_level string, granted_at timestamp, granted_by string, is_active boolean"
REQUESTS = ("request_id string, request_type string, user_id string, project_id string, permission_level string, "
            "requested_by string, requested_at timestamp")
START = dt.datetime(2025, 12, 1)


def _state(rows: list[tuple]) -> dict[tuple, list]:
    latest: dict[tuple, list] = {}
    for user, project, level, at, by, active in rows:
        held = latest.get((user, project))
        if held is None or (at, active is True) > (held[1], held[3] is True):
            latest[user, project] = [level, at, by, active]
    return latest


def _replay(rows: list[tuple], requests: list[tuple]) -> tuple[dict, dict]:
    """One request after another."""
    state, outcomes = _state(rows), {}
    for request, kind, user, project, level, by, at in sorted(requests, key=lambda row: (row[6], row[0])):
        admin = any(who == by and held[0] == "admin" and held[3] is True for (who, _), held in state.items())
        outcomes[request] = "accepted" if admin and kind in ("grant", "revoke") else "rejected"
        if outcomes[request] == "rejected":
            continue
        held = state.get((user, project))
        if kind == "grant":
            state[user, project] = [level or "read", held[1] if held else at, by, True]
        elif held:
            held[3] = False
    return state, outcomes


def _made_up(rng: random.Random, users: int, projects: int, count: int) -> tuple[list[tuple], list[tuple]]:
    user, project = lambda: f"u{rng.randrange(users)}", lambda: f"p{rng.randrange(projects)}"
    level = lambda: rng.choice(["admin", "admin", "read", "write", None])
    at = lambda days: START + dt.timedelta(hours=rng.randrange(24 * days))
    grants = {(user(), project(), START - dt.timedelta(days=rng.randrange(1, 90))): (level(), rng.choice([True, True, False, None])) for _ in range(users)}
    rows = [(who, what, held, when, None, active) for (who, what, when), (held, active) in grants.items()]
    requests = [(f"r{i:04}", rng.choice(["grant", "grant", "revoke", "revoke", "ask"]), user(), project(), level(), user(), at(3)) for i in range(count)]
    return rows, requests


def _found(df) -> dict[tuple, list]:
    rows = df.collect()
    assert len({(row.user_id, row.project_id) for row in rows}) == len(rows)
    return {(row.user_id, row.project_id): [row.permission_level, row.granted_at, row.granted_by, row.is_active] for row in rows}


@pytest.mark.parametrize("seed,users,projects,count", [(1, 6, 2, 120), (2, 25, 3, 200), (3, 4, 1, 60), (4, 9, 4, 0)])
def test_equals_a_plain_loop_also_when_split(spark, seed, users, projects, count):
    rng = random.Random(seed)
    rows, requests = _made_up(rng, users, projects, count)
    rows.append(("u0", "p0", "admin", START - dt.timedelta(days=1), None, True))
    perms, batch = spark.createDataFrame(rows, PERMISSIONS), spark.createDataFrame(requests, REQUESTS)
    state, outcomes = _replay(rows, requests)
    after, told = replay_requests(perms, batch)
    assert _found(after) == state
    assert {row.request_id: row.outcome for row in told.collect()} == outcomes
    cut = START + dt.timedelta(hours=rng.randrange(72))
    halfway, _ = replay_requests(perms, batch.where(batch.requested_at < cut))
    assert _found(replay_requests(halfway, batch.where(batch.requested_at >= cut))[0]) == state


def test_a_new_administrator_decides_at_once(spark):
    day = lambda n: START + dt.timedelta(days=n)
    chain = [(f"r{i}", "grant", f"u{i + 1}", "p", "admin", f"u{i}", day(i)) for i in range(8)]
    chain += [("s0", "revoke", "u8", "p", None, "u7", day(20)), ("s1", "grant", "x", "p", None, "u8", day(21))]
    rows = [("u0", "p", "admin", day(-1), None, True)]
    after, told = replay_requests(spark.createDataFrame(rows, PERMISSIONS), spark.createDataFrame(chain, REQUESTS))
    assert _found(after) == _replay(rows, chain)[0] and len(_found(after)) == 9
    assert {row.request_id for row in told.collect() if row.outcome == "rejected"} == {"s1"}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_stored_run_on_the_sample_tables(spark, request, tmp_path, folder):
    source = request.getfixturevalue(folder)
    tables = Tables(spark, source)
    rows = [tuple(row) for row in tables.user_permissions.select("user_id", "project_id", "permission_level", "granted_at", "granted_by", "is_active").collect()]
    requests = [tuple(row) for row in tables.access_requests.select(
        "request_id", "request_type", "user_id", "project_id", "permission_level", "requested_by", "requested_at").collect()]
    state, outcomes = _replay(rows, requests)
    for _ in range(2):   # a rerun for the same date starts from the same table
        assert {pair: held[1:] for pair, held in _found(access.access_request_run(spark, source, output_dir=str(tmp_path))).items()} \
            == {pair: held[1:] for pair, held in state.items()}
    assert spark.read.parquet(f"{tmp_path}/access_request_outcomes").count() == 2 * len(outcomes)
