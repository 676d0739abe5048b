"""Status commands: the distributed fold against a plain sequential fold."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from passflow.functions.columns import blank_reason
from passflow.model import STATUS_COMMAND
from passflow.operators import workflow
from passflow.sources.tables import Tables
from tests.conftest import tables_at
from tests.compare import rows_of_spark, same_multiset
from tests.sample import sample_tables

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def sequential_fold(t: Tables, commands) -> dict[int, tuple[str, str | None]]:
    """Apply commands one by one in batch_seq order, the plain way, to compare with."""
    numbers = defaultdict(list)
    status = {}
    for r in t.pass_request.select("request_id", "request_number", "current_status_id").collect():
        if r.request_number is not None:
            numbers[r.request_number].append(r.request_id)
        status.setdefault(r.request_id, r.current_status_id)
    users = {}
    for u in t.app_user.select("user_id", "email", "role_id").orderBy("user_id").collect():
        if u.email is not None and u.email not in users:
            users[u.email] = u.role_id
    codes, names = {}, {}
    for s in t.status.orderBy("status_id").collect():
        codes.setdefault(s.status_code, s.status_id)
        names[s.status_id] = s.status_code
    rules = defaultdict(set)
    for r in t.transition_rule.collect():
        rules[(r.from_status_id, r.to_status_id)].add(r.role_id)
    blank = {r.batch_seq: r.b for r in commands.select("batch_seq", blank_reason("rejection_reason").alias("b")).collect()}
    out = {}
    for c in sorted(commands.collect(), key=lambda c: c.batch_seq):
        held = numbers.get(c.request_number, [])
        if len(held) != 1:
            out[c.batch_seq] = ("UNKNOWN_REQUEST", None)
            continue
        rid = held[0]
        cur = status[rid]
        to = codes.get(c.to_status_code)
        if c.actor_email not in users:
            outcome = "UNKNOWN_ACTOR"
        elif to is None:
            outcome = "UNKNOWN_STATUS"
        elif names.get(cur) == "COMPLETED":
            outcome = "COMPLETED"
        elif (cur, to) not in rules:
            outcome = "ILLEGAL"
        elif users[c.actor_email] not in rules[(cur, to)]:
            outcome = "WRONG_ROLE"
        elif names.get(to) == "REJECTED" and blank[c.batch_seq]:
            outcome = "NO_REASON"
        else:
            outcome = "ACCEPTED"
            status[rid] = cur = to
        out[c.batch_seq] = (outcome, names.get(cur))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fold_matches_sequential_application(spark, folder):
    t = Tables.at(spark, tables_at(folder))
    res = workflow.apply_transitions(t, t.status_command, NOW)
    got = {r.batch_seq: (r.outcome, r.status_after) for r in res.report.collect()}
    assert got == sequential_fold(t, t.status_command)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accepted_commands_update_requests_and_log(spark, folder):
    t = Tables.at(spark, tables_at(folder))
    res = workflow.apply_transitions(t, t.status_command, NOW)
    accepted = res.report.where(F.col("outcome") == "ACCEPTED").count()
    assert res.history.count() == accepted
    assert res.requests.count() == t.pass_request.count()
    ids = [r.history_id for r in res.history.orderBy("history_id").collect()]
    assert len(set(ids)) == len(ids)
    assert not ids or ids[0] > t.request_status_history.agg(F.max("history_id")).first()[0]


def commands(spark, rows):
    stamp = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    full = [(i + 1, stamp + dt.timedelta(minutes=i), *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, STATUS_COMMAND.schema)


def test_acceptance_scenario(spark):
    # Made-up commands against the sample workflow.
    t = sample_tables(spark)
    cmds = commands(
        spark,
        [
            ("REQ-2025-0000000731", "IN_REVIEW", "user2@example.com", "take it", None),
            ("REQ-2025-0000000731", "APPROVED", "user1@example.com", "initiator tries", None),
            ("REQ-2025-0000000731", "COMPLETED", "user3@example.com", "too early", None),
            ("REQ-2025-0000000731", "REJECTED", "user2@example.com", "no reason", "   "),
            ("REQ-2025-0000000731", "REJECTED", "user2@example.com", "tab reason", "\t"),
            ("REQ-2025-0000000739", "IN_REVIEW", "user2@example.com", None, None),
            ("REQ-2025-0000000732", "COMPLETED", "nobody@example.com", None, None),
            ("REQ-2025-0000000732", "ISSUED", "user3@example.com", None, None),
            ("REQ-2025-0000000734", "CANCELLED", "user1@example.com", None, None),
            ("REQ-2025-0000000732", "COMPLETED", "user3@example.com", "issued", None),
        ],
    )
    res = workflow.apply_transitions(t, cmds, NOW)
    got = [(r.batch_seq, r.outcome, r.status_after) for r in res.report.orderBy("batch_seq").collect()]
    assert got == [
        (1, "ACCEPTED", "IN_REVIEW"),
        (2, "WRONG_ROLE", "IN_REVIEW"),
        (3, "ILLEGAL", "IN_REVIEW"),
        (4, "NO_REASON", "IN_REVIEW"),
        (5, "ACCEPTED", "REJECTED"),
        (6, "UNKNOWN_REQUEST", None),
        (7, "UNKNOWN_ACTOR", "APPROVED"),
        (8, "UNKNOWN_STATUS", "APPROVED"),
        (9, "COMPLETED", "COMPLETED"),
        (10, "ACCEPTED", "COMPLETED"),
    ]
    req = {r.request_id: r for r in res.requests.collect()}
    assert (req[1].current_status_id, req[1].rejection_reason) == (4, "\t")
    assert req[1].updated_at == NOW.replace(tzinfo=None)
    assert req[2].current_status_id == 5
    assert req[3].updated_at != NOW.replace(tzinfo=None)
    log = sorted((h.request_id, h.from_status_id, h.to_status_id, h.changed_by_user_id) for h in res.history.collect())
    assert log == [(1, 1, 2, 2), (1, 2, 4, 2), (2, 3, 5, 3)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pieces_of_any_span_give_the_same_outcomes(spark, folder):
    t = Tables.at(spark, tables_at(folder))
    whole = workflow.command_outcomes(t, t.status_command, span=1 << 40)
    split = workflow.command_outcomes(t, t.status_command, span=3)
    assert same_multiset(rows_of_spark(whole), rows_of_spark(split))


def test_hot_request_folds_in_pieces(spark):
    # Made-up commands: one request receives hundreds of commands, most of
    # them refused, with the accepted moves far apart so the status must be
    # carried from piece to piece.
    rows = []
    for i in range(400):
        if i == 120:
            rows.append(("REQ-2025-0000000731", "IN_REVIEW", "user2@example.com", None, None))
        elif i == 260:
            rows.append(("REQ-2025-0000000731", "APPROVED", "user2@example.com", None, None))
        elif i == 390:
            rows.append(("REQ-2025-0000000731", "COMPLETED", "user3@example.com", None, None))
        elif i % 7 == 0:
            rows.append(("REQ-2025-0000000732", "COMPLETED", "user3@example.com", None, None))
        else:
            rows.append(("REQ-2025-0000000731", "APPROVED", "user1@example.com", None, None))
    t = sample_tables(spark)
    cmds = commands(spark, rows)
    split = {r.batch_seq: (r.outcome, r.status_after_id) for r in workflow.command_outcomes(t, cmds, span=16).collect()}
    codes = {1: "CREATED", 2: "IN_REVIEW", 3: "APPROVED", 4: "REJECTED", 5: "COMPLETED", 6: "CANCELLED"}
    want = sequential_fold(t, cmds)
    assert {k: (o, codes.get(s)) for k, (o, s) in split.items()} == want
    assert want[391] == ("ACCEPTED", "COMPLETED")
