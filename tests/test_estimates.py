"""Approximate and learned results against exact brute-force computations."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from passflow.functions.columns import visitor_key
from passflow.operators import analytics, risk
from passflow.sources.tables import Tables
from tests.conftest import tables_at
from tests.sample import at, sample_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, request):
    return Tables.at(spark, tables_at(request.param))


def exact_quantile(values, q):
    v = sorted(values)
    k = math.ceil(q * len(v))
    return v[max(k, 1) - 1]


def test_decision_time_quantiles_within_bound(t):
    hours = defaultdict(list)
    for r in analytics.time_to_decision(t).join(t.pass_request.select("request_id", "pass_type_id"), "request_id").join(
        t.pass_type, "pass_type_id"
    ).collect():
        hours[r.pass_type_name].append(r.hours_to_decision)
    rows = {r.pass_type_name: r for r in analytics.approx_decision_time_quantiles(t).collect()}
    assert set(rows) == set(hours)
    for name, values in hours.items():
        assert rows[name].decided == len(values)
        ordered = sorted(values)
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = exact_quantile(values, q)
            got = getattr(rows[name], col)
            close = abs(got - exact) <= 0.05 * abs(exact)
            rank_ok = got in values and abs(ordered.index(got) + 1 - math.ceil(q * n)) <= 0.01 * n + 1
            assert close or rank_ok, (name, col, got, exact)


def test_distinct_visitors_within_five_percent(t):
    exact = Counter()
    seen = set()
    for r in t.pass_request.select(F.date_format("visit_date", "yyyy-MM").alias("m"), visitor_key("visitor_full_name").alias("k")).collect():
        if r.k is not None and r.m is not None and (r.m, r.k) not in seen:
            seen.add((r.m, r.k))
            exact[r.m] += 1
    got = {r.visit_month: r.approx_visitors for r in analytics.approx_distinct_visitors_by_month(t).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_top_initiators_meet_the_share_bounds(t):
    ids = [r.initiator_id for r in t.pass_request.select("initiator_id").collect()]
    total = len(ids)
    share = {k: v / total for k, v in Counter(i for i in ids if i is not None).items()}
    got = {r.initiator_id: r.share for r in analytics.approx_top_initiators(t).collect()}
    assert {k for k, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[k] >= 0.009 for k in got)
    assert all(abs(got[k] - share[k]) <= 0.001 for k in got)


def absorption_by_linear_algebra(matrix_rows):
    """Exact absorption probabilities from (I - Q) B = R, for chains that exit."""
    states = sorted({r[0] for r in matrix_rows} | {r[1] for r in matrix_rows})
    sources = sorted({r[0] for r in matrix_rows})
    terminals = [s for s in states if s not in sources]
    qi = {s: i for i, s in enumerate(sources)}
    ri = {s: i for i, s in enumerate(terminals)}
    q = np.zeros((len(sources), len(sources)))
    r = np.zeros((len(sources), len(terminals)))
    for f, to, share in matrix_rows:
        if to in qi:
            q[qi[f], qi[to]] += share
        else:
            r[qi[f], ri[to]] += share
    b = np.linalg.solve(np.eye(len(sources)) - q, r)
    return {(s, e): b[qi[s], ri[e]] for s in sources for e in terminals if b[qi[s], ri[e]] > 1e-12}


def test_absorption_matches_linear_algebra(t):
    matrix = [(r.from_status_code, r.to_status_code, r.share) for r in analytics.status_transition_matrix(t).collect()]
    want = absorption_by_linear_algebra(matrix)
    got = {(r.from_status_code, r.terminal_status_code): r.probability for r in analytics.outcome_absorption_probabilities(t).collect()}
    assert set(got) == set(want)
    for k, p in want.items():
        assert abs(got[k] - p) < 1e-9


def test_absorption_with_a_cycle_that_never_exits(spark):
    # Made-up log: from CREATED half the moves go to a two-status loop
    # (IN_REVIEW <-> APPROVED) that never exits, half end in CANCELLED.
    h = [
        (1, 1, None, 1, 1, None, at(4, 1, 9)),
        (2, 1, 1, 2, 2, None, at(4, 1, 10)),
        (3, 1, 2, 3, 2, None, at(4, 1, 11)),
        (4, 1, 3, 2, 2, None, at(4, 1, 12)),
        (5, 2, 1, 6, 1, None, at(4, 1, 13)),
    ]
    got = {
        (r.from_status_code, r.terminal_status_code): r.probability
        for r in analytics.outcome_absorption_probabilities(sample_tables(spark, request_status_history=h)).collect()
    }
    assert got == {("CREATED", "CANCELLED"): pytest.approx(0.5)}


def test_absorption_beside_random_loops():
    # Made-up moves: half of the walks end, half enter a loop of three statuses that never exits.
    rng = np.random.default_rng(5)
    for _ in range(400):
        moves = [("start", "end", 0.5), ("start", "a", 0.5)]
        for source in "abc":
            moves += [(source, target, share) for target, share in zip("abc", rng.dirichlet([1, 1, 1]))]
        found = analytics._absorb(pd.DataFrame(moves, columns=["from_status_code", "to_status_code", "share"]))
        assert found.to_numpy().tolist() == [["start", "end", 0.5]]


def auc(labels, scores):
    pairs = sorted(zip(scores, labels))
    ranks = {}
    i = 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = [ranks[k] for k, (_, y) in enumerate(pairs) if y == 1]
    n1, n0 = len(pos), len(pairs) - len(pos)
    return (sum(pos) - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_risk_model_learns_a_planted_signal(spark):
    # Made-up requests: Temporary passes (type 3) filed without a visitor
    # document are mostly rejected; everything else is mostly approved.
    noise = random.Random(7)
    rows = []
    for i in range(1, 1201):
        temporary = noise.random() < 1 / 3
        doc = None if temporary else f"Doc {i}"
        flip = noise.random() < 0.1
        rejected = temporary != flip
        status = 4 if rejected else 3
        reason = "No document" if rejected else None
        created = at(4, 1, 9) + dt.timedelta(minutes=i)
        rows.append((i, f"REQ-X-{i}", 3 if temporary else 2, 1 + i % 4, status, f"Visitor {i}", doc,
                     dt.date(2026, 4, 10), None, reason, created, created))
    t = sample_tables(spark, pass_request=rows)
    labels = risk.decided_labels(t)
    train = labels.where(F.col("request_id") % 4 != 0)
    held = labels.where(F.col("request_id") % 4 == 0)
    features = risk.request_features(t, t.pass_request)
    model = risk.fit_rejection_model(features.join(train, "request_id", "left_semi"), train)
    scored = risk.score_requests(model, features.join(held, "request_id", "left_semi")).join(held, "request_id").collect()
    # With 10% of labels flipped the best possible AUC is about 0.88 and the
    # best accuracy 0.9.
    assert auc([r.rejected for r in scored], [r.rejection_risk for r in scored]) > 0.8
    accuracy = sum((r.rejection_risk > 0.5) == (r.rejected == 1) for r in scored) / len(scored)
    assert accuracy > 0.8


def test_risk_is_calibrated_on_the_stored_requests(t):
    labels = risk.decided_labels(t)
    train = labels.where(F.col("request_id") % 5 != 0)
    held = labels.where(F.col("request_id") % 5 == 0)
    features = risk.request_features(t, t.pass_request)
    model = risk.fit_rejection_model(features.join(train, "request_id", "left_semi"), train)
    scored = risk.score_requests(model, features.join(held, "request_id", "left_semi")).join(held, "request_id").collect()
    observed = sum(r.rejected for r in scored) / len(scored)
    predicted = sum(r.rejection_risk for r in scored) / len(scored)
    assert abs(predicted - observed) < 0.1


def test_risk_scores_cover_the_undecided_requests(t):
    undecided = {
        r.request_id
        for r in t.pass_request.join(t.status.withColumnRenamed("status_id", "current_status_id"), "current_status_id")
        .where(F.col("status_code").isin("CREATED", "IN_REVIEW"))
        .collect()
    }
    scored = risk.rejection_risk_scores(t).collect()
    assert {r.request_id for r in scored} == undecided
    assert all(0.0 <= r.rejection_risk <= 1.0 for r in scored)




def test_approver_decision_times_within_bound(t):
    from pyspark.sql import Window

    h = t.request_status_history.join(t.status.withColumnRenamed("status_id", "to_status_id"), "to_status_id", "left")
    upto = Window.partitionBy("request_id").orderBy("changed_at", "history_id").rowsBetween(Window.unboundedPreceding, 0)
    h = h.withColumn("start", F.last(F.when(F.col("status_code") == "IN_REVIEW", F.col("changed_at")), ignorenulls=True).over(upto))
    groups = defaultdict(list)
    for r in h.where(F.col("status_code").isin("APPROVED", "REJECTED") & F.col("start").isNotNull()).collect():
        key = (r.changed_by_user_id, r.changed_at.strftime("%Y-%m"))
        groups[key].append((r.changed_at - r.start).total_seconds() / 3600)
    got = {(r.changed_by_user_id, r.decision_month): r for r in analytics.approver_decision_times(t).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        assert got[key].decisions == len(values)
        ordered = sorted(values)
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            v = getattr(got[key], col)
            exact = exact_quantile(values, q)
            assert abs(v - exact) <= 0.05 * abs(exact) or abs(ordered.index(v) + 1 - math.ceil(q * len(values))) <= 0.01 * len(values) + 1


def test_stage_duration_quantiles_within_bound(t):
    from pyspark.sql import Window

    w = Window.partitionBy("request_id").orderBy("changed_at", "history_id")
    h = t.request_status_history.withColumn("nxt", F.lead("changed_at").over(w)).where(F.col("nxt").isNotNull())
    h = h.join(t.status.withColumnRenamed("status_id", "to_status_id"), "to_status_id", "left")
    groups = defaultdict(list)
    for r in h.collect():
        code = r.status_code if r.status_code is not None else str(r.to_status_id)
        groups[code].append((r.nxt - r.changed_at).total_seconds() / 3600)
    got = {r.status_code: r for r in analytics.stage_duration_quantiles(t).collect()}
    assert set(got) == set(groups)
    for code, values in groups.items():
        assert got[code].stages == len(values)
        ordered = sorted(values)
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            v = getattr(got[code], col)
            exact = exact_quantile(values, q)
            assert abs(v - exact) <= 0.05 * abs(exact) or abs(ordered.index(v) + 1 - math.ceil(q * len(values))) <= 0.01 * len(values) + 1
