"""Each check on a small workflow with one planted violation of its rule beside rows that just pass."""

import datetime as dt

import pytest

from passflow.model import PASS_REQUEST
from passflow.operators import checks
from tests.sample import HISTORY, REQUESTS, at, sample_tables

LOG_AT = at(2, 14, 9)


def request(n: int, **values) -> tuple:
    """Request ``n`` of the sample with some values changed."""
    return tuple({**dict(zip(PASS_REQUEST.column_names, REQUESTS[n - 1])), **values}.values())


def with_requests(*changed: tuple) -> dict:
    return {"pass_request": list({r[0]: r for r in [*REQUESTS, *changed]}.values())}


CASES = {
    "check_not_null": (with_requests(request(1, visitor_full_name=None), request(2, visitor_document=None)), {("pass_request", 1, "visitor_full_name")}),
    "check_length": (
        with_requests(request(1, request_number="N" * 31), request(2, request_number="N" * 30 + "  ")),
        {("pass_request", 1, "request_number", 31)},
    ),
    "check_unique": (
        with_requests(request(1, request_number="same"), request(2, request_number="same"), request(3, request_number="Same")),
        {("pass_request", "request_number", "same", 1), ("pass_request", "request_number", "same", 2)},
    ),
    "check_foreign_keys": (with_requests(request(1, initiator_id=99)), {("pass_request", 1, "initiator_id", 99)}),
    "check_rejection_reason": (
        with_requests(request(3, rejection_reason="  "), request(1, request_id=6, current_status_id=4, rejection_reason="\t"), request(1, rejection_reason=None)),
        {(3, REQUESTS[2][1], "  ")},
    ),
    "illegal_transitions": (
        {"request_status_history": [*HISTORY, (14, 1, 1, 5, 3, None, LOG_AT), (15, 1, None, 1, 1, None, LOG_AT)]},
        {(14, 1, 1, 5)},
    ),
    "unauthorized_transitions": (
        {"request_status_history": [*HISTORY, (14, 1, 1, 2, 1, None, LOG_AT), (15, 1, 1, 5, 1, None, LOG_AT)]},
        {(14, 1, 1, 1, 1, 2)},
    ),
    "status_drift": (
        with_requests(request(1, current_status_id=2), request(1, request_id=6, request_number="new")),
        {(1, REQUESTS[0][1], "MISMATCH", 2, 1), (6, "new", "NO_HISTORY", 1, None)},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_a_check_finds_only_the_planted_violation(spark, name):
    changes, want = CASES[name]
    rows = [tuple(r) for r in getattr(checks, name)(sample_tables(spark, **changes)).collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_an_edit_counts_only_after_completion(spark):
    done = HISTORY[-1][-1]
    later = request(4, updated_at=done + dt.timedelta(microseconds=1))
    find = lambda **changes: [r.request_id for r in checks.edits_after_completion(sample_tables(spark, **changes)).collect()]
    assert find() == [] and find(**with_requests(later)) == [4]
