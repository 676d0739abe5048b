"""Edge cases of the workflow rules, on the four-request sample."""

import datetime as dt

from passflow.model import REQUEST_EDIT, REQUEST_INTAKE, USER_INTAKE
from passflow.operators import checks, loads
from tests.sample import REQUESTS, USERS, at, sample_tables

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def intake(spark, rows):
    # Made-up intake requests; every row gets its own batch_seq.
    stamp = at(6, 30, 12)
    full = [
        (i + 1, stamp, number, "Visitor", "user1@example.com", status, name, None, dt.date(2026, 7, 3), None, reason, stamp, stamp)
        for i, (number, status, name, reason) in enumerate(rows)
    ]
    return spark.createDataFrame(full, REQUEST_INTAKE.schema)


def test_character_limits_count_letters_not_bytes(spark):
    t = sample_tables(spark)
    batch = intake(
        spark,
        [
            ("REQ-N-1", "CREATED", "Ж" * 150, None),
            ("REQ-N-2", "CREATED", "Ж" * 151, None),
            ("REQ-N-3", "CREATED", "", None),
            ("REQ-N-4", "CREATED", "Ж" * 150 + "  ", None),
        ],
    )
    rules = {(r.batch_seq, r.rule, r.column_name) for r in checks.validate_request_batch(t, batch).collect()}
    assert rules == {(2, "LENGTH", "visitor_full_name")}
    inserted = {r.request_number for r in loads.load_requests(t, batch).inserted.collect()}
    assert inserted == {"REQ-N-1", "REQ-N-3", "REQ-N-4"}


def test_rejection_reason_blank_refused_tab_accepted(spark):
    t = sample_tables(spark)
    batch = intake(
        spark,
        [("REQ-R-1", "REJECTED", "V", None), ("REQ-R-2", "REJECTED", "V", "  "), ("REQ-R-3", "REJECTED", "V", "\t"), ("REQ-R-4", "APPROVED", "V", "")],
    )
    refused = {r.batch_seq for r in checks.validate_request_batch(t, batch).collect() if r.rule == "REJECTION_REASON"}
    assert refused == {1, 2}


def test_known_email_skipped_upper_case_variant_inserted(spark):
    # Made-up users: a known email under a new name, and its upper-case form.
    t = sample_tables(spark)
    stamp = at(6, 30, 12)
    batch = spark.createDataFrame(
        [(1, stamp, "Someone Else", "user2@example.com", "Approver"), (2, stamp, "Loud", "USER2@EXAMPLE.COM", "Approver")],
        USER_INTAKE.schema,
    )
    assert [r.email for r in loads.load_users(t, batch, NOW).inserted.collect()] == ["USER2@EXAMPLE.COM"]


def test_edit_that_changes_nothing_still_moves_updated_at(spark):
    t = sample_tables(spark)
    r = REQUESTS[1]
    edits = spark.createDataFrame([(1, at(6, 1, 9), r[0], r[5], r[6], r[7], r[8])], REQUEST_EDIT.schema)
    row = {x.request_id: x for x in loads.update_requests(t, edits, NOW).table.collect()}[r[0]]
    assert row.updated_at == NOW.replace(tzinfo=None)
    assert (row.visitor_full_name, row.visitor_document, row.comment) == (r[5], r[6], r[8])


def test_edits_of_completed_and_unknown_requests_are_refused(spark):
    t = sample_tables(spark)
    edits = spark.createDataFrame(
        [(1, at(6, 1, 9), 4, "New", None, dt.date(2026, 7, 9), None), (2, at(6, 1, 9), 77, "New", None, dt.date(2026, 7, 9), None)],
        REQUEST_EDIT.schema,
    )
    res = loads.update_requests(t, edits, NOW)
    assert {(r.batch_seq, r.reason) for r in res.refused.collect()} == {(1, "COMPLETED"), (2, "UNKNOWN_REQUEST")}
    unchanged = {x.request_id: x for x in res.table.collect()}[4]
    assert unchanged.visitor_full_name == "Visitor 4"


def test_user_still_referenced_cannot_be_deleted(spark):
    users = [u[:4] + (False,) + u[5:] if u[0] in (1, 4) else u for u in USERS]
    t = sample_tables(spark, app_user=users)
    report = {r.user_id: (r.deleted, r.blocked_by) for r in loads.delete_restrict(t).report.collect()}
    assert report == {1: (False, "pass_request,request_status_history"), 4: (True, None)}
