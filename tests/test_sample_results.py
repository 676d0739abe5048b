"""Reports on the sample workflow, against results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from passflow.operators import analytics, checks, loads, reports, workflow
from tests.sample import HISTORY, REQUESTS, USERS, at, sample_tables

UTC = dt.timezone.utc


def utc(d: dt.datetime) -> dt.datetime:
    return d.astimezone(UTC).replace(tzinfo=None)


@pytest.fixture(scope="module")
def t(spark):
    return sample_tables(spark)


def test_request_list_is_newest_first(t):
    numbers = [r.request_number for r in reports.request_list(t).collect()]
    assert numbers == [f"REQ-2025-000000073{n}" for n in (5, 3, 2, 1, 4)]


def test_request_card_of_the_rejected_request(t):
    rows = reports.request_card(t, "REQ-2025-0000000733").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.pass_type_name, r.current_status_code, r.visitor_document, r.rejection_reason) == (
        "Visitor", "REJECTED", None, "Unreadable form"
    )


def test_request_history_oldest_first(t):
    rows = reports.request_history(t, "REQ-2025-0000000734").collect()
    assert [r.history_id for r in rows] == [1, 4, 7, 13]
    assert rows[0].from_status_code is None and rows[0].from_status_name is None
    assert rows[-1].changed_by == "User 3"


def test_count_by_status(t):
    rows = [tuple(r) for r in reports.count_by_status(t).collect()]
    assert rows == [("APPROVED", "Approved", 1), ("CANCELLED", "Cancelled", 1), ("COMPLETED", "Completed", 1), ("CREATED", "Created", 1), ("REJECTED", "Rejected", 1)]


def test_count_by_status_name(t):
    assert [tuple(r) for r in reports.count_by_status_name(t).collect()] == [
        ("Approved", 1), ("Cancelled", 1), ("Completed", 1), ("Created", 1), ("Rejected", 1)
    ]


def test_rejected_and_reasons(t):
    assert [r.request_id for r in reports.rejected_requests(t).collect()] == [3]
    assert [r.request_id for r in reports.rejection_reasons(t).collect()] == [3]


def test_requests_by_visit_date(t):
    assert [r.request_id for r in reports.requests_by_visit_date(t, dt.date(2025, 2, 21)).collect()] == [2]


def test_requests_by_initiator(t):
    assert [r.request_id for r in reports.requests_by_initiator(t, "user1@example.com").collect()] == [5, 3, 2, 1, 4]


def test_avg_processing_hours(t):
    # (0 + 1095 + 45 + 6150 + 100) minutes / 5 / 60 = 24.633...
    assert reports.avg_processing_hours(t).first().avg_processing_hours == 24.63


def test_avg_processing_hours_rounds_half_away_from_zero(spark):
    one = [REQUESTS[0][:10] + (at(4, 1, 9), at(4, 1, 9) + dt.timedelta(seconds=3618))]
    assert reports.avg_processing_hours(sample_tables(spark, pass_request=one)).first()[0] == 1.01
    half = [REQUESTS[0][:10] + (at(4, 1, 9), at(4, 1, 9) + dt.timedelta(seconds=18))]
    assert reports.avg_processing_hours(sample_tables(spark, pass_request=half)).first()[0] == 0.01
    back = [REQUESTS[0][:10] + (at(4, 1, 9), at(4, 1, 9) - dt.timedelta(seconds=18))]
    assert reports.avg_processing_hours(sample_tables(spark, pass_request=back)).first()[0] == -0.01


@pytest.mark.parametrize(("microseconds", "hours"), [(17_999_999, 0.0), (18_000_000, 0.01), (53_999_999, 0.01), (54_000_000, 0.02)])
def test_avg_processing_hours_is_exact_next_to_a_half(spark, microseconds, hours):
    one = [REQUESTS[0][:10] + (at(4, 1, 9), at(4, 1, 9) + dt.timedelta(microseconds=microseconds))]
    assert reports.avg_processing_hours(sample_tables(spark, pass_request=one)).first()[0] == hours


def test_avg_processing_hours_of_no_requests_is_one_null_row(spark):
    rows = reports.avg_processing_hours(sample_tables(spark, pass_request=[])).collect()
    assert len(rows) == 1 and rows[0][0] is None


def test_count_by_initiator_merges_shared_names(spark):
    users = USERS + [(5, "User 1", "other@example.com", 1, True, at(1, 1, 0))]
    requests = REQUESTS + [(6, "REQ-2025-0000000736", 2, 5, 1, "V", None, dt.date(2026, 4, 3), None, None, at(4, 1, 8), at(4, 1, 8))]
    rows = [tuple(r) for r in reports.count_by_initiator(sample_tables(spark, app_user=users, pass_request=requests)).collect()]
    assert rows == [("User 1", 6)]


def test_latest_status_vs_current(t):
    rows = reports.latest_status_vs_current(t).collect()
    assert [r.request_id for r in rows] == [1, 2, 3, 4, 5]
    assert all(r.current_status_in_request == r.latest_status_in_history for r in rows)
    by_id = {h[0]: utc(h[6]) for h in HISTORY}
    assert [r.latest_history_changed_at for r in rows] == [by_id[2], by_id[6], by_id[10], by_id[13], by_id[12]]


def test_latest_status_breaks_time_ties_by_history_id(spark):
    tied = HISTORY + [(14, 1, 1, 6, 1, "Tie", at(2, 10, 14))]
    rows = reports.latest_status_vs_current(sample_tables(spark, request_status_history=tied)).collect()
    assert rows[0].latest_status_in_history == "CANCELLED"


def test_unfinished_includes_rejected(t):
    assert sorted(r.request_id for r in reports.unfinished_requests(t).collect()) == [1, 2, 3]


def test_stage_timeline_next_change(t):
    rows = {r.history_id: r for r in reports.stage_timeline(t).collect()}
    assert {h for h, r in rows.items() if r.next_changed_at is None} == {2, 6, 10, 12, 13}
    assert rows[4].next_changed_at == utc(at(2, 11, 9, 30))


def test_preview_and_dictionary(t):
    assert [r.request_id for r in reports.preview_requests(t, 2).collect()] == [1, 2]
    assert len(reports.status_dictionary(t).collect()) == 6


def test_history_feed_newest_first_ties_by_id(t):
    assert [r.history_id for r in reports.history_feed(t).collect()] == list(range(13, 0, -1))


def test_stage_durations_in_minutes(t):
    rows = analytics.stage_durations(t).collect()
    minutes = {r.history_id: None if r.seconds_in_status is None else r.seconds_in_status / 60 for r in rows}
    assert [minutes[i] for i in (2,)] == [None]
    assert [minutes[i] for i in (3, 5, 6)] == [90, 1005, None]
    assert [minutes[i] for i in (8, 9, 10)] == [15, 30, None]
    assert [minutes[i] for i in (1, 4, 7, 13)] == [1740, 1050, 3360, None]


def test_notifications_go_to_the_initiator(t):
    rows = workflow.notification_outbox(t).collect()
    assert sorted(r.history_id for r in rows) == [6, 7, 10]
    assert {r.initiator_email for r in rows} == {"user1@example.com"}
    assert {r.outcome for r in rows} == {"APPROVED", "REJECTED"}


def test_clean_sample_has_no_violations(t):
    for name, df in checks.quality_details(t).items():
        assert df.count() == 0, name


def test_delete_cascade_of_one_request(t):
    res = loads.delete_requests_cascade(t, t.pass_request.where(F.col("request_id") == 4))
    assert res.requests.count() == 4
    assert res.history.count() == 9


def test_request_paths(t):
    rows = {r.request_id: r for r in analytics.request_paths(t).collect()}
    assert rows[4].path == "CREATED>IN_REVIEW>APPROVED>COMPLETED"
    assert (rows[4].steps, rows[4].breaks) == (4, 0)


def test_request_paths_count_chain_breaks(spark):
    broken = [h for h in HISTORY if h[0] != 7] + [(14, 1, 3, 6, 1, "Wrong from", at(2, 10, 14, 5))]
    rows = {r.request_id: r for r in analytics.request_paths(sample_tables(spark, request_status_history=broken)).collect()}
    assert rows[4].breaks == 1
    assert rows[1].breaks == 1
