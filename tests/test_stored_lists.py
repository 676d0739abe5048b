"""Initiators' lists, the change log and the outbox of notices."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from passflow.functions.ordering import with_position
from passflow.model import REQUEST_EDIT, REQUEST_STATUS_HISTORY
from passflow.operators import notices
from passflow.operators.change_log import edit_entries
from passflow.operators.initiator_lists import initiator_request_lists
from passflow.sources import layout
from passflow.sources.tables import Tables
from passflow.sources.versions import Version
from tests.compare import rows_of_spark
from tests.conftest import tables_at
from tests.sample import HISTORY, sample_tables

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
LONG_AGO = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def test_positions_of_a_hot_key_have_no_gaps(spark):
    df = spark.range(1000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 7).alias("k"), (F.col("id") * 37 % 500).alias("v"), "id")
    rows = with_position(df, ["k"], ["v", "id"], F.floor(F.col("v") / 9), "place").collect()
    for key in range(7):
        own = sorted((r for r in rows if r.k == key), key=lambda r: (r.v, r.id))
        assert [r.place for r in own] == list(range(1, len(own) + 1))


def test_one_list_opens_without_the_others(spark):
    t = Tables.at(spark, tables_at("sf0.01"))
    path = tempfile.mkdtemp(prefix="passflow-lists-") + "/lists"
    lists = layout.write_initiator_lists(initiator_request_lists(t), path)
    desk = layout.initiator_list(spark, path, 1)
    plan = desk._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(initiator_bucket" in plan and "EqualTo(initiator_id,1)" in plan
    rows = desk.collect()
    assert [r.list_position for r in rows] == list(range(1, t.pass_request.where("initiator_id = 1").count() + 1))
    assert sorted(map(tuple, rows)) == sorted(map(tuple, lists.where("initiator_id = 1").collect()))


def test_each_edit_starts_from_what_the_last_one_left(spark):
    # Made-up edits, not in order; request 4 is completed and 99 unknown.
    day, at = dt.date(2025, 2, 20), lambda n: dt.datetime(2026, 6, n, tzinfo=dt.timezone.utc)
    edits = [
        (9000, at(3), 1, None, "Doc 1", day, "Note 1"), (2, at(1), 1, "New name", "Doc 1", day, "Note 1"), (3, at(2), 1, "New name", "Doc 1", dt.date(2025, 3, 1), None),
        (4, at(2), 4, "X", None, day, None), (5, at(2), 99, "X", None, day, None), (6, at(2), 2, "Visitor 2", "Doc 2", dt.date(2025, 2, 21), "Note 2"),
    ]
    found = edit_entries(sample_tables(spark), spark.createDataFrame(edits, REQUEST_EDIT.schema))
    assert sorted((r.source_id, r.field, r.old_value, r.new_value) for r in found.collect()) == [
        (2, "visitor_full_name", "Visitor 1", "New name"),
        (3, "comment", "Note 1", None),
        (3, "visit_date", "2025-02-20", "2025-03-01"),
        (9000, "comment", None, "Note 1"),
        (9000, "visit_date", "2025-03-01", "2025-02-20"),
        (9000, "visitor_full_name", "New name", None),
    ]


def handed_over(spark, stored):
    return Counter(r.notice_id for r in spark.read.parquet(f"{stored.root}/handoff").collect())


def test_notices_go_out_once(spark, monkeypatch):
    t = sample_tables(spark)
    stored = notices.queue_notices(Version(spark, tempfile.mkdtemp(prefix="passflow-notices-")), t)
    assert {(r.notice_type, r.recipient, r.channel, r.sending_status) for r in notices.outbox(stored, LONG_AGO).collect()} == {
        ("APPROVED", "user1@example.com", "EMAIL", "PENDING"), ("REJECTED", "user1@example.com", "EMAIL", "PENDING"),
    }
    # The run stops after the notices left and before that is recorded.
    with monkeypatch.context() as stop:
        stop.setattr(Version, "publish", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            notices.send_pending(stored, LONG_AGO, NOW)
    assert len(handed_over(spark, stored)) == 3
    seen = Version.newest(spark, stored.root)
    assert {r.sending_status for r in notices.outbox(seen, LONG_AGO).collect()} == {"PENDING"}
    sent = notices.send_pending(seen, LONG_AGO, NOW)
    # A repeated log row of a decision and one new decision.
    log = [*HISTORY, (90, *HISTORY[5][1:]), (91, 1, 2, 4, 2, None, NOW)]
    again = notices.queue_notices(sent, t.replace(request_status_history=spark.createDataFrame(log, REQUEST_STATUS_HISTORY.schema)))
    last = notices.send_pending(again, LONG_AGO, NOW + dt.timedelta(days=1))
    last = notices.send_pending(last, LONG_AGO, NOW + dt.timedelta(days=2))
    assert set(handed_over(spark, stored).values()) == {1} and len(handed_over(spark, stored)) == 4
    assert Counter(r.sent_at.day for r in notices.outbox(last, LONG_AGO).collect()) == {1: 3, 2: 1}


def test_old_decisions_are_no_news(spark):
    stored = notices.queue_notices(Version(spark, tempfile.mkdtemp(prefix="passflow-notices-")), sample_tables(spark))
    sent = notices.send_pending(stored, NOW, NOW)
    assert {r[-2:] for r in rows_of_spark(notices.outbox(sent, NOW))} == {("EXPIRED", None)}
