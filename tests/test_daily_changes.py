"""Edits by month, and the daily run over all waiting batches."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from passflow.model import APP_USER, HISTORY_INTAKE, PASS_REQUEST, REQUEST_EDIT, REQUEST_INTAKE, REQUEST_STATUS_HISTORY, STATUS_COMMAND, USER_INTAKE
from passflow.operators import daily_run, loads, month_edits
from passflow.sources.tables import Tables
from passflow.sources.versions import Version
from tests.compare import rows_of_spark, same_multiset
from tests.conftest import tables_at
from tests.sample import sample_tables

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
STAMP = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_edited_months_equal_the_whole_table_edited(spark, folder):
    t = Tables.at(spark, tables_at(folder))
    stored = month_edits.store_by_month(Version(spark, tempfile.mkdtemp(prefix="passflow-months-")), t.pass_request).publish()
    result = month_edits.edit_months(stored, t, t.request_edit, NOW)
    assert same_multiset(rows_of_spark(Version.newest(spark, stored.root).read(PASS_REQUEST)), rows_of_spark(t.pass_request))
    expected = loads.update_requests(t, t.request_edit, NOW)
    assert same_multiset(rows_of_spark(result.version.publish().read(PASS_REQUEST)), rows_of_spark(expected.table))
    assert same_multiset(rows_of_spark(result.refused), rows_of_spark(expected.refused))


def test_only_touched_months_are_rewritten(spark):
    # Made-up edits: one moves a request to a month that is new, one names a completed request, one an unknown one.
    t = sample_tables(spark)
    day = dt.date(2025, 5, 1)
    edits = spark.createDataFrame(
        [(1, STAMP, 1, "Visitor 1", "Doc 1", day, None), (2, STAMP, 4, "New", None, day, None), (3, STAMP, 99, "New", None, day, None)],
        REQUEST_EDIT.schema,
    )
    later = t.pass_request.withColumn("visit_date", F.when(F.col("request_id") == 2, F.lit(dt.date(2025, 3, 1))).otherwise(F.col("visit_date")))
    stored = month_edits.store_by_month(Version(spark, tempfile.mkdtemp(prefix="passflow-months-")), later)
    result = month_edits.edit_months(stored, t, edits, NOW)
    assert {tuple(r) for r in result.report.collect()} == {
        ("2025-02", 4, 3, 0, True), ("2025-03", 1, 1, 0, False), ("2025-05", 0, 1, 1, True),
    }
    paths = lambda version: {p.part_key: p.path for p in version.parts}
    assert paths(result.version)["2025-03"] == paths(stored)["2025-03"] and os.path.isdir(paths(stored)["2025-03"])
    assert paths(result.version)["2025-02"] != paths(stored)["2025-02"]
    assert {(r.request_id, r.reason) for r in result.refused.collect()} == {(4, "COMPLETED"), (99, "UNKNOWN_REQUEST")}
    nothing = month_edits.edit_months(stored, t, edits.where("request_id = 99"), NOW)
    assert nothing.version == stored and not any(r.rewritten for r in nothing.report.collect())


def waiting(spark, commands):
    """Made-up batches around the sample: a new user files a request, which is reviewed in the log and approved by command."""
    number, day = "REQ-2026-0000000900", dt.date(2026, 7, 9)
    batches = {
        "user_intake": ([(1, STAMP, "New Person", "new@example.com", "Initiator")], USER_INTAKE),
        "request_intake": ([(1, STAMP, number, "Visitor", "new@example.com", "CREATED", "Guest", None, day, None, None, STAMP, STAMP)], REQUEST_INTAKE),
        "history_intake": ([(1, STAMP, number, "CREATED", "IN_REVIEW", "user2@example.com", None, STAMP)], HISTORY_INTAKE),
        "status_command": ([(i + 1, STAMP, number, code, email, None, None) for i, (code, email) in enumerate(commands)], STATUS_COMMAND),
        "request_edit": ([(1, STAMP, 1, "Edited", None, day, None), (2, STAMP, 20, "Stray edit", None, day, None)], REQUEST_EDIT),
    }
    return sample_tables(spark).replace(**{name: spark.createDataFrame(rows, spec.schema) for name, (rows, spec) in batches.items()})


def stored_sample(spark, t):
    version = Version(spark, tempfile.mkdtemp(prefix="passflow-daily-"))
    for spec in (APP_USER, PASS_REQUEST, REQUEST_STATUS_HISTORY):
        version = version.appended(spec, t.frame(spec.name))
    return version.publish()


def test_a_new_request_is_reviewed_and_approved_in_one_run(spark):
    t = waiting(spark, [("APPROVED", "user2@example.com"), ("COMPLETED", "user2@example.com")])
    kept = {}
    version = daily_run.process_waiting(stored_sample(spark, t), t, NOW, lambda name, rows: kept.setdefault(name, rows.checkpoint())).publish()
    rows = {r.request_number[-3:]: r for r in daily_run.delivered_requests(version.tables(t)).collect()}
    assert len(rows) == 6 and rows["731"].visitor_full_name == "Edited"
    assert (rows["900"].initiator_email, rows["900"].current_status_id, rows["900"].visitor_full_name) == ("new@example.com", 3, "Guest")
    new = version.read(PASS_REQUEST).where("request_number like '%900'").first()
    assert new.request_id > 20
    log = version.read(REQUEST_STATUS_HISTORY).where(F.col("request_id") == new.request_id).orderBy("changed_at")
    assert [(r.from_status_id, r.to_status_id) for r in log.collect()] == [(1, 2), (2, 3)]
    assert [r.outcome for r in kept["command_report"].orderBy("batch_seq").collect()] == ["ACCEPTED", "WRONG_ROLE"]
    assert [(r.request_id, r.reason) for r in kept["refused_edits"].collect()] == [(20, "UNKNOWN_REQUEST")]


def test_a_failed_step_leaves_all_tables_as_they_were(spark):
    t = waiting(spark, [])
    stored = stored_sample(spark, t)
    broken = t.replace(request_edit=t.request_edit.withColumn("comment", F.raise_error(F.lit("disk full")).cast("string")))
    with pytest.raises(Exception, match="disk full"):
        daily_run.process_waiting(stored, broken, NOW, lambda name, rows: rows.checkpoint()).publish()
    seen = Version.newest(spark, stored.root)
    assert seen.number == 1 and {seen.read(s).count() for s in (APP_USER, PASS_REQUEST, REQUEST_STATUS_HISTORY)} == {4, 5, 13}
