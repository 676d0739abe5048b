"""Streaming jobs give their batch twin's result, across restarts and replays."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from passflow.model import HISTORY_INTAKE, PASS_REQUEST, REQUEST_INTAKE
from passflow.operators import checks, loads
from passflow.sources.keyed import merge_rows
from passflow.sources.tables import Tables
from passflow.sources.versions import Version
from passflow.streaming import intake
from passflow.streaming.sinks import EpochSink, intake_stream
from tests.compare import rows_of_spark, same_multiset
from tests.conftest import tables_at

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def t(spark):
    return Tables.at(spark, tables_at(FOLDER))


def land(df, landing: str, name: str, parts: list) -> None:
    """Append slices of an intake table (by arrival time) as new landed files."""
    for lo, hi in parts:
        df.where((F.col("received_at") >= lo) & (F.col("received_at") < hi)).coalesce(1).write.mode("append").parquet(
            f"{landing}/{name}.parquet"
        )


def thirds(df):
    """Three slices of arrival time, in arrival order."""
    times = sorted(r[0] for r in df.select("received_at").collect())
    a, b = times[len(times) // 3], times[2 * len(times) // 3]
    end = times[-1] + dt.timedelta(seconds=1)
    return [(times[0], a), (a, b), (b, end)]


def run_in_two_sittings(spark, t, spec, operator, parts, with_tables=True):
    """Land the first part and run; land the rest and run again on the same output."""
    landing = tempfile.mkdtemp(prefix="passflow-landing-")
    out = tempfile.mkdtemp(prefix="passflow-stream-")
    source = t.frame(spec.name)
    land(source, landing, spec.name, parts[:1])
    args = (t,) if with_tables else ()
    operator(*args, intake_stream(spark, landing, spec), out)
    land(source, landing, spec.name, parts[1:])
    return operator(*args, intake_stream(spark, landing, spec), out)


def without(df, col):
    return df.drop(col)


def test_validation_stream_equals_batch_check(spark, t):
    got = run_in_two_sittings(spark, t, REQUEST_INTAKE, intake.stream_validate_requests, thirds(t.request_intake))
    violations = checks.validate_request_batch(t, t.request_intake)
    rules = {r.batch_seq: sorted({x for x in r.rules}) for r in violations.groupBy("batch_seq").agg(F.collect_set("rule").alias("rules")).collect()}
    every = {r.batch_seq for r in t.request_intake.select("batch_seq").distinct().collect()}
    rows = got.collect()
    assert len(rows) == len(every)
    for r in rows:
        assert r.rules == rules.get(r.batch_seq, [])
        assert r.accepted == (r.batch_seq not in rules)


@pytest.mark.parametrize("arrival", [list, reversed])
def test_load_stream_equals_batch_load(spark, t, arrival):
    got = run_in_two_sittings(spark, t, REQUEST_INTAKE, intake.stream_load_requests, list(arrival(thirds(t.request_intake))))
    want = loads.load_requests(t, t.request_intake).inserted
    assert same_multiset(rows_of_spark(without(got, "request_id")), rows_of_spark(without(want, "request_id")))
    ids = [r.request_id for r in got.collect()]
    assert len(set(ids)) == len(ids)
    assert min(ids) > t.pass_request.agg(F.max("request_id")).first()[0]


@pytest.mark.parametrize("arrival", [list, reversed])
def test_append_stream_equals_batch_append(spark, t, arrival):
    got = run_in_two_sittings(spark, t, HISTORY_INTAKE, intake.stream_append_history, list(arrival(thirds(t.history_intake))))
    want = loads.append_history(t, t.history_intake).inserted
    assert same_multiset(rows_of_spark(without(got, "history_id")), rows_of_spark(without(want, "history_id")))
    ids = [r.history_id for r in got.collect()]
    assert len(set(ids)) == len(ids)
    assert min(ids) > t.request_status_history.agg(F.max("history_id")).first()[0]


def test_dedup_stream_keeps_one_row_per_key(spark, t):
    got = run_in_two_sittings(spark, t, HISTORY_INTAKE, intake.stream_dedup_history, thirds(t.history_intake), with_tables=False)
    key = ["request_number", "to_status_code", "changed_at"]
    rows = rows_of_spark(got.select(*key))
    want = rows_of_spark(t.history_intake.select(*key).distinct())
    assert same_multiset(rows, want)
    assert got.subtract(t.history_intake).count() == 0


def test_current_status_ignores_arrival_order(spark, t):
    parts = list(reversed(thirds(t.history_intake)))
    got = run_in_two_sittings(spark, t, HISTORY_INTAKE, intake.stream_current_status, parts, with_tables=False)
    latest = t.history_intake.groupBy("request_number").agg(F.max(F.struct("changed_at", "batch_seq", "to_status_code")).alias("m"))
    want = latest.select("request_number", F.col("m.to_status_code"), F.col("m.changed_at"))
    assert same_multiset(rows_of_spark(got), rows_of_spark(want))


def test_hourly_counts_count_copies_once(spark, t):
    got = run_in_two_sittings(spark, t, HISTORY_INTAKE, intake.stream_transition_counts_hourly, thirds(t.history_intake), with_tables=False)
    once = t.history_intake.dropDuplicates(["batch_seq"])
    want = once.groupBy(F.window("changed_at", "1 hour").start.alias("w"), "to_status_code").count()
    assert same_multiset(rows_of_spark(got), rows_of_spark(want))


def test_outbox_stream_sends_each_notice_once(spark, t):
    got = run_in_two_sittings(spark, t, HISTORY_INTAKE, intake.stream_notification_outbox, thirds(t.history_intake))
    keys = rows_of_spark(got.select("request_id", "outcome", "changed_at"))
    assert len(keys) == len(set(keys))
    decisions = (
        t.history_intake.where(F.col("to_status_code").isin("APPROVED", "REJECTED"))
        .select("request_number", "to_status_code", "changed_at")
        .distinct()
        .join(t.pass_request.select("request_id", "request_number", "initiator_id"), "request_number")
        .join(t.app_user.select(F.col("user_id").alias("initiator_id")), "initiator_id")
    )
    assert len(keys) == decisions.count()


def test_the_smaller_batch_seq_wins_when_it_arrives_later(spark, t):
    # Made-up requests with one new number: the second in the batch arrives first.
    row = t.request_intake.where("request_number is not null").join(loads.load_requests(t, t.request_intake).inserted.select("request_number"), "request_number", "left_semi").first()
    first, second = ({**row.asDict(), "request_number": "ONE-NUMBER", "batch_seq": n, "comment": f"row {n}"} for n in (1, 2))
    landing, out = tempfile.mkdtemp(prefix="passflow-landing-"), tempfile.mkdtemp(prefix="passflow-stream-")
    for arriving in (second, first, second):
        spark.createDataFrame([arriving], REQUEST_INTAKE.schema).write.mode("append").parquet(f"{landing}/request_intake.parquet")
        got = intake.stream_load_requests(t, intake_stream(spark, landing, REQUEST_INTAKE), out).collect()
        assert len(got) == 1
    assert got[0].comment == "row 1"
    table = Version.newest(spark, f"{out}/tables").read(PASS_REQUEST)
    assert table.count() == t.pass_request.count() + 1


def test_merging_touches_only_the_buckets_of_its_keys(spark):
    spec = intake.CURRENT_STATUS
    rows = lambda numbers, seq: spark.createDataFrame([(n, dt.datetime(2026, 1, 1), seq, "CREATED") for n in numbers], spec.schema)
    merge = lambda version, new: merge_rows(version, spec, new, ["request_number"], ["latest_changed_at", "latest_batch_seq"], F.max)
    all_keys = [*map(str, range(500)), None]
    first = merge(Version(spark, tempfile.mkdtemp(prefix="passflow-keyed-")), rows(all_keys, 1))
    second = merge(first, rows(["7"], 2))
    assert len(set(second.parts) - set(first.parts)) == 1 and len(second.parts) == len(first.parts)
    third = merge(second, rows(["7", None], 1))
    assert {r.request_number: r.latest_batch_seq for r in third.read(spec).collect()} == {k: 2 if k == "7" else 1 for k in all_keys}
    assert third.read(spec).count() == 501 and merge(third, rows([], 1)) == third


def test_replayed_epoch_counts_once(spark):
    out = tempfile.mkdtemp(prefix="passflow-epochs-")
    sink = EpochSink(out, HISTORY_INTAKE.schema)
    rows = spark.createDataFrame([(1, None, "REQ-1", None, "CREATED", "a@example.com", None, None)], HISTORY_INTAKE.schema)
    sink.write(rows, 0)
    sink.write(rows, 0)
    sink.write(rows, 1)
    assert sink.read(spark).count() == 2
