"""Time-limit alerts: the same ones however the stream is cut, each once."""

import datetime as dt
import tempfile

from passflow.model import HISTORY_INTAKE, PASS_REQUEST, REQUEST_STATUS_HISTORY
from passflow.plans.analysis import SLA_LIMIT_HOURS
from passflow.plans.streams import stream_sla_alerts as whole_table
from passflow.sources.tables import Tables
from passflow.streaming.alerts import GROUPS, stream_sla_alerts
from passflow.streaming.sinks import intake_stream
from tests.compare import rows_of_spark, same_multiset
from tests.conftest import tables_at
from tests.sample import sample_tables
from tests.test_streams import land, run_in_two_sittings, thirds

START = dt.datetime(2026, 6, 1)


def at(hour):
    return (START + dt.timedelta(hours=hour)).replace(tzinfo=dt.timezone.utc)


def watched(t, stream, out):
    return stream_sla_alerts(t, stream, out, SLA_LIMIT_HOURS)


def test_alerts_do_not_depend_on_stops_and_batches(spark):
    root = tables_at("sf0.01")
    t = Tables.at(spark, root)
    found = rows_of_spark(run_in_two_sittings(spark, t, HISTORY_INTAKE, watched, thirds(t.history_intake)))
    assert found and same_multiset(found, rows_of_spark(whole_table(spark, root)))


def test_alerts_fall_due_without_a_further_row_of_their_request(spark):
    # Made-up changes: (number, status, hour of change, hour of arrival), one micro-batch per line.
    lines = [
        [("A", "CREATED", 0, 0), ("B", "CREATED", 0, 1), ("B", "CREATED", 0, 1), ("C", "CREATED", 0, 2), (None, "CREATED", 0, 2), ("D", "created", 0, 2)],
        [("B", "IN_REVIEW", 20, 23), ("C", "IN_REVIEW", 10, 25)],
        [("E", "COMPLETED", 26, 26), ("F", "CREATED", 1, 30), ("F", "IN_REVIEW", 2, 30)],
        [("B", "CREATED", 0, 60), ("G", "CREATED", 50, 60)],
        [("H", "CREATED", 100, 100)],
    ]
    landing, out = tempfile.mkdtemp(prefix="passflow-landing-"), tempfile.mkdtemp(prefix="passflow-alerts-")
    t = sample_tables(spark)
    requests = [(50, "G", 1, 1, 2, "Guest", None, dt.date(2026, 7, 1), None, None, at(50), at(50))]
    log = [(90, 50, 1, 2, 2, None, at(70))]
    t = t.replace(pass_request=spark.createDataFrame(requests, PASS_REQUEST.schema), request_status_history=spark.createDataFrame(log, REQUEST_STATUS_HISTORY.schema))
    seen = []
    for n, line in enumerate(lines):
        rows = [(10 * n + i, at(received), number, None, code, None, None, at(changed)) for i, (number, code, changed, received) in enumerate(line)]
        land(spark.createDataFrame(rows, HISTORY_INTAKE.schema), landing, "history_intake", [(at(-1), at(1000))])
        alerts = watched(t, intake_stream(spark, landing, HISTORY_INTAKE), out)
        hours = lambda when: int((when - START).total_seconds() // 3600)
        seen.append(sorted((r.request_number, r.status_code, hours(r.stage_start), hours(r.alert_at)) for r in alerts.collect()))
    a, c, b, cr = ("A", "CREATED", 0, 24), ("C", "CREATED", 0, 24), ("B", "IN_REVIEW", 20, 68), ("C", "IN_REVIEW", 10, 58)
    assert seen == [[], [a, c], [a, c], sorted([a, c, cr, ("F", "IN_REVIEW", 2, 50)]), sorted([a, c, cr, b, ("F", "IN_REVIEW", 2, 50)])]


def test_requests_are_watched_in_groups(spark):
    # Made-up changes: each request is created once, and half of them are overdue when the last one arrives.
    n = 3 * GROUPS
    landing, out = tempfile.mkdtemp(prefix="passflow-landing-"), tempfile.mkdtemp(prefix="passflow-alerts-")
    hour = lambda i: 48 * i / n
    rows = [(i, at(hour(i)), f"N{i}", None, "CREATED", None, None, at(hour(i))) for i in range(n)]
    land(spark.createDataFrame(rows, HISTORY_INTAKE.schema), landing, "history_intake", [(at(-1), at(1000))])
    alerts = watched(sample_tables(spark), intake_stream(spark, landing, HISTORY_INTAKE), out)
    assert {r.request_number for r in alerts.collect()} == {f"N{i}" for i in range(n) if hour(i) + 24 < hour(n - 1)}
    state = spark.read.format("statestore").load(f"{out}/checkpoints/alerts")
    assert 0 < state.count() <= GROUPS
