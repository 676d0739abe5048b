"""The forecast of missed time limits against a count over all pairs of stages."""

import datetime as dt
import random
import re
from collections import Counter

import pytest

from passflow.model import REQUEST_STATUS_HISTORY
from passflow.operators.analytics import sla_breach_forecast
from tests.sample import sample_tables

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
LIMITS = {"CREATED": 24, "IN_REVIEW": 48}


@pytest.mark.parametrize("piece", [60_000_000, 7_200_000_000, 10**13])
def test_counts_equal_all_pairs_when_one_status_has_most_rows(spark, piece):
    # Made-up log: most requests wait in CREATED, many for exactly as long as others; every third is still open.
    rows, log, ended, running = random.Random(11), [], [], {}
    for request in range(400):
        status = 2 if request % 10 == 0 else 1
        lasted = dt.timedelta(minutes=rows.choice([0, 1, 30, 60, 1440, 1441, 2880, 3000, 9000]), microseconds=rows.choice([0, 0, 1]))
        start = AS_OF - lasted - (dt.timedelta() if request % 3 == 0 else dt.timedelta(days=3))
        log.append((2 * request, request, None, status, 1, None, start))
        if request % 3 == 0:
            running[2 * request] = (status, lasted)
        else:
            log.append((2 * request + 1, request, status, 6, 1, None, start + lasted))
            ended.append((status, lasted))
    t = sample_tables(spark).replace(request_status_history=spark.createDataFrame(log, REQUEST_STATUS_HISTORY.schema))
    limits = {1: dt.timedelta(hours=24), 2: dt.timedelta(hours=48)}
    expected = {}
    for history_id, (status, age) in running.items():
        if age <= limits[status]:
            longer = [lasted for s, lasted in ended if s == status and lasted > age]
            missed = sum(lasted > limits[status] for lasted in longer)
            expected[history_id] = (len(longer), missed / len(longer) if longer else None)
    found = {r.history_id: (r.comparable_stages, r.breach_share) for r in sla_breach_forecast(t, AS_OF, LIMITS, piece).collect()}
    assert found == expected


def test_stages_count_once_for_each_row_of_their_status(spark):
    # Made-up log: stages of one and three hours have ended, and one has been open for two.
    hours = lambda n: AS_OF - dt.timedelta(hours=n)
    log = [(1, 1, None, 1, 1, None, hours(90)), (2, 1, 1, 6, 1, None, hours(89)), (3, 2, None, 1, 1, None, hours(90)), (4, 2, 1, 6, 1, None, hours(87)), (5, 3, None, 1, 1, None, hours(2))]
    t = sample_tables(spark).replace(request_status_history=spark.createDataFrame(log, REQUEST_STATUS_HISTORY.schema))
    twice = t.replace(status=t.status.unionByName(t.status))
    for tables, rows in ((t, 1), (twice, 2)):
        found = Counter((r.history_id, r.hours_left, r.comparable_stages, r.breach_share) for r in sla_breach_forecast(tables, AS_OF, LIMITS).collect())
        assert found == {(5, 22.0, rows, 0.0): rows}


def test_lengths_of_stages_are_sent_once(spark):
    plan = sla_breach_forecast(sample_tables(spark), AS_OF, LIMITS)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*lasted#", plan)) == 1
