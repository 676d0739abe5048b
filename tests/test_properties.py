"""Properties: results do not depend on partitioning, and applying commands to
clean tables keeps them clean."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from passflow.operators import analytics, checks, reports, workflow
from passflow.sources.tables import Tables
from tests.compare import rows_of_spark, same_multiset
from tests.conftest import tables_at
from tests.sample import sample_tables
from tests.test_transitions import commands, sequential_fold

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

JOBS = [
    reports.count_by_initiator,
    reports.latest_status_vs_current,
    reports.stage_timeline,
    analytics.approver_workload,
    analytics.actor_work_sessions,
    analytics.request_paths,
    checks.check_unique,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_results_do_not_depend_on_partitioning(spark, job):
    t = Tables.at(spark, tables_at("odd"))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of_spark(job(t))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of_spark(job(t))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert same_multiset(one, many)


NUMBERS = ["REQ-2025-0000000731", "REQ-2025-0000000732", "REQ-2025-0000000733", "REQ-2025-0000000734", "REQ-2025-0000000799"]
CODES = ["CREATED", "IN_REVIEW", "APPROVED", "REJECTED", "COMPLETED", "CANCELLED", "ISSUED"]
ACTORS = [f"user{n}@example.com" for n in range(1, 5)] + ["ghost@example.com"]
REASONS = [None, "", "   ", "\t", "No escort"]

# Made-up command sequences against the four-request sample.
command_lists = st.lists(
    st.tuples(st.sampled_from(NUMBERS), st.sampled_from(CODES), st.sampled_from(ACTORS), st.none(), st.sampled_from(REASONS)),
    min_size=1,
    max_size=12,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(rows=command_lists)
def test_applied_commands_keep_clean_tables_clean(spark, rows):
    t = sample_tables(spark)
    cmds = commands(spark, rows)
    res = workflow.apply_transitions(t, cmds, NOW)
    got = {r.batch_seq: (r.outcome, r.status_after) for r in res.report.collect()}
    assert got == sequential_fold(t, cmds)
    after = t.replace(pass_request=res.requests, request_status_history=t.request_status_history.unionByName(res.history))
    assert checks.illegal_transitions(after).count() == 0
    assert checks.unauthorized_transitions(after).count() == 0
    assert checks.status_drift(after).count() == 0
    assert checks.check_rejection_reason(after).count() == 0
