"""Analytical jobs: backlog, throughput, decision times, sessions, risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from passflow.operators import analytics, near_requests, risk
from passflow.session import use_utc
from passflow.sources.tables import Tables

# Standing parameters: the reporting span of the backlog and the instant of the
# year-end status snapshot.
BACKLOG_FIRST_DAY = dt.date(2024, 1, 1)
BACKLOG_LAST_DAY = dt.date(2026, 7, 31)
YEAR_END = dt.datetime(2025, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
# Service-level limits in hours per status, and the instant of the SLA report.
SLA_LIMIT_HOURS = {"CREATED": 24, "IN_REVIEW": 48, "APPROVED": 168}
SLA_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables.at(spark, root)


def backlog_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Requests open at the end of each day from 2024-01-01 to 2026-07-31, from the status log."""
    return analytics.backlog_by_day(_tables(spark, root), BACKLOG_FIRST_DAY, BACKLOG_LAST_DAY)


def status_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each request's status at the end of 2025, rebuilt from its log."""
    return analytics.status_as_of(_tables(spark, root), YEAR_END)


def monthly_kpi_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Request counts by creation month > pass type > status, with subtotals."""
    return analytics.monthly_kpi_rollup(_tables(spark, root))


def approver_workload(spark: SparkSession, root: str) -> DataFrame:
    """Review, approval and rejection steps per acting user and month."""
    return analytics.approver_workload(_tables(spark, root))


def decision_outcome_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Approval rate of decided requests per pass type and creation month."""
    return analytics.decision_outcome_by_type(_tables(spark, root))


def time_to_decision(spark: SparkSession, root: str) -> DataFrame:
    """Hours from creation to the first approval or rejection in the log."""
    return analytics.time_to_decision(_tables(spark, root))


def duplicate_visit_requests(spark: SparkSession, root: str) -> DataFrame:
    """Visitors with several requests for one visit date, names normalised."""
    return analytics.duplicate_visit_requests(_tables(spark, root))


def top_visitors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent visitors by request count (ties by key)."""
    return analytics.top_visitors(_tables(spark, root), 20)


def peak_visit_days(spark: SparkSession, root: str) -> DataFrame:
    """The 10 visit dates with most requests not cancelled."""
    return analytics.peak_visit_days(_tables(spark, root), 10)


def inactive_actor_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status changes made by users who are now inactive."""
    return analytics.inactive_actor_transitions(_tables(spark, root))


def email_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """User accounts whose emails differ only in case or surrounding white space."""
    return analytics.email_case_collisions(_tables(spark, root))


def weekly_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Requests created, decided and completed per Monday-based UTC week."""
    return analytics.weekly_throughput(_tables(spark, root))


def approx_decision_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of hours to first decision per pass type."""
    return analytics.approx_decision_time_quantiles(_tables(spark, root))


def approx_distinct_visitors_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct visitors per visit month (HyperLogLog++ sketches)."""
    return analytics.approx_distinct_visitors_by_month(_tables(spark, root))


def approx_top_initiators(spark: SparkSession, root: str) -> DataFrame:
    """Initiators filing at least ``min_share`` of all requests."""
    return analytics.approx_top_initiators(_tables(spark, root))


def status_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Observed status-to-status moves and their share among moves out of a status."""
    return analytics.status_transition_matrix(_tables(spark, root))


def outcome_absorption_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Probability of ending in each terminal status, from each status."""
    return analytics.outcome_absorption_probabilities(_tables(spark, root))


def actor_work_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's status changes grouped into sessions split by long pauses."""
    return analytics.actor_work_sessions(_tables(spark, root))


def rework_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that entered one status at more than one distinct time."""
    return analytics.rework_requests(_tables(spark, root))


def rejection_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Requests still to be decided, scored by learned likelihood of rejection, riskiest first."""
    return risk.rejection_risk_scores(_tables(spark, root))


def request_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each logged request's path of statuses, its step count and its chain breaks."""
    return analytics.request_paths(_tables(spark, root))


def stage_durations(spark: SparkSession, root: str) -> DataFrame:
    """Seconds in each status entered, and since the request's first change."""
    return analytics.stage_durations(_tables(spark, root))


def sla_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Stages longer than their status time limit (CREATED 24 h, IN_REVIEW 48 h, APPROVED 168 h); an open stage runs to 2026-07-01."""
    return analytics.sla_breaches(_tables(spark, root), SLA_AS_OF, SLA_LIMIT_HOURS)


def sla_breach_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How likely each stage open on 2026-07-01 and within its time limit is to miss it."""
    return analytics.sla_breach_forecast(_tables(spark, root), SLA_AS_OF, SLA_LIMIT_HOURS)


def open_request_aging(spark: SparkSession, root: str) -> DataFrame:
    """Open requests with the hours spent in their current status on 2026-07-01."""
    return analytics.open_request_aging(_tables(spark, root), SLA_AS_OF)


def approver_decision_times(spark: SparkSession, root: str) -> DataFrame:
    """Per deciding user and month: decisions, and approximate median and p90"""
    return analytics.approver_decision_times(_tables(spark, root))


def stage_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per status: closed stages, and approximate p50, p90 and p99 hours spent in it."""
    return analytics.stage_duration_quantiles(_tables(spark, root))


def near_duplicate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of requests, registered or informal, whose visitor name and visit date nearly agree."""
    return near_requests.near_duplicate_requests(_tables(spark, root))
