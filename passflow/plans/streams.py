"""Streaming jobs: each consumes everything that has landed under the root's
intake tables, then returns the result read back from its sinks.

A job's checkpoints and sinks live in a new folder under the shared
checkpoint folder; to keep a stream running across restarts, call the
operators in :mod:`passflow.streaming.intake` with a fixed ``out`` folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passflow.model import HISTORY_INTAKE, REQUEST_INTAKE
from passflow.plans.analysis import SLA_LIMIT_HOURS
from passflow.session import new_work_folder, use_utc
from passflow.sources.tables import Tables
from passflow.streaming import alerts, intake
from passflow.streaming.sinks import intake_stream


def _setup(spark: SparkSession, root: str, job: str) -> tuple[Tables, str]:
    use_utc(spark)
    return Tables.at(spark, root), new_work_folder(spark, job)


def stream_validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Split arriving requests into staged rows and a quarantine of violations."""
    t, out = _setup(spark, root, "stream_validate_requests")
    return intake.stream_validate_requests(t, intake_stream(spark, root, REQUEST_INTAKE), out)


def stream_load_requests(spark: SparkSession, root: str) -> DataFrame:
    """Insert arriving requests whose number is new, per micro-batch."""
    t, out = _setup(spark, root, "stream_load_requests")
    return intake.stream_load_requests(t, intake_stream(spark, root, REQUEST_INTAKE), out)


def stream_append_history(spark: SparkSession, root: str) -> DataFrame:
    """Append arriving transitions new on (request, target status, time), per micro-batch."""
    t, out = _setup(spark, root, "stream_append_history")
    return intake.stream_append_history(t, intake_stream(spark, root, HISTORY_INTAKE), out)


def stream_dedup_history(spark: SparkSession, root: str) -> DataFrame:
    """Drop repeated transitions (request number, target status, time)."""
    _, out = _setup(spark, root, "stream_dedup_history")
    return intake.stream_dedup_history(intake_stream(spark, root, HISTORY_INTAKE), out)


def stream_current_status(spark: SparkSession, root: str) -> DataFrame:
    """Each request number's latest reported status, in any arrival order."""
    _, out = _setup(spark, root, "stream_current_status")
    return intake.stream_current_status(intake_stream(spark, root, HISTORY_INTAKE), out)


def stream_transition_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Changes per UTC hour of change time and target status, copies counted once."""
    _, out = _setup(spark, root, "stream_transition_counts_hourly")
    return intake.stream_transition_counts_hourly(intake_stream(spark, root, HISTORY_INTAKE), out)


def stream_notification_outbox(spark: SparkSession, root: str) -> DataFrame:
    """One notice per new decision arriving on the change stream."""
    t, out = _setup(spark, root, "stream_notification_outbox")
    return intake.stream_notification_outbox(t, intake_stream(spark, root, HISTORY_INTAKE), out)


def stream_sla_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Raise an alert as soon as an open stage passes its status time limit."""
    t, out = _setup(spark, root, "stream_sla_alerts")
    return alerts.stream_sla_alerts(t, intake_stream(spark, root, HISTORY_INTAKE), out, SLA_LIMIT_HOURS)
