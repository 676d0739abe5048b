"""Report jobs: the operational reports with their standing parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from passflow.operators import reports
from passflow.session import use_utc
from passflow.sources.tables import Tables

# Standing parameters of the reports.
FRONT_DESK_EMAIL = "front.desk@corp-alpha.example"
GATE_DAY = dt.date(2026, 6, 15)
REPORT_DAY = dt.date(2026, 7, 1)
SECURITY_ROLE_ID = 3


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables.at(spark, root)


def request_list(spark: SparkSession, root: str) -> DataFrame:
    """All requests with type, current status and initiator, newest first."""
    return reports.request_list(_tables(spark, root))


def request_card(spark: SparkSession, root: str) -> DataFrame:
    """Card of the lowest-id rejected request."""
    t = _tables(spark, root)
    return reports.request_card(t, reports.first_number_in_status(t, "REJECTED"))


def request_history(spark: SparkSession, root: str) -> DataFrame:
    """Log of the lowest-id completed request."""
    t = _tables(spark, root)
    return reports.request_history(t, reports.first_number_in_status(t, "COMPLETED"))


def count_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Requests per current status; counted before the dictionary join."""
    return reports.count_by_status(_tables(spark, root))


def count_by_status_name(spark: SparkSession, root: str) -> DataFrame:
    """Requests per current status display name."""
    return reports.count_by_status_name(_tables(spark, root))


def rejected_requests(spark: SparkSession, root: str) -> DataFrame:
    """Rejected requests with reason and initiator, most recently updated first."""
    return reports.rejected_requests(_tables(spark, root))


def rejection_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Rejected requests with their reasons, without initiator details."""
    return reports.rejection_reasons(_tables(spark, root))


def requests_by_initiator(spark: SparkSession, root: str) -> DataFrame:
    """Requests filed by the front desk (its exact email), newest first."""
    return reports.requests_by_initiator(_tables(spark, root), FRONT_DESK_EMAIL)


def requests_by_visit_date(spark: SparkSession, root: str) -> DataFrame:
    """All requests for the gate day (2026-06-15), in any status."""
    return reports.requests_by_visit_date(_tables(spark, root), GATE_DAY)


def avg_processing_hours(spark: SparkSession, root: str) -> DataFrame:
    """Mean hours from creation to last update, rounded half away from zero."""
    return reports.avg_processing_hours(_tables(spark, root))


def count_by_initiator(spark: SparkSession, root: str) -> DataFrame:
    """Requests per initiator full name; users sharing a name are merged."""
    return reports.count_by_initiator(_tables(spark, root))


def latest_status_vs_current(spark: SparkSession, root: str) -> DataFrame:
    """Each request's stored status beside the latest status in its log."""
    return reports.latest_status_vs_current(_tables(spark, root))


def unfinished_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests neither completed nor cancelled (rejected ones included)."""
    return reports.unfinished_requests(_tables(spark, root))


def stage_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each status change with the time of the request's next change."""
    return reports.stage_timeline(_tables(spark, root))


def preview_requests(spark: SparkSession, root: str) -> DataFrame:
    """The n requests with the smallest ids, as stored (a top-n, not a sample)."""
    return reports.preview_requests(_tables(spark, root), 10)


def status_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The whole status dictionary, by id."""
    return reports.status_dictionary(_tables(spark, root))


def history_feed(spark: SparkSession, root: str) -> DataFrame:
    """All status changes by display name, newest first."""
    return reports.history_feed(_tables(spark, root))


def search_requests(spark: SparkSession, root: str) -> DataFrame:
    """Approved visitor passes filed by the front desk."""
    return reports.search_requests(
        _tables(spark, root), status_code="APPROVED", pass_type_name="Visitor", initiator_email=FRONT_DESK_EMAIL
    )


def visible_requests(spark: SparkSession, root: str) -> DataFrame:
    """What the first security officer sees."""
    t = _tables(spark, root)
    return reports.visible_requests(t, reports.first_user_with_role(t, SECURITY_ROLE_ID))


def daily_gate_list(spark: SparkSession, root: str) -> DataFrame:
    """Approved passes expected at the gate on the gate day (2026-06-15)."""
    return reports.daily_gate_list(_tables(spark, root), GATE_DAY)


def expired_approvals(spark: SparkSession, root: str) -> DataFrame:
    """Approved requests whose visit date passed before the report day (2026-07-01) without the pass being issued."""
    return reports.expired_approvals(_tables(spark, root), REPORT_DAY)


def visit_load_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Expected visits per day from the report day (2026-07-01) on, per pass type, from open requests."""
    return reports.visit_load_by_day(_tables(spark, root), REPORT_DAY)


def initiator_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per initiator: requests filed, open, rejected, and the last filing time."""
    return reports.initiator_summary(_tables(spark, root))
