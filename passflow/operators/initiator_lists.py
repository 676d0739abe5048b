"""Every initiator's own list of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.functions.ordering import utc_day_number, with_position
from passflow.operators.reports import status_as
from passflow.sources.tables import Tables


def initiator_request_lists(t: Tables) -> DataFrame:
    """The requests of each known initiator, newest first, with their place in the list.

    ``list_position`` counts from 1 without gaps per initiator. A list is
    numbered day by day, so the front desk's is not sorted in one task.
    Requests of unknown initiators or in an unknown status are left out.
    """
    users = t.app_user.groupBy(F.col("user_id").alias("initiator_id")).agg(F.min(F.struct("email", "full_name")).alias("u"))
    requests = t.pass_request.select(
        "initiator_id", "request_id", "request_number", "visitor_full_name", "visit_date", "current_status_id", "created_at"
    )
    known = requests.join(status_as(t, "current_status_id", "current_status"), "current_status_id").join(users, "initiator_id")
    newest_first = F.coalesce(-utc_day_number(F.unix_micros("created_at")), F.lit(1 << 62))
    placed = with_position(known, ["initiator_id"], [F.desc("created_at"), "request_id"], newest_first, "list_position")
    return placed.select(
        "initiator_id", F.col("u.email").alias("initiator_email"), F.col("u.full_name").alias("initiator_name"), "list_position",
        "request_id", "request_number", "visitor_full_name", "visit_date", "current_status", "created_at",
    )
