"""Full cards of just the requests that waiting commands name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.operators.reports import pass_type_names, status_as
from passflow.sources.tables import Tables

ENTRY = ["history_id", "from_status_code", "to_status_code", "changed_by", "comment", "changed_at"]


def cards_for_commands(t: Tables, commands: DataFrame) -> DataFrame:
    """The card of each request whose number a command names, with its status history in order of time.

    Requests and log are narrowed to the named ones before anything else
    joins. An unknown status or actor is null in an entry and drops none.
    """
    requests = t.pass_request.join(commands.select("request_number").distinct(), "request_number", "left_semi")
    actors = t.app_user.select(F.col("user_id").alias("changed_by_user_id"), F.col("full_name").alias("changed_by"))
    log = (
        t.request_status_history.join(requests.select("request_id"), "request_id", "left_semi")
        .join(status_as(t, "from_status_id", "from_status_code"), "from_status_id", "left")
        .join(status_as(t, "to_status_id", "to_status_code"), "to_status_id", "left")
        .join(actors, "changed_by_user_id", "left")
    )
    entry = F.struct("changed_at", *[c for c in ENTRY if c != "changed_at"])
    in_order = F.array_sort(F.collect_list(entry))
    history = log.groupBy("request_id").agg(F.transform(in_order, lambda e: F.struct(*[e[c].alias(c) for c in ENTRY])).alias("history"))
    initiator = t.app_user.select(F.col("user_id").alias("initiator_id"), F.col("full_name").alias("initiator_name"), F.col("email").alias("initiator_email"))
    return (
        requests.join(pass_type_names(t), "pass_type_id")
        .join(status_as(t, "current_status_id", "current_status_code", "current_status_name"), "current_status_id")
        .join(initiator, "initiator_id")
        .join(history, "request_id", "left")
        .select(
            "request_id", "request_number", "pass_type_name", "visitor_full_name", "visitor_document", "visit_date",
            "current_status_code", "current_status_name", "comment", "rejection_reason", "initiator_name", "initiator_email",
            "created_at", "updated_at", F.coalesce("history", F.array().cast(history.schema["history"].dataType)).alias("history"),
        )
    )
