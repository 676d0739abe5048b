"""Arriving requests held against the stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.sources.tables import Tables

#: Delivered columns that name a dictionary entry or user, and the rest that is compared.
NAMED = ["pass_type_name", "initiator_email", "status_code"]
PLAIN = ["visitor_full_name", "visitor_document", "visit_date", "comment", "rejection_reason", "created_at", "updated_at"]


def intake_corrections(t: Tables, batch: DataFrame) -> DataFrame:
    """What the last delivery of each request number says against the stored request.

    NEW numbers are not stored, REPEATED ones several times; the others are
    CHANGED, with the names of the columns that differ, or SAME. Loads skip
    stored numbers, so corrections show only here.
    """
    compared = NAMED + PLAIN
    last = batch.where("request_number is not null").groupBy("request_number").agg(F.max(F.struct("batch_seq", *compared)).alias("new"))
    holders = t.pass_request.join(last.select("request_number"), "request_number", "left_semi").groupBy("request_number").agg(
        F.count("*").alias("holders"), F.min(F.struct("pass_type_id", "initiator_id", "current_status_id", *PLAIN)).alias("old")
    )
    names = (
        (t.pass_type.select(F.col("pass_type_id"), "pass_type_name"), "pass_type_id"),
        (t.app_user.select(F.col("user_id").alias("initiator_id"), F.col("email").alias("initiator_email")), "initiator_id"),
        (t.status.select(F.col("status_id").alias("current_status_id"), "status_code"), "current_status_id"),
    )
    stored = holders.select("request_number", "holders", "old.*")
    for entries, key in names:
        stored = stored.join(entries.groupBy(key).agg(F.min(entries.columns[1]).alias(entries.columns[1])), key, "left")
    stored = stored.select("request_number", "holders", F.struct(*compared).alias("old"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in sorted(compared)]))
    one = F.col("holders") == 1
    outcome = F.when(F.col("holders").isNull(), "NEW").when(~one, "REPEATED").when(F.size(differing) > 0, "CHANGED").otherwise("SAME")
    return last.join(stored, "request_number", "left").select(
        "request_number", "new.batch_seq", outcome.alias("outcome"), F.when(one, differing).otherwise(F.array().cast("array<string>")).alias("changed_fields")
    )
