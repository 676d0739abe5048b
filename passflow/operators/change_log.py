"""One log of everything that happened to each request: status changes and field edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.functions.columns import as_text
from passflow.functions.ordering import with_previous
from passflow.operators.analytics import status_code_or_id
from passflow.operators.loads import EDITABLE
from passflow.operators.reports import status_as
from passflow.sources.tables import Tables

ENTRY = ["request_id", "entry_type", "field", "old_value", "new_value", "changed_at", "changed_by_user_id", "source_id"]
#: batch_seq values in one piece of a request's edits.
PIECE_SPAN = 2_000


def status_entries(t: Tables) -> DataFrame:
    """One entry per logged status change; a status missing from the dictionary shows as its number."""
    old = status_as(t, "from_status_id", "old_code")
    new = status_as(t, "to_status_id", "new_code")
    return t.request_status_history.join(old, "from_status_id", "left").join(new, "to_status_id", "left").select(
        "request_id",
        F.lit("STATUS").alias("entry_type"),
        F.lit("status").alias("field"),
        status_code_or_id("from_status_id", "old_code").alias("old_value"),
        status_code_or_id("to_status_id", "new_code").alias("new_value"),
        "changed_at",
        "changed_by_user_id",
        F.col("history_id").alias("source_id"),
    )


def edit_entries(t: Tables, edits: DataFrame) -> DataFrame:
    """One entry per value that an edit changes.

    Edits of a request apply in batch_seq order: the first to the stored
    values, each later one to those that the edit before left. So an edit only
    needs its neighbour, and no edits are replayed. Edits of unknown or
    completed requests give no entry.
    """
    fields = [name for name, _ in EDITABLE]
    edits = with_previous(edits, ["request_id"], ["batch_seq"], ["batch_seq", *fields], F.floor(F.col("batch_seq") / PIECE_SPAN))
    completed = status_as(t, "current_status_id", "code").where(F.col("code") == "COMPLETED").select("current_status_id")
    stored = t.pass_request.join(edits.select("request_id"), "request_id", "left_semi").join(completed, "current_status_id", "left_anti")
    stored = stored.groupBy("request_id").agg(F.min(F.struct(*fields)).alias("stored"))
    changes = []
    for name, kind in EDITABLE:
        old = F.when(F.col("prev_batch_seq").isNull(), F.col(f"stored.{name}")).otherwise(F.col(f"prev_{name}"))
        change = F.struct(F.lit(name).alias("field"), as_text(old, kind).alias("old_value"), as_text(name, kind).alias("new_value"))
        changes.append(F.when(~old.eqNullSafe(F.col(name)), change))
    return edits.join(stored, "request_id").select(
        "request_id",
        F.lit("FIELD").alias("entry_type"),
        F.inline(F.array_compact(F.array(*changes))),
        F.col("edited_at").alias("changed_at"),
        F.lit(None).cast("long").alias("changed_by_user_id"),
        F.col("batch_seq").alias("source_id"),
    )


def full_change_log(t: Tables, edits: DataFrame) -> DataFrame:
    """Status changes and field edits of all requests, with old value, new value, time and user."""
    return status_entries(t).select(ENTRY).unionByName(edit_entries(t, edits).select(ENTRY))
