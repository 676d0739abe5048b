"""Status changes under the transition rules, and the notices they trigger.

Commands for one request must apply in order, each against the status left
by the accepted ones before it, so a refused command changes what the next one
sees and no window function expresses the result. Each request's commands are
cut into pieces by fixed ranges of batch_seq. A piece is folded with Spark's
``aggregate`` higher-order function from every status it could move, which
shows where each request stands when a piece begins; then pieces are
folded from there, all in parallel.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.functions.columns import blank_reason
from passflow.operators.loads import max_id
from passflow.operators.reports import status_as
from passflow.operators.resolve import requests_by_number, statuses_by_code, users_by_email
from passflow.session import checkpoint_root
from passflow.sources.tables import Tables


@dataclass
class TransitionResult:
    report: DataFrame
    requests: DataFrame
    history: DataFrame


#: Stands for "no status" where statuses are compared.
NO_STATUS = -(1 << 62)
#: batch_seq values in one piece of a request's commands.
PIECE_SPAN = 2_000


def _or_none(status_id: str) -> F.Column:
    return F.coalesce(F.col(status_id).cast("bigint"), F.lit(NO_STATUS))


def _moves(t: Tables, sources: str, *keys: str) -> DataFrame:
    """The statuses that rules allow to leave, as an array ``sources``, for each target status (and role)."""
    rules = t.transition_rule.select(_or_none("from_status_id").alias("from"), "to_status_id", F.col("role_id").alias("actor_role_id"))
    return rules.groupBy(*keys).agg(F.collect_set("from").alias(sources))


def apply_transitions(t: Tables, commands: DataFrame, now: dt.datetime) -> TransitionResult:
    """Apply status-change commands: their outcomes, and the changes they make."""
    return transitions_from_outcomes(t, command_outcomes(t, commands), now)


def command_outcomes(t: Tables, commands: DataFrame, span: int = PIECE_SPAN) -> DataFrame:
    """The outcome of each status-change command, in batch_seq order per request.

    Refusals, first applicable wins: UNKNOWN_REQUEST (number held by no
    request or by several), UNKNOWN_ACTOR, UNKNOWN_STATUS, COMPLETED, ILLEGAL
    (no rule for current -> target), WRONG_ROLE (no rule for the actor's
    role), NO_REASON (rejection without a reason). An accepted command sets
    the status and updated_at (and the reason of a rejection) and adds a log
    row at ``now``; a refused one changes nothing.
    """
    checkpoint_root(t.spark)
    none = F.array().cast("array<bigint>")
    completed = t.status.where(F.col("status_code") == "COMPLETED").agg(F.collect_set(F.col("status_id").cast("bigint")).alias("completed"))
    c = (
        commands.join(requests_by_number(t), "request_number", "left")
        .join(users_by_email(t, "actor_email", "actor_id", role_col="actor_role_id"), "actor_email", "left")
        .join(statuses_by_code(t, "to_status_code", "to_status_id"), "to_status_code", "left")
        .join(_moves(t, "any_role", "to_status_id"), "to_status_id", "left")
        .join(_moves(t, "own_role", "to_status_id", "actor_role_id"), ["to_status_id", "actor_role_id"], "left")
        .withColumn("no_reason", (F.col("to_status_code") == "REJECTED") & blank_reason("rejection_reason"))
        .withColumns({"completed": F.lit(completed.first()["completed"]).cast("array<bigint>"), "own_role": F.coalesce("own_role", none)})
        .withColumn("movable", F.when(F.col("actor_id").isNull() | F.col("no_reason"), none).otherwise(F.array_except("own_role", "completed")))
    ).checkpoint()
    current = t.pass_request.select("request_id", _or_none("current_status_id").alias("current")).dropDuplicates(["request_id"])
    before = F.col("status_before_id")
    outcome = (
        F.when(F.col("actor_id").isNull(), "UNKNOWN_ACTOR")
        .when(F.col("to_status_id").isNull(), "UNKNOWN_STATUS")
        .when(F.array_contains("completed", before), "COMPLETED")
        .when(~F.coalesce(F.array_contains("any_role", before), F.lit(False)), "ILLEGAL")
        .when(~F.array_contains("own_role", before), "WRONG_ROLE")
        .when(F.col("no_reason"), "NO_REASON")
        .otherwise("ACCEPTED")
    )
    carried = ["batch_seq", "request_number", "to_status_code", "to_status_id", "actor_id", "comment", "rejection_reason"]
    folded = _statuses_before(c.where(F.col("request_id").isNotNull()), current, span)
    decided = folded.join(c.drop("request_id"), "batch_seq").withColumn("outcome", outcome)
    after = F.when(F.col("outcome") == "ACCEPTED", F.col("to_status_id")).otherwise(before)
    known = lambda status: F.nullif(status, F.lit(NO_STATUS))
    decided = decided.select("request_id", *carried, "outcome", known(before).alias("status_before_id"), known(after).alias("status_after_id"))
    unknown = c.where(F.col("request_id").isNull()).select(
        "request_id",
        *carried,
        F.lit("UNKNOWN_REQUEST").alias("outcome"),
        F.lit(None).cast("long").alias("status_before_id"),
        F.lit(None).cast("long").alias("status_after_id"),
    )
    return decided.unionByName(unknown)


def _statuses_before(commands: DataFrame, current: DataFrame, span: int) -> DataFrame:
    """The status that each command meets: request_id, batch_seq, status_before_id.

    A command moves its request to to_status_id from the statuses in
    ``movable``. A piece leaves every status alone that none of its commands
    can move, so it is folded from the others only. Each request then chains
    the results, one entry per piece, to find where its pieces start.
    """

    def after(status, x):
        return F.when(F.array_contains(x["movable"], status), x["to_status_id"].cast("bigint")).otherwise(status)

    def chain(items, start, entry, end, kind):
        """Walk over ``items`` from status ``start``, keeping an entry with the status before each."""

        def step(acc, x):
            return F.struct(end(acc["at"], x).alias("at"), F.concat(acc["seen"], F.array(entry(acc["at"], x))).alias("seen"))

        return F.inline(F.aggregate(items, F.struct(start.alias("at"), F.array().cast(kind).alias("seen")), step)["seen"])

    piece = F.floor(F.col("batch_seq") / F.lit(span)).alias("piece")
    item = F.struct("batch_seq", "to_status_id", "movable")
    pieces = commands.groupBy("request_id", piece).agg(F.array_sort(F.collect_list(item)).alias("commands"))
    movable = F.array_distinct(F.flatten(F.transform("commands", lambda x: x["movable"])))
    ends = F.map_from_arrays(movable, F.transform(movable, lambda status: F.aggregate("commands", status, after)))
    summary = F.struct("piece", F.map_entries(ends).alias("ends"))
    per_request = pieces.groupBy("request_id").agg(F.array_sort(F.collect_list(summary)).alias("pieces")).join(current, "request_id")
    starts = per_request.select(
        "request_id",
        chain(
            F.col("pieces"),
            F.col("current"),
            lambda status, p: F.struct(p["piece"].alias("piece"), status.alias("start")),
            lambda status, p: F.coalesce(F.try_element_at(F.map_from_entries(p["ends"]), status), status),
            "array<struct<piece:bigint,start:bigint>>",
        ),
    )
    return pieces.join(starts, ["request_id", "piece"]).select(
        "request_id",
        chain(
            F.col("commands"),
            F.col("start"),
            lambda status, x: F.struct(x["batch_seq"].alias("batch_seq"), status.alias("status_before_id")),
            after,
            "array<struct<batch_seq:bigint,status_before_id:bigint>>",
        ),
    )


def transitions_from_outcomes(t: Tables, outcomes: DataFrame, now: dt.datetime) -> TransitionResult:
    """The command report, the updated requests and the new log rows.

    Built from the per-command outcomes, which callers can write once and
    read back so the fold is not recomputed for each output.
    """
    report = outcomes.join(status_as(t, "status_after_id", "status_after"), "status_after_id", "left").select(
        "batch_seq", "request_number", "to_status_code", "outcome", "status_after"
    )
    accepted = outcomes.where(F.col("outcome") == "ACCEPTED")
    base_h = max_id(t.request_status_history, "history_id")
    now_ts = F.lit(now).cast("timestamp")
    history = accepted.select(
        (F.lit(base_h) + F.col("batch_seq")).alias("history_id"),
        "request_id",
        F.col("status_before_id").alias("from_status_id"),
        "to_status_id",
        F.col("actor_id").alias("changed_by_user_id"),
        "comment",
        now_ts.alias("changed_at"),
    )
    last = accepted.groupBy("request_id").agg(
        F.max(F.struct("batch_seq", "to_status_id", "to_status_code", "rejection_reason")).alias("last")
    ).select(
        "request_id",
        F.col("last.to_status_id").alias("new_status_id"),
        (F.col("last.to_status_code") == "REJECTED").alias("to_rejected"),
        F.col("last.rejection_reason").alias("new_reason"),
    )
    r = t.pass_request.join(last, "request_id", "left")
    moved = F.col("new_status_id").isNotNull()
    changed = {
        "current_status_id": F.when(moved, F.col("new_status_id")).otherwise(F.col("current_status_id")),
        "rejection_reason": F.when(moved & F.col("to_rejected"), F.col("new_reason")).otherwise(F.col("rejection_reason")),
        "updated_at": F.when(moved, now_ts).otherwise(F.col("updated_at")),
    }
    requests = r.select(*[changed[n].alias(n) if n in changed else F.col(n) for n in t.pass_request.columns])
    return TransitionResult(report, requests, history)


def notification_outbox(t: Tables) -> DataFrame:
    """One notice per logged approval or rejection, addressed to the initiator."""
    decisions = status_as(t, "to_status_id", "outcome").where(F.col("outcome").isin("APPROVED", "REJECTED"))
    h = t.request_status_history.select("history_id", "request_id", "to_status_id", "changed_at").join(decisions, "to_status_id")
    r = t.pass_request.select("request_id", "request_number", "initiator_id", "rejection_reason")
    users = t.app_user.select(F.col("user_id").alias("initiator_id"), F.col("email").alias("initiator_email"))
    return h.join(r, "request_id").join(users, "initiator_id").select(
        "history_id",
        "request_number",
        "initiator_email",
        "outcome",
        F.when(F.col("outcome") == "REJECTED", F.col("rejection_reason")).alias("rejection_reason"),
        "changed_at",
    )
