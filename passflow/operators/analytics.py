"""Analytical views of the workflow: backlog, throughput, decisions, sessions.

All of them aggregate before they join wherever the question allows, so the
wide tables are combined map-side and only group results cross the network.
Calendar values are UTC (see :mod:`passflow.functions.columns`).
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passflow.functions.columns import (
    MICROS_PER_HOUR,
    email_key,
    hours_between,
    micros_between,
    seconds_between,
    utc_date,
    utc_month,
    visitor_key,
    week_monday,
)
from passflow.functions.ordering import utc_day_number, with_first, with_last_seen, with_next, with_previous
from passflow.operators.reports import LOG_ORDER, latest_history, log_day, status_as
from passflow.sources.tables import Tables

OPEN = ("CREATED", "IN_REVIEW", "APPROVED")


def status_code_or_id(id_col: str, code_col: str) -> F.Column:
    """A status code, or the id as text when the dictionary lacks it."""
    return F.coalesce(F.col(code_col), F.col(id_col).cast("string"))


def status_as_of(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Each request's status at a past instant, rebuilt from its log."""
    h = t.request_status_history.where(F.col("changed_at") <= F.lit(as_of))
    latest = latest_history(t, h)
    return latest.join(status_as(t, "latest_status_id", "status_code"), "latest_status_id", "left").select(
        "request_id", "status_code", F.col("latest_changed_at").alias("since")
    )


def backlog_by_day(t: Tables, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Requests open at the end of each day, from the status log.

    A request's state at the end of a day is set by its last row of that day
    and lasts until the next day it changes. Open spans become +1/-1 events per
    day; a running sum over the (small) per-day totals gives the backlog. Spans
    begun before ``first_day`` are folded into its opening balance.
    """
    h = t.request_status_history.select("request_id", "history_id", "to_status_id", "changed_at")
    daily = (
        h.withColumn("day", utc_date("changed_at"))
        .groupBy("request_id", "day")
        .agg(F.max(F.struct("changed_at", "history_id", "to_status_id")).alias("l"))
        .select("request_id", "day", F.col("l.to_status_id").alias("status_id"))
    )
    opened = status_as(t, "status_id", "code").where(F.col("code").isin(*OPEN)).select("status_id")
    daily = daily.join(opened.withColumn("is_open", F.lit(True)), "status_id", "left")
    daily = daily.withColumn("next_day", F.lead("day").over(Window.partitionBy("request_id").orderBy("day")))
    spans = daily.where(F.col("is_open"))
    first = F.lit(first_day)
    events = spans.select(F.greatest("day", first).alias("day"), F.lit(1).alias("delta")).unionByName(
        spans.where(F.col("next_day").isNotNull()).select(F.greatest("next_day", first).alias("day"), F.lit(-1).alias("delta"))
    )
    per_day = events.where(F.col("day") <= F.lit(last_day)).groupBy("day").agg(F.sum("delta").alias("delta"))
    n_days = (last_day - first_day).days + 1
    calendar = t.spark.range(n_days).select(F.date_add(first, F.col("id").cast("int")).alias("calendar_day"))
    joined = calendar.join(per_day.withColumnRenamed("day", "calendar_day"), "calendar_day", "left")
    running = Window.orderBy("calendar_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "calendar_day", F.coalesce(F.sum(F.coalesce("delta", F.lit(0))).over(running), F.lit(0)).cast("long").alias("open_requests")
    )


def monthly_kpi_rollup(t: Tables) -> DataFrame:
    """Request counts by creation month > pass type > status, with subtotals."""
    r = (
        t.pass_request.join(t.dim("pass_type").select("pass_type_id", "pass_type_name"), "pass_type_id")
        .join(status_as(t, "current_status_id", "status_code"), "current_status_id")
        .select(utc_month("created_at").alias("created_month"), "pass_type_name", "status_code")
    )
    rolled = r.rollup("created_month", "pass_type_name", "status_code").agg(
        F.count(F.lit(1)).alias("requests"), F.grouping_id().alias("gid")
    )
    return rolled.select(
        "created_month",
        "pass_type_name",
        "status_code",
        (F.lit(3) - F.bit_count("gid")).cast("int").alias("grouping_level"),
        "requests",
    )


def approver_workload(t: Tables) -> DataFrame:
    """Review, approval and rejection steps per acting user and month."""
    steps = status_as(t, "to_status_id", "code").where(F.col("code").isin("IN_REVIEW", "APPROVED", "REJECTED"))
    h = t.request_status_history.join(steps, "to_status_id")
    return h.groupBy("changed_by_user_id", utc_month("changed_at").alias("change_month")).agg(
        F.count(F.when(F.col("code") == "IN_REVIEW", 1)).alias("reviews"),
        F.count(F.when(F.col("code") == "APPROVED", 1)).alias("approvals"),
        F.count(F.when(F.col("code") == "REJECTED", 1)).alias("rejections"),
        F.count_distinct("request_id").alias("requests"),
    )


def decision_outcome_by_type(t: Tables) -> DataFrame:
    """Approval rate of decided requests per pass type and creation month."""
    decided = status_as(t, "current_status_id", "code").where(F.col("code").isin("APPROVED", "COMPLETED", "REJECTED"))
    r = t.pass_request.join(decided, "current_status_id").join(
        t.dim("pass_type").select("pass_type_id", "pass_type_name"), "pass_type_id"
    )
    agg = r.groupBy("pass_type_name", utc_month("created_at").alias("created_month")).agg(
        F.count(F.when(F.col("code") != "REJECTED", 1)).alias("approved"),
        F.count(F.when(F.col("code") == "REJECTED", 1)).alias("rejected"),
    )
    return agg.withColumn("approval_rate", F.col("approved") / (F.col("approved") + F.col("rejected")))


def first_decisions(t: Tables) -> DataFrame:
    """Each request's first approval or rejection row: request_id, decision, decided_at."""
    decisions = status_as(t, "to_status_id", "code").where(F.col("code").isin("APPROVED", "REJECTED"))
    first = (
        t.request_status_history.join(decisions, "to_status_id")
        .groupBy("request_id")
        .agg(F.min(F.struct("changed_at", "history_id", "code")).alias("f"))
    )
    return first.select("request_id", F.col("f.code").alias("decision"), F.col("f.changed_at").alias("decided_at"))


def time_to_decision(t: Tables) -> DataFrame:
    """Hours from creation to the first approval or rejection in the log."""
    r = t.pass_request.select("request_id", "created_at")
    return r.join(first_decisions(t), "request_id").select(
        "request_id", "decision", "decided_at", hours_between("created_at", "decided_at").alias("hours_to_decision")
    )


def approx_decision_time_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of hours to first decision per pass type.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    rank error is at most n / accuracy without sorting any group.
    """
    r = t.pass_request.select("request_id", "pass_type_id", "created_at").join(
        t.dim("pass_type").select("pass_type_id", "pass_type_name"), "pass_type_id"
    )
    v = r.join(first_decisions(t), "request_id").select(
        "pass_type_name", hours_between("created_at", "decided_at").alias("h")
    )
    q = F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy)
    agg = v.groupBy("pass_type_name").agg(F.count(F.lit(1)).alias("decided"), q.alias("q"))
    return agg.select("pass_type_name", "decided", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_distinct_visitors_by_month(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors per visit month (HyperLogLog++ sketches)."""
    v = t.pass_request.select(F.date_format("visit_date", "yyyy-MM").alias("visit_month"), visitor_key("visitor_full_name").alias("k"))
    return (
        v.where(F.col("k").isNotNull() & F.col("visit_month").isNotNull())
        .groupBy("visit_month")
        .agg(F.approx_count_distinct("k", rsd).cast("double").alias("approx_visitors"))
    )


def approx_top_initiators(t: Tables, min_share: float = 0.01) -> DataFrame:
    """Initiators filing at least ``min_share`` of all requests.

    Counts per initiator are combined map-side, so the shuffle carries one
    partial count per initiator and partition; the total is read from the
    Parquet footers. The shares are exact, which meets any error bound.
    """
    total = t.pass_request.count()
    per = t.pass_request.where(F.col("initiator_id").isNotNull()).groupBy("initiator_id").agg(F.count(F.lit(1)).alias("n"))
    if total == 0:
        return per.where(F.lit(False)).select("initiator_id", F.lit(0.0).alias("share"))
    return per.where(F.col("n") >= F.lit(min_share * total)).select(
        "initiator_id", (F.col("n") / F.lit(float(total))).alias("share")
    )


def duplicate_visit_requests(t: Tables) -> DataFrame:
    """Visitors with several requests for one visit date, names normalised."""
    r = t.pass_request.select("request_id", "visit_date", visitor_key("visitor_full_name").alias("visitor_key"))
    groups = r.where(F.col("visitor_key").isNotNull()).groupBy("visit_date", "visitor_key").agg(
        F.count(F.lit(1)).alias("requests"), F.array_sort(F.collect_list("request_id")).alias("request_ids")
    )
    return groups.where(F.col("requests") >= 2)


def top_visitors(t: Tables, n: int = 20) -> DataFrame:
    """The n most frequent visitors by request count (ties by key)."""
    r = t.pass_request.select(visitor_key("visitor_full_name").alias("visitor_key")).where(F.col("visitor_key").isNotNull())
    counts = r.groupBy("visitor_key").agg(F.count(F.lit(1)).alias("requests"))
    top = counts.orderBy(F.desc("requests"), "visitor_key").limit(n)
    place = F.row_number().over(Window.orderBy(F.desc("requests"), "visitor_key"))
    return top.select(place.alias("place"), "visitor_key", "requests")


def peak_visit_days(t: Tables, n: int = 10) -> DataFrame:
    """The n visit dates with most requests not cancelled."""
    kept = status_as(t, "current_status_id", "code").where(F.col("code") != "CANCELLED")
    counts = t.pass_request.join(kept, "current_status_id").groupBy("visit_date").agg(F.count(F.lit(1)).alias("requests"))
    top = counts.orderBy(F.desc("requests"), "visit_date").limit(n)
    place = F.row_number().over(Window.orderBy(F.desc("requests"), "visit_date"))
    return top.select(place.alias("place"), "visit_date", "requests")


def weekly_throughput(t: Tables) -> DataFrame:
    """Requests created, decided and completed per Monday-based UTC week."""
    codes = status_as(t, "to_status_id", "code").where(F.col("code").isin("CREATED", "APPROVED", "REJECTED", "COMPLETED"))
    h = t.request_status_history.join(codes, "to_status_id").select(
        week_monday(utc_date("changed_at")).alias("week_start"), "request_id", "code"
    )
    return h.groupBy("week_start").agg(
        F.count_distinct(F.when(F.col("code") == "CREATED", F.col("request_id"))).alias("created"),
        F.count_distinct(F.when(F.col("code").isin("APPROVED", "REJECTED"), F.col("request_id"))).alias("decided"),
        F.count_distinct(F.when(F.col("code") == "COMPLETED", F.col("request_id"))).alias("completed"),
    )


def status_transition_matrix(t: Tables) -> DataFrame:
    """Observed status-to-status moves and their share among moves out of a status."""
    moves = (
        t.request_status_history.where(F.col("from_status_id").isNotNull())
        .groupBy("from_status_id", "to_status_id")
        .agg(F.count(F.lit(1)).alias("moves"))
    )
    out_of = Window.partitionBy("from_status_id")
    moves = moves.withColumn("share", F.col("moves") / F.sum("moves").over(out_of))
    named = moves.join(status_as(t, "from_status_id", "from_code"), "from_status_id", "left").join(
        status_as(t, "to_status_id", "to_code"), "to_status_id", "left"
    )
    return named.select(
        status_code_or_id("from_status_id", "from_code").alias("from_status_code"),
        status_code_or_id("to_status_id", "to_code").alias("to_status_code"),
        "moves",
        "share",
    )


def _absorb(pdf: pd.DataFrame) -> pd.DataFrame:
    """Absorption probabilities of the walk on one move matrix.

    Terminal statuses (no outgoing move) absorb. Statuses that can't reach one
    are left out, and with them the walks that enter a cycle without exit. For
    the rest the probabilities solve a linear system.
    """
    sources = set(pdf["from_status_code"])
    states = sorted(sources | set(pdf["to_status_code"]))
    index = {s: i for i, s in enumerate(states)}
    step = np.zeros((len(states), len(states)))
    for f, to, share in zip(pdf["from_status_code"], pdf["to_status_code"], pdf["share"]):
        step[index[f], index[to]] += share
    terminal = np.array([s not in sources for s in states])
    ending = terminal
    while (grown := ending | (step[:, ending] > 0).any(axis=1)).sum() > ending.sum():
        ending = grown
    walking = np.flatnonzero(ending & ~terminal)
    ends = np.flatnonzero(terminal)
    chances = np.linalg.solve(np.eye(len(walking)) - step[np.ix_(walking, walking)], step[np.ix_(walking, ends)])
    rows = [
        (states[s], states[e], float(chances[i, j]))
        for i, s in enumerate(walking)
        for j, e in enumerate(ends)
        if chances[i, j] > 1e-12
    ]
    return pd.DataFrame(rows, columns=["from_status_code", "terminal_status_code", "probability"])


def outcome_absorption_probabilities(t: Tables) -> DataFrame:
    """Probability of ending in each terminal status, from each status.

    Spark counts the moves. The solver gets one row per pair of statuses, so
    its work depends on the status dictionary and not on the log.
    """
    matrix = status_transition_matrix(t).select("from_status_code", "to_status_code", "share")
    schema = "from_status_code string, terminal_status_code string, probability double"
    return matrix.groupBy(F.lit(0).alias("chain")).applyInPandas(lambda _, pdf: _absorb(pdf), schema)


SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def actor_work_sessions(t: Tables, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Each user's status changes grouped into sessions split by long pauses.

    A busy desk account can hold a large share of the log, so its rows
    aren't ordered in one task: the previous change and the running session
    start come from ordered pieces of each user's rows
    (:mod:`passflow.functions.ordering`). history_id breaks ties in time so
    that both passes see one order.
    """
    rows = t.request_status_history.select(
        F.col("changed_by_user_id").alias("u"),
        F.unix_micros("changed_at").alias("us"),
        "history_id",
        "request_id",
    )
    order, day = ["us", "history_id"], utc_day_number(F.col("us"))
    rows = with_previous(rows, ["u"], order, ["us"], day)
    starts = F.when(F.col("prev_us").isNull() | (F.col("us") - F.col("prev_us") >= F.lit(gap_micros)), F.col("us"))
    rows = with_last_seen(rows, ["u"], order, starts, "session", day)
    sessions = rows.groupBy("u", "session").agg(
        F.max("us").alias("end_us"),
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("request_id").alias("requests"),
    )
    return sessions.select(
        F.col("u").alias("changed_by_user_id"),
        F.timestamp_micros("session").alias("session_start"),
        F.timestamp_micros("end_us").alias("session_end"),
        "transitions",
        "requests",
    )


def inactive_actor_transitions(t: Tables) -> DataFrame:
    """Status changes made by users who are now inactive."""
    inactive = t.app_user.where(~F.col("is_active")).select(F.col("user_id").alias("changed_by_user_id"))
    return t.request_status_history.join(inactive, "changed_by_user_id", "left_semi").select(
        "history_id", "request_id", "changed_by_user_id", "changed_at"
    )


def email_case_collisions(t: Tables) -> DataFrame:
    """User accounts whose emails differ only in case or surrounding white space."""
    u = t.app_user.select("user_id", "email", email_key("email").alias("email_key"))
    groups = u.groupBy("email_key").agg(
        F.array_sort(F.collect_list("user_id")).alias("user_ids"), F.count_distinct("email").alias("emails")
    )
    return groups.where((F.col("emails") >= 2) & F.col("email_key").isNotNull())


def rework_requests(t: Tables) -> DataFrame:
    """Requests that entered one status at more than one distinct time."""
    entries = t.request_status_history.select("request_id", "to_status_id", "changed_at").distinct()
    counts = entries.groupBy("request_id", "to_status_id").agg(F.count(F.lit(1)).alias("times")).where(F.col("times") > 1)
    return counts.join(status_as(t, "to_status_id", "code"), "to_status_id", "left").select(
        "request_id", status_code_or_id("to_status_id", "code").alias("status_code"), "times"
    )


def request_paths(t: Tables) -> DataFrame:
    """Each logged request's path of statuses, its step count and its chain breaks.

    One aggregation per request gathers its (short) log; the order, the path
    text and the breaks (a from-status that is not the previous to-status)
    are computed on that sorted list with higher-order functions, so no
    window pass is needed.
    """
    h = t.request_status_history.join(status_as(t, "to_status_id", "code"), "to_status_id", "left")
    step = F.struct(
        "changed_at",
        "history_id",
        "from_status_id",
        "to_status_id",
        status_code_or_id("to_status_id", "code").alias("label"),
    )
    per = h.groupBy("request_id").agg(F.array_sort(F.collect_list(step)).alias("s"))
    steps = F.size("s")
    breaks = F.size(
        F.filter(
            F.sequence(F.lit(1), F.greatest(steps - 1, F.lit(1))),
            lambda i: (i < steps) & ~F.element_at("s", i + 1)["from_status_id"].eqNullSafe(F.element_at("s", i)["to_status_id"]),
        )
    )
    return per.select(
        "request_id",
        F.array_join(F.transform("s", lambda x: x["label"]), ">").alias("path"),
        steps.cast("long").alias("steps"),
        breaks.cast("long").alias("breaks"),
    )


def stage_durations(t: Tables) -> DataFrame:
    """Seconds in each status entered, and since the request's first change.

    The next change comes from a split of each request's log into ordered
    pieces (no runaway log sorted in one task); the first change is a partial
    aggregate.
    """
    h = t.request_status_history.select("history_id", "request_id", "to_status_id", "changed_at")
    h = with_next(h, ["request_id"], LOG_ORDER, ["changed_at"], log_day())
    h = with_first(h, ["request_id"], LOG_ORDER, "changed_at", "first_at")
    return h.select(
        "history_id",
        "request_id",
        "to_status_id",
        seconds_between("changed_at", "next_changed_at").alias("seconds_in_status"),
        seconds_between("first_at", "changed_at").alias("seconds_since_first"),
    )


def limited_stages(t: Tables, as_of: dt.datetime, limits_hours: dict[str, float]) -> DataFrame:
    """Stages of the statuses with a time limit, from log rows up to ``as_of``.

    A stage ends at the request's next row of any status (``next_at``), so
    the next-row time is taken before filtering by status. ``limit`` is in hours.
    """
    h = t.request_status_history.where(F.col("changed_at") <= F.lit(as_of)).select(
        "history_id", "request_id", "to_status_id", "changed_at"
    )
    h = with_next(h, ["request_id"], LOG_ORDER, ["changed_at"], log_day()).withColumnRenamed("next_changed_at", "next_at")
    limits = F.create_map(*[x for code, hours in limits_hours.items() for x in (F.lit(code), F.lit(float(hours)))])
    staged = h.join(status_as(t, "to_status_id", "status_code"), "to_status_id").withColumn("limit", limits[F.col("status_code")])
    return staged.where(F.col("limit").isNotNull())


def sla_breaches(t: Tables, as_of: dt.datetime, limits_hours: dict[str, float]) -> DataFrame:
    """Stages longer than their status time limit; an open stage runs to ``as_of``."""
    end = F.coalesce("next_at", F.lit(as_of).cast("timestamp"))
    staged = limited_stages(t, as_of, limits_hours).select(
        "history_id",
        "request_id",
        "status_code",
        F.col("changed_at").alias("stage_start"),
        end.alias("stage_end"),
        hours_between("changed_at", end).alias("duration_hours"),
        F.col("next_at").isNull().alias("is_open"),
        "limit",
    )
    return staged.where(F.col("duration_hours") > F.col("limit")).drop("limit")


def sla_breach_forecast(t: Tables, as_of: dt.datetime, limits_hours: dict[str, float], piece_micros: int = 60_000_000) -> DataFrame:
    """How likely each open stage still within its time limit is to miss it.

    Among the ended stages of the same status that lasted longer than the open
    one has so far, ``breach_share`` is the part that went over the limit.

    Stages are never paired. Ended ones are counted by length, in pieces of a
    minute; an open stage adds the totals of all longer pieces to a running
    count within its own. A status has at most as many pieces as its limit has
    minutes, and one for everything longer. So the totals stay few whatever the
    log's size, and single lengths are sent only for pieces with an open stage.
    """
    lasted = micros_between("changed_at", F.coalesce("next_at", F.lit(as_of).cast("timestamp")))
    limit = (F.col("limit") * MICROS_PER_HOUR).cast("long")
    piece = F.floor(F.least(F.col("lasted"), F.col("limit_micros") + piece_micros) / piece_micros)
    stages = limited_stages(t, as_of, limits_hours).withColumns({"lasted": lasted, "limit_micros": limit}).withColumn("piece", piece)
    ended, late = F.col("next_at").isNotNull(), F.col("lasted") > F.col("limit_micros")
    stages = stages.where(ended | ~late)

    totals = stages.groupBy("status_code", "piece").agg(
        F.count(F.when(ended, 1)).alias("total"), F.count(F.when(late, 1)).alias("over"), F.count(F.when(~ended, 1)).alias("open")
    )
    of_status = Window.partitionBy("status_code")
    longer = of_status.orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumns({"longer": F.coalesce(F.sum("total").over(longer), F.lit(0)), "over": F.sum("over").over(of_status)})
    totals = totals.where(F.col("open") > 0).select("status_code", "piece", "longer", "over")

    open_stage = F.when(~ended, F.struct("history_id", "request_id", "changed_at", "limit_micros", "longer", "over"))
    lengths = stages.join(F.broadcast(totals), ["status_code", "piece"]).groupBy("status_code", "piece", "lasted", open_stage.alias("stage")).count()
    within = Window.partitionBy("status_code", "piece").orderBy(F.desc("lasted")).rangeBetween(Window.unboundedPreceding, -1)
    longer_here = F.sum(F.when(F.col("stage").isNull(), F.col("count"))).over(within)
    counted = lengths.withColumn("comparable", F.coalesce(longer_here, F.lit(0))).where(F.col("stage").isNotNull())
    # A stage counts once for each row that the dictionary has for its status.
    counted = counted.withColumn("stage", F.explode(F.array_repeat("stage", F.col("count").cast("int"))))
    comparable = F.col("stage.longer") + F.col("comparable")
    return counted.select(
        "stage.history_id",
        "stage.request_id",
        "status_code",
        F.col("stage.changed_at").alias("stage_start"),
        ((F.col("stage.limit_micros") - F.col("lasted")) / MICROS_PER_HOUR).alias("hours_left"),
        comparable.alias("comparable_stages"),
        F.when(comparable > 0, F.col("stage.over") / comparable).alias("breach_share"),
    )


AGE_BUCKETS = ((24.0, "under 1 day"), (72.0, "1-3 days"), (168.0, "3-7 days"), (720.0, "7-30 days"))


def open_request_aging(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Open requests with the hours spent in their current status at ``as_of``.

    The status was entered at the request's latest log row up to ``as_of``
    (or, without one, at its last update). Buckets group the ages for a
    stuck-work overview.
    """
    opened = status_as(t, "current_status_id", "current_status").where(F.col("current_status").isin(*OPEN))
    r = t.pass_request.select("request_id", "request_number", "current_status_id", "updated_at").join(opened, "current_status_id")
    latest = latest_history(t, t.request_status_history.where(F.col("changed_at") <= F.lit(as_of)))
    entered = F.coalesce("latest_changed_at", "updated_at")
    hours = hours_between(entered, F.lit(as_of).cast("timestamp"))
    bucket = F.lit("over 30 days")
    for limit, label in reversed(AGE_BUCKETS):
        bucket = F.when(hours < F.lit(limit), F.lit(label)).otherwise(bucket)
    return r.join(latest.select("request_id", "latest_changed_at"), "request_id", "left").select(
        "request_id",
        "request_number",
        "current_status",
        entered.alias("entered_status_at"),
        hours.alias("hours_in_status"),
        bucket.alias("age_bucket"),
    )


def approver_decision_times(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Per deciding user and month: decisions, and approximate median and p90
    hours from the request entering review to the decision.

    The review start of a decision is the request's latest move to IN_REVIEW
    at or before it in log order. Quantiles use mergeable summaries, so a busy
    approval desk is combined map-side.
    """
    codes = status_as(t, "to_status_id", "code")
    h = t.request_status_history.select("history_id", "request_id", "to_status_id", "changed_by_user_id", "changed_at")
    h = h.join(codes, "to_status_id", "left")
    review = F.when(F.col("code") == "IN_REVIEW", F.col("changed_at"))
    h = with_last_seen(h, ["request_id"], LOG_ORDER, review, "review_started_at", log_day())
    d = h.where(F.col("code").isin("APPROVED", "REJECTED") & F.col("review_started_at").isNotNull()).select(
        "changed_by_user_id",
        utc_month("changed_at").alias("decision_month"),
        hours_between("review_started_at", "changed_at").alias("h"),
    )
    q = F.percentile_approx("h", [0.5, 0.9], accuracy)
    agg = d.groupBy("changed_by_user_id", "decision_month").agg(F.count(F.lit(1)).alias("decisions"), q.alias("q"))
    return agg.select(
        "changed_by_user_id", "decision_month", "decisions", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours")
    )


def stage_duration_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Per status: closed stages, and approximate p50, p90 and p99 hours spent in it.

    A stage runs from a log row to the request's next row; the last row of a
    request is still open and not counted. The figures help set the status
    time limits that :func:`sla_breaches` checks.
    """
    h = t.request_status_history.select("history_id", "request_id", "to_status_id", "changed_at")
    h = with_next(h, ["request_id"], LOG_ORDER, ["changed_at"], log_day()).where(F.col("next_changed_at").isNotNull())
    h = h.join(status_as(t, "to_status_id", "code"), "to_status_id", "left").select(
        status_code_or_id("to_status_id", "code").alias("status_code"),
        hours_between("changed_at", "next_changed_at").alias("h"),
    )
    q = F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy)
    agg = h.groupBy("status_code").agg(F.count(F.lit(1)).alias("stages"), q.alias("q"))
    return agg.select("status_code", "stages", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50_hours", "p90_hours", "p99_hours"])])
