"""Operational reports over requests and their status log.

Each report takes a :class:`~passflow.sources.Tables` bundle and returns a lazy
DataFrame. Dictionaries (status, pass type) join through size-checked
broadcasts; the user table joins by shuffle, after the request side has been
narrowed or aggregated where the report allows it. Lookups of one request or
one user first find the range of the matching ids, which reaches the large
table's Parquet scan as a pushed filter, then join on the ids themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passflow.functions.ordering import utc_day_number, with_next
from passflow.sources.tables import Tables


def status_as(t: Tables, id_col: str, code_col: str | None = None, name_col: str | None = None) -> DataFrame:
    """The status dictionary renamed for one role, e.g. current or target status."""
    cols = [F.col("status_id").alias(id_col)]
    if code_col:
        cols.append(F.col("status_code").alias(code_col))
    if name_col:
        cols.append(F.col("status_name").alias(name_col))
    return t.dim("status").select(*cols)


def pass_type_names(t: Tables) -> DataFrame:
    return t.dim("pass_type").select("pass_type_id", "pass_type_name")


def initiators(t: Tables, *extra: str) -> DataFrame:
    cols = [F.col("user_id").alias("initiator_id"), F.col("full_name").alias("initiator_name")]
    if "email" in extra:
        cols.append(F.col("email").alias("initiator_email"))
    return t.app_user.select(*cols)


def in_range_of(df: DataFrame, col: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``col`` lies between the smallest and largest value of ``col`` in ``ids``."""
    first, last = ids.agg(F.min(col), F.max(col)).first()
    # Bloom filters of the files can only answer an equality.
    return df.where(F.col(col) == F.lit(first) if first == last else F.col(col).between(F.lit(first), F.lit(last)))


def on_visit_date(requests: DataFrame, visit_date: dt.date) -> DataFrame:
    """Requests for one visit date.

    On the month-partitioned layout (a ``visit_month`` column) the matching
    month is added as a predicate, so the scan reads one partition folder.
    """
    out = requests.where(F.col("visit_date") == F.lit(visit_date))
    if "visit_month" in requests.columns:
        out = out.where(F.col("visit_month") == F.lit(visit_date.strftime("%Y-%m")))
    return out


def _with_request_dims(t: Tables, requests: DataFrame) -> DataFrame:
    """Inner joins of requests to pass type, current status and initiator."""
    return (
        requests.join(pass_type_names(t), "pass_type_id")
        .join(status_as(t, "current_status_id", "current_status_code", "current_status_name"), "current_status_id")
        .join(initiators(t, "email"), "initiator_id")
    )


LIST_COLUMNS = [
    "request_number",
    "pass_type_name",
    "visitor_full_name",
    "visit_date",
    "current_status_code",
    "current_status_name",
    "initiator_name",
    "created_at",
]


def request_list(t: Tables) -> DataFrame:
    """All requests with type, current status and initiator, newest first."""
    df = _with_request_dims(t, t.pass_request)
    return df.orderBy(F.desc("created_at"), F.asc("request_id")).select(*LIST_COLUMNS)


def search_requests(
    t: Tables,
    status_code: str | None = None,
    visit_date: dt.date | None = None,
    pass_type_name: str | None = None,
    initiator_email: str | None = None,
) -> DataFrame:
    """The request list under any mix of optional, exactly matched filters."""
    requests = t.pass_request
    if visit_date is not None:
        requests = on_visit_date(requests, visit_date)
    if initiator_email is not None:
        users = initiators(t, "email").where(F.col("initiator_email") == F.lit(initiator_email))
        requests = in_range_of(requests, "initiator_id", users).join(users, "initiator_id", "left_semi")
    df = _with_request_dims(t, requests)
    if status_code is not None:
        df = df.where(F.col("current_status_code") == F.lit(status_code))
    if pass_type_name is not None:
        df = df.where(F.col("pass_type_name") == F.lit(pass_type_name))
    return df.orderBy(F.desc("created_at"), F.asc("request_id")).select("request_id", *LIST_COLUMNS)


CARD_COLUMNS = [
    "request_id",
    "request_number",
    "pass_type_name",
    "visitor_full_name",
    "visitor_document",
    "visit_date",
    "current_status_code",
    "current_status_name",
    "comment",
    "rejection_reason",
    "initiator_name",
    "initiator_email",
    "created_at",
    "updated_at",
]


def request_card(t: Tables, request_number: str | None) -> DataFrame:
    """Full card of the request(s) holding one number; exact match."""
    requests = t.pass_request.where(F.col("request_number") == F.lit(request_number))
    return _with_request_dims(t, requests).select(*CARD_COLUMNS)


def first_number_in_status(t: Tables, status_code: str) -> str | None:
    """Number of the lowest-id request currently in a status (a report parameter)."""
    row = (
        t.pass_request.join(status_as(t, "current_status_id", "code"), "current_status_id")
        .where(F.col("code") == F.lit(status_code))
        .agg(F.min(F.struct("request_id", "request_number")).alias("m"))
        .first()
    )
    return None if row is None or row["m"] is None else row["m"]["request_number"]


def request_history(t: Tables, request_number: str | None) -> DataFrame:
    """Status changes of the request(s) holding one number, oldest first."""
    requests = t.pass_request.where(F.col("request_number") == F.lit(request_number))
    keys = requests.select("request_id", "request_number").dropDuplicates()
    df = (
        in_range_of(t.request_status_history, "request_id", keys)
        .join(keys, "request_id")
        .join(status_as(t, "from_status_id", "from_status_code", "from_status_name"), "from_status_id", "left")
        .join(status_as(t, "to_status_id", "to_status_code", "to_status_name"), "to_status_id")
        .join(t.app_user.select(F.col("user_id").alias("changed_by_user_id"), F.col("full_name").alias("changed_by")), "changed_by_user_id")
    )
    return df.orderBy("changed_at", "history_id").select(
        "history_id",
        "request_number",
        "from_status_code",
        "from_status_name",
        "to_status_code",
        "to_status_name",
        "changed_by",
        "comment",
        "changed_at",
    )


def count_by_status(t: Tables) -> DataFrame:
    """Requests per current status; counted before the dictionary join."""
    counts = t.pass_request.groupBy("current_status_id").agg(F.count(F.lit(1)).alias("request_count"))
    df = counts.join(status_as(t, "current_status_id", "status_code", "status_name"), "current_status_id")
    return df.orderBy(F.desc("request_count"), "status_code").select("status_code", "status_name", "request_count")


def count_by_status_name(t: Tables) -> DataFrame:
    """Requests per current status display name."""
    counts = t.pass_request.groupBy("current_status_id").agg(F.count(F.lit(1)).alias("n"))
    df = (
        counts.join(status_as(t, "current_status_id", None, "status_name"), "current_status_id")
        .groupBy("status_name")
        .agg(F.sum("n").cast("long").alias("request_count"))
    )
    return df.orderBy(F.desc("request_count"), "status_name")


def _requests_in_status(t: Tables, codes: tuple[str, ...], requests: DataFrame | None = None) -> DataFrame:
    requests = t.pass_request if requests is None else requests
    statuses = status_as(t, "current_status_id", "current_status").where(F.col("current_status").isin(*codes))
    return requests.join(statuses, "current_status_id")


def rejected_requests(t: Tables) -> DataFrame:
    """Rejected requests with reason and initiator, most recently updated first."""
    df = _requests_in_status(t, ("REJECTED",)).join(initiators(t), "initiator_id")
    return df.orderBy(F.desc("updated_at"), "request_id").select(
        "request_id", "request_number", "visitor_full_name", "visit_date", "rejection_reason", "initiator_name", "updated_at"
    )


def rejection_reasons(t: Tables) -> DataFrame:
    """Rejected requests with their reasons, without initiator details."""
    return _requests_in_status(t, ("REJECTED",)).select(
        "request_id", "request_number", "visitor_full_name", "rejection_reason"
    )


def requests_by_initiator(t: Tables, email: str) -> DataFrame:
    """Requests of the user(s) with one exact email, newest first."""
    users = initiators(t, "email").where(F.col("initiator_email") == F.lit(email))
    df = _requests_in_status_any(t, in_range_of(t.pass_request, "initiator_id", users)).join(users, "initiator_id")
    return df.orderBy(F.desc("created_at"), "request_id").select(
        "initiator_name", "request_id", "request_number", "visitor_full_name", "visit_date", "current_status", "created_at"
    )


def _requests_in_status_any(t: Tables, requests: DataFrame) -> DataFrame:
    return requests.join(status_as(t, "current_status_id", "current_status"), "current_status_id")


def requests_by_visit_date(t: Tables, visit_date: dt.date) -> DataFrame:
    """All requests for one visit date, in any status."""
    df = _with_request_dims(t, on_visit_date(t.pass_request, visit_date))
    return df.orderBy("request_number", "request_id").select(
        "request_id",
        "request_number",
        "visitor_full_name",
        "pass_type_name",
        F.col("current_status_code").alias("current_status"),
        "initiator_name",
    )


def avg_processing_hours(t: Tables) -> DataFrame:
    """Mean hours from creation to last update, rounded half away from zero.

    The sum of microsecond differences is kept as an exact decimal and the
    rounding is done in integer arithmetic, so no floating-point error enters
    before rounding: hundredths = (|S| + n*18e6) div (n*36e6), signed like S.
    """
    r = t.pass_request.where(F.col("created_at").isNotNull() & F.col("updated_at").isNotNull())
    diff = (F.unix_micros("updated_at") - F.unix_micros("created_at")).cast("decimal(38,0)")
    agg = r.agg(F.sum(diff).alias("s"), F.count(F.lit(1)).cast("decimal(38,0)").alias("n"))
    s, n = F.col("s"), F.col("n")
    half = n * F.lit(18_000_000).cast("decimal(38,0)")
    unit = n * F.lit(36_000_000).cast("decimal(38,0)")
    whole = agg.select(n.alias("n"), s.alias("s"), (F.abs(s) + half).alias("dividend"), unit.alias("unit"))
    hundredths = F.when(F.col("n") > 0, F.expr("dividend div unit") * F.signum("s"))
    return whole.select((hundredths / F.lit(100.0)).cast("double").alias("avg_processing_hours"))


def count_by_initiator(t: Tables) -> DataFrame:
    """Requests per initiator full name; users sharing a name are merged.

    Requests are counted per initiator id before the user join, so the heavy
    initiators are combined map-side instead of being shuffled row by row.
    """
    per_user = t.pass_request.groupBy("initiator_id").agg(F.count(F.lit(1)).alias("n"))
    df = per_user.join(initiators(t), "initiator_id").groupBy("initiator_name").agg(
        F.sum("n").cast("long").alias("requests_created")
    )
    return df.orderBy(F.desc("requests_created"), F.collate("initiator_name", "UNICODE"), "initiator_name")


def latest_history(t: Tables, history: DataFrame | None = None) -> DataFrame:
    """The latest row per request: greatest changed_at, then greatest history_id.

    A max over a struct is a partial aggregate, so hot requests are combined on
    the map side rather than sorted in one task as a window would.
    """
    history = t.request_status_history if history is None else history
    latest = history.groupBy("request_id").agg(
        F.max(F.struct("changed_at", "history_id", "to_status_id")).alias("l")
    )
    return latest.select(
        "request_id",
        F.col("l.to_status_id").alias("latest_status_id"),
        F.col("l.changed_at").alias("latest_changed_at"),
        F.col("l.history_id").alias("latest_history_id"),
    )


def latest_status_vs_current(t: Tables) -> DataFrame:
    """Each request's stored status beside the latest status in its log."""
    df = (
        t.pass_request.select("request_id", "request_number", "current_status_id")
        .join(latest_history(t), "request_id")
        .join(status_as(t, "current_status_id", "current_status_in_request"), "current_status_id")
        .join(status_as(t, "latest_status_id", "latest_status_in_history"), "latest_status_id")
    )
    return df.orderBy("request_number", "request_id").select(
        "request_id",
        "request_number",
        "current_status_in_request",
        "latest_status_in_history",
        F.col("latest_changed_at").alias("latest_history_changed_at"),
    )


def unfinished_requests(t: Tables) -> DataFrame:
    """Requests neither completed nor cancelled (rejected ones included)."""
    statuses = status_as(t, "current_status_id", "current_status").where(
        ~F.col("current_status").isin("COMPLETED", "CANCELLED")
    )
    df = t.pass_request.join(statuses, "current_status_id")
    return df.orderBy("visit_date", "created_at", "request_id").select(
        "request_id", "request_number", "visitor_full_name", "current_status", "visit_date", "created_at"
    )


# A request's log order: changed_at, then history_id.
LOG_ORDER = ["changed_at", "history_id"]


def log_day() -> Column:
    """The day of a log row, by which sequences in log order are cut into pieces."""
    return utc_day_number(F.unix_micros("changed_at"))


def stage_timeline(t: Tables) -> DataFrame:
    """Each status change with the time of the request's next change.

    The next change is taken over all log rows of the request before any row
    is filtered out by the joins, without sorting a runaway log in one
    task (:func:`passflow.functions.ordering.with_next`).
    """
    h = with_next(t.request_status_history, ["request_id"], LOG_ORDER, ["changed_at"], log_day())
    df = (
        h.join(t.pass_request.select("request_id", "request_number"), "request_id")
        .join(status_as(t, "to_status_id", "to_status"), "to_status_id")
        .join(status_as(t, "from_status_id", "from_status"), "from_status_id", "left")
    )
    return df.orderBy("request_number", "changed_at", "history_id").select(
        "history_id", "request_number", "from_status", "to_status", "changed_at", "next_changed_at"
    )


def preview_requests(t: Tables, n: int = 10) -> DataFrame:
    """The n requests with the smallest ids, as stored (a top-n, not a sample)."""
    return t.pass_request.orderBy("request_id").limit(n)


def status_dictionary(t: Tables) -> DataFrame:
    """The whole status dictionary, by id."""
    return t.status.orderBy("status_id")


def history_feed(t: Tables) -> DataFrame:
    """All status changes by display name, newest first."""
    df = (
        t.request_status_history.join(t.pass_request.select("request_id", "request_number"), "request_id")
        .join(status_as(t, "from_status_id", None, "from_status"), "from_status_id", "left")
        .join(status_as(t, "to_status_id", None, "to_status"), "to_status_id", "left")
    )
    return df.orderBy(F.desc("changed_at"), F.desc("history_id")).select(
        "history_id", "request_number", "from_status", "to_status", "changed_at"
    )


HISTORY_ITEM = ["history_id", "from_status_code", "to_status_code", "changed_by_user_id", "comment", "changed_at"]


def card_with_history(t: Tables) -> DataFrame:
    """Every request's card with its ordered status history nested inside.

    History is aggregated per request (a request's log is a short workflow
    path) and joined to the cards by request_id; a request without log rows
    gets an empty list.
    """
    h = (
        t.request_status_history.join(status_as(t, "from_status_id", "from_status_code"), "from_status_id", "left")
        .join(status_as(t, "to_status_id", "to_status_code"), "to_status_id", "left")
    )
    item = F.struct("changed_at", "history_id", *[c for c in HISTORY_ITEM if c not in ("history_id", "changed_at")])
    nested = h.groupBy("request_id").agg(F.array_sort(F.collect_list(item)).alias("items"))
    nested = nested.select(
        "request_id",
        F.transform("items", lambda x: F.struct(*[x[c].alias(c) for c in HISTORY_ITEM])).alias("history"),
    )
    cards = (
        t.pass_request.join(pass_type_names(t), "pass_type_id")
        .join(status_as(t, "current_status_id", "current_status_code"), "current_status_id")
        .join(t.app_user.select(F.col("user_id").alias("initiator_id"), F.col("email").alias("initiator_email")), "initiator_id")
    )
    empty = F.array().cast(nested.schema["history"].dataType)
    return cards.join(nested, "request_id", "left").select(
        "request_id",
        "request_number",
        "pass_type_name",
        "visitor_full_name",
        "visitor_document",
        "visit_date",
        "current_status_code",
        "comment",
        "rejection_reason",
        "initiator_email",
        "created_at",
        "updated_at",
        F.coalesce("history", empty).alias("history"),
    )


# Visibility policy by role id: who sees which requests. "own" limits to the
# viewer's requests, "all" shows everything, a tuple lists visible status codes.
DEFAULT_VISIBILITY = {1: "own", 2: "all", 3: ("APPROVED", "COMPLETED"), 4: "all"}


def visible_requests(t: Tables, viewer_id: int | None, policy: dict | None = None) -> DataFrame:
    """Requests one viewer may see under a role-based policy (a data filter)."""
    policy = DEFAULT_VISIBILITY if policy is None else policy
    viewer = t.app_user.where(F.col("user_id") == F.lit(viewer_id)).agg(F.min("role_id").alias("role_id")).first()
    rule = policy.get(viewer["role_id"]) if viewer is not None else None
    df = _requests_in_status_any(t, t.pass_request)
    if rule is None:
        df = df.where(F.lit(False))
    elif rule == "own":
        df = df.where(F.col("initiator_id") == F.lit(viewer_id))
    elif rule != "all":
        df = df.where(F.col("current_status").isin(*rule))
    return df.select("request_id", "request_number", "visitor_full_name", "visit_date", "current_status")


def first_user_with_role(t: Tables, role_id: int) -> int | None:
    row = t.app_user.where(F.col("role_id") == F.lit(role_id)).agg(F.min("user_id").alias("u")).first()
    return None if row is None else row["u"]


def daily_gate_list(t: Tables, visit_date: dt.date) -> DataFrame:
    """Approved passes expected at the gate on one visit date."""
    df = _requests_in_status(t, ("APPROVED",), on_visit_date(t.pass_request, visit_date)).join(pass_type_names(t), "pass_type_id")
    return df.orderBy("visitor_full_name", "request_id").select(
        "request_id", "request_number", "visitor_full_name", "visitor_document", "pass_type_name"
    )


def expired_approvals(t: Tables, as_of: dt.date) -> DataFrame:
    """Approved requests whose visit date passed without the pass being issued."""
    requests = t.pass_request.where(F.col("visit_date") < F.lit(as_of))
    df = _requests_in_status(t, ("APPROVED",), requests)
    return df.select(
        "request_id",
        "request_number",
        "visit_date",
        F.datediff(F.lit(as_of), F.col("visit_date")).alias("days_overdue"),
    )


def visit_load_by_day(t: Tables, as_of: dt.date) -> DataFrame:
    """Expected visits per upcoming day and pass type, from open requests."""
    requests = t.pass_request.where(F.col("visit_date") >= F.lit(as_of))
    df = _requests_in_status(t, ("CREATED", "IN_REVIEW", "APPROVED"), requests).join(pass_type_names(t), "pass_type_id")
    return df.groupBy("visit_date", "pass_type_name").agg(
        F.count(F.lit(1)).alias("expected_visits"),
        F.count(F.when(F.col("current_status") == "APPROVED", 1)).alias("approved"),
    )


def initiator_summary(t: Tables) -> DataFrame:
    """Per initiator: requests filed, open, rejected, and the last filing time.

    Requests are aggregated per initiator id first (map-side combine handles a
    heavy front desk), then joined to the users.
    """
    r = t.pass_request.join(status_as(t, "current_status_id", "code"), "current_status_id", "left")
    per_user = r.groupBy("initiator_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("code").isin("CREATED", "IN_REVIEW", "APPROVED"), 1)).alias("open_requests"),
        F.count(F.when(F.col("code") == "REJECTED", 1)).alias("rejected"),
        F.max("created_at").alias("last_created_at"),
    )
    users = t.app_user.select(F.col("user_id").alias("initiator_id"), "email", "full_name")
    return per_user.join(users, "initiator_id").select(
        F.col("initiator_id").alias("user_id"),
        "email",
        "full_name",
        "requests",
        "open_requests",
        "rejected",
        "last_created_at",
    )
