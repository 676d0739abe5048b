"""Loads and mutations of the stored tables.

Parquet files are not updated in place. A load returns the rows it adds,
which the jobs append to the table as new part files; a mutation (edits,
merges, purges, compaction) returns a new version of the table, which the
jobs write to a new folder. Keys of inserted rows come from
``max(existing id) + batch_seq``: unique, above every stored id and rising
with arrival, with no global sort or single-task numbering. Ties inside a
batch ("the first row in batch_seq order wins") are settled with a min over a
struct led by batch_seq, which combines map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.functions.columns import as_text, cut_to_limit, text_length_over
from passflow.model import (
    APP_USER,
    PASS_REQUEST,
    PASS_TYPE,
    REQUEST_STATUS_HISTORY,
    SEED_PASS_TYPES,
    SEED_ROLES,
    SEED_STATUSES,
    STATUS,
    USER_ROLE,
)
from passflow.operators.checks import (
    request_batch_flags,
    validate_history_batch,
    validate_request_batch,
    validate_user_batch,
)
from passflow.operators.reports import latest_history, status_as
from passflow.operators.resolve import (
    one_row_per_delivery,
    pass_types_by_name,
    requests_by_number,
    roles_by_name,
    statuses_by_code,
    users_by_email,
)
from passflow.sources.tables import Tables


@dataclass
class LoadResult:
    """Rows a load adds, and the intake violations it quarantines."""

    inserted: DataFrame
    quarantine: DataFrame


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest stored id, 0 for an empty table (one aggregate, one value)."""
    row = df.agg(F.max(id_col).alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"])


def first_per_key(df: DataFrame, keys: list[str], carry: list[str], order: str = "batch_seq") -> DataFrame:
    """The row with the smallest ``order`` per key, as a partial aggregate."""
    best = df.groupBy(*keys).agg(F.min(F.struct(order, *carry)).alias("b"))
    return best.select(*keys, "b.*")


def insert_ignore(target: DataFrame, batch: DataFrame, keys: list[str], carry: list[str], order: str = "batch_seq") -> DataFrame:
    """Rows of ``batch`` to insert when a key clash keeps the existing row.

    A key already stored wins over the batch; within the batch, the first row
    in ``order`` wins. Returns one row per new key: keys, ``order`` and
    ``carry`` columns.
    """
    fresh = batch.join(target.select(*keys), keys, "left_anti")
    return first_per_key(fresh, keys, carry, order)


def assign_ids(rows: DataFrame, target: DataFrame, id_col: str, order: str = "batch_seq", above: int = 0) -> DataFrame:
    """Give new rows ids above every id of ``target`` and above ``above``, rising with ``order``.

    ``max(id) + order`` needs one aggregate of the target and no sort or
    single-task numbering; ``order`` must be unique among the rows.
    """
    return rows.withColumn(id_col, F.lit(max(above, max_id(target, id_col))) + F.col(order))


def cut_to_limits(rows: DataFrame, spec) -> DataFrame:
    """Rows in their stored form: trailing spaces past a column's character limit are cut."""
    return rows.withColumns({c: cut_to_limit(c, n) for c, n in spec.lengths.items() if c in rows.columns})


def apply_defaults(batch: DataFrame, spec, now: dt.datetime) -> DataFrame:
    """Add the declared columns a batch omits, with their defaults.

    ``is_active`` defaults to true and the creation, update and change times
    to ``now``; any other omitted column is null. A column the batch has keeps
    its values, explicit nulls included.
    """
    defaults = {
        "is_active": F.lit(True),
        "created_at": F.lit(now).cast("timestamp"),
        "updated_at": F.lit(now).cast("timestamp"),
        "changed_at": F.lit(now).cast("timestamp"),
    }
    for name, dtype in spec.columns:
        if name not in batch.columns:
            batch = batch.withColumn(name, defaults.get(name, F.lit(None)).cast(dtype))
    return batch


class BatchRefused(ValueError):
    """A strict load met at least one violation and loaded nothing."""


def validate_batch(batch: DataFrame, violations: DataFrame, mode: str = "quarantine") -> DataFrame:
    """The rows of ``batch`` that may load, given its violations.

    ``strict`` refuses the whole batch when any violation exists, as one
    transaction would; ``quarantine`` passes on every row without a
    violation (the violations are kept by the caller).
    """
    if mode == "strict":
        if not violations.isEmpty():
            raise BatchRefused("the batch has rule violations; nothing was loaded")
        return batch
    if mode != "quarantine":
        raise ValueError(f"unknown mode {mode!r}")
    return batch.join(violations.select("batch_seq").distinct(), "batch_seq", "left_anti")


def load_users(t: Tables, batch: DataFrame, now: dt.datetime, mode: str = "quarantine", above: int = 0) -> LoadResult:
    """Insert intake users whose exact email is new.

    Rows resolve their role by exact name (unresolved rows are dropped);
    refused rows (missing fields, names over 150 characters) are quarantined.
    Per new email the first valid row in batch_seq order is inserted, with
    ``is_active`` and ``created_at`` defaulted, with an id above ``above``.
    """
    quarantine = validate_user_batch(t, batch)
    b = one_row_per_delivery(batch)
    refused = quarantine.where(F.col("rule") != "UNRESOLVED")
    valid = validate_batch(b, refused, mode).join(roles_by_name(t), "role_name")
    first = insert_ignore(t.app_user, valid, ["email"], ["full_name", "role_id"])
    rows = first.select("batch_seq", cut_to_limit("full_name", 150).alias("full_name"), "email", "role_id")
    inserted = apply_defaults(assign_ids(rows, t.app_user, "user_id", above=above), APP_USER, now).select(*APP_USER.column_names)
    return LoadResult(inserted, quarantine)


REQUEST_VALUES = ["request_number", "pass_type_id", "initiator_id", "current_status_id", "visitor_full_name",
                  "visitor_document", "visit_date", "comment", "rejection_reason", "created_at", "updated_at"]


def load_requests(t: Tables, batch: DataFrame, mode: str = "quarantine", above: int = 0) -> LoadResult:
    """Insert intake requests whose number is new; timestamps are kept, no log is written.

    A row with any violation (which includes every unresolved name, email or
    code) is not inserted. Trailing spaces past a character limit are cut;
    then, per new number, the first passing row wins. Ids lie above ``above``.
    """
    quarantine = validate_request_batch(t, batch)
    resolved, _ = request_batch_flags(t, one_row_per_delivery(batch))
    ok = cut_to_limits(validate_batch(resolved, quarantine, mode), PASS_REQUEST)
    first = insert_ignore(t.pass_request, ok, ["request_number"], [c for c in REQUEST_VALUES if c != "request_number"])
    inserted = assign_ids(first, t.pass_request, "request_id", above=above)
    return LoadResult(inserted.select(*PASS_REQUEST.column_names), quarantine)


def resolve_history_batch(t: Tables, batch: DataFrame) -> DataFrame:
    """Intake status changes with request, statuses and actor resolved to ids.

    Unresolvable rows are dropped; a null from-code stays null.
    """
    b = (
        one_row_per_delivery(batch)
        .join(requests_by_number(t), "request_number")
        .join(statuses_by_code(t, "to_status_code", "to_status_id"), "to_status_code")
        .join(users_by_email(t, "actor_email", "changed_by_user_id"), "actor_email")
        .join(statuses_by_code(t, "from_status_code", "from_status_id"), "from_status_code", "left")
    )
    return b.where(F.col("from_status_code").isNull() | F.col("from_status_id").isNotNull())


HISTORY_KEY = ["request_id", "to_status_id", "changed_at"]


def append_history(t: Tables, batch: DataFrame, logged: DataFrame | None = None) -> LoadResult:
    """Append intake transitions new on (request, target status, time).

    ``logged`` holds keys already appended by earlier runs (the stored log by
    default). No legality, role or lateness check applies, and requests are
    left as they are.
    """
    logged = t.request_status_history if logged is None else logged
    first = insert_ignore(logged, resolve_history_batch(t, batch), HISTORY_KEY, ["from_status_id", "changed_by_user_id", "comment"])
    inserted = assign_ids(first, t.request_status_history, "history_id").select(*REQUEST_STATUS_HISTORY.column_names)
    return LoadResult(inserted, validate_history_batch(t, batch))


@dataclass
class CreateResult:
    report: DataFrame
    requests: DataFrame
    history: DataFrame


def form_outcomes(t: Tables, forms: DataFrame) -> DataFrame:
    """What becomes of each form: ``field`` names the one that refuses it, null if it is accepted.

    Besides, a row has only the number, as given and as stored, and the ids
    found, so that the forms' texts aren't sent from lookup to lookup.
    """
    too_long = lambda c: F.coalesce(text_length_over(c, PASS_REQUEST.lengths[c]), F.lit(False))
    visitor = F.when(F.col("visitor_full_name").isNull() | too_long("visitor_full_name"), "visitor_full_name").when(F.col("visit_date").isNull(), "visit_date")
    f = one_row_per_delivery(forms.select("batch_seq", "request_number", "pass_type_name", "initiator_email", visitor.alias("visitor_field")))
    f = f.join(pass_types_by_name(t), "pass_type_name", "left").join(users_by_email(t, "initiator_email", "initiator_id"), "initiator_email", "left")
    other_field = F.when(F.col("pass_type_id").isNull(), "pass_type_name").when(F.col("initiator_id").isNull(), "initiator_email").otherwise(F.col("visitor_field"))
    f = f.select("batch_seq", F.col("request_number").alias("given_number"), "request_number", "pass_type_id", "initiator_id", other_field.alias("other_field"))
    f = cut_to_limits(f.withColumn("number_over", too_long("request_number")), PASS_REQUEST)

    # Who has each number: a stored request, or else the earliest form with nothing else amiss.
    able = F.when(~F.col("number_over") & F.col("other_field").isNull(), F.col("batch_seq"))
    stored = t.pass_request.select("request_number", F.lit(True).alias("stored"), F.lit(None).cast("long").alias("able"))
    holders = stored.unionByName(f.select("request_number", F.lit(False).alias("stored"), able.alias("able")))
    holders = holders.groupBy("request_number").agg(F.max("stored").alias("stored"), F.min("able").alias("taken_by"))
    f = f.join(holders, "request_number", "left")
    taken = F.coalesce(F.col("stored") | (F.col("batch_seq") > F.col("taken_by")), F.lit(False))
    no_number = F.col("request_number").isNull() | F.col("number_over") | taken
    field = F.when(no_number, "request_number").otherwise(F.col("other_field"))
    return f.select("batch_seq", "given_number", "request_number", "pass_type_id", "initiator_id", field.alias("field"))


def create_requests(t: Tables, forms: DataFrame, now: dt.datetime, store: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> CreateResult:
    """Turn submitted forms into CREATED requests with their first log row.

    Fields are checked in order and the first failure names the field:
    request_number (missing, over 30 characters, stored already, or taken by
    an earlier form that was accepted), pass_type_name, initiator_email,
    visitor_full_name (missing or over 150 characters), visit_date. Trailing
    spaces past a limit don't count and are cut before numbers are compared.

    All three results follow from the forms' outcomes. ``store`` may write
    those and read them back, so that they are worked out once.
    """
    f = store(form_outcomes(t, forms))
    report = f.select(
        "batch_seq",
        F.col("given_number").alias("request_number"),
        F.when(F.col("field").isNull(), "CREATED").otherwise("REFUSED").alias("outcome"),
        "field",
    )
    accepted = f.where(F.col("field").isNull())
    created = _status_id(t, "CREATED")
    base_r = max_id(t.pass_request, "request_id")
    base_h = max_id(t.request_status_history, "history_id")
    now_ts = F.lit(now).cast("timestamp")
    texts = one_row_per_delivery(forms.select("batch_seq", "visitor_full_name", "visitor_document", "visit_date", "comment"))
    requests = accepted.join(cut_to_limits(texts, PASS_REQUEST), "batch_seq").select(
        (F.lit(base_r) + F.col("batch_seq")).alias("request_id"),
        "request_number",
        "pass_type_id",
        "initiator_id",
        F.lit(created).cast("long").alias("current_status_id"),
        "visitor_full_name",
        "visitor_document",
        "visit_date",
        "comment",
        F.lit(None).cast("string").alias("rejection_reason"),
        now_ts.alias("created_at"),
        now_ts.alias("updated_at"),
    )
    history = accepted.select(
        (F.lit(base_h) + F.col("batch_seq")).alias("history_id"),
        (F.lit(base_r) + F.col("batch_seq")).alias("request_id"),
        F.lit(None).cast("long").alias("from_status_id"),
        F.lit(created).cast("long").alias("to_status_id"),
        F.col("initiator_id").alias("changed_by_user_id"),
        F.lit(None).cast("string").alias("comment"),
        now_ts.alias("changed_at"),
    )
    return CreateResult(report, requests, history)


def _status_id(t: Tables, code: str) -> int | None:
    """Id of a status code in the dictionary (lowest if repeated)."""
    row = t.status.where(F.col("status_code") == F.lit(code)).agg(F.min("status_id").alias("s")).first()
    return None if row is None else row["s"]


EDITABLE = [("visitor_full_name", "string"), ("visitor_document", "string"), ("visit_date", "date"), ("comment", "string")]


@dataclass
class UpdateResult:
    table: DataFrame
    applied: DataFrame
    refused: DataFrame


def latest_edits(edits: DataFrame) -> DataFrame:
    """The newest edit (largest batch_seq) per request_id."""
    newest = edits.groupBy("request_id").agg(F.max(F.struct("batch_seq", *[c for c, _ in EDITABLE])).alias("e"))
    return newest.select("request_id", "e.*")


def update_requests(t: Tables, edits: DataFrame, now: dt.datetime) -> UpdateResult:
    """Apply the newest edit per request; completed and unknown requests stay unchanged.

    ``updated_at`` moves on every edited request, even if no value differs.
    """
    new = latest_edits(edits).select("request_id", *[F.col(c).alias(f"new_{c}") for c, _ in EDITABLE], F.lit(True).alias("edited"))
    completed = status_as(t, "current_status_id", "code").where(F.col("code") == "COMPLETED").select(
        "current_status_id", F.lit(True).alias("is_completed")
    )
    r = t.pass_request.join(new, "request_id", "left").join(completed, "current_status_id", "left")
    apply = F.col("edited").isNotNull() & F.col("is_completed").isNull()
    cols = []
    for c in PASS_REQUEST.column_names:
        if c in dict(EDITABLE):
            cols.append(F.when(apply, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(apply, F.lit(now).cast("timestamp")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    table = r.select(*cols)
    applied = r.where(apply)
    refused = edits_refused(t, edits)
    return UpdateResult(table, applied, refused)


def edits_to_completed_requests(t: Tables, edits: DataFrame) -> DataFrame:
    """Incoming edits aimed at completed requests (to drop before applying)."""
    done = status_as(t, "current_status_id", "code").where(F.col("code") == "COMPLETED").select("current_status_id")
    completed_ids = t.pass_request.join(done, "current_status_id", "left_semi").select("request_id")
    return edits.join(completed_ids, "request_id", "left_semi").select("batch_seq", "request_id", "edited_at")


def edits_refused(t: Tables, edits: DataFrame) -> DataFrame:
    """Edits of unknown requests (reason UNKNOWN_REQUEST) or completed ones (COMPLETED)."""
    unknown = edits.join(t.pass_request.select("request_id"), "request_id", "left_anti").select(
        "batch_seq", "request_id", F.lit("UNKNOWN_REQUEST").alias("reason")
    )
    completed = edits_to_completed_requests(t, edits).select("batch_seq", "request_id", F.lit("COMPLETED").alias("reason"))
    return unknown.unionByName(completed)


def field_audit(t: Tables, edits: DataFrame, now: dt.datetime) -> DataFrame:
    """Every field value the edit batch changes, as old and new text.

    Only edited rows can change, so the audit is taken from the applied edits
    rather than by comparing whole table versions.
    """
    applied = update_requests(t, edits, now).applied
    now_ts = F.lit(now).cast("timestamp")
    fields = [(c, kind, F.col(c), F.col(f"new_{c}")) for c, kind in EDITABLE]
    fields.append(("updated_at", "timestamp", F.col("updated_at"), now_ts))
    items = [
        F.when(
            ~old.eqNullSafe(new),
            F.struct(F.lit(c).alias("field"), as_text(old, kind).alias("old_value"), as_text(new, kind).alias("new_value")),
        )
        for c, kind, old, new in fields
    ]
    changed = applied.select("request_id", F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("d"))
    return changed.select("request_id", F.lit("UPDATE").alias("operation"), "d.*", now_ts.alias("changed_at"))


@dataclass
class DeleteResult:
    requests: DataFrame
    history: DataFrame
    deleted_ids: DataFrame


def delete_requests_cascade(t: Tables, requests_to_delete: DataFrame) -> DeleteResult:
    """Delete requests by id together with all their status history."""
    ids = requests_to_delete.select("request_id").distinct()
    return DeleteResult(
        t.pass_request.join(ids, "request_id", "left_anti"),
        t.request_status_history.join(ids, "request_id", "left_anti"),
        ids,
    )


def stale_cancelled_requests(t: Tables, updated_before: dt.datetime) -> DataFrame:
    """Cancelled requests last updated before an instant (purge candidates)."""
    cancelled = status_as(t, "current_status_id", "code").where(F.col("code") == "CANCELLED").select("current_status_id")
    return t.pass_request.where(F.col("updated_at") < F.lit(updated_before)).join(cancelled, "current_status_id", "left_semi")


@dataclass
class RestrictResult:
    report: DataFrame
    users: DataFrame


def delete_restrict(t: Tables, candidates: DataFrame | None = None) -> RestrictResult:
    """Delete users (inactive ones by default) unless something still refers to them.

    References are reduced to distinct ids per referring table before they
    meet the candidates, so the large tables contribute one row per user.
    """
    cands = t.app_user.where(~F.col("is_active")) if candidates is None else candidates
    cands = cands.select("user_id").distinct()
    by_request = t.pass_request.select(F.col("initiator_id").alias("user_id")).distinct().withColumn("in_request", F.lit(True))
    by_history = (
        t.request_status_history.select(F.col("changed_by_user_id").alias("user_id")).distinct().withColumn("in_history", F.lit(True))
    )
    flagged = cands.join(by_request, "user_id", "left").join(by_history, "user_id", "left")
    blocked_by = F.concat_ws(
        ",",
        F.when(F.col("in_request"), F.lit("pass_request")),
        F.when(F.col("in_history"), F.lit("request_status_history")),
    )
    report = flagged.select(
        "user_id",
        (F.col("in_request").isNull() & F.col("in_history").isNull()).alias("deleted"),
        F.when(blocked_by != "", blocked_by).alias("blocked_by"),
    )
    gone = report.where(F.col("deleted")).select("user_id")
    return RestrictResult(report, t.app_user.join(gone, "user_id", "left_anti"))


@dataclass
class SyncResult:
    table: DataFrame
    changes: DataFrame


def sync_status_from_history(t: Tables, now: dt.datetime) -> SyncResult:
    """Merge the latest logged status into requests whose stored status disagrees."""
    latest = latest_history(t).select("request_id", "latest_status_id")
    r = t.pass_request.join(latest, "request_id", "left")
    differs = F.col("latest_status_id").isNotNull() & ~F.col("current_status_id").eqNullSafe(F.col("latest_status_id"))
    changes = r.where(differs).select(
        "request_id", F.col("current_status_id").alias("old_status_id"), F.col("latest_status_id").alias("new_status_id")
    )
    cols = []
    for c in PASS_REQUEST.column_names:
        if c == "current_status_id":
            cols.append(F.when(differs, F.col("latest_status_id")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(differs, F.lit(now).cast("timestamp")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return SyncResult(r.select(*cols), changes)


def with_statuses(requests: DataFrame, changes: DataFrame, now: dt.datetime) -> DataFrame:
    """Requests with the status changes of :func:`sync_status_from_history` applied, from its few changed rows."""
    new = changes.select("request_id", "new_status_id").distinct()
    differs = F.col("new_status_id").isNotNull() & ~F.col("current_status_id").eqNullSafe(F.col("new_status_id"))
    merged = {
        "current_status_id": F.when(differs, F.col("new_status_id")).otherwise(F.col("current_status_id")),
        "updated_at": F.when(differs, F.lit(now).cast("timestamp")).otherwise(F.col("updated_at")),
    }
    return requests.join(new, "request_id", "left").select(*[merged.get(c, F.col(c)).alias(c) for c in PASS_REQUEST.column_names])


def dedup_history_log(t: Tables) -> DataFrame:
    """The log with one row per (request, target status, time): the earliest inserted."""
    rest = [c for c in REQUEST_STATUS_HISTORY.column_names if c not in HISTORY_KEY and c != "history_id"]
    kept = t.request_status_history.groupBy(*HISTORY_KEY).agg(F.min(F.struct("history_id", *rest)).alias("k"))
    return kept.select(*[F.col(c) if c in HISTORY_KEY else F.col(f"k.{c}") for c in REQUEST_STATUS_HISTORY.column_names])


def seed_rows(t: Tables) -> dict[str, DataFrame]:
    """Dictionary seed rows not yet present by id or by name, per dictionary."""
    spark = t.spark
    out = {}
    for spec, rows, name_col in ((USER_ROLE, SEED_ROLES, "role_name"), (PASS_TYPE, SEED_PASS_TYPES, "pass_type_name"), (STATUS, SEED_STATUSES, "status_code")):
        seed = spark.createDataFrame(rows, spec.schema)
        current = t.frame(spec.name)
        seed = seed.join(current.select(spec.key), spec.key, "left_anti").join(current.select(name_col), name_col, "left_anti")
        if spec is STATUS:
            seed = seed.join(current.select("status_name"), "status_name", "left_anti")
        out[spec.name] = seed.select(*spec.column_names)
    return out



def snapshot_diff(
    before: DataFrame, after: DataFrame, key: str, fields: list[tuple[str, str]], now: dt.datetime
) -> DataFrame:
    """Field-level differences between two versions of a table, by key.

    A key only in ``after`` is an INSERT, only in ``before`` a DELETE, in
    both an UPDATE; each field whose values differ (null-safe) gives one row
    of old and new text. ``fields`` pairs column names with their kind
    (``string``, ``date`` or ``timestamp``). This compares whole versions
    with a full outer join; when the change is known (an edit batch),
    :func:`field_audit` derives the same rows from the changed rows alone.
    """
    old = before.select(key, *[F.col(f).alias(f"old_{f}") for f, _ in fields], F.lit(True).alias("_before"))
    new = after.select(key, *[F.col(f).alias(f"new_{f}") for f, _ in fields], F.lit(True).alias("_after"))
    both = old.join(new, key, "full_outer")
    operation = F.when(F.col("_before").isNull(), "INSERT").when(F.col("_after").isNull(), "DELETE").otherwise("UPDATE")
    items = [
        F.when(
            ~F.col(f"old_{f}").eqNullSafe(F.col(f"new_{f}")),
            F.struct(F.lit(f).alias("field"), as_text(f"old_{f}", kind).alias("old_value"), as_text(f"new_{f}", kind).alias("new_value")),
        )
        for f, kind in fields
    ]
    changed = both.select(key, operation.alias("operation"), F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("d"))
    return changed.select(key, "operation", "d.*", F.lit(now).cast("timestamp").alias("changed_at"))
