"""Integrity and workflow checks that report every violation.

Spark's Parquet tables enforce no key, length or reference, so the declared
rules of :mod:`passflow.model` are checked here as queries. Each check returns
one row per violation instead of stopping at the first, and most read each
table once: a row's violations are collected into an array and exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passflow.functions.columns import blank_reason, text_length_over
from passflow.model import APP_USER, PASS_REQUEST, REQUEST_STATUS_HISTORY, STORED, TableSpec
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


def explode_flags(df: DataFrame, keep: list[str], flags: list[tuple[Column, dict[str, Column]]]) -> DataFrame:
    """One output row per (row, raised flag); a flag carries its own columns."""
    items = [F.when(cond, F.struct(*[v.alias(k) for k, v in fields.items()])) for cond, fields in flags]
    raised = F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("v")
    return df.select(*keep, raised).select(*keep, "v.*")


def check_not_null(t: Tables, specs: tuple[TableSpec, ...] = (APP_USER, PASS_REQUEST, REQUEST_STATUS_HISTORY)) -> DataFrame:
    """Every null in a column declared NOT NULL: table_name, row_id, column_name."""
    parts = []
    for spec in specs:
        df = t.frame(spec.name)
        flags = [(F.col(c).isNull(), {"column_name": F.lit(c)}) for c in spec.not_null]
        rows = explode_flags(df.select(*spec.not_null, F.col(spec.key).alias("row_id")), ["row_id"], flags)
        parts.append(rows.select(F.lit(spec.name).alias("table_name"), "row_id", "column_name"))
    return _union(parts)


def check_length(t: Tables, specs: tuple[TableSpec, ...] | None = None) -> DataFrame:
    """Text longer than its limit once trailing spaces are cut; value_length is untrimmed."""
    specs = tuple(s for s in STORED if s.lengths) if specs is None else specs
    parts = []
    for spec in specs:
        df = t.frame(spec.name)
        flags = [
            (text_length_over(c, n), {"column_name": F.lit(c), "value_length": F.length(c)})
            for c, n in spec.lengths.items()
        ]
        rows = explode_flags(df.select(*spec.lengths, F.col(spec.key).alias("row_id")), ["row_id"], flags)
        parts.append(rows.select(F.lit(spec.name).alias("table_name"), "row_id", "column_name", "value_length"))
    return _union(parts)


def check_unique(t: Tables, specs: tuple[TableSpec, ...] = STORED) -> DataFrame:
    """Every row sharing a key or unique value with another row of its table.

    All tables' (column, value) pairs go through one aggregation that finds
    repeated values, and a semi-join brings back the rows holding them; no
    value's rows are gathered into one task.
    """
    pairs = []
    for spec in specs:
        df = t.frame(spec.name)
        items = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("clashing_value")) for c in spec.unique]
        )
        pairs.append(
            df.select(F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("row_id"), F.inline(items)).where(
                F.col("clashing_value").isNotNull()
            )
        )
    every = _union(pairs)
    repeated = (
        every.groupBy("table_name", "column_name", "clashing_value")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    return every.join(repeated, ["table_name", "column_name", "clashing_value"], "left_semi").select(
        "table_name", "column_name", "clashing_value", "row_id"
    )


def check_foreign_keys(t: Tables, specs: tuple[TableSpec, ...] = STORED) -> DataFrame:
    """References whose non-null value has no parent row."""
    parts = []
    for spec in specs:
        for fk in spec.foreign_keys:
            child = t.frame(spec.name).where(F.col(fk.column).isNotNull())
            parent_ids = t.frame(fk.parent).select(F.col(fk.parent_column).alias(fk.column))
            missing = child.join(parent_ids, fk.column, "left_anti")
            parts.append(
                missing.select(
                    F.lit(spec.name).alias("table_name"),
                    F.col(spec.key).alias("row_id"),
                    F.lit(fk.column).alias("column_name"),
                    F.col(fk.column).cast("long").alias("missing_value"),
                )
            )
    return _union(parts)


def check_rejection_reason(t: Tables) -> DataFrame:
    """Rejected requests whose reason is null or only spaces (a tab is content)."""
    rejected = status_as(t, "current_status_id", "code").where(F.col("code") == "REJECTED").select("current_status_id")
    return (
        t.pass_request.join(rejected, "current_status_id", "left_semi")
        .where(blank_reason("rejection_reason"))
        .select("request_id", "request_number", "rejection_reason")
    )


def _rule_pairs(t: Tables) -> DataFrame:
    return t.transition_rule.select(F.col("from_status_id").alias("rf"), F.col("to_status_id").alias("rt"), F.col("role_id").alias("rr"))


def illegal_transitions(t: Tables) -> DataFrame:
    """Logged moves whose (from, to) pair no rule allows; null from equals null."""
    rules = _rule_pairs(t)
    h = t.request_status_history
    cond = h["from_status_id"].eqNullSafe(rules["rf"]) & (h["to_status_id"] == rules["rt"])
    return h.join(rules, cond, "left_anti").select("history_id", "request_id", "from_status_id", "to_status_id")


def unauthorized_transitions(t: Tables) -> DataFrame:
    """Allowed moves made by a user whose present role may not make them."""
    rules = _rule_pairs(t)
    actors = t.app_user.select(F.col("user_id").alias("changed_by_user_id"), F.col("role_id").alias("actor_role_id"))
    h = t.request_status_history.join(actors, "changed_by_user_id")
    pair = h["from_status_id"].eqNullSafe(rules["rf"]) & (h["to_status_id"] == rules["rt"])
    legal = h.join(rules, pair, "left_semi")
    role_ok = pair & h["actor_role_id"].eqNullSafe(rules["rr"])
    return legal.join(rules, role_ok, "left_anti").select(
        "history_id", "request_id", "changed_by_user_id", "actor_role_id", "from_status_id", "to_status_id"
    )


def status_drift(t: Tables) -> DataFrame:
    """Requests whose stored status disagrees with their latest log row, or that have no log."""
    r = t.pass_request.select("request_id", "request_number", "current_status_id")
    latest = latest_history(t).select("request_id", "latest_status_id", F.lit(True).alias("has_log"))
    joined = r.join(latest, "request_id", "left")
    drift = F.when(F.col("has_log").isNull(), F.lit("NO_HISTORY")).when(
        ~F.col("current_status_id").eqNullSafe(F.col("latest_status_id")), F.lit("MISMATCH")
    )
    return joined.select("request_id", "request_number", drift.alias("drift"), "current_status_id", "latest_status_id").where(
        F.col("drift").isNotNull()
    )


def completed_at(t: Tables) -> DataFrame:
    """request_id and the time of its latest move to COMPLETED."""
    done = status_as(t, "to_status_id", "code").where(F.col("code") == "COMPLETED").select("to_status_id")
    return (
        t.request_status_history.join(done, "to_status_id", "left_semi")
        .groupBy("request_id")
        .agg(F.max("changed_at").alias("completed_at"))
    )


def edits_after_completion(t: Tables) -> DataFrame:
    """Requests updated after they were completed."""
    return (
        t.pass_request.select("request_id", "request_number", "updated_at")
        .join(completed_at(t), "request_id")
        .where(F.col("updated_at") > F.col("completed_at"))
        .select("request_id", "request_number", "completed_at", "updated_at")
    )


QUALITY_CHECKS = {
    "check_not_null": check_not_null,
    "check_length": check_length,
    "check_unique": check_unique,
    "check_foreign_keys": check_foreign_keys,
    "check_rejection_reason": check_rejection_reason,
    "illegal_transitions": illegal_transitions,
    "unauthorized_transitions": unauthorized_transitions,
    "status_drift": status_drift,
    "edits_after_completion": edits_after_completion,
}


def quality_details(t: Tables) -> dict[str, DataFrame]:
    """Each quality check's detail rows, by check name."""
    return {name: check(t) for name, check in QUALITY_CHECKS.items()}


def quality_summary(details: dict[str, DataFrame]) -> DataFrame:
    """One row per check with its violation count, zero included."""
    parts = [df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations") for name, df in details.items()]
    return _union(parts)


# Batch validation: one row per (delivery, rule, column).


def _violations(df: DataFrame, flags: list[tuple[Column, str, str]]) -> DataFrame:
    items = [(cond, {"rule": F.lit(rule), "column_name": F.lit(col)}) for cond, rule, col in flags]
    return explode_flags(df, ["batch_seq"], items).select("batch_seq", "rule", "column_name")


def request_batch_flags(t: Tables, batch: DataFrame) -> tuple[DataFrame, list[tuple[Column, str, str]]]:
    """The batch with resolved ids, and the rule conditions over it."""
    b = (
        batch.join(pass_types_by_name(t, "pass_type_name", "pass_type_id"), "pass_type_name", "left")
        .join(statuses_by_code(t, "status_code", "current_status_id"), "status_code", "left")
        .join(users_by_email(t, "initiator_email", "initiator_id"), "initiator_email", "left")
    )
    flags = [(F.col(c).isNull(), "NOT_NULL", c) for c in (
        "request_number", "pass_type_name", "initiator_email", "status_code", "visitor_full_name", "visit_date", "created_at", "updated_at"
    )]
    flags += [(text_length_over(c, n), "LENGTH", c) for c, n in PASS_REQUEST.lengths.items()]
    flags += [
        (F.col("pass_type_name").isNotNull() & F.col("pass_type_id").isNull(), "UNRESOLVED", "pass_type_name"),
        (F.col("initiator_email").isNotNull() & F.col("initiator_id").isNull(), "UNRESOLVED", "initiator_email"),
        (F.col("status_code").isNotNull() & F.col("current_status_id").isNull(), "UNRESOLVED", "status_code"),
        ((F.col("status_code") == "REJECTED") & blank_reason("rejection_reason"), "REJECTION_REASON", "rejection_reason"),
    ]
    return b, [(F.coalesce(c, F.lit(False)), r, k) for c, r, k in flags]


def validate_request_batch(t: Tables, batch: DataFrame) -> DataFrame:
    """Every rule violation of an intake batch of requests."""
    b, flags = request_batch_flags(t, one_row_per_delivery(batch))
    return _violations(b, flags)


def validate_history_batch(t: Tables, batch: DataFrame) -> DataFrame:
    """Every rule violation of an intake batch of status changes."""
    b = (
        one_row_per_delivery(batch)
        .join(requests_by_number(t, "request_number", "request_id"), "request_number", "left")
        .join(statuses_by_code(t, "from_status_code", "from_status_id"), "from_status_code", "left")
        .join(statuses_by_code(t, "to_status_code", "to_status_id"), "to_status_code", "left")
        .join(users_by_email(t, "actor_email", "changed_by_user_id"), "actor_email", "left")
    )
    flags = [(F.col(c).isNull(), "NOT_NULL", c) for c in ("request_number", "to_status_code", "actor_email", "changed_at")]
    flags += [
        (F.col(code).isNotNull() & F.col(ident).isNull(), "UNRESOLVED", code)
        for code, ident in (
            ("request_number", "request_id"),
            ("from_status_code", "from_status_id"),
            ("to_status_code", "to_status_id"),
            ("actor_email", "changed_by_user_id"),
        )
    ]
    return _violations(b, flags)


def validate_user_batch(t: Tables, batch: DataFrame) -> DataFrame:
    """Every rule violation of an intake batch of users."""
    b = one_row_per_delivery(batch).join(roles_by_name(t, "role_name", "role_id"), "role_name", "left")
    flags = [(F.col(c).isNull(), "NOT_NULL", c) for c in ("full_name", "email", "role_name")]
    flags += [(F.coalesce(text_length_over(c, n), F.lit(False)), "LENGTH", c) for c, n in APP_USER.lengths.items()]
    flags += [(F.col("role_name").isNotNull() & F.col("role_id").isNull(), "UNRESOLVED", "role_name")]
    return _violations(b, flags)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

