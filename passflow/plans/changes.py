"""Jobs that change tables: loads, edits, transitions, deletions, compaction.

The jobs take a read-only folder of tables and work in a new folder under the
shared checkpoint folder. Loads add their rows to the given tables as further
parts (see :mod:`passflow.sources.versions`), without copying them; operations
that change existing rows write a new version of the table to ``<out>/tables``.
Quarantined intake rows and reports lie beside them. The returned DataFrame is
read back from what was written, so it is never recomputed and shows exactly
what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passflow.model import SPECS
from passflow.operators import command_cards, corrections, dictionaries, loads, workflow
from passflow.operators.reports import card_with_history as cards
from passflow.session import new_work_folder, use_utc
from passflow.sources import store
from passflow.sources.tables import Tables
from passflow.sources.versions import Version

# The instant these jobs run at, and the purge horizon for cancelled requests.
NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
PURGE_BEFORE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables.at(spark, root)


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write once (never over an existing path) and read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_table(df: DataFrame, out: str, name: str) -> DataFrame:
    return store.write_version(df, f"{out}/tables", SPECS[name])


def _publish_added(spark: SparkSession, root: str, out: str, **added: str) -> Version:
    """The given tables with the rows under each path added, as the tables of ``out``."""
    specs = [SPECS[name] for name in added]
    version = Version.from_tables(spark, out, root, specs)
    for spec in specs:
        version = version.adding(spec, added[spec.name])
    return version.publish()


def load_users(spark: SparkSession, root: str) -> DataFrame:
    """Append new users from the intake batch; quarantine refused rows."""
    t = _tables(spark, root)
    out = new_work_folder(spark, "load_users")
    res = loads.load_users(t, t.user_intake, NOW)
    _write(res.quarantine, f"{out}/quarantine/user_intake")
    inserted = _write(res.inserted, f"{out}/inserted")
    _publish_added(spark, root, out, app_user=f"{out}/inserted")
    return inserted


def load_requests(spark: SparkSession, root: str) -> DataFrame:
    """Append new requests from the intake batch; quarantine refused rows."""
    t = _tables(spark, root)
    out = new_work_folder(spark, "load_requests")
    res = loads.load_requests(t, t.request_intake)
    _write(res.quarantine, f"{out}/quarantine/request_intake")
    inserted = _write(res.inserted, f"{out}/inserted")
    _publish_added(spark, root, out, pass_request=f"{out}/inserted")
    return inserted


def append_history(spark: SparkSession, root: str) -> DataFrame:
    """Append new transitions from the intake batch to the log."""
    t = _tables(spark, root)
    out = new_work_folder(spark, "append_history")
    res = loads.append_history(t, t.history_intake)
    _write(res.quarantine, f"{out}/quarantine/history_intake")
    inserted = _write(res.inserted, f"{out}/inserted")
    _publish_added(spark, root, out, request_status_history=f"{out}/inserted")
    return inserted


def create_requests(spark: SparkSession, root: str) -> DataFrame:
    """Create requests from the submitted forms; report each form's outcome."""
    t = _tables(spark, root)
    out = new_work_folder(spark, "create_requests")
    res = loads.create_requests(t, t.request_intake, NOW, store=lambda rows: _write(rows, f"{out}/outcomes"))
    report = _write(res.report, f"{out}/report")
    _write(res.requests, f"{out}/created/pass_request")
    _write(res.history, f"{out}/created/request_status_history")
    _publish_added(
        spark, root, out, pass_request=f"{out}/created/pass_request", request_status_history=f"{out}/created/request_status_history"
    )
    return report


def apply_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Apply the status commands; report each command's outcome.

    Accepted commands add log rows; the changed requests make a new version
    of the request table. Both show at once.
    """
    t = _tables(spark, root)
    out = new_work_folder(spark, "apply_transitions")
    outcomes = _write(workflow.command_outcomes(t, t.status_command), f"{out}/outcomes")
    res = workflow.transitions_from_outcomes(t, outcomes, NOW)
    report = _write(res.report, f"{out}/report")
    _write(res.history, f"{out}/accepted")
    version = Version.from_tables(spark, out, root, [SPECS["request_status_history"]])
    version = version.adding(SPECS["request_status_history"], f"{out}/accepted")
    version.replaced(SPECS["pass_request"], res.requests).publish()
    return report


def update_requests(spark: SparkSession, root: str) -> DataFrame:
    """Apply the field edits; write the new request table and the refused edits."""
    t = _tables(spark, root)
    out = new_work_folder(spark, "update_requests")
    res = loads.update_requests(t, t.request_edit, NOW)
    _write(res.refused, f"{out}/refused_edits")
    return _write_table(res.table, out, "pass_request")


def field_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of the values the edit batch changes, appended to an audit table."""
    t = _tables(spark, root)
    out = new_work_folder(spark, "field_audit")
    return _write(loads.field_audit(t, t.request_edit, NOW), f"{out}/field_audit")


def edits_to_completed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Incoming edits aimed at completed requests (to drop before applying)."""
    t = _tables(spark, root)
    return loads.edits_to_completed_requests(t, t.request_edit)


def delete_requests_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Purge cancelled requests last updated before the horizon, with their log."""
    t = _tables(spark, root)
    out = new_work_folder(spark, "delete_requests_cascade")
    doomed = _write(loads.stale_cancelled_requests(t, PURGE_BEFORE).select("request_id"), f"{out}/deleted_ids")
    res = loads.delete_requests_cascade(t, doomed)
    kept_r = _write_table(res.requests, out, "pass_request")
    kept_h = _write_table(res.history, out, "request_status_history")
    rows = []
    for name, before, after in (
        ("pass_request", t.pass_request, kept_r),
        ("request_status_history", t.request_status_history, kept_h),
    ):
        both = before.select(F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
            after.select(F.lit(0).alias("b"), F.lit(1).alias("a"))
        )
        counts = both.agg(F.sum("b").cast("long").alias("b"), F.sum("a").cast("long").alias("a"))
        rows.append(
            counts.select(
                F.lit(name).alias("table_name"),
                (F.coalesce("b", F.lit(0)) - F.coalesce("a", F.lit(0))).alias("rows_deleted"),
                F.coalesce("a", F.lit(0)).alias("rows_remaining"),
            )
        )
    return rows[0].unionByName(rows[1])


def delete_restrict(spark: SparkSession, root: str) -> DataFrame:
    """Delete inactive users nothing refers to; report what blocks the others."""
    t = _tables(spark, root)
    out = new_work_folder(spark, "delete_restrict")
    res = loads.delete_restrict(t)
    report = _write(res.report, f"{out}/report")
    gone = report.where(F.col("deleted")).select("user_id")
    _write_table(t.app_user.join(gone, "user_id", "left_anti"), out, "app_user")
    return report


def sync_status_from_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge the latest logged status into disagreeing requests; report the changes."""
    t = _tables(spark, root)
    out = new_work_folder(spark, "sync_status")
    res = loads.sync_status_from_history(t, NOW)
    changes = _write(res.changes, f"{out}/changes")
    _write_table(res.table, out, "pass_request")
    return changes


def dedup_history_log(spark: SparkSession, root: str) -> DataFrame:
    """Compact the log to one row per (request, target status, time)."""
    t = _tables(spark, root)
    out = new_work_folder(spark, "dedup_history")
    return _write_table(loads.dedup_history_log(t), out, "request_status_history")


def notification_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Write the outbox of approval and rejection notices."""
    t = _tables(spark, root)
    out = new_work_folder(spark, "notification_outbox")
    return _write(workflow.notification_outbox(t), f"{out}/outbox")


def card_with_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every request's card with its nested history as a table."""
    t = _tables(spark, root)
    out = new_work_folder(spark, "cards")
    return _write(cards(t), f"{out}/cards")


def cards_for_commands(spark: SparkSession, root: str) -> DataFrame:
    """Full cards, history included, of the requests that the waiting status commands name."""
    t = _tables(spark, root)
    return command_cards.cards_for_commands(t, t.status_command)


def delete_dictionary_entries(spark: SparkSession, root: str) -> DataFrame:
    """Delete roles, pass types and statuses that nothing refers to; report what holds the others."""
    t = _tables(spark, root)
    out = new_work_folder(spark, "delete_dictionary_entries")
    report = _write(dictionaries.dictionary_references(t), f"{out}/report")
    for name, kept in dictionaries.without_deleted(t, report).items():
        _write_table(kept, out, name)
    return report


def intake_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Find corrections among arriving requests whose number is already stored."""
    t = _tables(spark, root)
    return corrections.intake_corrections(t, t.request_intake)
