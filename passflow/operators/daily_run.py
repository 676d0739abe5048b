"""The daily run: all waiting batches, each step on the tables as the steps before left them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.model import APP_USER, PASS_REQUEST, REQUEST_STATUS_HISTORY
from passflow.operators import loads, workflow
from passflow.sources.tables import Tables
from passflow.sources.versions import Version

#: Where ids of users and requests occur, in stored tables and waiting edits.
USER_IDS = (("app_user", "user_id"), ("pass_request", "initiator_id"), ("request_status_history", "changed_by_user_id"))
REQUEST_IDS = (("pass_request", "request_id"), ("request_status_history", "request_id"), ("request_edit", "request_id"))


def _highest(t: Tables, places: tuple[tuple[str, str], ...]) -> int:
    return max(loads.max_id(t.frame(table), column) for table, column in places)


def process_waiting(stored: Version, t: Tables, now: dt.datetime, keep: Callable[[str, DataFrame], DataFrame]) -> Version:
    """Load users, requests and changes, bring statuses up to date, then apply commands and edits.

    ``stored`` holds users, requests and history; dictionaries and waiting
    batches come from ``t``. ``keep(name, rows)`` writes a report and returns
    it read back: quarantined intake rows, status changes, command outcomes
    and refused edits. New users and requests get ids that nothing refers to
    yet, so no stray log row or edit attaches to them.

    The returned version is not published, so a run that fails on the way
    leaves the stored tables as they were. Users and history grow by parts;
    the request table is written once, after the last step.
    """
    given = stored.tables(t)
    top_user, top_request = _highest(given, USER_IDS), _highest(given, REQUEST_IDS)

    users = loads.load_users(given, t.user_intake, now, above=top_user)
    keep("quarantine/user_intake", users.quarantine)
    new = stored.appended(APP_USER, users.inserted)

    requests = loads.load_requests(new.tables(t), t.request_intake, above=top_request)
    keep("quarantine/request_intake", requests.quarantine)
    new = new.appended(PASS_REQUEST, requests.inserted)

    changes = loads.append_history(new.tables(t), t.history_intake)
    keep("quarantine/history_intake", changes.quarantine)
    new = new.appended(REQUEST_STATUS_HISTORY, changes.inserted)

    current = new.tables(t)
    synced = keep("synced_statuses", loads.sync_status_from_history(current, now).changes)
    current = current.replace(pass_request=loads.with_statuses(current.pass_request, synced, now))

    outcomes = keep("command_outcomes", workflow.command_outcomes(current, t.status_command))
    moved = workflow.transitions_from_outcomes(current, outcomes, now)
    keep("command_report", moved.report)
    new = new.appended(REQUEST_STATUS_HISTORY, moved.history)

    edited = loads.update_requests(current.replace(pass_request=moved.requests), t.request_edit, now)
    new = new.replaced(PASS_REQUEST, edited.table)
    keep("refused_edits", loads.edits_refused(new.tables(t), t.request_edit))
    return new


def delivered_requests(t: Tables) -> DataFrame:
    """Every stored request with its initiator's email in place of ids of its own."""
    emails = t.app_user.groupBy(F.col("user_id").alias("initiator_id")).agg(F.min("email").alias("initiator_email"))
    return t.pass_request.join(emails, "initiator_id", "left").select(
        "request_number", "pass_type_id", "initiator_email", *[c for c in PASS_REQUEST.column_names[4:]]
    )
