"""Field edits of requests stored by visit month, rewriting only the months they touch."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.functions.columns import month_text
from passflow.model import PASS_REQUEST
from passflow.operators import loads
from passflow.sources import layout
from passflow.sources.tables import Tables
from passflow.sources.versions import Version

NO_MONTH = "__HIVE_DEFAULT_PARTITION__"
REPORT = "layout_month string, rows_before bigint, rows_after bigint, rows_edited bigint, rewritten boolean"


@dataclass
class EditedMonths:
    version: Version
    report: DataFrame
    refused: DataFrame


def _counts(requests: DataFrame) -> dict[str | None, int]:
    """Requests per visit month; there are as many entries as months."""
    return {r.month: r["count"] for r in requests.groupBy(month_text("visit_date").alias("month")).count().collect()}


def _write_months(version: Version, requests: DataFrame) -> tuple[dict[str | None, str], dict[str | None, int]]:
    """Write requests in the indexed layout: each month's folder, and its number of rows."""
    folder = version.new_folder(PASS_REQUEST)
    layout.write_request_layout(requests, folder)
    rows = _counts(version.spark.read.schema(PASS_REQUEST.schema).parquet(folder))
    return {month: f"{folder}/{layout.REQUEST_MONTH}={month or NO_MONTH}" for month in rows}, rows


def store_by_month(version: Version, requests: DataFrame) -> Version:
    """``version`` with the request table replaced by one part per visit month."""
    months, _ = _write_months(version, requests)
    return version.with_keys(PASS_REQUEST, version.keys(PASS_REQUEST), months)


def edit_months(version: Version, t: Tables, edits: DataFrame, now: dt.datetime) -> EditedMonths:
    """Apply field edits to requests that :func:`store_by_month` stored, as ``update_requests`` would.

    A month is rewritten if it holds an edited request before or after the
    edits; an edit may move a request to another month, which need not exist
    yet. The parts of all other months stay as they are. The new version is
    not published.

    The report has a row per month that holds requests before or after: rows
    before, rows after, edited requests in it afterwards, and whether it was
    rewritten. Refused edits name unknown or completed requests.
    """
    current = t.replace(pass_request=version.read(PASS_REQUEST))
    applied = loads.update_requests(current, edits, now).applied
    moves = applied.groupBy(month_text("visit_date").alias("old"), month_text("new_visit_date").alias("new")).count().collect()
    touched = {month for move in moves for month in (move.old, move.new)}
    edited = Counter()
    for move in moves:
        edited[move.new] += move["count"]

    before = _counts(current.pass_request)
    after = {month: n for month, n in before.items() if month not in touched}
    if touched:
        rows = t.replace(pass_request=version.read(PASS_REQUEST, touched))
        written, counts = _write_months(version, loads.update_requests(rows, edits, now).table)
        version, after = version.with_keys(PASS_REQUEST, touched, written), after | counts
    report = [(m, before.get(m, 0), after.get(m, 0), edited[m], m in touched) for m in before.keys() | after.keys()]
    return EditedMonths(version, t.spark.createDataFrame(report, REPORT), loads.edits_refused(current, edits))
