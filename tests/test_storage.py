"""Writes: first loads are idempotent, layouts lose nothing, merges settle."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from passflow.model import PASS_REQUEST, REQUEST_STATUS_HISTORY
from passflow.operators import checks, loads
from passflow.plans import integrity
from passflow.sources import layout
from passflow.sources.tables import Tables
from tests.compare import rows_of_spark, same_multiset
from tests.conftest import tables_at

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_layout_read_back_equals_input(spark, folder):
    t = Tables.at(spark, tables_at(folder))
    out = tempfile.mkdtemp(prefix="passflow-layout-")
    layout.write_request_layout(t.pass_request, f"{out}/r")
    layout.write_history_layout(t.request_status_history, f"{out}/h")
    r = layout.read_layout(spark, f"{out}/r", PASS_REQUEST, layout.REQUEST_MONTH).drop(layout.REQUEST_MONTH)
    h = layout.read_layout(spark, f"{out}/h", REQUEST_STATUS_HISTORY, layout.HISTORY_MONTH).drop(layout.HISTORY_MONTH)
    assert same_multiset(rows_of_spark(r), rows_of_spark(t.pass_request))
    assert same_multiset(rows_of_spark(h), rows_of_spark(t.request_status_history))
    counts = {(c.table_name, c.layout_month): c.row_count for c in layout.layout_counts(spark, f"{out}/r", f"{out}/h").collect()}
    assert sum(v for (name, _), v in counts.items() if name == "pass_request") == t.pass_request.count()


def test_layout_prunes_months_and_pushes_filters(spark):
    t = Tables.at(spark, tables_at("sf0.01"))
    out = tempfile.mkdtemp(prefix="passflow-layout-")
    layout.write_request_layout(t.pass_request, f"{out}/r")
    df = layout.read_layout(spark, f"{out}/r", PASS_REQUEST, layout.REQUEST_MONTH).where(
        (F.col(layout.REQUEST_MONTH) == "2026-06") & (F.col("current_status_id") == 3)
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(visit_month" in plan
    assert "PushedFilters: [IsNotNull(current_status_id), EqualTo(current_status_id,3)]" in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sync_then_sync_changes_nothing(spark, folder):
    t = Tables.at(spark, tables_at(folder))
    first = loads.sync_status_from_history(t, NOW)
    out = tempfile.mkdtemp(prefix="passflow-sync-")
    first.table.write.parquet(f"{out}/pass_request")
    merged = t.replace(pass_request=spark.read.parquet(f"{out}/pass_request"))
    assert loads.sync_status_from_history(merged, NOW).changes.count() == 0
    assert checks.status_drift(merged).where(F.col("drift") == "MISMATCH").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loading_a_batch_twice_adds_nothing_the_second_time(spark, folder):
    t = Tables.at(spark, tables_at(folder))
    users = loads.load_users(t, t.user_intake, NOW).inserted
    t2 = t.replace(app_user=t.app_user.unionByName(users))
    assert loads.load_users(t2, t2.user_intake, NOW).inserted.count() == 0
    requests = loads.load_requests(t, t.request_intake).inserted
    t3 = t.replace(pass_request=t.pass_request.unionByName(requests))
    assert loads.load_requests(t3, t3.request_intake).inserted.count() == 0
    history = loads.append_history(t, t.history_intake).inserted
    t4 = t.replace(request_status_history=t.request_status_history.unionByName(history))
    assert loads.append_history(t4, t4.history_intake).inserted.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedup_is_idempotent(spark, folder):
    t = Tables.at(spark, tables_at(folder))
    once = loads.dedup_history_log(t)
    twice = loads.dedup_history_log(t.replace(request_status_history=once))
    assert same_multiset(rows_of_spark(once), rows_of_spark(twice))


def test_quality_summary_counts_every_check(spark):
    root = tables_at("odd")
    summary = {r.check_name: r.violations for r in integrity.data_quality_summary(spark, root).collect()}
    t = Tables.at(spark, root)
    assert summary == {name: check(t).count() for name, check in checks.QUALITY_CHECKS.items()}


def test_count_by_status_sums_to_requests_with_known_status(spark):
    from passflow.operators import reports

    t = Tables.at(spark, tables_at("odd"))
    total = sum(r.request_count for r in reports.count_by_status(t).collect())
    known = t.pass_request.join(t.status.withColumnRenamed("status_id", "current_status_id"), "current_status_id").count()
    assert total == known


def test_reports_on_the_layout_prune_to_one_month(spark):
    import datetime as dt

    from passflow.operators import reports

    root = tables_at("sf0.01")
    out = tempfile.mkdtemp(prefix="passflow-layout-")
    t = Tables.at(spark, root)
    layout.write_request_layout(t.pass_request, f"{out}/pass_request")
    layout.write_history_layout(t.request_status_history, f"{out}/request_status_history")
    laid = layout.laid_out_tables(spark, root, out)
    day = dt.date(2026, 6, 15)
    got = reports.requests_by_visit_date(laid, day)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(visit_month" in plan and "(visit_month" in plan and "= 2026-06)" in plan
    assert rows_of_spark(got) == rows_of_spark(reports.requests_by_visit_date(t, day))
    assert same_multiset(rows_of_spark(reports.daily_gate_list(laid, day)), rows_of_spark(reports.daily_gate_list(t, day)))


def test_email_lookups_on_the_user_layout(spark):
    from passflow.operators import reports

    root = tables_at("sf0.01")
    out = tempfile.mkdtemp(prefix="passflow-layout-")
    t = Tables.at(spark, root)
    layout.write_request_layout(t.pass_request, f"{out}/pass_request")
    layout.write_history_layout(t.request_status_history, f"{out}/request_status_history")
    layout.write_user_layout(t.app_user, f"{out}/app_user")
    laid = layout.laid_out_tables(spark, root, out, with_users=True)
    users = laid.app_user.where(F.col("email") == "front.desk@corp-alpha.example")
    assert "EqualTo(email,front.desk@corp-alpha.example)" in users._jdf.queryExecution().executedPlan().toString()
    got = reports.requests_by_initiator(laid, "front.desk@corp-alpha.example")
    assert rows_of_spark(got) == rows_of_spark(reports.requests_by_initiator(t, "front.desk@corp-alpha.example"))
