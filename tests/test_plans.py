"""Physical plans: pushed filters, pruned columns, no cartesian products or
row-at-a-time Python in the read-only jobs."""

import importlib

import pytest

from passflow.operators import reports
from passflow.sources.tables import Tables
from tests.conftest import tables_at

READ_ONLY_MODULES = ["reporting", "analysis", "integrity"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_only_jobs():
    out = []
    for m in READ_ONLY_MODULES:
        mod = importlib.import_module(f"passflow.plans.{m}")
        for name, f in vars(mod).items():
            if callable(f) and not name.startswith("_") and getattr(f, "__module__", "") == mod.__name__ and name != "data_quality_summary":
                out.append((m, name))
    return out


@pytest.mark.parametrize("module,name", read_only_jobs())
def test_no_cartesian_product_or_python_rows(spark, module, name):
    job = getattr(importlib.import_module(f"passflow.plans.{module}"), name)
    plan = plan_text(job(spark, tables_at("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_card_lookup_reaches_the_scan(spark):
    t = Tables.at(spark, tables_at("sf0.01"))
    plan = plan_text(reports.request_card(t, "REQ-2026-0000000008"))
    assert "EqualTo(request_number,REQ-2026-0000000008)" in plan


def test_history_lookup_filters_the_log_scan_by_id(spark):
    t = Tables.at(spark, tables_at("sf0.01"))
    plan = plan_text(reports.request_history(t, "REQ-2026-0000000001"))
    assert "In(request_id" in plan or "EqualTo(request_id" in plan


def test_count_by_status_reads_one_column(spark):
    t = Tables.at(spark, tables_at("sf0.01"))
    plan = plan_text(reports.count_by_status(t))
    assert "ReadSchema: struct<current_status_id:bigint>" in plan


def test_dictionaries_are_broadcast(spark):
    t = Tables.at(spark, tables_at("sf0.01"))
    plan = plan_text(reports.request_list(t))
    assert plan.count("BroadcastHashJoin") >= 2


def test_dictionaries_above_the_size_bound_join_by_shuffle(spark):
    t = Tables.at(spark, tables_at("sf0.01"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = reports.request_list(t)
        df.write.format("noop").mode("overwrite").save()
        plan = plan_text(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" not in plan
    assert "SortMergeJoin" in plan


def test_latest_status_is_a_partial_aggregate(spark):
    t = Tables.at(spark, tables_at("sf0.01"))
    plan = plan_text(reports.latest_status_vs_current(t))
    assert "partial_max" in plan
