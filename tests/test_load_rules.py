"""Load building blocks: strict and quarantine modes, defaults, insert-if-new."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from passflow.model import APP_USER, REQUEST_INTAKE, USER_INTAKE
from passflow.operators import loads
from passflow.plans import integrity
from passflow.sources.tables import Tables
from tests.conftest import tables_at
from tests.sample import sample_tables

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def user_batch(spark, rows):
    stamp = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i + 1, stamp, *r) for i, r in enumerate(rows)], USER_INTAKE.schema)


def test_strict_mode_refuses_a_batch_with_any_violation(spark):
    t = Tables.at(spark, tables_at("sf0.01"))
    with pytest.raises(loads.BatchRefused):
        loads.load_requests(t, t.request_intake, mode="strict")


def test_strict_mode_loads_a_clean_batch(spark):
    # Made-up users for the four-user sample.
    t = sample_tables(spark)
    batch = user_batch(spark, [("New Person", "new@example.com", "Approver"), ("User 1", "user1@example.com", "Initiator")])
    rows = loads.load_users(t, batch, NOW, mode="strict").inserted.collect()
    assert [(r.email, r.role_id, r.is_active) for r in rows] == [("new@example.com", 2, True)]
    assert rows[0].user_id > 4 and rows[0].created_at == NOW.replace(tzinfo=None)


def test_quarantine_mode_passes_the_good_rows(spark):
    # Made-up users: one too long, one without an email, one good, one with a
    # role name in the wrong case (dropped silently), one repeated email.
    t = sample_tables(spark)
    batch = user_batch(
        spark,
        [
            ("x" * 151, "long@example.com", "Initiator"),
            ("No Mail", None, "Initiator"),
            ("Good One", "good@example.com", "Security"),
            ("Lower Role", "lower@example.com", "security"),
            ("Good Again", "good@example.com", "Approver"),
            ("Spaces", "spaces@example.com", "Initiator"),
        ],
    )
    res = loads.load_users(t, batch, NOW)
    got = {r.email: r for r in res.inserted.collect()}
    assert set(got) == {"good@example.com", "spaces@example.com"}
    assert got["good@example.com"].full_name == "Good One"
    rules = {(r.batch_seq, r.rule) for r in res.quarantine.collect()}
    assert {(1, "LENGTH"), (2, "NOT_NULL"), (4, "UNRESOLVED")} <= rules


def test_trailing_spaces_past_the_limit_are_cut_not_refused(spark):
    t = sample_tables(spark)
    batch = user_batch(spark, [("y" * 150 + "   ", "pad@example.com", "Initiator")])
    rows = loads.load_users(t, batch, NOW).inserted.collect()
    assert len(rows) == 1 and rows[0].full_name == "y" * 150


def test_defaults_fill_only_omitted_columns(spark):
    df = spark.createDataFrame([(1, "A", "a@example.com", 1, None)], "user_id long, full_name string, email string, role_id long, is_active boolean")
    filled = loads.apply_defaults(df, APP_USER, NOW).collect()[0]
    assert filled.is_active is None
    assert filled.created_at == NOW.replace(tzinfo=None)


def test_insert_ignore_keeps_stored_and_first_rows(spark):
    target = spark.createDataFrame([("k1",)], "k string")
    batch = spark.createDataFrame([(3, "k1", "x"), (2, "k2", "b"), (1, "k2", "a"), (4, "k3", "c")], "batch_seq long, k string, v string")
    rows = sorted(tuple(r) for r in loads.insert_ignore(target, batch, ["k"], ["v"]).collect())
    assert rows == [("k2", 1, "a"), ("k3", 4, "c")]


def test_assign_ids_rise_above_the_stored_ones(spark):
    t = Tables.at(spark, tables_at("sf0.01"))
    rows = spark.createDataFrame([(5,), (9,)], "batch_seq long")
    top = t.app_user.agg(F.max("user_id")).first()[0]
    assert [r.user_id for r in loads.assign_ids(rows, t.app_user, "user_id").orderBy("batch_seq").collect()] == [top + 5, top + 9]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_diff_of_an_edit_batch_equals_the_field_audit(spark, folder):
    from tests.compare import rows_of_spark, same_multiset

    t = Tables.at(spark, tables_at(folder)).replace(
        pass_request=Tables.at(spark, tables_at(folder)).pass_request.dropDuplicates(["request_id"])
    )
    after = loads.update_requests(t, t.request_edit, NOW).table
    fields = [*loads.EDITABLE, ("updated_at", "timestamp")]
    diff = loads.snapshot_diff(t.pass_request, after, "request_id", fields, NOW)
    assert diff.where(F.col("operation") != "UPDATE").count() == 0
    assert same_multiset(rows_of_spark(diff), rows_of_spark(loads.field_audit(t, t.request_edit, NOW)))


def test_snapshot_diff_reports_inserts_and_deletes(spark):
    before = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    after = spark.createDataFrame([(2, "c"), (3, "d")], "id long, v string")
    rows = sorted((r.id, r.operation, r.old_value, r.new_value) for r in loads.snapshot_diff(before, after, "id", [("v", "string")], NOW).collect())
    assert rows == [(1, "DELETE", "a", None), (2, "UPDATE", "b", "c"), (3, "INSERT", None, "d")]


@pytest.mark.parametrize("name", ["request", "history", "user"])
def test_batch_rows_are_quarantined_or_passed_on(spark, tmp_path, name):
    root, judge = tables_at("odd"), getattr(integrity, f"validate_{name}_batch")
    refused = {r.batch_seq for r in judge(spark, root, out=f"{tmp_path}/kept").collect()}
    read = lambda part: {r.batch_seq for r in spark.read.parquet(f"{tmp_path}/kept/{part}").collect()}
    batch = {r.batch_seq for r in Tables.at(spark, root).frame(f"{name}_intake").collect()}
    assert refused and read("quarantine") == refused
    assert read("accepted") == batch - refused
    with pytest.raises(loads.BatchRefused):
        judge(spark, root, mode="strict", out=f"{tmp_path}/strict")
    assert not (tmp_path / "strict" / "accepted").exists()


def request_batch(spark, rows):
    """Made-up requests: number, pass type, email, status, name, document and visit date, with batch_seq from 1."""
    stamp = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)
    full = [(i + 1, stamp, *r, None, None, stamp, stamp) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, REQUEST_INTAKE.schema)


DAY = dt.date(2026, 7, 5)
MAIL = "user1@example.com"


def test_loaded_requests_lose_trailing_spaces_past_a_limit(spark):
    t = sample_tables(spark)
    batch = request_batch(
        spark,
        [
            ("N" * 30 + "  ", "Visitor", MAIL, "CREATED", "v" * 150 + "  ", "d" * 100 + " ", DAY),
            ("N" * 30, "Visitor", MAIL, "CREATED", "Same number", None, DAY),
            ("N" * 31, "Visitor", MAIL, "CREATED", "Too long", None, DAY),
            ("REQ-2025-0000000731", "Visitor", MAIL, "CREATED", "Stored already", None, DAY),
            ("short  ", "Visitor", MAIL, "CREATED", "Within the limit ", None, DAY),
        ],
    )
    rows = {r.request_number: r for r in loads.load_requests(t, batch).inserted.collect()}
    assert set(rows) == {"N" * 30, "short  "}
    assert (rows["N" * 30].visitor_full_name, rows["N" * 30].visitor_document) == ("v" * 150, "d" * 100)
    assert rows["short  "].visitor_full_name == "Within the limit "


def test_refused_forms_take_no_number(spark):
    t = sample_tables(spark)
    forms = request_batch(
        spark,
        [
            ("A", "Visitor", MAIL, "CREATED", "No date", None, None),
            ("A", "Visitor", MAIL, None, "Takes the number", None, DAY),
            ("A", "Visitor", MAIL, "CREATED", "Too late", None, DAY),
            ("A", "No such type", MAIL, "CREATED", "Too late as well", None, DAY),
            ("B" * 30 + "  ", "Visitor", MAIL, "CREATED", "n" * 150 + "  ", None, DAY),
            ("B" * 30, "Visitor", MAIL, "CREATED", "Same number", None, DAY),
            ("C" * 31, "Visitor", MAIL, "CREATED", "Too long", None, DAY),
            (None, "Visitor", MAIL, "CREATED", "No number", None, DAY),
            ("REQ-2025-0000000731", "Visitor", MAIL, "CREATED", "Stored already", None, DAY),
            ("D", "visitor", MAIL, "CREATED", None, None, None),
            ("E", "Visitor", None, "CREATED", None, None, None),
            ("F", "Visitor", MAIL, "CREATED", "n" * 151, None, None),
        ],
    )
    result = loads.create_requests(t, forms, NOW)
    assert [r.field for r in result.report.orderBy("batch_seq").collect()] == [
        "visit_date", None, "request_number", "request_number", None, "request_number", "request_number", "request_number",
        "request_number", "pass_type_name", "initiator_email", "visitor_full_name",
    ]
    assert {r.request_number: r.visitor_full_name for r in result.requests.collect()} == {"A": "Takes the number", "B" * 30: "n" * 150}
    assert {r.request_number for r in result.report.collect()} >= {"B" * 30 + "  "}


def test_outcomes_of_forms_are_worked_out_once(spark, tmp_path):
    t = sample_tables(spark)
    # Made-up forms: a number given twice, one with nothing filled in, and a copy of every form.
    forms = request_batch(spark, [("A", "Visitor", MAIL, None, "First", "doc", DAY), ("A", "Visitor", MAIL, None, "Second", None, DAY), (None,) * 7])
    written = []

    def store(rows):
        written.append(rows)
        rows.write.parquet(f"{tmp_path}/outcomes")
        return spark.read.parquet(f"{tmp_path}/outcomes")

    result = loads.create_requests(t, forms.unionByName(forms), NOW, store)
    assert len(written) == 1
    for rows in (result.report, result.history):
        assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    assert [(r.request_number, r.field) for r in result.report.orderBy("batch_seq").collect()] == [("A", None), ("A", "request_number"), (None, "request_number")]
    assert [(r.request_number, r.visitor_full_name, r.visitor_document, r.visit_date) for r in result.requests.collect()] == [("A", "First", "doc", DAY)]
    assert [r.request_id for r in result.history.collect()] == [r.request_id for r in result.requests.collect()]
