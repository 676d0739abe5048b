"""Guarded deletion of dictionary entries, and corrections among arriving requests."""

import datetime as dt

from passflow.model import PASS_TYPE, REQUEST_INTAKE, SEED_PASS_TYPES
from passflow.operators.corrections import intake_corrections
from passflow.operators.dictionaries import dictionary_references, without_deleted
from tests.sample import REQUESTS, sample_tables


def test_only_entries_without_references_go(spark):
    t = sample_tables(spark, pass_type=[*SEED_PASS_TYPES, (9, "Retired")], pass_request=REQUESTS[:1])
    report = dictionary_references(t)
    rows = {(r.table_name, r.row_id, r.referring_column): (r.referring_rows, r.deleted) for r in report.collect()}
    assert len(rows) == 4 * 2 + 4 + 6 * 5
    assert rows["pass_type", 1, "pass_request.pass_type_id"] == (1, False) and rows["pass_type", 9, "pass_request.pass_type_id"] == (0, True)
    assert rows["status", 1, "transition_rule.from_status_id"] == (2, False) and rows["status", 5, "transition_rule.from_status_id"] == (0, False)
    assert {r.pass_type_id for r in without_deleted(t, report)["pass_type"].collect()} == {1}
    assert without_deleted(t, report)["status"].count() == 6 and PASS_TYPE.key == "pass_type_id"


def test_the_last_delivery_counts(spark):
    # Made-up deliveries around the first stored request of the sample.
    number, _, _, _, name, document, day, comment, reason, created, updated = REQUESTS[0][1:]
    same = ("Employee", "user1@example.com", "CREATED", name, document, day, comment, reason, created, updated)
    late = (*same[:3], "Visitor One", None, *same[5:])
    deliveries = [(1, number, late), (2, number, same), (3, REQUESTS[1][1], same), (4, "REQ-NEW", same), (5, None, same)]
    batch = spark.createDataFrame([(n, dt.datetime(2026, 1, 1), num, *row) for n, num, row in deliveries], REQUEST_INTAKE.schema)
    t = sample_tables(spark)
    found = {r.request_number: (r.batch_seq, r.outcome, r.changed_fields) for r in intake_corrections(t, batch).collect()}
    assert found[number] == (2, "SAME", []) and found["REQ-NEW"] == (4, "NEW", []) and found[REQUESTS[1][1]][1] == "CHANGED" and len(found) == 3
    changed = {r.request_number: r.changed_fields for r in intake_corrections(t, batch.where("batch_seq = 1")).collect()}
    assert changed == {number: ["visitor_document", "visitor_full_name"]}
    twice = sample_tables(spark, pass_request=[REQUESTS[0], (77, *REQUESTS[0][1:])])
    assert [r.outcome for r in intake_corrections(twice, batch.where("batch_seq = 1")).collect()] == ["REPEATED"]
