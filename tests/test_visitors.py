"""Near duplicates among requests, and the copy for analysts."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from passflow.functions.columns import visitor_key
from passflow.operators.near_requests import _by_day, near_duplicate_requests, near_visits
from passflow.sources.tables import Tables
from tests.conftest import tables_at
from tests.sample import sample_tables, at


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(t: Tables) -> Counter:
    """Every request against every other one of the same or the next day."""
    days = defaultdict(list)
    for rank, table, key in ((0, t.pass_request, "request_id"), (1, t.informal_request, "informal_id")):
        for r in table.select(key, visitor_key("visitor_full_name").alias("k"), "visit_date").collect():
            if r.k and r.visit_date:
                days[r.visit_date].append((rank, r[0], r.k))
    out = Counter()
    for day, rows in days.items():
        after = days.get(day + dt.timedelta(days=1), [])
        for i, a in enumerate(rows):
            for n, b in [(0, b) for b in rows[i + 1 :]] + [(1, b) for b in after]:
                if abs(len(a[2]) - len(b[2])) <= 2 and (d := edits(a[2], b[2])) <= 2:
                    x, y = sorted([a[:2], b[:2]])
                    out["RI"[x[0]], x[1], "RI"[y[0]], y[1], d, n] += 1
    return out


def found(t: Tables) -> Counter:
    return Counter((r[0][0], r[1], r[2][0], r[3], r[4], r[5]) for r in near_duplicate_requests(t).collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_near_duplicates_equal_all_pairs(spark, name):
    t = Tables.at(spark, tables_at(name))
    want = all_pairs(t)
    assert want and found(t) == want


def test_near_duplicates_of_short_and_edited_names(spark):
    # Made-up names: each is a few edits away from some of the others.
    names = ["a", "b", "ab", "abc", "xabc", "anna berg", "nna berg", "anna  BERG ", "ana breg", "xanna bergy", "anna berrg", "ann aberg", "Ёлка", "ёлкa", "", " ", None]
    requests = [(i, f"N{i}", 1, 1, 1, n, None, dt.date(2025, 3, 1 + i % 3), None, None, at(2, 1, 9), at(2, 1, 9)) for i, n in enumerate(names * 2)]
    informal = spark.createDataFrame([(i, n, dt.date(2025, 3, 2)) for i, n in enumerate(names)] + [(99, "ab", None)], "informal_id long, visitor_full_name string, visit_date date")
    t = sample_tables(spark, pass_request=requests).replace(informal_request=informal)
    assert found(t) == all_pairs(t)


def test_names_are_sent_by_day_and_busy_days_are_cut(spark):
    t = Tables.at(spark, tables_at("sf0.001"))
    names = t.pass_request.select("visitor_full_name").unionByName(t.informal_request.select("visitor_full_name"))
    # All on two days, so that many names meet.
    day = F.date_add(F.lit(dt.date(2025, 3, 1)), F.length("visitor_full_name") % 2).alias("visit_date")
    visits = names.select(day, visitor_key("visitor_full_name").alias("key")).where("key is not null").distinct().persist()
    assert _by_day(visits, 10**6).count() == 2 * visits.count()
    pairs = lambda most: sorted(map(str, near_visits(visits, most).collect()))
    pieces = _by_day(visits, 200).groupBy("day", "piece").count().agg(F.count("*"), F.max("count")).first()
    assert pieces[0] > 20 and pieces[1] < 300
    assert pairs(200) == pairs(10**6) != []
