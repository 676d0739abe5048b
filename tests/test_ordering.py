"""Sequences in pieces against plain windows, with one key holding a third of
the rows, ties in time, null keys and null times."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from passflow.functions import ordering
from passflow.functions.ordering import with_first, with_last_seen, with_next, with_previous
from tests.compare import rows_of_spark, same_multiset

ORDER = ["ts", "id"]


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up sequence rows: key 7 holds a third of them, many share a time,
    # and some keys, times and values are null.
    data = []
    for i in range(3000):
        key = 7 if i % 3 == 0 else None if i % 50 == 1 else i % 50
        ts = None if i % 400 == 3 else (i // 10) * 10
        data.append((key, ts, i, None if i % 11 == 0 else i))
    return spark.createDataFrame(data, "k long, ts long, id long, v long")


@pytest.fixture(params=[1, 60, 100_000], ids=["a piece for each time", "several pieces", "one piece"])
def piece(request, spark):
    return F.floor(F.col("ts") / request.param)


@pytest.fixture(params=[0, 500, 10_000], ids=["all keys cut", "one key cut", "no key cut"])
def most_in_order(request, monkeypatch):
    monkeypatch.setattr(ordering, "MOST_IN_ORDER", request.param)


def check(got, want):
    assert want.count() == 3000
    assert same_multiset(rows_of_spark(got.select(*want.columns)), rows_of_spark(want))


def test_next_matches_lead(rows, piece, most_in_order):
    w = Window.partitionBy("k").orderBy(*ORDER)
    want = rows.withColumn("next_v", F.lead("v").over(w)).withColumn("next_ts", F.lead("ts").over(w))
    check(with_next(rows, ["k"], ORDER, ["v", "ts"], piece), want)


def test_previous_matches_lag(rows, piece, most_in_order):
    w = Window.partitionBy("k").orderBy(*ORDER)
    want = rows.withColumn("prev_v", F.lag("v").over(w)).withColumn("prev_ts", F.lag("ts").over(w))
    check(with_previous(rows, ["k"], ORDER, ["v", "ts"], piece), want)


@pytest.mark.parametrize("step", [1, 997], ids=["dense", "sparse"])
def test_last_seen_matches_running_last(rows, piece, step):
    value = F.when(F.col("id") % step == 0, F.col("v"))
    w = Window.partitionBy("k").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    want = rows.withColumn("seen", F.last(value, ignorenulls=True).over(w))
    check(with_last_seen(rows, ["k"], ORDER, value, "seen", piece), want)


def test_first_matches_first_value(rows):
    w = Window.partitionBy("k").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    check(with_first(rows, ["k"], ORDER, "v", "first_v"), rows.withColumn("first_v", F.first("v").over(w)))


def test_only_busy_keys_are_cut(rows, monkeypatch):
    monkeypatch.setattr(ordering, "MOST_IN_ORDER", 500)
    cut = ordering._busy_in_pieces(rows, ["k"], F.floor(F.col("ts") / 60))
    pieces = {r.k: r.n for r in cut.groupBy("k").agg(F.count_distinct(ordering.PIECE).alias("n")).collect()}
    assert pieces.pop(7) > 40
    assert len(pieces) > 40 and set(pieces.values()) == {1}
