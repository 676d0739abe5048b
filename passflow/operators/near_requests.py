"""Requests that nearly repeat another one, for the front desk to merge.

Requests also arrive informally, by message or in a spreadsheet, and then once
more through the registry, with a slip of the pen in the name or the date.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passflow.functions.columns import visitor_key
from passflow.sources.tables import Tables

#: Most edits between two names that count as one. The parts of a name that are looked up follow from it.
MOST_EDITS = 2
#: Names that are compared in one task. Busier days are dealt out by the codes of their names.
MOST_TOGETHER = 200_000
#: Pairs that a task hands on at a time.
PAIRS_AT_ONCE = 100_000
VISIT = "struct<visit_date: date, key: string>"


def _part(part: int, start: Column, length: Column, whole: Column) -> Column:
    """A look-up code for a stretch of a name, from ``start`` (0 is the first character), in names of ``whole`` characters."""
    return F.hash(F.lit(part), whole, F.substring(F.col("key"), start + 1, length))


def _own_parts() -> Column:
    """Codes of a name's first, middle and last third."""
    n = F.length("key")
    third = F.floor(n / 3).cast("int")
    return F.array(_part(0, F.lit(0), third, n), _part(1, third, n - 2 * third, n), _part(2, n - third, third, n))


def _parts_of_longer() -> Column:
    """Codes of what the thirds of a name up to two characters longer may be, if two edits turn it into this one.

    Two edits leave a third as it is: the first or the last, which then begins
    or ends this name too, or the middle one, moved by one place at most.
    """
    n, codes = F.length("key"), []
    for more in range(MOST_EDITS + 1):
        whole = n + more
        third = F.floor(whole / 3).cast("int")
        codes += [_part(0, F.lit(0), third, whole), _part(2, F.greatest(n - third, F.lit(0)), third, whole)]
        codes += [_part(1, F.greatest(third + move, F.lit(0)), whole - 2 * third, whole) for move in (-1, 0, 1)]
    return F.array(*codes)


def _by_day(visits: DataFrame, most_together: int) -> DataFrame:
    """Each visit on its own day and, as one of the day before, on the next, with the codes to compare there.

    A day with more than ``most_together`` names is cut into pieces. A name
    goes to each piece that one of its codes falls into, with those codes.
    """
    days = visits.select("visit_date", "key", F.explode(F.array(F.lit(False), F.lit(True))).alias("before"))
    days = days.withColumn("day", F.date_add("visit_date", F.col("before").cast("int")))
    own, wanted = _own_parts(), _parts_of_longer()
    copies = 3 + 5 * (MOST_EDITS + 1)
    busy = days.groupBy("day").count().where(F.col("count") > most_together)
    busy = busy.select("day", F.ceil(F.col("count") * copies / most_together).cast("int").alias("pieces"))
    coded = days.join(F.broadcast(busy), "day", "left").select(
        "day", "before", F.struct("visit_date", "key").alias("visit"), F.coalesce("pieces", F.lit(1)).alias("pieces"), own.alias("own"), wanted.alias("wanted")
    )
    piece_of = lambda code: F.pmod(code, F.col("pieces"))
    pieces = F.array_distinct(F.transform(F.concat("own", "wanted"), piece_of))
    here = lambda codes: F.filter(codes, lambda code: piece_of(code) == F.col("piece")).alias(codes)
    return coded.withColumn("piece", F.explode(pieces)).select("day", "piece", "before", "visit", here("own"), here("wanted"))


def _sharing_a_third(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of one day's visits, or of one with the day before, of which one has a code that the other looks for."""
    rows = pa.Table.from_batches(batches).combine_chunks()
    visits, before = (rows[c].combine_chunks() for c in ("visit", "before"))
    before = before.to_numpy(zero_copy_only=False)
    codes = lambda c: (pc.list_flatten(rows[c]).to_numpy(), pc.list_parent_indices(rows[c]).to_numpy())
    (own, owner), (wanted, seeker) = codes("own"), codes("wanted")
    order = np.argsort(own, kind="stable")
    own, owner = own[order], owner[order]
    first = np.searchsorted(own, wanted)
    found = np.searchsorted(own, wanted, "right") - first
    first, found, seeker = (x[found > 0] for x in (first, found, seeker))
    ends, start = np.cumsum(found), 0
    while start < len(found):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - found[start] + PAIRS_AT_ONCE, "right")))
        n = found[start:stop]
        a = np.repeat(seeker[start:stop], n)
        b = owner[np.arange(len(a)) + np.repeat(first[start:stop] - np.cumsum(n) + n, n)]
        new = (a != b) & ~(before[a] & before[b])
        a, b = np.divmod(np.unique(np.minimum(a, b)[new] * len(visits) + np.maximum(a, b)[new]), len(visits))
        yield pa.RecordBatch.from_arrays([visits.take(pa.array(a)), visits.take(pa.array(b))], ["a", "b"])
        start = stop


def near_visits(visits: DataFrame, most_together: int = MOST_TOGETHER) -> DataFrame:
    """Pairs of distinct visits (key, visit_date) at most a day and two edits apart, each once: one, other, edits.

    Only names that share a third on neighbouring days are compared. They meet
    by day, so that a name is sent twice and not once for each of its thirds.
    """
    met = _by_day(visits, most_together).groupBy("day", "piece").applyInArrow(_sharing_a_third, f"a {VISIT}, b {VISIT}")
    near = met.withColumn("edits", F.levenshtein(F.col("a.key"), F.col("b.key"), MOST_EDITS)).where("edits >= 0")
    return near.select(F.least("a", "b").alias("one"), F.greatest("a", "b").alias("other"), "edits").distinct()


def near_duplicate_requests(t: Tables) -> DataFrame:
    """Pairs of requests, registered or informal, with names at most two edits and visits at most a day apart.

    Names are compared without regard to case and spacing. Requests without a
    name or a visit date are left out. Each pair comes once, the registered
    request or else the smaller id first. Names that many requests repeat are
    compared once.
    """
    columns = lambda rank, key: (F.struct(F.lit(rank).alias("rank"), F.col(key).alias("id")).alias("request"), F.struct("visit_date", visitor_key("visitor_full_name").alias("key")).alias("visit"))
    requests = t.pass_request.select(*columns(0, "request_id")).unionByName(t.informal_request.select(*columns(1, "informal_id")))
    requests = requests.where("visit.key is not null and visit.visit_date is not null")
    first = requests.select(F.col("request").alias("x"), F.col("visit").alias("one"))
    second = requests.select(F.col("request").alias("y"), F.col("visit").alias("other"))
    equal = first.join(second, F.col("one") == F.col("other")).where("x < y").withColumn("edits", F.lit(0))
    near = near_visits(requests.select("visit.*").distinct()).join(first, "one").join(second, "other")
    pairs = equal.unionByName(near).withColumns({"first": F.least("x", "y"), "second": F.greatest("x", "y")})
    source = lambda side: F.when(F.col(f"{side}.rank") == 0, "REGISTERED").otherwise("INFORMAL").alias(f"{side}_source")
    apart = F.abs(F.datediff("one.visit_date", "other.visit_date")).alias("days_apart")
    return pairs.select(source("first"), F.col("first.id").alias("first_id"), source("second"), F.col("second.id").alias("second_id"), "edits", apart)
