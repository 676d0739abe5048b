"""Per-key sequences that stay parallel when one key holds a large share of rows.

A window partitioned by a key sorts all of that key's rows in one task, so a
hot key (a busy desk account, a request with a runaway log) becomes one huge
task. Here every key is cut into consecutive pieces, such as the days of its
rows, and windows run within a piece. What a row needs from the pieces before
or after its own comes from one summary row per key and piece, which stands at
that end of the piece while the window runs. Null keys form a key of their own.
Next and previous rows need this only for busy keys; other keys stay whole.

``piece`` is a whole number that never falls along ``order``, and ``order``
makes the rows of a key unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE = "_piece"
#: False on summary rows, true on the rows of the table.
OWN = "_own"
#: True on rows of busy keys, else null.
BUSY = "_busy"
#: Rows of a key that one task may put in order with its neighbours.
MOST_IN_ORDER = 50_000
#: Groups in which keys are counted to find busy ones, however many keys there are.
KEY_GROUPS = 1 << 16
DAY_MICROS = 86_400_000_000
#: The piece of rows without one; it comes first, as nulls do.
NO_PIECE = -(1 << 62)


def utc_day_number(micros: Column) -> Column:
    """Days since 1970 of an instant in microseconds: a piece for rows in order of time."""
    return F.floor(micros / F.lit(DAY_MICROS))


def _in_pieces(df: DataFrame, piece: Column) -> DataFrame:
    return df.withColumns({PIECE: F.coalesce(piece.cast("long"), F.lit(NO_PIECE)), OWN: F.lit(True)})


def _busy_in_pieces(df: DataFrame, key: list[str], piece: Column) -> DataFrame:
    """Rows of busy keys in pieces; all rows of another key are one piece.

    Most keys have a few rows, often one in each piece, and summaries of such
    pieces would be as many as the rows. Keys are counted in groups by hash, so
    the list of busy ones stays short whatever the table's size.
    """
    rows = df.withColumn("_group", F.pmod(F.hash(*key), F.lit(KEY_GROUPS)))
    busy = rows.groupBy("_group").count().where(F.col("count") > MOST_IN_ORDER).select("_group", F.lit(True).alias(BUSY))
    return _in_pieces(rows.join(F.broadcast(busy), "_group", "left").drop("_group"), F.when(F.col(BUSY), piece))


def _edge(pick, order: list[str], values: list[str]) -> Column:
    """A piece's first (``F.min``) or last (``F.max``) row in ``order``, as a struct holding ``values`` as v0, v1, ..."""
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)] + [F.col(c).alias(f"v{i}") for i, c in enumerate(values)]
    return pick(F.struct(*fields)).alias("edge")


def _neighbour(df, key, order, cols, piece, prefix, edge, target, shift, own_order) -> DataFrame:
    rows = _busy_in_pieces(df, key, piece)
    pieces = Window.partitionBy(*key).orderBy(PIECE)
    edges = rows.where(BUSY).groupBy(*key, PIECE).agg(_edge(edge, order, cols)).withColumn(PIECE, target(PIECE).over(pieces))
    carried = edges.where(F.col(PIECE).isNotNull()).select(
        *key, PIECE, F.lit(False).alias(OWN), *[F.col(f"edge.v{i}").alias(c) for i, c in enumerate(cols)]
    )
    w = Window.partitionBy(*key, PIECE).orderBy(own_order, *order)
    both = rows.unionByName(carried, allowMissingColumns=True)
    return both.select("*", *[shift(c).over(w).alias(f"{prefix}{c}") for c in cols]).where(OWN).drop(OWN, PIECE, BUSY)


def with_next(df: DataFrame, key: list[str], order: list[str], cols: list[str], piece: Column, prefix: str = "next_") -> DataFrame:
    """Add ``<prefix><c>``: the value of ``c`` on the next row of the same key
    in ``order`` (null on the key's last row)."""
    return _neighbour(df, key, order, cols, piece, prefix, F.min, F.lag, F.lead, F.desc(OWN))


def with_previous(df: DataFrame, key: list[str], order: list[str], cols: list[str], piece: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``<prefix><c>``: the value of ``c`` on the previous row of the same
    key in ``order`` (null on the key's first row)."""
    return _neighbour(df, key, order, cols, piece, prefix, F.max, F.lead, F.lag, F.asc(OWN))


def with_last_seen(df: DataFrame, key: list[str], order: list[str], value: Column, name: str, piece: Column) -> DataFrame:
    """Add ``name``: the last non-null ``value`` at or before each row of the
    same key in ``order`` (a running "last known" carried across pieces)."""
    rows = _in_pieces(df, piece).withColumn("_value", value)
    known = lambda struct: F.max(F.when(F.col("_value").isNotNull(), struct))
    before = Window.partitionBy(*key).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy(*key, PIECE)
        .agg(_edge(known, order, ["_value"]))
        .select(*key, PIECE, F.lit(False).alias(OWN), F.last("edge.v0", ignorenulls=True).over(before).alias("_value"))
        .where(F.col("_value").isNotNull())
    )
    upto = Window.partitionBy(*key, PIECE).orderBy(OWN, *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = rows.unionByName(carried, allowMissingColumns=True)
    return both.withColumn(name, F.last("_value", ignorenulls=True).over(upto)).where(OWN).drop(OWN, PIECE, "_value")


def with_first(df: DataFrame, key: list[str], order: list[str], col: str, name: str) -> DataFrame:
    """Add ``name``: the value of ``col`` on the key's first row in ``order``,
    from a partial aggregate (no per-key sort)."""
    keys = {k: f"_key{i}" for i, k in enumerate(key)}
    first = df.groupBy(*[F.col(k).alias(k2) for k, k2 in keys.items()]).agg(_edge(F.min, order, [col]))
    first = first.select(*keys.values(), F.col("edge.v0").alias(name))
    return df.join(first, [F.col(k).eqNullSafe(F.col(k2)) for k, k2 in keys.items()]).drop(*keys.values())


def with_position(df: DataFrame, key: list[str], order: list[str | Column], piece: Column, name: str) -> DataFrame:
    """Add ``name``: the row's place among those of its key in ``order``, from 1 without gaps.

    Rows are numbered within their piece; the totals of the pieces before it,
    one row per key and piece, are added. Keys must not be null here.
    """
    rows = _in_pieces(df, piece).drop(OWN)
    before = Window.partitionBy(*key).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*key, PIECE).agg(F.count("*").alias("_total"))
    bases = totals.select(*key, PIECE, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    place = F.row_number().over(Window.partitionBy(*key, PIECE).orderBy(*order))
    return rows.join(bases, [*key, PIECE]).withColumn(name, F.col("_base") + place).drop(PIECE, "_base")
