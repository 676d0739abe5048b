"""Mixing document sources to target weights by weighted fair queueing.

Every source gets a target number of words. Its documents are shuffled by a
hash, and a document's virtual finish time is the source's running word count
at its end, divided by the source's target. Ordering all documents by finish
time interleaves the sources in proportion to their targets, and the mix is
that order cut at the total budget.

The plan orders narrow rows only. What it hands back is one row per source
with the last draw taken in each pass over the source, so documents join to
the result without their texts being shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passflow.llm.shared import stored, with_start, word_count

#: Ordered pieces that a source's shuffled documents are cut into (top bits of the draw).
DRAW_BITS = 12
#: Ordered pieces per doubling of the virtual time.
SLOTS = 4096


def _source_key() -> Column:
    """The source as a join key that also holds null."""
    return F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col("source")))


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    Sources take the weights in turn, by name in code point order, null last.
    The budget, ``share`` times all sizes, is split by weight. No target is
    above ``max_repeats`` times its source's size; what a capped source leaves
    is split again among the others, by weight, until none is above.
    The windows span one row per source.
    """
    by_name = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    rows = (
        sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("cap", F.col("source_size") * float(max_repeats))
        .withColumn("budget", F.sum("source_size").over(everything) * float(share))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
    )
    # Sources fill in the order of fills_at. The level of the first one that does not fill holds for all after it.
    by_level = Window.partitionBy().orderBy("fills_at", F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.col("budget") - full) / open_weight)
    reached = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everything)
    return rows.withColumn("reached", reached["level"]).select(
        "key",
        "source_size",
        F.least("cap", F.coalesce(F.col("reached") * F.col("weight"), F.col("cap"))).alias("target"),
        "budget",
    )


def mixing_plan(
    rows: DataFrame, weights: Sequence[float], share: float, max_repeats: int
) -> DataFrame:
    """One row per source: its size, its target, and the last draw taken in each pass (``cuts``).

    ``rows`` has ``key``, ``source``, ``size`` and ``draw``. Rows with equal
    draws (exact repeats) are taken or left together.
    """
    sources = rows.groupBy("key").agg(F.min("source").alias("source"), F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, share, max_repeats), "mix-targets")
    units = (
        rows.groupBy("key", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("piece", F.shiftright("draw", 64 - DRAW_BITS))
    )
    placed = with_start(units, "piece", ["draw"], "size", within="key")
    end = F.col("copy") * F.col("source_size") + F.col("start") + F.col("size")
    copies = (
        placed.join(targets, "key")
        .where("target > 0")
        .withColumn("copy", F.explode(F.array(*[F.lit(i) for i in range(max_repeats)])))
        .select("key", "draw", "copy", "size", "budget", (end / F.col("target")).alias("finish"))
        .withColumn("slot", F.floor(F.log2(F.col("finish") + 1) * SLOTS))
    )
    queue = with_start(copies, "slot", ["finish", "key", "copy", "draw"], "size")
    last = [F.max(F.when(F.col("copy") == i, F.col("draw"))) for i in range(max_repeats)]
    cuts = queue.where("start + size <= budget").groupBy("key").agg(F.array(*last).alias("cuts"))
    return targets.join(cuts, "key", "left").drop("budget")


def _repeats() -> Column:
    """How often a document is taken: the passes whose last draw is not before its own."""
    taken = F.filter("cuts", lambda cut: cut >= F.col("draw"))
    return F.coalesce(F.size(taken), F.lit(0))


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select("doc_id", "source", _source_key().alias("key"), word_count("text").alias("size"), _draw(seed).alias("draw"))


def mix_report(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2, seed: int = 17
) -> DataFrame:
    """How much of each document the mix takes.

    Per row of ``docs``: doc_id, size (words), source_size, target, repeats
    and taken (size times repeats). Null and empty texts have size 0. A null
    source is a source of its own. Exact repeats of a row are taken together.
    An empty table gives no rows. Other columns play no part.
    """
    rows = stored(_sized(docs, seed), "mix-sizes")
    plan = stored(mixing_plan(rows, weights, share, max_repeats), "mix-plan")
    return (
        rows.join(plan, "key")
        .withColumn("repeats", F.when(F.col("size") > 0, _repeats()).otherwise(0))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2, seed: int = 17
) -> DataFrame:
    """The mixed documents, with the columns of ``docs``.

    A document taken twice is there twice, one taken not at all is gone.
    Documents without words add nothing to a mix and are left out.
    """
    rows = stored(_sized(docs, seed), "mix-sizes")
    plan = stored(mixing_plan(rows, weights, share, max_repeats), "mix-plan").select("key", "cuts")
    kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), _source_key().alias("key"), _draw(seed).alias("draw"))
    times = F.array_repeat(F.lit(1), _repeats())
    has_word = F.col("doc.text").rlike(r"[^\x20\x09-\x0D]")
    return kept.join(plan, "key").where(has_word).select("doc", F.explode(times)).select("doc.*")
