"""Repair of conversations whose turns are missing, doubled, cut off or wrongly labelled.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Turns are first reduced to one letter each (role
and fault), long conversations in pieces. The cheapest edits are then found on
the letters alone, and applied to the texts as these stream by.

A null role or text counts as one space. A conversation's rows are taken by
turn, nulls first; rows that share a turn number by role and text. Repeated
rows are duplicates of the first. Rows without a conv_id form one
conversation. An empty table gives empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from re import findall

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.functions.ordering import NO_PIECE, with_first
from passflow.llm.shared import stored
from passflow.llm.turn_grammar import CLASSES, FAULTS, SYMBOLS, cheapest_edits

#: Turn numbers in one piece of a conversation.
PIECE_SPAN = 1_000
WHITE = " \t\n\v\f\r"
#: The order of a piece's rows. Most texts differ early, so few are told apart by their digest.
ORDER = ["turn", "role", "opening", "digest"]
PARTS = "array<struct<piece:bigint,position:bigint,system:boolean,edits:string>>"
REPAIRED = "position bigint, role string, text string, edit string"
LETTERS = {letter: pair for pair, letter in SYMBOLS.items()}
SEEN = {letter: SYMBOLS[pair[0] + "d"] for letter, pair in LETTERS.items()}


def _in_order(turns: DataFrame, span: int) -> DataFrame:
    """The rows with what places them: piece and ``ORDER``."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
        F.coalesce(F.floor(F.col("turn") / span), F.lit(NO_PIECE)).alias("piece"),
        F.substring(text, 1, 16).alias("opening"), F.unhex(F.md5(text)).alias("digest"),
    )


def _symbols(turns: DataFrame, span: int) -> DataFrame:
    """Per conversation: gaps in its turn numbers, and the letters of its turns by piece."""
    visible = F.rtrim("text", F.lit(WHITE))
    fault = F.when(visible == "", "b").when(F.right(visible, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t")
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin(*CLASSES[:3]), initial).otherwise(CLASSES[3])
    keys = ["conv_id", "piece", *ORDER]
    rows = _in_order(turns, span).withColumn("shown", F.concat(role, fault)).groupBy(*keys, "shown").agg(F.count("*").alias("copies"))
    rows = with_first(stored(rows, "turn-faults"), ["conv_id", "role", "digest"], ["turn"], "turn", "first_turn")
    letter = lambda shown: F.element_at(F.create_map(*[F.lit(v) for pair in SYMBOLS.items() for v in pair]), shown)
    again = F.when(F.col("shown").endswith("b"), F.col("shown")).otherwise(F.concat(F.left("shown", F.lit(1)), F.lit("d")))
    first = F.when(F.col("turn").eqNullSafe(F.col("first_turn")), F.col("shown")).otherwise(again)
    letters = F.concat(letter(first), F.repeat(letter(again), (F.col("copies") - 1).cast("int"))).alias("letters")
    pieces = rows.groupBy("conv_id", "piece").agg(F.array_sort(F.collect_list(F.struct(*ORDER, letters))).alias("rows"))
    numbers = F.array_distinct(F.array_compact(F.transform("rows", lambda r: r["turn"])))
    pieces = pieces.select(
        "conv_id",
        F.struct("piece", F.array_join(F.transform("rows", lambda r: r["letters"]), "").alias("letters")).alias("part"),
        F.array_min(numbers).alias("low"), F.array_max(numbers).alias("high"), F.size(numbers).alias("numbers"),
    )
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0))
    return pieces.groupBy("conv_id").agg(gaps.alias("gaps"), F.array_sort(F.collect_list("part")).alias("parts"))


def _parts(pieces: list[dict], edits: str) -> list[dict]:
    """The edits of each piece, with the repaired turns before it and whether a system turn leads them."""
    per_turn = findall("I*[DKR]", edits)
    tail = edits[sum(map(len, per_turn)) :]
    out, position, done, system = [], 0, 0, False
    for piece in pieces:
        letters = piece["letters"]
        mine = per_turn[done : done + len(letters)]
        done += len(letters)
        text = "".join(mine) + (tail if piece is pieces[-1] else "")
        first = next((i for i, e in enumerate(mine) if e != "D"), None) if position == 0 else None
        if first is not None:
            system = mine[first] == "K" and LETTERS[letters[first]][0] == "s"
        out.append({"piece": piece["piece"], "position": position, "system": system, "edits": text})
        position += len(text) - text.count("D")
    return out


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sound = {"su", "ua", "au"}
    for batch in batches:
        pieces = batch.column("parts").to_pylist()
        wholes = ["".join(p["letters"] for p in parts) for parts in pieces]
        distinct = list(dict.fromkeys(wholes))
        found = dict(zip(distinct, cheapest_edits(distinct)))
        columns: dict = {name: [] for name in (*FAULTS[1:], "illegal", "cost", "audit")}
        for whole in wholes:
            shown = [LETTERS[letter] for letter in whole]
            for fault in FAULTS[1:]:
                columns[fault].append(sum(s[1] == fault for s in shown))
            columns["illegal"].append(sum(a[0] + b[0] not in sound for a, b in zip(shown, shown[1:])))
            columns["cost"].append(found[whole][0])
            columns["audit"].append(found[whole][1])
        parts = [_parts(p, edits) for p, edits in zip(pieces, columns["audit"])]
        counts = [pa.array(columns[c], pa.int64()) for c in ("b", "d", "t", "illegal", "cost")]
        kind = pa.list_(pa.struct([("piece", pa.int64()), ("position", pa.int64()), ("system", pa.bool_()), ("edits", pa.string())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("gaps"), *counts, pa.array(columns["audit"], pa.string()), pa.array(parts, kind)],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "parts"],
        )


def plan_repairs(turns: DataFrame, span: int = PIECE_SPAN) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that make it sound.

    Takes conv_id, turn, role and text; other columns are ignored. A turn's
    first fault counts: blank, duplicate (role and text seen earlier) or
    truncated (it doesn't end a sentence). K keeps a turn at no cost, R makes
    it a user or assistant turn for 2, D deletes it for 3 (blank turns and
    duplicates must go), I inserts an empty one for 2; a truncated turn that
    stays costs 1. Of equally cheap edits the first in letter order is taken.

    Returns per conv_id: gaps (missing turn numbers), blank, duplicate,
    truncated, illegal (neighbours whose roles may not follow each other),
    cost, audit (the edits), and parts (the edits by piece, for
    :func:`repaired_turns`). The audit has a letter per turn, so it bounds a
    conversation to 2 billion turns.
    """
    symbols = _symbols(turns, span)
    kind = symbols.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return symbols.mapInArrow(_repairs, f"conv_id {kind}, {counts}, audit string, parts {PARTS}")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to the rows that follow them."""
    edits: list[str] = []
    turn = position = 0
    system = False
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("edits", "position", "system", "role", "text")))
        source, out = [], []

        def put(i: int, role: str | None, text: str, edit: str) -> None:
            nonlocal position
            expected = "assistant" if (position - system) % 2 else "user"
            source.append(i)
            out.append((position, expected if role is None else role, text, edit))
            position += 1

        for i, (planned, at, with_system, role, text) in enumerate(rows):
            if planned is not None:
                edits, turn, position, system = findall("I*[DKR]|I+$", planned), 0, at, with_system
                continue
            for edit in edits[turn]:
                if edit == "I":
                    put(i, None, "", edit)
                elif edit != "D":
                    put(i, role if edit == "K" else None, text, edit)
            turn += 1
            if turn == len(edits) - 1 and edits[turn][-1] == "I":
                for edit in edits[turn]:
                    put(i, None, "", edit)
        columns = list(zip(*out)) or [()] * 4
        kinds = (pa.int64(), pa.string(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id").take(pa.array(source, pa.int64())), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
            ["conv_id", "position", "role", "text", "edit"],
        )


def repaired_turns(turns: DataFrame, repairs: DataFrame, span: int = PIECE_SPAN) -> DataFrame:
    """The conversations after the edits of :func:`plan_repairs`, given the same ``turns`` and ``span``.

    Returns conv_id, position (from 0), role, text and edit (K, R or I). Each
    piece's rows stream past its edits; none are held.
    """
    plans = repairs.select("conv_id", F.inline("parts"))
    rows = _in_order(turns, span).unionByName(plans, allowMissingColumns=True)
    first = F.col("edits").isNull()
    ordered = rows.repartition("conv_id", "piece").sortWithinPartitions("conv_id", "piece", first, *ORDER)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "edits", "position", "system", "role", "text").mapInArrow(_apply, f"conv_id {kind}, {REPAIRED}")
