"""Guarded deletion of dictionary entries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passflow.model import SPECS
from passflow.sources.tables import Tables

#: Columns that refer to each dictionary, by referring table.
REFERENCES = {
    "app_user": {"role_id": "user_role"},
    "pass_request": {"pass_type_id": "pass_type", "current_status_id": "status"},
    "request_status_history": {"from_status_id": "status", "to_status_id": "status"},
    "transition_rule": {"role_id": "user_role", "from_status_id": "status", "to_status_id": "status"},
}
DICTIONARIES = ("user_role", "pass_type", "status")


def dictionary_references(t: Tables) -> DataFrame:
    """How many rows refer to each dictionary entry through each column, and whether it can be deleted.

    An entry can go only if nothing refers to it at all. Each referring table
    is read once and counted before anything joins.
    """
    counts, columns = [], []
    for table, references in REFERENCES.items():
        uses = [
            F.struct(F.lit(dictionary).alias("table_name"), F.lit(f"{table}.{c}").alias("referring_column"), F.col(c).alias("row_id"))
            for c, dictionary in references.items()
        ]
        used = t.frame(table).select(F.inline(F.array(*uses))).where("row_id is not null")
        counts.append(used.groupBy("table_name", "referring_column", "row_id").agg(F.count("*").alias("n")))
        columns += [(dictionary, f"{table}.{c}") for c, dictionary in references.items()]
    entries = []
    for name in DICTIONARIES:
        referring = F.explode(F.array(*[F.lit(c) for d, c in columns if d == name]))
        ids = t.frame(name).select(F.col(SPECS[name].key).alias("row_id")).distinct()
        entries.append(ids.select(F.lit(name).alias("table_name"), "row_id", referring.alias("referring_column")))
    found = reduce(DataFrame.unionAll, entries).join(reduce(DataFrame.unionAll, counts), ["table_name", "referring_column", "row_id"], "left")
    rows = F.coalesce("n", F.lit(0)).cast("long")
    of_entry = Window.partitionBy("table_name", "row_id")
    return found.select("table_name", "row_id", "referring_column", rows.alias("referring_rows"), (F.sum(rows).over(of_entry) == 0).alias("deleted"))


def without_deleted(t: Tables, report: DataFrame) -> dict[str, DataFrame]:
    """Each dictionary without the entries that ``report`` marks as deleted."""
    gone = report.where("deleted").select("table_name", "row_id").distinct()
    return {
        name: t.frame(name).join(gone.where(F.col("table_name") == name).select(F.col("row_id").alias(SPECS[name].key)), SPECS[name].key, "left_anti")
        for name in DICTIONARIES
    }
