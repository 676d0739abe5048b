"""Versions of a set of stored tables, switched all at once.

A table is a list of parts: Parquet files or folders, each with a key (such as
a month) or none. One small file lists the parts of all tables, and the newest
such file is what readers see. A change first writes its rows as new parts
beside the old ones, and that file last. So a change to any number of tables
shows whole or not at all, whenever it stops, and an append or an edit of one
month never rewrites the rest of a table. Parts may lie anywhere that Spark
reads, so tables can grow from folders that are themselves read-only.

One process at a time may publish changes to a root.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passflow.model import SPECS, TableSpec
from passflow.sources.store import path_exists
from passflow.sources.tables import Tables, empty_table, table_path

LISTING = "table_name string, part_key string, path string"


@dataclass(frozen=True)
class Part:
    table_name: str
    part_key: str | None
    path: str


@dataclass(frozen=True)
class Version:
    """What the tables under ``root`` hold; changes give a new version, which only ``publish`` stores."""

    spark: SparkSession
    root: str
    number: int = 0
    parts: tuple[Part, ...] = ()

    @classmethod
    def newest(cls, spark: SparkSession, root: str) -> "Version":
        """The version that readers see; number 0 without tables if none was published."""
        folder = f"{root}/_versions"
        if not path_exists(spark, folder):
            return cls(spark, root)
        listed = spark.read.schema(f"{LISTING}, version bigint, attempt string").parquet(folder)
        last = listed.agg(F.max(F.struct("version", "attempt")).alias("v")).first()["v"]
        if last is None:
            return cls(spark, root)
        rows = listed.where((F.col("version") == last["version"]) & (F.col("attempt") == last["attempt"])).collect()
        return cls(spark, root, last["version"], tuple(Part(r.table_name, r.part_key, r.path) for r in rows if r.table_name))

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, given: str, specs: Iterable[TableSpec]) -> "Version":
        """A first version of tables that lie in the folder ``given``, which stays as it is; missing ones are empty."""
        paths = {s.name: table_path(given, s.name) for s in specs}
        return cls(spark, root, 0, tuple(Part(name, None, path) for name, path in paths.items() if path_exists(spark, path)))

    def keys(self, spec: TableSpec) -> set[str | None]:
        return {p.part_key for p in self.parts if p.table_name == spec.name}

    def read(self, spec: TableSpec, keys: Iterable[str | None] | None = None) -> DataFrame:
        """A table's rows, or those of the parts with the given keys."""
        wanted = None if keys is None else set(keys)
        paths = [p.path for p in self.parts if p.table_name == spec.name and (wanted is None or p.part_key in wanted)]
        return self.spark.read.schema(spec.schema).parquet(*paths) if paths else empty_table(self.spark, spec)

    def tables(self, others: Tables, *specs: TableSpec) -> Tables:
        """``others`` with the tables of this version (or only ``specs``) in place of its own."""
        names = {s.name for s in specs} or {p.table_name for p in self.parts}
        return others.replace(**{name: self.read(SPECS[name]) for name in names})

    def adding(self, spec: TableSpec, path: str) -> "Version":
        """This version with the rows under ``path`` added to a table."""
        return replace(self, parts=(*self.parts, Part(spec.name, None, path)))

    def appended(self, spec: TableSpec, rows: DataFrame) -> "Version":
        """This version with ``rows`` written as a new part of a table."""
        return self.adding(spec, self._written(spec, rows))

    def replaced(self, spec: TableSpec, rows: DataFrame) -> "Version":
        """This version with ``rows`` in place of all that a table held."""
        others = tuple(p for p in self.parts if p.table_name != spec.name)
        return replace(self, parts=(*others, Part(spec.name, None, self._written(spec, rows))))

    def new_folder(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}/{uuid.uuid4().hex}"

    def _written(self, spec: TableSpec, rows: DataFrame) -> str:
        path = self.new_folder(spec)
        rows.select(*spec.column_names).write.parquet(path)
        return path

    def with_keys(self, spec: TableSpec, old: Iterable[str | None], new: dict[str | None, str]) -> "Version":
        """This version with the parts of the ``old`` keys taken out and those in ``new`` (key to path) put in."""
        gone = set(old)
        kept = tuple(p for p in self.parts if p.table_name != spec.name or p.part_key not in gone)
        return replace(self, parts=(*kept, *[Part(spec.name, key, path) for key, path in new.items()]))

    def publish(self) -> "Version":
        """Make this what readers see. A stop before the file is there leaves the version before."""
        number = self.number + 1
        rows = [(p.table_name, p.part_key, p.path) for p in self.parts] or [(None, None, None)]
        path = f"{self.root}/_versions/version={number}/attempt={uuid.uuid4().hex}"
        self.spark.createDataFrame(rows, LISTING).coalesce(1).write.parquet(path)
        return replace(self, number=number)
