"""The bundle of workflow tables.

Tables are stored as Parquet, one folder or file per table under a root. They
are read with their declared schema, never inferred, so a missing column shows
up as nulls for the checks instead of as a planning error. Reads are lazy: a
report only scans the tables and columns it uses.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from passflow.model import SPECS, TableSpec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(spec.schema).parquet(table_path(root, spec.name))


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)


class Tables:
    """Lazily read workflow tables.

    ``t.pass_request`` reads the table on first use; ``t.replace(...)`` gives
    a bundle with some tables swapped for new versions (after a load or an
    update), sharing the rest.
    """

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame], root: str | None = None):
        self.spark = spark
        self.root = root
        self._frames = dict(frames)

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(spark, {}, root)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SPECS:
            raise AttributeError(name)
        return self.frame(name)

    def frame(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} is not in this bundle")
            self._frames[name] = scan_table(self.spark, self.root, SPECS[name])
        return self._frames[name]

    def dim(self, name: str) -> DataFrame:
        """A dictionary table for joining to facts.

        It carries no broadcast hint: Spark broadcasts a join side only when
        its estimated size (from the files) is under
        ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution
        re-checks the actual size at run time; a larger one joins by shuffle.
        """
        return self.frame(name)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped, the others shared."""
        merged = {**self._frames, **frames}
        out = Tables(self.spark, merged, self.root)
        return out



__all__ = ["Tables", "scan_table", "empty_table", "table_path"]
