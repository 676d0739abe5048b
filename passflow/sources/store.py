"""Writing whole tables, and rows that a folder doesn't hold yet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from passflow.model import TableSpec
from passflow.sources.tables import scan_table, table_path


def write_version(df: DataFrame, root: str, spec: TableSpec) -> DataFrame:
    """Write a whole new version of a table into a root where it does not exist yet."""
    df.select(*spec.column_names).write.mode("errorifexists").parquet(table_path(root, spec.name))
    return scan_table(df.sparkSession, root, spec)


def _exists(read) -> bool:
    """Whether the path that ``read`` opens is there."""
    try:
        read().schema
        return True
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return False
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet file or folder is there."""
    return _exists(lambda: spark.read.schema("_ int").parquet(path))


def append_new(df: DataFrame, folder: str) -> None:
    """Append the distinct rows of ``df`` that ``folder`` doesn't hold yet; if it holds all, write nothing."""
    held = lambda: df.sparkSession.read.schema(df.schema).parquet(folder)
    if not _exists(held):
        df.distinct().write.parquet(folder)
        return
    new = df.subtract(held())
    if not new.isEmpty():
        new.write.mode("append").parquet(folder)
