"""Stream sources over landing folders, and a replay-safe micro-batch sink.

``foreachBatch`` runs at least once per micro-batch: after a failure Spark
replays the batch with the same epoch id. :class:`EpochSink` makes that safe
without deleting anything: each attempt writes to its own folder
``epoch=<id>/run=<uuid>``, and readers keep one copy of each row of an epoch.
Outputs of a micro-batch are deterministic given the outputs of the earlier
epochs, so two completed attempts of one epoch hold the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from passflow.model import TableSpec
from passflow.sources.tables import table_path


def landing_path(root: str, name: str) -> str:
    """Stream source path of a table: its folder of files, or its single file.

    A file stream source needs a folder or a glob; the one-name glob
    ``{x.parquet}`` matches the table whether it is one file or a folder.
    """
    path = table_path(root, name)
    head, _, tail = path.rpartition("/")
    return f"{head}/{{{tail}}}"


def intake_stream(spark: SparkSession, root: str, spec: TableSpec, files_per_trigger: int | None = None) -> DataFrame:
    """Read an intake table as a stream, one or more files per micro-batch."""
    reader = spark.readStream.schema(spec.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing_path(root, spec.name))


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything that has landed, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class EpochSink:
    """Micro-batch outputs under ``path``, one folder per epoch and attempt."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, epoch_id: int) -> None:
        out = f"{self.path}/epoch={epoch_id}/run={uuid.uuid4().hex}"
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(out)

    def _read_all(self, spark: SparkSession) -> DataFrame | None:
        full = T.StructType(list(self.schema.fields) + [T.StructField("epoch", T.LongType()), T.StructField("run", T.StringType())])
        try:
            return spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return None
            raise

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows written, repeated attempts of an epoch counted once.

        Attempts of one epoch write the same rows, and an attempt cut short
        wrote a subset of them, so distinct rows per epoch are the epoch's
        output. Rows of different epochs are kept apart.
        """
        df = self._read_all(spark)
        if df is None:
            return spark.createDataFrame([], self.schema)
        return df.drop("run").distinct().select(*self.schema.fieldNames())
