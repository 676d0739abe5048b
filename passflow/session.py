"""Session settings and the shared work folder of jobs that write tables.

Jobs that write (loads, layouts, stream sinks) put their output under the
cluster's shared checkpoint folder, ``spark.checkpoint.dir``, in a new
subfolder per run. The folder is read from the session; only a local-mode
session without one gets a local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    On a cluster the setting is required. A local-mode session without one
    (everything is on one machine anyway) gets a new folder of its own.
    """
    sc = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if sc is not None:
        root = sc.getCheckpointDir() or root
    if not root:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables need a shared folder for their output"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="passflow-local-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except PySparkNotImplementedError:
        return None


def new_work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/passflow/{job}-{uuid.uuid4().hex}"


def use_utc(spark: SparkSession) -> None:
    """Report instants in UTC, the zone the workflow stores them in."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "passflow") -> SparkSession:
    """A session for running jobs from the command line or tests.

    On a cluster, use the cluster's own session builder instead; these
    settings matter there too: adaptive execution (skew-join splitting,
    partition coalescing) and UTC as the session zone.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
