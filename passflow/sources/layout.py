"""Table layouts for the indexed access paths.

A Parquet folder has no index, so each access path becomes a layout instead:

- requests are partitioned by visit month (the visit-date lookups of the gate
  list and the daily reports prune to one folder) and sorted within files by
  status, then creation time, so row-group statistics skip most of a file for
  a status filter; request numbers get Parquet bloom filters for card
  lookups;
- history is partitioned by the UTC month of the change and sorted by
  request and change time, so one request's log sits in few row groups;
- users are sorted by email with an email bloom filter, for the lookups of
  one initiator by email;
- initiators' request lists are partitioned by a hash of the initiator and
  sorted by initiator and place in the list;
- the change log is sorted by request and time.

Files are cut by range partitioning on the partition and sort keys, which
spreads a busy month over many files instead of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passflow.functions.columns import month_text, utc_month
from passflow.model import APP_USER, PASS_REQUEST, REQUEST_STATUS_HISTORY, TableSpec

REQUEST_MONTH = "visit_month"
HISTORY_MONTH = "change_month"
INITIATOR_BUCKET = "initiator_bucket"
#: Folders that initiators' lists are spread over.
INITIATOR_BUCKETS = 64


def _write_sorted(df: DataFrame, path: str, month: str, sort_keys: list[str], bloom: list[str]) -> None:
    laid = df.repartitionByRange(month, *sort_keys).sortWithinPartitions(month, *sort_keys)
    writer = laid.write.mode("errorifexists").partitionBy(month)
    for c in bloom:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)


def write_request_layout(requests: DataFrame, path: str) -> None:
    df = requests.withColumn(REQUEST_MONTH, month_text("visit_date"))
    _write_sorted(df, path, REQUEST_MONTH, ["current_status_id", "created_at", "request_id"], ["request_number"])


def write_history_layout(history: DataFrame, path: str) -> None:
    df = history.withColumn(HISTORY_MONTH, utc_month("changed_at"))
    _write_sorted(df, path, HISTORY_MONTH, ["request_id", "changed_at", "history_id"], [])


def write_user_layout(users: DataFrame, path: str) -> None:
    """Write users sorted by email with an email bloom filter, for lookups by email.

    Users are not partitioned: no query filters them by a coarse key, and an
    email lookup is served by row-group statistics and the bloom filter.
    """
    laid = users.repartitionByRange("email").sortWithinPartitions("email")
    laid.write.mode("errorifexists").option("parquet.bloom.filter.enabled#email", "true").parquet(path)


def _bucket(initiator_id: Column) -> Column:
    return F.pmod(F.xxhash64(initiator_id.cast("bigint")), F.lit(INITIATOR_BUCKETS)).cast("int")


def write_initiator_lists(lists: DataFrame, path: str) -> DataFrame:
    """Write request lists so that one initiator's rows lie side by side in one folder; the rows read back."""
    laid = lists.withColumn(INITIATOR_BUCKET, _bucket(F.col("initiator_id")))
    keys = [INITIATOR_BUCKET, "initiator_id", "list_position"]
    laid.repartitionByRange(*keys).sortWithinPartitions(*keys).write.partitionBy(INITIATOR_BUCKET).parquet(path)
    return lists.sparkSession.read.schema(laid.schema).parquet(path).drop(INITIATOR_BUCKET)


def initiator_list(spark: SparkSession, path: str, initiator_id: int) -> DataFrame:
    """One initiator's list from :func:`write_initiator_lists`: one folder is opened, and statistics skip the other lists in it."""
    rows = spark.read.parquet(path)
    found = rows.where((F.col(INITIATOR_BUCKET) == _bucket(F.lit(initiator_id))) & (F.col("initiator_id") == initiator_id))
    return found.drop(INITIATOR_BUCKET).orderBy("list_position")


def write_change_log(entries: DataFrame, path: str) -> DataFrame:
    """Write log entries so that those of one request are read together, in order of time; the rows read back."""
    keys = ["request_id", "changed_at", "entry_type", "source_id"]
    entries.repartitionByRange(*keys).sortWithinPartitions(*keys).write.parquet(path)
    return entries.sparkSession.read.schema(entries.schema).parquet(path)


def read_layout(spark: SparkSession, path: str, spec: TableSpec, month: str) -> DataFrame:
    """Read a laid-out table back: its columns, plus the month partition as text."""
    schema = spec.schema.add(month, "string")
    return spark.read.schema(schema).parquet(path)


def layout_counts(spark: SparkSession, request_path: str, history_path: str) -> DataFrame:
    """Rows per table and month of written layouts."""
    r = read_layout(spark, request_path, PASS_REQUEST, REQUEST_MONTH).groupBy(F.col(REQUEST_MONTH).alias("layout_month")).count()
    h = read_layout(spark, history_path, REQUEST_STATUS_HISTORY, HISTORY_MONTH).groupBy(
        F.col(HISTORY_MONTH).alias("layout_month")
    ).count()
    return r.select(F.lit("pass_request").alias("table_name"), "layout_month", F.col("count").alias("row_count")).unionByName(
        h.select(F.lit("request_status_history").alias("table_name"), "layout_month", F.col("count").alias("row_count"))
    )


def laid_out_tables(spark: SparkSession, root: str, layout_root: str, with_users: bool = False):
    """A table bundle whose requests and history (and users, if laid out) are
    read from written layouts.

    The other tables come from ``root``. Requests carry ``visit_month`` and
    history ``change_month``, which reports use for partition pruning.
    """
    from passflow.sources.tables import Tables

    frames = {
        "pass_request": read_layout(spark, f"{layout_root}/pass_request", PASS_REQUEST, REQUEST_MONTH),
        "request_status_history": read_layout(
            spark, f"{layout_root}/request_status_history", REQUEST_STATUS_HISTORY, HISTORY_MONTH
        ),
    }
    if with_users:
        frames["app_user"] = spark.read.schema(APP_USER.schema).parquet(f"{layout_root}/app_user")
    return Tables(spark, frames, root)
