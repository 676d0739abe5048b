"""Structured Streaming jobs over the intake batches as they land.

Each job has a batch twin and gives the same result once the stream is
consumed. Restarting from the checkpoint under ``out`` neither loses nor
repeats output: file sinks commit each micro-batch exactly once, and
``foreachBatch`` outputs go through :class:`EpochSink`.

- validation is stateless per row against the static dictionaries and users;
- loads and appends run the batch operator per micro-batch against the given
  table, then merge its rows into a keyed table, of which they rewrite only the
  buckets they touch;
- de-duplication of changes keeps state only within the allowed lateness,
  because the event time is part of the key;
- the current status per request is kept in such a keyed table too;
- hourly counts de-duplicate in state, then each micro-batch writes partial
  counts that add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passflow.model import PASS_REQUEST, REQUEST_STATUS_HISTORY, TableSpec
from passflow.operators import checks, loads
from passflow.sources.keyed import bucket_keys, merge_rows
from passflow.sources.tables import Tables
from passflow.sources.versions import Version
from passflow.streaming.sinks import EpochSink, run_until_caught_up

VIOLATION_SCHEMA = T.StructType(
    [T.StructField("batch_seq", T.LongType()), T.StructField("rule", T.StringType()), T.StructField("column_name", T.StringType())]
)
HISTORY_KEY_CODES = ["request_number", "to_status_code", "changed_at"]
ALLOWED_LATENESS = "11 days"


def stream_validate_requests(t: Tables, stream: DataFrame, out: str) -> DataFrame:
    """Split arriving requests into staged rows and a quarantine of violations.

    Returns the verdict per distinct batch_seq: accepted, and the sorted
    distinct rules it broke.
    """
    flagged, flags = checks.request_batch_flags(t, stream)
    broken = F.filter(
        F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"))) for cond, rule, col in flags]),
        lambda x: x.isNotNull(),
    )
    verdicts = flagged.withColumn("broken", broken)
    staged = verdicts.where(F.size("broken") == 0).select(*stream.columns)
    quarantined = verdicts.where(F.size("broken") > 0).select("batch_seq", F.inline("broken"))
    run_until_caught_up(staged.writeStream.format("parquet").option("path", f"{out}/staging"), f"{out}/checkpoints/staging")
    run_until_caught_up(
        quarantined.writeStream.format("parquet").option("path", f"{out}/quarantine"), f"{out}/checkpoints/quarantine"
    )
    spark = t.spark
    ok = spark.read.schema(stream.schema).parquet(f"{out}/staging").select("batch_seq").distinct()
    bad = spark.read.schema(VIOLATION_SCHEMA).parquet(f"{out}/quarantine")
    rules = bad.groupBy("batch_seq").agg(F.array_sort(F.collect_set("rule")).alias("rules"))
    accepted = ok.join(rules, "batch_seq", "left_anti").select(
        "batch_seq", F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("rules")
    )
    return accepted.unionByName(rules.select("batch_seq", F.lit(False).alias("accepted"), "rules"))


def _target(t: Tables, out: str, spec: TableSpec) -> Version:
    """The table that a stream adds to: the given rows, and what earlier micro-batches merged."""
    seen = Version.newest(t.spark, f"{out}/tables")
    return seen if seen.number or not t.root else Version.from_tables(t.spark, seen.root, t.root, [spec])


def stream_load_requests(t: Tables, stream: DataFrame, out: str) -> DataFrame:
    """Add arriving requests whose number is new to the request table under ``out``.

    Each micro-batch is checked against the given requests as the batch load
    would. Of rows with one number the smallest batch_seq wins, also when it
    arrives in a later micro-batch. Returns the added rows.
    """
    quarantine = EpochSink(f"{out}/quarantine", VIOLATION_SCHEMA)

    def load(batch: DataFrame, epoch_id: int) -> None:
        res = loads.load_requests(t, batch)
        quarantine.write(res.quarantine, epoch_id)
        # Ids rise with batch_seq from the highest given id.
        merge_rows(_target(t, out, PASS_REQUEST), PASS_REQUEST, res.inserted, ["request_number"], ["request_id"], F.min)

    run_until_caught_up(stream.writeStream.foreachBatch(load), f"{out}/checkpoints/load")
    return _target(t, out, PASS_REQUEST).read(PASS_REQUEST, bucket_keys())


def stream_append_history(t: Tables, stream: DataFrame, out: str) -> DataFrame:
    """Add arriving transitions new on (request, target status, time) to the status log under ``out``.

    As for requests, the smallest batch_seq wins whenever it arrives. Returns
    the added rows.
    """
    quarantine = EpochSink(f"{out}/quarantine", VIOLATION_SCHEMA)

    def append(batch: DataFrame, epoch_id: int) -> None:
        res = loads.append_history(t, batch)
        quarantine.write(res.quarantine, epoch_id)
        merge_rows(_target(t, out, REQUEST_STATUS_HISTORY), REQUEST_STATUS_HISTORY, res.inserted, loads.HISTORY_KEY, ["history_id"], F.min)

    run_until_caught_up(stream.writeStream.foreachBatch(append), f"{out}/checkpoints/append")
    return _target(t, out, REQUEST_STATUS_HISTORY).read(REQUEST_STATUS_HISTORY, bucket_keys())


def stream_dedup_history(stream: DataFrame, out: str, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Drop repeated transitions (request number, target status, time).

    The event time is part of the key, so state for a key is dropped once the
    watermark passes it; a row later than ``lateness`` would be dropped too.
    """
    deduped = stream.withWatermark("changed_at", lateness).dropDuplicates(HISTORY_KEY_CODES)
    run_until_caught_up(deduped.writeStream.format("parquet").option("path", f"{out}/deduped"), f"{out}/checkpoints/dedup")
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{out}/deduped")


CURRENT_STATUS = TableSpec(
    "current_status",
    (
        ("request_number", T.StringType()),
        ("latest_changed_at", T.TimestampType()),
        ("latest_batch_seq", T.LongType()),
        ("latest_status_code", T.StringType()),
    ),
)


def stream_current_status(stream: DataFrame, out: str) -> DataFrame:
    """Each request number's latest reported status, in any arrival order.

    The table holds one row per number. A micro-batch is reduced to its latest
    row per number, which replaces the stored one if it is later.
    """
    spark = stream.sparkSession
    rows = stream.select(
        "request_number",
        F.col("changed_at").alias("latest_changed_at"),
        F.col("batch_seq").alias("latest_batch_seq"),
        F.col("to_status_code").alias("latest_status_code"),
    )

    def update(batch: DataFrame, epoch_id: int) -> None:
        order = ["latest_changed_at", "latest_batch_seq"]
        merge_rows(Version.newest(spark, f"{out}/tables"), CURRENT_STATUS, batch, ["request_number"], order, F.max)

    run_until_caught_up(rows.writeStream.outputMode("update").foreachBatch(update), f"{out}/checkpoints/current")
    return Version.newest(spark, f"{out}/tables").read(CURRENT_STATUS).select("request_number", "latest_status_code", "latest_changed_at")


COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("to_status_code", T.StringType()),
        T.StructField("transitions", T.LongType()),
    ]
)


def stream_transition_counts_hourly(stream: DataFrame, out: str, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Changes per UTC hour of change time and target status, copies counted once."""
    deduped = stream.withWatermark("changed_at", lateness).dropDuplicates(["batch_seq", "changed_at"])
    sink = EpochSink(f"{out}/partial_counts", COUNT_SCHEMA)

    def count(batch: DataFrame, epoch_id: int) -> None:
        partial = batch.groupBy(F.window("changed_at", "1 hour").start.alias("window_start"), "to_status_code").agg(
            F.count(F.lit(1)).alias("transitions")
        )
        sink.write(partial, epoch_id)

    run_until_caught_up(deduped.writeStream.foreachBatch(count), f"{out}/checkpoints/counts")
    partials = sink.read(stream.sparkSession)
    return partials.groupBy("window_start", "to_status_code").agg(F.sum("transitions").cast("long").alias("transitions"))


def stream_notification_outbox(t: Tables, stream: DataFrame, out: str, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """One notice per new decision arriving on the change stream.

    Decisions are de-duplicated in state within the allowed lateness, then
    joined to the stored requests and initiators; the file sink commits each
    micro-batch once, so no notice is written twice.
    """
    decisions = stream.where(F.col("to_status_code").isin("APPROVED", "REJECTED"))
    fresh = decisions.withWatermark("changed_at", lateness).dropDuplicates(HISTORY_KEY_CODES)
    requests = t.pass_request.select("request_id", "request_number", "initiator_id")
    users = t.app_user.select(F.col("user_id").alias("initiator_id"), F.col("email").alias("initiator_email"))
    notices = fresh.join(requests, "request_number").join(users, "initiator_id").select(
        "request_id", "request_number", F.col("to_status_code").alias("outcome"), "changed_at", "initiator_email"
    )
    run_until_caught_up(notices.writeStream.format("parquet").option("path", f"{out}/outbox"), f"{out}/checkpoints/outbox")
    return t.spark.read.schema(notices.schema).parquet(f"{out}/outbox")

