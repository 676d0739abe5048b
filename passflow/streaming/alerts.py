"""Time-limit alerts from the arriving change stream.

For each request number, Spark's state holds the latest change known, and when
the stage it began falls due. Arrival time is event time, so a timer raises an
alert as soon as anything arrives after that instant, for whichever request. A
change that is older than the latest one known can neither begin a stage nor
end one, which is why a request never has two stages running.

Requests are watched in groups, because a call of the Python step costs
milliseconds however few rows it gets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from passflow.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR
from passflow.operators.resolve import statuses_by_code
from passflow.sources.tables import Tables
from passflow.streaming.sinks import EpochSink, run_until_caught_up

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("request_number", T.StringType()),
        T.StructField("status_code", T.StringType()),
        T.StructField("stage_start", T.TimestampType()),
        T.StructField("alert_at", T.TimestampType()),
    ]
)
DUE = "request_number string, status_code string, status_id bigint, stage_start bigint, alert_at bigint"
STATE = "requests array<struct<request_number: string, changed_at: bigint, status_id: bigint, status_code: string, alert_at: bigint>>"
#: Groups of requests. A stream that is under way keeps its number of groups.
GROUPS = 1024


def _watch(limits: dict[str, int], lateness: int) -> Callable:
    """The step of one group of requests: limits and lateness in microseconds."""

    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        watermark = state.getCurrentWatermarkMs()
        known = {number: latest for number, *latest in state.get[0]} if state.exists else {}
        columns = ["number", "received", "changed", "status_id", "to_status_code"]
        rows = [] if state.hasTimedOut else [row for f in frames for row in f[columns].itertuples(index=False, name=None) if row[0] is not None]
        due = []

        def wake(changed_at: int, status_id: int, code: str, alert_at: int | None) -> int:
            # Timers go off once the watermark, a millisecond behind the latest arrival, has passed them.
            return alert_at // 1000 - 1 if alert_at is not None else (changed_at + lateness) // 1000

        def raise_alert(number: str) -> None:
            changed_at, status_id, code, alert_at = known[number]
            due.append((number, code, status_id, changed_at, alert_at))
            known[number] = (changed_at, status_id, code, None)

        arrived = {row[0] for row in rows}
        for number in [n for n, latest in known.items() if n not in arrived and wake(*latest) < watermark]:
            if known[number][3] is None:
                del known[number]
            else:
                raise_alert(number)
        for number, received, changed, new_id, new_code in sorted(rows):
            if number in known and known[number][3] is not None and known[number][3] < received:
                raise_alert(number)
            if number not in known or (changed, new_id) > (known[number][0], known[number][1]):
                alert_at = max(changed + limits[new_code], received) if new_code in limits else None
                known[number] = (changed, new_id, new_code, alert_at)
        if known:
            state.update(([(number, *latest) for number, latest in known.items()],))
            state.setTimeoutTimestamp(max(min(wake(*latest) for latest in known.values()), watermark))
        elif state.exists:
            state.remove()
        if due:
            yield pd.DataFrame(due, columns=["request_number", "status_code", "status_id", "stage_start", "alert_at"])

    return step


def _ended_in_log(t: Tables, due: DataFrame) -> DataFrame:
    """The due alerts whose request has a later change in the stored log, made by the time of the alert."""
    span = due.agg(F.min("stage_start"), F.max("alert_at")).first()
    log = t.request_status_history.where(F.unix_micros("changed_at").between(*span)).select(
        "request_id", F.unix_micros("changed_at").alias("later_at"), "to_status_id"
    )
    requests = t.pass_request.select("request_id", "request_number")
    later = (F.col("later_at") > F.col("stage_start")) | ((F.col("later_at") == F.col("stage_start")) & (F.col("to_status_id") > F.col("status_id")))
    known = due.join(requests, "request_number").join(log, "request_id").where(later & (F.col("later_at") <= F.col("alert_at")))
    return known.select("request_number", "status_code", "stage_start").distinct()


def stream_sla_alerts(t: Tables, stream: DataFrame, out: str, limits_hours: dict[str, float], lateness_days: int = 11) -> DataFrame:
    """Alerts for stages that pass their status time limit, appended to a table as they fall due.

    ``stream`` brings status changes in order of ``received_at``, across
    micro-batches at least. A stage (request number, status, change time) is
    due when its limit has passed, or when it arrives if that is later. It
    raises an alert unless a later change of the request has arrived by then
    or is in the stored log by then. Rows without a request number or with an
    unknown status are left out, and repeated rows count once. State of a
    request is dropped ``lateness_days`` after its latest change; a change
    must arrive within that time.
    """
    limits = {code: int(hours * MICROS_PER_HOUR) for code, hours in limits_hours.items()}
    # Rows to leave out stay until the step, as their arrival moves the time on too. They have no number there.
    changes = (
        stream.withWatermark("received_at", "1 millisecond")
        .join(statuses_by_code(t, "to_status_code", "status_id"), "to_status_code", "left")
        .select(
            F.when(F.col("status_id").isNotNull(), F.col("request_number")).alias("number"),
            "received_at", F.coalesce("status_id", F.lit(0)).alias("status_id"), "to_status_code",
            F.unix_micros("received_at").alias("received"), F.unix_micros("changed_at").alias("changed"),
        )
    )
    group = F.pmod(F.xxhash64("number", F.when(F.col("number").isNull(), F.col("received"))), F.lit(GROUPS)).alias("group")
    due = changes.select(group, "*").groupBy("group").applyInPandasWithState(
        _watch(limits, lateness_days * MICROS_PER_DAY), DUE, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    sink = EpochSink(f"{out}/alerts", ALERT_SCHEMA)

    def append(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            open_still = batch.join(_ended_in_log(t, batch), ["request_number", "status_code", "stage_start"], "left_anti")
            sink.write(open_still.withColumns({c: F.timestamp_micros(c) for c in ("stage_start", "alert_at")}), epoch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(due.writeStream.outputMode("append").foreachBatch(append), f"{out}/checkpoints/alerts")
    return sink.read(t.spark)
