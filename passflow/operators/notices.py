"""Delivery of decision notices: each goes out once, whenever a run stops.

The outbox and the record of what was sent are stored tables that only grow.
Notices leave as files in a hand-off folder, from which a mail gateway takes
them. That folder is named after the version of the tables it was made from.
So a run that follows one which stopped between sending and recording finds
the folder filled, records those notices and sends none of them again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passflow.model import TableSpec
from passflow.operators.workflow import notification_outbox
from passflow.sources.store import path_exists
from passflow.sources.tables import Tables
from passflow.sources.versions import Version

NOTICE = TableSpec(
    "notice",
    (
        ("notice_id", T.StringType()),
        ("request_number", T.StringType()),
        ("notice_type", T.StringType()),
        ("recipient", T.StringType()),
        ("channel", T.StringType()),
        ("reason", T.StringType()),
        ("decided_at", T.TimestampType()),
    ),
)
SENDING = TableSpec("notice_sending", (("notice_id", T.StringType()), ("sent_at", T.TimestampType())))


def due_notices(t: Tables) -> DataFrame:
    """One notice per decision, with an id that depends on the decision alone.

    A decision logged several times gives one notice. Inactive users are told
    at the front desk, all others by email.
    """
    users = t.app_user.groupBy(F.col("email").alias("initiator_email")).agg(F.max("is_active").alias("active"))
    decisions = notification_outbox(t).join(users, "initiator_email", "left")
    parts = ["request_number", "outcome", "initiator_email", F.unix_micros("changed_at").cast("string")]
    key = F.sha2(F.to_json(F.array(*[F.coalesce(p, F.lit("")) for p in parts])), 256)
    first = decisions.groupBy(key.alias("notice_id")).agg(
        F.min(F.struct("history_id", "request_number", "outcome", "initiator_email", "active", "rejection_reason", "changed_at")).alias("d")
    )
    return first.select(
        "notice_id",
        "d.request_number",
        F.col("d.outcome").alias("notice_type"),
        F.col("d.initiator_email").alias("recipient"),
        F.when(F.col("d.active"), "EMAIL").otherwise("FRONT_DESK").alias("channel"),
        F.col("d.rejection_reason").alias("reason"),
        F.col("d.changed_at").alias("decided_at"),
    )


def outbox(stored: Version, not_before: dt.datetime) -> DataFrame:
    """Every notice with its sending status and date.

    SENT, PENDING, or EXPIRED: decided before ``not_before`` and never sent,
    so it is no news any more.
    """
    status = F.when(F.col("sent_at").isNotNull(), "SENT").when(F.col("decided_at") < F.lit(not_before), "EXPIRED").otherwise("PENDING")
    sent = stored.read(SENDING).groupBy("notice_id").agg(F.min("sent_at").alias("sent_at"))
    return stored.read(NOTICE).join(sent, "notice_id", "left").select(*NOTICE.column_names, status.alias("sending_status"), "sent_at")


def queue_notices(stored: Version, t: Tables) -> Version:
    """Publish the notices of new decisions into the outbox; a repeated run adds none."""
    new = due_notices(t).join(stored.read(NOTICE).select("notice_id"), "notice_id", "left_anti")
    return stored.appended(NOTICE, new).publish()


def send_pending(stored: Version, not_before: dt.datetime, now: dt.datetime) -> Version:
    """Hand all pending notices over as files, then publish when they were sent."""
    spark, folder = stored.spark, f"{stored.root}/handoff/after={stored.number}"
    notices = lambda: spark.read.schema(NOTICE.schema).parquet(folder)
    if not path_exists(spark, folder) or notices().isEmpty():
        pending = outbox(stored, not_before).where("sending_status = 'PENDING'")
        # A write that stopped left no visible file, but its folder is taken.
        pending.select(*NOTICE.column_names).write.parquet(f"{folder}/attempt={uuid.uuid4().hex}")
    return stored.appended(SENDING, notices().select("notice_id", F.lit(now).cast("timestamp").alias("sent_at"))).publish()
