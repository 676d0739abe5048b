"""Rejection risk of undecided requests, learned from decided ones.

A naive Bayes model over categorical request features: pass type, initiator,
initiator role, whether a visitor document is given, whether a comment is
given, and how many days ahead of the visit the request was filed. Training
is a group-by over (feature, value) pairs with add-one smoothing; scoring
joins the open requests' feature pairs to those counts and sums log-odds per
request. Both steps are ordinary aggregations and joins, so they scale with
the tables; only per-feature totals (one row per feature) reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.functions.columns import utc_date
from passflow.operators.reports import status_as
from passflow.sources.tables import Tables

FEATURES = ("pass_type", "initiator", "initiator_role", "has_document", "has_comment", "lead_days")
SMOOTHING = 1.0


def _lead_bucket(days: F.Column) -> F.Column:
    return (
        F.when(days.isNull(), "unknown")
        .when(days < 0, "past")
        .when(days == 0, "same_day")
        .when(days <= 1, "1")
        .when(days <= 3, "2-3")
        .when(days <= 7, "4-7")
        .when(days <= 14, "8-14")
        .otherwise("15+")
    )


def request_features(t: Tables, requests: DataFrame) -> DataFrame:
    """Long form (request_id, feature, value) of the model's features."""
    roles = t.app_user.select(F.col("user_id").alias("initiator_id"), F.col("role_id").alias("initiator_role"))
    r = requests.join(roles, "initiator_id", "left")
    lead = F.datediff(F.col("visit_date"), utc_date("created_at"))
    pairs = F.array(
        F.struct(F.lit("pass_type").alias("feature"), F.col("pass_type_id").cast("string").alias("value")),
        F.struct(F.lit("initiator").alias("feature"), F.col("initiator_id").cast("string").alias("value")),
        F.struct(F.lit("initiator_role").alias("feature"), F.col("initiator_role").cast("string").alias("value")),
        F.struct(
            F.lit("has_document").alias("feature"),
            (F.coalesce(F.trim("visitor_document"), F.lit("")) != "").cast("string").alias("value"),
        ),
        F.struct(
            F.lit("has_comment").alias("feature"),
            (F.coalesce(F.trim("comment"), F.lit("")) != "").cast("string").alias("value"),
        ),
        F.struct(F.lit("lead_days").alias("feature"), _lead_bucket(lead).alias("value")),
    )
    return r.select("request_id", F.inline(pairs)).select(
        "request_id", "feature", F.coalesce("value", F.lit("null")).alias("value")
    )


@dataclass
class RejectionModel:
    counts: DataFrame  # feature, value, rejected, approved
    rejected: int
    approved: int
    values_per_feature: dict[str, int]

    @property
    def prior_log_odds(self) -> float:
        return math.log((self.rejected + SMOOTHING) / (self.approved + SMOOTHING))


def fit_rejection_model(features: DataFrame, labels: DataFrame) -> RejectionModel:
    """Fit on feature pairs and labels (request_id, rejected 0/1)."""
    labelled = features.join(labels, "request_id")
    counts = labelled.groupBy("feature", "value").agg(
        F.sum("rejected").cast("long").alias("rejected"),
        F.sum(1 - F.col("rejected")).cast("long").alias("approved"),
    )
    totals = labels.agg(F.sum("rejected").alias("r"), F.count(F.lit(1)).alias("n")).first()
    rejected = int(totals["r"] or 0)
    approved = int(totals["n"] or 0) - rejected
    per_feature = counts.groupBy("feature").agg(F.count(F.lit(1)).alias("k")).collect()
    return RejectionModel(counts, rejected, approved, {r["feature"]: r["k"] for r in per_feature})


def score_requests(model: RejectionModel, features: DataFrame) -> DataFrame:
    """request_id, log_odds and rejection_risk (probability) per scored request."""
    k = F.create_map(*[x for f, n in model.values_per_feature.items() for x in (F.lit(f), F.lit(float(n + 1)))])
    k_f = F.coalesce(k[F.col("feature")], F.lit(1.0))
    rej = F.coalesce("rejected", F.lit(0)).cast("double") + F.lit(SMOOTHING)
    app = F.coalesce("approved", F.lit(0)).cast("double") + F.lit(SMOOTHING)
    llr = F.log(rej / (F.lit(float(model.rejected)) + SMOOTHING * k_f)) - F.log(
        app / (F.lit(float(model.approved)) + SMOOTHING * k_f)
    )
    scored = features.join(model.counts, ["feature", "value"], "left").groupBy("request_id").agg(F.sum(llr).alias("evidence"))
    log_odds = F.col("evidence") + F.lit(model.prior_log_odds)
    return scored.select("request_id", log_odds.alias("log_odds"), (1 / (1 + F.exp(-log_odds))).alias("rejection_risk"))


def decided_labels(t: Tables) -> DataFrame:
    """request_id and rejected (1) or approved (0), from the current status."""
    decided = status_as(t, "current_status_id", "code").where(F.col("code").isin("APPROVED", "COMPLETED", "REJECTED"))
    return t.pass_request.join(decided, "current_status_id").select(
        "request_id", (F.col("code") == "REJECTED").cast("int").alias("rejected")
    )


def rejection_risk_scores(t: Tables) -> DataFrame:
    """Requests still to be decided, scored by learned likelihood of rejection, riskiest first."""
    labels = decided_labels(t)
    model = fit_rejection_model(request_features(t, t.pass_request.join(labels, "request_id", "left_semi")), labels)
    open_ids = status_as(t, "current_status_id", "current_status").where(
        F.col("current_status").isin("CREATED", "IN_REVIEW")
    )
    open_requests = t.pass_request.join(open_ids, "current_status_id")
    scores = score_requests(model, request_features(t, open_requests))
    return (
        open_requests.select("request_id", "request_number", "current_status")
        .join(scores, "request_id")
        .orderBy(F.desc("rejection_risk"), "request_id")
    )
