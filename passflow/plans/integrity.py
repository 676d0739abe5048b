"""Integrity jobs: table checks, batch validation and the quality scoreboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passflow.operators import checks
from passflow.operators.loads import validate_batch
from passflow.session import new_work_folder, use_utc
from passflow.sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables.at(spark, root)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Every null in a column declared NOT NULL: table_name, row_id, column_name."""
    return checks.check_not_null(_tables(spark, root))


def check_length(spark: SparkSession, root: str) -> DataFrame:
    """Text longer than its limit once trailing spaces are cut; value_length is untrimmed."""
    return checks.check_length(_tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Every row sharing a key or unique value with another row of its table."""
    return checks.check_unique(_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """References whose non-null value has no parent row."""
    return checks.check_foreign_keys(_tables(spark, root))


def check_rejection_reason(spark: SparkSession, root: str) -> DataFrame:
    """Rejected requests whose reason is null or only spaces (a tab is content)."""
    return checks.check_rejection_reason(_tables(spark, root))


def illegal_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Logged moves whose (from, to) pair no rule allows; null from equals null."""
    return checks.illegal_transitions(_tables(spark, root))


def unauthorized_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Allowed moves made by a user whose present role may not make them."""
    return checks.unauthorized_transitions(_tables(spark, root))


def status_drift(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose stored status disagrees with their latest log row, or that have no log."""
    return checks.status_drift(_tables(spark, root))


def edits_after_completion(spark: SparkSession, root: str) -> DataFrame:
    """Requests updated after they were completed."""
    return checks.edits_after_completion(_tables(spark, root))


def _judged(spark: SparkSession, job: str, batch: DataFrame, violations: DataFrame, mode: str, out: str | None) -> DataFrame:
    """Write the violations to ``out/quarantine`` and the rows that may go on to ``out/accepted``.

    Returns the violations as written. Without ``out``, a new work folder holds
    both. In strict mode a batch with any violation is refused whole: its
    violations are written, BatchRefused is raised and no row goes on.
    """
    out = out or new_work_folder(spark, job)
    violations.write.parquet(f"{out}/quarantine")
    written = spark.read.schema(violations.schema).parquet(f"{out}/quarantine")
    validate_batch(batch, written, mode).write.parquet(f"{out}/accepted")
    return written


def validate_request_batch(spark: SparkSession, root: str, mode: str = "quarantine", out: str | None = None) -> DataFrame:
    """Every rule violation of an intake batch of requests; the other rows are passed on."""
    t = _tables(spark, root)
    return _judged(spark, "request_batch", t.request_intake, checks.validate_request_batch(t, t.request_intake), mode, out)


def validate_history_batch(spark: SparkSession, root: str, mode: str = "quarantine", out: str | None = None) -> DataFrame:
    """Every rule violation of an intake batch of status changes; the other rows are passed on."""
    t = _tables(spark, root)
    return _judged(spark, "history_batch", t.history_intake, checks.validate_history_batch(t, t.history_intake), mode, out)


def validate_user_batch(spark: SparkSession, root: str, mode: str = "quarantine", out: str | None = None) -> DataFrame:
    """Every rule violation of an intake batch of users; the other rows are passed on."""
    t = _tables(spark, root)
    return _judged(spark, "user_batch", t.user_intake, checks.validate_user_batch(t, t.user_intake), mode, out)


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Write each check's detail rows to its own table, then the scoreboard.

    The counts are read back from the written detail tables, so every check
    runs once.
    """
    t = _tables(spark, root)
    out = new_work_folder(spark, "data_quality")
    for name, df in checks.quality_details(t).items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    written = {name: spark.read.parquet(f"{out}/{name}") for name in checks.QUALITY_CHECKS}
    checks.quality_summary(written).coalesce(1).write.parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")
