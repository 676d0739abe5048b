"""Natural-key lookups: names, emails, codes and numbers to ids.

Intake rows name things by natural key. Each lookup here has exactly one id
per key, so joining to it never multiplies rows: an email held by several
users resolves to the lowest id, and a request number held by several
requests does not resolve at all (it is ambiguous).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.sources.tables import Tables


def users_by_email(t: Tables, email_col: str = "email", id_col: str = "user_id", role_col: str | None = None) -> DataFrame:
    """email -> user id (and role), exact match, one row per email."""
    aggs = [F.min(F.struct("user_id", "role_id")).alias("u")]
    df = t.app_user.where(F.col("email").isNotNull()).groupBy("email").agg(*aggs)
    cols = [F.col("email").alias(email_col), F.col("u.user_id").alias(id_col)]
    if role_col:
        cols.append(F.col("u.role_id").alias(role_col))
    return df.select(*cols)


def requests_by_number(t: Tables, number_col: str = "request_number", id_col: str = "request_id") -> DataFrame:
    """request_number -> request_id for numbers held by exactly one stored request."""
    df = (
        t.pass_request.where(F.col("request_number").isNotNull())
        .groupBy("request_number")
        .agg(F.count(F.lit(1)).alias("holders"), F.min("request_id").alias("rid"))
        .where(F.col("holders") == 1)
    )
    return df.select(F.col("request_number").alias(number_col), F.col("rid").alias(id_col))


def statuses_by_code(t: Tables, code_col: str, id_col: str) -> DataFrame:
    """status code -> status id (dictionary, broadcast when small)."""
    s = t.status.groupBy("status_code").agg(F.min("status_id").alias("sid"))
    return (s.select(F.col("status_code").alias(code_col), F.col("sid").alias(id_col)))


def pass_types_by_name(t: Tables, name_col: str = "pass_type_name", id_col: str = "pass_type_id") -> DataFrame:
    p = t.pass_type.groupBy("pass_type_name").agg(F.min("pass_type_id").alias("pid"))
    return (p.select(F.col("pass_type_name").alias(name_col), F.col("pid").alias(id_col)))


def roles_by_name(t: Tables, name_col: str = "role_name", id_col: str = "role_id") -> DataFrame:
    r = t.user_role.groupBy("role_name").agg(F.min("role_id").alias("rid"))
    return (r.select(F.col("role_name").alias(name_col), F.col("rid").alias(id_col)))


def one_row_per_delivery(batch: DataFrame) -> DataFrame:
    """Intake rows equal in batch_seq are copies of one delivery; keep one."""
    return batch.dropDuplicates(["batch_seq"])
