"""Stored tables with one row per key, cut into buckets by a hash of the key.

Merging rows rewrites only the buckets they fall into, and storage grows with
the number of keys, not with the number of changes. Merging the same rows
again changes nothing, so a repeated micro-batch does no harm.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passflow.model import TableSpec
from passflow.sources.versions import Version

BUCKETS = 64


def bucket_keys(buckets: int = BUCKETS) -> list[str]:
    """Keys of the parts that hold merged rows."""
    return [str(i) for i in range(buckets)]


def merge_rows(
    stored: Version, spec: TableSpec, rows: DataFrame, key: list[str], order: list[str], best: Callable[[Column], Column], buckets: int = BUCKETS
) -> Version:
    """Publish ``rows`` merged into a table: per key, the ``best`` (``F.min`` or ``F.max``) row in ``order`` stays.

    ``order`` must tell the rows of a key apart. Parts of the table without a
    bucket, such as given rows, are left alone. A null key is a key.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("string")
    rest = [c for c in spec.column_names if c not in key and c not in order]

    def winners(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(best(F.struct(*order, *rest)).alias("row")).select(*key, "row.*").select(*spec.column_names)

    new = winners(rows).persist()
    try:
        touched = [r.bucket for r in new.select(bucket.alias("bucket")).distinct().collect()]
        if not touched:
            return stored
        folder = stored.new_folder(spec)
        merged = winners(stored.read(spec, touched).unionByName(new)).withColumn("_bucket", bucket)
        merged.repartition("_bucket").write.partitionBy("_bucket").parquet(folder)
    finally:
        new.unpersist()
    return stored.with_keys(spec, touched, {b: f"{folder}/_bucket={b}" for b in touched}).publish()
