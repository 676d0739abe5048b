"""Helpers that several corpus operators use."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passflow.session import new_work_folder

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def bound_batches(df: DataFrame, rows: int = 500) -> None:
    """Have texts handed to Python in batches of at most ``rows``.

    Spark's default of 10,000 suits numbers. That many whole texts, held by
    the executor and its workers at once, take much of their memory.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(setting)) <= rows:
        df.sparkSession.conf.set(setting, str(rows))


def stored(df: DataFrame, job: str) -> DataFrame:
    """The rows, written once to the cluster's shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    spark = df.sparkSession
    folder = new_work_folder(spark, job)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def word_count(text: str) -> Column:
    """Words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def with_start(df: DataFrame, block: str, order: list, size: str, within: str | None = None) -> DataFrame:
    """Add ``start``: the sum of ``size`` over all rows that come before a row.

    Rows are ordered by ``block``, then by ``order`` inside it. Blocks are
    summed first, so only the block totals meet in one place and every block
    is ordered in its own task. With ``within``, each of its values is summed
    on its own. ``block`` must not be null.
    """
    keys = [within, block] if within else [block]
    totals = df.groupBy(*keys).agg(F.sum(size).alias("block_size"))
    blocks = (Window.partitionBy(within) if within else Window.partitionBy()).orderBy(block)
    bases = totals.select(*keys, (F.sum("block_size").over(blocks) - F.col("block_size")).alias("base"))
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(bases, keys)
        .withColumn("start", F.col("base") + F.coalesce(F.sum(size).over(before), F.lit(0)))
        .drop("base")
    )


def joined_sha256(df: DataFrame, key: str, order: str, text: str, separator: str, name: str) -> DataFrame:
    """Per ``key``, as ``name``: lowercase hex SHA-256 of its texts in ``order``, joined by ``separator``.

    Texts stream through one hash per key, so none are held. The hash is a
    chain, which is why one key's texts go through one task. Rows without a
    key form one group; a null text counts as empty.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running, kind = None, None, None

        def rows(keys: list, digests: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests, pa.string())], [key, name])

        for batch in batches:
            keys, digests, kind = [], [], batch.schema.field(0).type
            for value, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if running and value == last:
                    running.update(separator.encode())
                else:
                    if running:
                        keys.append(last)
                        digests.append(running.hexdigest())
                    last, running = value, hashlib.sha256()
                running.update((piece or "").encode())
            yield rows(keys, digests)
        if running:
            yield rows([last], [running.hexdigest()])

    ordered = df.repartition(key).sortWithinPartitions(key, order).select(key, text)
    kind = df.schema[key].dataType.simpleString()
    return ordered.mapInArrow(hashes, f"{key} {kind}, {name} string")
