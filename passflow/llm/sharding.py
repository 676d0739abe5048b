"""Shards of nearly equal size from groups that must stay whole.

Karmarkar-Karp differencing: each item starts as a partial partition that
holds it alone. The two partial partitions with the largest spread are
combined, the fullest part of one with the emptiest of the other, until one
is left. Groups above a fixed fraction of all bytes are items of their own;
all smaller groups fall into a fixed number of bundles by hash. So the number
of items is bounded whatever the table's size, and no document is shuffled to
find its shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.llm.shared import stored, with_start

#: Bundles of small groups. A group is large if it has more than 1 / (2 * BUNDLES) of all bytes.
BUNDLES = 8192
#: Stretches in which the rows of one shard are numbered.
BLOCKS = 4096


def differencing(sizes: list[int], shards: int) -> list[int]:
    """A shard for each size, with sums as equal as differencing makes them."""
    if not sizes:
        return []
    # A partial partition: sums from large to small, and how it was combined.
    heap = [(-size, i, (size,) + (0,) * (shards - 1), None) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        sums = [x + y for x, y in zip(a[2], reversed(b[2]))]
        order = sorted(range(shards), key=sums.__getitem__, reverse=True)
        sums = tuple(sums[i] for i in order)
        heapq.heappush(heap, (sums[-1] - sums[0], made, sums, (a, b, order)))
        made += 1
    out, rest = [0] * len(sizes), [(heap[0], list(range(shards)))]
    while rest:
        (_, number, _, parts), places = rest.pop()
        if parts is None:
            out[number] = places[0]
            continue
        a, b, order = parts
        of = [0] * shards
        for place, i in zip(places, order):
            of[i] = place
        rest += [(a, of), (b, of[::-1])]
    return out


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with size (bytes of the text and one for its end), text_crc32, and group, which equal texts share.

    A null text counts as empty. Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    return docs.withColumns({"size": size, "text_crc32": F.crc32(text.cast("binary")), "group": F.unhex(F.md5(text))})


def assign_shards(rows: DataFrame, shards: int = 16, bundles: int = BUNDLES) -> DataFrame:
    """``rows`` with ``shard``, from 0: sums of ``size`` nearly equal, rows of one ``group`` (binary) together.

    A null group is a group too; a null size counts as 0. A group larger than
    a fair share fills a shard alone, as far as the others allow. Rows keep
    their columns and number; a column ``shard`` is replaced. An empty table
    stays empty. The shards depend on all rows, so a changed table may be
    dealt anew.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    item = F.struct(F.lit(None).cast("binary").alias("large"), F.pmod(F.xxhash64("group"), F.lit(bundles)).cast("int").alias("bundle"))
    large = F.struct(F.col("group").alias("large"), F.lit(-1).alias("bundle"))
    groups = rows.groupBy("group").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("size"))
    items = groups.select(F.when(F.col("size") * 2 * bundles > total, large).otherwise(item).alias("item"), "size")
    items = items.groupBy("item").agg(F.sum("size").alias("size")).select("item.*", "size")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        if table.num_rows:
            table = table.combine_chunks()
            found = pa.array(differencing(table["size"].to_pylist(), shards), pa.int32())
            yield from table.drop(["size"]).append_column("shard", found).to_batches()

    dealt = items.repartition(1).sortWithinPartitions("bundle", "large").mapInArrow(deal, "large binary, bundle int, shard int")
    dealt = stored(dealt, "shards")
    # At most 2 * bundles large groups and as many bundles: both small enough to send everywhere.
    own = dealt.where("bundle < 0").select(F.struct("large").alias("_large"), F.col("shard").alias("_own"))
    common = dealt.where("bundle >= 0").select(F.col("bundle").alias("_bundle"), F.col("shard").alias("_common"))
    keyed = rows.drop("shard").withColumns({"_group": F.struct(F.col("group").alias("large")), "_item": item["bundle"]})
    return (
        keyed.join(F.broadcast(own), F.col("_group") == F.col("_large"), "left")
        .join(F.broadcast(common), F.col("_item") == F.col("_bundle"), "left")
        .withColumn("shard", F.coalesce("_own", "_common"))
        .drop("_group", "_item", "_large", "_own", "_bundle", "_common")
    )


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (doc_id, shard, group and others) with ``slot``: their places in their shard, from 0 without gaps.

    Rows are ordered by a hash of doc_id and group, then by both, so a shard
    of any size is numbered in many pieces.
    """
    block = F.pmod(F.xxhash64("doc_id", "group"), F.lit(BLOCKS)).cast("int")
    rows = rows.drop("slot").withColumns({"_block": block, "_one": F.lit(1).cast("long")})
    return with_start(rows, "_block", ["doc_id", "group"], "_one", "shard").withColumnRenamed("start", "slot").drop("_block", "_one")


def write_shards(docs: DataFrame, folder: str, shards: int = 16) -> None:
    """Write ``docs`` to ``folder``, which must not exist, as one subfolder ``shard=N`` per shard."""
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "shard"]
    rows = measured(docs.select(F.struct(*columns).alias("doc"), "text"))
    assign_shards(rows, shards).select("doc.*", "shard").write.partitionBy("shard").parquet(folder)
