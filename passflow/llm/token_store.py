"""A corpus as token ids in wavelet matrices.

The corpus is ordered by document id and cut into shards. A shard holds its
ids as a wavelet matrix: one plane of bits per binary digit, each stably
sorted by the digits before it, with running counts of ones. Any token, the
number of times an id occurs in a range, and the places where it occurs can be
read from the planes without decoding the shard. Shards are rows of a
compressed Parquet table, so any store that Spark reaches can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passflow.llm.shared import bound_batches
from passflow.llm.tokens import word_tokenizer

#: Bits between two running counts.
BLOCK = 512
SHARD_SCHEMA = (
    "part int, shard int, before long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "zeros array<long>, planes array<binary>, ranks array<binary>"
)
LONGS, PARTS = pa.list_(pa.int64()), pa.list_(pa.binary())
SHARD_TYPES = {
    "part": pa.int32(), "shard": pa.int32(), "before": pa.int64(), "n_tokens": pa.int64(), "doc_ids": LONGS,
    "doc_tokens": LONGS, "zeros": LONGS, "planes": PARTS, "ranks": PARTS,
}
TOKEN_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class WaveletMatrix:
    """A sequence of ids with access, rank and select on its bit planes."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.n, self.zeros = n, list(zeros)
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        rest = ids.astype(np.uint16 if width <= 16 else np.uint32)
        zeros, planes, ranks = [], [], []
        for digit in reversed(range(width)):
            ones = (rest & rest.dtype.type(1 << digit)) != 0
            packed = np.packbits(ones)
            padded = np.zeros(-(-len(packed) // (BLOCK // 8)) * (BLOCK // 8), np.uint8)
            padded[: len(packed)] = packed
            counts = np.bitwise_count(padded.reshape(-1, BLOCK // 8)).sum(1, dtype=np.uint32)
            left = rest[~ones]
            zeros.append(len(left))
            planes.append(packed.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes())
            rest = np.concatenate([left, rest[ones]])
        return cls(len(ids), zeros, planes, ranks)

    def decode(self) -> np.ndarray:
        """All ids: the planes are undone from the last to the first."""
        width = len(self.planes)
        ids = np.zeros(self.n, np.uint16 if width <= 16 else np.uint32)
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.n).view(bool)
            back = np.empty_like(ids)
            back[~ones] = ids[:zeros]
            back[ones] = ids[zeros:] | ids.dtype.type(1 << digit)
            ids = back
        return ids

    def _ones(self, plane: int, i: int) -> int:
        """Ones before place i of a plane."""
        block = i // BLOCK
        bits = np.unpackbits(self.planes[plane][block * BLOCK // 8 : -(-i // 8)], count=i - block * BLOCK)
        return int(self.ranks[plane][block]) + int(bits.sum())

    def _one(self, plane: int, i: int) -> bool:
        return bool(self.planes[plane][i // 8] >> (7 - i % 8) & 1)

    def access(self, i: int) -> int:
        """The id at place i."""
        value = 0
        for p, zeros in enumerate(self.zeros):
            one, before = self._one(p, i), self._ones(p, i)
            value = value << 1 | one
            i = zeros + before if one else i - before
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the token's places in [start, end) stand after the last plane."""
        if token >> len(self.zeros):
            return 0, 0
        for p, zeros in enumerate(self.zeros):
            a, b = self._ones(p, start), self._ones(p, end)
            one = token >> (len(self.zeros) - 1 - p) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often the token occurs in [start, end)."""
        first, last = self._range(token, start, self.n if end is None else end)
        return last - first

    def _select(self, plane: int, one: bool, k: int) -> int:
        """The place of the k-th (from 0) bit of this kind in a plane."""
        ranks = self.ranks[plane].astype(np.int64)
        before = ranks if one else np.arange(len(ranks)) * BLOCK - ranks
        block = int(np.searchsorted(before, k, side="right")) - 1
        start = block * BLOCK
        bits = np.unpackbits(self.planes[plane][start // 8 : (start + BLOCK) // 8])[: self.n - start]
        return start + int(np.flatnonzero(bits == one)[k - int(before[block])])

    def select(self, token: int, k: int) -> int:
        """The place of the token's k-th occurrence, from 0."""
        first, last = self._range(token, 0, self.n)
        if not 0 <= k < last - first:
            raise IndexError(f"the token occurs {last - first} times")
        i = first + k
        for p in reversed(range(len(self.zeros))):
            one = bool(token >> (len(self.zeros) - 1 - p) & 1)
            i = self._select(p, one, i - self.zeros[p] if one else i)
        return i


def _shards(tokenizer: str, end_id: int, shard_tokens: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = word_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, texts, size, before = [], [], 0, 0
        end = np.array([end_id], "<u4")

        def row() -> pa.RecordBatch:
            m = WaveletMatrix.build(np.concatenate(texts))
            values = [part, shard, before, m.n, doc_ids, [len(t) for t in texts], m.zeros, [p.tobytes() for p in m.planes], [r.tobytes() for r in m.ranks]]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, SHARD_TYPES.values())], list(SHARD_TYPES))

        for part_of in (b.slice(i, 50) for b in batches for i in range(0, b.num_rows, 50)):
            encoded = encoder.ids([t or "" for t in part_of.column("text").to_pylist()])
            for doc_id, ids in zip(part_of.column("doc_id").to_pylist(), encoded):
                doc_ids.append(doc_id)
                texts.append(np.concatenate([ids, end]))
                size += len(texts[-1])
                if size >= shard_tokens:
                    yield row()
                    doc_ids, texts, size, shard, before = [], [], 0, shard + 1, before + size
        if texts:
            yield row()

    return encode


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, shard_tokens: int = 1 << 18) -> None:
    """Write all texts of ``docs`` (doc_id, text) as shards, in ascending order of doc_id, null first.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Rows with equal doc_id stand side by side. An empty table gives a table
    without shards. ``folder`` must not exist.
    """
    bound_batches(docs)
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(_shards(tokenizer, end_id, shard_tokens), SHARD_SCHEMA)
    shards.write.option("compression", "zstd").parquet(folder)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            s = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            ids = WaveletMatrix(s["n_tokens"], s["zeros"], s["planes"], s["ranks"]).decode().astype("<u4")
            ends = np.cumsum(s["doc_tokens"])
            starts = ends - s["doc_tokens"]
            parts = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
            columns = [pa.array(s["doc_ids"], pa.int64()), pa.array(starts + s["start"]), pa.array(s["doc_tokens"], pa.int64()), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: doc_id, start (ids of all documents before it), n_tokens, ids (little-endian, 32 bits each)."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(folder)
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    starts = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    # One number for each partition that was written, so the planes needn't be shuffled.
    placed = shards.join(F.broadcast(starts), "part").withColumn("start", F.col("base") + F.col("before"))
    return placed.select("start", "n_tokens", "doc_ids", "doc_tokens", "zeros", "planes", "ranks").mapInArrow(_documents, TOKEN_SCHEMA)


def find_token(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """Every occurrence of an id: doc_id and position in the document. Shards are searched, not decoded."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in batch.to_pylist():
                m = WaveletMatrix(s["n_tokens"], s["zeros"], s["planes"], s["ranks"])
                found = np.array([m.select(token, k) for k in range(m.count(token))], np.int64)
                ends = np.cumsum(s["doc_tokens"])
                doc = np.searchsorted(ends, found, side="right")
                ids = pa.array([s["doc_ids"][d] for d in doc], pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(found - np.concatenate([[0], ends])[doc], pa.int64())], ["doc_id", "position"])

    return spark.read.schema(SHARD_SCHEMA).parquet(folder).mapInArrow(places, "doc_id long, position long")
