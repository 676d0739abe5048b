"""Packing documents into training sequences with minimum bin slack.

Documents longer than a sequence fill whole ones; what is left of them, and
all shorter documents, is a multiset of lengths. Each sequence is filled with
the lengths whose sum comes closest to its capacity. A subset-sum search over
bitsets finds them: bit s is set once some choice of lengths sums to s, and
the bitsets kept on the way tell how many of each length that choice has.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from passflow.llm.shared import bound_batches
from passflow.llm.tokens import byte_tokenizer

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
PIECE_TYPES = dict.fromkeys(("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"), pa.int64()) | {"ids": pa.binary()}


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many to take of each length so that the sum comes as close to ``capacity`` as it can from below.

    ``counts`` has the number there is of each length. Long lengths come
    first, which leaves the short ones to close later gaps.
    """
    reach, steps = 1, []
    full = (1 << capacity + 1) - 1
    for length in range(capacity, 0, -1):
        if not counts.get(length):
            continue
        steps.append((length, reach))
        left, run, block = min(counts[length], capacity // length), reach, 1
        while left:  # doubling: shifts by 1, 2, 4, ... copies cover every number up to the count
            take = min(block, left)
            run |= run << take * length & full
            left, block = left - take, block * 2
        reach = run
        if reach >> capacity & 1:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        n = 0
        while not before >> total & 1:
            total, n = total - length, n + 1
        if n:
            taken[length] = n
    return taken


class Packer:
    """Fills sequences from pieces (document, start, ids) handed in one after another."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.counts: Counter[int] = Counter()
        self.tokens = 0

    def add(self, doc: tuple, ids: np.ndarray) -> Iterator[tuple]:
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            yield from self._sequence([(doc, start, ids[start : start + self.capacity])])
        if whole < len(ids):
            self._wait((doc, whole, ids[whole:]))

    def _wait(self, piece: tuple) -> None:
        self.waiting[len(piece[2])].append(piece)
        self.counts[len(piece[2])] += 1
        self.tokens += len(piece[2])

    def _take(self, length: int) -> tuple:
        self.counts[length] -= 1
        self.tokens -= length
        return self.waiting[length].pop()

    def _first(self, order: range) -> int:
        """The first length in this order that a waiting piece has, or 0."""
        return next((n for n in order if self.counts[n]), 0)

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for (doc_id, doc_tokens), start, ids in pieces:
            yield doc_id, start, len(ids), doc_tokens, self.sequence, offset, ids.astype("<u4").tobytes()
            offset += len(ids)
        self.sequence += 1

    def fill(self, capacity: int) -> Iterator[tuple]:
        """One full sequence: the longest piece that fits, and the others that best fill the rest.

        Where no choice of pieces closes it, the shortest piece left is cut to do so.
        """
        longest = self._first(range(capacity, 0, -1))
        pieces = [self._take(longest)] if longest else []
        taken = best_fill(self.counts, capacity - longest)
        pieces += [self._take(length) for length, n in taken.items() for _ in range(n)]
        gap = capacity - sum(len(p[2]) for p in pieces)
        if gap:
            doc, start, ids = self._take(self._first(range(1, self.capacity)))  # longer than the gap, or it would be in
            pieces.append((doc, start, ids[:gap]))
            self._wait((doc, start + gap, ids[gap:]))
        yield from self._sequence(pieces)

    def drain(self, keep: int) -> Iterator[tuple]:
        """Full sequences until at most ``keep`` tokens wait."""
        while self.tokens > keep and self.tokens >= self.capacity:
            yield from self.fill(self.capacity)

    def close(self) -> Iterator[tuple]:
        """All that waits. Its last tokens go to sequences of 1024, 512, ... tokens, which need no padding."""
        yield from self.drain(0)
        while self.tokens:
            yield from self.fill(1 << self.tokens.bit_length() - 1)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, window: int = 1 << 21
) -> DataFrame:
    """Pack the tokens of all documents (doc_id, text) into sequences.

    Returns a row per piece: doc_id, start (the document's ids before it),
    length, doc_tokens (with ``end_id``, which closes each document),
    sequence_id, offset and ids (little-endian, 32 bits each). Every id is in
    one piece. A null or empty text is ``end_id`` alone. Repeated rows are
    packed as documents of their own. An empty table gives no rows.

    Each task packs the documents it reads and holds about ``window`` tokens
    at a time, so nothing is shuffled. All sequences are full, but for a few at
    a task's end whose lengths are powers of two.
    """
    bound_batches(docs)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_tokenizer(tokenizer).encode_ordinary
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        rows: list[tuple] = []

        def batch_of() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES.values())], list(PIECE_TYPES))

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = encode(text.as_py() or "")
                ids.append(end_id)
                rows += packer.add((doc_id.as_py(), len(ids)), np.array(ids, np.uint32))
                if packer.tokens > window:
                    rows += packer.drain(window // 8)
                if len(rows) > 4000:
                    yield batch_of()
                    rows = []
        rows += packer.close()
        if rows:
            yield batch_of()

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
