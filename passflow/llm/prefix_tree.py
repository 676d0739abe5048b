"""The tree of turns that conversations share from their start.

Each distinct sequence of first turns is a node, under an empty root.
Conversations are sorted by their turns and dealt to shards, so that most
subtrees lie in one shard. A shard writes its tree as balanced parentheses in
depth-first order. The closing parenthesis of a node delimits its subtree;
running counts at both ends then give its conversations, leaves and savings.
Nodes on the border of a shard may go on in the next one. They are merged, and
the tree of merged nodes is summed the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.llm.shared import joined_sha256, stored, word_count

#: Parentheses in one block of the range min-max tree.
BLOCK = 64
#: Bytes of a turn's digest.
DIGEST = 16
NO_ONE = np.iinfo(np.int64).max
#: Shared nodes have a path. Nodes right under a shared one have its path as parent.
NODE_TYPES = {
    "path": pa.binary(), "parent": pa.binary(), "words": pa.int64(), "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
}
NODES = ", ".join(f"{name} {'bigint' if kind == pa.int64() else kind}" for name, kind in NODE_TYPES.items())
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class Parentheses:
    """A tree in depth-first order as balanced parentheses.

    The excess at a place is the number of nodes open there. Each block keeps
    its least excess, and blocks are paired level by level, so the first place
    where the excess falls below a node's own is found in logarithmic steps.
    """

    def __init__(self, depths: np.ndarray):
        """``depths`` of all nodes in order, the root first."""
        closed = depths[:-1] - depths[1:] + 1
        self.opens = np.arange(len(depths)) + np.concatenate([[0], np.cumsum(closed)])
        bits = np.zeros(2 * len(depths), np.int64)
        bits[self.opens] = 1
        self.nodes = np.cumsum(bits)
        self.leaves = np.cumsum(bits & ~np.append(bits[1:], 1))
        self.excess = np.cumsum(2 * bits - 1)
        padded = np.full(-(-len(bits) // BLOCK) * BLOCK, NO_ONE)
        padded[: len(bits)] = self.excess
        self.least = [padded.reshape(-1, BLOCK).min(1)]
        while len(self.least[-1]) > 1:
            level = np.append(self.least[-1], NO_ONE) if len(self.least[-1]) % 2 else self.least[-1]
            self.least.append(level.reshape(-1, 2).min(1))

    def _in_block(self, start: np.ndarray, most: np.ndarray) -> np.ndarray:
        """The first place from ``start`` to its block's end with an excess of at most ``most``, or -1."""
        found, place, who = np.full(len(start), -1), start.copy(), np.arange(len(start))
        end = np.minimum((start // BLOCK + 1) * BLOCK, len(self.excess))
        while len(who):
            hit = self.excess[place[who]] <= most[who]
            found[who[hit]] = place[who[hit]]
            who = who[~hit]
            place[who] += 1
            who = who[place[who] < end[who]]
        return found

    def _next_block(self, block: np.ndarray, most: np.ndarray) -> np.ndarray:
        """The first block after ``block`` whose least excess is at most ``most``; there must be one."""
        at, height, done = block.copy(), np.zeros(len(block), np.int64), np.zeros(len(block), bool)
        for level, least in enumerate(self.least):
            right = np.minimum(at + 1, len(least) - 1)
            hit = ~done & (at % 2 == 0) & (at + 1 < len(least)) & (least[right] <= most)
            at[hit], height[hit] = right[hit], level
            done |= hit
            at[~done] //= 2
        for level in range(len(self.least) - 1, 0, -1):
            down = np.flatnonzero(height >= level)
            left = at[down] * 2
            at[down] = left + (self.least[level - 1][left] > most[down])
        return at

    def close(self) -> np.ndarray:
        """The place of each node's closing parenthesis."""
        most = self.excess[self.opens] - 1
        found = self._in_block(self.opens, most)
        rest = np.flatnonzero(found < 0)
        found[rest] = self._in_block(self._next_block(self.opens[rest] // BLOCK, most[rest]) * BLOCK, most[rest])
        return found


class Subtrees:
    """Sums and minima over the subtree of every node, the node included."""

    def __init__(self, depths: np.ndarray):
        self.tree = Parentheses(depths)
        self.closes = self.tree.close()
        self.first, self.end = np.arange(len(depths)), self.tree.nodes[self.closes]

    def sums(self, values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[self.end] - total[self.first]

    def leaves(self) -> np.ndarray:
        """Pairs "()" in each subtree."""
        counts = self.tree.leaves
        return counts[self.closes] - counts[self.tree.opens] + np.diff(counts, prepend=0)[self.tree.opens]

    def minima(self, values: np.ndarray) -> np.ndarray:
        """Two stretches of a power of two cover each subtree; stretches double level by level."""
        out, size = np.empty_like(values), self.end - self.first
        width = 1
        while len(values):
            here = (size >= width) & (size < 2 * width)
            out[here] = np.minimum(values[self.first[here]], values[self.end[here] - width])
            values, width = np.minimum(values[:-width], values[width:]), 2 * width
        return out


def _parents(depths: np.ndarray) -> np.ndarray:
    """The number of each node's parent; the root is its own."""
    trail, out = [0], np.zeros(len(depths), np.int64)
    for node, depth in enumerate(depths.tolist()):
        if depth:
            del trail[depth:]
            out[node] = trail[-1]
            trail.append(node)
    return out


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    n, most = 0, min(len(a), len(b))
    while n < most and a[n : n + DIGEST] == b[n : n + DIGEST]:
        n += DIGEST
    return n // DIGEST


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard of sorted conversations."""
    depths, words, ends_at, ids, trail, first, last = [0], [0], [], [], [0], None, b""
    for batch in batches:
        for conv_id, path, counts in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "words"))):
            common = _shared_turns(last, path)
            del trail[common + 1 :]
            for depth in range(common + 1, len(path) // DIGEST + 1):
                trail.append(len(depths))
                depths.append(depth)
                words.append(counts[depth - 1])
            ends_at.append(trail[-1])
            ids.append(conv_id)
            first, last = path if first is None else first, path
    if first is None:
        return
    n = len(depths)
    depths, words, parents = np.array(depths), np.array(words), _parents(np.array(depths))
    # The paths of the first and the last conversation may go on in other shards.
    paths = {node: first[: node * DIGEST] for node in range(len(first) // DIGEST + 1)}
    paths |= {node: last[: depth * DIGEST] for depth, node in enumerate(trail)}
    shared = np.zeros(n, bool)
    shared[list(paths)] = True

    subtrees = Subtrees(depths)
    smallest = np.full(n, NO_ONE)
    np.minimum.at(smallest, ends_at, ids)
    smallest = subtrees.minima(smallest)
    n_convs = subtrees.sums(np.bincount(ends_at, minlength=n))
    children = np.bincount(parents[1:][~shared[1:]], minlength=n)
    saved = subtrees.sums(np.where(shared, 0, (n_convs - 1) * words))
    has_child = np.bincount(parents[1:], minlength=n) > 0
    leaves = subtrees.leaves() - subtrees.sums(shared & ~has_child)
    # A shared node only keeps what no shared node below it has.
    below = np.flatnonzero(shared)[1:]
    for values in (saved, leaves):
        np.subtract.at(values, parents[below], values[below].copy())

    digests = dict.fromkeys(range(n), hashlib.sha256().hexdigest()) | dict.fromkeys(paths)
    for node, members in groupby(zip(ends_at, ids), key=lambda end: end[0]):
        if node not in paths:
            digests[node] = hashlib.sha256(",".join(str(c) for _, c in members).encode()).hexdigest()
    under = shared[parents] & ~shared
    columns = {
        "path": [paths.get(node) for node in range(n)],
        "parent": [paths[p] if u else None for p, u in zip(parents.tolist(), under.tolist())],
        "words": words, "conv_id": smallest, "depth": depths,
        "parent_conv_id": pa.array(smallest[parents], mask=shared[parents]),
        "n_convs": n_convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": list(digests.values()),
    }
    yield pa.RecordBatch.from_arrays([pa.array(columns[c], kind) for c, kind in NODE_TYPES.items()], list(NODE_TYPES))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole figures of the shared nodes, which come in depth-first order."""
    table = pa.Table.from_batches(list(batches))
    if not table.num_rows:
        return
    own = {name: table[name].to_numpy() for name in ("conv_id", "words", "n_convs", "n_children", "n_leaves", "saved_tokens")}
    depths = np.array([len(p) // DIGEST for p in table["path"].to_pylist()])
    parents, subtrees = _parents(depths), Subtrees(depths)
    children = own["n_children"] + np.bincount(parents[1:], minlength=len(depths))
    figures = {
        "depth": depths, "parent_conv_id": pa.array(own["conv_id"][parents], mask=depths == 0), "n_children": children,
        "n_leaves": subtrees.sums(own["n_leaves"] + (children == 0)),
        "saved_tokens": subtrees.sums(own["saved_tokens"] + (own["n_convs"] - 1) * own["words"]),
    }
    columns = {"path": table["path"].combine_chunks()} | own | figures
    names = [name for name in NODE_TYPES if name in columns]
    yield pa.RecordBatch.from_arrays([pa.array(columns[c], NODE_TYPES[c]) if c != "path" else columns[c] for c in names], names)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns as digests in a row, and their words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 16).alias("opening"), digest.alias("digest"), word_count("text").alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    rows = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), ""))
    return rows.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["words"]).alias("words"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A
    conversation's rows are taken by turn, nulls first, then role and text; a
    null role or text is empty, and repeated rows are turns of their own.
    ``conversations`` may name conv_ids without turns, which belong to the
    root alone. Rows without a conv_id belong to no conversation. An empty
    table has no nodes.

    Returns conv_id (the smallest among the conversations that start so),
    depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (words
    that need not be repeated if shared turns of the subtree are kept once)
    and ends_sha256 (of the conv_ids that end there, ascending, joined by
    commas).

    A conversation is held as 24 bytes per turn. Shared nodes meet in one
    task; there are at most two per shard and depth.
    """
    paths = stored(_paths(turns, conversations), "paths")
    shards = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = stored(shards.mapInArrow(_shard, NODES), "nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where("path is not null").groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.first("words").alias("words"), *sums)
    kinds = ", ".join(f"{c} {'binary' if c == 'path' else 'bigint'}" for c in NODE_TYPES if c not in ("parent", "ends_sha256"))
    shared = stored(shared.repartition(1).sortWithinPartitions("path").mapInArrow(_merged, kinds), "shared-nodes")

    members = paths.join(shared.select("path"), "path", "left_semi").withColumn("member", F.col("conv_id").cast("string"))
    ends = joined_sha256(members, "path", "conv_id", "member", ",", "ends_sha256")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    whole = shared.join(ends, "path", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
    rest = nodes.where("path is null")
    above = shared.select(F.col("path").alias("parent"), F.col("conv_id").alias("shared_parent"))
    under = rest.where("parent is not null").join(above, "parent").withColumn("parent_conv_id", F.col("shared_parent"))
    return whole.select(RESULT).unionAll(under.select(RESULT)).unionAll(rest.where("parent is null").select(RESULT))
