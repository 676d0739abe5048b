"""The tree of shared first turns against a set of members per prefix, on conversations made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from passflow.llm.prefix_tree import Parentheses, Subtrees, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, path string, words int"


def random_depths(rows, n):
    depths = [0]
    while len(depths) < n:
        depths.append(rows.randint(max(1, depths[-1] - rows.choice([0, 1, 90])), depths[-1] + 1))
    return np.array(depths)


@pytest.mark.parametrize("n", [1, 2, 3, 40, 3000])
def test_closing_parentheses_and_subtrees(n):
    depths = random_depths(random.Random(n), n)
    tree, stack, closes = Parentheses(depths), [], {}
    for place, up in enumerate(np.diff(tree.excess, prepend=0)):
        if up > 0:
            stack.append(place)
        else:
            closes[stack.pop()] = place
    assert [closes[place] for place in tree.opens.tolist()] == tree.close().tolist()
    values = np.array(random.Random(n).choices(range(10**6), k=n))
    subtrees = Subtrees(depths)
    ends = [next((j for j in range(i + 1, n) if depths[j] <= depths[i]), n) for i in range(n)]
    assert subtrees.minima(values).tolist() == [values[i:end].min() for i, end in enumerate(ends)]
    assert subtrees.sums(values).tolist() == [values[i:end].sum() for i, end in enumerate(ends)]
    leaf = np.append(np.diff(depths) <= 0, True)
    assert subtrees.leaves().tolist() == [leaf[i:end].sum() for i, end in enumerate(ends)]


def expected(conversations):
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
    inner = Counter(node[:-1] for node in members if node)
    out = []
    for node, found in members.items():
        below = [m for m in members if m[: len(node)] == node]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        out.append((min(found), len(node), parent, len(found), inner[node], sum(not inner[m] for m in below), saved, digest))
    return Counter(out)


@pytest.fixture
def many_shards(spark):
    """Small shards, so that copies and shared starts lie in several of them."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, "true")


def test_shared_starts_across_shards(spark, many_shards):
    rows = random.Random(7)
    made = {c: tuple((rows.choice("ua"), rows.choice(["", "x", "y z"])) for _ in range(rows.randrange(6))) for c in range(150)}
    made |= {c: (("u", "same start"), ("a", "same"), ("u", "same end")) for c in range(200, 300)}  # a group with a third of all
    made |= {400 + d: (("u", "long"),) * d for d in (1, 70, 90)}
    turns = [(c, i, r, t, "p", 0) for c, found in made.items() for i, (r, t) in enumerate(found)]
    rows.shuffle(turns)
    found = prefix_tree(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(c, "x") for c in made], "conv_id long, turn string"))
    assert Counter(map(tuple, found.collect())) == expected(made)


def test_odd_rows(spark):
    turns = [(1, None, None, "first", "p", 0), (1, 0, "u", None, "p", 0), (2, 5, "", "first", "p", 0), (3, 1, "u", "x", "p", 0), (3, 1, "u", "x", "p", 0), (None, 1, "u", "x", "p", 0)]
    made = {1: (("", "first"), ("u", "")), 2: (("", "first"),), 3: (("u", "x"), ("u", "x"))}
    assert Counter(map(tuple, prefix_tree(spark.createDataFrame(turns, SCHEMA)).collect())) == expected(made)


def test_empty_table(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
