"""Shards of equal size, on documents made up for the test."""

import os
import tempfile
import zlib
from collections import Counter, defaultdict

from passflow.llm.jobs import balanced_shards
from passflow.llm.sharding import assign_shards, differencing, measured, numbered, write_shards
from tests.conftest import tables_at

SCHEMA = "doc_id long, text string, shard string, slot int"


def plain_differencing(sizes, shards):
    """The same rule on lists of sets, combined step by step."""
    parts = [(i, [(size, {i})] + [(0, set())] * (shards - 1)) for i, size in enumerate(sizes)]
    made = len(parts)
    while len(parts) > 1:
        parts.sort(key=lambda p: (p[1][-1][0] - p[1][0][0], p[0]))
        (_, a), (_, b), *parts = parts
        both = [(x[0] + y[0], x[1] | y[1]) for x, y in zip(a, reversed(b))]
        parts.append((made, sorted(both, key=lambda part: -part[0])))
        made += 1
    return {frozenset(members) for _, members in parts[0][1]}


def test_differencing_follows_its_rule():
    assert differencing([], 3) == [] and differencing([4], 3) == [0]
    assert sorted(Counter(differencing([8, 7, 6, 5, 4], 2)).values()) == [2, 3]
    for sizes, shards in (([8, 7, 6, 5, 4], 2), ([5] * 9, 4), ([1000, 3, 1, 1, 0, 0], 3), ([i * i % 97 for i in range(150)], 16)):
        found = defaultdict(set)
        for i, shard in enumerate(differencing(sizes, shards)):
            found[shard].add(i)
        assert set(map(frozenset, found.values())) == plain_differencing(sizes, shards) - {frozenset()}


def test_whole_table(spark):
    root = tables_at("sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()}
    rows = balanced_shards(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    sums, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        sums[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[data].add(r.shard)
    assert set(sums) == set(range(16)) and max(sums.values()) - min(sums.values()) <= 100
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(shards) == 1 for shards in homes.values())


def test_a_third_of_all_rows_in_one_group(spark):
    made = [(i, "copied text", "x", 1) for i in range(300)] + [(1000 + i, f"text {i}", "x", 1) for i in range(600)]
    made += [(None, None, None, None), (7, "", None, 2), (7, "", None, 2)]
    rows = numbered(assign_shards(measured(spark.createDataFrame(made, SCHEMA)), shards=4, bundles=64)).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(m[:2] for m in made)
    sums = Counter()
    for r in rows:
        sums[r.shard] += r.size
    (copies,) = {r.shard for r in rows if r.text == "copied text"}
    others = [n for shard, n in sums.items() if shard != copies]
    assert len({r.shard for r in rows if not r.text}) == 1
    assert sorted(r.slot for r in rows if r.shard == copies) == list(range(sum(r.shard == copies for r in rows)))
    assert max(sums.values()) - min(sums.values()) <= max(300 * 12, sum(others) / 4) and max(others) - min(others) <= 300


def test_written_shards_hold_all_documents(spark):
    made = [(i, f"text {i % 50}", "x", 1) for i in range(200)]
    folder = os.path.join(tempfile.mkdtemp(prefix="passflow-shards-"), "out")
    write_shards(spark.createDataFrame(made, SCHEMA), folder, shards=3)
    rows = spark.read.parquet(folder).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(m[:2] for m in made) and {r.shard for r in rows} == {0, 1, 2}


def test_empty_table(spark):
    assert numbered(assign_shards(measured(spark.createDataFrame([], SCHEMA)))).count() == 0
