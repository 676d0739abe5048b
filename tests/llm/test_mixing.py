"""Mixing against targets worked out one source at a time."""

import re

import pytest

from passflow.llm.jobs import source_mix
from passflow.llm.mixing import mix_report, mix_sources
from tests.conftest import tables_at

SCHEMA = "doc_id long, text string, source string, size string"


def expected_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share by weight, cap, and share what is left again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, target, free = share * sum(sizes.values()), {}, set(names)
    while free:
        left = budget - sum(target.values())
        total = sum(weight[s] for s in free)
        above = {s for s in free if left * weight[s] / total > most * sizes[s]}
        if not above:
            target |= {s: left * weight[s] / total for s in free}
            break
        target |= {s: most * sizes[s] for s in above}
        free -= above
    return target


def check(rows, docs):
    sizes, longest = {}, {}
    for d in docs:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))
        sizes[d.source] = sizes.get(d.source, 0) + n
        longest[d.source] = max(longest.get(d.source, 0), n)
    target = expected_targets(sizes)
    of = {d.doc_id: d for d in docs}
    taken = dict.fromkeys(sizes, 0)
    assert len(rows) == len(docs)
    for r in rows:
        d = of[r.doc_id]
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))
        assert r.source_size == sizes[d.source]
        assert r.target == pytest.approx(target[d.source])
        assert 0 <= r.taken <= 2 * r.size
        taken[d.source] += r.taken
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 2 * longest[s]
    assert sum(taken.values()) <= 1.5 * sum(sizes.values())


def test_whole_table(spark):
    root = tables_at("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source").collect()
    first = source_mix(spark, root).collect()
    check(first, docs)
    assert sorted(first) == sorted(source_mix(spark, root).collect())


def test_one_source_with_most_rows_odd_sources_and_empty_texts(spark):
    made = [(i, "word " * (1 + i % 7), "hot", "x") for i in range(200)]
    made += [(1000, None, None, "x"), (1001, "a b c", None, "x"), (1002, "", "", "x"), (1003, "one two", "Ü", None), (1004, "\x85 \x0b b", "z", None)]
    docs = spark.createDataFrame(made, SCHEMA)
    check(mix_report(docs).collect(), docs.collect())


def test_mixed_documents_are_there_as_often_as_taken(spark):
    made = [(i, f"{i} " + "word " * (i % 5), f"s{i % 4}", "x") for i in range(80)] + [(7, "7 word word ", "s3", "x"), (None, "no id", None, None), (None, None, "s1", None)]
    docs = spark.createDataFrame(made, SCHEMA)
    report = mix_report(docs)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.repeats for r in report.collect())


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_report(docs).count() == 0 and mix_sources(docs).count() == 0
