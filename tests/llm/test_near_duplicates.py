"""Near-duplicate classes against all pairs of texts, and on made-up groups of copies."""

import random

from passflow.llm.jobs import duplicate_classes
from passflow.llm.near_duplicates import alignment, drop_near_duplicates, labelled_kmers, linked_classes, near_duplicates, odd_cells, rare_pairs
from tests.conftest import tables_at

SCHEMA = "doc_id long, text string, text_id string"


def classes_by_all_pairs(docs, least=0.8):
    """Classes from comparing every two texts that share a five-word window."""
    kmers = {d: labelled_kmers(t or "") for d, t in docs.items()}
    parent = {d: d for d in docs}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    having = {}
    for d, ks in kmers.items():
        for k in set(ks.tolist()):
            having.setdefault(k, []).append(d)
    pairs = {(a, b) for ds in having.values() for i, a in enumerate(ds) for b in ds[:i]}
    blank = [d for d in docs if not len(kmers[d])]
    for a, b in [*pairs, *zip(blank, blank[1:])]:
        if a in blank or alignment(kmers[a], kmers[b]) >= least:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {d: root(d) for d in docs}


def test_whole_table(spark):
    root = tables_at("sf0.01")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = duplicate_classes(spark, root).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: r.class_id for r in rows} == classes_by_all_pairs(docs)


def made_copies(n, words=120, seed=5):
    """Made-up texts: a large group with one word changed in each, exact copies, and texts that only share a passage."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghij", k=7))
    base, passage = [word() for _ in range(words)], [word() for _ in range(50)]
    near = [" ".join(base[:i % words] + [word()] + base[i % words + 1 :]) for i in range(n)]
    apart = [" ".join([word() for _ in range(60)] + passage + [word() for _ in range(20)]) for _ in range(n)]
    return near, apart


def test_groups_of_copies_and_common_passages(spark):
    near, apart = made_copies(150)
    made = [(i, t, "x") for i, t in enumerate(near + apart + [apart[0]] * 20)]
    made += [(900, None, "x"), (901, "", "x"), (902, "two words", "x"), (903, "two  words", "x"), (904, "two word", "x"), (905, "a " * 4000, "x"), (0, near[0], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(made, SCHEMA)
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(made)
    found = {r.doc_id: r.class_id for r in rows}
    assert {found[i] for i in range(150)} == {0}
    assert [found[i] for i in range(150, 300)] == list(range(150, 300))
    assert {found[i] for i in range(300, 320)} == {150}
    assert [found[i] for i in (900, 901, 902, 903, 904, 905, None)] == [900, 900, 902, 902, 904, 905, None]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, d) for d in [0, *range(150, 300), 900, 902, 904, 905]] + [(True, 0)]


def test_large_group_of_copies_edited_one_by_one(spark):
    """Made-up texts: 1000 copies are each near the original, but not near each other."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefghij", k=7))
    base = [word() for _ in range(300)]
    copies = []
    for _ in range(1000):
        copy = list(base)
        for i in range(6):
            copy[50 * i + rng.randrange(5, 45)] = word()
        copies.append(" ".join(copy))
    kmers = [labelled_kmers(t) for t in (" ".join(base), *copies[:20])]
    assert all(alignment(kmers[0], x) >= 0.8 for x in kmers[1:]) and alignment(kmers[1], kmers[2]) < 0.8
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*copies, " ".join(base)])], SCHEMA)
    assert {r.class_id for r in near_duplicates(docs).collect()} == {0}


def test_a_common_passage_brings_no_texts_together(spark):
    """Made-up texts: each has a near copy of its own, and all share a passage."""
    rng = random.Random(13)
    word = lambda: "".join(rng.choices("abcdefghij", k=7))
    passage = [word() for _ in range(50)]
    for n in (100, 200):
        texts = []
        for _ in range(n):
            own = [word() for _ in range(80)]
            texts += [own + passage, [word(), *own[1:]] + passage]
        rows = [(bytes([i // 256, i % 256]), " ".join(t)) for i, t in enumerate(texts)]
        shown = spark.createDataFrame(rows, "text_id binary, text string")
        about = [(b, b, len(labelled_kmers(t)), odd_cells(labelled_kmers(t))) for b, t in rows]
        shared = spark.createDataFrame(about, "text_id binary, class_text binary, n_kmers long, odd array<long>")
        pairs = {tuple(map(bytes, r)) for r in rare_pairs(shared, shown, 5, 0.8).collect()}
        assert pairs == {(rows[i][0], rows[i + 1][0]) for i in range(0, 2 * n, 2)}


def test_near_copies_without_an_id(spark):
    """Made-up texts, some of them only in rows without a doc_id."""
    near, _ = made_copies(3)
    docs = spark.createDataFrame([(None, near[0], "x"), (None, near[0], "x"), (7, near[1], "x"), (None, near[2], "x")], SCHEMA)
    assert [(r.class_id, r.copies) for r in near_duplicates(docs).collect()] == [(7, 4)] * 4
    named = docs.withColumnsRenamed({"text_id": "_doc"})
    assert [tuple(r) for r in drop_near_duplicates(named).collect()] == [(7, near[1], "x")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(docs).count() == 0 and drop_near_duplicates(docs).count() == 0


def test_long_chains_become_one_class(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)], "a long, b long")
    found = {r.text_id: r.class_text for r in linked_classes(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}
