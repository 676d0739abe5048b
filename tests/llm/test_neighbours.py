"""Nearest neighbours against a full search."""

import numpy as np

from passflow.llm.jobs import similar_vectors
from passflow.llm.neighbours import nearest_neighbours
from tests.conftest import tables_at

SCHEMA = "vec_id long, embedding array<double>, rank string"


def full_search(vectors, query_ids, k=10):
    ids = np.array(sorted(vectors))
    m = np.array([vectors[i] for i in ids], float)
    out = {}
    for q in query_ids:
        score = np.sqrt(np.square(m - np.array(vectors[q], float)).sum(1))
        out[q] = [(int(ids[i]), float(score[i])) for i in np.lexsort((ids, score)) if ids[i] != q][:k]
    return out


def found(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_on_a_whole_table(spark):
    root = tables_at("sf0.1")
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()}
    want = full_search(vectors, [i for i in vectors if i % 100 == 0])
    got = found(similar_vectors(spark, root).collect())
    assert got.keys() == want.keys() and all(len(v) == 10 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits / (10 * len(want)) >= 0.9
    for q in got:
        exact = dict(full_search(vectors, [q], len(vectors))[q])
        assert got[q] == sorted(got[q], key=lambda x: (x[1], x[0]))
        assert all(abs(exact[i] - score) < 1e-12 for i, score in got[q])


def test_odd_vectors_ties_and_repeats(spark):
    """Most vectors are one and the same; leaves are dealt out over tasks."""
    rng = np.random.default_rng(3)
    good = {i: [1.0, 2.0, 3.0] if i % 3 else rng.normal(size=3).tolist() for i in range(300)}
    odd = [(1000, None, "x"), (1001, [0.0] * 3, "x"), (1002, [1.0, None, 2.0], "x"), (1003, [1.0, float("nan"), 2.0], "x"), (1004, [float("inf"), 1.0, 1.0], "x"), (1005, [], "x"), (1006, [1.0, 2.0], "x"), (None, [1.0, 2.0, 3.0], "x")]
    rows = [(i, v, "x") for i, v in good.items()]
    vectors = spark.createDataFrame(rows + rows[:5] + odd, SCHEMA)
    got = found(nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=10, most_per_task=40, searched=100).collect())
    want = full_search(good, [i for i in good if i % 50 == 0])
    assert {q: [i for i, _ in v] for q, v in got.items()} == {q: [i for i, _ in v] for q, v in want.items()}


def test_repeated_neighbour_takes_one_place(spark):
    rows = [(0, [1.0], "x")] + [(1, [1.5], "x")] * 12 + [(i, [float(i)], "x") for i in range(2, 15)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = found(nearest_neighbours(vectors, vectors.where("vec_id = 0")).collect())
    assert [i for i, _ in got[0]] == list(range(1, 11))


def test_few_and_no_vectors(spark):
    three = spark.createDataFrame([(0, [1.0], "x"), (1, [2.0], "x"), (2, [4.0], "x")], SCHEMA)
    assert found(nearest_neighbours(three, three.where("vec_id = 0")).collect()) == {0: [(1, 1.0), (2, 3.0)]}
    assert nearest_neighbours(three.limit(0), three).count() == 0
