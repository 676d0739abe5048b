"""Token files and packing: exact round trips against the tokenizers library."""


import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from passflow.llm.jobs import packed_sequences, token_files, tokenizer_file
from passflow.llm.packing import best_fill, pack_documents
from passflow.llm.token_store import WaveletMatrix, find_token, read_tokens, write_tokens
from passflow.llm.tokens import WordTokenizer
from passflow.session import new_work_folder
from tests.conftest import tables_at

#: Made-up texts with white space, controls, contractions, marks and scripts that tokenizers treat apart.
ODD = [
    None, "", " ", "a", "\n\n a  b\t\tc \n", "I'll don't WE'VE", "x\x1cy \x1f z", "e\u0301 é\u00a0ß\u3000ü\u2028İ", "日本語 テスト", "🙂🙂 🙂", "9" * 50, "a" * 5000,
    "<|endoftext|> <|startoftext|>", "\x00 \ufeff", "ΑΣ ΑΣ.", "!!!???...---", "\u200b\u0085a",
]


@pytest.fixture(scope="module")
def encoders():
    def load(name):
        t = Tokenizer.from_file(tokenizer_file(name))
        t.encode_special_tokens = True
        return lambda text: t.encode(text or "", add_special_tokens=False).ids

    return {name: load(name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_wavelet_matrix_answers_like_a_list():
    rng = np.random.default_rng(1)
    for n, top in ((1, 1), (7, 3), (2000, 50), (5000, 70_000), (1024, 2)):
        ids = rng.integers(0, top, n).astype(np.uint32)
        m = WaveletMatrix.build(ids)
        assert (m.decode() == ids).all()
        for i in rng.integers(0, n, 20):
            assert m.access(int(i)) == ids[i]
        for token in {int(ids[0]), int(ids[-1]), top + 5}:
            places = np.flatnonzero(ids == token)
            assert m.count(token) == len(places) and m.count(token, n // 3, n // 2) == (ids[n // 3 : n // 2] == token).sum()
            assert [m.select(token, k) for k in range(len(places))] == places.tolist()


def test_token_files_of_a_whole_table(spark, encoders):
    root = tables_at("sf0.001")
    start, rows = 0, sorted(token_files(spark, root).collect())
    docs = sorted(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    assert len(rows) == len(docs)
    for r, d in zip(rows, docs):
        ids = encoders["word_bpe_49k.json"](d.text) + [2]
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (d.doc_id, start, len(ids), crc(ids))
        start += len(ids)


def test_odd_texts_in_small_shards(spark, encoders):
    texts = ODD + [" ".join(map(str, ODD)), "word " * 3000]
    made = [(i * 3 % 29, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (5, "again", "x"), (5, "again", "x")]
    folder = new_work_folder(spark, "test-tokens")
    write_tokens(spark.createDataFrame(made, "doc_id long, text string, ids string"), folder, tokenizer_file("word_bpe_49k.json"), 2, shard_tokens=64)
    rows = read_tokens(spark, folder).orderBy("start").collect()
    want = sorted(((d is not None, d or 0, encoders["word_bpe_49k.json"](t) + [2]) for d, t, _ in made), key=lambda x: x[:2])
    assert [r.doc_id for r in rows] == [d if has else None for has, d, _ in want]
    assert sorted((r.doc_id or 0, bytes(r.ids)) for r in rows) == sorted((d, np.array(ids, "<u4").tobytes()) for _, d, ids in want)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    assert find_token(spark, folder, 2).count() == len(made)
    empty = new_work_folder(spark, "test-tokens")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), empty, tokenizer_file("word_bpe_49k.json"), 2)
    assert read_tokens(spark, empty).count() == 0


def check_packing(rows, docs, encode, capacity=2048):
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces.keys() == docs.keys()
    for doc_id, text in docs.items():
        ids, at = encode(text) + [1], 0
        for p in sorted(pieces[doc_id], key=lambda p: p.start):
            assert p.start == at and p.length > 0 and p.doc_tokens == len(ids)
            assert p.ids_crc32 == crc(ids[at : at + p.length])
            at += p.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == capacity or at < capacity and at & (at - 1) == 0


def test_packing_a_whole_table(spark, encoders):
    root = tables_at("sf0.001")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    check_packing(packed_sequences(spark, root).collect(), docs, encoders["byte_bpe_50k.json"])


def test_packing_odd_texts_and_equal_lengths(spark, encoders):
    from passflow.llm.jobs import describe_pieces

    texts = ODD + ["word " * 1500] * 40 + ["word " * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = describe_pieces(pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 1, window=4096))
    check_packing(packed.collect(), dict(enumerate(texts)), encoders["byte_bpe_50k.json"])
    assert pack_documents(docs.limit(0), tokenizer_file("byte_bpe_50k.json"), 1).count() == 0


def test_best_fill_finds_the_closest_sum():
    rng = np.random.default_rng(2)
    for _ in range(200):
        lengths = rng.integers(1, 40, rng.integers(0, 9)).tolist()
        capacity = int(rng.integers(1, 100))
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums}
        counts = {n: lengths.count(n) for n in lengths}
        taken = best_fill(counts, capacity)
        assert all(counts[n] >= k > 0 for n, k in taken.items())
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= capacity)



def test_word_pieces_get_the_tokenizer_s_own_ids():
    path = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    pieces = sorted(w for w in {p.removesuffix("</w>") for p in plain.get_vocab()} if w.isascii())
    words = pieces + [a + b for a, b in zip(pieces, reversed(pieces))] + ["xq" * 5000]
    points = [chr(i) for i in range(0x10000) if not 0xD800 <= i < 0xE000]
    texts = words + [f"A{c}b {c} 1{c}{c}'s x'{c}" for c in points] + ["'twas ''s 's's 're've .'s x's's 'l 'lll", "ab'std", "'"]
    want = [np.array(e.ids, "<u4").tobytes() for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tobytes() for ids in WordTokenizer(path).ids(texts)] == want
    assert WordTokenizer(path).ids([]) == []
