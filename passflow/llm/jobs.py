"""Jobs that apply the corpus operators to the tables under a root folder.

Each takes a session and the root and returns a DataFrame. Tokenizer files
are read from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passflow.llm.compression_rules import judge_texts
from passflow.llm.host_reputation import filter_urls, page_outcomes
from passflow.llm.main_text import extract_main_text
from passflow.llm.mixing import mix_report
from passflow.llm.near_duplicates import near_duplicates
from passflow.llm.neighbours import nearest_neighbours
from passflow.llm.packing import pack_documents
from passflow.llm.quality_model import fit_quality, score_quality, with_statistics
from passflow.llm.shared import corpus_table, stored
from passflow.llm.sharding import assign_shards, measured, numbered
from passflow.llm.token_store import read_tokens, write_tokens
from passflow.llm.toxicity import fit_toxicity, score_toxicity
from passflow.session import new_work_folder

#: Sites and sections to take or leave whatever their reputation.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix_report(corpus_table(spark, root, "documents"), weights=(5, 2, 1), share=1.5, max_repeats=2)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to keep, by url rules and host reputation."""
    pages = corpus_table(spark, root, "pages")
    outcomes = page_outcomes(pages, corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))
    return filter_urls(pages, outcomes, URL_RULES)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token ids and read every document back: its place, length and checksum."""
    folder = new_work_folder(spark, "tokens")
    write_tokens(corpus_table(spark, root, "documents"), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    vectors = corpus_table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The corpus packed into sequences of 2048 tokens: where each piece of each document lies."""
    return describe_pieces(pack_documents(corpus_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1))


def describe_pieces(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of exact and near copies that each document belongs to."""
    return near_duplicates(corpus_table(spark, root, "documents")).select("doc_id", "class_id", "copies", "first")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, as the labels mark it."""
    measured = stored(with_statistics(corpus_table(spark, root, "documents")), "statistics")
    return score_quality(measured, fit_quality(measured, corpus_table(spark, root, "labels")))


def text_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the rules on words, repetition and compression."""
    return judge_texts(corpus_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "bad_chunks"
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, as the labels mark it."""
    docs = corpus_table(spark, root, "documents")
    return score_toxicity(docs, fit_toxicity(docs, corpus_table(spark, root, "labels")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(corpus_table(spark, root, "pages"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, with equal texts together: each document's shard and place there."""
    sizes = stored(measured(corpus_table(spark, root, "documents")).select("doc_id", "size", "text_crc32", "group"), "sizes")
    return numbered(assign_shards(sizes, shards=16)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
