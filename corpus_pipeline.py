"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept. ``run`` writes every
stage's result as Parquet under the session's shared checkpoint folder and
reads it back for the next, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passflow.llm.compression_rules import judge_texts
from passflow.llm.jobs import describe_pieces, tokenizer_file
from passflow.llm.mixing import mix_sources
from passflow.llm.near_duplicates import drop_near_duplicates
from passflow.llm.packing import pack_documents
from passflow.llm.quality_model import fit_quality, keep_good, with_statistics
from passflow.llm.shared import corpus_table, stored


def follow_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules on words, repetition and compression."""
    judged = judge_texts(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text"))
    return judged.where("kept").select("doc.*")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality. The classifier learns from the labelled documents of the whole table."""
    measured = with_statistics(corpus_table(spark, sf_dir, "documents"))  # small rows, so labels are joined without shuffling texts
    return keep_good(docs, fit_quality(measured, corpus_table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_sources(docs, weights=(5, 2, 1), share=1.5, max_repeats=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return describe_pieces(pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1))


STAGES = [
    ("quality rules", follow_rules),
    ("quality classifier", keep_quality),
    ("near duplicates", drop_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
