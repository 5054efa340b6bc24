"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that the one before has kept, and its result is
written as a table before the next one starts, so a failure repeats one stage.

All stages take empty tables, and null or empty texts.  Documents are told
apart by doc_id; rows with a null doc_id are never dropped as copies or leaks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.decontamination import benchmark_matches
from hourcast.llm.language import UNKNOWN, fit_language_network, identify_languages
from hourcast.llm.line_dedup import remove_repeated_lines
from hourcast.llm.near_duplicates import near_duplicate_groups
from hourcast.llm.pieces import PieceModel, encode_pieces
from hourcast.plans.common import snapshot
from hourcast.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones have; other languages and texts without letters go.

    In a table without any labelled text, every text with letters stays.
    """
    lettered = docs.filter(F.col("text").rlike(r"\p{L}"))
    if lettered.filter("lang is not null").isEmpty():
        return lettered
    found = identify_languages(docs, fit_language_network(docs, others=True))
    return found.filter(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those that had nothing else go."""
    found = remove_repeated_lines(docs).filter(r"n_removed = 0 or text rlike '\\S'")
    return found.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(
        *docs.columns
    )


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group that shares 80 % of its runs of five words."""
    groups = near_duplicate_groups(docs)
    return docs.join(groups.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table, not even one with a few changed characters."""
    leaks = benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids; the model's folder is in TOKENIZER_DIR."""
    return encode_pieces(docs, PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", remove_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = snapshot(spark, stage(spark, docs, sf_dir), name.lower().replace(" ", "_"))
    return docs
