"""Prepares a corpus for training: from raw documents to packed sequences.

Each stage reads what the one before has written, so write a stage's result
before you start the next: it deletes the intermediate tables of the last one.
All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from imbalab.llm import exact_dedup, language, mixing, ngram_join, packing
from imbalab.llm.jobs import tokenizer_file
from imbalab.llm.staging import discard, recorded_folders, staged, stored_position
from imbalab.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left_over: list[str] = []


def _clean_first(stage: Stage) -> Stage:
    """The stage, which first deletes the intermediate tables of stages before it that ``docs`` doesn't read."""

    @wraps(stage)
    def clean_and_run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        discard(spark, _left_over, needed_by=docs)
        _left_over.clear()
        with recorded_folders() as folders:
            result = stage(spark, docs, sf_dir)
        _left_over.extend(folders)
        return result

    return clean_and_run


@_clean_first
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be determined (without text or letters), and fill in missing languages.

    The languages are learned from the labelled documents; without any, all texts with letters are kept.
    """
    return language.keep_identified(docs, language.fit_languages(docs))


@_clean_first
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each text; null counts as empty, and rows without an id come last."""
    return exact_dedup.distinct_documents(docs)


@_clean_first
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates; texts without words all stay."""
    return ngram_join.distinct_documents(docs)


@_clean_first
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share, in training order."""
    return mixing.training_order(mixing.mix_sources(docs))


@_clean_first
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 2,048 tokens, numbered in the order in which ``docs`` was written.

    Null and empty texts are an end mark alone.  A table that is not read from files has no order.
    """
    position = stored_position(docs) if docs.inputFiles() else None
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=2048, position=position)


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
