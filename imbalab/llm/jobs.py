"""Ready jobs over the text tables, each a function ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imbalab.llm import alignment, exact_dedup, language, mixing, ngram_join, packing, quality, token_counts, token_files, top_products, vector_join
from imbalab.sources.tables import read_table
from imbalab.sources.workspace import fresh_dir


def tokenizer_file(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2,048 tokens, with a checksum of its ids."""
    packed = packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), capacity=2048, end_id=0)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=512)


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a 3:1:2 mix of the sources takes of each document, in order of first use; unused documents come last."""
    mixed = mixing.mix_sources(read_table(spark, base_dir, "documents").select("doc_id", "text", "source"))
    rows = mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.copies", F.try_element_at("mix.moments", F.lit(1)).alias("moment"))
    return rows.orderBy(F.col("moment").asc_nulls_last(), "doc_id")


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place, length and checksum."""
    folder = fresh_dir(spark, "token-ids")
    manifest = token_files.write_token_files(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1, folder=folder)
    return token_files.read_token_files(manifest, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the first one with the same text, up to white space."""
    decisions, _ = exact_dedup.find_copies(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return decisions.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of near-duplicate documents (five-word n-grams, similarity 0.8) and each document's number of links."""
    decisions, _ = ngram_join.find_near_copies(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return decisions.drop("row")


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.95 or more, and the first of each component."""
    return vector_join.join_near_vectors(read_table(spark, base_dir, "embeddings"), cosine=0.95)


def _remainder(divisor: int) -> Column:
    """What is left of the checksum of a document's id (as text) after division, for splitting rows into folds."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of good quality of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    network = quality.fit_quality(docs, read_table(spark, base_dir, "labels").filter(_remainder(4) != 2))
    return quality.score_quality(docs, network).select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of those that name theirs."""
    docs = read_table(spark, base_dir, "documents")
    model = language.fit_languages(docs.filter(_remainder(3) != 1))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer line up in every document."""
    aligned = alignment.align_tokens(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    # The ids of all groups are many times larger than their digest, so they go before the rows are stored.
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    rated = alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five largest inner products with other embeddings for every fiftieth one."""
    return top_products.top_products(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)
