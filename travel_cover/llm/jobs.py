"""The operators as jobs over a folder of tables.

Each takes a session and the folder holding `documents.parquet`,
`labels.parquet`, `pages.parquet` or `embeddings.parquet`. Tokenizer files come
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from travel_cover.llm import (
    byte_bpe, minhash, near_duplicates, packing, quality_rules, sharding, source_divergence, token_totals, toxicity,
    url_rules, vector_search, web_archive,
)
from travel_cover.session import intermediate_folder

TEXT_RANKS, MULTILINGUAL_RANKS = "byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"
#: Labelled documents whose hashed id leaves 0 are never learned from.
FOLDS = 5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from rules of estimated accuracy."""
    return quality_rules.judge_quality(table(spark, folder, "documents"))


def token_totals_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals by source, language and tokenizer. Every document first
    counts with an estimate of a token per four bytes, as at its arrival; a
    second batch revises that to the exact count and withdraws documents
    without text."""
    docs = table(spark, folder, "documents")
    store = token_totals.TokenTotals(spark, intermediate_folder(spark))
    name = "byte_bpe_50k"
    size = F.octet_length(F.coalesce("text", F.lit("")))
    store.commit("arrival", docs.select(
        "doc_id", "source", "lang", F.lit(name).alias("tokenizer"), F.ceil(size / 4).alias("n_tokens")
    ))
    counted = token_totals.count_tokens(docs, rank_file(TEXT_RANKS), name)
    store.commit("exact", counted.withColumn("n_tokens", F.expr("nullif(n_tokens, 0)")))
    return store.totals()


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    return byte_bpe.round_trip_digests(table(spark, folder, "documents"), rank_file(MULTILINGUAL_RANKS))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into training sequences, with a digest of
    each piece's tokens."""
    return packing.piece_digests(packing.pack_documents(table(spark, folder, "documents"), rank_file(TEXT_RANKS)))


def toxicity_grammar(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.Grammar:
    return toxicity.fit_grammar(docs, table(spark, folder, "labels").filter(~_held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a grammar learned from part of the
    labels; `held_out` marks the documents it never learned from."""
    docs = table(spark, folder, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_grammar(spark, folder, docs))
    return scores.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay when near copies go, by min-max hashing."""
    return minhash.min_max_duplicates(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to an archive package and read back."""
    return web_archive.archive_round_trip(table(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every twentieth one."""
    return vector_search.nearest_neighbours(table(spark, folder, "embeddings"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return url_rules.judge_urls(table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(table(spark, folder, "documents"))


def divergence_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's vocabulary lies from the others of its language."""
    return source_divergence.source_divergence(table(spark, folder, "documents"))
