"""The operators of this subpackage applied to whole tables.

Each query takes (spark, tables_dir) and reads ``<table>.parquet`` there.
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm import (alignment, ann, bpe_codec, centroids, exact_dedup, html_text, jaccard,
                        language, metric_search, packing, token_counts, token_store, toxicity)
from pluvio.session import fresh_subdir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"),
                                  _tokenizer("word_bpe_49k.json"), end_id=2, window=4096)


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"),
                                     _tokenizer("byte_bpe_50k.json"), limit=1024)


def encoded_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to."""
    return bpe_codec.encode_documents(_table(spark, tables_dir, "documents"),
                                      _tokenizer("byte_bpe_multi_50k.tiktoken"), digest=True)


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to token files and read back from them."""
    folder = fresh_subdir(spark, "tokens")
    token_store.write_tokens(_table(spark, tables_dir, "documents"), f"{folder}/shards",
                             _tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_store.read_tokens(spark, f"{folder}/shards", f"{folder}/offsets")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    linked = jaccard.link_documents(_table(spark, tables_dir, "documents"), percent=80, words=5)
    return linked.select("doc_id", "n_shingles", "component_id")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, told from its text."""
    docs = _table(spark, tables_dir, "documents")
    return language.identify_languages(docs, language.fit_filters(docs))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages"))


def best_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth embedding, exactly."""
    return metric_search.search_exact(_table(spark, tables_dir, "embeddings"),
                                      F.col("vec_id") % 50 == 0, k=5, scale=256)


def near_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty near neighbours for every twentieth embedding."""
    return ann.search_near(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return alignment.align_documents(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                                     _tokenizer("piece_bpe_32k.model"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster, one of sixteen, after three rounds of moving the centroids."""
    return centroids.cluster_vectors(_table(spark, tables_dir, "embeddings"), k=16, rounds=3, dims=64,
                                     scale=64, seed=1)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each text that several documents share."""
    return exact_dedup.find_copies(_table(spark, tables_dir, "documents"))
