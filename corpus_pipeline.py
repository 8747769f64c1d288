"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the columns of ``documents``; the last returns the packed pieces. The
result of every stage is written as Parquet and read back by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pluvio.llm import jaccard, language, packing, toxicity
from pluvio.session import fresh_subdir

#: A text goes when its language knows less than this share of its n-grams.
LEAST_SHARE = 0.2


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language of the corpus."""
    filters = language.fit_filters(docs)
    return language.keep_identified(docs, filters, LEAST_SHARE)


def not_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.keep_clean(docs, model)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return jaccard.keep_first(docs, jaccard.link_documents(docs, percent=80, words=5))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, end_id=2, window=4096)


STAGES = [("language", known_language), ("toxicity", not_toxic),
          ("near_duplicates", one_of_each), ("packing", packed)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    folder = fresh_subdir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
