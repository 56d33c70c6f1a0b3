"""Prepare a training corpus: good, distinct, mixed and encoded documents.

STAGES lists the steps in order. Each takes (spark, docs, sf_dir) and returns a DataFrame; run() writes each
step's result as Parquet and hands it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgrid.llm.common import stored, table
from revgrid.llm.mixing import mixed_documents
from revgrid.llm.near_duplicates import near_duplicates
from revgrid.llm.quality import score_quality, train_quality
from revgrid.llm.repeats import without_repeats
from revgrid.llm.tokens import encode_documents


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones among them, accepts."""
    model = train_quality(docs, table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where("quality_score >= 0.5").drop("quality_score")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def fresh_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one already holds."""
    return without_repeats(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as a mix of sources at target weights takes them."""
    return mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and token ids, by the word-end vocabulary in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(docs.withColumn("doc_id", F.col("doc_id").cast("long")), tokenizer)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("repeats", fresh_passages),
    ("mixing", mixed_sources),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
