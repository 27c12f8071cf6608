"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the other tables. Its result is written as Parquet and read again
for the next one.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.benchmark_leaks import find_leaks
from paddock.llm.packing import pack_texts
from paddock.llm.private_data import replace_private
from paddock.llm.quality import labelled_sample, learn_quality, score_quality
from paddock.llm.similar_sets import drop_similar, without_ids
from paddock.llm.storage import stored
from paddock.llm.text import table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learnt from ``labels``, accepts."""
    model = learn_quality(labelled_sample(docs, table(spark, folder, "labels"), "quality"))
    return score_quality(docs, model).where("quality_score >= 0.5").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_similar(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of ``benchmark``."""
    leaks = stored(find_leaks(docs, table(spark, folder, "benchmark")).select("doc_id").distinct())
    return without_ids(docs, leaks)


def public_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data and secrets replaced; ``n_chars`` follows the text."""
    found = replace_private(docs, os.environ.get("SURROGATE_KEY") or secrets.token_hex(16))
    kind = docs.schema["n_chars"].dataType
    return found.withColumn("n_chars", F.when(F.col("n_private") > 0, F.length("text").cast(kind)).otherwise(
        F.col("n_chars"))).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, packed into sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark leaks", clean_documents),
    ("private data", public_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before it stored."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
