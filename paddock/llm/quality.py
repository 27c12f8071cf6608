"""Document quality by nearest-neighbour voting in a latent semantic space.

Texts are counted as terms: hashed words, the shapes of words (``Word,`` and
``Other,`` share one) and immediate repeats. A truncated singular value
decomposition of a bounded sample of labelled texts gives the latent space.
The sample's vectors are broadcast; every document is compared with all of
them by exact cosine, in blocks, and its nearest neighbours vote with their
similarity.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.text import WordCache, blocks, kept_in_worker, segment_sums, table

TERMS = 1024
SHAPES = 640  # terms below this number are word shapes, the last one is a repeat, the rest words
DIMENSIONS = 64
SAMPLE_ROWS = 6000
NEIGHBOURS = 15
RUNS = re.compile(r"(.)\1+", re.DOTALL)
KINDS = [(re.compile(r"[^\W\d_]*[a-zß-öø-ÿ][^\W\d_]*"), "a"), (re.compile(r"[^\W\d_a]+"), "A"), (re.compile(r"\d+"), "0")]


def word_shape(word: str) -> str:
    """Letters become a or A (no small letter), digits 0; marks stay and repeats shrink to one."""
    for pattern, mark in KINDS:
        word = pattern.sub(mark, word)
    return RUNS.sub(r"\1", word)


def word_terms(words: list[str]) -> np.ndarray:
    """For each word, its shape's term and its own term."""
    shapes = [zlib.crc32(word_shape(w).encode()) % SHAPES for w in words]
    own = [SHAPES + zlib.crc32(w.lower().encode()) % (TERMS - SHAPES - 1) for w in words]
    return np.array([shapes, own], np.int64).reshape(2, -1).T


def term_counts(texts: list[str], cache: WordCache) -> np.ndarray:
    """Damped term frequencies: one row per text."""
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words])
    flat = [w for text in words for w in text]
    terms, row = cache.lookup(flat), np.repeat(np.arange(len(texts)), sizes)
    counts = np.bincount((row[:, None] * TERMS + terms).ravel(), minlength=len(texts) * TERMS).reshape(-1, TERMS)
    same = np.array([a == b for a, b in zip(flat[1:], flat, strict=False)] + [False] * bool(flat), np.int64)
    counts[:, TERMS - 1] = segment_sums(same, sizes)
    share = counts / np.maximum(sizes, 1)[:, None]
    return np.sqrt(share).astype(np.float32)


@dataclass
class LabelledVectors:
    """The latent space and the labelled vectors in it."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, counts: np.ndarray) -> np.ndarray:
        found = counts @ self.projection
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """Share of the neighbours' similarity that stands behind label 1."""
        near = self.place(counts) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        at = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, at, axis=1), 0) ** 8 + 1e-9
        return (weight * self.labels[at]).sum(axis=1) / weight.sum(axis=1)


def learn_quality(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LabelledVectors | None:
    """Learn from at most ``sample_rows`` rows of ``doc_id, text, label`` (0 or 1).

    Rows with a null text or label are left out; with none left the result is None.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = kept_in_worker(("quality",), lambda: WordCache(word_terms))
        for batch in batches:
            labels, at = batch.column("label").cast(pa.int32()), 0
            for run in blocks(batch.column("text").to_pylist()):
                rows = term_counts(run, cache)
                yield pa.RecordBatch.from_arrays(
                    [labels.slice(at, len(run)), pa.array([r.tobytes() for r in rows], pa.binary())],
                    ["label", "counts"])
                at += len(run)

    rows = (labelled.where("text IS NOT NULL AND label IS NOT NULL").select("text", "label")
            .mapInArrow(count, "label int, counts binary").limit(sample_rows).toPandas())
    if rows.empty:
        return None
    counts = np.stack([np.frombuffer(c, np.float32) for c in rows["counts"]])
    weight = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.3
    weighted = (counts * weight).astype(np.float64)
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    model = LabelledVectors((weight[:, None] * axes[:, ::-1][:, :DIMENSIONS]).astype(np.float32), None,
                            rows["label"].to_numpy(np.float32))
    model.vectors = model.place(counts)
    return model


def score_quality(docs: DataFrame, model: LabelledVectors | None, text: str = "text") -> DataFrame:
    """Add ``quality_score`` from 0 to 1 to every row.

    Texts without words, null ones included, lie at the origin of the space and
    get the mean label of arbitrary neighbours; without a model every score is 0.5.
    """
    if model is None:
        return docs.withColumn("quality_score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache = kept_in_worker(("quality",), lambda: WordCache(word_terms))
        for batch in batches:
            found = [np.zeros(0)]
            for run in blocks(batch):
                counts = term_counts(run, cache)
                found += [shared.value.vote(counts[i:i + 512]) for i in range(0, len(counts), 512)]
            yield pd.Series(np.concatenate(found).astype(float))

    return docs.withColumn("quality_score", score(text))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text, label`` of a repeatable random sample of ``rows`` labelled documents.

    Learns only from documents whose crc32(doc_id) modulo 3 is not 1. A
    document with several labels gets the lowest.
    """
    chosen = (labels.where(F.col(label).isNotNull() & (F.crc32(F.col("doc_id").cast("string")) % 3 != 1))
              .groupBy("doc_id").agg(F.min(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from labels of two thirds of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = learn_quality(labelled_sample(docs, table(spark, folder, "labels"), "quality"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
