"""Draw the documents that look most like a target collection.

Words, and pairs of neighbouring words if asked for, are features. A feature's
bucket is its CRC-32 modulo the number of buckets. Buckets that are more common
in the target than in the documents raise a document's weight, others lower it;
Gumbel noise turns the weights into a weighted draw without replacement.

Buckets are found by head and tail. The frequent words, with their CRC states,
and the buckets of the frequent pairs are broadcast; every other feature is hashed
where it occurs. The head only saves time: each feature has the same bucket in it.
"""

from __future__ import annotations

import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.storage import stored
from paddock.llm.text import kept_in_worker, segment_sums, table
from paddock.operators.ranking import running_totals

BUCKETS = 10_000
HEAD = 20_000  # a feature is frequent if one in so many features is it, so no more than this many are
BLOCK_BYTES = 1 << 21
SEED = "2024"
# Bytes of words stay, A-Z in lower case; all other ASCII characters separate words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def word_blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, in runs of texts of about ``BLOCK_BYTES``."""
    run, size = [], 0
    for text in texts.cast(pa.binary()).to_pylist():
        run.append((text or b"").translate(WORD_BYTES).split())
        size += len(text or b"")
        if size > BLOCK_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


class WordStates(dict):
    """CRC states of frequent words; other words are hashed when asked for, and not kept."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


class Features:
    """Maps words and pairs of words to their buckets."""

    def __init__(self, frequent: list[bytes], buckets: int, pairs: bool):
        self.name, self.buckets, self.pairs = uuid.uuid4().hex, buckets, pairs
        self.states = WordStates((word, zlib.crc32(word)) for word in frequent if b" " not in word)
        self.frequent_pairs = {tuple(f.split()): zlib.crc32(f) % buckets for f in frequent if b" " in f}

    def pair_bucket(self, pair: tuple[bytes, bytes]) -> int:
        found = self.frequent_pairs.get(pair)
        return zlib.crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets if found is None else found

    def of(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of all features, text by text, and their number per text."""
        if not self.pairs:
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            states = np.fromiter(map(self.states.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
            return states % self.buckets, sizes
        found = [[self.states[w] % self.buckets for w in words]
                 + [self.pair_bucket(p) for p in zip(words, words[1:], strict=False)] for words in texts]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum())), sizes


def frequent_features(texts: DataFrame, pairs: bool) -> list[bytes]:
    """Words and pairs that make up at least one in ``HEAD`` of all features.

    A block reports only what is frequent in itself, so a feature may count a
    little too low; at most ``HEAD`` features can reach the limit.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column("text")):
                seen = Counter(chain.from_iterable(words))
                if pairs:
                    seen.update(b"%b %b" % p for text in words for p in zip(text, text[1:], strict=False))
                total = sum(seen.values())
                often = [(f, n) for f, n in seen.items() if n * HEAD >= total] + [(None, total)]
                features, n = zip(*often, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(features, pa.binary()), pa.array(n, pa.int64())], ["feature", "n"])

    counts = stored(texts.mapInArrow(count, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n")))
    total = counts.where("feature IS NULL").agg(F.sum("n")).first()[0] or 0
    return [bytes(r[0]) for r in counts.where((F.col("n") * HEAD >= total) & F.col("feature").isNotNull()).select("feature").collect()]


def bucket_totals(texts: DataFrame, features: Features) -> DataFrame:
    """``bucket, n``: the features of all ``text`` in each bucket that has any."""
    shared = texts.sparkSession.sparkContext.broadcast(features)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept_in_worker(("features", shared.value.name), lambda: shared.value)
        total = np.zeros(known.buckets, np.int64)
        for batch in batches:
            for words in word_blocks(batch.column("text")):
                total += np.bincount(known.of(words)[0], minlength=known.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(spark: SparkSession, documents: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """A whole number for each bucket: 1000 times the log of its share in the target over that in the documents.

    One is added to every bucket, so a bucket without features has a gain too.
    """
    counts = (spark.range(buckets).withColumnRenamed("id", "bucket")
              .join(documents.withColumnRenamed("n", "s"), "bucket", "left")
              .join(target.withColumnRenamed("n", "t"), "bucket", "left").na.fill(0, ["s", "t"]).toPandas())
    s, t = (counts.sort_values("bucket")[c].to_numpy(np.float64) for c in ("s", "t"))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weigh(docs: DataFrame, features: Features, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast((features, gains))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, gain = kept_in_worker(("gains", shared.value[0].name), lambda: shared.value)
        for batch in batches:
            at = 0
            for words in word_blocks(batch.column("text")):
                found, sizes = known.of(words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(words)), pa.array([len(w) for w in words], pa.int64()),
                     pa.array(sizes), pa.array(segment_sums(gain[found], sizes))],
                    ["doc_id", "n_words", "n_features", "weight"])
                at += len(words)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        add_up, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, pairs: bool = False,
             buckets: int = BUCKETS, seed: str = SEED) -> DataFrame:
    """Draw ``percent`` of the documents, by their likeness to the ``text`` of ``target``.

    Takes ``doc_id, text`` and returns one row per document: ``doc_id,
    n_features, weight, score, rank``. The drawn documents are ranked from 1 by
    their score, ties by the smaller id; ``rank`` is null for all others.
    Documents of fewer than ``least_words`` words, or without an id, are never
    drawn and don't count towards the percentage. A null text has no words, a
    null id no score. Repeated ids are drawn row by row. The same seed gives the
    same draw.
    """
    spark = docs.sparkSession
    features = Features(frequent_features(docs.select("text"), pairs), buckets, pairs)
    gains = bucket_gains(spark, bucket_totals(docs, features), bucket_totals(target, features), buckets)
    noise = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
             .cast("double") + 0.5) / 4294967296
    weighed = stored(weigh(docs, features, gains).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(noise)))))
    can = F.col("doc_id").isNotNull() & (F.col("n_words") >= least_words)
    candidates = weighed.where(can).withColumns({"below": -F.col("score"), "row": F.monotonically_increasing_id()})
    drawn = candidates.count() * percent // 100
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = running_totals(candidates, (), ("below", "doc_id", "row"), "n_words", "words", "rank", slices)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        weighed.where(~can).select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of all documents, drawn by their likeness to the benchmark's texts."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
