"""Token counts of whole texts under a byte-level BPE vocabulary.

The distinct pre-tokens of a batch are held as ragged numpy arrays. Every
round finds each sequence's lowest-rank neighbouring pair and merges it in all
sequences at once, until no sequence has a pair left to merge; the symbols
that survive are the tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.text import WHITE_SPACE, WordCache, blocks, kept_in_worker, segment_sums, table

# Contractions, words, numbers, other marks and white space, as byte-level BPE splits them.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same cuts at white space alone; no pre-token crosses them.
CHUNKS = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
NO_PAIR = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary file.

    Printable bytes stand for themselves; the others take code points from 256 on.
    """
    printable = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


class BytePairCounter:
    """Counts tokens of texts under the vocabulary of a ``tokenizers`` JSON file."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        vocab = parsed["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        self.width = len(vocab) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.ranks]
        self.products = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.byte_ids = np.array([vocab[c] for c in byte_characters()], np.int64)
        special = [t["content"] for t in parsed.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.cache = WordCache(self.chunk_lengths)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR)

    def merged_lengths(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token."""
        encoded = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        result = sizes.copy()
        live = np.flatnonzero(sizes > 1)
        symbols = self.byte_ids[np.frombuffer(b"".join(encoded[i] for i in live), np.uint8)]
        sizes = sizes[live]
        if not len(live):
            return result
        ranks = np.append(self.pair_ranks(symbols[:-1], symbols[1:]), NO_PAIR)
        ranks[np.cumsum(sizes) - 1] = NO_PAIR
        while len(live):
            lowest = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
            done = lowest == NO_PAIR
            if done.any():
                result[live[done]] = sizes[done]
                stay = np.repeat(~done, sizes)
                symbols, ranks = symbols[stay], ranks[stay]
                live, sizes, lowest = live[~done], sizes[~done], lowest[~done]
                if not len(live):
                    break
            merge = ranks == np.repeat(lowest, sizes)
            touching = merge[1:] & merge[:-1]
            if touching.any():  # a run of one symbol: pairs are taken from its left end
                at = np.arange(len(merge))
                first = merge & ~np.insert(merge[:-1], 0, False)
                merge &= (at - np.maximum.accumulate(np.where(first, at, 0))) % 2 == 0
            symbols[merge] = self.products[ranks[merge]]
            sizes = sizes - np.add.reduceat(merge, np.cumsum(sizes) - sizes, dtype=np.int64)
            keep = ~np.insert(merge[:-1], 0, False)
            changed = np.flatnonzero(merge[keep])
            symbols, ranks = symbols[keep], ranks[keep]
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            changed = changed[changed < len(symbols) - 1]
            ranks[changed] = self.pair_ranks(symbols[changed], symbols[changed + 1])
            ranks[np.cumsum(sizes) - 1] = NO_PAIR
        return result

    def chunk_lengths(self, chunks: list[str]) -> np.ndarray:
        """Number of tokens of each chunk between white space."""
        pieces = [SPLIT.findall(chunk) for chunk in chunks]
        distinct = list({piece for chunk in pieces for piece in chunk})
        tokens = dict(zip(distinct, self.merged_lengths(distinct).tolist(), strict=True))
        return np.array([sum(map(tokens.__getitem__, chunk)) for chunk in pieces], np.int64)

    def counts(self, texts) -> np.ndarray:
        """Number of tokens of each text; special strings inside a text are one token each."""
        out = []
        for run in blocks(texts):
            words, sizes, extra = [], [], []
            for text in run:
                parts = self.special.split(text) if self.special else [text]
                before = len(words)
                for part in parts:
                    words += CHUNKS.findall(part)
                sizes.append(len(words) - before)
                extra.append(len(parts) - 1)
            out.append(segment_sums(self.cache.lookup(words), np.array(sizes)) + np.array(extra))
        return np.concatenate(out) if out else np.zeros(0, np.int64)


def token_count(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """Column with the number of tokens of ``text``; null and empty texts have 0.

    The vocabulary file is read once and broadcast; its size does not depend
    on the data.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = kept_in_worker(("token counts", tokenizer_path), lambda: BytePairCounter(spec.value))
        for batch in batches:
            yield pd.Series(counter.counts(batch))

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_path: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, "text", path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
