"""Packing token sequences into windows of equal capacity.

Whole documents are tokenised; a document longer than a window is cut into
full windows and a rest. The rests are dealt into groups of bounded size, and
each group is split into windows by Karmarkar-Karp multiway differencing:
partial partitions are merged, the fullest slot of one with the emptiest of
the other, those with the largest imbalance first. If the fullest window
exceeds the capacity, the group is split again into more windows.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.storage import stored
from paddock.llm.text import (WHITE_SPACE, WordCache, blocks, kept_in_worker, ragged_positions,
                              segment_sums, table)
from paddock.llm.token_counts import byte_characters

CAPACITY = 4096
END_OF_DOCUMENT = 2
GROUP_PIECES = 500
LATIN_END = "\u0250"
PIECES = "start long, length long, doc_tokens long, ids array<int>"


class WordIds:
    """Token ids of texts under a vocabulary whose tokens never span white space."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True  # special strings are set apart in words()
        self.split = regex.compile(json.loads(spec)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.byte_characters = dict(enumerate(byte_characters()))
        self.special_ids = {" " + t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        special = [name[1:] for name in self.special_ids]
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.cache = WordCache(self.encode_words)
        self.flat, self.used = np.zeros(1 << 16, np.int32), 0

    def encode_words(self, words: list[str]) -> np.ndarray:
        """Where each word's ids start in ``flat``, and how many there are.

        Words in Latin letters are split here and go to the model directly; the
        library splits all others.
        """
        if self.cache.rows is None:
            self.used = 0
        tokenize, ids, ends = self.tokenizer.model.tokenize, [], []
        for word in words:
            if word in self.special_ids:
                ids.append(self.special_ids[word])
            elif word.isascii() and word.isalpha():
                ids += [t.id for t in tokenize(word)]
            elif word and max(word) < LATIN_END:
                for part in self.split(word):
                    ids += [t.id for t in tokenize(part.encode().decode("latin-1").translate(self.byte_characters))]
            else:
                ids += self.tokenizer.encode(word, add_special_tokens=False).ids
            ends.append(len(ids))
        lengths, total = np.diff(np.array(ends, np.int64), prepend=0), len(ids)
        if self.used + total > len(self.flat):
            self.flat = np.concatenate([self.flat[:self.used], np.zeros(self.used // 2 + 2 * total, np.int32)])
        self.flat[self.used:self.used + total] = ids
        starts = self.used + np.cumsum(lengths) - lengths
        self.used += total
        return np.stack([starts, lengths], axis=1).astype(np.int32)

    def words(self, text: str) -> list[str]:
        """The words between white space; a special string is a word with a space before it."""
        if self.special and self.special.search(text):
            return [w for i, part in enumerate(self.special.split(text)) if part
                    for w in ([" " + part] if i % 2 else self.plain_words(part))]
        return self.plain_words(text)

    @staticmethod
    def plain_words(text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if any(mark in text for mark in "\x1c\x1d\x1e\x1f"):  # split() would drop these
            return regex.findall(f"[^{WHITE_SPACE}]+", text)
        return text.split()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of ids of each text."""
        words, sizes = [], []
        for text in texts:
            found = self.words(text)
            words += found
            sizes.append(len(found))
        rows = self.cache.lookup(words)
        return (self.flat[ragged_positions(rows[:, 0], rows[:, 1])],
                segment_sums(rows[:, 1].astype(np.int64), np.array(sizes)))


def document_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                    end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenise ``doc_id, text`` and cut every document into pieces of at most ``capacity`` ids.

    Each document's ids end with ``end_id``, so an empty or null text is one
    piece of one id. A piece has its ``start`` within the document, its
    ``length``, the document's number of ids and its own ``ids``. Repeated rows
    are separate documents.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECES}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(("packing", tokenizer_path), lambda: WordIds(spec.value))
        for batch in batches:
            at = 0
            for run in blocks(text.as_py() for text in batch.column("text")):  # never all texts of a batch at once
                ids, sizes = encoder.encode(run)
                whole = np.insert(ids, np.cumsum(sizes), end_id)
                totals = sizes + 1
                counts = -(-totals // capacity)
                doc = np.repeat(np.arange(len(run)), counts)
                starts = ragged_positions(np.zeros_like(counts), counts) * capacity
                lengths = np.minimum(totals[doc] - starts, capacity)
                offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(run)).take(pa.array(doc)), pa.array(starts), pa.array(lengths),
                     pa.array(totals[doc]), pa.ListArray.from_arrays(offsets, whole)],
                    ["doc_id", "start", "length", "doc_tokens", "ids"])
                at += len(run)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def difference(lengths: np.ndarray, windows: int) -> np.ndarray:
    """Karmarkar-Karp: the window of each item, with near-equal sums per window.

    A partial partition holds a sum, and the first and last item of a linked
    list, for each window, fullest first and less its emptiest sum.
    """
    if windows == 1:
        return np.zeros(len(lengths), np.int64)
    following = np.full(len(lengths), -1)
    parts, queue = {}, []
    for item, length in enumerate(lengths.tolist()):
        sums, first = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], first[0] = length, item
        parts[item] = (sums, first, first.copy())
        queue.append((-length, item))
    heapq.heapify(queue)
    while len(queue) > 1:
        _, a = heapq.heappop(queue)
        _, b = queue[0]
        sums, first, last = parts.pop(a)
        other_sums, other_first, other_last = (x[::-1] for x in parts[b])
        joined = np.flatnonzero((last >= 0) & (other_first >= 0))
        following[last[joined]] = other_first[joined]
        sums = sums + other_sums
        order = np.argsort(-sums, kind="stable")
        parts[b] = (sums[order] - sums[order[-1]], np.where(first >= 0, first, other_first)[order],
                    np.where(other_last >= 0, other_last, last)[order])
        heapq.heapreplace(queue, (-int(parts[b][0][0]), b))
    window = np.full(len(lengths), -1)
    at, ids = parts[queue[0][1]][1], np.arange(windows)
    while len(ids):
        ids, at = ids[at >= 0], at[at >= 0]
        window[at] = ids
        at = following[at]
    return window


def windows_of(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item, in as few windows as differencing keeps within ``capacity``."""
    count = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        window = difference(lengths, count)
        over = int(np.bincount(window, lengths, count).max()) - capacity
        if over <= 0:
            return window
        count += max(1, count * over // (4 * capacity))


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``ids_crc32`` to stored pieces of at most ``capacity`` ids.

    ``pieces`` must be stored (read from files or a checkpoint), since rows are
    dealt into groups by their place. Within a sequence the pieces lie without
    gaps. The checksum is that of the ids as little-endian 32-bit numbers. An
    empty table stays empty.
    """
    placed = pieces.withColumn("packing_group", F.xxhash64(F.monotonically_increasing_id()))
    groups = max(1, -(-pieces.count() // group_pieces))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def assign(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        window = np.zeros(len(group), np.int64)
        full = lengths == capacity
        if (~full).any():
            window[~full] = windows_of(lengths[~full], capacity)
        window[full] = window.max() + 1 + np.arange(full.sum())
        order = np.argsort(window, kind="stable")
        group, lengths, window = group.take(pa.array(order)), lengths[order], window[order]
        before = np.cumsum(lengths) - lengths
        first = np.insert(np.flatnonzero(np.diff(window)) + 1, 0, 0)
        starts = np.repeat(before[first], np.diff(np.append(first, len(window))))
        checksums = [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in group["ids"]]
        return (group.drop_columns("packing_group")
                .append_column("sequence_id", pa.array(key[0].as_py() * (1 << 32) + window))
                .append_column("offset", pa.array(before - starts))
                .append_column("ids_crc32", pa.array(checksums, pa.int64())))

    return (placed.withColumn("packing_group", F.pmod("packing_group", F.lit(groups)))
            .groupBy("packing_group")
            .applyInArrow(assign, schema + ", sequence_id long, offset long, ids_crc32 long"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """The token ids of all documents, cut and packed into sequences of at most 4096 tokens."""
    return pack_texts(table(spark, folder, "documents"), tokenizer_path)


def pack_texts(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise, cut and pack ``doc_id, text``; other columns are left out."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(document_pieces(docs, path, capacity)), capacity)
