"""Documents whose sets of word shingles are similar: a join by PartEnum signatures.

Sets of similar size share a band. A band fixes how many shingles two similar
sets can differ in at most, and divides the domain of shingles into more parts
than that. Two similar sets therefore agree in some parts; for small sets, all
pairs of parts are enumerated; large sets leave out as many of their smallest
parts as they can, since dissimilar sets often agree in those. The signature of a
part is a hash of what a set has in it, so similar sets share a signature whatever
they contain. Sets that
share one are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import connected_components, spread_labels
from paddock.llm.hashing import BASE, distinct_shingles, mix
from paddock.llm.storage import stored
from paddock.llm.text import blocks, table

ENUMERATED = 3  # up to this many differences, pairs of parts are enumerated
BLOCK_SETS = 600
BLOCK_SHINGLES = 3_000_000
BROADCAST_ROWS = 1_000_000
SET_BYTES = 5
KEYS = ["n_shingles", "key1", "key2"]


@cache
def bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowest size, most differences and number of parts of each band, for sets up to 2**31."""
    lows = [1]
    while lows[-1] < 1 << 31:
        lows.append(max(lows[-1] + 1, lows[-1] * 100 // percent + 1))
    high = np.array(lows[1:]) - 1
    differ = (100 - percent) * (high + high * 100 // percent) // (100 + percent)
    parts = np.where(differ == 0, 1, np.where(differ <= ENUMERATED, differ + 2, differ + 2 + 2 * differ // 5))
    return np.array(lows), differ, parts


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set in its band, and in the band below if that holds similar sets."""
    if not len(shingles):
        return np.zeros(0, np.int64)
    lows, differ, parts = bands(percent)
    own = int(np.searchsorted(lows, len(shingles), side="right")) - 1
    out = []
    for band in range(own, -1, -1):
        if (lows[band + 1] - 1) * 100 < len(shingles) * percent:
            break
        n, k = int(parts[band]), int(differ[band])
        part = (shingles % np.uint64(n)).astype(np.int64)
        low = np.bincount(part, (shingles >> np.uint64(32)).astype(float), n).astype(np.uint64)
        high = np.bincount(part, (mix(shingles) >> np.uint64(32)).astype(float), n).astype(np.uint64)
        held = mix(low * BASE + high + np.arange(n, dtype=np.uint64))
        if 0 < k <= ENUMERATED:
            held = np.array([held[a] * BASE + held[b] for a, b in combinations(range(n), 2)], np.uint64)
        else:
            # Similar sets agree in n - k parts or more, so the largest of those stays in both.
            held = held[np.argsort(np.bincount(part, minlength=n), kind="stable")[n - k - 1:]]
        out.append(mix(held + np.uint64(band) * BASE))
    return np.concatenate(out).view(np.int64)


def set_keys(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set."""
    pair = np.array([shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(shingles + BASE), initial=0)], np.uint64)
    return tuple(pair.view(np.int64).tolist())


def set_names(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, key1, key2`` of every row; equal sets have equal keys."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for run in blocks(batch.column("text").to_pylist()):
                sets = distinct_shingles(run, words)
                keys = np.array([set_keys(s) for s in sets], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(run)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(keys[:, 0]), pa.array(keys[:, 1])], ["doc_id", *KEYS])
                at += len(run)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, key1 long, key2 long")


def texts_of(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``text`` for each stored row of ``node, doc_id`` and keys; few rows are broadcast."""
    wanted = sets.select("node", "doc_id", *KEYS)
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    same = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").alias("d").join(wanted.alias("w"), same)


def shortened(shingles: np.ndarray) -> bytes:
    """A set with the lowest 40 bits of each hash, enough to compare two sets."""
    return np.ascontiguousarray(shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SET_BYTES]).tobytes()


def restored(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // SET_BYTES, 8), np.uint8)
    wide[:, :SET_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, SET_BYTES)
    return wide.view("<u8").ravel()


def set_values(texts: DataFrame, words: int, percent: int | None) -> DataFrame:
    """``node, value``: a row for each signature, or without ``percent`` one shortened set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            keys, at = np.column_stack([batch.column(k).to_numpy() for k in ("key1", "key2")]), 0
            for run in blocks(batch.column("text").to_pylist()):
                held = [(n, s) for n, key, s in zip(nodes[at:at + len(run)], keys[at:at + len(run)].tolist(),
                                                    distinct_shingles(run, words), strict=True)
                        if list(set_keys(s)) == key]  # an id may stand for several texts
                at += len(run)
                own = np.array([n for n, _ in held], np.int64)
                if percent is None:
                    columns = [own, pa.array([shortened(s) for _, s in held], pa.binary())]
                else:
                    values = [signatures(s, percent) for _, s in held]
                    columns = [np.repeat(own, [len(v) for v in values]), np.concatenate([*values, np.zeros(0, np.int64)])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "value"])

    return texts.select("node", "key1", "key2", "text").mapInArrow(
        describe, "node long, value " + ("binary" if percent is None else "long"))


def link_block(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of one block with the smallest node each can reach by links inside it."""
    sizes = np.array([len(s) for s in sets])
    _, at, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column, row = (np.cumsum(shared) - 1)[at], np.repeat(np.arange(len(sets)), sizes)
    row, column = row[shared[at]], column[shared[at]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        here = slice(*np.searchsorted(column, [first, first + 4096]))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[row[here], column[here] - first] = 1
        common += holds @ holds.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    return nodes, spread_labels(linked, nodes, nodes)[0]


def comparisons(pairs: DataFrame) -> DataFrame:
    """``hub, i, j, node``: the pairs of blocks in which each member of a cluster is compared.

    ``pairs`` holds ``hub, node, n_shingles``. A cluster that is too large for one
    task is cut into blocks by a hash of its members.
    """
    sizes = pairs.groupBy("hub").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("n"))
    placed = pairs.join(sizes, "hub").withColumn("block", F.pmod(F.xxhash64("node"), F.col("n")).cast("int"))
    return placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).select(
        "hub", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node")


def similar_links(dealt: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join the similar sets of each pair of blocks, from ``hub, i, j, node, members``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(group: list) -> pa.RecordBatch:
            nodes, low = link_block(np.array([g[0] for g in group]), [g[1] for g in group], percent)
            found = nodes != low
            return pa.RecordBatch.from_arrays([pa.array(nodes[found]), pa.array(low[found])], ["a", "b"])

        key, group = None, []
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("hub", "i", "j", "node", "members")), strict=True)
            for *now, node, members in keys:
                if now != key:
                    if len(group) > 1:
                        yield links(group)
                    key, group = now, []
                group.append((node, restored(members)))
        if len(group) > 1:
            yield links(group)

    return dealt.repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j").mapInArrow(compare, "a long, b long")


def undecided(pairs: DataFrame, compared: DataFrame, found: DataFrame) -> DataFrame:
    """The clusters of ``pairs`` that can still join components.

    Left out are those whose nodes are all of one component in ``found``, or were
    all compared with each other, in one cluster of ``compared``.
    """
    placed = (pairs.join(compared.select("node", F.col("hub").alias("first")), "node").join(found, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    mixed = placed.groupBy("hub").agg(*(f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("first", "component")))
    return pairs.join(mixed.where("min_first < max_first AND min_component < max_component").select("hub"),
                      "hub", "left_semi")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Similarity classes of ``doc_id, text`` by distinct shingles of ``words`` words.

    Two documents link when their sets' intersection is at least ``percent`` of
    their union. Returns for every row ``doc_id, n_shingles, component_id`` (the
    smallest id it can reach by links) and ``set_id``, which equal sets share. A
    text of fewer words is one shingle; null texts and texts without words link
    with nothing. Every row counts as a document of its own, repeated or not.

    A set can share signatures with many others of its class. It is first
    compared in one cluster only, that of its lowest hub; most other clusters then
    hold nothing new.
    """
    sketches = stored(set_names(docs, words))
    sets = stored(sketches.where("n_shingles > 0").groupBy(*KEYS).agg(F.min("doc_id").alias("doc_id"))
                  .withColumn("node", F.monotonically_increasing_id()))
    signed = set_values(texts_of(docs, sets), words, percent).repartition("value")
    hubs = signed.groupBy("value").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    pairs = stored(signed.join(hubs, "value").select("hub", "node").distinct()
                   .join(sets.select("node", "n_shingles"), "node"))

    def links_among(clusters: DataFrame) -> DataFrame:
        wanted = stored(sets.join(clusters.select("node").distinct(), "node", "left_semi"))
        members = set_values(texts_of(docs, wanted), words, None).groupBy("node").agg(F.first("value").alias("members"))
        return stored(similar_links(comparisons(clusters).join(members, "node"), percent))

    lowest_hubs = stored(pairs.groupBy("node", "n_shingles").agg(F.min("hub").alias("hub")))
    near = links_among(lowest_hubs)
    links = near.unionByName(links_among(stored(undecided(pairs, lowest_hubs, connected_components(near)))))
    found = connected_components(links)
    classed = sets.select(*KEYS, "doc_id", "node").join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    lowest = classed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = classed.join(lowest, "component").select(*KEYS, F.col("node").alias("set_id"), "component_id")
    return sketches.select("doc_id", *KEYS).join(classes, KEYS, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "set_id")


def without_ids(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` less those whose id is in the stored table ``removed``; few ids are broadcast."""
    if removed.count() <= BROADCAST_ROWS:
        removed = F.broadcast(removed)
    return docs.join(removed, "doc_id", "left_anti").select(docs.columns)


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document, that of the smallest id, of each class of similar documents.

    Rows that repeat an id and text are kept once. Rows without an id cannot be
    told apart and stay, as do texts without words.
    """
    classes = stored(similar_documents(docs, words, percent).where("doc_id IS NOT NULL"))
    ids = classes.groupBy("doc_id").agg(F.min(F.col("component_id")).alias("first"), F.count("*").alias("n"))
    kept = without_ids(docs, stored(ids.where("first < doc_id").select("doc_id")))
    repeated = stored(ids.where("n > 1 AND first = doc_id").select("doc_id"))
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return without_ids(kept, repeated).unionByName(again)


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return similar_documents(table(spark, folder, "documents"), words=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")
