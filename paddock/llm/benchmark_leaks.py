"""Benchmark passages found in documents, also with small edits.

Texts are reduced to lower-case letters, digits and single spaces. By the
q-gram lemma, a passage within ``k`` edits of an item of ``m`` characters shares at
least ``m - q + 1 - kq`` of its q-grams, on diagonals at most ``k`` apart. Shared
q-grams are counted in overlapping bands of diagonals, and regions that reach
that number are verified by a banded alignment. Short items are looked up as they
are, from word to word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.hashing import BASE, INVERSE, mix
from paddock.llm.text import blocks, ragged_positions, table

Q = 12
EDIT_PERCENT = 5
LEAST_CHARACTERS = 32  # shorter items must be found without edits
ITEMS_CHARACTERS = 8_000_000  # benchmark text that one pass over the documents looks for
TABLE_BITS = 22
STEP = 0x9E3779B1


def kept_characters() -> np.ndarray:
    global _KEPT_CHARACTERS
    if _KEPT_CHARACTERS is None:
        _KEPT_CHARACTERS = np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)
    return _KEPT_CHARACTERS


_KEPT_CHARACTERS: np.ndarray | None = None


def lower(text: str) -> str:
    """Lower case with one character for each character."""
    short = text.lower()
    return short if len(short) == len(text) else "".join(c.lower()[0] for c in text)


def reduced(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the reduced texts, each ended by code 1, and their places in the joined texts."""
    codes = np.frombuffer(("\1".join(map(lower, texts)) + "\1").encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(kept_characters()[codes] | (codes == 1), codes, np.uint32(32))
    gap = codes == 32
    places = np.flatnonzero(~(gap & np.append(False, gap[:-1])))
    return codes[places], places


def trimmed(codes: np.ndarray) -> np.ndarray:
    """A reduced text without a space at either end."""
    filled = np.flatnonzero(codes != 32)
    return codes[filled[0]:filled[-1] + 1] if len(filled) else codes[:0]


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` = 8 + 4 characters from each place on."""
    found = codes.astype(np.uint32)
    lengths = {}
    for size in (1, 2, 4):
        step = np.uint32(pow(STEP, size, 1 << 32))
        found = found[:-size] * step + found[size:]
        lengths[2 * size] = found
    eight, four = lengths[8], lengths[4]
    return (eight[:len(four) - 8] * np.uint32(STEP) + four[8:]) * np.uint32(0x85EBCA6B)


def banded_edits(item: np.ndarray, text: np.ndarray, width: int) -> tuple[int, int]:
    """Fewest edits between ``item`` and a stretch of ``text``, and where that ends.

    The stretch may start at any of the first ``width`` places; the alignment
    stays within as many diagonals.
    """
    text = np.concatenate([text, np.zeros(len(item) + width, text.dtype)])
    at, costs = np.arange(width), np.zeros(width, np.int64)
    for i, code in enumerate(item):
        across = costs + (text[i:i + width] != code)
        down = np.append(costs[1:], len(item)) + 1
        costs = np.minimum.accumulate(np.minimum(across, down) - at) + at
    best = int(costs.argmin())
    return int(costs[best]), best + len(item)


def stretch_hashes(starts: np.ndarray, length: int, sums: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    """Hashes of the ``length`` characters from each of ``starts``, from the running sums of all."""
    return mix((sums[starts + length] - sums[starts]) * inverse[starts])


def running_sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums over characters, and what takes a place out of them."""
    powers, inverse = np.full(len(codes), BASE), np.full(len(codes), INVERSE)
    powers[:1] = inverse[:1] = 1
    np.multiply.accumulate(powers, out=powers)
    np.multiply.accumulate(inverse, out=inverse)
    return np.append(np.uint64(0), np.cumsum(mix(codes + BASE) * powers, dtype=np.uint64)), inverse


class Items:
    """Benchmark items and the index of their q-grams."""

    def __init__(self, ids: list[int], texts: list[str]):
        pairs = [(i, trimmed(reduced([t])[0][:-1])) for i, t in zip(ids, texts, strict=True)]
        self.short: dict[int, dict[int, list[tuple[int, np.ndarray]]]] = {}
        for i, codes in pairs:
            if 0 < len(codes) < LEAST_CHARACTERS:
                sums, inverse = running_sums(codes)
                key = int(stretch_hashes(np.zeros(1, np.int64), len(codes), sums, inverse)[0])
                self.short.setdefault(len(codes), {}).setdefault(key, []).append((i, codes))
        pairs = [(i, c) for i, c in pairs if len(c) >= LEAST_CHARACTERS]
        self.ids, self.codes = [p[0] for p in pairs], [p[1] for p in pairs]
        length = np.array([len(c) for c in self.codes], np.int64)
        self.edits = np.minimum(length * EDIT_PERCENT // 100, (length - Q) // Q)
        self.needed = length - Q + 1 - self.edits * Q
        hashes = [gram_hashes(c) for c in self.codes]
        keys = np.concatenate([*hashes, np.zeros(0, np.uint32)])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([*(np.arange(len(h)) for h in hashes), np.zeros(0, np.int64)])[order]
        self.held = np.zeros(1 << TABLE_BITS, bool)
        self.held[self.keys >> np.uint32(32 - TABLE_BITS)] = True

    def search(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """``text, item id, start, end, edits`` of every passage found, in characters."""
        codes, places = reduced(texts)
        ends = np.flatnonzero(codes == 1)
        rows = []
        for start, end, item, edits in [*self.exact(codes), *self.similar(codes, ends)]:
            text = int(np.searchsorted(ends, start))
            offset = places[ends[text - 1]] + 1 if text else 0
            rows.append((text, item, int(places[start] - offset), int(places[end - 1] - offset) + 1, edits))
        return sorted(rows)

    def exact(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Places of short items, from the start of a word to the end of one."""
        if not self.short:
            return
        gap = np.concatenate([[True], (codes == 32) | (codes == 1), [True]])  # whether the place before is one
        starts = np.flatnonzero(gap[:-1] & ~gap[1:])
        sums, inverse = running_sums(codes)
        for length, wanted in self.short.items():
            here = starts[starts + length < len(codes)]
            here = here[gap[here + length + 1]]
            hashes = stretch_hashes(here, length, sums, inverse)
            for at in np.flatnonzero(np.isin(hashes, np.array(list(wanted), np.uint64))):
                start = int(here[at])
                for item, own in wanted[int(hashes[at])]:
                    if (codes[start:start + length] == own).all():
                        yield start, start + length, item, 0

    def similar(self, codes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Places of long items, each within one text: no region reaches into the next."""
        if not self.ids or len(codes) < Q:
            return
        hashes = gram_hashes(codes)
        hits = np.flatnonzero(self.held[hashes >> np.uint32(32 - TABLE_BITS)])
        reach = max(map(len, self.codes)) + int(self.edits.max())
        near = np.searchsorted(hits, hits + reach, side="right") - np.searchsorted(hits, hits - reach)
        hits = hits[near >= self.needed.min()]
        first, last = (np.searchsorted(self.keys, hashes[hits], side=s) for s in ("left", "right"))
        entry, hit = ragged_positions(first, last - first), np.repeat(hits, last - first)
        item, diagonal = self.item[entry], hit - self.place[entry]
        band = diagonal // (self.edits[item] + 1)  # bands overlap: a hit counts for its own and the next
        regions = np.column_stack([np.tile(item, 2), np.tile(np.searchsorted(ends, hit), 2), np.concatenate([band + 1, band])])
        regions, counts = np.unique(regions, axis=0, return_counts=True)
        found: dict[tuple, tuple] = {}
        for which, text, band in regions[counts >= self.needed[regions[:, 0]]].tolist():
            wanted, allowed = self.codes[which], int(self.edits[which])
            low, high = int(ends[text - 1]) + 1 if text else 0, int(ends[text])
            begin, wide = (band - 1) * (allowed + 1) - allowed, 4 * allowed + 3
            before = np.zeros(max(0, low - begin), codes.dtype)
            region = np.concatenate([before, codes[max(low, begin):min(high, max(low, begin + len(wanted) + wide))]])
            edits, end = banded_edits(wanted, region, wide)
            if edits > allowed:
                continue
            end = min(end + begin, high)
            _, back = banded_edits(wanted[::-1], codes[max(low, end - len(wanted) - allowed):end][::-1], allowed + 1)
            start = max(low, end - back)
            key = (text, which, start // (len(wanted) // 2 + 1))
            if key not in found or found[key][3] > edits:
                found[key] = (start, end, self.ids[which], edits)
        yield from found.values()


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """Benchmark items in blocks of bounded size."""
    ids, texts, held = [], [], 0
    for row in benchmark.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        if texts and held + len(row["text"]) > ITEMS_CHARACTERS:
            yield Items(ids, texts)
            ids, texts, held = [], [], 0
        held += len(row["text"])
        ids.append(row["item_id"])
        texts.append(row["text"])
    yield Items(ids, texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (``item_id, text``) in ``docs`` (``doc_id, text``).

    Returns ``doc_id, item_id, start, end, edits``, one row per passage: whole
    items with edits of at most 5 percent of their characters. Case, marks and
    spacing do not count. Items of under 32 characters are found without edits
    only, as whole words. A passage lies in one document, whatever rows stand
    beside it. Null texts and items without letters or digits hold nothing; repeated
    rows are searched each.
    """
    spark, results = docs.sparkSession, []
    for items in item_blocks(benchmark):
        shared = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc_ids, at, rows = batch.column("doc_id").to_pylist(), 0, []
                for run in blocks(batch.column("text").to_pylist()):
                    rows += [(doc_ids[at + text], *rest) for text, *rest in shared.value.search(run)]
                    at += len(run)
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "start", "end", "edits"])

        results.append(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            search, "doc_id long, item_id long, start long, end long, edits long"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def leaked_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage in every document."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
