"""Helpers for work on text inside Spark tasks: blocks, word caches, ragged arrays."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np

# The characters that Unicode calls white space, for use inside a regular expression's brackets.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BLOCK_CHARS = 1 << 21
CACHED_WORDS = 800_000


def table(spark, folder: str, name: str):
    """The Parquet table ``name`` under ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def blocks(texts: Iterable[str | None], limit: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Cut a column of texts into runs of about ``limit`` characters; null becomes empty.

    Every text lies whole in one run, so a run is longer only where a single
    text is.
    """
    run, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if run and size + len(text) > limit:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive segments of ``values`` along axis 0; empty segments give 0."""
    out = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    full = np.flatnonzero(lengths)
    if len(full):
        starts = np.cumsum(lengths) - lengths
        out[full] = np.add.reduceat(values, starts[full], axis=0)
    return out


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of all elements of the segments ``[start, start + length)``, in order."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class WordCache:
    """Remembers a row of numbers for each distinct word a task has met.

    Natural text repeats its words, so work that depends on the word alone is
    done once per distinct word. ``compute`` turns a list of words into one
    array row each. The cache is emptied when it holds ``limit`` words, which
    bounds its memory and changes no result.
    """

    def __init__(self, compute: Callable[[Sequence[str]], np.ndarray], limit: int = CACHED_WORDS):
        self.compute, self.limit = compute, limit
        self.index: defaultdict[str, int] = defaultdict()
        self.forget()

    def forget(self) -> None:
        self.index.default_factory = None  # it refers to the index, which would outlive this call for long
        self.index = defaultdict()
        self.index.default_factory = self.index.__len__  # a new word takes the next row
        self.rows: np.ndarray | None = None

    def lookup(self, words: list[str]) -> np.ndarray:
        """One row for each of ``words``."""
        if len(self.index) > self.limit:
            self.forget()
        known = len(self.index)
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        size = len(self.index)
        if size > known or self.rows is None:
            found = self.compute(list(islice(self.index, known, None)))
            if self.rows is None or size > len(self.rows):
                grown = np.zeros((max(1024, 2 * size), *found.shape[1:]), found.dtype)
                if self.rows is not None:
                    grown[:known] = self.rows[:known]
                self.rows = grown
            self.rows[known:size] = found
        return self.rows[at]


def kept_in_worker(key: tuple, build: Callable[[], object]) -> object:
    """Build an object once per Python worker and key; the worker serves many tasks."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = build()
    return _KEPT[key]


_KEPT: dict[tuple, object] = {}
