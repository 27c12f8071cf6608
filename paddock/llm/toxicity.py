"""Toxicity of texts whose words may be disguised.

Disguised spellings are read as a noisy channel. A mark or digit may stand for a
letter that it looks like, for a space or for nothing, and a letter repeated three
times or more for one or two. A Viterbi search finds the likeliest reading under a
model of letters that is learnt from all texts. The words of the restored text are
then scored by a logistic regression on labelled texts.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.storage import stored
from paddock.llm.text import blocks, kept_in_worker, table

CODES = 28  # 0 ends a word, 1 to 26 are a to z, 27 is any other letter
SMOOTHING = 2.0
# Letters that digits and marks are used for.
LOOKS_LIKE = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
LOOKS_COST, HIDDEN_COST = 1.0, 1.5  # of a mark read as a letter, and as nothing
AROUND = ".,;:!?\"'()[]{}<>#%&*/\\|-_=~`^«»„“”‘’…¿¡"  # marks that mean nothing at either end of a word
REPEATED = re.compile(r"([^\W\d_])\1\1")
RUN = re.compile(r"(.)\1*", re.DOTALL)
LETTER = re.compile(r"[^\W\d_]")
SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[ .*_-]{1,3}[^\W_]){2,}(?![^\W_])")
CACHED_CHARS = 20_000_000

SAMPLE_ROWS = 12_000
LEAST_TEXTS = 5  # toxic texts that must hold a word before it counts
LEAST_LIFT = 3.0  # times as common among toxic texts as among all
PENALTY = 1e-4


@cache
def letter_codes() -> np.ndarray:
    """The code of every code point; characters that are no letters end a word."""
    codes = np.fromiter((27 * chr(c).isalpha() for c in range(0x110000)), np.uint8, 0x110000)
    codes[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return codes


def letter_counts(texts: DataFrame) -> np.ndarray:
    """How often each letter, or the end of a word, follows the three before it in all of ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CODES ** 4, np.int64)
        for batch in batches:
            for run in blocks(batch.column("text").to_pylist()):
                points = np.frombuffer(("\0\0\0" + "\0".join(run).lower() + "\0").encode("utf-32-le", "surrogatepass"), "<u4")
                codes = letter_codes()[points].astype(np.int32)
                third, second, first = codes[2:-1], codes[1:-2], codes[:-3]
                second = np.where(third > 0, second, 0)
                first = np.where(second > 0, first, 0)
                grams = ((first * CODES + second) * CODES + third) * CODES + codes[3:]
                total += np.bincount(grams[grams > 0], minlength=CODES ** 4)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    found = texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(CODES ** 4)
    counts[found["gram"]] = found["n"]
    return counts.reshape([CODES] * 4)


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of each letter after three others; rare contexts lean on shorter ones."""
    p = np.full(CODES, 1 / CODES)
    for order in range(1, 5):
        n = counts.sum(axis=tuple(range(4 - order)))
        p = (n + SMOOTHING * p) / (n.sum(axis=-1, keepdims=True) + SMOOTHING)
    return np.log(p)


class Restorer(dict):
    """Reads words as they were meant; keeps each reading until it holds ``CACHED_CHARS`` characters."""

    def __init__(self, model: np.ndarray):
        super().__init__()
        self.scores, self.size = memoryview(np.ascontiguousarray(model).ravel()), 0

    def __missing__(self, written: str) -> str:
        if self.size > CACHED_CHARS:
            self.clear()
            self.size = 0
        word = written.strip(AROUND)
        disguised = LETTER.search(word) and (not word.isalpha() or REPEATED.search(word))
        self[written] = found = self.decode(word) if disguised else word
        self.size += len(written) + len(found)
        return found

    def decode(self, written: str, hidden_cost: float = HIDDEN_COST) -> str:
        """The likeliest reading, found letter by letter; a reading is told apart by its last three letters."""
        paths = {0: (0.0, None)}
        for run in RUN.finditer(written):
            mark, times = run[1], len(run[0])
            if mark.isalpha():
                options = [(mark * times, 0.0)] if times < 3 else [(mark, 0.0), (mark * 2, 0.0)]
            else:
                options = [(" ", 0.0), ("", hidden_cost)]
                options += [(c * n, LOOKS_COST) for c in LOOKS_LIKE.get(mark, "") for n in range(1, min(times, 2) + 1)]
            after: dict[int, tuple] = {}
            for state, (score, path) in paths.items():
                for letters, cost in options:
                    self.extend(after, state, score - cost, path, letters)
            paths = after
        _, path = max(((score + (self.scores[state * CODES] if state else 0), path) for state, (score, path) in paths.items()),
                      key=lambda reading: reading[0])
        parts = []
        while path:
            path, letters = path
            parts.append(letters)
        return " ".join("".join(reversed(parts)).split())

    def extend(self, after: dict[int, tuple], state: int, score: float, path: tuple | None, letters: str) -> None:
        """Add one more reading of a mark to ``after``, if none ends alike with a better score."""
        for letter in letters:
            code = int(letter_codes()[ord(letter)])
            if code or state:
                score += self.scores[state * CODES + code]
            state = (state * CODES + code) % CODES ** 3 if code else 0
        if state not in after or after[state][0] < score:
            after[state] = (score, (path, letters) if letters else path)

    def text(self, written: str) -> str:
        """A whole text in lower case, without marks, each word as it was meant."""
        joined = SPACED.sub(lambda found: self.decode(found[0], 0) if LETTER.search(found[0]) else found[0], written.lower())
        return " ".join(filter(None, map(self.__getitem__, joined.split())))


def restore(docs: DataFrame, model: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``restored``: the text in lower case with disguised words as they were meant; null becomes empty."""
    shared, name = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    @F.pandas_udf("string")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = kept_in_worker(("restorer", name), lambda: Restorer(shared.value))
        for batch in batches:
            yield pd.Series([restorer.text(t) if isinstance(t, str) else "" for t in batch], dtype=object)

    return docs.withColumn("restored", read(text))


@dataclass
class ToxicWords:
    """What the presence of each word adds to the log odds of a toxic text."""

    letters: np.ndarray
    weights: dict[str, float] = field(default_factory=dict)
    start: float = -10.0
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def score(self, restored: str) -> float:
        found = set(restored.split()) & self.weights.keys()
        return 1 / (1 + np.exp(-self.start - sum(self.weights[w] for w in sorted(found))))


def fit_sparse(texts: np.ndarray, words: np.ndarray, toxic: np.ndarray, n_words: int) -> tuple[np.ndarray, float]:
    """Logistic regression in which most weights are zero, by accelerated proximal gradient steps.

    ``texts`` and ``words`` name the pairs that occur; ``toxic`` holds the labels.
    """
    rows, share = len(toxic), toxic.mean()
    weights, start = np.zeros(n_words), np.log(share / (1 - share))
    step = 4 * rows / (rows + np.bincount(texts, minlength=rows).max(initial=0) * np.bincount(words, minlength=n_words).max(initial=0))
    ahead, ahead_start, momentum = weights, start, 1.0
    for _ in range(2000):
        z = ahead_start + np.bincount(texts, ahead[words], rows)
        error = (1 / (1 + np.exp(-z)) - toxic) / rows
        moved = ahead - step * np.bincount(words, error[texts], n_words)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
        moved_start = ahead_start - step * error.sum()
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        pull = (momentum - 1) / following
        ahead, ahead_start = moved + pull * (moved - weights), moved_start + pull * (moved_start - start)
        weights, start, momentum = moved, moved_start, following
    return weights, start


def learn_toxicity(docs: DataFrame, labelled: DataFrame) -> ToxicWords:
    """Learn letters from all of ``docs`` and toxic words from ``text, label`` (0 or 1) of ``labelled``.

    The labelled rows must be a bounded sample. Null texts and labels are left out.
    Without texts of both labels no word is toxic, and every score is near 0.
    """
    letters = letter_model(letter_counts(docs))
    sample = labelled.where("text IS NOT NULL AND label IS NOT NULL").select("text", F.col("label").cast("int").alias("label"))
    rows = stored(restore(sample, letters).select(
        F.monotonically_increasing_id().alias("row"), "label", F.array_distinct(F.split("restored", " ")).alias("words")))
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < n:
        return ToxicWords(letters)
    pairs = rows.select("row", "label", F.explode("words").alias("word")).where("word != ''")
    telling = (pairs.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
               .where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") * n >= F.col("n") * toxic * LEAST_LIFT)).select("word"))
    found = pairs.join(telling, "word").select("row", "word").toPandas()
    labels = rows.select("row", "label").toPandas().sort_values("row")
    words, at = np.unique(found["word"].to_numpy(str), return_inverse=True)
    weights, start = fit_sparse(np.searchsorted(labels["row"], found["row"]), at, labels["label"].to_numpy(float), len(words))
    return ToxicWords(letters, {str(w): float(x) for w, x in zip(words, weights, strict=True) if x}, float(start))


def score_toxicity(docs: DataFrame, model: ToxicWords, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row; null and empty texts count as texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        restorer = kept_in_worker(("restorer", known.name), lambda: Restorer(known.letters))
        for batch in batches:
            yield pd.Series([known.score(restorer.text(t) if isinstance(t, str) else "") for t in batch], dtype=float)

    return docs.withColumn("toxicity", score(text))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from labels of four fifths of them.

    At most ``SAMPLE_ROWS`` labelled documents are learnt from, the same in every
    run. A document with several labels gets the highest.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    chosen = (table(spark, folder, "labels").where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
              .groupBy("doc_id").agg(F.max("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    model = learn_toxicity(docs, docs.join(F.broadcast(chosen), "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
