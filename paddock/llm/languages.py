"""Language identification with Kneser-Ney character models.

One interpolated Kneser-Ney model of characters within words is learnt per
language from all labelled texts. A text gets the language whose model gives
the lowest cross-entropy per character. Its counts are gathered with Spark and
kept in sorted arrays, one set for each language. They hold every n-gram that the
language's texts have, so they grow with the corpus, though ever more slowly: words
repeat their n-grams.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.storage import stored
from paddock.llm.text import WordCache, blocks, kept_in_worker, segment_sums, table

ORDER = 4
CODE_BITS = 15
DISCOUNT = 0.75
CALIBRATION_SIGMAS = 4.0
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character n-grams of each word, packed into integers, and their number per word.

    Every run of letters gives one n-gram for each letter and one for its end;
    characters before the run count as 0. Marks and digits only separate runs.
    """
    letters = kept_letters()
    codes = np.frombuffer(("\0\0\0" + "\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(letters[codes], (codes & (1 << CODE_BITS) - 1) | 1 << CODE_BITS, 0).astype(np.int64)
    last, third, second, first = codes[3:], codes[2:-1], codes[1:-2], codes[:-3]
    second = np.where(third > 0, second, 0)
    first = np.where(second > 0, first, 0)
    low = (1 << CODE_BITS) - 1
    grams = (((first & low) << 3 * CODE_BITS) | ((second & low) << 2 * CODE_BITS)
             | ((third & low) << CODE_BITS) | (last & low))
    counted = (last > 0) | (third > 0)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    return grams[counted], segment_sums(counted.astype(np.int64), sizes)


def kept_letters() -> np.ndarray:
    global _LETTERS
    if _LETTERS is None:
        _LETTERS = letter_table()
    return _LETTERS


_LETTERS: np.ndarray | None = None


def gram_counts(docs: DataFrame, flush_words: int = 300_000) -> DataFrame:
    """``lang, gram, n``: how often each n-gram occurs in all texts of each language."""
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])

    def rows(lang: str, words: Counter) -> pa.RecordBatch:
        grams, sizes = word_grams(list(words))
        found, at = np.unique(grams, return_inverse=True)
        n = np.bincount(at, np.repeat(np.fromiter(words.values(), np.int64, len(words)), sizes), len(found))
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n.astype(np.int64))], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                seen = words.setdefault(lang, Counter())
                seen.update(text.lower().split())
                if len(seen) > flush_words:
                    yield rows(lang, words.pop(lang))
        for lang, seen in words.items():
            yield rows(lang, seen)

    labelled = docs.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    return (labelled.mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


class LanguageModels:
    """Per language and order, the sorted n-grams and contexts with their counts."""

    def __init__(self, langs: list[str], counts: pd.DataFrame):
        self.name, self.langs, self.limits = uuid.uuid4().hex, langs, None
        self.characters = counts.loc[(counts["ord"] == 1) & (counts["kind"] == "gram"), "key"].nunique()
        self.tables = {of: tuple(rows[c].to_numpy() for c in ("key", "total", "types"))
                       for of, rows in counts.sort_values("key").groupby(["lang", "ord", "kind"])}

    def counts(self, order: int, kind: str, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of each n-gram or context, and kinds of character after it, per language."""
        found = np.zeros((2, len(wanted), len(self.langs)))
        for i, lang in enumerate(self.langs):
            keys, *values = self.tables[lang, order, kind]
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            found[:, :, i] = np.where(keys[at] == wanted, [v[at] for v in values], 0)
        return found[0], found[1]

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Natural log of each n-gram's last character given the others, per language."""
        p = np.full((len(grams), len(self.langs)), 1 / (self.characters + 1))
        for order in range(1, ORDER + 1):
            part = grams & ((1 << order * CODE_BITS) - 1)
            seen, _ = self.counts(order, "gram", part)
            total, types = self.counts(order, "context", part >> CODE_BITS)
            known = total > 0
            total = np.where(known, total, 1)
            mixed = np.maximum(seen - DISCOUNT, 0) / total + DISCOUNT * types / total * p
            p = np.where(known, mixed, p)
        return np.log(np.clip(p, 1e-9, 1))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Per word, the summed log probability under each language and the number of characters."""
        grams, sizes = word_grams(words)
        distinct, at = np.unique(grams, return_inverse=True)
        logs = self.log_probabilities(distinct)[at]
        return np.column_stack([segment_sums(logs, sizes), sizes])


def learn_languages(docs: DataFrame) -> LanguageModels:
    """Learn one model per value of ``lang`` from all rows of ``lang, text``."""
    grams = stored(gram_counts(docs))
    parts, counted = [], grams.select("lang", "gram", F.col("n").alias("total"))
    for order in range(ORDER, 0, -1):
        if order < ORDER:  # lower orders count distinct preceding characters
            counted = (counted.groupBy("lang", F.col("gram").bitwiseAND((1 << order * CODE_BITS) - 1).alias("gram"))
                       .agg(F.count("*").alias("total")))
        parts.append(counted.select("lang", F.lit(order).alias("ord"), F.lit("gram").alias("kind"), F.col("gram").alias("key"),
                                    "total", F.lit(1).cast("long").alias("types")))
        parts.append(counted.groupBy("lang", F.lit(order).alias("ord"), F.lit("context").alias("kind"),
                                     F.shiftright("gram", CODE_BITS).alias("key"))
                     .agg(F.sum("total").alias("total"), F.count("*").alias("types")))
    tables = parts[0]
    for part in parts[1:]:
        tables = tables.unionByName(part)
    counts = tables.toPandas()
    models = LanguageModels(sorted(counts["lang"].unique()), counts)
    if models.langs:
        models.limits = calibrate(grams, models)
    return models


def calibrate(grams: DataFrame, models: LanguageModels) -> np.ndarray:
    """Mean and variance of the surprise per character of each language under its own model."""
    shared = grams.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(shared.value.langs), 3))
        for batch in batches:
            lang = np.searchsorted(shared.value.langs, batch.column("lang").to_pylist())
            logs = shared.value.log_probabilities(batch.column("gram").to_numpy())
            surprise, n = -logs[np.arange(len(lang)), lang], batch.column("n").to_numpy()
            np.add.at(sums, lang, np.column_stack([n, n * surprise, n * surprise ** 2]))
        yield pa.RecordBatch.from_pandas(pd.DataFrame(
            {"at": np.arange(len(sums)), "n": sums[:, 0], "s": sums[:, 1], "q": sums[:, 2]}), preserve_index=False)

    found = (grams.mapInArrow(measure, "at long, n double, s double, q double")
             .groupBy("at").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q"))
             .orderBy("at").toPandas())
    mean = found["s"] / found["n"]
    return np.column_stack([mean, found["q"] / found["n"] - mean ** 2])


def identify(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """Add a ``language`` struct of ``lang, score, cross_entropy, rejected`` to every row.

    ``score`` is the winner's share of the likelihood over a stretch of at most
    50 characters. ``rejected`` marks texts that fit even the best language
    worse than its own texts do, by the calibrated limit. Null texts and texts
    without letters get ``und``, score 0, and are rejected; so does every text
    when no language was learnt. Ties go to the first language in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    kind = "lang string, score double, cross_entropy double, rejected boolean"

    @F.pandas_udf(kind)
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        cache = kept_in_worker(("languages", known.name), lambda: WordCache(known.word_scores))
        for batch in batches:
            found = [np.zeros((0, len(known.langs) + 1))]
            for run in blocks(batch):
                if known.langs:
                    words = [text.lower().split() for text in run]
                    flat = [w for text in words for w in text]
                    found.append(segment_sums(cache.lookup(flat), np.array([len(w) for w in words])))
                else:
                    found.append(np.zeros((len(run), 1)))
            sums = np.concatenate(found)
            size, per_character = sums[:, -1], sums[:, :-1] / np.maximum(sums[:, -1:], 1)
            if not known.langs:
                yield pd.DataFrame({"lang": UNKNOWN, "score": np.zeros(len(sums)), "cross_entropy": np.nan,
                                    "rejected": True})
                continue
            best = per_character.argmax(axis=1)
            top = per_character[np.arange(len(best)), best]
            share = 1 / np.exp((per_character - top[:, None]) * np.minimum(size, 50)[:, None]).sum(axis=1)
            mean, variance = known.limits[best].T
            limit = 1.1 * mean + CALIBRATION_SIGMAS * np.sqrt(variance / np.maximum(size, 1))
            empty = size == 0
            yield pd.DataFrame({
                "lang": np.where(empty, UNKNOWN, np.array(known.langs, object)[best]),
                "score": np.where(empty, 0.0, share), "cross_entropy": np.where(empty, np.nan, -top),
                "rejected": empty | (-top > limit)})

    return docs.withColumn("language", guess(text))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    models = learn_languages(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), models).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
        F.col("language.cross_entropy").alias("cross_entropy"), F.col("language.rejected").alias("rejected"))
