"""Language and quality models: held-out accuracy on texts made for the tests, and plain-Python probabilities."""

from collections import Counter
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm.languages import DISCOUNT, ORDER, identify, learn_languages
from paddock.llm.quality import learn_quality, score_quality


def test_languages_are_told_apart_on_held_out_texts(spark, sentence):
    letters = {"one": "abcdefg", "two": "defghij", "drei": "äöüßxyz"}
    known = [(lang, sentence(60, marks)) for lang, marks in letters.items() for _ in range(30)]
    docs = spark.createDataFrame([*known, (None, "kein wort"), ("one", None)], "lang string, text string")
    models = learn_languages(docs)
    fresh = [(lang, sentence(25, marks)) for lang, marks in letters.items() for _ in range(20)]
    odd = [("und", None), ("und", ""), ("und", "123 %% 4"), ("one", " ABC bad gag! ")]
    tried = spark.createDataFrame(fresh + odd, "wanted string, text string").withColumn("language", F.lit("replaced"))
    rows = identify(tried, models).collect()
    assert all(r["language"]["lang"] == r["wanted"] for r in rows)
    assert all(0 <= r["language"]["score"] <= 1 for r in rows)
    foreign = identify(spark.createDataFrame([(sentence(80, "опрстуф"),)], "text string"), models).first()
    assert foreign["language"]["rejected"]
    assert sum(r["language"]["rejected"] for r in rows if r["wanted"] != "und") <= 3


def plain_log_probability(texts, characters, word):
    """Interpolated Kneser-Ney over the letters of ``word`` and its end, from counted strings."""
    padded = [" " * (ORDER - 1) + w + "." for text in texts for w in text.split()]
    counts = {ORDER: Counter(w[i:i + ORDER] for w in padded for i in range(len(w) - ORDER + 1))}
    for order in range(ORDER - 1, 0, -1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def probability(gram):
        if not gram:
            return 1 / (characters + 1)
        same = {g: n for g, n in counts[len(gram)].items() if g[:-1] == gram[:-1]}
        shorter, total = probability(gram[1:]), sum(same.values())
        return (max(same.get(gram, 0) - DISCOUNT, 0) + DISCOUNT * len(same) * shorter) / total if total else shorter

    word = " " * (ORDER - 1) + word + "."
    return sum(log(probability(word[i:i + ORDER])) for i in range(len(word) - ORDER + 1))


def test_word_scores_equal_plain_kneser_ney(spark, sentence):
    texts = {"one": [sentence(30, "abcde") for _ in range(4)], "two": [sentence(30, "cdefg") for _ in range(4)]}
    models = learn_languages(spark.createDataFrame([(lang, t) for lang, ts in texts.items() for t in ts], "lang string, text string"))
    words = ["abba", "c", "gag", "decade", "xyz", texts["one"][0].split()[0]]
    characters = len({c for ts in texts.values() for t in ts for c in t if c != " "}) + 1
    wanted = [[*(plain_log_probability(texts[lang], characters, w) for lang in models.langs), len(w) + 1] for w in words]
    assert models.word_scores(words) == pytest.approx(np.array(wanted))


def test_without_labelled_texts_no_language_is_known(spark):
    none = spark.createDataFrame([], "lang string, text string")
    row = identify(spark.createDataFrame([("words",)], "text string"), learn_languages(none)).first()
    assert (row["language"]["lang"], row["language"]["score"]) == ("und", 0.0)


def test_junk_is_scored_below_prose(spark, sentence):
    def junk():
        return " | ".join(sentence(60).split())

    rows = [(1, sentence(60)) for _ in range(60)] + [(0, junk()) for _ in range(30)] + [(None, "x"), (1, None)]
    model = learn_quality(spark.createDataFrame(rows, "label int, text string"))
    tried = [(1, sentence(50)) for _ in range(20)] + [(0, junk()) for _ in range(20)]
    scored = score_quality(spark.createDataFrame(tried, "wanted int, text string"), model).collect()
    assert all((r["quality_score"] >= 0.5) == (r["wanted"] == 1) for r in scored)
    empty = score_quality(spark.createDataFrame([(None,), ("",), ("? " * 9000,)], "text string"), model).collect()
    assert all(0 <= r["quality_score"] <= 1 for r in empty)


def test_no_labels_give_an_even_score(spark):
    assert learn_quality(spark.createDataFrame([], "label int, text string")) is None
    assert score_quality(spark.createDataFrame([("a",)], "text string"), None).first()["quality_score"] == 0.5
