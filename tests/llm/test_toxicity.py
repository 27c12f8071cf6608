"""Disguised words are read as meant, and toxic texts told from others on held-out rows."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from paddock.llm.toxicity import (HIDDEN_COST, LOOKS_COST, LOOKS_LIKE, Restorer, learn_toxicity, letter_codes, letter_counts,
                                  letter_model, restore, score_toxicity)

# Words and disguises made up for the tests.
BAD = ["grumbol", "snarfel", "blicket"]
DISGUISED = ["GRUMB0L", "snarf3l!", "b l i c k e t", "b.l.1.c.k.e.t", "grrrrumbol", "$narfel", "bl1ck3t$$$"]


def model_of(spark, texts):
    return letter_model(letter_counts(spark.createDataFrame([(t,) for t in texts], "text string")))


def test_letter_counts_equal_counting_by_hand(spark):
    counts = letter_counts(spark.createDataFrame([("Ab, éab",), (None,), ("ab",)], "text string"))
    a, b, other = 1, 2, 27
    assert counts[0, 0, 0, a] == 2 and counts[0, 0, a, b] == 2 and counts[0, a, b, 0] == 2
    assert counts[0, other, a, b] == 1 and counts[other, a, b, 0] == 1 and counts.sum() == 10
    assert np.allclose(np.exp(letter_model(counts)).sum(axis=-1), 1)


def test_best_reading_equals_trying_all(spark, sentence):
    scores = model_of(spark, [sentence(300, "abeilost"), *BAD])
    restorer = Restorer(scores)

    def cost(parts):
        total, state = 0.0, (0, 0, 0)
        for letter in "".join(parts) + " ":
            code = int(letter_codes()[ord(letter)])
            if code or any(state):
                total += scores[(*state, code)]
            state = (*state[1:], code) if code else (0, 0, 0)
        return total

    for word in ["l0st", "b1te5", "a-b0", "t00l", "s$e", "1a1"]:
        runs = [(mark, len(list(same))) for mark, same in itertools.groupby(word)]
        options = [[(m * n, 0)] if m.isalpha() else [(" ", 0), ("", HIDDEN_COST)] + [
            (c * k, LOOKS_COST) for c in LOOKS_LIKE.get(m, "") for k in range(1, min(n, 2) + 1)] for m, n in runs]
        best = max(itertools.product(*options), key=lambda way: cost([w[0] for w in way]) - sum(w[1] for w in way))
        assert restorer.decode(word) == " ".join("".join(w[0] for w in best).split()), word


def test_disguised_words_are_restored(spark, sentence):
    scores = model_of(spark, [sentence(2000)] + [" ".join(BAD)] * 50)
    tried = spark.createDataFrame([(w,) for w in DISGUISED] + [(None,), ("",), ("Plain words, 12 - 3!",)], "text string")
    found = [r["restored"] for r in restore(tried.withColumn("restored", F.lit("replaced")), scores).collect()]
    assert found == ["grumbol", "snarfel", "blicket", "blicket", "grumbol", "snarfel", "blicket", "", "", "plain words 12 3"]


def test_toxic_texts_are_told_apart_on_held_out_rows(spark, sentence, rng):
    def text(bad=None):
        words = sentence(80).split()
        return " ".join(words[:40] + [bad] * (bad is not None) + words[40:])

    rows = [(0, text()) for _ in range(120)] + [(1, text(rng.choice(BAD))) for _ in range(60)] + [(None, "x"), (1, None)]
    labelled = spark.createDataFrame(rows, "label int, text string")
    model = learn_toxicity(labelled, labelled)
    assert set(BAD) <= set(model.weights)
    tried = [(0, text()) for _ in range(40)] + [(1, text(bad)) for bad in BAD + DISGUISED] + [(0, None), (0, ""), (0, "? " * 9000)]
    scored = score_toxicity(spark.createDataFrame(tried, "wanted int, text string"), model).collect()
    assert [r for r in scored if (r["toxicity"] >= 0.5) != (r["wanted"] == 1)] == []


def test_without_labels_nothing_is_toxic(spark):
    none = spark.createDataFrame([], "label int, text string")
    assert score_toxicity(spark.createDataFrame([("a",), (None,)], "text string"), learn_toxicity(none, none)).where("toxicity >= 0.5").count() == 0
