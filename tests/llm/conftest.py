import random

import pytest
from pyspark.sql import functions as F


@pytest.fixture()
def rng():
    return random.Random(7)


@pytest.fixture()
def documents(spark):
    """A table of documents from texts; ids count from 0 unless pairs are given."""
    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
            {"node": F.lit("kept out"), "words": F.lit(None).cast("string"), "n": F.lit(1)})
    return make


@pytest.fixture()
def sentence(rng):
    """Random words; the words of one seed differ from those of others."""
    def make(count, letters="abcdefghijklmnop"):
        return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count))
    return make
