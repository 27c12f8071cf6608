"""Resampling towards a target, against the same rules worked out word by word."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from paddock.llm.target_resampling import resample


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def features_of(text, pairs):
    words = words_of(text)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:]) if pairs]


def expected(docs, target, pairs, percent=10, least=20, buckets=500, seed="s"):
    held = {i: [crc32(f.encode()) % buckets for f in features_of(t, pairs)] for i, t in docs}
    own = Counter(b for found in held.values() for b in found)
    wanted = Counter(crc32(f.encode()) % buckets for t in target for f in features_of(t, pairs))
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + buckets) / ((own[b] + 1) * (wanted.total() + buckets))))
            for b in range(buckets)]
    rows = {}
    for i, found in held.items():
        noise = (int(sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        weight = sum(gain[b] for b in found)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None]
    able = sorted((-rows[i][2], i) for i, t in docs if len(words_of(t)) >= least)
    for at, (_, i) in enumerate(able[:len(able) * percent // 100]):
        rows[i][3] = at + 1
    return rows


@pytest.mark.parametrize("pairs", [False, True])
def test_draw_equals_brute_force(spark, documents, sentence, pairs):
    texts = [sentence(n % 60, "abcd") for n in range(150)] + ["Ünï-cödé, ZÜGE 12!", "", None, sentence(3000, "ab")]
    target = [sentence(40, "abc"), None, "", "ab AB-ab"]
    found = resample(documents(texts), spark.createDataFrame([(t,) for t in target], "text string"),
                     pairs=pairs, buckets=500, seed="s").collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found} == \
        expected(list(enumerate(texts)), target, pairs)


def test_odd_rows(spark, documents, sentence):
    text = sentence(30)
    rows = [(1, text), (1, text), (None, text), (2, sentence(19)), (3, text)]
    target = spark.createDataFrame([(text,)], "text string")
    found = resample(documents(rows), target, percent=100).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert [r["score"] for r in found if r["doc_id"] is None] == [None]
    assert [r["rank"] for r in found if r["doc_id"] == 2] == [None]
    assert resample(documents([]).where(F.lit(False)), target).count() == 0
    assert resample(documents([(1, text)]), target.where("false"), percent=100).first()["rank"] == 1
