"""The whole corpus pipeline on the smallest tables."""

import os

import corpus_pipeline
import pytest

from paddock.llm.storage import stored


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabularies")
def test_every_stage_takes_effect(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    columns, counts, private = docs.columns, [docs.count()], None
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, sf_mid))
        counts.append(docs.count())
        if name == "private data":
            private = before.join(docs.withColumnRenamed("text", "new"), "doc_id").where("text != new").count()
        if name != "packing":
            assert docs.columns == columns
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0
    assert private > 0
    assert docs.select("doc_id").distinct().count() == counts[4]
    assert docs.where("size(ids) != length or length = 0").count() == 0
