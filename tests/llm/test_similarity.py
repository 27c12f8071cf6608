"""Similar sets, near vectors and components against brute force."""

import numpy as np
import pytest

from paddock.llm import near_vectors
from paddock.llm.components import connected_components
from paddock.llm.near_vectors import near_duplicates
from paddock.llm.similar_sets import drop_similar, similar_documents


def lowest_reachable(ids, linked):
    """The smallest id each item can reach."""
    low = list(ids)
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            if low[i] != low[j]:
                low[i] = low[j] = min(low[i], low[j])
                changed = True
    return low


def shingles(text, length):
    words = (text or "").lower().split()
    return {tuple(words[i:i + length]) for i in range(max(len(words) - length + 1, 1 if words else 0))}


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(documents, sentence, rng, length, percent):
    texts = ["", None, "one", "One", "one two", "one two"]
    for size in (6, 12, 25, 40, 90, 200):
        base = sentence(size).split()
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = sentence(1)
            texts.append(" ".join(copy) if rng.random() < 0.8 else "  ".join(base))
    sets = [shingles(t, length) for t in texts]
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
              and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    rows = {r["doc_id"]: r for r in similar_documents(documents(texts), length, percent).collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == lowest_reachable(range(len(texts)), linked)
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == list(map(len, sets))


def test_one_document_of_each_class_stays(documents, sentence):
    text, other = sentence(60), sentence(60)
    docs = documents([(1, text), (2, text), (2, text), (3, other), (3, other), (None, text), (4, None), (5, "")])
    assert sorted((r["doc_id"] or 0) for r in drop_similar(docs).collect()) == [0, 1, 3, 4, 5]
    assert drop_similar(docs.limit(0)).collect() == []


@pytest.mark.parametrize("cell", [20, 5000])
def test_near_vectors_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", cell)
    draw = np.random.default_rng(3)
    found = [v for base in draw.normal(size=(12, 8)) for v in base + draw.normal(size=(10, 8)) * draw.choice([0, 0.2, 0.5], (10, 1))]
    vectors = [v.tolist() for v in found] + [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    unit = np.array(found) / np.linalg.norm(found, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    linked = [(i, j) for i, j in zip(*np.nonzero(near), strict=True) if i != j]
    got = {r["vec_id"]: r for r in near_duplicates(rows, 0.9).collect()}
    assert [got[i]["component_id"] for i in range(len(vectors))] == lowest_reachable(range(len(vectors)), linked)
    assert [got[i]["n_links"] for i in range(len(vectors))] == (near.sum(axis=1) - 1).tolist() + [0] * 5
    assert near_duplicates(rows.limit(0)).collect() == []


def test_few_copies_of_vectors_that_point_everywhere(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 10)
    placed = []
    cells = near_vectors.cells
    monkeypatch.setattr(near_vectors, "cells", lambda *args: placed.append(cells(*args)) or placed[-1])
    vectors = np.random.default_rng(3).normal(size=(2000, 32))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert near_duplicates(rows).count() == 2000
    assert placed[0].count() <= 2000 * 20


@pytest.mark.parametrize("numbers", [1 << 22, 8 * 700])
def test_near_vectors_of_many_chunks_equal_brute_force(spark, monkeypatch, numbers):
    monkeypatch.setattr(near_vectors, "CHUNK_NUMBERS", numbers, raising=False)
    vectors = np.random.default_rng(5).normal(size=(5000, 8))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = dict(near_duplicates(rows).select("vec_id", "n_links").collect())
    assert [got[i] for i in range(5000)] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()


def test_components_of_long_paths(spark):
    path = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7)]
    rows = connected_components(spark.createDataFrame(path, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == dict.fromkeys(range(61), 0) | {100: 100, 101: 100}
