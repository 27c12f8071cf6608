"""Benchmark leaks and repeated passages planted in random texts."""

from paddock.llm.benchmark_leaks import find_leaks


def test_leaks_are_found_with_small_edits(spark, documents, sentence):
    item, other = sentence(40), sentence(40)
    edited = item[:60] + "XY" + item[61:120] + item[122:]
    docs = documents([f"{sentence(50)}. {item}\n{sentence(9)}", item.upper().replace(" ", " - "), edited,
                      item[:len(item) // 2], sentence(500), None, "", f"{other} {item}"])
    bench = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "too short"), (11, "")], "item_id long, text string")
    rows = find_leaks(docs, bench).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in rows) == [(0, 7), (1, 7), (2, 7), (7, 7), (7, 8)]
    first = next(r for r in rows if r["doc_id"] == 0)
    assert docs.where("doc_id = 0").first()["text"][first["start"]:first["end"]] == item
    assert find_leaks(docs, bench.limit(0)).collect() == find_leaks(docs.limit(0), bench).collect() == []
