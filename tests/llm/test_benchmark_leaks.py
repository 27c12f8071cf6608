"""Leaks against trying every stretch of every text, with texts in any order."""

import re

from paddock.llm.benchmark_leaks import EDIT_PERCENT, LEAST_CHARACTERS, Q, find_leaks


def plain(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower())


def fewest_edits(item, text):
    """Between an item and any stretch of a text, cell by cell."""
    costs = [0] * (len(text) + 1)
    for i, letter in enumerate(item, 1):
        before, costs[0] = costs[0], i
        for j, other in enumerate(text, 1):
            before, costs[j] = costs[j], min(costs[j] + 1, costs[j - 1] + 1, before + (letter != other))
    return min(costs)


def leaks(item, text):
    item, text = plain(item).strip(), plain(text)
    if len(item) < LEAST_CHARACTERS:
        return bool(item) and f" {item} " in f" {text} "
    return fewest_edits(item, text) <= min(len(item) * EDIT_PERCENT // 100, (len(item) - Q) // Q)


def test_leaks_equal_brute_force(spark, documents, sentence, rng):
    items = [sentence(n) for n in (1, 2, 3, 5, 6, 7, 9, 14, 20, 30)] + ["", None, "?!", "(Why?)", "是什么"]
    texts = [None, "", "why", "whys", "Oh - WHY, then?", "他说 是什么 吗", sentence(80)]
    for item in filter(None, items[:10]):
        half = len(item) // 2
        edited = list(item)
        for at in rng.sample(range(len(item)), max(1, len(item) * 4 // 100)):
            edited[at] = rng.choice(["", "x", edited[at] + "y"])
        texts += [f"{sentence(9)} {item[:half]}", f"{item[half:]} {sentence(9)}", item[:half], item[half:],  # must not be joined
                  item, f"{sentence(9)}, {item.upper()}! {sentence(9)}", f"{sentence(5)} {''.join(edited)}", f"x{item} {sentence(3)}"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for _ in range(3):
        found = {(r["doc_id"], r["item_id"]) for r in find_leaks(documents(texts).coalesce(1), bench).collect()}
        assert found == {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if leaks(item, text)}
        rng.shuffle(texts)
