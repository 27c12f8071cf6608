"""The merged prefix trie against one built from all prefixes, whatever the size of the tasks' tries."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from paddock.llm import prefix_trie as tries


def expected(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(str(conv_id))
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    return {(ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], saved[node],
             sha256(",".join(ends.get(node, [])).encode()).hexdigest()) for node, ids in members.items()}


@pytest.mark.parametrize("held", [5, 10_000])
def test_nodes_equal_those_of_all_prefixes(spark, rng, monkeypatch, held):
    monkeypatch.setattr(tries, "local_tries", with_limit(held))
    conversations = {c: [(rng.choice("ua"), rng.choice(["", "ä", "bb"])) for _ in range(rng.choice([1, 2, 3, 9]))] for c in range(200)}
    conversations |= {c: conversations[7] for c in range(200, 260)} | {-3: conversations[7][:1] * 70, 300: []}
    rows = [(c, at, role or None, text or None, "extra") for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = tries.prefix_trie(turns.repartition(5), ids).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected(conversations)


def with_limit(held):
    def build(batches):
        tries.HELD = held
        return original(batches)
    original = tries.local_tries
    return build


def test_odd_rows(spark):
    kind = "conv_id long, turn int, role string, text string"
    rows = [(1, 0, "u", "a"), (1, 0, "u", "a"), (None, 0, "u", "a"), (2, None, "u", "a"), (2, 0, None, None)]
    found = {(r["conv_id"], r["depth"]): r["n_convs"] for r in tries.prefix_trie(spark.createDataFrame(rows, kind)).collect()}
    assert found == {(1, 0): 2, (1, 1): 2, (1, 2): 1, (2, 2): 1}
    assert tries.prefix_trie(spark.createDataFrame([], kind)).count() == 0
