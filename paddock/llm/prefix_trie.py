"""Shared openings of conversations, as one trie of turns.

A node is a distinct sequence of opening turns. Tasks take conversations in the
order of their ids and put them into z-fast tries, which hold only the branching
nodes. A node is filed under one prefix of its turns, at the depth between it and
the node above that most powers of two divide. A fat binary search over those
depths finds where a conversation leaves the trie, in steps that grow with the
logarithm of its length. Full tries are written out with an edge's every turn as a
row, and equal prefixes are merged with Spark.

A node belongs to the smallest id that starts with it. All that lies below is
counted once, by the trie that holds the owner, so sums over subtrees need no walk
through the merged trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import stored

HELD = 300_000  # turns and ids that a task's trie may hold before it is written out
NODE_ROWS = ("part long, at long, above long, width long, depth long, key binary, size long, n long, first long, "
             "grows boolean, ending long, ends string")


class Node:
    """All depths from ``low`` (excluded) to ``high`` of a conversation, without a branch or an end between them."""

    __slots__ = ("keys", "sizes", "low", "high", "children", "ends")

    def __init__(self, keys: list[bytes], sizes: list[int], low: int, high: int):
        self.keys, self.sizes, self.low, self.high = keys, sizes, low, high
        self.children: dict[bytes, Node] = {}
        self.ends: list[int] = []

    def handle(self) -> bytes:
        return self.keys[fattest(self.low, self.high)]


def fattest(low: int, high: int) -> int:
    """The number in ``(low, high]`` that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Trie:
    """A z-fast trie of conversations given as the digests of all their prefixes."""

    def __init__(self):
        self.root, self.handles, self.held = Node([b""], [0], -1, 0), {}, 0

    def deepest(self, keys: list[bytes]) -> Node:
        """The deepest node whose turns all open the conversation."""
        found, low, high = self.root, 0, len(keys) - 1
        while low < high:
            middle = fattest(low, high)
            node = self.handles.get(keys[middle])
            if node is None:
                high = middle - 1
            elif node.high < len(keys) and node.keys[node.high] == keys[node.high]:
                found, low = node, node.high
            else:
                high = node.low  # the conversation leaves the trie on the edge to this node
        return found

    def insert(self, keys: list[bytes], sizes: list[int], ids: list[int]) -> None:
        self.held += len(ids)
        above, length = self.deepest(keys), len(keys) - 1
        below = above.children.get(keys[above.high + 1]) if above.high < length else None
        if below:
            low, high = above.high + 1, min(length, below.high)
            while low < high:  # the last depth at which both are equal
                middle = (low + high + 1) // 2
                low, high = (middle, high) if below.keys[middle] == keys[middle] else (low, middle - 1)
            above = self.split(above, below, low)
        if above.high < length:
            leaf = Node(keys, sizes, above.high, length)
            above.children[keys[above.high + 1]] = self.handles[leaf.handle()] = leaf
            self.held += length - above.high
            above = leaf
        above.ends += ids

    def split(self, above: Node, below: Node, depth: int) -> Node:
        """Put a node at ``depth`` on the edge between two nodes."""
        del self.handles[below.handle()]
        node = Node(below.keys, below.sizes, above.high, depth)
        above.children[node.keys[node.low + 1]] = node
        node.children[node.keys[depth + 1]], below.low = below, depth
        self.handles[node.handle()], self.handles[below.handle()] = node, below
        return node

    def rows(self, part: int) -> Iterator[tuple]:
        """One row per prefix, as ``NODE_ROWS`` names them; those below a prefix follow it directly."""
        order, waiting = [], [self.root]
        while waiting:
            order.append(waiting.pop())
            waiting += order[-1].children.values()
        counted = {}
        for node in reversed(order):
            below = [counted[id(c)] for c in node.children.values()]
            counted[id(node)] = (sum(b[0] for b in below) + len(node.ends), min([b[1] for b in below] + node.ends[:1]),
                                 sum(b[2] for b in below) + node.high - node.low)
        at, places = 0, {id(self.root): -1}
        for node in order:
            n, first, width = counted[id(node)]
            above = places[id(node)]
            for depth in range(node.low + 1, node.high + 1):
                last = depth == node.high
                ends = node.ends if last else []
                yield (part, at, above, width - (depth - node.low - 1), depth, node.keys[depth], node.sizes[depth], n, first,
                       not last or bool(node.children), ends[0] if ends else None, ",".join(map(str, ends)) if ends else None)
                above, at = at, at + 1
            places.update((id(c), above) for c in node.children.values())


def local_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tries of conversations that come in order of their ids, turn by turn."""
    names = [column.split()[0] for column in NODE_ROWS.split(", ")]
    types = [{"binary": pa.binary(), "string": pa.string(), "boolean": pa.bool_()}.get(c.split()[1], pa.int64())
             for c in NODE_ROWS.split(", ")]
    trie, part = Trie(), TaskContext.get().partitionId() << 32

    def written() -> Iterator[pa.RecordBatch]:
        rows = list(trie.rows(part))
        for i in range(0, len(rows), 20_000):
            columns = zip(*rows[i:i + 20_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    turns = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "size")), strict=True))
    waiting: dict[bytes, tuple] = {}  # equal conversations are inserted once
    turns_waiting = 0
    for conv_id, own in groupby(turns, lambda row: row[0]):
        keys, sizes = [b""], [0]
        for _, digest, size in own:
            if digest is not None:
                keys.append(blake2b(keys[-1] + digest, digest_size=16).digest())
                sizes.append(size)
        waiting.setdefault(keys[-1], (keys, sizes, []))[2].append(conv_id)
        turns_waiting += len(keys)
        if turns_waiting > HELD // 10:
            for conversation in waiting.values():
                trie.insert(*conversation)
            waiting, turns_waiting = {}, 0
            if trie.held > HELD:
                yield from written()
                trie, part = Trie(), part + 1
    for conversation in waiting.values():
        trie.insert(*conversation)
    if trie.held:
        yield from written()


def subtree_sums(rows: pa.Table) -> pa.Table:
    """What one trie adds to each of its prefixes; only prefixes whose owner it holds count."""
    rows = rows.sort_by("at")
    at, above, width, size, n, first, owner = (
        rows[c].to_numpy() for c in ("at", "above", "width", "size", "n_convs", "first", "conv_id"))
    owned = first == owner
    leaf = owned & ~rows["branches"].to_numpy(zero_copy_only=False)

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[at + width] - sums[at]

    children = np.bincount(above[owned & (above >= 0)], minlength=len(at))
    return pa.table({
        "key": rows["key"], "conv_id": owner, "depth": rows["depth"],
        "parent_conv_id": pa.array(owner[above], mask=~owned | (above < 0)), "n_convs": n, "n_children": children,
        "n_leaves": below(leaf.astype(np.int64)), "saved": below(np.where(owned, (n - 1) * size, 0))})


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined id lists of each key; lists come in order, and only one is held at a time."""
    lists = (row for batch in batches for row in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist(), strict=True))
    for key, own in groupby(lists, lambda row: row[0]):
        digest = sha256(next(own)[1].encode())
        for _, ends in own:
            digest.update(b"," + ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``conv_id, turn, role, text``.

    Returns one row per node, from the textless root (depth 0):

    * ``conv_id, depth``: the smallest conversation that starts with these turns, and
      their number; together they name the node
    * ``parent_conv_id``: the same of the node one turn shorter, null for the root
    * ``n_convs, n_children, n_leaves``: conversations that start so, next turns, and
      nodes from here on that nothing follows
    * ``saved_tokens``: bytes of text that need not be stored or computed again from here
      on, as conversations share them
    * ``ends_sha256``: digest of the ids, in order and joined by commas, that end here

    Turns go by ``turn``, null first, ties in a fixed order. A null role or text is
    empty; repeated rows are repeated turns; rows without ``conv_id`` are left out.
    The ids in ``conversations`` count even if they have no turns. Without any
    conversation there is no node.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"),
                        F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), True)
    ordered = (rows.where("conv_id IS NOT NULL").repartitionByRange("conv_id")
               .sortWithinPartitions("conv_id", "turn", "digest").select("conv_id", "digest", "size"))
    nodes = stored(ordered.mapInArrow(local_tries, NODE_ROWS))
    merged = nodes.groupBy("key").agg(F.min("first").alias("conv_id"), F.sum("n").alias("n_convs"),
                                      F.max("grows").alias("branches"))
    sums = nodes.drop("n", "grows", "ending", "ends").join(merged, "key").groupBy("part").applyInArrow(
        subtree_sums, "key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
                      "n_leaves long, saved long")
    ends = (nodes.where("ends IS NOT NULL").select("key", "ending", "ends").repartition("key")
            .sortWithinPartitions("key", "ending").select("key", "ends").mapInArrow(digest_ends, "key binary, ends_sha256 string"))
    return (sums.unionByName(ends, True).groupBy("key").agg(
        F.max("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_conv_id").alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
        F.coalesce(F.max("ends_sha256"), F.lit(sha256(b"").hexdigest())).alias("ends_sha256")).drop("key"))
