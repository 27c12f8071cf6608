"""Connected components of graphs held in DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``a, b`` (long): the smallest node it can reach.

    Alternates two steps, each a grouped minimum and a join: nodes link their
    larger neighbours, then their smaller ones, to the smallest neighbour. Every
    round is stored, and the number of rounds grows with the logarithm of the
    graph's size. Nothing but two sums per round reaches the caller.
    """
    pairs = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(small.unionByName(lowest.withColumnRenamed("low", "b")).distinct())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (pairs.withColumnsRenamed({"a": "node", "b": "component"})
            .unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def spread_labels(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column of a link matrix can reach within it."""
    top = np.iinfo(np.int64).max
    while True:
        reached = np.minimum(columns, np.where(linked, rows[:, None], top).min(axis=0, initial=top))
        after = np.minimum(rows, np.where(linked, reached, top).min(axis=1, initial=top))
        if (after == rows).all() and (reached == columns).all():
            return rows, columns
        rows, columns = after, reached


def spread_links(row: np.ndarray, column: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``spread_labels``, from the places of the links alone."""
    while True:
        reached, after = columns.copy(), rows.copy()
        np.minimum.at(reached, column, rows[row])
        np.minimum.at(after, row, reached[column])
        if (after == rows).all() and (reached == columns).all():
            return rows, columns
        rows, columns = after, reached
