"""Near-duplicate embeddings by an exact metric range join.

Vectors that point the same way are first merged. A bounded sample of vectors
serves as pivots, and each vector lives in the cell of its nearest pivot. By
the triangle inequality of angles, a vector can have a neighbour in another
cell only if that cell's pivot is at most twice the joining angle farther than
its own; it is copied there. Cells are then joined independently. Where vectors
point everywhere, nearly all cells are within reach, so there are no more cells
than memory asks for: copies grow with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import connected_components, spread_links
from paddock.llm.storage import stored
from paddock.llm.text import table

CELL_VECTORS = 5000  # at least, on average
CELLS = 32  # more only if a cell's vectors would not fit a task
CHUNK_NUMBERS = 1 << 22  # components of the vectors that a task holds
MOST_PIVOTS = 1024
TILE = 2048
DOUBT = 1e-4  # single-precision products this near the limit are computed again in double


def matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def cells(vectors: DataFrame, pivots: np.ndarray, cosine: float) -> DataFrame:
    """``cell, home, node, copies, embedding``: each vector at home and where neighbours may be.

    Neighbours in two cells could meet in either, so only one of the two takes the
    other's vectors. Copies leave in batches of the size of those that came.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)
    reach = 2 * np.arccos(cosine) + 1e-6

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            found = matrix(batch.column("embedding"))
            found = found / np.linalg.norm(found, axis=1, keepdims=True)
            angle = np.arccos(np.clip(found @ shared.value.T, -1, 1))
            home = angle.argmin(axis=1)
            row, cell = np.nonzero(angle <= angle.min(axis=1)[:, None] + reach)
            sent = receives(cell, home[row])
            row, cell = row[sent], cell[sent]
            for start in range(0, len(row), len(batch)):
                rows, to = row[start:start + len(batch)], cell[start:start + len(batch)]
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to.astype(np.int32)), pa.array(to == home[rows]),
                     *(taken.column(c) for c in ("node", "copies", "embedding"))],
                    ["cell", "home", "node", "copies", "embedding"])

    return vectors.select("node", "copies", "embedding").mapInArrow(
        place, "cell int, home boolean, node long, copies long, embedding array<double>")


def receives(here, there):
    """Whether ``here`` takes the vectors of ``there``: itself, and about half of all others."""
    return (here == there) | ((here < there) ^ ((here + there) % 2 == 1))


def linked_pairs(own: tuple, members: tuple, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of linked vectors of both sides, one tile of products at a time; within one side, each pair once."""
    (_, _, vectors, single), (_, _, other_vectors, other_single) = own, members
    for top in range(0, len(single), TILE):
        for left in range(top if own is members else 0, len(other_single), TILE):
            near = single[top:top + TILE] @ other_single[left:left + TILE].T
            row, column = np.divmod(np.flatnonzero(near >= cosine - DOUBT), near.shape[1])
            linked = near[row, column] >= cosine + DOUBT
            row, column = row + top, column + left
            doubtful = np.flatnonzero(~linked)
            for some in np.array_split(doubtful, len(doubtful) // TILE + 1):
                linked[some] = np.einsum("ij,ij->i", vectors[row[some]], other_vectors[column[some]]) >= cosine
            if own is members:
                linked &= row < column
            if linked.any():
                yield row[linked], column[linked]


def join_cells(placed: DataFrame, cosine: float, most: int) -> DataFrame:
    """``node, low, links``: how many rows a vector links with, and a vector that it is connected with.

    A cell's residents are dealt into chunks of about ``most``. Each chunk meets the
    other members of the cell, which stream past it, so a task holds one chunk and one
    batch. A vector has a row for each tile in which it has links.
    """
    counts = placed.where("home").groupBy("cell").agg(F.ceil(F.count("*") / most).cast("int").alias("n"))
    dealt = placed.join(F.broadcast(counts), "cell").withColumn("own", F.when(
        F.col("home"), F.pmod(F.xxhash64("node"), F.col("n")).cast("int")))
    here, there = F.col("chunk"), F.col("own")
    dealt = dealt.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).where(
        there.isNull() | (here == there) | ((here < there) != ((here + there) % 2 == 1))).select(
        "cell", "chunk", F.coalesce(there != here, F.lit(True)).alias("passing"), "node", "copies", "embedding")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, residents = None, []

        def meet(own: tuple, members: tuple) -> Iterator[pa.RecordBatch]:
            for row, column in linked_pairs(own, members, cosine):
                (rows, row), (columns, column) = (np.unique(x, return_inverse=True) for x in (row, column))
                nodes, copies, others, other_copies = own[0][rows], own[1][rows], members[0][columns], members[1][columns]
                links = np.append(np.bincount(row, other_copies[column]), np.bincount(column, copies[row])).astype(np.int64)
                low, other_low = spread_links(row, column, nodes, others)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(nodes, others)), pa.array(np.append(low, other_low)), pa.array(links)],
                    ["node", "low", "links"])

        def read(batch: pa.RecordBatch) -> tuple:
            vectors = matrix(batch.column("embedding"))
            vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            return (batch.column("node").to_numpy(), batch.column("copies").to_numpy(), vectors, vectors.astype(np.float32))

        for batch in batches:
            if not len(batch):
                continue
            cell, chunk, passing = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "chunk", "passing"))
            edges = np.flatnonzero((np.diff(cell) != 0) | (np.diff(chunk) != 0) | (np.diff(passing.astype(int)) != 0)) + 1
            for start, end in zip([0, *edges], [*edges, len(batch)], strict=True):
                part = read(batch.slice(start, end - start))
                if (cell[start], chunk[start]) != key:
                    key, residents = (cell[start], chunk[start]), []
                for own in residents:
                    yield from meet(own, part)
                if not passing[start]:  # residents come first; each batch of them also meets the earlier ones
                    yield from meet(part, part)
                    residents.append(part)

    return (dealt.repartition("cell", "chunk").sortWithinPartitions("cell", "chunk", "passing")
            .mapInArrow(compare, "node long, low long, links long"))


def near_duplicates(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links and components of ``vec_id, embedding`` under a least cosine similarity.

    Returns for every row ``vec_id, n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether
    the row has that id). Vectors that are null, zero, of another length than
    most, or that hold null or non-finite numbers link with nothing. Repeated
    vectors are rows of their own, and link with each other.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    usable = (F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    sized = rows.withColumn("width", F.when(usable, F.size("embedding")))
    common = sized.where("width IS NOT NULL").groupBy("width").count().orderBy(F.desc("count"), "width").first()
    width = common["width"] if common else -1
    alike = stored(sized.where(F.col("width") == width).groupBy("embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"))
        .withColumn("node", F.monotonically_increasing_id()))
    count = alike.count()
    chunk = max(1, CHUNK_NUMBERS // max(width, 1))
    wanted = min(MOST_PIVOTS, max(1, min(count // CELL_VECTORS, CELLS), 2 * count // chunk))
    pivots = np.array([r[0] for r in alike.orderBy(F.xxhash64("embedding")).select("embedding").limit(wanted).collect()]
                      or [[1.0] * max(width, 1)])
    pivots = pivots / np.linalg.norm(pivots, axis=1, keepdims=True)
    found = stored(join_cells(cells(alike, pivots, cosine), cosine, chunk))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("node != low").select(F.col("node").alias("a"), F.col("low").alias("b")))
    placed = alike.join(links, "node", "left").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    lowest = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    classes = placed.join(lowest, "component").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "component_id")
    return (rows.join(classes, "embedding", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9 or more."""
    return near_duplicates(table(spark, folder, "embeddings"))
