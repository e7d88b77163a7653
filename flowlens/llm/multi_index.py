"""Nearest neighbours by inner product with an inverted multi-index.

Vectors are cut in two halves, and each half is quantised with a codebook of
its own, so a few centroids make many cells. A query ranks the centroids of
both halves and visits pairs of them in order of their summed inner product,
taken from a heap, until the visited cells hold a set share of all vectors.
Those vectors are then ranked by the exact inner product. The share is the one
that finds ``RECALL`` of the true neighbours of sampled vectors: small where
vectors form clusters, about half where they have little structure.

Cells are laid out in blocks of bounded size; a cell with more vectors has
several blocks. Queries are grouped in the same way, those of near cells
together, and a block is sent only to the groups that visit it. So no task
holds all of either side. The codebooks are fitted on at most about
``FIT_VECTORS`` vectors; every vector is indexed.

Vectors that are NULL, zero, or hold a NULL or non-finite number take no part,
nor do those whose length is not the table's most common one. An id given
twice counts once, with the smaller vector.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.staging import staged

FIT_VECTORS = 20_000
#: Centroids of each half, at most; fewer for small tables.
CENTROIDS = 64
#: Share of the true neighbours to find, and the vectors that it is measured on.
RECALL = 0.95
PROBES = 256
#: Vectors and queries that meet in one task, and queries scored at once there.
BLOCK = 8192
QUERY_BLOCK = 32_768
SLICE = 1024


@dataclass(frozen=True)
class Index:
    """Two codebooks, the vectors in each cell, and the share of them to visit."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray
    share: float


def codebook(points: np.ndarray, centroids: int, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means, started from points spread over the input."""
    centres = points[np.linspace(0, len(points) - 1, centroids).astype(int)].copy()
    for _ in range(rounds):
        nearest = assign(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=centroids)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def assign(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def visited_cells(near_first: np.ndarray, near_second: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells by summed nearness of their centroids, until they hold ``enough``.

    A pair is reached from its neighbours in either ranking, so the heap holds
    one pair at most for each centroid of the first half.
    """
    one, two = np.argsort(-near_first, kind="stable"), np.argsort(-near_second, kind="stable")
    up, down = near_first[one].tolist(), near_second[two].tolist()
    heap, cells, held = [(-(up[0] + down[0]), 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(one[i]) * len(two) + int(two[j])
        cells.append(cell)
        held += int(sizes[cell])
        if j == 0 and i + 1 < len(up):
            heapq.heappush(heap, (-(up[i + 1] + down[0]), i + 1, 0))
        if j + 1 < len(down):
            heapq.heappush(heap, (-(up[i] + down[j + 1]), i, j + 1))
    return cells


def needed_share(data: np.ndarray, first: np.ndarray, second: np.ndarray, sizes: np.ndarray, k: int) -> float:
    """Share of all vectors to visit, so that ``RECALL`` of the neighbours are found.

    Measured on up to ``PROBES`` rows of ``data`` against all its rows. If these
    are a sample, neighbours in the whole table are nearer and found sooner.
    """
    rows = np.unique(np.linspace(0, len(data) - 1, PROBES).astype(int))
    probes, half = data[rows], first.shape[1]
    scores = probes @ data.T
    scores[np.arange(len(rows)), rows] = -np.inf
    k = min(k, len(data) - 1)
    if k < 1:
        return 1.0
    near = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    cells = assign(data[:, :half], first) * len(second) + assign(data[:, half:], second)
    sums = (probes[:, :half] @ first.T)[:, :, None] + (probes[:, half:] @ second.T)[:, None, :]
    order = np.argsort(-sums.reshape(len(rows), -1), axis=1, kind="stable")
    held = np.empty(order.shape)
    np.put_along_axis(held, order, np.cumsum(sizes[order], axis=1) / sizes.sum(), axis=1)
    return float(np.quantile(np.take_along_axis(held, cells[near], axis=1), RECALL, method="higher"))


def layout(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Each cell's first block and its number of blocks, of ``room`` rows each.

    Small cells share a block with their neighbours; a large one is dealt over several.
    """
    blocks = np.maximum(1, -(-sizes // room))
    block, at, left = np.zeros_like(sizes), 0, room
    for cell, size in enumerate(sizes):
        if size > left:
            at, left = at + 1, room
        block[cell] = at
        if blocks[cell] > 1:
            at, left = at + int(blocks[cell]), room
        else:
            left -= size
    return block, blocks


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Ids and vectors that take part, as ``id`` and ``vector``."""
    sound = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    once = staged(sound.groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    common = once.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return once.where(F.size("vector") == (common["n"] if common else 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _cell_sizes(placed: DataFrame, cells: int) -> np.ndarray:
    sizes = np.zeros(cells, dtype=np.int64)
    for row in placed.groupBy("cell").count().collect():  # at most CENTROIDS squared
        sizes[row["cell"]] = row["count"]
    return sizes


def build(points: DataFrame, k: int = 20) -> tuple[Index, DataFrame]:
    """The index for ``k`` neighbours, and ``points`` with the ``cell`` of each vector."""
    total = points.count()
    share = min(1.0, FIT_VECTORS / max(total, 1))
    sample = points.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).orderBy("id").toPandas()
    if not len(sample):
        sample = points.limit(1).toPandas()
    data = _matrix(sample["vector"])
    half, centroids = data.shape[1] // 2, max(1, min(CENTROIDS, len(data) // 8))
    first, second = codebook(data[:, :half], centroids), codebook(data[:, half:], centroids)

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                rows = _matrix(part["vector"])
                part["cell"] = assign(rows[:, :half], first) * centroids + assign(rows[:, half:], second)
                yield part

    placed = staged(points.mapInPandas(place, "id long, vector array<double>, cell int"), "cells")
    sizes = _cell_sizes(placed, centroids**2)
    return Index(first, second, sizes, needed_share(data, first, second, sizes, k)), placed


def _nearest(queries: pd.DataFrame, entries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest of the entries in cells that it visits."""
    left, right = _matrix(queries["vector"]), _matrix(entries["vector"])
    ids, own = entries["id"].to_numpy(), queries["id"].to_numpy()
    seen = np.unpackbits(np.stack([np.frombuffer(v, dtype=np.uint8) for v in queries["visited"]]), axis=1)
    scores = np.where((seen[:, entries["cell"].to_numpy()] == 1) & (own[:, None] != ids), left @ right.T, -np.inf)
    if len(ids) > k:
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
    else:
        least = np.full((len(own), 1), -np.inf)
    # Keep what may tie with the last place once scored one pair at a time.
    row, column = np.nonzero((scores >= least - 1e-9) & (scores > -np.inf))
    exact = np.einsum("ij,ij->i", left[row], right[column])
    order = np.lexsort((ids[column], -exact, row))
    row, column, exact = row[order], column[order], exact[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    best = place < k
    return pd.DataFrame({"query_id": own[row[best]], "vec_id": ids[column[best]], "score": exact[best]})


def search(vectors: DataFrame, is_query, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of each query, itself left out.

    ``is_query`` maps the id column to a condition. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, ties going to the smaller id.
    """
    points = usable(vectors, key, vector)
    result = "query_id long, vec_id long, score double"
    if points.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index, placed = build(points, k)
    enough = max(math.ceil(index.share * index.sizes.sum()), k + 1)
    half = index.first.shape[1]
    queries = placed.where(is_query(F.col("id")))
    block, blocks = layout(index.sizes, BLOCK)
    part, parts = layout(_cell_sizes(queries, len(index.sizes)), QUERY_BLOCK)
    places = vectors.sparkSession.createDataFrame(
        [(int(c), *(int(of[c]) for of in (block, blocks, part, parts))) for c in np.flatnonzero(index.sizes)],
        "cell int, block int, blocks int, part int, parts int",
    )

    def dealt(rows: DataFrame, first: str, among: str) -> DataFrame:
        """``rows`` with their block or group, of which large cells have several."""
        number = (F.col(first) + F.pmod(F.xxhash64("id"), F.col(among))).cast("int")
        return rows.join(F.broadcast(places), "cell").select("id", "vector", "cell", number.alias(first))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for asking in batches:
            if not len(asking):
                continue
            rows, visited, met = _matrix(asking["vector"]), [], []
            for one, two in zip(rows[:, :half] @ index.first.T, rows[:, half:] @ index.second.T):
                cells = visited_cells(one, two, index.sizes, enough)
                marks = np.zeros(len(index.sizes), dtype=np.uint8)
                marks[cells] = 1
                visited.append(np.packbits(marks).tobytes())
                held = np.array(cells)[index.sizes[cells] > 0]
                large = [np.arange(block[c], block[c] + blocks[c]) for c in held[blocks[held] > 1]]
                met.append(np.unique(np.concatenate([block[held], *large])).astype(np.int32))
            yield asking[["id", "vector", "part"]].assign(visited=visited, block=met)

    visits = dealt(queries, "part", "parts").mapInPandas(visit, "id long, vector array<double>, part int, visited binary, block array<int>")
    asked = staged(visits, "visits").withColumn("block", F.explode("block"))
    meetings = asked.select("block", F.col("part").alias("asking")).distinct()
    entries = dealt(placed, "block", "blocks").join(meetings, "block")

    def compare(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.concat([_nearest(asking.iloc[at : at + SLICE], held, k) for at in range(0, len(asking), SLICE)])

    found = asked.groupBy("block", "part").cogroup(entries.groupBy("block", "asking")).applyInPandas(compare, result)
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
