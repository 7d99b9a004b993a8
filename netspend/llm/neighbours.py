"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are turned by a random rotation and filed in lists around centres. A
query is compared with the lists nearest to it, a block of columns at a time:
after each block, a hypothesis test on the partial distances abandons the
candidates that are very unlikely to come among the nearest. Those that remain
are ranked by the exact cosine of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netspend.llm.common import runs, stored

#: Vectors that rotation and centres are fitted to.
SAMPLE = 20_000
#: A list is expected to hold this many vectors, up to the most lists.
LIST_ROWS, MOST_LISTS = 500, 1024
#: Share of the nearest neighbours within the sample that the lists probed must hold.
RECALL = 0.97
TRIALS = 300
BLOCK = 16
#: Standard errors by which a partial distance must exceed the limit.
CERTAINTY = 2.5
#: Larger lists, and lists with more queries, are split over tasks.
TASK_ROWS = 20_000


@dataclass
class VectorIndex:
    rotation: np.ndarray
    centres: np.ndarray
    probes: int

    def lists(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The n nearest lists of each vector."""
        near = _unit(vectors) @ self.centres.T
        return np.argsort(-near, axis=1, kind="stable")[:, :n]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(column: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector is finite, not zero and of the given size, and their values."""
    rows, found = [], []
    for i, v in enumerate(column.to_pylist()):
        if v and None not in v and (size is None or len(v) == size):
            rows.append(i)
            found.append(v)
    if size is None and found:
        size = max(map(len, found), key=[len(v) for v in found].count)
        found = [v for v in found if len(v) == size]
        rows = rows[:len(found)]
    values = np.array(found, np.float64).reshape(len(found), size or 0)
    good = np.isfinite(values).all(axis=1) & (values != 0).any(axis=1)
    return np.array(rows, int)[good], values[good]


def fit(vectors: DataFrame) -> VectorIndex | None:
    """An index for ``vectors`` (``vec_id``, ``embedding``) from a bounded
    sample; None if no vector is usable. Vectors of another size than most
    of the sample take no part."""
    sample = vectors.where("embedding is not null").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding")
    _, values = _usable(sample.toArrow()["embedding"].combine_chunks())
    if not len(values):
        return None
    random = np.random.RandomState(5)
    rotation, _ = np.linalg.qr(random.normal(size=(values.shape[1],) * 2))
    points = _unit(values)
    k = int(min(MOST_LISTS, max(1, vectors.count() // LIST_ROWS), len(points)))
    centres = points[random.choice(len(points), k, replace=False)]
    for _ in range(8):
        own = np.argmax(points @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centres)
    near = points[:TRIALS] @ points.T
    np.fill_diagonal(near, -np.inf)
    own = np.argmax(points @ centres.T, axis=1)[np.argsort(-near, axis=1)[:, :5]]
    order = np.argsort(np.argsort(-(points[:TRIALS] @ centres.T), axis=1), axis=1)
    return VectorIndex(rotation, centres, 1 + int(np.quantile(np.take_along_axis(order, own, axis=1), RECALL)))


def _filed(vectors: DataFrame, index: VectorIndex, n: int) -> DataFrame:
    """``list``, ``vec_id`` and the vector as bytes, for the n nearest lists of each."""
    shared = vectors.sparkSession.sparkContext.broadcast(index)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = _usable(batch.column(1), shared.value.rotation.shape[0])
            near = shared.value.lists(values, n) if len(rows) else np.zeros((0, n), int)
            ids = batch.column(0).take(pa.array(np.repeat(rows, near.shape[1])))
            packed = [v.tobytes() for v in values for _ in range(near.shape[1])]
            yield pa.RecordBatch.from_arrays([pa.array(near.ravel(), pa.int32()), ids, pa.array(packed, pa.binary())],
                                             ["list", "vec_id", "vector"])

    return vectors.where("vec_id is not null").select("vec_id", "embedding").mapInArrow(
        filed, "list int, vec_id long, vector binary")


def scan(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rotation: np.ndarray,
         k: int) -> list[tuple[int, int, float]]:
    """(query, vector, cosine) of the nearest k found for each query."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    size = vectors.shape[1]
    blocks = [np.ascontiguousarray((_unit(vectors) @ rotation)[:, a:a + BLOCK]) for a in range(0, size, BLOCK)]
    turned, lengths, found = _unit(queries) @ rotation, np.linalg.norm(vectors, axis=1), []
    for query, own, point in zip(queries, query_ids, turned):
        first = sum(((b[:8 * k] - point[i * BLOCK:i * BLOCK + b.shape[1]]) ** 2).sum(1) for i, b in enumerate(blocks))
        first = np.sort(first[ids[:8 * k] != own])
        limit = first[k - 1] if len(first) >= k else np.inf
        left, partial, seen = np.flatnonzero(ids != own), 0.0, 0
        for block in blocks:
            part = point[seen:seen + block.shape[1]]
            partial = partial + ((block[left] - part) ** 2).sum(1)
            seen += block.shape[1]
            bound = limit * seen / size * (1 + CERTAINTY / np.sqrt(seen)) ** 2 if seen < size else limit
            near = partial <= bound + 1e-9
            left, partial = left[near], partial[near]
        cosine = (vectors[left] * query).sum(1) / (lengths[left] * np.sqrt((query * query).sum()))
        best = np.lexsort((ids[left], -cosine))[:k]
        found += [(int(own), int(ids[left[i]]), float(cosine[i])) for i in best]
    return found


def nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: for each of
    ``queries`` the k rows of ``vectors`` of largest cosine that the scan finds,
    without the query's own id; ties go to the smaller id.

    Both have ``vec_id`` and ``embedding``. Vectors that are NULL, zero, or hold
    NULL or non-finite values take no part, nor do rows without vec_id.
    """
    spark, schema = vectors.sparkSession, "query_id long, vec_id long, score double"
    index = fit(vectors)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    candidates = stored(_filed(vectors, index, 1), "vector-lists")
    asked = stored(_filed(queries, index, index.probes), "probed-lists")
    tasks = candidates.groupBy("list").agg(F.ceil(F.count("*") / TASK_ROWS).alias("parts")).join(
        asked.groupBy("list").agg(F.ceil(F.count("*") / TASK_ROWS).alias("query_parts")), "list")

    def spread(rows: DataFrame, own: str, other: str, kind: bool) -> DataFrame:
        return rows.join(F.broadcast(tasks), "list").select(
            "list", F.pmod(F.xxhash64("vec_id"), own).alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), F.lit(kind).alias("asks"), "vec_id",
            "vector").select(F.xxhash64("list", "parts", "query_parts").alias("task"), "asks", "vec_id", "vector")

    both = spread(candidates, "parts", "query_parts", False).unionByName(spread(asked, "query_parts", "parts", True))
    rotation = spark.sparkContext.broadcast(index.rotation)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "task"):
            asks, ids = table["asks"].to_numpy(), table["vec_id"].to_numpy()
            values = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(len(ids), -1)
            found = scan(values[asks], ids[asks], values[~asks], ids[~asks], rotation.value, k)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["query_id", "vec_id", "score"])

    found = both.repartition("task").sortWithinPartitions("task").mapInArrow(search, schema)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
