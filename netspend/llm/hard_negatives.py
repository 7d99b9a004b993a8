"""Hard negatives for contrastive training, by threshold joins of vectors.

For each anchor, the most similar rows of its label are its positives. Its hard
negatives are rows of other labels that come close to a positive, yet not too close.

Both are joins of all pairs above a threshold. Rows are indexed by dimension, but for
the leading ones: those whose norm is too small to lift a row to the threshold by
themselves. Scores build up over the index, and the norms of what remains tell which
pairs can't reach the threshold any more. It starts high and is lowered for the
anchors that have found too few rows, down to the bound below which none counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netspend.llm.common import runs, stored

#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
#: How far the threshold has come down from the upper to the lower bound in each round.
LOWERED = (0.1, 0.2, 0.35, 1.0)
#: Rows and anchors that one task compares, and anchors compared at once.
TASK_ROWS, TASK_ANCHORS, ANCHORS = 20_000, 2000, 32
#: Dimensions whose norms are looked at together.
BLOCK = 8


def pairs_above(anchors: np.ndarray, limits: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """All (anchor, row, inner product) that reach the anchor's limit, for some anchors at a time."""
    cuts = np.arange(0, rows.shape[1], BLOCK)

    def norms_before(x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.cumsum(np.add.reduceat(x * x, cuts, axis=1), axis=1) - np.add.reduceat(x * x, cuts, axis=1))

    row_norms, anchor_norms = norms_before(rows), norms_before(anchors)
    # blocks that are not indexed: no anchor reaches its limit by these alone
    left_out = np.maximum((row_norms * anchor_norms.max(axis=0) < limits.min() - 1).sum(axis=1) - 1, 0)
    order = np.argsort(left_out, kind="stable")
    rows, row_norms, left_out = rows[order], row_norms[order], left_out[order]
    half = len(cuts) // 2
    for start in range(0, len(anchors), ANCHORS):
        own, own_norms = anchors[start:start + ANCHORS], anchor_norms[start:start + ANCHORS]
        scores = np.zeros((len(own), len(rows)))
        for b in range(len(cuts) - 1, half - 1, -1):
            indexed = np.searchsorted(left_out, b, side="right")
            part = slice(cuts[b], cuts[b] + BLOCK)
            scores[:, :indexed] += own[:, part] @ rows[:indexed, part].T
        rest = np.maximum(left_out, half)
        a, r = np.nonzero(scores + own_norms[:, rest] * row_norms[np.arange(len(rows)), rest]
                          >= limits[start:start + ANCHORS, None] - 1)
        found = scores[a, r]
        for b in range(half - 1, -1, -1):
            part = slice(cuts[b], cuts[b] + BLOCK)
            indexed = np.flatnonzero(left_out[r] <= b)
            found[indexed] += np.einsum("ij,ij->i", own[a[indexed], part], rows[r[indexed], part])
            rest = np.maximum(left_out[r], b)
            on = found + own_norms[a, rest] * row_norms[r, rest] >= limits[start + a] - 1
            a, r, found = a[on], r[on], found[on]
        for b in range(left_out.max(initial=0)):
            part = slice(cuts[b], cuts[b] + BLOCK)
            missing = np.flatnonzero(left_out[r] > b)
            found[missing] += np.einsum("ij,ij->i", own[a[missing], part], rows[r[missing], part])
        on = found >= limits[start + a]
        yield start + a[on], order[r[on]], found[on]


def _whole_numbers(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, the scaled ``vector`` as bytes and its ``norm``, of the rows that take part."""
    size = rows.agg(F.max(F.size("embedding"))).first()[0] or 0

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.zeros((batch.num_rows, max(size, 1)))
            for i, v in enumerate(batch.column(2).to_pylist()):
                values[i, :len(v)] = [np.nan if x is None else x for x in v]
            good = np.isfinite(values).all(axis=1)
            values = np.floor(SCALE * values[good])
            kept = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays(
                [kept.column(0), kept.column(1), pa.array([v.tobytes() for v in values], pa.binary()),
                 pa.array(np.sqrt((values * values).sum(axis=1)))], ["vec_id", "label", "vector", "norm"])

    return rows.where("vec_id is not null and label is not null and embedding is not null").select(
        "vec_id", F.col("label").cast("long"), "embedding").mapInArrow(
        scaled, "vec_id long, label long, vector binary, norm double")


def _best(asks: DataFrame, rows: DataFrame, n: int, same_label: bool) -> DataFrame:
    """For each of ``asks`` (``vec_id``, ``window``, ``label``, ``vector``, ``limit``, ``high``), its n
    highest-scored rows between limit and high, of its own label or of the others: ``found``, ``score``, ``rank``."""
    def parts(df: DataFrame, most: int, name: str) -> DataFrame:
        return df.groupBy("label").agg(F.ceil(F.count("*") / most).alias(name))

    if same_label:
        grid = parts(rows, TASK_ROWS, "row_parts").join(parts(asks, TASK_ANCHORS, "ask_parts"), "label")
        asks, rows, group = asks.join(grid, "label"), rows.join(grid, "label"), F.col("label")
    else:
        sizes = {"row_parts": F.lit(rows.count() // TASK_ROWS + 1), "ask_parts": F.lit(asks.count() // TASK_ANCHORS + 1)}
        asks, rows, group = asks.withColumns(sizes), rows.withColumns(sizes), F.lit(0)

    def spread(df: DataFrame, own: str, other: str, is_ask: bool, *columns: Column) -> DataFrame:
        """Each row once for every part of the other side."""
        mine, others = F.pmod(F.xxhash64("vec_id"), own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        cell = ["mine", "others"] if is_ask else ["others", "mine"]
        return df.select("*", mine.alias("mine"), others.alias("others")).select(
            F.xxhash64(group, *cell).alias("task"), F.lit(is_ask).alias("asks"), "vec_id", "label", "vector", *columns)

    none = F.lit(None)
    both = spread(asks, "ask_parts", "row_parts", True, F.col("window"), F.col("limit"), F.col("high")).unionByName(
        spread(rows, "row_parts", "ask_parts", False, none.cast("long").alias("window"),
               none.cast("double").alias("limit"), none.cast("double").alias("high")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "task"):
            vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(table.num_rows, -1)
            asked, ids, labels = (table[c].to_numpy() for c in ("asks", "vec_id", "label"))
            if asked.all() or not asked.any():
                continue
            mine = table.filter(pa.array(asked))
            limits, high = mine["limit"].to_numpy(), mine["high"].to_numpy()
            for a, r, scores in pairs_above(vectors[asked], limits, vectors[~asked]):
                own, other = ids[asked][a], ids[~asked][r]
                fits = ((labels[asked][a] == labels[~asked][r]) == same_label) & (scores <= high[a]) & (own != other)
                a, other, scores = a[fits], other[fits], scores[fits]
                order = np.lexsort((other, -scores, a))
                a = a[order]
                top = order[np.arange(len(a)) - np.searchsorted(a, a) < n]
                a = np.sort(a)[np.arange(len(a)) - np.searchsorted(a, a) < n]
                yield pa.RecordBatch.from_arrays(
                    [mine["vec_id"].combine_chunks().take(pa.array(a)), mine["window"].combine_chunks().take(pa.array(a)),
                     pa.array(other[top]), pa.array(scores[top].astype(np.int64))], ["vec_id", "window", "found", "score"])

    found = both.repartition("task").sortWithinPartitions("task").mapInArrow(
        search, "vec_id long, window long, found long, score long")
    best = Window.partitionBy("vec_id", "window").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def _filled(asks: DataFrame, rows: DataFrame, n: int, same_label: bool) -> DataFrame:
    """As ``_best`` for asks with bounds ``low`` and ``high``: the limit comes down in
    rounds, each for the windows that have found fewer than n rows so far."""
    results = []
    for lowered in LOWERED:
        limit = F.when(F.lit(lowered == 1), F.col("low")).otherwise(F.col("high") - lowered * (F.col("high") - F.col("low")))
        found = stored(_best(asks.withColumn("limit", limit), rows, n, same_label), "threshold-join")
        full = found.where(F.col("rank") == n).select("vec_id", "window")
        if lowered == 1:
            results.append(found)
            break
        results.append(found.join(full, ["vec_id", "window"], "left_semi"))
        asks = stored(asks.join(full, ["vec_id", "window"], "left_anti"), "open-windows")
        if asks.isEmpty():
            break
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def mine(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 3,
         low: int = 50, high: int = 95) -> DataFrame:
    """For each of ``anchors`` and each of its ``positives`` most similar rows of the same label, the
    ``negatives`` most similar rows of other labels whose score is ``low`` to ``high`` percent of the positive's.

    Both tables have ``vec_id``, ``embedding`` and a whole-number ``label``. Scores are inner products of the
    scaled vectors, exact up to 2^53; ties go to the smaller vec_id. Shorter vectors count as filled up with
    zeros. Rows take no part if they have no vec_id or label or a NULL or non-finite component. Rows that repeat
    a vec_id are never compared with each other. Anchors without positives, and windows without rows, return nothing.
    """
    rows, anchors = stored(_whole_numbers(rows), "whole-vectors"), stored(_whole_numbers(anchors), "anchors")
    longest = rows.agg(F.max("norm")).first()[0] or 0.0
    reach = F.ceil(F.col("norm") * longest) + 1
    own = anchors.select("vec_id", "label", "vector", F.lit(0).cast("long").alias("window"),
                         (-reach).cast("double").alias("low"), reach.cast("double").alias("high")).dropDuplicates(["vec_id"])
    near = stored(_filled(own, rows, positives, True).where("score >= 0").select(
        "vec_id", F.col("found").alias("window"), F.col("score").alias("positive_score")), "positives")
    windows = near.join(anchors.dropDuplicates(["vec_id"]).select("vec_id", "label", "vector"), "vec_id").select(
        "*", F.expr(f"({low} * positive_score + 99) div 100").cast("double").alias("low"),
        F.expr(f"({high} * positive_score) div 100").cast("double").alias("high")).where("low <= high").dropDuplicates(
        ["vec_id", "window"])
    found = _filled(stored(windows, "negative-windows"), rows, negatives, False)
    return found.join(near.distinct(), ["vec_id", "window"]).select(
        F.col("vec_id").alias("anchor_id"), F.col("window").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
