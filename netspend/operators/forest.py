"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

MLlib has no isolation forest, so it is built from DataFrame operations:

* **Sampling.** Every training row gets a seeded hash. The ``trees * m`` rows
  with the smallest hashes form a pool (``orderBy().limit()``: a per-task
  top-k and a bounded merge), so the pool is a uniform sample whose size does
  not grow with the input. Each tree draws its ``m`` rows from the pool.
* **Growing.** ``mapInPandas`` over the tree numbers grows the trees in
  parallel, each from its ``m <= 256`` rows, to depth ``ceil(log2 m)``.
  The model has at most ``trees * (2m - 1)`` nodes whatever the input size.
* **Scoring.** ``mapInPandas`` with the broadcast node arrays walks the rows
  of an Arrow batch through every tree at once with NumPy; no shuffle.
* **Calibration.** The offset is the exact ``contamination`` quantile of the
  training scores (:func:`netspend.operators.quantiles.exact_quantiles`).

The raw score is ``-2 ** (-mean path length / c(m))`` (lower is more
anomalous); ``anomaly_score`` is raw score minus offset.
"""

from __future__ import annotations

import sys
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netspend.operators.quantiles import exact_quantiles

# Functions of this module run inside Python workers; pickling them by value
# means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649
MAX_SAMPLE = 256

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()), T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.IntegerType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()), T.StructField("right", T.IntegerType()),
    T.StructField("size", T.IntegerType()), T.StructField("depth", T.IntegerType()),
])


#: Feature values that are laid out at once.
DENSE_VALUES = 4_000_000


def dense_rows(rows: pd.DataFrame, n_features: int) -> np.ndarray:
    """A matrix of the features held by position in ``f_numbers`` and ``f_ones``; NULLs are NaN."""
    x = np.zeros((len(rows), n_features))
    numbers = np.array(rows["f_numbers"].tolist(), dtype=float).reshape(len(rows), -1)
    x[:, :numbers.shape[1]] = numbers
    ones = rows["f_ones"].tolist()
    x[np.repeat(np.arange(len(rows)), [len(o) for o in ones]), np.concatenate([np.zeros(0, int), *ones]).astype(int)] = 1.0
    return x


def average_path_length(k: int | np.ndarray):
    """c(k): expected path length of an unsuccessful search in a BST of k points."""
    k = np.asarray(k, dtype=float)
    out = np.zeros_like(k)
    out = np.where(k == 2, 1.0, out)
    big = k > 2
    out = np.where(big, 2.0 * (np.log(np.where(big, k - 1, 1)) + EULER_GAMMA) - 2.0 * (k - 1) / np.where(big, k, 1), out)
    return out


def grow_tree(x: np.ndarray, max_depth: int, rng: np.random.Generator) -> list[tuple]:
    """Nodes (node_id, feature, threshold, left, right, size, depth) of one tree."""
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, len(idx), depth])
        if depth >= max_depth or len(idx) <= 1:
            return node_id
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if len(usable) == 0:
            return node_id
        f = int(usable[rng.integers(len(usable))])
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < thr
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[node_id][1:5] = [f, thr, left, right]
        return node_id

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


def _feature_set(matrix: DataFrame) -> str | None:
    return matrix.schema["f_ones"].metadata.get("feature_set")


@dataclass
class IsolationForest:
    """A fitted forest: ordered features, node table and parameters."""

    features: list[str]
    nodes: pd.DataFrame
    n_estimators: int
    sample_size: int
    max_depth: int
    seed: int
    contamination: float
    offset: float | None = None
    training_rows: int = 0
    feature_set: str | None = None

    # -- fitting ---------------------------------------------------------
    @classmethod
    def fit(cls, matrix: DataFrame, features: list[str], n_estimators: int = 100, contamination: float = 0.01,
            seed: int = 42) -> "IsolationForest":
        """Grow a forest on the features of ``matrix`` (``f_numbers``, ``f_ones``), whose names by
        position are ``features``. Rows with a NULL feature are not used."""
        train = matrix.where(F.forall("f_numbers", lambda v: v.isNotNull()))
        n = train.count()
        if n < 2:
            raise ValueError(f"an isolation forest needs at least two training rows, got {n}")
        m = min(MAX_SAMPLE, n)
        depth = math.ceil(math.log2(m))
        # Hashing whole rows, keys included, draws rows of equal features independently.
        hashed = train.withColumn("_h", F.xxhash64(F.lit(seed), *train.columns)).select("_h", "f_numbers", "f_ones")
        # The pool: a uniform sample of at most trees * m rows, whatever n is.
        pool = hashed.orderBy("_h", "f_numbers", "f_ones").limit(n_estimators * m).drop("_h").toPandas()
        shared = matrix.sparkSession.sparkContext.broadcast(pool)
        n_features = len(features)

        def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sampled = shared.value
            for batch in batches:
                for tree_id in batch["id"].tolist():
                    rng = np.random.default_rng([seed, int(tree_id)])
                    pick = np.sort(rng.choice(len(sampled), size=m, replace=False))
                    rows = grow_tree(dense_rows(sampled.iloc[pick], n_features), depth, rng)
                    out = pd.DataFrame(rows, columns=["node_id", "feature", "threshold", "left", "right", "size",
                                                      "depth"])
                    out.insert(0, "tree_id", int(tree_id))
                    yield out

        spark = matrix.sparkSession
        trees = spark.range(n_estimators).repartition(min(n_estimators, spark.sparkContext.defaultParallelism))
        nodes = trees.mapInPandas(grow, NODE_SCHEMA).toPandas()
        nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
        return cls(list(features), nodes, n_estimators, m, depth, seed, contamination, None, n, _feature_set(matrix))

    def calibrate(self, matrix: DataFrame) -> DataFrame:
        """Set ``offset`` to the ``contamination`` quantile of the raw training
        scores; returns the scored training rows (stored once, since the
        quantile and later counts read them several times)."""
        scored = self.raw_scores(matrix.select("f_numbers", "f_ones")).checkpoint(eager=True)
        self.calibrate_from(scored)
        return scored

    def calibrate_from(self, raw_scored: DataFrame) -> None:
        """Set ``offset`` from already computed ``raw_score`` values (NULL
        scores, rows with a NULL feature, are not training rows)."""
        _, q = exact_quantiles(raw_scored.select(F.col("raw_score").alias("v")), [self.contamination])
        self.offset = q[self.contamination]

    def label(self, raw_scored: DataFrame) -> DataFrame:
        """Replace ``raw_score`` by ``anomaly_score`` and ``is_anomaly``."""
        return (raw_scored.withColumn("anomaly_score", F.col("raw_score") - F.lit(self.offset)).drop("raw_score")
                .withColumn("is_anomaly", F.coalesce((F.col("anomaly_score") < 0).cast("int"), F.lit(0))))

    # -- scoring ---------------------------------------------------------
    def _arrays(self) -> list[tuple]:
        trees = []
        for _, t in self.nodes.groupby("tree_id", sort=True):
            t = t.sort_values("node_id")
            leaf_len = t["depth"].to_numpy(float) + average_path_length(t["size"].to_numpy())
            trees.append((t["feature"].to_numpy(np.int64), t["threshold"].to_numpy(float),
                          t["left"].to_numpy(np.int64), t["right"].to_numpy(np.int64), leaf_len))
        return trees

    def _broadcast(self, spark: SparkSession):
        """The node arrays, broadcast once per forest and session (a stream
        scoring every hour reuses the same broadcast)."""
        cached = getattr(self, "_model_broadcast", None)
        if cached is not None and cached[0] is spark.sparkContext:
            return cached[1]
        value = (self._arrays(), len(self.features), float(average_path_length(self.sample_size)), self.max_depth)
        bc = spark.sparkContext.broadcast(value)
        self._model_broadcast = (spark.sparkContext, bc)
        return bc

    def raw_scores(self, df: DataFrame) -> DataFrame:
        """``df`` plus ``raw_score`` (NULL when a feature is NULL)."""
        model = self._broadcast(df.sparkSession)

        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            trees, n_features, norm, depth = model.value
            at_once = max(1, DENSE_VALUES // n_features)
            for pdf in (batch.iloc[i:i + at_once] for batch in batches for i in range(0, len(batch), at_once)):
                x = dense_rows(pdf, n_features)
                ok = ~np.isnan(x).any(axis=1)
                xs = np.where(np.isnan(x), 0.0, x)
                rows = np.arange(len(xs))
                total = np.zeros(len(xs))
                for feat, thr, left, right, leaf_len in trees:
                    node = np.zeros(len(xs), dtype=np.int64)
                    for _ in range(depth + 1):
                        f = feat[node]
                        leaf = f < 0
                        if leaf.all():
                            break
                        go_left = xs[rows, np.where(leaf, 0, f)] < thr[node]
                        node = np.where(leaf, node, np.where(go_left, left[node], right[node]))
                    total += leaf_len[node]
                raw = -np.power(2.0, -(total / len(trees)) / norm)
                yield pdf.assign(raw_score=np.where(ok, raw, np.nan))

        schema = T.StructType(list(df.schema.fields) + [T.StructField("raw_score", T.DoubleType())])
        return df.mapInPandas(score, schema)

    def score(self, matrix: DataFrame) -> DataFrame:
        """``matrix`` plus ``anomaly_score`` (raw minus offset) and ``is_anomaly``
        (1 when below 0; NULL scores are not anomalies)."""
        if self.offset is None:
            raise ValueError("the forest is not calibrated")
        if _feature_set(matrix) != self.feature_set:
            raise ValueError("the features do not match the model's feature list")
        return self.label(self.raw_scores(matrix))

    # -- storage ---------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.nodes, NODE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/nodes")
        params = [(json.dumps(self.features), self.n_estimators, self.sample_size, self.max_depth, self.seed,
                   self.contamination, self.offset, self.training_rows, self.feature_set)]
        spark.createDataFrame(params, "features string, n_estimators int, sample_size int, max_depth int, seed long, "
                                      "contamination double, offset double, training_rows long, feature_set string") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/params")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForest":
        p = spark.read.parquet(f"{path}/params").first()
        nodes = spark.read.parquet(f"{path}/nodes").toPandas().sort_values(["tree_id", "node_id"])
        return cls(json.loads(p["features"]), nodes.reset_index(drop=True), p["n_estimators"], p["sample_size"],
                   p["max_depth"], p["seed"], p["contamination"], p["offset"], p["training_rows"], p["feature_set"])

    def summary(self, spark: SparkSession, flagged_rows: int) -> DataFrame:
        row = [("success", len(self.features), self.n_estimators, self.training_rows, self.offset, flagged_rows)]
        return spark.createDataFrame(row, "training_status string, num_features int, num_trees int, "
                                          "training_rows long, offset double, flagged_rows long")
