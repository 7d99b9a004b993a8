"""Feature preprocessing of daily egress costs: scaling and one-hot encoding.

Fitting is two aggregates: exact sums (as decimals) for the mean and
population deviation of the scaled columns, and the distinct values of the
category columns. Only those statistics reach the driver; the fitted
preprocessor is a small table (one row per feature) that is stored apart
from the data and reloaded for scoring. Applying it needs no shuffle and no Python.

A row's features are held by position: ``f_numbers`` has the values of the scaled
features, which come first, and ``f_ones`` the positions of the encoded features that
are 1. So thousands of categories make no wider table, and their names, which
may differ in case only or hold any sign, stay in the preprocessor.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netspend.functions.parsing import exact_sum
from netspend.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from netspend.operators.windows import with_calendar_features

SCALED_COLUMNS = ("daily_egress_cost_usd", "daily_egress_usage_amount")
CATEGORY_COLUMNS = ("service_code", "region", "usage_type", "day_of_week", "month")
INTEGER_CATEGORIES = ("day_of_week", "month")
FEATURE_PREFIX = "f_"
FEATURE_COLUMNS = ("f_numbers", "f_ones")
#: Every category is a feature of the model, whose names are held in memory.
MOST_CATEGORIES = 1_000_000

PREPROCESSOR_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("feature_name", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("source_column", T.StringType()),
    T.StructField("category_value", T.StringType()), T.StructField("mean", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
])


def _value_text(v) -> str:
    return "null" if v is None else str(v)


def _sort_key(v):
    return (v is None, v if v is not None else 0)


@dataclass
class Preprocessor:
    """Fitted scaling statistics and category lists, in feature order."""

    scaled: list[tuple[str, float, float]] = field(default_factory=list)   # (column, mean, scale)
    categories: list[tuple[str, list]] = field(default_factory=list)        # (column, sorted values, NULL last)

    # -- fitting ---------------------------------------------------------
    @classmethod
    def fit(cls, costs: DataFrame) -> "Preprocessor":
        df = with_calendar_features(costs)
        # Pass 1: count and exact sum give the mean; pass 2: the exact sum of
        # squared deviations gives the population deviation.
        first = df.agg(*[agg for c in SCALED_COLUMNS for agg in (
            F.count(c).alias(f"{c}__n"), exact_sum(c).alias(f"{c}__s"))]).first()
        means = {c: (first[f"{c}__s"] / first[f"{c}__n"] if first[f"{c}__n"] else None) for c in SCALED_COLUMNS}
        second = df.agg(*[
            F.sqrt(exact_sum((F.col(c) - F.lit(means[c])) * (F.col(c) - F.lit(means[c]))) / F.count(c)).alias(f"{c}__sd")
            for c in SCALED_COLUMNS if means[c] is not None]).first() if any(
            m is not None for m in means.values()) else None
        scaled = []
        for c in SCALED_COLUMNS:
            if means[c] is None:
                scaled.append((c, None, 1.0))
                continue
            sd = second[f"{c}__sd"]
            scaled.append((c, means[c], sd if sd else 1.0))
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("v")) for i, c in enumerate(CATEGORY_COLUMNS)
        ])).alias("kv")).select("kv.i", "kv.v").distinct()
        found: dict[int, list] = {i: [] for i in range(len(CATEGORY_COLUMNS))}
        values = stacked.limit(MOST_CATEGORIES + 1).collect()
        if len(values) > MOST_CATEGORIES:
            raise ValueError(f"more than {MOST_CATEGORIES} categories: is an identifier among the category columns?")
        for r in values:
            found[r["i"]].append(r["v"])
        categories = []
        for i, c in enumerate(CATEGORY_COLUMNS):
            vals = found[i]
            if c in INTEGER_CATEGORIES:
                vals = [None if v is None else int(v) for v in vals]
            categories.append((c, sorted(vals, key=_sort_key)))
        return cls(scaled, categories)

    # -- description -----------------------------------------------------
    def rows(self) -> list[tuple]:
        out, pos = [], 0
        for c, mean, scale in self.scaled:
            out.append((pos, FEATURE_PREFIX + c, "scaled", c, None, mean, scale))
            pos += 1
        for c, vals in self.categories:
            for v in vals:
                out.append((pos, f"{FEATURE_PREFIX}{c}_{_value_text(v)}", "category", c,
                            None if v is None else str(v), None, None))
                pos += 1
        return out

    def feature_names(self) -> list[str]:
        return [r[1] for r in self.rows()]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), PREPROCESSOR_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["position"])
        scaled = [(r["source_column"], r["mean"], r["scale"]) for r in rows if r["kind"] == "scaled"]
        cats: dict[str, list] = {}
        for r in rows:
            if r["kind"] != "category":
                continue
            v = r["category_value"]
            if v is not None and r["source_column"] in INTEGER_CATEGORIES:
                v = int(v)
            cats.setdefault(r["source_column"], []).append(v)
        return cls(scaled, [(c, cats.get(c, [])) for c in CATEGORY_COLUMNS if c in cats])

    # -- applying --------------------------------------------------------
    def scaled_columns(self) -> list[Column]:
        cols = []
        for c, mean, scale in self.scaled:
            expr = (F.col(c) - F.lit(mean)) / F.lit(scale) if mean is not None else F.lit(None).cast("double")
            cols.append(expr.cast("double").alias(FEATURE_PREFIX + c))
        return cols

    def feature_set(self) -> str:
        """Digest of the feature names in order, by which a model tells its features."""
        return hashlib.sha256(json.dumps(self.feature_names()).encode()).hexdigest()

    def transform(self, costs: DataFrame) -> DataFrame:
        """Input columns plus the features by position (``f_numbers``, ``f_ones``).

        Values not seen in fitting have no position, so all features of their column are 0.
        """
        df, spark, position = with_calendar_features(costs), costs.sparkSession, len(self.scaled)
        for c, vals in self.categories:
            rows = [(None if v is None else str(v), position + i) for i, v in enumerate(vals)]
            position += len(vals)
            side = spark.createDataFrame(rows, f"_value string, _at_{c} int")
            side = F.broadcast(side) if len(rows) <= BROADCAST_MAX_ROWS else side
            df = df.join(side, F.col(c).cast("string").eqNullSafe(F.col("_value")), "left").drop("_value")
        ones = F.array(*[F.col(f"_at_{c}") for c, _ in self.categories]).cast("array<int>")
        return df.select(*costs.columns, F.array(*self.scaled_columns()).alias("f_numbers"), F.array_compact(ones).alias(
            "f_ones", metadata={"feature_set": self.feature_set()}))

    def category_table(self, spark: SparkSession) -> DataFrame:
        return self.to_frame(spark).filter(F.col("kind") == "category").select(
            "source_column", "category_value", "feature_name", "position")

    def one_hot_long(self, spark: SparkSession, costs: DataFrame, keys: list[str]) -> DataFrame:
        """For each row and category column, the encoded column set to 1 (no row
        when the value was not seen in fitting)."""
        df = with_calendar_features(costs)
        pairs = df.select(*keys, F.explode(F.array(*[
            F.struct(F.lit(c).alias("source_column"), F.col(c).cast("string").alias("value"))
            for c in CATEGORY_COLUMNS])).alias("kv")).select(*keys, "kv.source_column", "kv.value")
        cats = broadcast_if_small(self.category_table(spark).withColumnRenamed("source_column", "_src"))
        cond = (pairs["source_column"] == cats["_src"]) & pairs["value"].eqNullSafe(cats["category_value"])
        return pairs.join(cats, cond).select(*keys, "source_column", "feature_name", "position")


def select_numeric(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Only the numeric columns (minus ``exclude``); raises when none is left."""
    cols = [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]
    if not cols:
        raise ValueError("no numeric columns to use")
    return df.select(*cols)


def with_numeric_features(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with its numeric columns (minus ``exclude``) as features by position,
    for a forest over any table."""
    numbers = F.array(*[F.col(c).cast("double") for c in select_numeric(df, exclude).columns])
    return df.withColumns({"f_numbers": numbers, "f_ones": F.array().cast("array<int>")})
