"""Why a row was flagged: its score with one input at a time set to the usual value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netspend.operators.features import Preprocessor
from netspend.operators.forest import IsolationForest
from netspend.sources.schemas import DAILY_COST_KEYS

#: Category inputs that contribute equally are listed in this order.
TIE_ORDER = ("service_code", "region", "usage_type", "day_of_week", "month")


def _usual_positions(scored: DataFrame, spans: dict[str, tuple[int, int]]) -> dict[str, int]:
    """The feature position of the most frequent value of each category column, ties to the lower one."""
    column = F.coalesce(*[F.when(F.col("position") < end, c) for c, (_, end) in spans.items()])
    counts = scored.select(F.explode("f_ones").alias("position")).groupBy("position").agg(F.count("*").alias("n"))
    usual = counts.groupBy(column.alias("source_column")).agg(
        F.max_by("position", F.struct("n", -F.col("position"))).alias("position"))
    return {r["source_column"]: r["position"] for r in usual.collect()}


def explain_anomalies(scored: DataFrame, prep: Preprocessor, forest: IsolationForest) -> DataFrame:
    """One row per flagged row of ``scored`` and model input, the largest ``contribution`` first (``rank``).

    ``scored`` holds all scored daily costs with their features. ``usual_score`` is the score with only
    that input at its mean or most frequent value; ``contribution`` is how much that raises the score,
    so it is above 0 for inputs that made the row more anomalous.
    """
    spans, start = {}, len(prep.scaled)
    for column, values in prep.categories:
        spans[column] = (start, start + len(values))
        start += len(values)
    usual = _usual_positions(scored, spans)

    def at_mean(i: int) -> Column:
        return F.transform("f_numbers", lambda v, j: F.when(j == i, 0.0).otherwise(v))

    def at_usual(column: str) -> Column:
        first, end = spans[column]
        others = F.filter("f_ones", lambda p: (p < first) | (p >= end))
        return F.array_append(others, F.lit(usual[column]))

    variants = [(c, at_mean(i), F.col("f_ones")) for i, (c, _, _) in enumerate(prep.scaled)]
    variants += [(c, F.col("f_numbers"), at_usual(c)) for c in TIE_ORDER if c in usual]
    inputs = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(c).alias("source_column"), numbers.alias("numbers"),
                                ones.alias("ones")) for i, (c, numbers, ones) in enumerate(variants)])
    changed = scored.where("is_anomaly = 1").select(
        *DAILY_COST_KEYS, F.col("anomaly_score").alias("actual_score"), F.inline(inputs)).select(
        *DAILY_COST_KEYS, "actual_score", "place", "source_column", F.col("numbers").alias("f_numbers"),
        F.col("ones").alias("f_ones", metadata={"feature_set": prep.feature_set()}))
    contribution = F.col("anomaly_score") - F.col("actual_score")
    order = Window.partitionBy(*DAILY_COST_KEYS).orderBy(F.desc("contribution"), "place")
    return forest.score(changed).withColumn("contribution", contribution).select(
        *DAILY_COST_KEYS, "source_column", F.col("actual_score").alias("anomaly_score"),
        F.col("anomaly_score").alias("usual_score"), "contribution", F.row_number().over(order).alias("rank"))
