"""From scored daily costs to anomaly events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netspend.functions.parsing import day_start
from netspend.sources.schemas import DAILY_COST_COLUMNS, DAILY_COST_KEYS

EVENT_COLUMNS = ["anomaly_id", "anomaly_type", "resource_id", "cost_impact", "anomaly_score", "event_time", "details"]


def anomaly_id(keys: list[str] = DAILY_COST_KEYS) -> F.Column:
    """A stable id from the row's key columns (NULLs included), distinct per key."""
    return F.concat(F.lit("anm-"), F.substring(F.sha2(F.to_json(F.struct(*[F.col(k) for k in keys]),
                                                                 {"ignoreNullFields": "false"}), 256), 1, 24))


def to_anomaly_events(scored: DataFrame, run_time: dt.datetime, anomaly_type: str = "EgressCostSpike") -> DataFrame:
    """One event per flagged row: type, resource ('unknown' if NULL), cost
    impact (0 if NULL), score, time (midnight UTC of the usage date, else the
    run time) and the row's daily-cost columns as ``details``."""
    flagged = filter_anomalies(scored)
    when = F.coalesce(day_start("usage_date"), F.lit(run_time).cast("timestamp"))
    return flagged.select(
        anomaly_id().alias("anomaly_id"), F.lit(anomaly_type).alias("anomaly_type"),
        F.coalesce("resource_id", F.lit("unknown")).alias("resource_id"),
        F.coalesce("daily_egress_cost_usd", F.lit(0.0)).alias("cost_impact"), "anomaly_score",
        when.alias("event_time"), F.struct(*[F.col(c) for c in DAILY_COST_COLUMNS]).alias("details"))


def detection_summary(scored: DataFrame) -> DataFrame:
    """Rows scored, anomalies found and their rate, as one row."""
    return scored.agg(F.count(F.lit(1)).alias("rows_scored"),
                      F.count(F.when(F.col("is_anomaly") == 1, 1)).alias("anomalies_found")) \
        .withColumn("anomaly_rate", F.when(F.col("rows_scored") > 0,
                                           F.col("anomalies_found") / F.col("rows_scored")))


def anomaly_rates(scored: DataFrame, contamination: float) -> DataFrame:
    """Rows scored and anomalies found per date, their rate, and its drift from ``contamination``."""
    rate = F.col("anomalies_found") / F.col("rows_scored")
    return scored.groupBy("usage_date").agg(
        F.count(F.lit(1)).alias("rows_scored"), F.count(F.when(F.col("is_anomaly") == 1, 1)).alias("anomalies_found")).select(
        "*", rate.alias("anomaly_rate"), (rate - contamination).alias("rate_drift"))


def filter_anomalies(scored: DataFrame) -> DataFrame:
    """Rows labelled anomalous (``is_anomaly = 1``)."""
    return scored.filter(F.col("is_anomaly") == 1)


def detect_anomalies(costs: DataFrame, preprocessor, forest, run_time: dt.datetime) -> DataFrame:
    """The whole detection pass over daily costs: preprocess, score, label,
    keep anomalies and turn them into events."""
    return to_anomaly_events(forest.score(preprocessor.transform(costs)), run_time)
