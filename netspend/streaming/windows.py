"""Event-time streaming versions of the hourly flow, daily alarm and daily
detection jobs.

All three aggregate in tumbling windows with a watermark (greatest event time
seen minus a delay) and run in append mode, so a window is emitted once, when
the watermark passes its end, and never changes afterwards. Records behind
the watermark may be dropped; the incremental file jobs are the lossless
path. Sinks are idempotent: the hourly sink is Spark's file sink (exactly
once through its metadata log); the alarm and detection sinks write one
folder per batch id with overwrite, so a replayed batch replaces itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netspend.functions.parsing import exact_sum, parse_number, usage_start, utc_date
from netspend.operators import detection
from netspend.operators.billing import EGRESS_USAGE_TYPES
from netspend.operators.features import Preprocessor
from netspend.operators.flows import accepted_flows
from netspend.functions.network import is_public_ipv4
from netspend.operators.forest import IsolationForest
from netspend.sources.io import read_if_stored
from netspend.sources.schemas import COST_LINES, DAILY_COST_COLUMNS, FLOW_RECORDS
from netspend.streaming.incremental import file_stream, run_available, state_partitions

FLOW_STREAM_KEYS = ["source_ip", "destination_ip", "destination_port", "protocol", "vpc_id", "instance_id",
                    "network_interface_id"]


# ---- hourly flows ----------------------------------------------------------

def hourly_flow_windows(records: DataFrame, delay: str = "3 days") -> DataFrame:
    """Outbound traffic per one-hour UTC window and connection key."""
    timed = records.withColumn("event_time", F.timestamp_seconds("start")).withWatermark("event_time", delay)
    egress = accepted_flows(timed).filter(is_public_ipv4("dstaddr")).select(
        "event_time", F.col("srcaddr").alias("source_ip"), F.col("dstaddr").alias("destination_ip"),
        F.col("dstport").alias("destination_port"), "protocol", "vpc_id", "instance_id",
        F.col("interface_id").alias("network_interface_id"), "bytes", "packets")
    agg = egress.groupBy(F.window("event_time", "1 hour"), *FLOW_STREAM_KEYS).agg(
        F.sum("bytes").alias("total_egress_bytes"), F.sum("packets").alias("total_egress_packets"),
        F.count(F.lit(1)).alias("flow_count"))
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      *FLOW_STREAM_KEYS, "total_egress_bytes", "total_egress_packets", "flow_count")


def run_stream_hourly_flows(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                            delay: str = "3 days", file_glob: str | None = None, processing_time: str | None = None,
                            partitions: int | None = None):
    """Emit closed hourly windows of the flow-record file stream to a Parquet
    sink. ``partitions`` sizes the window state at the query's first start."""
    windows = hourly_flow_windows(file_stream(spark, source_dir, FLOW_RECORDS, file_glob), delay)
    writer = (windows.writeStream.format("parquet").outputMode("append").option("path", target)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    with state_partitions(spark, partitions):
        query = writer.start()
    if processing_time is None:
        query.awaitTermination()
    return query


# ---- daily cost alarm ------------------------------------------------------

def daily_alarm_windows(lines: DataFrame, service: str, usage_type: str, cost_column: str, delay: str) -> DataFrame:
    """Per one-day UTC window: the summed cost of one service and usage type."""
    rows = (lines.withColumn("event_time", usage_start("line_item_usage_start_date"))
            .filter(F.col("event_time").isNotNull())
            .withWatermark("event_time", delay)
            .filter((F.col("product_servicecode") == service) & (F.col("line_item_usage_type") == usage_type))
            .select("event_time", parse_number(cost_column).alias("cost")))
    agg = rows.groupBy(F.window("event_time", "1 day")).agg(exact_sum("cost").alias("cost"))
    return agg.select(utc_date(F.col("window.start")).alias("usage_date"),
                      F.coalesce("cost", F.lit(0.0)).alias("daily_cost"))


def run_stream_cost_alarm(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                          service: str = "AmazonEC2", usage_type: str = "DataTransfer-Out-Bytes",
                          cost_column: str = "line_item_blended_cost", threshold: float = 100.0,
                          delay: str = "30 days", file_glob: str | None = None, processing_time: str | None = None,
                          partitions: int | None = None):
    """Evaluate the alarm on each day the watermark closes, compare with the
    stored state of the previous closed day, and store state and changes
    under ``root`` once per batch id."""
    days = daily_alarm_windows(file_stream(spark, source_dir, COST_LINES, file_glob), service, usage_type,
                               cost_column, delay)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        batch = batch.persist()
        state = batch.withColumn("state", F.when(F.col("daily_cost") > F.lit(threshold), "ALARM").otherwise("OK"))
        stored = read_if_stored(spark_, f"{root}/state")
        seq = state.withColumn("_new", F.lit(True))
        if stored is not None:
            last = (stored.filter(F.col("batch_id") < batch_id).orderBy(F.col("usage_date").desc()).limit(1)
                    .select("usage_date", "daily_cost", "state"))
            seq = seq.unionByName(last.withColumn("_new", F.lit(False)))
        changes = (seq.withColumn("previous_state", F.lag("state").over(Window.orderBy("usage_date")))
                   .filter(F.col("_new") & ~F.col("state").eqNullSafe(F.col("previous_state")))
                   .select("usage_date", "daily_cost", "state", "previous_state"))
        changes.write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")
        state.write.mode("overwrite").parquet(f"{root}/state/batch_id={batch_id}")
        batch.unpersist()

    return run_available(days, on_batch, checkpoint, processing_time, partitions)


def read_alarm_changes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/changes").select("usage_date", "daily_cost", "state", "previous_state")


# ---- daily detection -------------------------------------------------------

def daily_cost_windows(lines: DataFrame, delay: str) -> DataFrame:
    """Daily egress costs per one-day UTC window and key, from a billing stream."""
    rows = (lines.withColumn("event_time", usage_start("line_item_usage_start_date"))
            .filter(F.col("event_time").isNotNull())
            .withWatermark("event_time", delay)
            .filter(F.col("line_item_usage_type").isin(*EGRESS_USAGE_TYPES))
            .select("event_time", F.col("product_servicecode").alias("service_code"),
                    F.col("line_item_usage_type").alias("usage_type"), F.col("product_region").alias("region"),
                    F.col("line_item_resource_id").alias("resource_id"),
                    parse_number("line_item_unblended_cost").alias("c"),
                    parse_number("line_item_usage_amount").alias("u")))
    agg = rows.groupBy(F.window("event_time", "1 day"), "service_code", "usage_type", "region", "resource_id").agg(
        exact_sum("c").alias("c"), exact_sum("u").alias("u"))
    return agg.select(utc_date(F.col("window.start")).alias("usage_date"), "service_code", "usage_type", "region",
                      "resource_id", F.col("c").alias("daily_egress_cost_usd"),
                      F.col("u").alias("daily_egress_usage_amount"))


def run_stream_anomaly_detection(spark: SparkSession, source_dir: str, model_root: str, target: str,
                                 checkpoint: str, run_time: dt.datetime, delay: str = "30 days",
                                 file_glob: str | None = None, processing_time: str | None = "1 hour",
                                 partitions: int | None = None):
    """Score each day the watermark closes with the stored (fixed)
    preprocessor and forest, and store its anomaly events once per batch id.
    Runs hourly by default; ``processing_time=None`` processes what is
    available and returns."""
    prep = Preprocessor.load(spark, f"{model_root}/model/preprocessor")
    forest = IsolationForest.load(spark, f"{model_root}/model/forest")
    days = daily_cost_windows(file_stream(spark, source_dir, COST_LINES, file_glob), delay)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        scored = forest.score(prep.transform(batch.select(*DAILY_COST_COLUMNS)))
        detection.to_anomaly_events(scored, run_time).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return run_available(days, on_batch, checkpoint, processing_time, partitions)


def read_stream_events(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*detection.EVENT_COLUMNS)
