"""Who made API calls on an instance in the hours it sent data out, while both logs arrive.

Both streams are summed by hour and instance before they are joined, so the join holds
one row per instance and hour, however busy an instance is. An hour is closed
when the slower stream has passed its end by the delay; each result row is written then, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netspend.functions.network import is_public_ipv4
from netspend.operators.flows import accepted_flows
from netspend.sources.schemas import AUDIT_TRAIL, FLOW_RECORDS
from netspend.streaming.incremental import file_stream, state_partitions


def traffic_with_callers(records: DataFrame, calls: DataFrame, delay: str) -> DataFrame:
    """Hours of instances with both outbound traffic and API calls. Repeated deliveries of a call count once."""
    timed = records.withColumn("sent_at", F.timestamp_seconds("start")).withWatermark("sent_at", delay)
    traffic = (accepted_flows(timed).where(is_public_ipv4("dstaddr") & F.col("instance_id").startswith("i-"))
               .groupBy(F.window("sent_at", "1 hour"), "instance_id")
               .agg(F.sum("bytes").alias("total_egress_bytes"), F.count("*").alias("flow_count")))
    actors = (calls.withWatermark("event_time", delay).where(F.col("resource_name").startswith("i-"))
              .select("audit_id", "event_time", F.col("resource_name").alias("instance_id"), "username")
              .dropDuplicates(["audit_id", "event_time"])
              .groupBy(F.window("event_time", "1 hour"), "instance_id")
              .agg(F.count("*").alias("api_calls"), F.array_sort(F.collect_set("username")).alias("callers")))
    return traffic.join(actors, ["window", "instance_id"]).select(
        F.col("window.start").alias("window_start"), "instance_id", "total_egress_bytes", "flow_count", "api_calls", "callers")


def run_stream_actor_traffic(spark: SparkSession, flow_dir: str, audit_dir: str, target: str, checkpoint: str,
                             delay: str = "3 days", processing_time: str | None = None, partitions: int | None = None):
    """Write closed hours to a Parquet sink. ``delay`` is how late records of either log may arrive;
    ``partitions`` sizes the state at the query's first start."""
    hours = traffic_with_callers(file_stream(spark, flow_dir, FLOW_RECORDS), file_stream(spark, audit_dir, AUDIT_TRAIL), delay)
    writer = (hours.writeStream.format("parquet").outputMode("append").option("path", target)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    with state_partitions(spark, partitions):
        query = writer.start()
    if processing_time is None:
        query.awaitTermination()
    return query
