"""Incremental aggregation of arriving files with Structured Streaming.

A file-source stream remembers which files it has processed in its
checkpoint; ``trigger(availableNow=True)`` processes everything present and
stops, so a scheduled run adds exactly the files that arrived since the last
one. Each micro-batch stores its partial aggregate under its own
``batch_id=<n>`` folder with overwrite, so a batch replayed after a crash
replaces its own partials instead of adding to them. Reading the table back
re-sums the partials by key. Money partials are kept as exact decimals, so
the re-summed result equals a one-shot aggregation whatever the batch split.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netspend.functions.parsing import joined_sum, parse_number, sum_parts, usage_date
from netspend.operators.billing import EGRESS_USAGE_TYPES
from netspend.operators.flows import egress_flow_records
from netspend.sources.schemas import COST_LINES, DAILY_COST_KEYS, FLOW_RECORDS, HOURLY_FLOW_KEYS

PARTIAL_MONEY = "decimal(38,10)"


def check_source_columns(spark: SparkSession, source_dir: str, schema: T.StructType,
                         file_glob: str | None = None, recursive: bool = False) -> None:
    """Fail when files already in the source lack a declared column (a file
    stream would otherwise read the column as NULL); extra columns are fine."""
    from pyspark.errors import AnalysisException
    from netspend.sources.tables import check_columns
    reader = spark.read
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    try:
        found = reader.parquet(source_dir).schema
    except AnalysisException:
        return  # no files yet: nothing to check
    check_columns(found, schema, source_dir)


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``source_dir`` (optionally only files whose
    name matches ``file_glob``), read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start a stateful query with ``n`` state partitions.

    A streaming query copies the session settings when it starts, and a
    stateful query keeps its shuffle partition count in its checkpoint for
    good, so the count is set only around ``start()`` and restored after.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_available(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
                  processing_time: str | None = None, partitions: int | None = None):
    """Run ``on_batch`` over the stream's micro-batches: all available input
    then stop (default), or every ``processing_time`` until stopped (the
    running query is returned)."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    with state_partitions(stream.sparkSession, partitions):
        query = writer.start()
    if processing_time is None:
        query.awaitTermination()
    return query


def daily_cost_partials(lines: DataFrame) -> DataFrame:
    """Daily egress partial sums of one batch of billing rows (decimal sums)."""
    keyed = (lines.filter(F.col("line_item_usage_type").isin(*EGRESS_USAGE_TYPES))
             .select(usage_date("line_item_usage_start_date").alias("usage_date"),
                     F.col("product_servicecode").alias("service_code"),
                     F.col("line_item_usage_type").alias("usage_type"),
                     F.col("product_region").alias("region"), F.col("line_item_resource_id").alias("resource_id"),
                     parse_number("line_item_unblended_cost").alias("c"),
                     parse_number("line_item_usage_amount").alias("u")))
    (cost, cost_rest), (usage, usage_rest) = sum_parts("c"), sum_parts("u")
    return keyed.groupBy(*DAILY_COST_KEYS).agg(
        cost.cast(PARTIAL_MONEY).alias("cost_partial"), cost_rest.alias("cost_rest"),
        usage.cast(PARTIAL_MONEY).alias("usage_partial"), usage_rest.alias("usage_rest"))


def hourly_flow_partials(records: DataFrame) -> DataFrame:
    """Hourly egress partial totals of one batch of flow records."""
    from netspend.operators.flows import _hourly
    return _hourly(egress_flow_records(records))


def _store_partials(build: Callable[[DataFrame], DataFrame], target: str):
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
    return on_batch


def run_incremental_billing(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                            file_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Aggregate billing files not processed before into per-batch partials."""
    stream = file_stream(spark, source_dir, COST_LINES, file_glob, max_files_per_trigger)
    run_available(stream, _store_partials(daily_cost_partials, target), checkpoint)


def run_incremental_flows(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                          file_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Aggregate flow files not processed before into per-batch partials."""
    stream = file_stream(spark, source_dir, FLOW_RECORDS, file_glob, max_files_per_trigger)
    run_available(stream, _store_partials(hourly_flow_partials, target), checkpoint)


def read_daily_costs(spark: SparkSession, target: str) -> DataFrame:
    """The incremental daily-cost table: partials re-summed by the five keys."""
    parts = spark.read.parquet(target)
    return (parts.groupBy(*DAILY_COST_KEYS)
            .agg(joined_sum(F.sum("cost_partial"), F.sum("cost_rest")).alias("daily_egress_cost_usd"),
                 joined_sum(F.sum("usage_partial"), F.sum("usage_rest")).alias("daily_egress_usage_amount")))


def read_hourly_flows(spark: SparkSession, target: str) -> DataFrame:
    """The incremental hourly-flow table: partials re-summed by the nine keys."""
    parts = spark.read.parquet(target)
    return (parts.groupBy(*HOURLY_FLOW_KEYS)
            .agg(F.sum("total_egress_bytes").alias("total_egress_bytes"),
                 F.sum("total_egress_packets").alias("total_egress_packets"),
                 F.sum("flow_count").alias("flow_count")))
