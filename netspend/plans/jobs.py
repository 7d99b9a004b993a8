"""Batch jobs that store their results: the two aggregation jobs, the
restatement, the configuration audit and the cost alarm.

Each job takes its source, target and run time as arguments. The two
aggregation jobs run as file streams with ``availableNow``, so their
checkpoint records which input files were processed and a rerun reads only
new files. A batch that broke off is repeated by the next run with the run time
it had at first, and adds only the rows that are not stored yet.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netspend.operators import audit, billing, flows, response
from netspend.sources import io
from netspend.sources.schemas import COST_LINES, DAILY_COST_COLUMNS, DAILY_COST_KEYS, FLOW_RECORDS, HOURLY_FLOW_KEYS
from netspend.sources.tables import read_source
from netspend.streaming.incremental import check_source_columns, file_stream, run_available


def _not_stored_yet(rows: DataFrame, keys: list[str], target: str, checkpoint: str, batch_id: int,
                    run_time: dt.datetime) -> DataFrame:
    """``rows`` of a batch, stamped with its run time. That is noted before the batch is written. If it
    was noted already, the batch is a repeated one, and rows that it stored then are left out."""
    spark, noted_path = rows.sparkSession, f"{checkpoint}/run-times/batch-{batch_id}"
    noted = io.read_if_stored(spark, noted_path)
    first = noted.first() if noted is not None else None
    if first is None:
        stamped = billing.with_processing_timestamp(rows, run_time)
        stamped.sparkSession.range(1).select(F.lit(run_time.replace(microsecond=0)).alias("run_time")) \
            .write.mode("overwrite").parquet(noted_path)
        return stamped
    stamped = billing.with_processing_timestamp(rows, first["run_time"])
    stored = io.read_if_stored(spark, target, stamped.schema)
    if stored is None:
        return stamped
    same = reduce(lambda a, b: a & b, [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in keys])
    old = stored.where(F.col("processing_timestamp") == F.lit(first["run_time"]))
    return stamped.alias("new").join(old.alias("old"), same, "left_anti")


def run_billing_daily_job(spark: SparkSession, source_dir: str, target: str, run_time: dt.datetime,
                          checkpoint: str, file_glob: str | None = None) -> None:
    """Aggregate billing files not seen before into daily egress costs and
    append them to ``target``, partitioned by usage_date. Fails when the
    source files lack a required column. Each run needs a run time of its own."""
    check_source_columns(spark, source_dir, COST_LINES, file_glob)
    stream = file_stream(spark, source_dir, COST_LINES, file_glob)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        daily = _not_stored_yet(billing.daily_egress_costs(batch), DAILY_COST_KEYS, target, checkpoint, batch_id, run_time)
        io.write_daily_costs(daily, target, mode="append")

    run_available(stream, on_batch, checkpoint)


def run_flow_hourly_job(spark: SparkSession, source_dir: str, target: str, run_time: dt.datetime,
                        checkpoint: str, file_glob: str | None = None) -> None:
    """Aggregate flow files not seen before (read recursively, e.g. under
    YYYY/MM/DD folders) into hourly egress flows and append them to
    ``target``, partitioned by year/month/day/hour. Fails when the source
    files lack a required column. Each run needs a run time of its own."""
    check_source_columns(spark, source_dir, FLOW_RECORDS, file_glob, recursive=True)
    reader = spark.readStream.schema(FLOW_RECORDS).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        hourly = _not_stored_yet(flows.hourly_egress_flows(batch), HOURLY_FLOW_KEYS, target, checkpoint, batch_id, run_time)
        io.write_hourly_flows(hourly, target, mode="append")

    run_available(stream, on_batch, checkpoint)


def run_daily_costs_restatement(spark: SparkSession, source: str, target: str, run_time: dt.datetime) -> DataFrame:
    """Rebuild daily costs counting each line once at its latest delivery and
    overwrite only the usage_date partitions present in the result; other
    stored dates stay as they were. Rerunning on the same input changes
    nothing."""
    lines = read_source(spark, source, COST_LINES)
    daily = billing.with_processing_timestamp(billing.daily_egress_costs(billing.latest_deliveries(lines)), run_time)
    (daily.hint("rebalance", "usage_date").sortWithinPartitions("usage_date", "service_code", "usage_type")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("usage_date").parquet(target))
    return spark.read.schema(daily.schema).parquet(target).select(*DAILY_COST_COLUMNS, "processing_timestamp")


def run_billing_quarantine(spark: SparkSession, source: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Split egress billing lines in one pass: those that the daily aggregation would lose or leave
    undated go to ``target``/quarantined=true, the others to ``target``/quarantined=false. Every line
    keeps its columns. Returns both stored tables, the quarantined one first."""
    faults = ["unmatched_type", "bad_date", "bad_cost", "bad_usage"]
    lines = billing.with_line_faults(read_source(spark, source, COST_LINES))
    lines = lines.withColumn("quarantined", F.greatest(*faults))
    lines.write.mode("overwrite").partitionBy("quarantined").parquet(target)
    stored = spark.read.schema(lines.schema).parquet(target)
    return stored.where("quarantined").drop("quarantined"), stored.where("not quarantined").drop("quarantined", *faults)


def run_config_audit_job(spark: SparkSession, source: str, target: str, prefix: str = audit.DEFAULT_PREFIX) -> DataFrame:
    """Store rule results, policy verdicts and plan verdicts under ``target``."""
    from netspend.sources.schemas import RESOURCE_CHANGES
    changes = read_source(spark, source, RESOURCE_CHANGES)
    audit.rule_results(changes, prefix).write.mode("overwrite").parquet(f"{target}/rule_results")
    results = spark.read.parquet(f"{target}/rule_results")
    verdicts = audit.policy_verdicts(changes, results, prefix)
    verdicts.write.mode("overwrite").parquet(f"{target}/policy_verdicts")
    audit.plan_verdicts(spark.read.parquet(f"{target}/policy_verdicts")).write.mode("overwrite") \
        .parquet(f"{target}/plan_verdicts")
    return results


def run_cost_alarm_job(spark: SparkSession, source: str, outbox: str, service: str = "AmazonEC2",
                       usage_type: str = "DataTransfer-Out-Bytes", cost_column: str = "line_item_blended_cost",
                       threshold: float = 100.0) -> DataFrame:
    """Alarm state changes, each appended to the outbox once per date."""
    lines = read_source(spark, source, COST_LINES)
    changes = billing.alarm_transitions(billing.daily_cost_alarm(lines, service, usage_type, cost_column, threshold))
    day = F.date_format("usage_date", "yyyy-MM-dd")
    alerts = changes.select(
        F.concat(F.lit(f"cost-alarm-{service}-{usage_type}-"), day).alias("alert_id"), F.lit("cost_alarm").alias("source"),
        F.when(F.col("state") == "ALARM", "critical").otherwise("status").alias("severity"),
        F.format_string("Cost alarm %s for %s %s on %s", "state", F.lit(service), F.lit(usage_type), day).alias("subject"),
        F.format_string("Daily cost %s USD against a threshold of %s USD; previous state %s.",
                        F.format_string("%.2f", "daily_cost"), F.lit(f"{threshold:.2f}"),
                        F.coalesce("previous_state", F.lit("none"))).alias("message"))
    response.append_alerts(spark, alerts, outbox)
    return changes
