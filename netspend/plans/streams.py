"""Named incremental, landing and registration queries.

Each runs its job into a fresh folder under the shared checkpoint root and
returns what the job stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from netspend.plans.billing import BILLING_DAILY_EGRESS_JOB_SQL
from netspend.plans.jobs import run_billing_daily_job, run_flow_hourly_job
from netspend.plans.traffic import FLOW_HOURLY_EGRESS_JOB_SQL
from netspend.session import new_work_dir
from netspend.sources import io
from netspend.sources.tables import stream_path
from netspend.streaming import incremental, landing


def incremental_billing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily egress costs built incrementally from the billing files of the folder."""
    root = new_work_dir(spark, "incremental-billing")
    incremental.run_incremental_billing(spark, stream_path(tables_dir, "cost_lines"), f"{root}/partials",
                                        f"{root}/checkpoint")
    return incremental.read_daily_costs(spark, f"{root}/partials")


INCREMENTAL_BILLING_JOB_SQL = BILLING_DAILY_EGRESS_JOB_SQL.replace(
    "SELECT d.*, CAST(date_trunc('second', (SELECT max(report_delivered_at) FROM cost_lines) AT TIME ZONE 'UTC') AS TIMESTAMP)\n"
    "       AS processing_timestamp\nFROM daily d", "SELECT * FROM daily")


def incremental_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly egress flows built incrementally from the flow files of the folder."""
    root = new_work_dir(spark, "incremental-flows")
    incremental.run_incremental_flows(spark, stream_path(tables_dir, "flow_records"), f"{root}/partials",
                                        f"{root}/checkpoint")
    return incremental.read_hourly_flows(spark, f"{root}/partials")


INCREMENTAL_FLOW_JOB_SQL = FLOW_HOURLY_EGRESS_JOB_SQL.split("SELECT h.*")[0] + "SELECT * FROM hourly"


def flow_landing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow records landed as gzip files by the landing stream, read back."""
    root = new_work_dir(spark, "landing")
    landing.land_flow_stream(spark, stream_path(tables_dir, "flow_records"), f"{root}/landed", f"{root}/checkpoint",
                             processing_time=None)
    return landing.read_landed(spark, f"{root}/landed")


FLOW_LANDING_STREAM_SQL = "SELECT * FROM flow_records"


def dataset_schema_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store both aggregates with their jobs, register the folders as SQL
    views and list each registered column with its type and partition flag."""
    root = new_work_dir(spark, "registered")
    run_time = dt.datetime(2026, 4, 1)
    run_billing_daily_job(spark, stream_path(tables_dir, "cost_lines"), f"{root}/daily_costs", run_time,
                          f"{root}/ck_billing")
    run_flow_hourly_job(spark, stream_path(tables_dir, "flow_records"), f"{root}/hourly_flows", run_time, f"{root}/ck_flows")
    rows = []
    for name in ("daily_costs", "hourly_flows"):
        path = f"{root}/{name}"
        df = io.register_dataset(spark, name, path)
        parts = io.partition_columns(spark, path)
        for i, f in enumerate(df.schema.fields):
            rows.append((name, i, f.name, f.dataType.simpleString(), f.name in parts))
    schema = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("position", T.IntegerType()),
                           T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType()),
                           T.StructField("is_partition", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


# The stored layouts are fixed by the two jobs: file columns in file order,
# then partition columns in folder order.
DATASET_SCHEMA_REGISTRATION_SQL = """
SELECT dataset, CAST(position AS INTEGER) AS position, column_name, data_type, is_partition
FROM (VALUES
  ('daily_costs', 0, 'service_code', 'string', false),
  ('daily_costs', 1, 'usage_type', 'string', false),
  ('daily_costs', 2, 'region', 'string', false),
  ('daily_costs', 3, 'resource_id', 'string', false),
  ('daily_costs', 4, 'daily_egress_cost_usd', 'double', false),
  ('daily_costs', 5, 'daily_egress_usage_amount', 'double', false),
  ('daily_costs', 6, 'processing_timestamp', 'timestamp', false),
  ('daily_costs', 7, 'usage_date', 'date', true),
  ('hourly_flows', 0, 'flow_date', 'date', false),
  ('hourly_flows', 1, 'flow_hour', 'int', false),
  ('hourly_flows', 2, 'source_ip', 'string', false),
  ('hourly_flows', 3, 'destination_ip', 'string', false),
  ('hourly_flows', 4, 'destination_port', 'int', false),
  ('hourly_flows', 5, 'protocol', 'int', false),
  ('hourly_flows', 6, 'vpc_id', 'string', false),
  ('hourly_flows', 7, 'instance_id', 'string', false),
  ('hourly_flows', 8, 'network_interface_id', 'string', false),
  ('hourly_flows', 9, 'total_egress_bytes', 'bigint', false),
  ('hourly_flows', 10, 'total_egress_packets', 'bigint', false),
  ('hourly_flows', 11, 'flow_count', 'bigint', false),
  ('hourly_flows', 12, 'processing_timestamp', 'timestamp', false),
  ('hourly_flows', 13, 'year', 'int', true),
  ('hourly_flows', 14, 'month', 'int', true),
  ('hourly_flows', 15, 'day', 'int', true),
  ('hourly_flows', 16, 'hour', 'int', true)
) AS t(dataset, position, column_name, data_type, is_partition)"""
