"""Stored outputs of the batch jobs: layouts, progress, partition overwrite,
reruns, registration."""

import datetime as dt
import pathlib

from pyspark.sql import functions as F

from netspend.operators import billing
from netspend.plans import jobs
from netspend.sources import io
from netspend.sources.tables import read_table, table_path
from tests.compare import normalized

RUN = dt.datetime(2026, 4, 1, 6, 30, 15, 123456)


def test_billing_job_appends_partitions_and_reads_each_file_once(spark, sf0001, scratch):
    tgt, ck = f"{scratch}/daily", f"{scratch}/ck"
    jobs.run_billing_daily_job(spark, sf0001, tgt, RUN, ck, file_glob="cost_lines.parquet")
    jobs.run_billing_daily_job(spark, sf0001, tgt, RUN, ck, file_glob="cost_lines.parquet")
    stored = spark.read.parquet(tgt)
    assert "usage_date" in stored.columns and all("usage_date=" in p for p in stored.inputFiles())
    expected = billing.daily_egress_costs(read_table(spark, sf0001, "cost_lines"))
    assert stored.count() == expected.count()
    stamps = stored.select("processing_timestamp").distinct().collect()
    assert [r[0] for r in stamps] == [RUN.replace(microsecond=0)]


def test_repeated_batch_adds_only_what_is_missing(spark, sf0001, scratch):
    tgt, ck = f"{scratch}/daily", f"{scratch}/ck"
    jobs.run_billing_daily_job(spark, sf0001, tgt, RUN, ck, file_glob="cost_lines.parquet")
    expected = normalized(spark.read.parquet(tgt).collect())
    # as after a run that ended while it stored its result
    next(pathlib.Path(tgt).glob("usage_date=2026-*/part-*")).unlink()
    for name in ("0", ".0.crc"):
        pathlib.Path(ck, "commits", name).unlink()
    jobs.run_billing_daily_job(spark, sf0001, tgt, RUN + dt.timedelta(days=1), ck, file_glob="cost_lines.parquet")
    assert normalized(spark.read.parquet(tgt).collect()) == expected


def test_flow_job_layout(spark, sf0001, scratch):
    tgt = f"{scratch}/hourly"
    jobs.run_flow_hourly_job(spark, sf0001, tgt, RUN, f"{scratch}/ck", file_glob="flow_records.parquet")
    assert io.partition_columns(spark, tgt) == ["year", "month", "day", "hour"]
    stored = spark.read.parquet(tgt)
    bad = stored.filter((F.col("year") != F.year("flow_date")) | (F.col("hour") != F.col("flow_hour"))).count()
    assert bad == 0


def test_restatement_overwrites_only_touched_dates(spark, sf0001, scratch):
    tgt = f"{scratch}/daily"
    keep = spark.createDataFrame([(dt.date(2025, 1, 1), "S", "T", "R", "X", 1.0, 1.0, RUN)],
                                 "usage_date date, service_code string, usage_type string, region string, "
                                 "resource_id string, daily_egress_cost_usd double, daily_egress_usage_amount double, "
                                 "processing_timestamp timestamp")
    keep.write.partitionBy("usage_date").parquet(tgt)
    src = table_path(sf0001, "cost_lines")
    first = normalized(jobs.run_daily_costs_restatement(spark, src, tgt, RUN).collect())
    again = normalized(jobs.run_daily_costs_restatement(spark, src, tgt, RUN).collect())
    assert first == again
    stored = spark.read.parquet(tgt)
    assert stored.filter(F.col("usage_date") == dt.date(2025, 1, 1)).count() == 1
    lines = read_table(spark, sf0001, "cost_lines")
    expected = billing.daily_egress_costs(billing.latest_deliveries(lines)).count()
    assert stored.count() == expected + 1


def test_config_audit_job_writes_three_tables(spark, sf0001, scratch):
    jobs.run_config_audit_job(spark, table_path(sf0001, "resource_changes"), f"{scratch}/audit")
    for name in ("rule_results", "policy_verdicts", "plan_verdicts"):
        assert spark.read.parquet(f"{scratch}/audit/{name}").count() > 0


def test_cost_alarm_notices_once_per_date(spark, sf0001, scratch):
    src = table_path(sf0001, "cost_lines")
    changes = jobs.run_cost_alarm_job(spark, src, f"{scratch}/outbox", threshold=5.0).count()
    jobs.run_cost_alarm_job(spark, src, f"{scratch}/outbox", threshold=5.0)
    stored = spark.read.parquet(f"{scratch}/outbox")
    assert stored.count() == changes == stored.select("alert_id").distinct().count()


def test_registration_merges_schemas_and_refreshes(spark, scratch):
    path = f"{scratch}/ds"
    spark.createDataFrame([(1, "a")], "x int, y string").write.parquet(f"{path}/usage_date=2026-03-01")
    io.register_dataset(spark, "ds_case", path)
    assert spark.sql("SELECT count(*) FROM ds_case").first()[0] == 1
    spark.createDataFrame([(2, 3.5)], "x int, z double").write.parquet(f"{path}/usage_date=2026-03-02")
    df = io.register_dataset(spark, "ds_case", path)
    assert [f.name for f in df.schema.fields] == ["x", "y", "z", "usage_date"]
    assert dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)["usage_date"] == "date"
    assert spark.sql("SELECT count(*) FROM ds_case WHERE y IS NULL").first()[0] == 1


def test_record_formats(spark, scratch):
    import pytest
    with pytest.raises(ValueError):
        io.read_records(spark, scratch, "xml")
    rows = spark.createDataFrame([(dt.date(2026, 3, 1), None, "t", "r", "x", 1.5, None)], io.record_schema())
    io.write_records(rows, f"{scratch}/csv", "csv")
    back = io.read_records(spark, f"{scratch}/csv", "csv").collect()
    assert back[0]["service_code"] is None and back[0]["daily_egress_usage_amount"] is None
    io.write_records(rows, f"{scratch}/json", "json")
    text = spark.read.text(f"{scratch}/json").first()[0]
    assert '"service_code":null' in text


def test_billing_job_rejects_missing_column(spark, sf0001, scratch):
    import pytest
    read_table(spark, sf0001, "cost_lines").drop("line_item_usage_type").write.parquet(f"{scratch}/src")
    with pytest.raises(ValueError):
        jobs.run_billing_daily_job(spark, f"{scratch}/src", f"{scratch}/t", RUN, f"{scratch}/ck")
