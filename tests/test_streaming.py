"""Incremental and streaming jobs: batch parity whatever the split, replays
and restarts add nothing."""

import datetime as dt
import pathlib

from pyspark.sql import functions as F

from netspend.operators import billing, flows
from netspend.sources.tables import read_table
from netspend.streaming import incremental, landing, windows
from tests.compare import normalized


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files in separate sub-folders, one per arrival."""
    for i in range(parts):
        df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/arrival={i}")


def test_incremental_billing_equals_batch_and_reruns_add_nothing(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "cost_lines")
    src, tgt, ck = f"{scratch}/src", f"{scratch}/partials", f"{scratch}/ck"
    _split(lines, src, 2)
    incremental.run_incremental_billing(spark, src, tgt, ck, max_files_per_trigger=1)
    first = normalized(incremental.read_daily_costs(spark, tgt).collect())
    # a run with no new files changes nothing
    incremental.run_incremental_billing(spark, src, tgt, ck, max_files_per_trigger=1)
    assert normalized(incremental.read_daily_costs(spark, tgt).collect()) == first
    # files arriving later are added exactly once
    for i in range(3):
        lines.filter(F.pmod(F.xxhash64(*lines.columns), F.lit(3)) == i).coalesce(1) \
            .write.mode("overwrite").parquet(f"{src}/arrival={10 + i}")
    incremental.run_incremental_billing(spark, src, tgt, ck, max_files_per_trigger=2)
    doubled = lines.unionByName(lines)
    expected = normalized(billing.daily_egress_costs(doubled).collect())
    assert normalized(incremental.read_daily_costs(spark, tgt).collect()) == expected
    batches = spark.read.parquet(tgt).select("batch_id").distinct().count()
    assert batches >= 3


def test_replayed_batch_replaces_its_partials(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "cost_lines")
    tgt = f"{scratch}/partials"
    on_batch = incremental._store_partials(incremental.daily_cost_partials, tgt)
    on_batch(lines, 0)
    on_batch(lines, 0)
    got = normalized(incremental.read_daily_costs(spark, tgt).collect())
    assert got == normalized(billing.daily_egress_costs(lines).collect())


def test_incremental_flows_equal_batch(spark, sf0001, scratch):
    recs = read_table(spark, sf0001, "flow_records")
    _split(recs, f"{scratch}/src", 3)
    incremental.run_incremental_flows(spark, f"{scratch}/src", f"{scratch}/t", f"{scratch}/ck", max_files_per_trigger=1)
    got = normalized(incremental.read_hourly_flows(spark, f"{scratch}/t").collect())
    assert got == normalized(flows.hourly_egress_flows(recs).collect())


def test_landing_keeps_every_record_once_across_restarts(spark, sf0001, scratch):
    recs = read_table(spark, sf0001, "flow_records")
    src = f"{scratch}/src"
    _split(recs, src, 2)
    args = (spark, src, f"{scratch}/landed", f"{scratch}/ck")
    landing.land_flow_stream(*args, processing_time=None, clock=lambda: dt.datetime(2026, 3, 9, 23, 59))
    landing.land_flow_stream(*args, processing_time=None, clock=lambda: dt.datetime(2026, 3, 10, 0, 1))
    out = landing.read_landed(spark, f"{scratch}/landed")
    assert normalized(out.collect()) == normalized(recs.collect())
    dirs = {p.split("/landed/")[1].rsplit("/", 2)[0] for p in out.inputFiles()}
    assert dirs == {"2026/03/09"}
    assert all(p.endswith(".gz") for p in out.inputFiles())


def test_broken_landing_is_replayed_into_its_own_day(spark, sf0001, scratch):
    recs = read_table(spark, sf0001, "flow_records")
    _split(recs, f"{scratch}/src", 1)
    for checkpoint, now in (("a", dt.datetime(2026, 3, 9, 23, 59)), ("b", dt.datetime(2026, 3, 10, 0, 1))):
        landing.land_flow_stream(spark, f"{scratch}/src", f"{scratch}/landed", f"{scratch}/{checkpoint}",
                                 processing_time=None, clock=lambda: now)
        # as if the commit had broken off: records are there, the mark of success is not
        marks = [p for p in pathlib.Path(f"{scratch}/landed/2026").rglob("*_SUCCESS*")]
        assert marks
        for mark in marks:
            mark.unlink()
    assert landing.read_landed(spark, f"{scratch}/landed").count() == recs.count()


def _with_closing_flow(spark, recs, folder, delay_days):
    # Made up for the test: an accepted record far after the data, to move the watermark.
    last = recs.agg(F.max("start")).first()[0]
    row = recs.filter("action = 'ACCEPT' AND bytes > 0").limit(1) \
        .withColumn("start", F.lit(last + (delay_days + 2) * 86400)).withColumn("dstaddr", F.lit("198.51.100.7"))
    row.write.mode("overwrite").parquet(folder)


def test_stream_hourly_flows_closed_windows_equal_batch(spark, sf0001, scratch):
    recs = read_table(spark, sf0001, "flow_records")
    src = f"{scratch}/src"
    _split(recs, f"{src}", 2)
    args = (spark, src, f"{scratch}/out", f"{scratch}/ck")
    windows.run_stream_hourly_flows(*args, delay="3 days")
    partial = spark.read.parquet(f"{scratch}/out").count()
    _with_closing_flow(spark, recs, f"{src}/arrival=99", 3)
    windows.run_stream_hourly_flows(*args, delay="3 days")
    windows.run_stream_hourly_flows(*args, delay="3 days")
    out = spark.read.parquet(f"{scratch}/out")
    batch = flows.hourly_egress_flows(recs).select(
        F.timestamp_seconds(F.unix_date("flow_date").cast("long") * 86400 + F.col("flow_hour") * 3600).alias("window_start"),
        *windows.FLOW_STREAM_KEYS, "total_egress_bytes", "total_egress_packets", "flow_count")
    assert partial < batch.count()
    assert normalized(out.drop("window_end").collect()) == normalized(batch.collect())
    # a restart with no new input emits nothing more
    windows.run_stream_hourly_flows(*args, delay="3 days")
    assert spark.read.parquet(f"{scratch}/out").count() == batch.count()
