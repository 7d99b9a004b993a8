"""Small operators: readers, unions, sorting, previews, numeric selection,
context bounds and detection composition."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from netspend.operators import context, detection, features, reports
from netspend.sources import io, tables


def test_readers_check_columns_and_recurse(spark, sf0001, scratch):
    lines = tables.read_billing(spark, tables.table_path(sf0001, "cost_lines"))
    assert lines.count() > 0
    recs = tables.read_table(spark, sf0001, "flow_records")
    recs.write.parquet(f"{scratch}/2026/03/01")
    recs.write.parquet(f"{scratch}/2026/03/02")
    assert tables.read_flow_logs(spark, scratch).count() == 2 * recs.count()
    recs.drop("dstaddr").write.parquet(f"{scratch}/bad")
    with pytest.raises(ValueError):
        tables.read_flow_logs(spark, f"{scratch}/bad")


def test_union_datasets_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(1, 2.0)], "k int, b double")
    out = io.union_datasets(a, a, b)
    assert out.count() == 3 and out.columns == ["k", "a", "b"]
    assert out.filter(F.col("a").isNull()).count() == 1


def test_preview_requires_order_and_ranks(spark):
    df = spark.createDataFrame([(i,) for i in (5, 3, 9, 1)], "x int")
    with pytest.raises(ValueError):
        reports.preview(df, [])
    got = [(r["rank"], r["x"]) for r in reports.preview(df, ["x"], 2).collect()]
    assert got == [(1, 1), (2, 3)]
    costs = spark.createDataFrame([(dt.date(2026, 3, 2), "s", "t"), (dt.date(2026, 3, 1), "s", "t")],
                                  "usage_date date, service_code string, usage_type string")
    assert [r["usage_date"].day for r in reports.sort_daily_costs(costs).collect()] == [1, 2]


def test_select_numeric(spark):
    df = spark.createDataFrame([(1, 2.0, "x")], "a int, b double, c string")
    assert features.select_numeric(df, exclude=("a",)).columns == ["b"]
    with pytest.raises(ValueError):
        features.select_numeric(df.select("c"))


def test_context_bounds_and_details(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 10, 5, 0), '{"a": 1, "b": null}')], "t timestamp, d string")
    r = df.select(context.context_bounds(F.col("t")).alias("b"), context.details_json(F.col("d")).alias("j")).first()
    assert r["b"]["day_text"] == "2026-03-10" and r["b"]["first_cost_day"] == dt.date(2026, 3, 8)
    assert r["b"]["lookback_start"] == dt.datetime(2026, 3, 9, 5, 0)
    assert r["j"] == '{\n  "a" : 1,\n  "b" : null\n}'
    texts = spark.createDataFrame([('{"a": {"b": [1, "é"]}}',), ("not {json",), ("[1]",), (None,)], "d string")
    got = [r[0] for r in texts.select(context.details_json(F.col("d"))).collect()]
    assert got == ['{\n  "a" : {\n    "b" : [\n      1,\n      "é"\n    ]\n  }\n}', "not {json", "[1]", None]


def test_detect_anomalies_composes_detection(spark):
    from netspend.operators.features import Preprocessor
    from netspend.operators.forest import IsolationForest
    rows = [(dt.date(2026, 3, 1) + dt.timedelta(days=i % 20), "s", "t", "r", f"x{i}", float(i % 7) + (500.0 if i == 3 else 0),
             1.0) for i in range(300)]
    costs = spark.createDataFrame(rows, "usage_date date, service_code string, usage_type string, region string, "
                                        "resource_id string, daily_egress_cost_usd double, daily_egress_usage_amount double")
    prep = Preprocessor.fit(costs)
    matrix = prep.transform(costs)
    forest = IsolationForest.fit(matrix, prep.feature_names(), n_estimators=30)
    forest.calibrate(matrix)
    events = detection.detect_anomalies(costs, prep, forest, dt.datetime(2026, 4, 1)).collect()
    assert any(e["resource_id"] == "x3" for e in events)
    assert all(e["event_time"].date() == e["details"]["usage_date"] for e in events)


def test_egress_ranges_parameter_and_generic_profile(spark, sf0001):
    from netspend.operators import billing, flows
    from netspend.operators.reports import traffic_profile, traffic_by_port
    from tests.compare import normalized
    recs = tables.read_table(spark, sf0001, "flow_records")
    default = flows.hourly_egress_flows(recs)
    same = flows.hourly_egress_flows(recs, private_cidrs=("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16", "10.0.0.0/8"))
    assert normalized(default.collect()) == normalized(same.collect())
    wider = flows.egress_flow_records(recs, private_cidrs=("0.0.0.0/1",))
    assert wider.filter(F.split("dstaddr", r"\.")[0].cast("int") < 128).count() == 0
    assert normalized(traffic_profile(default, ["destination_port", "protocol"]).collect()) == \
        normalized(traffic_by_port(default).collect())
    lines = tables.read_table(spark, sf0001, "cost_lines")
    by_account = billing.daily_egress_costs(lines, extra_keys=("line_item_usage_account_id",))
    total = by_account.agg(F.sum("daily_egress_cost_usd")).first()[0]
    assert abs(total - billing.daily_egress_costs(lines).agg(F.sum("daily_egress_cost_usd")).first()[0]) < 1e-6


def test_sums_drop_and_round_no_value(spark):
    from netspend.functions.parsing import exact_sum
    df = spark.createDataFrame([("large", 1e19), ("large", 1e19), ("small", 4e-11), ("small", None), ("plain", 0.1),
                                ("plain", 0.2), ("none", None)], "k string, v double")
    assert {r.k: r.s for r in df.groupBy("k").agg(exact_sum("v").alias("s")).collect()} == {
        "large": 2e19, "small": 4e-11, "plain": 0.3, "none": None}


def test_deviation_of_very_small_costs(spark):
    from netspend.operators.features import Preprocessor
    rows = [(dt.date(2026, 3, 1), "s", "t", "r", "x", v, 1.0) for v in (1e-6, 3e-6)]
    prep = Preprocessor.fit(spark.createDataFrame(rows, "usage_date date, service_code string, usage_type string, region string, "
                                                       "resource_id string, daily_egress_cost_usd double, "
                                                       "daily_egress_usage_amount double"))
    scale = {c: s for c, _, s in prep.scaled}["daily_egress_cost_usd"]
    assert scale == pytest.approx(1e-6)
