"""Billing queries against their reference SQL, plus hand-worked cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from netspend.operators import billing
from netspend.plans import billing as plans
from tests.compare import assert_matches_sql

QUERIES = [
    "egress_line_items", "egress_line_items_region_stripped", "daily_egress_costs_by_application",
    "daily_cost_trend", "cost_by_service", "cost_breakdown", "cost_snapshot", "daily_cost_alarm",
    "cost_alarm_job", "cost_seasonality", "top_spenders", "daily_costs_preview",
    "billing_daily_egress_job", "daily_costs_restatement",
    "resource_spike_days", "egress_unit_prices", "billing_delivery_lateness", "restated_line_items",
    "billing_quarantine_job",
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(plans, name)(spark, sf001)
    n = assert_matches_sql(df, sf001, getattr(plans, name.upper() + "_SQL"))
    assert n > 0


@pytest.mark.parametrize("name", ["daily_egress_costs_by_application", "cost_breakdown", "daily_costs_restatement"])
def test_query_on_odd_tables(spark, odd_dir, name):
    df = getattr(plans, name)(spark, odd_dir)
    assert_matches_sql(df, odd_dir, getattr(plans, name.upper() + "_SQL"))


def _lines(spark, rows):
    from netspend.sources.schemas import COST_LINES
    base = {f.name: None for f in COST_LINES.fields}
    data = [{**base, **r} for r in rows]
    return spark.createDataFrame(data, COST_LINES)


def test_region_prefix_only_with_strip(spark):
    df = _lines(spark, [{"line_item_usage_type": "EU-DataTransfer-Out-Bytes", "line_item_unblended_cost": "1"},
                        {"line_item_usage_type": "USE1-DataTransfer-Regional-Bytes"},
                        {"line_item_usage_type": "DataTransfer-Out-Bytes "},
                        {"line_item_usage_type": None}])
    assert billing.egress_line_items(df).count() == 0
    got = billing.egress_line_items(df, strip_region=True).select("matched_usage_type").collect()
    assert [r[0] for r in got] == ["DataTransfer-Out-Bytes"]


def test_unparseable_costs_are_ignored_in_sums(spark):
    rows = [{"line_item_usage_type": "S3-Bytes-Out", "line_item_usage_start_date": "2026-03-01 00:00:00",
             "line_item_unblended_cost": c} for c in ("1.5", "x", None, "", "n/a")]
    rows.append({"line_item_usage_type": "S3-Bytes-Out", "line_item_usage_start_date": "not-a-date",
                 "line_item_unblended_cost": "2"})
    out = {r["usage_date"]: r["daily_egress_cost_usd"] for r in billing.daily_egress_costs(_lines(spark, rows)).collect()}
    assert out == {dt.date(2026, 3, 1): 1.5, None: 2.0}


def test_iso_usage_start_is_read(spark):
    df = _lines(spark, [{"line_item_usage_type": "S3-Bytes-Out", "line_item_usage_start_date": "2026-03-04T05:00:00Z"}])
    assert billing.egress_line_items(df).first()["usage_date"] == dt.date(2026, 3, 4)


def test_alarm_threshold_and_transitions(spark):
    days = [("2026-03-01", "100"), ("2026-03-02", "101"), ("2026-03-03", "150"), ("2026-03-05", "20")]
    rows = [{"product_servicecode": "AmazonEC2", "line_item_usage_type": "DataTransfer-Out-Bytes",
             "line_item_usage_start_date": f"{d} 01:00:00", "line_item_blended_cost": c} for d, c in days]
    alarm = billing.daily_cost_alarm(_lines(spark, rows))
    states = [r["state"] for r in alarm.orderBy("usage_date").collect()]
    assert states == ["OK", "ALARM", "ALARM", "OK"]
    changes = billing.alarm_transitions(alarm).orderBy("usage_date").collect()
    assert [(str(r["usage_date"]), r["previous_state"]) for r in changes] == [
        ("2026-03-01", None), ("2026-03-02", "OK"), ("2026-03-05", "ALARM")]


def test_latest_delivery_wins(spark):
    t1, t2 = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 5)
    base = {"identity_line_item_id": "a", "line_item_usage_type": "S3-Bytes-Out",
            "line_item_usage_start_date": "2026-03-01 00:00:00"}
    rows = [{**base, "report_delivered_at": t1, "line_item_unblended_cost": "1"},
            {**base, "report_delivered_at": t2, "line_item_unblended_cost": "5"},
            {**base, "report_delivered_at": t2, "line_item_unblended_cost": "5"}]
    out = billing.daily_egress_costs(billing.latest_deliveries(_lines(spark, rows))).collect()
    assert [r["daily_egress_cost_usd"] for r in out] == [5.0]


from hypothesis import given, settings, strategies as st


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["S3-Bytes-Out", "CloudFront-Bytes-Out", "BoxUsage", None]),
                          st.sampled_from(["2026-03-01 01:00:00", "2026-03-02T03:00:00Z", "bad", None]),
                          st.one_of(st.none(), st.sampled_from(["", "n/a"]),
                                    st.decimals(-1000, 1000, places=4).map(str)),
                          st.sampled_from(["i-1", "i-2", None])), min_size=1, max_size=40),
       st.integers(1, 6))
def test_daily_sums_conserve_line_totals(spark, rows, parts):
    from decimal import Decimal
    data = [{"line_item_usage_type": t, "line_item_usage_start_date": d, "line_item_unblended_cost": c,
             "line_item_resource_id": r} for t, d, c, r in rows]
    df = _lines(spark, data).repartition(parts)
    daily = billing.daily_egress_costs(df).collect()
    expected = sum((Decimal(c) for t, d, c, r in rows
                    if t in billing.EGRESS_USAGE_TYPES and c not in (None, "", "n/a")), Decimal(0))
    got = sum((Decimal(str(r["daily_egress_cost_usd"])) for r in daily if r["daily_egress_cost_usd"] is not None),
              Decimal(0))
    assert abs(got - expected) < Decimal("1e-6")
    keys = {(r["usage_date"], r["usage_type"], r["resource_id"]) for r in daily}
    assert len(keys) == len(daily)


def test_results_do_not_depend_on_session_time_zone(spark, sf0001):
    from netspend.plans import billing as plans_
    from tests.compare import normalized
    names = ["daily_cost_trend", "billing_delivery_lateness", "cost_snapshot"]
    utc = {n: normalized(getattr(plans_, n)(spark, sf0001).collect()) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = {n: normalized(getattr(plans_, n)(spark, sf0001).collect()) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_usage_start_forms(spark):
    from netspend.functions.parsing import usage_date, usage_start
    df = spark.createDataFrame([("2026-03-01 23:30:00",), ("2026-03-04T05:00:00Z",), ("2026-03-04T05:00:00",),
                                ("2026-03-01 23:30:00 ",), ("not-a-date",), (None,)], "s string")
    got = [(r[0], r[1]) for r in df.select(usage_date("s"), F.unix_seconds(usage_start("s"))).collect()]
    assert got[0] == (dt.date(2026, 3, 1), 1772407800)
    assert got[1][0] == got[2][0] == dt.date(2026, 3, 4)
    assert got[3:] == [(None, None)] * 3


def test_quarantine_splits_the_egress_lines(spark, odd_dir, scratch):
    from netspend.plans.jobs import run_billing_quarantine
    lines = spark.read.parquet(f"{odd_dir}/cost_lines.parquet")
    bad, clean = run_billing_quarantine(spark, f"{odd_dir}/cost_lines.parquet", f"{scratch}/lines")
    meant = lines.where(F.lower(F.trim("line_item_usage_type")).isin(*[t.lower() for t in billing.EGRESS_USAGE_TYPES]))
    both = bad.select(*lines.columns).unionAll(clean.select(*lines.columns))
    assert both.exceptAll(meant).isEmpty() and meant.exceptAll(both).isEmpty()
    daily = billing.daily_egress_costs(clean)
    assert daily.count() > 0 and daily.where(
        "usage_date is null or daily_egress_cost_usd is null or daily_egress_usage_amount is null").isEmpty()
