"""Cost attribution against reference SQL, and hand-worked parts and windows."""

import datetime as dt

import pytest

from netspend.operators import attribution
from netspend.plans import attribution as plans
from netspend.sources.schemas import COST_LINES, FLOW_RECORDS
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("name", [
    "gateway_cost_attribution_job", "change_cost_impact_job", "flow_cost_attribution", "application_chargeback_job"])
def test_query_matches_reference_sql(spark, sf001, odd_dir, name):
    for folder in (sf001, odd_dir):
        assert assert_matches_sql(getattr(plans, name)(spark, folder), folder, getattr(plans, name.upper() + "_SQL")) > 0


def test_gateway_costs_add_up(spark):
    lines = [{"line_item_resource_id": r, "line_item_usage_start_date": f"2026-03-0{d} 05:00:00", "line_item_unblended_cost": c}
             for r, d, c in [("arn:x/nat-1", 1, "10"), ("nat-1", 1, "2"), ("nat-1", 2, "5"), ("nat-2", 1, "7"), ("i-1", 1, "99")]]
    flows = [{"interface_id": i, "pkt_srcaddr": a, "dstaddr": "52.1.2.3", "action": "ACCEPT", "bytes": b, "packets": 1, "start": 1772323200}
             for i, a, b in [("e1", "10.0.0.1", 100), ("e2", "10.0.0.1", 50), ("e1", None, 50), ("e3", "10.0.0.2", 1), ("e9", "10.0.0.1", 9)]]
    gateways = [("e1", "nat-1", "nat_gateway"), ("e2", "nat-1", "nat_gateway"), ("e3", "nat-3", "nat_gateway"),
                ("e4", "nat-2", "nat_gateway"), ("e9", "i-1", "interface")]
    got = attribution.gateway_cost_shares(
        spark.createDataFrame([dict.fromkeys(COST_LINES.names) | r for r in lines], COST_LINES),
        spark.createDataFrame([dict.fromkeys(FLOW_RECORDS.names) | r for r in flows], FLOW_RECORDS),
        spark.createDataFrame(gateways, "interface_id string, resource_id string, interface_type string")).collect()
    assert {(r["usage_date"].day, *r[1:]) for r in got} == {
        (1, "nat-1", "10.0.0.1", 150, 0.75, 9.0), (1, "nat-1", None, 50, 0.25, 3.0), (1, "nat-3", "10.0.0.2", 1, 1.0, None),
        (1, "nat-2", None, None, None, 7.0), (2, "nat-1", None, None, None, 5.0)}


def test_cost_around_a_change(spark):
    day = dt.date(2026, 3, 10)
    costs = [(day + dt.timedelta(days=i), "i-1", 1.0 if i < 0 else 50.0 if i == 0 else 3.0) for i in range(-9, 10)]
    changes = [(i, r, "UPDATE", dt.datetime(2026, 3, d, 23)) for i, r, d in [
        (1, "i-1", 10), (2, "i-1", 10), (3, "i-2", 10), (4, None, 10), (5, "i-1", 25), (6, "i-1", 1)]]
    got = attribution.cost_around_changes(
        spark.createDataFrame(changes, "change_id long, resource_id string, change_type string, capture_time timestamp"),
        spark.createDataFrame(costs, "usage_date date, resource_id string, daily_egress_cost_usd double")).collect()
    assert {r["change_id"]: tuple(r)[4:] for r in got} == {
        1: (7.0, 21.0, 14.0), 2: (7.0, 21.0, 14.0), 3: (None,) * 3, 4: (None,) * 3, 5: (6.0, None, -6.0), 6: (None, 7.0, 7.0)}


def test_untagged_costs_are_shared_out(spark):
    lines = [{"line_item_usage_account_id": a, "resource_tags_user_application": t, "line_item_unblended_cost": c,
              "line_item_usage_type": "DataTransfer-Out-Bytes", "line_item_usage_start_date": "2026-03-01 05:00:00"}
             for a, t, c in [("1", "a", "10"), ("1", " A ", "20"), ("1", "b", "10"), ("1", None, "5"), ("1", " ", "3"),
                             ("2", None, "7"), ("3", "a", "-1"), ("3", None, "4"), ("4", "a", "x")]]
    got = attribution.application_charges(
        spark.createDataFrame([dict.fromkeys(COST_LINES.names) | r for r in lines], COST_LINES)).collect()
    assert {tuple(r)[1:] for r in got} == {
        ("1", "a", 30.0, 6.0, 36.0), ("1", "b", 10.0, 2.0, 12.0), ("2", None, 0.0, 7.0, 7.0),
        ("3", "a", -1.0, 0.0, -1.0), ("3", None, 0.0, 4.0, 4.0), ("4", "a", 0.0, 0.0, 0.0)}
