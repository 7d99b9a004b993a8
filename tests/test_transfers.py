"""Long transfers and the cost of single resources, against reference SQL and by hand."""

import datetime as dt

import pytest

from netspend.operators import destinations, flows
from netspend.plans import incidents, traffic
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("module, name", [
    (traffic, "sustained_transfer_job"), (traffic, "egress_hotspot_job"), (incidents, "cost_context_by_resource")])
def test_query_matches_reference_sql(spark, sf001, odd_dir, module, name):
    for folder in (sf001, odd_dir):
        assert assert_matches_sql(getattr(module, name)(spark, folder), folder, getattr(module, name.upper() + "_SQL")) > 0


def test_runs_cross_midnight_and_end_at_gaps(spark):
    day = dt.date(2026, 3, 1)
    rows = [("e1", "52.1.1.1", day, 22, 5, 1), ("e1", "52.1.1.1", day, 23, 5, 1), ("e1", "52.1.1.1", day, 23, 1, 1),
            ("e1", "52.1.1.1", day + dt.timedelta(1), 0, 5, 1), ("e1", "52.1.1.1", day + dt.timedelta(1), 2, 5, 1),
            (None, "52.1.1.1", day, 22, 5, 1)]
    got = flows.sustained_transfers(spark.createDataFrame(
        rows, "network_interface_id string, destination_ip string, flow_date date, flow_hour int, "
              "total_egress_bytes long, flow_count long")).selectExpr("network_interface_id", "hour(run_start)", "run_hours",
                                                                      "total_egress_bytes", "flow_count").collect()
    assert {tuple(r) for r in got} == {("e1", 22, 3, 16, 4), ("e1", 2, 1, 5, 1), (None, 22, 1, 5, 1)}


def test_hotspots_of_every_size(spark):
    sent = [("5.5.5.1", 300), ("5.5.5.2", 6), ("5.5.5.3", 6), ("9.1.1.1", 4), ("9.2.1.1", 7), ("7.7.7.7", 677)]
    rows = spark.createDataFrame(sent, "destination_ip string, total_egress_bytes long")
    assert {tuple(r) for r in destinations.traffic_hotspots(rows).collect()} == {
        ("5.5.5.1/32", 300, 300, 1), ("7.7.7.7/32", 677, 677, 1), ("5.5.5.0/24", 12, 312, 2), ("9.0.0.0/8", 11, 11, 2),
        ("0.0.0.0/0", 0, 1000, 0)}
    assert destinations.traffic_hotspots(rows.limit(0)).isEmpty()
