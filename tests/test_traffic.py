"""Traffic queries against their reference SQL, the IPv4 parser against
Python's ``ipaddress``, and hand-worked address cases."""

import ipaddress
import random

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from netspend.functions.network import ipv4_to_long, is_public_ipv4
from netspend.operators import destinations, joins
from netspend.operators.ranges import network_table, outside_networks, with_longest_match
from netspend.plans import traffic as plans
from tests.compare import assert_matches_sql

QUERIES = [
    "flow_hourly_egress_job", "egress_flow_records", "flow_private_source_flag", "flow_address_classes",
    "hourly_bytes_trend", "top_destinations", "traffic_by_source", "traffic_by_destination",
    "traffic_by_port", "flows_outside_vpc", "flow_resource_attribution", "costs_flows_by_date",
    "daily_traffic_features", "instance_cost_and_traffic", "unattributed_flow_interfaces",
    "internetwork_transfer_job", "new_destination_job",
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, sf0001, name):
    df = getattr(plans, name)(spark, sf0001)
    assert assert_matches_sql(df, sf0001, getattr(plans, name.upper() + "_SQL")) > 0


@pytest.mark.parametrize("name", ["flows_outside_vpc", "flow_address_classes", "traffic_by_source"])
def test_query_on_odd_tables(spark, odd_dir, name):
    df = getattr(plans, name)(spark, odd_dir)
    assert_matches_sql(df, odd_dir, getattr(plans, name.upper() + "_SQL"))


def test_pairs_of_one_date_come_from_several_tasks(spark):
    costs = spark.range(0, 400, numPartitions=1).selectExpr(
        "date'2026-01-01' AS usage_date", "'AmazonEC2' AS service_code", "'DataTransfer-Out-Bytes' AS usage_type",
        "'us-east-1' AS region", "concat('i-', id) AS resource_id", "1D AS daily_egress_cost_usd", "1D AS daily_egress_usage_amount")
    flows = spark.range(0, 50, numPartitions=1).selectExpr(
        "date'2026-01-01' AS flow_date", "1 AS flow_hour", "'10.0.0.1' AS source_ip", "concat('198.51.100.', id) AS destination_ip",
        "443 AS destination_port", "6 AS protocol", "'vpc' AS vpc_id", "'i-1' AS instance_id", "'eni-1' AS network_interface_id",
        "1L AS total_egress_bytes", "1L AS total_egress_packets", "1L AS flow_count")
    pairs = joins.costs_with_flows_by_date(costs, flows)
    by_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(by_task) == 400 * 50 == pairs.select("resource_id", "destination_ip").distinct().count()
    assert len(by_task) > 2


CASES = [
    ("10.0.0.0", False), ("172.16.0.0", False), ("172.31.255.255", False), ("192.168.0.1", False),
    ("172.15.255.255", True), ("172.32.0.0", True), ("192.0.2.1", True), ("100.20.2.1", True),
    ("100.64.3.7", True), ("0.0.0.0", True),
    (None, False), ("-", False), ("300.1.1.1", False), ("2001:db8::1", False), ("", False),
    (" 52.1.2.3", False), ("10.0.0", False), ("1.2.3.4.5", False), ("1.2.3.-4", False), ("1.2.3.4\n", False),
]


def test_public_address_cases(spark):
    df = spark.createDataFrame([(a,) for a, _ in CASES], "a string")
    got = [r[0] for r in df.select(is_public_ipv4("a")).collect()]
    assert got == [e for _, e in CASES]


def _expected(text):
    try:
        parts = text.split(".")
        if len(parts) != 4 or not all(p.isdigit() and p.isascii() and 1 <= len(p) <= 3 for p in parts):
            return None
        return int(ipaddress.IPv4Address(".".join(str(int(p)) for p in parts)))
    except ValueError:
        return None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.tuples(*[st.integers(0, 300)] * 4).map(lambda t: ".".join(map(str, t))),
    st.text(alphabet="0123456789.: -abf", max_size=16)), min_size=1, max_size=30))
def test_ipv4_parser_matches_ipaddress(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    got = [r[0] for r in df.select(ipv4_to_long("a")).collect()]
    assert got == [_expected(t) for t in texts]


def test_hourly_totals_conserved_by_repartitioning(spark, sf0001):
    from netspend.operators import flows
    from netspend.sources.tables import read_table
    recs = read_table(spark, sf0001, "flow_records")
    a = flows.hourly_egress_flows(recs).agg(F.sum("total_egress_bytes"), F.sum("flow_count")).first()
    b = flows.hourly_egress_flows(recs.repartition(17)).agg(F.sum("total_egress_bytes"), F.sum("flow_count")).first()
    c = flows.egress_flow_records(recs).agg(F.sum("bytes"), F.count("*")).first()
    assert tuple(a) == tuple(b) == tuple(c)


def test_outside_ranges_both_strategies_agree(spark, sf0001):
    from netspend.operators import flows
    from netspend.sources.tables import read_table
    recs, ranges = read_table(spark, sf0001, "flow_records"), read_table(spark, sf0001, "vpc_ranges")
    small = flows.hourly_flows_outside_ranges(recs, ranges)
    large = flows.hourly_flows_outside_ranges(recs, ranges, max_broadcast_rows=1)
    from tests.compare import normalized
    assert normalized(small.collect()) == normalized(large.collect())


def test_private_source_rule_cases(spark):
    from netspend.operators import flows
    from netspend.sources.schemas import FLOW_RECORDS
    base = {f.name: None for f in FLOW_RECORDS.fields}
    rows = [dict(base, srcaddr=s, dstaddr="52.1.2.3", action="ACCEPT", bytes=10, packets=1, start=1772323200,
                 interface_id="eni-1") for s in ("10.1.2.3", "172.20.0.9", "8.8.8.8", "-", "300.1.1.1", "192.168.1.1")]
    df = spark.createDataFrame(rows, FLOW_RECORDS)
    kept = sorted(r["source_ip"] for r in flows.hourly_egress_flows(df, require_private_source=True).collect())
    assert kept == ["10.1.2.3", "172.20.0.9", "192.168.1.1"]
    assert flows.hourly_egress_flows(df).count() == 6


def test_longest_match_against_ipaddress(spark):
    """Nested, equal and malformed ranges, broadcast and joined by shuffle."""
    rng = random.Random(4)
    ranges = {f"10.{rng.randint(0, 3)}.{rng.choice([0, 64, 128])}.{rng.choice([0, 7])}/{n}" for n in (0, 8, 9, 15, 16, 18, 25, 31, 32)
              for _ in range(4)}
    rows = [(c, v) for c in ranges for v in ("b", "a")] + [("10.0.0.0", "x"), ("10.0.0.0/33", "x"), (None, "x")]
    table = network_table(spark.createDataFrame(rows, "cidr string, vpc_id string"), F.concat("vpc_id", F.lit(" "), "cidr"))
    texts = [f"10.{rng.randint(0, 4)}.{rng.choice([0, 64, 130])}.{rng.randint(0, 9)}" for _ in range(200)] + ["11.0.0.1", "::1"]
    addresses = spark.createDataFrame([(t,) for t in texts], "a string").withColumn("n", ipv4_to_long("a"))

    def expected(text):
        nets = [(ipaddress.ip_network(c, strict=False), c) for c in ranges]
        held = [(-n.prefixlen, f"a {c}") for n, c in nets if ipaddress.ip_address(text) in n]
        return min(held)[1] if held else None

    for bound in (1000, 1):
        got = with_longest_match(addresses, "n", table, "found", max_broadcast_rows=bound).select("a", "found").distinct().collect()
        assert {(r["a"], r["found"]) for r in got} == {(t, expected(t)) for t in texts}
    assert outside_networks(addresses.where("n is not null"), "n", table.where("prefix_length > 8")).count() == sum(
        not any(ipaddress.ip_address(t) in ipaddress.ip_network(c, strict=False) for c in ranges if not c.endswith(("/0", "/8")))
        for t in texts[:-1])


def test_new_destinations_are_reported_once(spark, sf0001):
    from netspend.plans.traffic import load_hourly_flows
    hourly = load_hourly_flows(spark, sf0001).cache()
    days = [r[0] for r in hourly.select("flow_date").distinct().orderBy("flow_date").collect()]
    index, found = destinations.first_seen(hourly.where(F.col("flow_date") == days[0])), []
    for first, last in ((1, 9), (10, len(days) - 1)):
        batch = hourly.where(F.col("flow_date").between(days[first], days[last]))
        found += destinations.new_destinations(batch, index).collect()
        index = destinations.first_seen(batch, index).checkpoint()
    whole = destinations.new_destinations(hourly).collect()
    assert sorted(map(str, found)) == sorted(map(str, whole)) and len({r["destination_ip"] for r in whole}) == len(
        {(r["destination_ip"], r["first_date"]) for r in whole})
