"""Flow records to outbound (egress) flows and hourly traffic aggregates.

The filters are column expressions the Parquet scan can partly take over
(``action = 'ACCEPT'``, ``bytes > 0``); the address tests are integer
comparisons. Aggregation is a ``groupBy`` with map-side partial sums, so an
instance or destination that holds a large share of records is combined per
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netspend.functions.network import PRIVATE_CIDRS, in_cidrs, ipv4_to_long, is_private_ipv4, is_public_ipv4
from netspend.functions.parsing import epoch_date, epoch_hour
from netspend.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from netspend.operators.ranges import network_table, outside_networks, with_longest_match
from netspend.sources.schemas import HOURLY_FLOW_COLUMNS, HOURLY_FLOW_KEYS


def accepted_flows(flows: DataFrame) -> DataFrame:
    """Records with action exactly ACCEPT and more than 0 bytes."""
    return flows.filter((F.col("action") == "ACCEPT") & (F.col("bytes") > 0))


def with_flow_time(flows: DataFrame) -> DataFrame:
    """Add ``flow_date`` and ``flow_hour``: the UTC date and hour of ``start``."""
    return (flows.withColumn("flow_date", epoch_date("start"))
            .withColumn("flow_hour", epoch_hour("start")))


def _private_test(col: str, private_cidrs: tuple[str, ...]):
    """(is well-formed IPv4 and outside, is well-formed IPv4 and inside) the ranges."""
    if tuple(private_cidrs) == PRIVATE_CIDRS:
        return is_public_ipv4(col), F.coalesce(is_private_ipv4(col), F.lit(False))
    n = ipv4_to_long(col)
    inside = F.coalesce(in_cidrs(n, private_cidrs), F.lit(False))
    return n.isNotNull() & ~inside, n.isNotNull() & inside


def egress_flow_records(flows: DataFrame, require_private_source: bool = False,
                        private_cidrs: tuple[str, ...] = PRIVATE_CIDRS) -> DataFrame:
    """Accepted, non-empty records to an IPv4 destination outside the private
    ranges (RFC 1918 by default), with date and hour.

    With ``require_private_source`` the source must also be a well-formed
    IPv4 address inside those ranges.
    """
    outside_dst, _ = _private_test("dstaddr", private_cidrs)
    out = accepted_flows(flows).filter(outside_dst)
    if require_private_source:
        _, inside_src = _private_test("srcaddr", private_cidrs)
        out = out.filter(inside_src)
    return with_flow_time(out)


def _hourly(records: DataFrame) -> DataFrame:
    keyed = records.select(
        "flow_date", "flow_hour",
        F.col("srcaddr").alias("source_ip"), F.col("dstaddr").alias("destination_ip"),
        F.col("dstport").alias("destination_port"), "protocol", "vpc_id", "instance_id",
        F.col("interface_id").alias("network_interface_id"), "bytes", "packets")
    return (keyed.groupBy(*HOURLY_FLOW_KEYS)
            .agg(F.sum("bytes").alias("total_egress_bytes"),
                 F.sum("packets").alias("total_egress_packets"),
                 F.count(F.lit(1)).alias("flow_count"))
            .select(*HOURLY_FLOW_COLUMNS))


def hourly_egress_flows(flows: DataFrame, require_private_source: bool = False,
                        private_cidrs: tuple[str, ...] = PRIVATE_CIDRS) -> DataFrame:
    """Hourly outbound traffic per connection key (nine keys, NULLs grouped)."""
    return _hourly(egress_flow_records(flows, require_private_source, private_cidrs))


def outbound_records(flows: DataFrame) -> DataFrame:
    """Outbound flow records in the columns of the hourly rows. Reports over fewer keys sum
    these at once, instead of summing by all nine keys first."""
    return egress_flow_records(flows).select(
        "flow_date", "flow_hour", F.col("srcaddr").alias("source_ip"), F.col("dstaddr").alias("destination_ip"),
        F.col("dstport").alias("destination_port"), "protocol", "vpc_id", "instance_id",
        F.col("interface_id").alias("network_interface_id"), F.col("bytes").alias("total_egress_bytes"),
        F.col("packets").alias("total_egress_packets"), F.lit(1).cast("long").alias("flow_count"))


def address_classes(flows: DataFrame) -> DataFrame:
    """Every distinct destination text with its record count, numeric value
    and class: 'private', 'public' or 'invalid' (not well-formed IPv4)."""
    counts = (flows.filter(F.col("dstaddr").isNotNull())
              .groupBy(F.col("dstaddr").alias("address")).agg(F.count(F.lit(1)).alias("records")))
    n = ipv4_to_long("address")
    return counts.select(
        "address", n.alias("address_long"),
        F.when(n.isNull(), "invalid")
         .when(in_cidrs(n, PRIVATE_CIDRS), "private")
         .otherwise("public").alias("address_class"),
        "records")


def hourly_flows_outside_ranges(flows: DataFrame, ranges: DataFrame,
                                max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hourly traffic to addresses outside every listed network range.

    With a range table within the broadcast bound, the anti joins run on the
    records, map-side, so traffic inside the organisation's ranges never
    enters the aggregation shuffle. With a larger table, records are
    aggregated by the nine keys first (the destination is a key) and the
    smaller hourly result is shuffle-joined against the ranges.
    """
    networks = network_table(ranges, F.lit(True))
    records = with_flow_time(accepted_flows(flows).withColumn("_address", ipv4_to_long("dstaddr"))).filter(
        F.col("_address").isNotNull())
    if networks.count() <= max_broadcast_rows:
        return _hourly(outside_networks(records, "_address", networks, max_broadcast_rows))
    hourly = _hourly(records).withColumn("_address", ipv4_to_long("destination_ip"))
    return outside_networks(hourly, "_address", networks, max_broadcast_rows).drop("_address")


def internetwork_transfers(flows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Daily traffic between networks of the organisation, as their senders record it.

    ``ranges`` has ``vpc_id``, ``cidr`` and ``region``. A record counts if its source lies in a
    range of the record's own network and its destination only in ranges of others. The longest
    range decides, then the smaller network and region. Networks and regions enter the
    aggregation with their daily sums only.
    """
    own = network_table(ranges, F.col("region"), keys=("vpc_id",))
    everyone = network_table(ranges, F.struct("vpc_id", "region"))
    records = with_flow_time(accepted_flows(flows)).select(
        "flow_date", "vpc_id", "bytes", ipv4_to_long("srcaddr").alias("_source"), ipv4_to_long("dstaddr").alias("_destination"))
    same_network = {"vpc_id": "vpc_id"}
    records = with_longest_match(records, "_source", own, "source_region", same_network).where("source_region is not null")
    records = with_longest_match(records, "_destination", own, "own_region", same_network).where("own_region is null")
    records = with_longest_match(records, "_destination", everyone, "other").where("other is not null")
    keys = ["flow_date", "source_vpc_id", "source_region", "destination_vpc_id", "destination_region"]
    sums = records.select("flow_date", F.col("vpc_id").alias("source_vpc_id"), "source_region",
                          F.col("other.vpc_id").alias("destination_vpc_id"),
                          F.col("other.region").alias("destination_region"), "bytes").groupBy(*keys).agg(
        F.sum("bytes").alias("transfer_bytes"), F.count(F.lit(1)).alias("flow_count"))
    return sums.select(*keys, (F.col("source_region") != F.col("destination_region")).alias("crosses_region"),
                       "transfer_bytes", "flow_count")


def attribute_flows(hourly: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Add the resource id, interface type and subnet behind each hourly row.

    Interface ids are unique in the inventory, so the left join neither
    duplicates nor drops rows; the inventory is broadcast when small.
    """
    inv = broadcast_if_small(interfaces.select(
        F.col("interface_id").alias("_iface"), "resource_id", "interface_type",
        F.col("subnet_id").alias("_subnet")))
    joined = hourly.join(inv, hourly["network_interface_id"] == inv["_iface"], "left")
    return joined.select(*HOURLY_FLOW_KEYS, "total_egress_bytes", "resource_id",
                         "interface_type", F.col("_subnet").alias("subnet_id"))


def unattributed_interfaces(hourly: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Outbound traffic per interface id absent from the inventory (NULL ids
    included as their own row): hourly rows, bytes and flow records."""
    known = broadcast_if_small(interfaces.select(F.col("interface_id").alias("_iface")).distinct())
    missing = hourly.join(known, hourly["network_interface_id"] == known["_iface"], "left_anti")
    return (missing.groupBy("network_interface_id")
            .agg(F.count(F.lit(1)).alias("hourly_rows"), F.sum("total_egress_bytes").alias("total_egress_bytes"),
                 F.sum("flow_count").alias("flow_count")))


def sustained_transfers(outbound: DataFrame) -> DataFrame:
    """Runs of consecutive hours in which an interface sent data to the same destination.

    ``outbound`` may be hourly flows or single records. A pair has one row for each hour before its hours are put in
    order, so even the busiest pair is a small group.
    """
    pair = ["network_interface_id", "destination_ip"]
    hour = (F.unix_date("flow_date").cast("long") * 24 + F.col("flow_hour")).alias("hour")
    hours = outbound.groupBy(*pair, hour).agg(F.sum("total_egress_bytes").alias("bytes"), F.sum("flow_count").alias("flows"))
    run = F.col("hour") - F.row_number().over(Window.partitionBy(*pair).orderBy("hour"))
    return hours.withColumn("run", run).groupBy(*pair, "run").agg(
        F.timestamp_seconds(F.min("hour") * 3600).alias("run_start"), F.count(F.lit(1)).alias("run_hours"),
        F.sum("bytes").alias("total_egress_bytes"), F.sum("flows").alias("flow_count")).drop("run")
