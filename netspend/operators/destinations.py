"""Destinations that are new, and networks that receive much of the traffic."""

from __future__ import annotations

from ipaddress import ip_network

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netspend.functions.network import ipv4_to_long
from netspend.session import new_work_dir


def first_seen(hourly: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """``destination_ip`` and ``first_date``, the earliest date on which data was sent to it.
    ``index`` is an earlier result; it need not cover the same traffic."""
    dates = hourly.select("destination_ip", F.col("flow_date").alias("first_date"))
    dates = dates if index is None else dates.unionByName(index)
    return dates.groupBy("destination_ip").agg(F.min("first_date").alias("first_date"))


def new_destinations(hourly: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """The senders to each new destination on its first date, with bytes and flow records.

    Without ``index``, the destinations of the earliest date are the known ones. With
    the ``first_seen`` of all earlier traffic, all that it doesn't hold are new. Either
    way, a destination is reported for one date only.
    """
    firsts = first_seen(hourly)
    if index is None:
        firsts = firsts.where(F.col("first_date") > F.lit(hourly.agg(F.min("flow_date")).first()[0]))
    else:
        firsts = firsts.join(index, "destination_ip", "left_anti")
    sent = hourly.groupBy(F.col("flow_date").alias("first_date"), "destination_ip", "network_interface_id").agg(
        F.sum("total_egress_bytes").alias("total_egress_bytes"), F.sum("flow_count").alias("flow_count"))
    return sent.join(firsts, ["destination_ip", "first_date"], "left_semi").select(
        "first_date", "destination_ip", "network_interface_id", "total_egress_bytes", "flow_count")


def traffic_hotspots(outbound: DataFrame, parts: int = 100, prefixes: tuple[int, ...] = (32, 24, 16, 8, 0)) -> DataFrame:
    """Networks that receive at least one of ``parts`` equal parts of all bytes, from the longest prefix to the shortest.

    Bytes that a longer hotspot explains count in ``all_bytes`` only, not in ``own_bytes``. The shortest prefix takes the
    rest, whatever its size. At most ``parts`` networks of each other prefix can qualify, so only these leave the cluster.
    """
    spark = outbound.sparkSession
    path = new_work_dir(spark, "bytes-by-address")
    outbound.groupBy(ipv4_to_long("destination_ip").alias("address")).agg(
        F.sum("total_egress_bytes").alias("bytes")).write.parquet(path)
    sent = spark.read.parquet(path)
    total = sent.agg(F.sum("bytes")).first()[0] or 0
    found, covered = [], F.lit(False)
    for bits in prefixes:
        network = F.col("address") - F.col("address") % (1 << 32 - bits)
        own = F.sum(F.when(~covered, F.col("bytes")).otherwise(0))
        large = sent.groupBy(network.alias("network")).agg(
            own.alias("own"), F.sum("bytes").alias("all"), F.count_if(~covered).alias("addresses"))
        if bits != prefixes[-1]:
            large = large.where(F.col("own").cast("decimal(38,0)") * parts >= total)
        rows = large.collect()
        found += [(str(ip_network((r["network"], bits))), r["own"], r["all"], r["addresses"]) for r in rows]
        covered = covered | network.isin([r["network"] for r in rows])
    return spark.createDataFrame(found, "cidr string, own_bytes long, all_bytes long, own_destinations long")
