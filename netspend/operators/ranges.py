"""Which network an IPv4 address belongs to, by longest prefix.

A range of n bits holds the addresses whose first n bits equal its own, so an
address is looked up with plain equality joins, one for each prefix length that
occurs (33 at most): no address is compared with a list of ranges, and none is
repeated. Ranges are broadcast within a fixed number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netspend.functions.network import cidr_bounds_col
from netspend.operators.joins import BROADCAST_MAX_ROWS


def network_table(ranges: DataFrame, value: Column, keys: tuple[str, ...] = ()) -> DataFrame:
    """Ranges (``cidr``) as ``prefix_length``, ``network`` and ``value``. Of equal
    ranges, within ``keys`` if given, the smallest value stays. Malformed ranges are left out."""
    first, last = cidr_bounds_col("cidr")
    length = F.lit(32) - F.round(F.log2(last - first + 1)).cast("int")
    rows = ranges.select(length.alias("prefix_length"), first.alias("network"), value.alias("value"), *keys)
    return rows.where(F.col("network").isNotNull()).groupBy("prefix_length", "network", *keys).agg(F.min("value").alias("value"))


def _sides(networks: DataFrame, max_broadcast_rows: int) -> list[tuple[int, DataFrame]]:
    """The networks of each prefix length, the longest first."""
    sizes = {r["prefix_length"]: r["count"] for r in networks.groupBy("prefix_length").count().collect()}
    small = sum(sizes.values()) <= max_broadcast_rows
    sides = [(n, networks.where(F.col("prefix_length") == n)) for n in sorted(sizes, reverse=True)]
    return [(n, F.broadcast(side) if small else side) for n, side in sides]


def _network(address: str, length: int) -> Column:
    return F.col(address) - F.pmod(F.col(address), F.lit(1 << 32 - length))


def with_longest_match(df: DataFrame, address: str, networks: DataFrame, name: str, keys: dict[str, str] | None = None,
                       max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add ``name``: the value of the longest range that holds the numeric ``address``, or NULL.
    ``keys`` names columns of ``df`` that must equal columns of ``networks``."""
    keys, found = keys or {}, []
    for n, side in _sides(networks, max_broadcast_rows):
        found.append(f"_{name}_{n}")
        side = side.select(F.col("network").alias("_network"), F.col("value").alias(found[-1]),
                           *[F.col(k).alias(f"_{k}") for k in keys.values()])
        same = _network(address, n) == F.col("_network")
        for own, other in keys.items():
            same &= F.col(own) == F.col(f"_{other}")
        df = df.join(side, same, "left").drop("_network", *[f"_{k}" for k in keys.values()])
    value = F.coalesce(*found) if found else F.lit(None).cast(networks.schema["value"].dataType)
    return df.withColumn(name, value).drop(*found)


def outside_networks(df: DataFrame, address: str, networks: DataFrame,
                     max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows whose numeric ``address`` lies in no range."""
    for n, side in _sides(networks, max_broadcast_rows):
        side = side.select(F.col("network").alias("_network")).distinct()
        df = df.join(side, _network(address, n) == F.col("_network"), "left_anti")
    return df
