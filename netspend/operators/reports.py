"""Reports over daily egress costs and hourly egress flows.

Totals are ``groupBy`` aggregates with map-side partial sums; the one-pass
breakdown uses grouping sets (a single Expand and one shuffle); top-k reports
use ``orderBy().limit()``, which Spark plans as a per-task top-k followed by
one small merge (TakeOrderedAndProject), never a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netspend.functions.parsing import exact_sum, hour_start
from netspend.sources.schemas import DAILY_COST_COLUMNS, DAILY_COST_KEYS


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k (ties already broken)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def daily_cost_trend(costs: DataFrame) -> DataFrame:
    """Total egress cost and row count per non-NULL date."""
    return (costs.filter(F.col("usage_date").isNotNull())
            .groupBy("usage_date")
            .agg(exact_sum("daily_egress_cost_usd").alias("total_cost_usd"),
                 F.count(F.lit(1)).alias("rows")))


def cost_by_service(costs: DataFrame) -> DataFrame:
    """Total egress cost per non-NULL service over the whole period."""
    return (costs.filter(F.col("service_code").isNotNull())
            .groupBy("service_code")
            .agg(exact_sum("daily_egress_cost_usd").alias("total_cost_usd")))


BREAKDOWN_DIMENSIONS = ("service_code", "region", "usage_type", "resource_id")


def cost_breakdown(costs: DataFrame, dims: tuple[str, ...] = BREAKDOWN_DIMENSIONS) -> DataFrame:
    """Total cost and row count per value of each dimension, in one result.

    One grouping set per dimension; ``grouping_id`` tells which dimension a
    row belongs to, so a NULL value stays distinct from "not this dimension".
    """
    grouped = costs.groupingSets([[d] for d in dims], *dims).agg(
        exact_sum("daily_egress_cost_usd").alias("total_cost_usd"),
        F.count(F.lit(1)).alias("rows"),
        F.grouping_id(*dims).alias("_gid"))
    n = len(dims)
    name = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        name = F.when(F.col("_gid") == gid, F.lit(d)).otherwise(name)
        value = F.when(F.col("_gid") == gid, F.col(d).cast("string")).otherwise(value)
    return grouped.select(name.alias("dimension"), value.alias("dimension_value"),
                          "total_cost_usd", "rows")


def cost_seasonality(trend: DataFrame) -> DataFrame:
    """Mean daily egress cost per weekday (Monday 0) over the daily trend."""
    # Exact sum over the count of non-NULL totals: the mean does not depend
    # on the order in which partial sums meet.
    return (trend.groupBy(F.weekday("usage_date").alias("day_of_week"))
            .agg(F.count(F.lit(1)).alias("days"),
                 (exact_sum("total_cost_usd") / F.count("total_cost_usd")).alias("mean_daily_cost_usd")))


def top_spenders(costs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` resources with the highest total egress cost; ties by id."""
    totals = (costs.filter(F.col("resource_id").isNotNull())
              .groupBy("resource_id")
              .agg(exact_sum("daily_egress_cost_usd").alias("total_cost_usd"))
              .filter(F.col("total_cost_usd").isNotNull()))
    order = [F.col("total_cost_usd").desc(), F.col("resource_id").asc()]
    return _ranked(totals, order, k).select("rank", "resource_id", "total_cost_usd")


def daily_costs_preview(costs: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` daily-cost rows ordered by the five keys, NULL first."""
    order = [F.col(c).asc_nulls_first() for c in DAILY_COST_KEYS]
    return _ranked(costs.select(*DAILY_COST_COLUMNS), order, n).select("rank", *DAILY_COST_COLUMNS)


def hourly_bytes_trend(hourly: DataFrame) -> DataFrame:
    """Outbound bytes and flow records per UTC hour."""
    return (hourly.groupBy("flow_date", "flow_hour")
            .agg(F.sum("total_egress_bytes").alias("total_egress_bytes"),
                 F.sum("flow_count").alias("flow_count"))
            .select(hour_start("flow_date", "flow_hour").alias("hour_start"),
                    "total_egress_bytes", "flow_count"))


def top_destinations(hourly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` destinations with the most outbound bytes; ties by address text."""
    totals = hourly.groupBy("destination_ip").agg(
        F.sum("total_egress_bytes").alias("total_egress_bytes"))
    order = [F.col("total_egress_bytes").desc(), F.col("destination_ip").asc()]
    return _ranked(totals, order, k).select("rank", "destination_ip", "total_egress_bytes")


def _traffic(hourly: DataFrame, keys: list[str], distinct_of: str | None, distinct_name: str | None) -> DataFrame:
    aggs = [F.sum("total_egress_bytes").alias("total_egress_bytes"),
            F.sum("total_egress_packets").alias("total_egress_packets"),
            F.sum("flow_count").alias("flow_count")]
    if distinct_of:
        aggs.append(F.count_distinct(distinct_of).alias(distinct_name))
    return hourly.groupBy(*keys).agg(*aggs)


def traffic_profile(hourly: DataFrame, dims: list[str], distinct_of: str | None = None,
                    distinct_name: str | None = None) -> DataFrame:
    """Bytes, packets and flow records per chosen dimensions of the hourly
    rows, optionally with a distinct count of another column."""
    return _traffic(hourly, dims, distinct_of, distinct_name or (f"{distinct_of}_count" if distinct_of else None))


def traffic_by_source(hourly: DataFrame) -> DataFrame:
    """Bytes, packets, records and distinct destinations per source address."""
    return _traffic(hourly, ["source_ip"], "destination_ip", "destinations")


def traffic_by_destination(hourly: DataFrame) -> DataFrame:
    """Bytes, packets, records and distinct sending sources per destination."""
    return _traffic(hourly, ["destination_ip"], "source_ip", "sources")


def traffic_by_port(hourly: DataFrame) -> DataFrame:
    """Bytes, packets and records per destination port and protocol."""
    return _traffic(hourly, ["destination_port", "protocol"], None, None)


def _interpolated_median(sorted_values: Column) -> Column:
    """Median of a sorted array: the middle value, or the mean of the two
    middle values written as a/2 + b/2 (both halves exact, one rounding)."""
    n = F.size(sorted_values)
    a = F.get(sorted_values, F.floor((n - 1) / 2).cast("int"))
    b = F.get(sorted_values, F.ceil((n - 1) / 2).cast("int"))
    return a * 0.5 + b * 0.5


def resource_spike_days(costs: DataFrame, factor: float = 5.0) -> DataFrame:
    """Resource-days whose egress cost is at least ``factor`` times the
    resource's median daily cost.

    Costs are first totalled per (resource, day); the median is taken from
    the resource's sorted daily costs in a window whose partition holds one
    row per day of the resource, so its size is bounded by the calendar, not
    the data.
    """
    days = (costs.filter(F.col("resource_id").isNotNull() & F.col("usage_date").isNotNull())
            .groupBy("resource_id", "usage_date")
            .agg(exact_sum("daily_egress_cost_usd").alias("daily_cost_usd"))
            .filter(F.col("daily_cost_usd").isNotNull()))
    values = F.array_sort(F.collect_list("daily_cost_usd").over(Window.partitionBy("resource_id")))
    with_median = days.withColumn("_v", values).withColumn("median_daily_cost_usd", _interpolated_median(F.col("_v")))
    with_median = with_median.drop("_v")
    return (with_median.filter((F.col("median_daily_cost_usd") > 0)
                               & (F.col("daily_cost_usd") >= F.lit(factor) * F.col("median_daily_cost_usd")))
            .withColumn("spike_ratio", F.col("daily_cost_usd") / F.col("median_daily_cost_usd")))


def egress_unit_prices(lines: DataFrame) -> DataFrame:
    """Effective cost per unit of usage by service, region and usage type,
    over egress line items (NULL keys grouped; NULL price when usage is 0 or
    unknown)."""
    agg = lines.groupBy("service_code", "region", "usage_type").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("cost_usd").alias("total_cost_usd"),
        exact_sum("usage_amount").alias("total_usage_amount"))
    return agg.withColumn("cost_per_unit", F.when(F.col("total_usage_amount") != 0,
                                                  F.col("total_cost_usd") / F.col("total_usage_amount")))


def sort_daily_costs(costs: DataFrame) -> DataFrame:
    """Daily costs ascending by date, service and usage type (a global sort;
    writers sort within partitions instead)."""
    return costs.orderBy("usage_date", "service_code", "usage_type")


def sort_hourly_flows(hourly: DataFrame) -> DataFrame:
    """Hourly flows ascending by date, hour, then bytes."""
    return hourly.orderBy("flow_date", "flow_hour", "total_egress_bytes")


def preview(df: DataFrame, order: list, n: int = 5) -> DataFrame:
    """The first ``n`` rows in an explicit order, with ``rank`` 1..n."""
    if not order:
        raise ValueError("preview needs an order")
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return _ranked(df, cols, n)
