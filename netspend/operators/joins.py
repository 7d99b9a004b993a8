"""Join helpers and the cost-to-traffic joins.

``broadcast_if_small`` is the one place a join side is broadcast: it counts
the side first and broadcasts only under a fixed row bound, leaving larger
sides to a shuffle join (which adaptive execution may still convert at run
time from measured sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netspend.functions.parsing import exact_sum
from netspend.sources.schemas import DAILY_COST_COLUMNS, HOURLY_FLOW_COLUMNS

# Largest row count sent to every executor (narrow dimension rows of a few
# hundred bytes keep this well under 100 MB); larger sides are shuffle-joined.
BROADCAST_MAX_ROWS = 250_000
# Shares into which the cost rows of each date are dealt before they meet the date's flows.
DATE_SHARES = 8


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The count runs on the (small) side only; beyond the bound the caller's
    join falls back to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def costs_with_flows_by_date(costs: DataFrame, hourly: DataFrame) -> DataFrame:
    """Left join of daily cost rows to every hourly flow row of the same date.

    Many-to-many by design (an exploration table): the output has one row per
    cost row and flow row of equal date, or one row with NULL flow columns.
    The input is small beside the output, so the cost rows of a date are dealt into
    shares, each with all flows of the date. The number of partitions is explicit:
    chosen by the input's size, a single task might write all pairs.
    """
    spark = costs.sparkSession
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    share = F.pmod(F.xxhash64(*DAILY_COST_COLUMNS), F.lit(DATE_SHARES))
    dealt = costs.select(*DAILY_COST_COLUMNS, share.alias("share")).repartition(tasks, "usage_date", "share")
    flows = (hourly.select(*HOURLY_FLOW_COLUMNS, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(DATE_SHARES - 1).cast("long")))
                           .alias("flow_share")).repartition(tasks, "flow_date", "flow_share"))
    matches = (dealt["usage_date"] == flows["flow_date"]) & (dealt["share"] == flows["flow_share"])
    return dealt.join(flows, matches, "left").select(*DAILY_COST_COLUMNS, *HOURLY_FLOW_COLUMNS)


def with_daily_traffic(costs: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add the day's outbound bytes, packets and flow count to each cost row.

    The traffic is first totalled per date (one row per day, so a small
    side), then left-joined: no cost row is duplicated or dropped.
    """
    daily = (hourly.groupBy("flow_date")
             .agg(F.sum("total_egress_bytes").alias("day_egress_bytes"),
                  F.sum("total_egress_packets").alias("day_egress_packets"),
                  F.sum("flow_count").alias("day_flow_count")))
    joined = costs.select(*DAILY_COST_COLUMNS).join(
        F.broadcast(daily), costs["usage_date"] == daily["flow_date"], "left")
    return joined.select(*DAILY_COST_COLUMNS, "day_egress_bytes", "day_egress_packets", "day_flow_count")


def instance_cost_and_traffic(costs: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per instance and date, egress cost beside outbound bytes.

    Both sides are aggregated to (date, instance) first, then full-outer
    joined, so each side contributes one row per key and no pair fan-out.
    """
    cost_side = (costs.filter(F.col("resource_id").startswith("i-") & F.col("usage_date").isNotNull())
                 .groupBy(F.col("usage_date"), F.col("resource_id").alias("instance_id"))
                 .agg(exact_sum("daily_egress_cost_usd").alias("egress_cost_usd"),
                      exact_sum("daily_egress_usage_amount").alias("egress_usage_amount")))
    flow_side = (hourly.filter(F.col("instance_id").startswith("i-") & F.col("flow_date").isNotNull())
                 .groupBy(F.col("flow_date").alias("usage_date"), "instance_id")
                 .agg(F.sum("total_egress_bytes").alias("egress_bytes"),
                      F.sum("flow_count").alias("flow_count")))
    return (cost_side.join(flow_side, ["usage_date", "instance_id"], "full_outer")
            .select("usage_date", "instance_id", "egress_cost_usd", "egress_usage_amount",
                    "egress_bytes", "flow_count"))
