"""Who or what caused a cost that the bill states for a resource as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netspend.functions.parsing import exact_sum, parse_number, usage_date, utc_date
from netspend.operators.billing import matched_egress_type
from netspend.operators.flows import egress_flow_records
from netspend.operators.joins import broadcast_if_small


def _shared_by_bytes(sent: DataFrame, size: str, costs: DataFrame, keys: list[str]) -> DataFrame:
    """``day_cost`` of each of the ``keys``, divided among the rows of ``sent`` by their ``size``. Costs without
    such rows stay one row with the keys only."""
    days = sent.groupBy(*keys).agg(F.sum(size).alias("day_bytes")).join(costs, keys, "full_outer")
    shared = sent.join(broadcast_if_small(days), keys).withColumn("byte_share", F.col(size) / F.col("day_bytes"))
    shared = shared.select(*sent.columns, "byte_share", (F.col("byte_share") * F.col("day_cost")).alias("attributed_cost_usd"))
    idle = days.where("day_bytes is null").select(*keys, F.col("day_cost").alias("attributed_cost_usd"))
    return shared.unionByName(idle, allowMissingColumns=True)


def gateway_cost_shares(cost_lines: DataFrame, flows: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Each NAT gateway's daily cost, divided among the hosts that sent through it by their bytes.

    Hosts are told by the address before translation. Costs of a day without
    traffic stay one row without host, so the parts add up to the gateway's cost. Bytes and
    costs are summed before anything is joined, so a busy gateway is no hot key.
    """
    gateways = interfaces.where((F.col("interface_type") == "nat_gateway") & F.col("resource_id").isNotNull()).select(
        F.col("resource_id").alias("gateway_id"), "interface_id")
    keys = ["usage_date", "gateway_id"]
    costs = cost_lines.select(usage_date("line_item_usage_start_date").alias("usage_date"),
                              F.substring_index("line_item_resource_id", "/", -1).alias("gateway_id"),
                              parse_number("line_item_unblended_cost").alias("cost")).where("usage_date is not null")
    costs = costs.join(broadcast_if_small(gateways.select("gateway_id").distinct()), "gateway_id", "left_semi").groupBy(
        *keys).agg(exact_sum("cost").alias("day_cost"))
    hosts = egress_flow_records(flows).join(broadcast_if_small(gateways), "interface_id").groupBy(
        F.col("flow_date").alias("usage_date"), "gateway_id", F.col("pkt_srcaddr").alias("host_ip")).agg(
        F.sum("bytes").alias("host_bytes"))
    return _shared_by_bytes(hosts, "host_bytes", costs, keys)


def instance_cost_by_destination(daily_costs: DataFrame, outbound: DataFrame) -> DataFrame:
    """Each instance's daily egress cost, divided among the hours and destinations it sent data to by their bytes.

    Costs of a day without traffic stay one row without destination, so the parts add up to the instance's cost.
    ``outbound`` may be hourly flows or single records.
    """
    keys = ["usage_date", "instance_id"]
    costs = daily_costs.where(F.col("resource_id").startswith("i-") & F.col("usage_date").isNotNull()).groupBy(
        "usage_date", F.col("resource_id").alias("instance_id")).agg(exact_sum("daily_egress_cost_usd").alias("day_cost"))
    sent = outbound.where(F.col("instance_id").startswith("i-")).groupBy(
        F.col("flow_date").alias("usage_date"), "instance_id", "flow_hour", "destination_ip").agg(
        F.sum("total_egress_bytes").alias("egress_bytes"))
    return _shared_by_bytes(sent, "egress_bytes", costs, keys)


def application_charges(cost_lines: DataFrame) -> DataFrame:
    """Each day's egress cost of an account, charged to its applications.

    What untagged lines cost is shared out in proportion to the tagged costs. Without any of these, or if they add
    up to 0 or less, it stays in a row without application. Tags are compared in lower case without outer
    spaces. Lines are summed before they are shared, so only one row for each application and day is shuffled twice.
    """
    keys = ["usage_date", "account_id"]
    lines = cost_lines.where(matched_egress_type(F.col("line_item_usage_type")).isNotNull()).select(
        usage_date("line_item_usage_start_date").alias("usage_date"), F.col("line_item_usage_account_id").alias("account_id"),
        F.nullif(F.lower(F.trim("resource_tags_user_application")), F.lit("")).alias("application"),
        parse_number("line_item_unblended_cost").alias("cost")).where("usage_date is not null")
    sums = lines.groupBy(*keys, "application").agg(F.coalesce(exact_sum("cost"), F.lit(0.0)).alias("cost"))
    day, tagged = Window.partitionBy(*keys), F.col("application").isNotNull()
    sums = sums.withColumn("all_tagged", F.coalesce(exact_sum(F.when(tagged, F.col("cost")), day), F.lit(0.0))).withColumn(
        "untagged", F.coalesce(F.sum(F.when(~tagged, F.col("cost"))).over(day), F.lit(0.0)))
    is_shared = F.col("all_tagged") > 0
    part = F.when(~tagged, F.col("cost")).when(is_shared, F.col("untagged") * F.col("cost") / F.col("all_tagged")).otherwise(0.0)
    return sums.where(tagged | ~is_shared).select(
        *keys, "application", F.when(tagged, F.col("cost")).otherwise(0.0).alias("tagged_cost_usd"),
        part.alias("shared_cost_usd")).withColumn("charged_cost_usd", F.col("tagged_cost_usd") + F.col("shared_cost_usd"))


def cost_around_changes(changes: DataFrame, daily_costs: DataFrame, days: int = 7) -> DataFrame:
    """For each configuration change, the egress cost of its resource in the ``days`` before and after its date.

    Costs and changes are cut to one row for each resource and date. Sums over
    sliding ranges of dates then give both windows at once; no change is paired with cost rows.
    """
    dated = changes.select("change_id", "resource_id", "change_type", utc_date("capture_time").alias("change_date"))
    keys = ["resource_id", "date"]
    costs = daily_costs.where("resource_id is not null and usage_date is not null").groupBy(
        "resource_id", F.col("usage_date").alias("date")).agg(exact_sum("daily_egress_cost_usd").alias("cost"))
    asked = dated.where("resource_id is not null").select("resource_id", F.col("change_date").alias("date")).distinct()
    by_date = Window.partitionBy("resource_id").orderBy(F.unix_date("date"))
    sums = asked.withColumn("asked", F.lit(True)).join(costs, keys, "full_outer").select(
        *keys, "asked", exact_sum("cost", by_date.rangeBetween(-days, -1)).alias("cost_before_usd"),
        exact_sum("cost", by_date.rangeBetween(1, days)).alias("cost_after_usd")).where("asked")
    either = F.coalesce("cost_before_usd", "cost_after_usd").isNotNull()
    increase = F.coalesce("cost_after_usd", F.lit(0.0)) - F.coalesce("cost_before_usd", F.lit(0.0))
    return dated.join(sums.withColumnRenamed("date", "change_date"), ["resource_id", "change_date"], "left").select(
        "change_id", "resource_id", "change_type", "change_date", "cost_before_usd", "cost_after_usd",
        F.when(either, increase).alias("cost_increase_usd"))
