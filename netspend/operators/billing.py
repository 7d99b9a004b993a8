"""Billing line items to egress line items, daily egress costs and alarms.

Each function takes and returns a DataFrame, so they chain with
``DataFrame.transform``. Aggregations are plain ``groupBy`` aggregates: Spark
combines partial sums map-side before the shuffle, so a resource that carries
a large share of the rows costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netspend.functions.parsing import exact_sum, parse_number, usage_date, usage_start
from netspend.sources.schemas import DAILY_COST_KEYS

# The ten usage types that denote data transfer out, compared exactly.
EGRESS_USAGE_TYPES = (
    "DataTransfer-Out-Bytes",
    "CloudFront-Bytes-Out",
    "S3-Bytes-Out",
    "EC2-Instances-DataTransfer-Out-Bytes",
    "RDS-DataTransfer-Out-Bytes",
    "VPN-DataTransfer-Out-Bytes",
    "DataTransfer-Out-Bytes (Internet)",
    "DataTransfer-Out-Bytes (Region-to-Region)",
    "DataTransfer-Out-Bytes (Inter-Region)",
    "DataTransfer-Out-Bytes (AZ-to-AZ)",
)

LINE_ITEM_COLUMNS = ["identity_line_item_id", "usage_date", "service_code", "usage_type", "region",
                     "resource_id", "cost_usd", "usage_amount", "blended_cost_usd"]


def matched_egress_type(usage_type: Column, strip_region: bool = False) -> Column:
    """The egress type a usage type matches, or NULL.

    Exact, case-sensitive match; with ``strip_region`` a value that does not
    match is retried without its first ``-``-separated segment, so
    ``USE1-DataTransfer-Out-Bytes`` matches ``DataTransfer-Out-Bytes``.
    """
    direct = F.when(usage_type.isin(*EGRESS_USAGE_TYPES), usage_type)
    if not strip_region:
        return direct
    rest = F.when(F.instr(usage_type, "-") > 0,
                  F.substring(usage_type, F.instr(usage_type, "-") + 1, 1 << 20))
    stripped = F.when(rest.isin(*EGRESS_USAGE_TYPES), rest)
    return F.coalesce(direct, stripped)


def egress_line_items(cost_lines: DataFrame, strip_region: bool = False) -> DataFrame:
    """Egress line items with numbers parsed and the usage date derived.

    Repeated and restated rows are kept once per occurrence. With
    ``strip_region`` region-prefixed usage types also qualify, and the
    ``matched_usage_type`` column records the list entry that matched.
    """
    matched = matched_egress_type(F.col("line_item_usage_type"), strip_region)
    out = (cost_lines
           .withColumn("matched_usage_type", matched)
           .filter(F.col("matched_usage_type").isNotNull())
           .select(
               "identity_line_item_id",
               usage_date("line_item_usage_start_date").alias("usage_date"),
               F.col("product_servicecode").alias("service_code"),
               F.col("line_item_usage_type").alias("usage_type"),
               F.col("product_region").alias("region"),
               F.col("line_item_resource_id").alias("resource_id"),
               parse_number("line_item_unblended_cost").alias("cost_usd"),
               parse_number("line_item_usage_amount").alias("usage_amount"),
               parse_number("line_item_blended_cost").alias("blended_cost_usd"),
               "matched_usage_type",
               "resource_tags_user_application",
           ))
    cols = LINE_ITEM_COLUMNS + (["matched_usage_type"] if strip_region else [])
    return out.select(*cols)


def with_line_faults(cost_lines: DataFrame) -> DataFrame:
    """Egress billing lines, also those whose usage type is written with other case or spaces around it,
    with what keeps :func:`daily_egress_costs` from counting them or dating them."""
    usage_type = F.col("line_item_usage_type")
    meant = F.lower(F.trim(usage_type)).isin(*[t.lower() for t in EGRESS_USAGE_TYPES])
    return cost_lines.where(meant).withColumns({
        "unmatched_type": ~usage_type.isin(*EGRESS_USAGE_TYPES),
        "bad_date": usage_date("line_item_usage_start_date").isNull(),
        "bad_cost": parse_number("line_item_unblended_cost").isNull(),
        "bad_usage": parse_number("line_item_usage_amount").isNull()})


def daily_egress_costs(cost_lines: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Daily egress cost and usage per date, service, usage type, region and resource.

    ``extra_keys`` adds grouping keys: ``"application"`` (the application
    tag) or any billing column by name. NULL keys form their own groups; sums
    ignore NULL and are NULL when every value is NULL.
    """
    keyed = (cost_lines
             .filter(F.col("line_item_usage_type").isin(*EGRESS_USAGE_TYPES))
             .select(
                 usage_date("line_item_usage_start_date").alias("usage_date"),
                 F.col("product_servicecode").alias("service_code"),
                 F.col("line_item_usage_type").alias("usage_type"),
                 F.col("product_region").alias("region"),
                 F.col("line_item_resource_id").alias("resource_id"),
                 F.col("resource_tags_user_application").alias("application"),
                 parse_number("line_item_unblended_cost").alias("cost_usd"),
                 parse_number("line_item_usage_amount").alias("usage_amount"),
                 *[F.col(k) for k in extra_keys if k != "application"],
             ))
    keys = DAILY_COST_KEYS + list(extra_keys)
    return (keyed.groupBy(*keys)
            .agg(exact_sum("cost_usd").alias("daily_egress_cost_usd"),
                 exact_sum("usage_amount").alias("daily_egress_usage_amount"))
            .select(*DAILY_COST_KEYS, "daily_egress_cost_usd", "daily_egress_usage_amount",
                    *extra_keys))


def with_processing_timestamp(df: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Stamp every row with the run's start, truncated to the second."""
    stamp = run_time.replace(microsecond=0)
    return df.withColumn("processing_timestamp", F.lit(stamp).cast("timestamp"))


def latest_deliveries(cost_lines: DataFrame) -> DataFrame:
    """Each billing line once, in the version of its latest report delivery.

    One shuffle on the line id; copies delivered at the same time are equal,
    so any one of them stands for the line.
    """
    w = Window.partitionBy("identity_line_item_id").orderBy(F.col("report_delivered_at").desc())
    return (cost_lines.withColumn("_version", F.row_number().over(w))
            .filter(F.col("_version") == 1).drop("_version"))


def cost_snapshot(cost_lines: DataFrame) -> DataFrame:
    """Daily blended cost per service and usage type (level 'detail') plus a
    total per day (level 'day'), over all usage types, in one aggregation."""
    rows = (cost_lines
            .select(usage_date("line_item_usage_start_date").alias("usage_date"),
                    F.col("product_servicecode").alias("service_code"),
                    F.col("line_item_usage_type").alias("usage_type"),
                    parse_number("line_item_blended_cost").alias("blended"))
            .filter(F.col("usage_date").isNotNull()))
    grouped = rows.groupingSets(
        [["usage_date", "service_code", "usage_type"], ["usage_date"]],
        "usage_date", "service_code", "usage_type",
    ).agg(exact_sum("blended").alias("blended_cost_usd"),
          F.grouping_id().alias("_gid"))
    return grouped.select(
        F.when(F.col("_gid") == 0, "detail").otherwise("day").alias("level"),
        "usage_date", "service_code", "usage_type", "blended_cost_usd")


def daily_cost_alarm(cost_lines: DataFrame, service: str = "AmazonEC2",
                     usage_type: str = "DataTransfer-Out-Bytes",
                     cost_column: str = "line_item_blended_cost",
                     threshold: float = 100.0) -> DataFrame:
    """Daily state of a fixed-threshold cost alarm for one service and usage type.

    ALARM when the day's cost is strictly above ``threshold``, else OK; only
    days with rows appear.
    """
    rows = (cost_lines
            .filter((F.col("product_servicecode") == service)
                    & (F.col("line_item_usage_type") == usage_type))
            .select(usage_date("line_item_usage_start_date").alias("usage_date"),
                    parse_number(cost_column).alias("cost"))
            .filter(F.col("usage_date").isNotNull()))
    daily = rows.groupBy("usage_date").agg(
        F.coalesce(exact_sum("cost"), F.lit(0.0)).alias("daily_cost"))
    return daily.withColumn(
        "state", F.when(F.col("daily_cost") > F.lit(threshold), "ALARM").otherwise("OK"))


def alarm_transitions(alarm: DataFrame) -> DataFrame:
    """Days whose alarm state differs from the previous day with data.

    The first day counts as a change (``previous_state`` NULL); days without
    rows are skipped, so the state carries over them. The input has one row
    per day, so the ordered window holds at most one row per calendar day.
    """
    w = Window.orderBy("usage_date")
    with_prev = alarm.withColumn("previous_state", F.lag("state").over(w))
    return (with_prev.filter(~F.col("state").eqNullSafe(F.col("previous_state")))
            .select("usage_date", "daily_cost", "state", "previous_state"))


def delivery_lateness(cost_lines: DataFrame) -> DataFrame:
    """Billing lines by how many whole days after their usage start the report
    holding them arrived (NULL for unreadable start dates), with each bucket's
    share of all lines. Every row counts, repeats included; the spread of
    this table is what a streaming watermark delay must cover."""
    seconds = F.unix_seconds("report_delivered_at") - F.unix_seconds(usage_start("line_item_usage_start_date"))
    days = F.floor(seconds / 86400).cast("int")
    counts = cost_lines.groupBy(days.alias("lateness_days")).agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy())
    return counts.withColumn("share", F.col("lines") / total)


def restated_line_items(cost_lines: DataFrame) -> DataFrame:
    """Billing lines delivered at more than one time: first and latest
    delivery with their unblended cost and the change. One ``groupBy`` on the
    line id with ``min_by``/``max_by``; copies at the same time count once."""
    versions = (cost_lines.groupBy("identity_line_item_id", "report_delivered_at")
                .agg(F.first(parse_number("line_item_unblended_cost"), ignorenulls=True).alias("cost")))
    agg = versions.groupBy("identity_line_item_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("report_delivered_at").alias("first_delivered_at"),
        F.max("report_delivered_at").alias("latest_delivered_at"),
        F.min_by("cost", "report_delivered_at").alias("first_cost_usd"),
        F.max_by("cost", "report_delivered_at").alias("latest_cost_usd"))
    return (agg.filter(F.col("deliveries") > 1)
            .withColumn("cost_change_usd", F.col("latest_cost_usd") - F.col("first_cost_usd")))
