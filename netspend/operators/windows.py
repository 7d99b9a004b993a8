"""Window features over daily egress costs.

Lags and rolling means first total usage to one row per (service, region,
date), so each window partition holds at most one row per calendar day of its
key, however many resources feed it. The regional share uses a grouped total
joined back on (region, date) instead of a window, so a busy region-day is
summed with map-side partial aggregation rather than buffered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netspend.functions.parsing import exact_sum
from netspend.sources.schemas import DAILY_COST_KEYS


def daily_usage_by_service_region(costs: DataFrame) -> DataFrame:
    """Usage totalled per (service_code, region, usage_date), NULL keys grouped,
    rows with NULL date left out."""
    return (costs.filter(F.col("usage_date").isNotNull())
            .groupBy("service_code", "region", "usage_date")
            .agg(exact_sum("daily_egress_usage_amount").alias("usage_amount")))


SERIES_KEYS = ("service_code", "region")


def _series_window(keys: tuple[str, ...], order: str) -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def with_lags(daily: DataFrame, offsets: tuple[int, ...] = (1, 7), keys: tuple[str, ...] = SERIES_KEYS,
              value: str = "usage_amount", order: str = "usage_date") -> DataFrame:
    """The value of the row ``k`` rows before, per key, by row offset (not
    calendar days), as ``usage_lag_<k>``."""
    w = _series_window(keys, order)
    out = daily
    for k in offsets:
        out = out.withColumn(f"usage_lag_{k}", F.lag(value, k).over(w))
    return out


def with_rolling_mean(daily: DataFrame, n: int = 7, keys: tuple[str, ...] = SERIES_KEYS,
                      value: str = "usage_amount", order: str = "usage_date") -> DataFrame:
    """Mean of the row and the ``n - 1`` before it, per key; NULL unless all
    ``n`` values exist and are non-NULL. The sum is exact, so the mean does
    not depend on evaluation order."""
    w = _series_window(keys, order).rowsBetween(-(n - 1), 0)
    total = exact_sum(value, w)
    full = F.count(value).over(w) == n
    return daily.withColumn(f"rolling_mean_{n}", F.when(full, total / n))


def with_region_share(costs: DataFrame) -> DataFrame:
    """Each row's usage as a share of its region's usage that day (NULL region
    and NULL date each form a group)."""
    totals = (costs.groupBy("region", "usage_date")
              .agg(exact_sum("daily_egress_usage_amount").alias("region_total"))
              .withColumnRenamed("region", "_r").withColumnRenamed("usage_date", "_d"))
    joined = costs.join(totals, costs["region"].eqNullSafe(totals["_r"]) & costs["usage_date"].eqNullSafe(totals["_d"]),
                        "left")
    share = F.when(F.col("region_total") != 0, F.col("daily_egress_usage_amount") / F.col("region_total"))
    return joined.select(*DAILY_COST_KEYS, "daily_egress_usage_amount", "region_total", share.alias("usage_share"))


def with_calendar_features(df: DataFrame, date_col: str = "usage_date") -> DataFrame:
    """Weekday (Monday 0), day of month, month, ISO week and a 0/1 weekend flag."""
    d = F.col(date_col)
    return (df.withColumn("day_of_week", F.weekday(d))
            .withColumn("day_of_month", F.dayofmonth(d))
            .withColumn("month", F.month(d))
            .withColumn("week_of_year", F.weekofyear(d))
            .withColumn("is_weekend", (F.weekday(d) >= 5).cast("int")))
