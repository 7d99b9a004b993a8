"""Cost forecasts from a trend and a weekly pattern.

A service's daily cost is fitted by least squares as one level for each weekday plus one
slope. Days of the same weekday are evenly spaced, so their number, mean and spread follow
from the length of the history alone. The fit then needs only sums over the days that have
costs: one aggregation, with no row for the days without any.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netspend.functions.parsing import exact_sum
from netspend.session import checkpoint_root

FORECAST_SCHEMA = "service_code string, forecast_date date, forecast_cost_usd double"


def weekly_forecast(costs: DataFrame, days: int = 7) -> DataFrame:
    """The expected daily cost of each service on the ``days`` dates after the latest one.

    The history runs from the first to the last date of any service; a date without costs
    counts as 0, and rows without a date are left out. A history under eight dates can't tell the trend from the
    weekly pattern and gives no rows.
    """
    checkpoint_root(costs.sparkSession)
    by_day = (costs.where("usage_date is not null").groupBy("service_code", "usage_date")
              .agg(F.coalesce(exact_sum("daily_egress_cost_usd"), F.lit(0.0)).alias("cost")).checkpoint(eager=True))
    first, last = by_day.agg(F.min("usage_date"), F.max("usage_date")).first()
    length = (last - first).days + 1 if first else 0
    if length < 8:
        return costs.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    counts = [(length - r + 6) // 7 for r in range(7)]              # days of each weekday, by place in the week
    middles = [r + 7 * (n - 1) / 2 for r, n in enumerate(counts)]   # their mean day number
    spread = sum(49 * n * (n * n - 1) / 12 for n in counts)         # their squared distances from it
    day = F.datediff("usage_date", F.lit(first))
    middle = F.element_at(F.array(*map(F.lit, middles)), day % 7 + 1)
    fitted = by_day.groupBy("service_code").agg(
        (exact_sum((day - middle) * F.col("cost")) / spread).alias("slope"),
        *[(F.coalesce(exact_sum(F.when(day % 7 == r, F.col("cost"))), F.lit(0.0)) / n).alias(f"level_{r}")
          for r, n in enumerate(counts)])
    ahead = [F.struct(F.lit(first + dt.timedelta(days=d)).alias("forecast_date"),
                      (F.col(f"level_{d % 7}") + F.col("slope") * (d - middles[d % 7])).alias("forecast_cost_usd"))
             for d in range(length, length + days)]
    return fitted.select("service_code", F.inline(F.array(*ahead)))
