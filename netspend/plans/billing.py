"""Named billing queries over a folder of tables.

Each function takes a session and the folder holding ``<name>.parquet``
tables, and returns the query's DataFrame. The ``*_SQL`` constants state the
same result in DuckDB SQL over views named like the tables; the tests compare
the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netspend.operators import billing, forecast, reports
from netspend.plans import jobs
from netspend.plans.sqltext import EGRESS_TYPES_SQL, daily_costs_cte, money_sum_sql, usage_date_sql
from netspend.session import new_work_dir
from netspend.sources.schemas import DAILY_COST_COLUMNS, STAMPED_DAILY_COSTS
from netspend.sources.tables import read_table, stream_path, table_path


def load_daily_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily egress costs over all of ``cost_lines``."""
    return billing.daily_egress_costs(read_table(spark, tables_dir, "cost_lines"))


def newest_delivery_time(cost_lines: DataFrame) -> dt.datetime:
    """Delivery time of the newest billing report in the input.

    Used as the run time when none is given, so that a rerun over the same
    input stamps the same value.
    """
    value = cost_lines.agg(F.max("report_delivered_at")).first()[0]
    return value or dt.datetime(1970, 1, 1)


def billing_daily_egress_job(spark: SparkSession, tables_dir: str,
                             run_time: dt.datetime | None = None) -> DataFrame:
    """Daily egress cost and usage per date, service, usage type, region and
    resource, stamped with the run time, as the job stored them in a fresh folder."""
    root = new_work_dir(spark, "daily-costs")
    stamp = run_time or newest_delivery_time(read_table(spark, tables_dir, "cost_lines"))
    jobs.run_billing_daily_job(spark, stream_path(tables_dir, "cost_lines"), f"{root}/table", stamp, f"{root}/checkpoint")
    return spark.read.schema(STAMPED_DAILY_COSTS).parquet(f"{root}/table").select(*STAMPED_DAILY_COSTS.names)


BILLING_DAILY_EGRESS_JOB_SQL = f"""
WITH {daily_costs_cte()}
SELECT d.*, CAST(date_trunc('second', (SELECT max(report_delivered_at) FROM cost_lines) AT TIME ZONE 'UTC') AS TIMESTAMP)
       AS processing_timestamp
FROM daily d"""


def egress_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Egress billing line items with numbers parsed and the usage date derived."""
    return billing.egress_line_items(read_table(spark, tables_dir, "cost_lines"))


_LINE_ITEMS_SELECT = f"""
  identity_line_item_id, {usage_date_sql('line_item_usage_start_date')} AS usage_date,
  product_servicecode AS service_code, line_item_usage_type AS usage_type,
  product_region AS region, line_item_resource_id AS resource_id,
  TRY_CAST(line_item_unblended_cost AS DOUBLE) AS cost_usd,
  TRY_CAST(line_item_usage_amount AS DOUBLE) AS usage_amount,
  TRY_CAST(line_item_blended_cost AS DOUBLE) AS blended_cost_usd"""

EGRESS_LINE_ITEMS_SQL = f"""
SELECT {_LINE_ITEMS_SELECT}
FROM cost_lines WHERE line_item_usage_type IN ({EGRESS_TYPES_SQL})"""


def egress_line_items_region_stripped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Egress line items, also accepting usage types with a leading region code."""
    return billing.egress_line_items(read_table(spark, tables_dir, "cost_lines"), strip_region=True)


EGRESS_LINE_ITEMS_REGION_STRIPPED_SQL = f"""
WITH m AS (
  SELECT *, CASE WHEN line_item_usage_type IN ({EGRESS_TYPES_SQL}) THEN line_item_usage_type
                 WHEN strpos(line_item_usage_type, '-') > 0
                  AND substr(line_item_usage_type, strpos(line_item_usage_type, '-') + 1) IN ({EGRESS_TYPES_SQL})
                 THEN substr(line_item_usage_type, strpos(line_item_usage_type, '-') + 1) END AS matched_usage_type
  FROM cost_lines)
SELECT {_LINE_ITEMS_SELECT}, matched_usage_type FROM m WHERE matched_usage_type IS NOT NULL"""


def billing_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing lines that the daily job would lose or leave undated, set aside with the reasons;
    the clean lines go to a table of their own."""
    quarantined, _ = jobs.run_billing_quarantine(spark, f"{tables_dir}/cost_lines.parquet", new_work_dir(spark, "billing-lines"))
    return quarantined.select(
        "identity_line_item_id", "report_delivered_at", "line_item_usage_type", "line_item_usage_start_date",
        "line_item_usage_amount", "line_item_unblended_cost", "unmatched_type", "bad_date", "bad_cost", "bad_usage")


BILLING_QUARANTINE_JOB_SQL = f"""
WITH c AS (
  SELECT identity_line_item_id, report_delivered_at, line_item_usage_type, line_item_usage_start_date,
         line_item_usage_amount, line_item_unblended_cost, line_item_usage_type NOT IN ({EGRESS_TYPES_SQL}) AS unmatched_type,
         {usage_date_sql('line_item_usage_start_date')} IS NULL AS bad_date,
         TRY_CAST(line_item_unblended_cost AS DOUBLE) IS NULL AS bad_cost,
         TRY_CAST(line_item_usage_amount AS DOUBLE) IS NULL AS bad_usage
  FROM cost_lines WHERE lower(trim(line_item_usage_type)) IN ({EGRESS_TYPES_SQL.lower()}))
SELECT * FROM c WHERE unmatched_type OR bad_date OR bad_cost OR bad_usage"""


def daily_egress_costs_by_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily egress costs further split by the application tag."""
    return billing.daily_egress_costs(read_table(spark, tables_dir, "cost_lines"),
                                      extra_keys=("application",))


DAILY_EGRESS_COSTS_BY_APPLICATION_SQL = f"""
WITH {daily_costs_cte(extra='application')}
SELECT usage_date, service_code, usage_type, region, resource_id,
       daily_egress_cost_usd, daily_egress_usage_amount, application FROM daily"""


def daily_cost_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total egress cost per day."""
    return reports.daily_cost_trend(load_daily_costs(spark, tables_dir))


DAILY_COST_TREND_SQL = f"""
WITH {daily_costs_cte()}
SELECT usage_date, {money_sum_sql('daily_egress_cost_usd')} AS total_cost_usd, COUNT(*) AS rows
FROM daily WHERE usage_date IS NOT NULL GROUP BY usage_date"""


def cost_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total egress cost per service."""
    return reports.cost_by_service(load_daily_costs(spark, tables_dir))


COST_BY_SERVICE_SQL = f"""
WITH {daily_costs_cte()}
SELECT service_code, {money_sum_sql('daily_egress_cost_usd')} AS total_cost_usd
FROM daily WHERE service_code IS NOT NULL GROUP BY service_code"""


def cost_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total egress cost by service, region, usage type and resource, in one result."""
    return reports.cost_breakdown(load_daily_costs(spark, tables_dir))


COST_BREAKDOWN_SQL = f"""
WITH {daily_costs_cte()}
""" + "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, {d} AS dimension_value, {money_sum_sql('daily_egress_cost_usd')} AS total_cost_usd, "
    f"COUNT(*) AS rows FROM daily GROUP BY {d}"
    for d in reports.BREAKDOWN_DIMENSIONS)


def cost_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily blended cost per service and usage type, plus a daily total."""
    return billing.cost_snapshot(read_table(spark, tables_dir, "cost_lines"))


COST_SNAPSHOT_SQL = f"""
WITH rows AS (
  SELECT {usage_date_sql('line_item_usage_start_date')} AS usage_date, product_servicecode AS service_code,
         line_item_usage_type AS usage_type, TRY_CAST(line_item_blended_cost AS DOUBLE) AS blended
  FROM cost_lines)
SELECT 'detail' AS level, usage_date, service_code, usage_type, {money_sum_sql('blended')} AS blended_cost_usd
FROM rows WHERE usage_date IS NOT NULL GROUP BY usage_date, service_code, usage_type
UNION ALL
SELECT 'day', usage_date, NULL, NULL, {money_sum_sql('blended')} FROM rows WHERE usage_date IS NOT NULL GROUP BY usage_date"""


def daily_cost_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily alarm state for AmazonEC2 DataTransfer-Out-Bytes blended cost above 100 USD."""
    return billing.daily_cost_alarm(read_table(spark, tables_dir, "cost_lines"))


_ALARM_CTE = f"""
alarm AS (
  SELECT usage_date, COALESCE({money_sum_sql('cost')}, 0.0) AS daily_cost
  FROM (SELECT {usage_date_sql('line_item_usage_start_date')} AS usage_date,
               TRY_CAST(line_item_blended_cost AS DOUBLE) AS cost
        FROM cost_lines
        WHERE product_servicecode = 'AmazonEC2' AND line_item_usage_type = 'DataTransfer-Out-Bytes')
  WHERE usage_date IS NOT NULL GROUP BY usage_date)"""

DAILY_COST_ALARM_SQL = f"""
WITH {_ALARM_CTE}
SELECT usage_date, daily_cost, CASE WHEN daily_cost > 100.0 THEN 'ALARM' ELSE 'OK' END AS state FROM alarm"""


def cost_alarm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the daily cost alarm changes state (first day included), each with
    a notice in a fresh outbox."""
    return jobs.run_cost_alarm_job(spark, table_path(tables_dir, "cost_lines"), new_work_dir(spark, "outbox"))


COST_ALARM_JOB_SQL = f"""
WITH {_ALARM_CTE},
st AS (SELECT usage_date, daily_cost, CASE WHEN daily_cost > 100.0 THEN 'ALARM' ELSE 'OK' END AS state FROM alarm),
pr AS (SELECT *, LAG(state) OVER (ORDER BY usage_date) AS previous_state FROM st)
SELECT usage_date, daily_cost, state, previous_state FROM pr WHERE previous_state IS DISTINCT FROM state"""


def cost_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily egress cost per weekday."""
    return reports.cost_seasonality(reports.daily_cost_trend(load_daily_costs(spark, tables_dir)))


COST_SEASONALITY_SQL = f"""
WITH {daily_costs_cte()},
trend AS (SELECT usage_date, {money_sum_sql('daily_egress_cost_usd')} AS total_cost_usd
          FROM daily WHERE usage_date IS NOT NULL GROUP BY usage_date)
SELECT CAST(isodow(usage_date) - 1 AS INTEGER) AS day_of_week, COUNT(*) AS days,
       {money_sum_sql('total_cost_usd')} / COUNT(total_cost_usd) AS mean_daily_cost_usd
FROM trend GROUP BY 1"""


def top_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten resources with the highest total egress cost."""
    return reports.top_spenders(load_daily_costs(spark, tables_dir))


TOP_SPENDERS_SQL = f"""
WITH {daily_costs_cte()},
t AS (SELECT resource_id, {money_sum_sql('daily_egress_cost_usd')} AS total_cost_usd
      FROM daily WHERE resource_id IS NOT NULL GROUP BY resource_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_cost_usd DESC, resource_id) AS INTEGER) AS rank,
       resource_id, total_cost_usd
FROM t WHERE total_cost_usd IS NOT NULL
ORDER BY total_cost_usd DESC, resource_id LIMIT 10"""


def daily_costs_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five daily-cost rows in key order."""
    return reports.daily_costs_preview(load_daily_costs(spark, tables_dir))


DAILY_COSTS_PREVIEW_SQL = f"""
WITH {daily_costs_cte()}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY usage_date NULLS FIRST, service_code NULLS FIRST, usage_type NULLS FIRST,
       region NULLS FIRST, resource_id NULLS FIRST) AS INTEGER) AS rank, {', '.join(DAILY_COST_COLUMNS)}
FROM daily
ORDER BY usage_date NULLS FIRST, service_code NULLS FIRST, usage_type NULLS FIRST, region NULLS FIRST,
         resource_id NULLS FIRST LIMIT 5"""


def daily_costs_restatement(spark: SparkSession, tables_dir: str,
                            run_time: dt.datetime | None = None) -> DataFrame:
    """Daily egress costs counting each billing line once, in its latest delivery."""
    stamp = run_time or newest_delivery_time(read_table(spark, tables_dir, "cost_lines"))
    return jobs.run_daily_costs_restatement(spark, table_path(tables_dir, "cost_lines"), new_work_dir(spark, "daily-costs"), stamp)


DAILY_COSTS_RESTATEMENT_SQL = f"""
WITH latest AS (
  SELECT * FROM cost_lines
  QUALIFY ROW_NUMBER() OVER (PARTITION BY identity_line_item_id ORDER BY report_delivered_at DESC) = 1),
{daily_costs_cte('latest')}
SELECT d.*, CAST(date_trunc('second', (SELECT max(report_delivered_at) FROM cost_lines) AT TIME ZONE 'UTC') AS TIMESTAMP)
       AS processing_timestamp
FROM daily d"""


def cost_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each service's expected daily egress cost in the coming week."""
    return forecast.weekly_forecast(load_daily_costs(spark, tables_dir))


COST_FORECAST_JOB_SQL = f"""
WITH {daily_costs_cte()},
span AS (SELECT MIN(usage_date) AS first, MAX(usage_date) AS last FROM daily),
days AS (SELECT CAST(unnest(generate_series(first, last + INTERVAL 7 DAY, INTERVAL 1 DAY)) AS DATE) AS d, first, last FROM span),
costs AS (SELECT service_code, usage_date, SUM(daily_egress_cost_usd) AS cost FROM daily WHERE usage_date IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT s.service_code, d.d, d.d > d.last AS ahead, d.d - d.first AS t, isodow(d.d) AS weekday,
                CASE WHEN d.d <= d.last THEN COALESCE(c.cost, 0) END AS y
         FROM (SELECT DISTINCT service_code FROM costs) s CROSS JOIN days d
         LEFT JOIN costs c ON c.service_code IS NOT DISTINCT FROM s.service_code AND c.usage_date = d.d
         WHERE d.last - d.first >= 7),
centred AS (SELECT *, AVG(y) OVER w AS level, AVG(t) FILTER (WHERE NOT ahead) OVER w AS middle
            FROM grid WINDOW w AS (PARTITION BY service_code, weekday)),
sloped AS (SELECT *, SUM((t - middle) * (y - level)) FILTER (WHERE NOT ahead) OVER s
                     / SUM((t - middle) * (t - middle)) FILTER (WHERE NOT ahead) OVER s AS slope
           FROM centred WINDOW s AS (PARTITION BY service_code))
SELECT service_code, d AS forecast_date, level + slope * (t - middle) AS forecast_cost_usd FROM sloped WHERE ahead"""


def resource_spike_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resource-days costing at least five times the resource's median day."""
    return reports.resource_spike_days(load_daily_costs(spark, tables_dir))


RESOURCE_SPIKE_DAYS_SQL = f"""
WITH {daily_costs_cte()},
days AS (SELECT resource_id, usage_date, {money_sum_sql('daily_egress_cost_usd')} AS daily_cost_usd
         FROM daily WHERE resource_id IS NOT NULL AND usage_date IS NOT NULL GROUP BY 1, 2),
m AS (SELECT *, quantile_cont(daily_cost_usd, 0.5) OVER (PARTITION BY resource_id) AS median_daily_cost_usd
      FROM days WHERE daily_cost_usd IS NOT NULL)
SELECT *, daily_cost_usd / median_daily_cost_usd AS spike_ratio FROM m
WHERE median_daily_cost_usd > 0 AND daily_cost_usd >= 5.0 * median_daily_cost_usd"""


def egress_unit_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective egress cost per unit of usage by service, region and usage type."""
    return reports.egress_unit_prices(billing.egress_line_items(read_table(spark, tables_dir, "cost_lines")))


EGRESS_UNIT_PRICES_SQL = f"""
WITH l AS ({EGRESS_LINE_ITEMS_SQL}),
a AS (SELECT service_code, region, usage_type, COUNT(*) AS lines, {money_sum_sql('cost_usd')} AS total_cost_usd,
             {money_sum_sql('usage_amount')} AS total_usage_amount FROM l GROUP BY 1, 2, 3)
SELECT *, CASE WHEN total_usage_amount <> 0 THEN total_cost_usd / total_usage_amount END AS cost_per_unit FROM a"""


def billing_delivery_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing lines by delivery lateness in whole days."""
    return billing.delivery_lateness(read_table(spark, tables_dir, "cost_lines"))


BILLING_DELIVERY_LATENESS_SQL = f"""
WITH s AS (SELECT CAST(floor((epoch(report_delivered_at) - epoch(COALESCE(
              TRY_STRPTIME(line_item_usage_start_date, '%Y-%m-%d %H:%M:%S'),
              TRY_STRPTIME(line_item_usage_start_date, '%Y-%m-%dT%H:%M:%SZ'),
              TRY_STRPTIME(line_item_usage_start_date, '%Y-%m-%dT%H:%M:%S')))) / 86400) AS INTEGER) AS lateness_days
           FROM cost_lines),
c AS (SELECT lateness_days, COUNT(*) AS lines FROM s GROUP BY 1)
SELECT lateness_days, lines, lines / SUM(lines) OVER () AS share FROM c"""


def restated_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing lines restated by a later delivery, with first and latest cost."""
    return billing.restated_line_items(read_table(spark, tables_dir, "cost_lines"))


RESTATED_LINE_ITEMS_SQL = """
WITH v AS (SELECT identity_line_item_id, report_delivered_at,
                  first(TRY_CAST(line_item_unblended_cost AS DOUBLE) ORDER BY TRY_CAST(line_item_unblended_cost AS DOUBLE) NULLS LAST) AS cost
           FROM cost_lines GROUP BY 1, 2),
a AS (SELECT identity_line_item_id, COUNT(*) AS deliveries, MIN(report_delivered_at) AS first_delivered_at,
             MAX(report_delivered_at) AS latest_delivered_at, arg_min_null(cost, report_delivered_at) AS first_cost_usd,
             arg_max_null(cost, report_delivered_at) AS latest_cost_usd
      FROM v GROUP BY 1)
SELECT *, latest_cost_usd - first_cost_usd AS cost_change_usd FROM a WHERE deliveries > 1"""
