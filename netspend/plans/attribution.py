"""Named queries that attribute costs to hosts and to configuration changes.

``*_SQL`` constants state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netspend.operators import attribution
from netspend.plans.billing import load_daily_costs
from netspend.plans.traffic import load_outbound_records
from netspend.plans.sqltext import EGRESS_TYPES_SQL, daily_costs_cte, hourly_cte, money_sum_sql, usage_date_sql
from netspend.sources.tables import read_table


def gateway_cost_attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily cost of each shared NAT gateway, divided among the hosts that send through it."""
    return attribution.gateway_cost_shares(*(read_table(spark, tables_dir, t) for t in ("cost_lines", "flow_records", "interfaces")))


GATEWAY_COST_ATTRIBUTION_JOB_SQL = f"""
WITH {hourly_cte()},
g AS (SELECT resource_id AS gateway_id, interface_id FROM interfaces WHERE interface_type = 'nat_gateway' AND resource_id IS NOT NULL),
c AS (SELECT {usage_date_sql('line_item_usage_start_date')} AS usage_date, string_split(line_item_resource_id, '/')[-1] AS gateway_id,
             {money_sum_sql('TRY_CAST(line_item_unblended_cost AS DOUBLE)')} AS cost
      FROM cost_lines GROUP BY 1, 2 HAVING usage_date IS NOT NULL AND gateway_id IN (SELECT gateway_id FROM g)),
h AS (SELECT flow_date AS usage_date, gateway_id, pkt_srcaddr AS host_ip, SUM(bytes) AS host_bytes
      FROM recs JOIN g USING (interface_id) GROUP BY 1, 2, 3),
s AS (SELECT *, host_bytes / SUM(host_bytes) OVER (PARTITION BY usage_date, gateway_id) AS byte_share FROM h)
SELECT usage_date, gateway_id, host_ip, CAST(host_bytes AS BIGINT) AS host_bytes, byte_share,
       COALESCE(byte_share, 1) * cost AS attributed_cost_usd
FROM s FULL JOIN c USING (usage_date, gateway_id)"""


def change_cost_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The egress cost of each changed resource in the week before and the week after the change."""
    return attribution.cost_around_changes(read_table(spark, tables_dir, "config_changes"), load_daily_costs(spark, tables_dir))


CHANGE_COST_IMPACT_JOB_SQL = f"""
WITH {daily_costs_cte()},
c AS (SELECT change_id, resource_id, change_type, CAST(capture_time AT TIME ZONE 'UTC' AS DATE) AS change_date FROM config_changes),
s AS (SELECT c.*, (SELECT {money_sum_sql('daily_egress_cost_usd')} FROM daily d WHERE d.resource_id = c.resource_id
                     AND d.usage_date BETWEEN change_date - 7 AND change_date - 1) AS cost_before_usd,
                  (SELECT {money_sum_sql('daily_egress_cost_usd')} FROM daily d WHERE d.resource_id = c.resource_id
                     AND d.usage_date BETWEEN change_date + 1 AND change_date + 7) AS cost_after_usd FROM c)
SELECT *, CASE WHEN COALESCE(cost_before_usd, cost_after_usd) IS NOT NULL
               THEN COALESCE(cost_after_usd, 0) - COALESCE(cost_before_usd, 0) END AS cost_increase_usd FROM s"""


def flow_cost_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily egress cost of each instance, divided among the destinations it sent data to, hour by hour."""
    return attribution.instance_cost_by_destination(load_daily_costs(spark, tables_dir), load_outbound_records(spark, tables_dir))


FLOW_COST_ATTRIBUTION_SQL = f"""
WITH {daily_costs_cte()}, {hourly_cte()},
c AS (SELECT usage_date, resource_id AS instance_id, {money_sum_sql('daily_egress_cost_usd')} AS cost
      FROM daily WHERE resource_id LIKE 'i-%' AND usage_date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT flow_date AS usage_date, instance_id, flow_hour, destination_ip, SUM(total_egress_bytes) AS egress_bytes
      FROM hourly WHERE instance_id LIKE 'i-%' GROUP BY 1, 2, 3, 4),
s AS (SELECT *, egress_bytes / SUM(egress_bytes) OVER (PARTITION BY usage_date, instance_id) AS byte_share FROM f)
SELECT usage_date, instance_id, flow_hour, destination_ip, CAST(egress_bytes AS BIGINT) AS egress_bytes, byte_share,
       COALESCE(byte_share, 1) * cost AS attributed_cost_usd
FROM s FULL JOIN c USING (usage_date, instance_id)"""


def application_chargeback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's egress cost charged to applications, with what untagged resources cost shared out."""
    return attribution.application_charges(read_table(spark, tables_dir, "cost_lines"))


APPLICATION_CHARGEBACK_JOB_SQL = f"""
WITH a AS (SELECT {usage_date_sql('line_item_usage_start_date')} AS usage_date, line_item_usage_account_id AS account_id,
                  NULLIF(LOWER(TRIM(resource_tags_user_application)), '') AS application,
                  COALESCE({money_sum_sql('TRY_CAST(line_item_unblended_cost AS DOUBLE)')}, 0) AS cost
           FROM cost_lines WHERE line_item_usage_type IN ({EGRESS_TYPES_SQL}) GROUP BY 1, 2, 3 HAVING usage_date IS NOT NULL),
t AS (SELECT usage_date, account_id, COALESCE(SUM(cost) FILTER (application IS NOT NULL), 0) AS tagged,
             COALESCE(SUM(cost) FILTER (application IS NULL), 0) AS untagged FROM a GROUP BY 1, 2),
p AS (SELECT usage_date, account_id, application, cost AS tagged_cost_usd,
             CASE WHEN tagged > 0 THEN untagged * cost / tagged ELSE 0 END AS shared_cost_usd
      FROM a JOIN t USING (usage_date, account_id) WHERE application IS NOT NULL
      UNION ALL
      SELECT usage_date, account_id, NULL, 0, cost FROM a JOIN t USING (usage_date, account_id)
      WHERE application IS NULL AND tagged <= 0)
SELECT *, tagged_cost_usd + shared_cost_usd AS charged_cost_usd FROM p"""
