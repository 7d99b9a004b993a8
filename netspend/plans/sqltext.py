"""Shared pieces of the DuckDB reference SQL kept beside each query.

Each query module states, as SQL over views named like the input tables, what
its query returns; the tests run that SQL in DuckDB and compare. These
fragments are the common building blocks (parsing and the two base
aggregates), written once so every statement reads them the same way.
"""

from netspend.operators.billing import EGRESS_USAGE_TYPES

EGRESS_TYPES_SQL = ", ".join("'" + t + "'" for t in EGRESS_USAGE_TYPES)


def usage_date_sql(col: str) -> str:
    return (f"CAST(COALESCE(TRY_STRPTIME({col}, '%Y-%m-%d %H:%M:%S'), "
            f"TRY_STRPTIME({col}, '%Y-%m-%dT%H:%M:%SZ'), "
            f"TRY_STRPTIME({col}, '%Y-%m-%dT%H:%M:%S')) AS DATE)")


def money_sum_sql(col: str) -> str:
    return f"CAST(SUM(TRY_CAST({col} AS DECIMAL(28,10))) AS DOUBLE)"


def daily_costs_cte(source: str = "cost_lines", extra: str = "") -> str:
    """CTEs ``lines`` and ``daily``: the daily egress aggregate of ``source``."""
    extra_sel = f", {extra}" if extra else ""
    return f"""
lines AS (
  SELECT {usage_date_sql('line_item_usage_start_date')} AS usage_date,
         product_servicecode AS service_code, line_item_usage_type AS usage_type,
         product_region AS region, line_item_resource_id AS resource_id,
         resource_tags_user_application AS application,
         TRY_CAST(line_item_unblended_cost AS DOUBLE) AS cost_usd,
         TRY_CAST(line_item_usage_amount AS DOUBLE) AS usage_amount
  FROM {source}
  WHERE line_item_usage_type IN ({EGRESS_TYPES_SQL})
),
daily AS (
  SELECT usage_date, service_code, usage_type, region, resource_id{extra_sel},
         {money_sum_sql('cost_usd')} AS daily_egress_cost_usd,
         {money_sum_sql('usage_amount')} AS daily_egress_usage_amount
  FROM lines
  GROUP BY usage_date, service_code, usage_type, region, resource_id{extra_sel}
)"""


IPV4_SQL = """CASE WHEN regexp_full_match({c}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
   AND CAST(split_part({c}, '.', 1) AS BIGINT) <= 255 AND CAST(split_part({c}, '.', 2) AS BIGINT) <= 255
   AND CAST(split_part({c}, '.', 3) AS BIGINT) <= 255 AND CAST(split_part({c}, '.', 4) AS BIGINT) <= 255
  THEN CAST(split_part({c}, '.', 1) AS BIGINT) * 16777216 + CAST(split_part({c}, '.', 2) AS BIGINT) * 65536
     + CAST(split_part({c}, '.', 3) AS BIGINT) * 256 + CAST(split_part({c}, '.', 4) AS BIGINT) END"""


def ipv4_sql(col: str) -> str:
    return "(" + IPV4_SQL.format(c=col) + ")"


def private_sql(n: str) -> str:
    return (f"({n} BETWEEN 167772160 AND 184549375 OR {n} BETWEEN 2886729728 AND 2887778303 "
            f"OR {n} BETWEEN 3232235520 AND 3232301055)")


def hourly_cte(extra_filter: str = "", dest_test: str | None = None) -> str:
    """CTEs ``recs`` and ``hourly``: the hourly egress aggregate of flow_records."""
    n = ipv4_sql("dstaddr")
    dest = dest_test if dest_test is not None else f"{n} IS NOT NULL AND NOT {private_sql(n)}"
    return f"""
recs AS (
  SELECT *, CAST(DATE '1970-01-01' + CAST((start - ((start % 86400) + 86400) % 86400) // 86400 AS INTEGER) AS DATE) AS flow_date,
         CAST((((start % 86400) + 86400) % 86400) // 3600 AS INTEGER) AS flow_hour
  FROM flow_records
  WHERE action = 'ACCEPT' AND bytes > 0 AND {dest} {extra_filter}
),
hourly AS (
  SELECT flow_date, flow_hour, srcaddr AS source_ip, dstaddr AS destination_ip,
         dstport AS destination_port, protocol, vpc_id, instance_id,
         interface_id AS network_interface_id,
         CAST(SUM(bytes) AS BIGINT) AS total_egress_bytes,
         CAST(SUM(packets) AS BIGINT) AS total_egress_packets,
         CAST(COUNT(*) AS BIGINT) AS flow_count
  FROM recs
  GROUP BY ALL
)"""
