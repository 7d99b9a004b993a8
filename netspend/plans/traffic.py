"""Named network-traffic queries over a folder of tables.

Each function takes a session and the folder of ``<name>.parquet`` tables; the
``*_SQL`` constants state the same result in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netspend.operators import destinations, flows, joins, reports
from netspend.plans import jobs
from netspend.plans.billing import load_daily_costs
from netspend.plans.sqltext import daily_costs_cte, hourly_cte, ipv4_sql, private_sql
from netspend.session import new_work_dir
from netspend.sources.schemas import DAILY_COST_COLUMNS, HOURLY_FLOW_COLUMNS, STAMPED_HOURLY_FLOWS
from netspend.sources.tables import read_table, stream_path


def load_hourly_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly egress flows over all of ``flow_records``."""
    return flows.hourly_egress_flows(read_table(spark, tables_dir, "flow_records"))


def load_outbound_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbound records of ``flow_records``, for reports that sum over fewer keys than the hourly flows."""
    return flows.outbound_records(read_table(spark, tables_dir, "flow_records"))


def newest_flow_time(records: DataFrame) -> dt.datetime:
    """End time of the newest flow record, the default run time of the flow job."""
    value = records.agg(F.max("end")).first()[0]
    return dt.datetime.fromtimestamp(value or 0, dt.timezone.utc).replace(tzinfo=None)


def flow_hourly_egress_job(spark: SparkSession, tables_dir: str,
                           run_time: dt.datetime | None = None) -> DataFrame:
    """Hourly outbound traffic per connection key, stamped with the run time (UTC if it
    names no zone), as the job stored it in a fresh folder."""
    root = new_work_dir(spark, "hourly-flows")
    stamp = run_time or newest_flow_time(read_table(spark, tables_dir, "flow_records"))
    stamp = stamp if stamp.tzinfo else stamp.replace(tzinfo=dt.timezone.utc)
    jobs.run_flow_hourly_job(spark, stream_path(tables_dir, "flow_records"), f"{root}/table", stamp, f"{root}/checkpoint")
    return spark.read.schema(STAMPED_HOURLY_FLOWS).parquet(f"{root}/table").select(*STAMPED_HOURLY_FLOWS.names)


FLOW_HOURLY_EGRESS_JOB_SQL = f"""
WITH {hourly_cte()}
SELECT h.*, CAST(make_timestamp(CAST((SELECT max("end") FROM flow_records) AS BIGINT) * 1000000) AS TIMESTAMP)
       AS processing_timestamp FROM hourly h"""


def egress_flow_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, non-empty flow records to public IPv4 destinations, with date and hour."""
    return flows.egress_flow_records(read_table(spark, tables_dir, "flow_records"))


EGRESS_FLOW_RECORDS_SQL = f"""
WITH {hourly_cte()}
SELECT * FROM recs"""


def flow_private_source_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly outbound traffic from private sources to public destinations."""
    return flows.hourly_egress_flows(read_table(spark, tables_dir, "flow_records"),
                                     require_private_source=True)


FLOW_PRIVATE_SOURCE_FLAG_SQL = f"""
WITH {hourly_cte(extra_filter=f"AND {ipv4_sql('srcaddr')} IS NOT NULL AND {private_sql(ipv4_sql('srcaddr'))}")}
SELECT * FROM hourly"""


def flow_address_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct destination address: numeric value, class and record count."""
    return flows.address_classes(read_table(spark, tables_dir, "flow_records"))


FLOW_ADDRESS_CLASSES_SQL = f"""
WITH a AS (SELECT dstaddr AS address, COUNT(*) AS records FROM flow_records WHERE dstaddr IS NOT NULL GROUP BY 1),
n AS (SELECT address, {ipv4_sql('address')} AS address_long, records FROM a)
SELECT address, address_long,
       CASE WHEN address_long IS NULL THEN 'invalid' WHEN {private_sql('address_long')} THEN 'private'
            ELSE 'public' END AS address_class, records
FROM n"""


def hourly_bytes_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbound bytes per hour."""
    return reports.hourly_bytes_trend(load_outbound_records(spark, tables_dir))


HOURLY_BYTES_TREND_SQL = f"""
WITH {hourly_cte()}
SELECT CAST(flow_date AS TIMESTAMP) + to_hours(flow_hour) AS hour_start,
       CAST(SUM(total_egress_bytes) AS BIGINT) AS total_egress_bytes, CAST(SUM(flow_count) AS BIGINT) AS flow_count
FROM hourly GROUP BY flow_date, flow_hour"""


def top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten destinations receiving the most outbound bytes."""
    return reports.top_destinations(load_outbound_records(spark, tables_dir))


TOP_DESTINATIONS_SQL = f"""
WITH {hourly_cte()},
t AS (SELECT destination_ip, CAST(SUM(total_egress_bytes) AS BIGINT) AS total_egress_bytes FROM hourly GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_egress_bytes DESC, destination_ip) AS INTEGER) AS rank,
       destination_ip, total_egress_bytes
FROM t ORDER BY total_egress_bytes DESC, destination_ip LIMIT 10"""


def traffic_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbound traffic profile per source address."""
    return reports.traffic_by_source(load_outbound_records(spark, tables_dir))


def _traffic_sql(keys: str, distinct: str = "") -> str:
    d = f", COUNT(DISTINCT {distinct})" if distinct else ""
    return f"""
WITH {hourly_cte()}
SELECT {keys}, CAST(SUM(total_egress_bytes) AS BIGINT) AS total_egress_bytes,
       CAST(SUM(total_egress_packets) AS BIGINT) AS total_egress_packets,
       CAST(SUM(flow_count) AS BIGINT) AS flow_count{d}
FROM hourly GROUP BY {keys}"""


TRAFFIC_BY_SOURCE_SQL = _traffic_sql("source_ip", "destination_ip") .replace(
    "COUNT(DISTINCT destination_ip)", "COUNT(DISTINCT destination_ip) AS destinations")


def traffic_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbound traffic profile per destination address."""
    return reports.traffic_by_destination(load_outbound_records(spark, tables_dir))


TRAFFIC_BY_DESTINATION_SQL = _traffic_sql("destination_ip", "source_ip").replace(
    "COUNT(DISTINCT source_ip)", "COUNT(DISTINCT source_ip) AS sources")


def traffic_by_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbound traffic profile per destination port and protocol."""
    return reports.traffic_by_port(load_outbound_records(spark, tables_dir))


TRAFFIC_BY_PORT_SQL = _traffic_sql("destination_port, protocol")


def flows_outside_vpc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly traffic to addresses outside every network range in ``vpc_ranges``."""
    return flows.hourly_flows_outside_ranges(read_table(spark, tables_dir, "flow_records"),
                                             read_table(spark, tables_dir, "vpc_ranges"))


_RANGE_TEST = (f"NOT EXISTS (SELECT 1 FROM rng WHERE {ipv4_sql('dstaddr')} BETWEEN rng.lo AND rng.hi)")
FLOWS_OUTSIDE_VPC_SQL = f"""
WITH rb AS (SELECT {ipv4_sql("split_part(cidr, '/', 1)")} AS base, CAST(split_part(cidr, '/', 2) AS INTEGER) AS bits
            FROM vpc_ranges),
rng AS (SELECT base - (base % CAST(pow(2, 32 - bits) AS BIGINT)) AS lo,
               base - (base % CAST(pow(2, 32 - bits) AS BIGINT)) + CAST(pow(2, 32 - bits) AS BIGINT) - 1 AS hi FROM rb),
{hourly_cte(dest_test=f"{ipv4_sql('dstaddr')} IS NOT NULL AND {_RANGE_TEST}")}
SELECT * FROM hourly"""


def internetwork_transfer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traffic between the organisation's own networks and regions. It is billed as
    transfer, yet the outbound flow job keeps public destinations only."""
    return flows.internetwork_transfers(read_table(spark, tables_dir, "flow_records"),
                                        read_table(spark, tables_dir, "vpc_ranges"))


_RANGES_SQL = f"""r AS (
  SELECT vpc_id, region, CAST(split_part(cidr, '/', 2) AS INTEGER) AS bits, {ipv4_sql("split_part(cidr, '/', 1)")} AS base
  FROM vpc_ranges)"""
_HELD_SQL = "{a} // CAST(pow(2, 32 - r.bits) AS BIGINT) = r.base // CAST(pow(2, 32 - r.bits) AS BIGINT)"

INTERNETWORK_TRANSFER_JOB_SQL = f"""
WITH {hourly_cte(dest_test='TRUE')}, {_RANGES_SQL},
f AS (SELECT row_number() OVER () AS id, flow_date, vpc_id, bytes, {ipv4_sql('srcaddr')} AS s, {ipv4_sql('dstaddr')} AS d
      FROM recs),
src AS (SELECT f.*, r.region AS source_region FROM f JOIN r ON r.vpc_id = f.vpc_id AND {_HELD_SQL.format(a='s')}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY bits DESC, r.region) = 1),
dst AS (SELECT src.*, r.vpc_id AS destination_vpc_id, r.region AS destination_region FROM src JOIN r ON {_HELD_SQL.format(a='d')}
        WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.vpc_id = src.vpc_id AND {_HELD_SQL.format(a='src.d')})
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY bits DESC, r.vpc_id, r.region) = 1)
SELECT flow_date, vpc_id AS source_vpc_id, source_region, destination_vpc_id, destination_region,
       source_region <> destination_region AS crosses_region, CAST(SUM(bytes) AS BIGINT) AS transfer_bytes, COUNT(*) AS flow_count
FROM dst GROUP BY ALL"""


def new_destination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public addresses that no one sent data to before, with their senders, as a sign of exfiltration."""
    return destinations.new_destinations(load_hourly_flows(spark, tables_dir))


NEW_DESTINATION_JOB_SQL = f"""
WITH {hourly_cte()},
f AS (SELECT destination_ip, min(flow_date) AS first_date FROM hourly GROUP BY 1)
SELECT first_date, destination_ip, network_interface_id, CAST(SUM(total_egress_bytes) AS BIGINT) AS total_egress_bytes,
       CAST(SUM(flow_count) AS BIGINT) AS flow_count
FROM hourly JOIN f USING (destination_ip)
WHERE flow_date = first_date AND first_date > (SELECT min(flow_date) FROM hourly) GROUP BY 1, 2, 3"""


def flow_resource_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hourly outbound row with the resource, interface type and subnet behind it."""
    return flows.attribute_flows(load_hourly_flows(spark, tables_dir),
                                 read_table(spark, tables_dir, "interfaces"))


FLOW_RESOURCE_ATTRIBUTION_SQL = f"""
WITH {hourly_cte()}
SELECT h.flow_date, h.flow_hour, h.source_ip, h.destination_ip, h.destination_port, h.protocol, h.vpc_id,
       h.instance_id, h.network_interface_id, h.total_egress_bytes, i.resource_id, i.interface_type, i.subnet_id
FROM hourly h LEFT JOIN interfaces i ON h.network_interface_id = i.interface_id"""


def costs_flows_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily cost row paired with every hourly flow row of its date."""
    return joins.costs_with_flows_by_date(load_daily_costs(spark, tables_dir),
                                          load_hourly_flows(spark, tables_dir))


COSTS_FLOWS_BY_DATE_SQL = f"""
WITH {daily_costs_cte()}, {hourly_cte()}
SELECT {', '.join('d.' + c for c in DAILY_COST_COLUMNS)}, {', '.join('h.' + c for c in HOURLY_FLOW_COLUMNS)}
FROM daily d LEFT JOIN hourly h ON d.usage_date = h.flow_date"""


def daily_traffic_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily cost row with that day's total outbound bytes, packets and records."""
    return joins.with_daily_traffic(load_daily_costs(spark, tables_dir),
                                    load_outbound_records(spark, tables_dir))


DAILY_TRAFFIC_FEATURES_SQL = f"""
WITH {daily_costs_cte()}, {hourly_cte()},
t AS (SELECT flow_date, CAST(SUM(total_egress_bytes) AS BIGINT) AS day_egress_bytes,
             CAST(SUM(total_egress_packets) AS BIGINT) AS day_egress_packets,
             CAST(SUM(flow_count) AS BIGINT) AS day_flow_count FROM hourly GROUP BY flow_date)
SELECT {', '.join('d.' + c for c in DAILY_COST_COLUMNS)}, t.day_egress_bytes, t.day_egress_packets, t.day_flow_count
FROM daily d LEFT JOIN t ON d.usage_date = t.flow_date"""


def instance_cost_and_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instance and day, egress cost beside outbound bytes."""
    return joins.instance_cost_and_traffic(load_daily_costs(spark, tables_dir),
                                           load_outbound_records(spark, tables_dir))


INSTANCE_COST_AND_TRAFFIC_SQL = f"""
WITH {daily_costs_cte()}, {hourly_cte()},
c AS (SELECT usage_date, resource_id AS instance_id,
             CAST(SUM(CAST(daily_egress_cost_usd AS DECIMAL(28,10))) AS DOUBLE) AS egress_cost_usd,
             CAST(SUM(CAST(daily_egress_usage_amount AS DECIMAL(28,10))) AS DOUBLE) AS egress_usage_amount
      FROM daily WHERE starts_with(resource_id, 'i-') AND usage_date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT flow_date AS usage_date, instance_id, CAST(SUM(total_egress_bytes) AS BIGINT) AS egress_bytes,
             CAST(SUM(flow_count) AS BIGINT) AS flow_count
      FROM hourly WHERE starts_with(instance_id, 'i-') AND flow_date IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(c.usage_date, f.usage_date) AS usage_date, COALESCE(c.instance_id, f.instance_id) AS instance_id,
       c.egress_cost_usd, c.egress_usage_amount, f.egress_bytes, f.flow_count
FROM c FULL OUTER JOIN f ON c.usage_date = f.usage_date AND c.instance_id = f.instance_id"""


def unattributed_flow_interfaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbound traffic on interfaces missing from the interface inventory."""
    return flows.unattributed_interfaces(load_hourly_flows(spark, tables_dir),
                                         read_table(spark, tables_dir, "interfaces"))


UNATTRIBUTED_FLOW_INTERFACES_SQL = f"""
WITH {hourly_cte()}
SELECT network_interface_id, COUNT(*) AS hourly_rows, CAST(SUM(total_egress_bytes) AS BIGINT) AS total_egress_bytes,
       CAST(SUM(flow_count) AS BIGINT) AS flow_count
FROM hourly h WHERE NOT EXISTS (SELECT 1 FROM interfaces i WHERE i.interface_id = h.network_interface_id)
GROUP BY network_interface_id"""


def sustained_transfer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers that go on hour after hour between an interface and a destination, as a retrieval loop causes."""
    return flows.sustained_transfers(load_outbound_records(spark, tables_dir))


SUSTAINED_TRANSFER_JOB_SQL = f"""
WITH {hourly_cte()},
h AS (SELECT network_interface_id, destination_ip, date_diff('day', DATE '1970-01-01', flow_date) * 24 + flow_hour AS hour,
             SUM(total_egress_bytes) AS bytes, SUM(flow_count) AS flows FROM hourly GROUP BY 1, 2, 3),
r AS (SELECT *, hour - ROW_NUMBER() OVER (PARTITION BY network_interface_id, destination_ip ORDER BY hour) AS run FROM h)
SELECT network_interface_id, destination_ip, make_timestamp(CAST(MIN(hour) * 3600000000 AS BIGINT)) AS run_start,
       COUNT(*) AS run_hours, CAST(SUM(bytes) AS BIGINT) AS total_egress_bytes, CAST(SUM(flows) AS BIGINT) AS flow_count
FROM r GROUP BY network_interface_id, destination_ip, run"""


def egress_hotspot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks, from single hosts to all addresses, that receive at least a hundredth of the outbound bytes."""
    return destinations.traffic_hotspots(load_outbound_records(spark, tables_dir))


def _hotspot_level_sql(bits: int, longer: int | None) -> str:
    """CTEs of one prefix length: its hotspots, and the addresses that are in none so far."""
    network, rest = f"address - address % {1 << 32 - bits}", f"rest{longer}" if longer else "sent"
    least = "WHERE own * 100 >= (SELECT SUM(bytes) FROM sent)" if bits else ""
    return f"""
hot{bits} AS (SELECT * FROM (
  SELECT {network} AS network, {bits} AS bits, COALESCE(SUM(r.bytes), 0) AS own, SUM(s.bytes) AS whole, COUNT(r.address) AS n
  FROM sent s LEFT JOIN {rest} r USING (address) GROUP BY 1) {least}),
rest{bits} AS (SELECT * FROM {rest} WHERE {network} NOT IN (SELECT network FROM hot{bits}))"""


EGRESS_HOTSPOT_JOB_SQL = f"""
WITH {hourly_cte()},
sent AS (SELECT {ipv4_sql('destination_ip')} AS address, SUM(total_egress_bytes) AS bytes FROM hourly GROUP BY 1),
{",".join(_hotspot_level_sql(*level) for level in [(32, None), (24, 32), (16, 24), (8, 16), (0, 8)])}
SELECT concat_ws('.', network // 16777216, network // 65536 % 256, network // 256 % 256, network % 256) || '/' || bits AS cidr,
       CAST(own AS BIGINT) AS own_bytes, CAST(whole AS BIGINT) AS all_bytes, n AS own_destinations
FROM (FROM hot32 UNION ALL FROM hot24 UNION ALL FROM hot16 UNION ALL FROM hot8 UNION ALL FROM hot0)"""
