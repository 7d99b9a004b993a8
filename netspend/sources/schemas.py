"""Declared schemas of the input tables and of the stored aggregates.

Readers select these columns with these types, fail when a required column
is missing, and ignore any extra columns the files carry.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS, DT, B = T.TimestampType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COST_LINES = _schema(
    ("identity_line_item_id", S), ("report_delivered_at", TS),
    ("line_item_usage_account_id", S), ("line_item_line_item_type", S),
    ("line_item_usage_start_date", S), ("line_item_usage_end_date", S),
    ("line_item_usage_type", S), ("line_item_usage_amount", S),
    ("line_item_unblended_cost", S), ("line_item_blended_cost", S),
    ("product_servicecode", S), ("product_region", S), ("line_item_resource_id", S),
    ("resource_tags_user_application", S), ("line_item_line_item_description", S),
)

FLOW_RECORDS = _schema(
    ("version", I), ("account_id", S), ("interface_id", S), ("srcaddr", S), ("dstaddr", S),
    ("srcport", I), ("dstport", I), ("protocol", I), ("packets", L), ("bytes", L),
    ("start", L), ("end", L), ("action", S), ("log_status", S), ("vpc_id", S),
    ("subnet_id", S), ("instance_id", S), ("tcp_flags", I), ("type", S),
    ("pkt_srcaddr", S), ("pkt_dstaddr", S), ("region", S),
)

INTERFACES = _schema(
    ("interface_id", S), ("resource_id", S), ("interface_type", S), ("vpc_id", S),
    ("subnet_id", S), ("private_ip", S), ("account_id", S), ("region", S),
    ("description", S), ("created_at", TS),
)

VPC_RANGES = _schema(("vpc_id", S), ("cidr", S), ("account_id", S), ("region", S), ("association", S))

CONFIG_CHANGES = _schema(
    ("change_id", L), ("resource_id", S), ("resource_type", S), ("capture_time", TS),
    ("change_type", S), ("status", S), ("configuration", S),
)

AUDIT_TRAIL = _schema(
    ("audit_id", L), ("event_time", TS), ("event_source", S), ("event_name", S),
    ("resource_name", S), ("username", S), ("source_ip", S), ("user_agent", S),
    ("aws_region", S), ("error_code", S),
)

PERMISSION = T.StructType([
    T.StructField("permission_id", I), T.StructField("ip_protocol", S),
    T.StructField("from_port", I), T.StructField("to_port", I),
    T.StructField("cidrs", T.ArrayType(S)), T.StructField("ipv6_cidrs", T.ArrayType(S)),
])

SECURITY_GROUPS = _schema(
    ("group_id", S), ("group_name", S), ("vpc_id", S), ("description", S),
    ("permissions", T.ArrayType(PERMISSION)),
)

INCIDENTS = _schema(
    ("anomaly_id", S), ("anomaly_type", S), ("resource_id", S), ("cost_impact", D),
    ("anomaly_score", D), ("event_time", TS), ("details", S),
)

REMEDIATION_REQUESTS = _schema(
    ("request_id", L), ("anomaly_id", S), ("action", S), ("resource_id", S),
    ("details", S), ("requested_at", TS),
)

RESOURCE_CHANGES = _schema(
    ("plan_id", L), ("address", S), ("type", S), ("actions", T.ArrayType(S)), ("after", S),
)

TABLES: dict[str, T.StructType] = {
    "cost_lines": COST_LINES,
    "flow_records": FLOW_RECORDS,
    "interfaces": INTERFACES,
    "vpc_ranges": VPC_RANGES,
    "config_changes": CONFIG_CHANGES,
    "audit_trail": AUDIT_TRAIL,
    "security_groups": SECURITY_GROUPS,
    "incidents": INCIDENTS,
    "remediation_requests": REMEDIATION_REQUESTS,
    "resource_changes": RESOURCE_CHANGES,
}

# Stored aggregates.
DAILY_COST_KEYS = ["usage_date", "service_code", "usage_type", "region", "resource_id"]
DAILY_COSTS = _schema(
    ("usage_date", DT), ("service_code", S), ("usage_type", S), ("region", S),
    ("resource_id", S), ("daily_egress_cost_usd", D), ("daily_egress_usage_amount", D),
)
DAILY_COST_COLUMNS = [f.name for f in DAILY_COSTS.fields]
STAMPED_DAILY_COSTS = T.StructType([*DAILY_COSTS.fields, T.StructField("processing_timestamp", T.TimestampType())])

HOURLY_FLOW_KEYS = ["flow_date", "flow_hour", "source_ip", "destination_ip", "destination_port",
                    "protocol", "vpc_id", "instance_id", "network_interface_id"]
HOURLY_FLOWS = _schema(
    ("flow_date", DT), ("flow_hour", I), ("source_ip", S), ("destination_ip", S),
    ("destination_port", I), ("protocol", I), ("vpc_id", S), ("instance_id", S),
    ("network_interface_id", S), ("total_egress_bytes", L), ("total_egress_packets", L),
    ("flow_count", L),
)
HOURLY_FLOW_COLUMNS = [f.name for f in HOURLY_FLOWS.fields]
STAMPED_HOURLY_FLOWS = T.StructType([*HOURLY_FLOWS.fields, T.StructField("processing_timestamp", T.TimestampType())])
