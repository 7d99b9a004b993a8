"""Named incident-response queries: context lookups, prompts, routing,
remediation planning, alerts and the jobs that store them.

``*_SQL`` constants state results in DuckDB SQL where the result is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netspend.operators import billing, context, response
from netspend.operators.response import OUTBOX_COLUMNS
from netspend.plans.sqltext import hourly_cte, money_sum_sql, usage_date_sql
from netspend.plans.traffic import load_hourly_flows
from netspend.session import new_work_dir
from netspend.sources.tables import read_table


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def _day_totals(spark, tables_dir) -> DataFrame:
    snap = billing.cost_snapshot(_t(spark, tables_dir, "cost_lines"))
    return snap.filter(F.col("level") == "day").select("usage_date", "blended_cost_usd")


# ---- resource parts and lookups -----------------------------------------

def incident_resource_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket name, resource name, resource type and lookup name of each incident."""
    return context.with_resource_parts(_t(spark, tables_dir, "incidents")).select(
        "anomaly_id", "resource_id", "bucket_name", "resource_name", "resource_type", "lookup_name")


_PARTS = """parts AS (
  SELECT *, string_split(resource_id, ':::')[-1] AS bucket_name, string_split(resource_id, '/')[-1] AS resource_name,
         CASE WHEN len(string_split(resource_id, '/')) >= 7 THEN string_split(resource_id, '/')[7] END AS resource_type,
         CASE WHEN contains(resource_id, ':::') THEN string_split(resource_id, ':::')[-1]
              ELSE string_split(resource_id, '/')[-1] END AS lookup_name
  FROM incidents)"""

INCIDENT_RESOURCE_PARTS_SQL = f"""
WITH {_PARTS}
SELECT anomaly_id, resource_id, bucket_name, resource_name, resource_type, lookup_name FROM parts"""


def config_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest five configuration changes of each incident's resource."""
    return context.config_context(_t(spark, tables_dir, "incidents"), _t(spark, tables_dir, "config_changes"))


CONFIG_CONTEXT_SQL = f"""
WITH {_PARTS},
m AS (SELECT p.anomaly_id, c.change_id, c.capture_time, c.change_type, c.status,
             ROW_NUMBER() OVER (PARTITION BY p.anomaly_id ORDER BY c.capture_time DESC, c.change_id DESC) AS rank
      FROM parts p JOIN config_changes c ON c.resource_id = p.lookup_name AND c.capture_time <= p.event_time)
SELECT i.anomaly_id, CAST(m.rank AS INTEGER) AS rank, m.change_id, m.capture_time, m.change_type, m.status
FROM incidents i LEFT JOIN (SELECT * FROM m WHERE rank <= 5) m ON i.anomaly_id = m.anomaly_id"""


def audit_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five API calls on each incident's resource in the previous day."""
    return context.audit_context(_t(spark, tables_dir, "incidents"), _t(spark, tables_dir, "audit_trail"))


AUDIT_CONTEXT_SQL = f"""
WITH {_PARTS},
a AS (SELECT DISTINCT audit_id, resource_name, event_time, event_name, username FROM audit_trail),
m AS (SELECT p.anomaly_id, a.audit_id, a.event_time, a.event_name, a.username,
             ROW_NUMBER() OVER (PARTITION BY p.anomaly_id ORDER BY a.event_time DESC, a.audit_id DESC) AS rank
      FROM parts p JOIN a ON a.resource_name = p.lookup_name
       AND a.event_time BETWEEN p.event_time - INTERVAL 1 DAY AND p.event_time)
SELECT i.anomaly_id, CAST(m.rank AS INTEGER) AS rank, m.audit_id, m.event_time, m.event_name, m.username
FROM incidents i LEFT JOIN (SELECT * FROM m WHERE rank <= 5) m ON i.anomaly_id = m.anomaly_id"""


def cost_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily account-wide blended cost of each incident's day and the two before."""
    return context.cost_context(_t(spark, tables_dir, "incidents"), _day_totals(spark, tables_dir))


COST_CONTEXT_SQL = f"""
WITH days AS (
  SELECT {usage_date_sql('line_item_usage_start_date')} AS usage_date,
         {money_sum_sql('TRY_CAST(line_item_blended_cost AS DOUBLE)')} AS blended_cost_usd
  FROM cost_lines GROUP BY 1 HAVING usage_date IS NOT NULL),
m AS (SELECT i.anomaly_id, d.usage_date AS cost_date, d.blended_cost_usd
      FROM incidents i JOIN days d
        ON d.usage_date BETWEEN CAST(i.event_time AT TIME ZONE 'UTC' AS DATE) - 2
                            AND CAST(i.event_time AT TIME ZONE 'UTC' AS DATE))
SELECT i.anomaly_id, m.cost_date, m.blended_cost_usd FROM incidents i LEFT JOIN m ON i.anomaly_id = m.anomaly_id"""


def cost_context_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cost of every service and usage type on each incident's day and the two before,
    to see which charge rose."""
    snapshot = billing.cost_snapshot(_t(spark, tables_dir, "cost_lines")).where("level = 'detail'")
    return context.cost_context_by_service(_t(spark, tables_dir, "incidents"), snapshot)


COST_CONTEXT_BY_SERVICE_SQL = f"""
WITH d AS (
  SELECT {usage_date_sql('line_item_usage_start_date')} AS cost_date, product_servicecode AS service_code,
         line_item_usage_type AS usage_type, {money_sum_sql('TRY_CAST(line_item_blended_cost AS DOUBLE)')} AS blended_cost_usd
  FROM cost_lines GROUP BY 1, 2, 3)
SELECT i.anomaly_id, d.* FROM incidents i LEFT JOIN d
  ON d.cost_date BETWEEN CAST(i.event_time AT TIME ZONE 'UTC' AS DATE) - 2 AND CAST(i.event_time AT TIME ZONE 'UTC' AS DATE)"""


def cost_context_by_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cost of each incident's own resource beside the total, to tell its spike from an account-wide one."""
    return context.cost_context_by_resource(_t(spark, tables_dir, "incidents"), _day_totals(spark, tables_dir),
                                            _t(spark, tables_dir, "cost_lines"))


def _lookup_name_sql(col: str) -> str:
    return f"CASE WHEN contains({col}, ':::') THEN string_split({col}, ':::')[-1] ELSE string_split({col}, '/')[-1] END"


COST_CONTEXT_BY_RESOURCE_SQL = f"""
WITH c AS ({COST_CONTEXT_SQL}),
r AS (SELECT {usage_date_sql('line_item_usage_start_date')} AS cost_date, {_lookup_name_sql('line_item_resource_id')} AS name,
             {money_sum_sql('TRY_CAST(line_item_blended_cost AS DOUBLE)')} AS cost FROM cost_lines GROUP BY 1, 2)
SELECT c.anomaly_id, c.cost_date, r.cost AS resource_cost_usd, c.blended_cost_usd AS total_cost_usd
FROM c JOIN incidents i USING (anomaly_id) LEFT JOIN r ON r.cost_date = c.cost_date AND r.name = {_lookup_name_sql('i.resource_id')}"""


def incident_case_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents on one resource that follow each other within a day, merged into one case."""
    return context.incident_cases(_t(spark, tables_dir, "incidents"))


INCIDENT_CASE_JOB_SQL = f"""
WITH {_PARTS},
p AS (SELECT *, lookup_name IS NOT NULL AND event_time IS NOT NULL AS placed FROM parts),
o AS (SELECT *, CASE WHEN NOT placed OR lag(event_time) OVER w IS NULL OR event_time > lag(event_time) OVER w + INTERVAL 24 HOUR
                     THEN 1 ELSE 0 END AS opens FROM p WINDOW w AS (PARTITION BY placed, lookup_name ORDER BY event_time, anomaly_id)),
c AS (SELECT *, SUM(opens) OVER (PARTITION BY placed, lookup_name ORDER BY event_time, anomaly_id
                                 ROWS UNBOUNDED PRECEDING) AS n FROM o)
SELECT arg_min(anomaly_id, (event_time, anomaly_id)) AS case_id, lookup_name, min(event_time) AS first_seen,
       max(event_time) AS last_seen, COUNT(*) AS incidents, max(cost_impact) AS max_cost_impact
FROM c GROUP BY placed, lookup_name, n"""


def flow_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest hourly outbound rows of each incident's instance that day."""
    return context.flow_context(_t(spark, tables_dir, "incidents"), load_hourly_flows(spark, tables_dir))


FLOW_CONTEXT_SQL = f"""
WITH {_PARTS}, {hourly_cte()},
m AS (SELECT p.anomaly_id, h.flow_hour, h.source_ip, h.destination_ip, h.destination_port, h.network_interface_id,
             h.total_egress_bytes,
             ROW_NUMBER() OVER (PARTITION BY p.anomaly_id ORDER BY h.total_egress_bytes DESC,
               h.flow_hour NULLS FIRST, h.destination_ip NULLS FIRST, h.destination_port NULLS FIRST,
               h.source_ip NULLS FIRST, h.protocol NULLS FIRST, h.vpc_id NULLS FIRST,
               h.network_interface_id NULLS FIRST) AS rank
      FROM parts p JOIN hourly h ON h.instance_id = p.lookup_name
       AND h.flow_date = CAST(p.event_time AT TIME ZONE 'UTC' AS DATE))
SELECT i.anomaly_id, CAST(m.rank AS INTEGER) AS rank, m.flow_hour, m.source_ip, m.destination_ip, m.destination_port,
       m.network_interface_id, m.total_egress_bytes
FROM incidents i LEFT JOIN (SELECT * FROM m WHERE rank <= 5) m ON i.anomaly_id = m.anomaly_id"""


def _context_frames(spark, tables_dir, incidents=None):
    inc = incidents if incidents is not None else _t(spark, tables_dir, "incidents")
    cfg = context.config_context(inc, _t(spark, tables_dir, "config_changes"))
    aud = context.audit_context(inc, _t(spark, tables_dir, "audit_trail"))
    cst = context.cost_context(inc, _day_totals(spark, tables_dir))
    return inc, cfg, aud, cst


def anomaly_context_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configuration, audit and cost context of each incident as one text block."""
    _, cfg, aud, cst = _context_frames(spark, tables_dir)
    return context.render_context(cfg, aud, cst)


def analysis_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The root-cause prompt of each incident."""
    inc, cfg, aud, cst = _context_frames(spark, tables_dir)
    return context.render_prompts(inc, context.render_context(cfg, aud, cst))


def attach_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prompt with an analysis (or error) from the batch completion hook;
    the built-in deterministic digest stands in for a model."""
    return response.attach_analysis(analysis_prompts(spark, tables_dir), response.context_digest)


def analysis_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An enriched (or critical) alert per analysed incident."""
    return response.analysis_alerts(attach_analysis(spark, tables_dir))


# ---- routing and remediation --------------------------------------------

def route_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The response route (and remediation action) of each incident."""
    return response.route_incidents(_t(spark, tables_dir, "incidents"))


ROUTE_INCIDENTS_SQL = """
SELECT anomaly_id, anomaly_type, resource_id,
       CASE anomaly_type WHEN 'S3_Public_Access' THEN 'bucket_remediation'
                         WHEN 'OverlyPermissive_SecurityGroup' THEN 'group_remediation'
                         WHEN 'High_Data_Transfer_EC2' THEN 'analysis' ELSE 'manual_review' END AS route,
       CASE anomaly_type WHEN 'S3_Public_Access' THEN 'remediate_s3_public_access'
                         WHEN 'OverlyPermissive_SecurityGroup' THEN 'remediate_security_group' END AS action
FROM incidents"""


def open_ingress_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inbound permission open to any IPv4 address."""
    return response.open_ingress_rules(_t(spark, tables_dir, "security_groups"))


_OPEN_PERMS = """perms AS (SELECT g.group_id, unnest(g.permissions) AS p FROM security_groups g),
open_perms AS (SELECT group_id, p.permission_id AS permission_id, p.ip_protocol AS ip_protocol,
                      p.from_port AS from_port, p.to_port AS to_port
               FROM perms WHERE COALESCE(list_contains(p.cidrs, '0.0.0.0/0'), false))"""

OPEN_INGRESS_RULES_SQL = f"WITH {_OPEN_PERMS}\nSELECT * FROM open_perms"


def group_remediation_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open permissions per group and whether remediation has anything to do."""
    return response.group_remediation_status(_t(spark, tables_dir, "security_groups"))


_GROUP_STATUS = f"""{_OPEN_PERMS},
gs AS (SELECT g.group_id, CAST(COUNT(o.permission_id) AS INTEGER) AS open_permissions
       FROM security_groups g LEFT JOIN open_perms o ON g.group_id = o.group_id GROUP BY g.group_id)"""

GROUP_REMEDIATION_STATUS_SQL = f"""
WITH {_GROUP_STATUS}
SELECT group_id, open_permissions, CASE WHEN open_permissions > 0 THEN 'success' ELSE 'no_action' END AS status FROM gs"""


def bucket_block_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The public-access block of each bucket remediation request."""
    return response.bucket_block_plans(_t(spark, tables_dir, "remediation_requests"))


BUCKET_BLOCK_PLANS_SQL = """
SELECT request_id, string_split(resource_id, ':::')[-1] AS bucket_name, true AS block_public_acls,
       true AS ignore_public_acls, true AS block_public_policy, true AS restrict_public_buckets
FROM remediation_requests
WHERE action = 'remediate_s3_public_access' AND resource_id IS NOT NULL AND resource_id <> ''"""


def remediation_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The planned outcome of every remediation request."""
    return response.remediation_plans(_t(spark, tables_dir, "remediation_requests"),
                                      _t(spark, tables_dir, "security_groups"))


REMEDIATION_PLANS_SQL = f"""
WITH {_GROUP_STATUS},
r AS (SELECT *, action IS NULL OR action = '' OR resource_id IS NULL OR resource_id = '' AS invalid
      FROM remediation_requests),
t AS (SELECT *, CASE WHEN NOT invalid AND action = 'remediate_s3_public_access' THEN string_split(resource_id, ':::')[-1]
                     WHEN NOT invalid AND action = 'remediate_security_group' THEN string_split(resource_id, '/')[-1]
                END AS target FROM r)
SELECT t.request_id, t.anomaly_id, t.action, t.resource_id, t.target,
       CASE WHEN invalid THEN NULL WHEN action = 'remediate_s3_public_access' THEN 'success'
            WHEN action = 'remediate_security_group' AND gs.group_id IS NULL THEN 'failed'
            WHEN action = 'remediate_security_group' THEN
                 CASE WHEN gs.open_permissions > 0 THEN 'success' ELSE 'no_action' END
            ELSE 'skipped' END AS status,
       CAST(CASE WHEN invalid THEN 400 WHEN action = 'remediate_security_group' AND gs.group_id IS NULL THEN 500
            ELSE 200 END AS INTEGER) AS status_code,
       gs.open_permissions AS revoked_permissions
FROM t LEFT JOIN gs ON NOT t.invalid AND t.action = 'remediate_security_group' AND gs.group_id = t.target"""


def remediation_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per planned, skipped or failed remediation request."""
    requests = _t(spark, tables_dir, "remediation_requests")
    plans = response.remediation_plans(requests, _t(spark, tables_dir, "security_groups"))
    return response.remediation_alerts(plans, requests)


def review_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notices for incidents needing manual review and failed remediations."""
    routes = response.route_incidents(_t(spark, tables_dir, "incidents"))
    plans = response.remediation_plans(_t(spark, tables_dir, "remediation_requests"),
                                       _t(spark, tables_dir, "security_groups"))
    return response.review_notices(routes, plans)


# ---- jobs ---------------------------------------------------------------

def run_remediation_job(spark: SparkSession, requests: DataFrame, groups: DataFrame, target: str) -> DataFrame:
    """Plan every request and store, under ``target``: the plans, the bucket
    block plans, the permissions planned for revocation, and one outbox alert
    per request with code 200 or 500 (reruns add no alert twice). Returns the
    stored plans."""
    plans = response.remediation_plans(requests, groups)
    plans.write.mode("overwrite").parquet(f"{target}/plans")
    stored = spark.read.parquet(f"{target}/plans")
    response.bucket_block_plans(requests).write.mode("overwrite").parquet(f"{target}/bucket_blocks")
    targeted = stored.filter((F.col("action") == response.GROUP_ACTION) & (F.col("status") == "success")) \
        .select(F.col("target").alias("group_id")).distinct()
    revoke = response.open_ingress_rules(groups).join(targeted, "group_id", "left_semi")
    revoke.write.mode("overwrite").parquet(f"{target}/revocations")
    alerts = response.remediation_alerts(stored, requests).withColumn("source", F.lit("remediation"))
    response.append_alerts(spark, alerts, f"{target}/outbox")
    return stored


def remediation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the remediation job into a fresh folder and return its stored plans."""
    return run_remediation_job(spark, _t(spark, tables_dir, "remediation_requests"),
                               _t(spark, tables_dir, "security_groups"), new_work_dir(spark, "remediation"))


REMEDIATION_JOB_SQL = REMEDIATION_PLANS_SQL


def analysis_branch(spark: SparkSession, tables_dir: str, incidents: DataFrame,
                    complete=response.context_digest) -> DataFrame:
    """Context (configuration, audit, cost, flow), prompt, analysis and alert
    for the given incidents. Analyses are checkpointed once, so a retried
    task cannot produce two different answers downstream."""
    _, cfg, aud, cst = _context_frames(spark, tables_dir, incidents)
    flw = context.flow_context(incidents, load_hourly_flows(spark, tables_dir))
    prompts = context.render_prompts(incidents, context.render_context(cfg, aud, cst, flw))
    analysed = response.attach_analysis(prompts, complete).checkpoint(eager=True)
    return response.analysis_alerts(analysed)


def anomaly_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for the incidents routed to root-cause analysis."""
    from netspend.session import checkpoint_root
    checkpoint_root(spark)
    incidents = _t(spark, tables_dir, "incidents")
    routed = response.route_incidents(incidents).filter(F.col("route") == "analysis").select("anomaly_id")
    return analysis_branch(spark, tables_dir, incidents.join(routed, "anomaly_id", "left_semi"))


def run_alert_outbox_job(spark: SparkSession, tables_dir: str, outbox: str, complete=response.context_digest) -> int:
    """Route incidents, run the analysis, remediation and review branches, and
    append every resulting alert to ``outbox`` once (by alert id)."""
    from netspend.session import checkpoint_root
    checkpoint_root(spark)
    incidents = _t(spark, tables_dir, "incidents")
    routes = response.route_incidents(incidents)
    to_analyse = incidents.join(routes.filter(F.col("route") == "analysis").select("anomaly_id"), "anomaly_id",
                                "left_semi")
    analysis = analysis_branch(spark, tables_dir, to_analyse, complete).withColumn("source", F.lit("analysis"))
    requests = (routes.filter(F.col("action").isNotNull())
                .join(incidents.select("anomaly_id", "details", "event_time"), "anomaly_id")
                .select(F.xxhash64("anomaly_id").alias("request_id"), "anomaly_id", "action", "resource_id",
                        "details", F.col("event_time").alias("requested_at")))
    plans = response.remediation_plans(requests, _t(spark, tables_dir, "security_groups"))
    remediation = response.remediation_alerts(plans, requests).withColumn("source", F.lit("remediation"))
    notices = response.review_notices(routes, plans).select(
        F.concat(F.lit("review-"), F.col("kind"), F.lit("-"), F.col("source_id")).alias("alert_id"),
        F.lit("review").alias("source"), F.lit("notice").alias("severity"), "subject", "message")
    alerts = (analysis.select(*OUTBOX_COLUMNS).unionByName(remediation.select(*OUTBOX_COLUMNS))
              .unionByName(notices.select(*OUTBOX_COLUMNS)))
    return response.append_alerts(spark, alerts, outbox)


def alert_outbox_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the routing job into a fresh outbox and return the outbox rows."""
    outbox = new_work_dir(spark, "outbox") + "/alerts"
    run_alert_outbox_job(spark, tables_dir, outbox)
    return spark.read.parquet(outbox)
