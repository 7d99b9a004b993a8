"""Routing incidents and planning the response: remediation plans, alerts,
review notices, model analysis and the alert outbox.

Nothing here changes a live resource: remediation output is a plan, and
alerts are rows appended to an outbox table that a delivery process reads.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netspend.operators.joins import broadcast_if_small

# Functions of this module run inside Python workers; pickling them by value
# means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OPEN_CIDR = "0.0.0.0/0"

# Incident type -> (route, remediation action).
ROUTES = {
    "S3_Public_Access": ("bucket_remediation", "remediate_s3_public_access"),
    "OverlyPermissive_SecurityGroup": ("group_remediation", "remediate_security_group"),
    "High_Data_Transfer_EC2": ("analysis", None),
}
DEFAULT_ROUTE = "manual_review"
BUCKET_ACTION = "remediate_s3_public_access"
GROUP_ACTION = "remediate_security_group"


def route_incidents(incidents: DataFrame) -> DataFrame:
    """One route per incident by exact type; anything else goes to manual review."""
    route, action = None, None
    for t, (r, a) in ROUTES.items():
        cond = F.col("anomaly_type") == t
        route = F.when(cond, r) if route is None else route.when(cond, r)
        action = F.when(cond, F.lit(a)) if action is None else action.when(cond, F.lit(a))
    return incidents.select("anomaly_id", "anomaly_type", "resource_id",
                            route.otherwise(DEFAULT_ROUTE).alias("route"), action.cast("string").alias("action"))


def _open(permission: Column) -> Column:
    """A permission is open when one of its IPv4 ranges is exactly 0.0.0.0/0."""
    return F.coalesce(F.exists(F.coalesce(permission["cidrs"], F.array().cast("array<string>")),
                               lambda c: c == OPEN_CIDR), F.lit(False))


def open_ingress_rules(groups: DataFrame) -> DataFrame:
    """Every open inbound permission of every group, to be revoked whole."""
    perms = groups.select("group_id", F.explode("permissions").alias("p")).filter(_open(F.col("p")))
    return perms.select("group_id", "p.permission_id", "p.ip_protocol", "p.from_port", "p.to_port")


def group_remediation_status(groups: DataFrame) -> DataFrame:
    """Per group: the number of open permissions and 'success' (revocation
    planned) or 'no_action'."""
    perms = F.coalesce(F.col("permissions"), F.array().cast(groups.schema["permissions"].dataType))
    n = F.size(F.filter(perms, _open)).cast("int")
    return groups.select("group_id", n.alias("open_permissions")).withColumn(
        "status", F.when(F.col("open_permissions") > 0, "success").otherwise("no_action"))


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def bucket_block_plans(requests: DataFrame) -> DataFrame:
    """The public-access block for each bucket named by a bucket request."""
    rows = requests.filter((F.col("action") == BUCKET_ACTION) & ~_blank(F.col("resource_id")))
    return rows.select("request_id", F.substring_index("resource_id", ":::", -1).alias("bucket_name"),
                       *[F.lit(True).alias(c) for c in ("block_public_acls", "ignore_public_acls",
                                                         "block_public_policy", "restrict_public_buckets")])


def remediation_plans(requests: DataFrame, groups: DataFrame) -> DataFrame:
    """Outcome of every request: bucket block, group revocation, skip or rejection.

    Missing action or resource: code 400. Unknown group: 'failed', 500.
    Group status is a left join on the group id (the group table is
    broadcast when small); requests are never duplicated.
    """
    status = broadcast_if_small(group_remediation_status(groups)
                                .select(F.col("group_id").alias("_gid"), F.col("open_permissions").alias("_open")))
    action, rid = F.col("action"), F.col("resource_id")
    invalid = _blank(action) | _blank(rid)
    is_bucket = ~invalid & (action == BUCKET_ACTION)
    is_group = ~invalid & (action == GROUP_ACTION)
    keyed = requests.withColumn("_target", F.when(is_bucket, F.substring_index(rid, ":::", -1))
                                .when(is_group, F.substring_index(rid, "/", -1)))
    joined = keyed.join(status, is_group & (keyed["_target"] == status["_gid"]), "left")
    found = F.col("_gid").isNotNull()
    status_col = (F.when(invalid, F.lit(None).cast("string"))
                  .when(is_bucket, "success")
                  .when(is_group & ~found, "failed")
                  .when(is_group, F.when(F.col("_open") > 0, "success").otherwise("no_action"))
                  .otherwise("skipped"))
    code = F.when(invalid, 400).when(is_group & ~found, 500).otherwise(200).cast("int")
    return joined.select("request_id", "anomaly_id", "action", "resource_id", F.col("_target").alias("target"),
                         status_col.alias("status"), code.alias("status_code"),
                         F.when(found, F.col("_open")).cast("int").alias("revoked_permissions"))


def remediation_alerts(plans: DataFrame, requests: DataFrame) -> DataFrame:
    """One alert per planned, skipped or failed request (codes 200 and 500)."""
    details = requests.select("request_id", F.coalesce("details", F.lit("{}")).alias("_details"))
    rows = plans.filter(F.col("status_code").isin(200, 500)).join(details, "request_id", "left")
    critical = F.col("status_code") == 500
    subject = F.when(critical, F.format_string("CRITICAL: remediation failed: %s on %s", "action", "resource_id")) \
        .otherwise(F.format_string("Remediation %s: %s on %s", F.upper("status"), "action", "resource_id"))
    cause = F.when(critical, F.format_string("\nError: security group %s was not found, so nothing can be revoked.",
                                              F.coalesce("target", F.lit("?")))).otherwise(F.lit(""))
    message = F.concat(F.format_string("Action: %s\nResource: %s\nStatus: %s", "action", "resource_id", "status"),
                       cause, F.lit("\nRequest details:\n"), F.col("_details"))
    return rows.select("request_id", F.concat(F.lit("remediation-"), F.col("request_id").cast("string")).alias("alert_id"),
                       F.when(critical, "critical").otherwise("status").alias("severity"),
                       subject.alias("subject"), message.alias("message"))


def review_notices(routes: DataFrame, plans: DataFrame) -> DataFrame:
    """Notices for a person: incidents routed to manual review and failed
    remediation requests (with the error and its cause)."""
    manual = routes.filter(F.col("route") == DEFAULT_ROUTE).select(
        F.lit("manual_review").alias("kind"), F.col("anomaly_id").alias("source_id"), "anomaly_id",
        F.format_string("Manual review needed for incident %s (%s)", "anomaly_id",
                        F.coalesce("anomaly_type", F.lit("unknown type"))).alias("subject"),
        F.format_string("No automatic handler exists for incident %s of type %s on resource %s. Please review it.",
                        "anomaly_id", F.coalesce("anomaly_type", F.lit("unknown")),
                        F.coalesce("resource_id", F.lit("unknown"))).alias("message"))
    failed = plans.filter(F.col("status") == "failed").select(
        F.lit("remediation_failed").alias("kind"), F.col("request_id").cast("string").alias("source_id"), "anomaly_id",
        F.format_string("Remediation failed for %s (incident %s)", "resource_id",
                        F.coalesce("anomaly_id", F.lit("unknown"))).alias("subject"),
        F.format_string("Error: %s on %s could not be planned. Cause: security group %s does not exist.",
                        "action", "resource_id", F.coalesce("target", F.lit("?"))).alias("message"))
    return manual.unionByName(failed)


# ---- model analysis ------------------------------------------------------

Completion = Callable[[list[str], dict], list[tuple[str | None, str | None]]]
DEFAULT_MODEL_PARAMS = {"max_tokens": 1000, "temperature": 0.1, "top_p": 0.9}


def attach_analysis(prompts: DataFrame, complete: Completion, params: dict | None = None,
                    batch_size: int = 32) -> DataFrame:
    """Add ``analysis`` and ``error`` to each prompt by calling ``complete``.

    ``complete(prompts, params)`` receives up to ``batch_size`` prompt texts
    and returns one (analysis, error) pair per prompt. It runs inside the
    tasks (Arrow batches through ``mapInPandas``), so the call is spread over
    the cluster. A call that raises marks its whole batch with the error.
    The result should be stored before it is used twice, since a retried
    task calls the function again.
    """
    settings = dict(DEFAULT_MODEL_PARAMS, **(params or {}))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start:start + batch_size].copy()
                try:
                    answers = complete(part["prompt"].tolist(), settings)
                    if len(answers) != len(part):
                        raise ValueError("the completion returned a different number of answers")
                    part["analysis"] = [a for a, _ in answers]
                    part["error"] = [e for _, e in answers]
                except Exception as exc:
                    part["analysis"] = None
                    part["error"] = f"{type(exc).__name__}: {exc}"
                yield part

    schema = T.StructType(list(prompts.schema.fields) + [T.StructField("analysis", T.StringType()),
                                                         T.StructField("error", T.StringType())])
    return prompts.mapInPandas(run, schema)


def context_digest(prompts: list[str], params: dict) -> list[tuple[str | None, str | None]]:
    """A deterministic stand-in for a language model: restates the anomaly and
    the first line of each context section. Used when no model is supplied."""
    out = []
    for text in prompts:
        lines = [ln.strip() for ln in text.splitlines()]
        facts = [ln for ln in lines if ln.startswith(("Anomaly type:", "Resource:", "Estimated cost impact"))]
        first_items = [lines[i + 1] for i, ln in enumerate(lines[:-1]) if ln.endswith(":") and lines[i + 1].startswith("- ")]
        summary = "; ".join(facts)
        detail = " | ".join(first_items) if first_items else "no configuration, audit or cost context was found"
        out.append((f"Summary: {summary}. Most recent context: {detail}.", None))
    return out


def analysis_alerts(analysed: DataFrame) -> DataFrame:
    """An enriched alert per analysed incident, or a critical alert when the
    analysis failed."""
    failed = F.col("error").isNotNull() | F.col("analysis").isNull()
    subject = F.when(failed, F.format_string("CRITICAL: analysis failed for incident %s", "anomaly_id")) \
        .otherwise(F.format_string("Egress anomaly analysis: %s on %s", "prompt_type", "prompt_resource"))
    body = F.when(failed, F.format_string(
        "Root-cause analysis of incident %s (%s on %s) failed.\nError: %s", "anomaly_id", "prompt_type",
        "prompt_resource", F.coalesce("error", F.lit("no analysis returned")))).otherwise(F.format_string(
            "Anomaly type: %s\nResource: %s\nEstimated cost impact (USD): %s\n\nAnalysis:\n%s\n\nDetails:\n%s",
            "prompt_type", "prompt_resource", "prompt_cost", "analysis", "prompt_details"))
    return analysed.select("anomaly_id", F.concat(F.lit("analysis-"), F.col("anomaly_id")).alias("alert_id"),
                           F.when(failed, "critical").otherwise("enriched").alias("severity"),
                           subject.alias("subject"), body.alias("message"))


# ---- outbox --------------------------------------------------------------

OUTBOX_COLUMNS = ["alert_id", "source", "severity", "subject", "message"]


def append_alerts(spark, alerts: DataFrame, outbox_path: str) -> int:
    """Append alerts whose ``alert_id`` is not yet in the outbox; returns the
    number appended. Reruns over the same alerts add nothing."""
    from netspend.sources.io import read_if_stored
    new = alerts.select(*OUTBOX_COLUMNS).dropDuplicates(["alert_id"])
    existing = read_if_stored(spark, outbox_path)
    if existing is not None:
        new = new.join(existing.select("alert_id"), "alert_id", "left_anti")
    # Materialize the new rows before writing into the folder they were
    # compared against, so a recomputation cannot see the appended files.
    from netspend.session import checkpoint_root
    checkpoint_root(spark)
    new = new.checkpoint(eager=True)
    count = new.count()
    if count:
        new.write.mode("append").parquet(outbox_path)
    return count
