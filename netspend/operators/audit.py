"""Configuration audit of planned resource changes.

Seven policies, 18 rules, evaluated over a table of resource changes from
many plans. ``after`` (JSON text) is parsed once into a VARIANT; every rule is
a column expression over it, so one pass over the changes yields all rule
results. The only join is for the storage-bucket rules, which look for
companion resources (encryption, versioning, public-access block) in the same
plan: the companions are first reduced to one row per (plan, bucket), then
left-joined, so no change is duplicated.

A missing attribute or one of the wrong JSON type fails its rule; results are
never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netspend.functions import jsonpath as J

DEFAULT_PREFIX = "netops"

# Policy, resource type and the attribute that carries the resource's name.
POLICY_SCOPES = (
    ("aws-s3-bucket-security", "aws_s3_bucket", "bucket"),
    ("aws-iam-role-least-privilege", "aws_iam_role", "name"),
    ("aws-iam-role-least-privilege", "aws_iam_role_policy", "name"),
    ("aws-sagemaker-endpoint-security", "aws_sagemaker_endpoint_configuration", "name_prefix"),
    ("aws-lambda-security", "aws_lambda_function", "function_name"),
    ("aws-cloudfront-https-only", "aws_cloudfront_distribution", "comment"),
    ("aws-glue-job-security", "aws_glue_job", "name"),
    ("aws-sns-topic-encryption", "aws_sns_topic", "name"),
)
POLICIES = tuple(dict.fromkeys(p for p, _, _ in POLICY_SCOPES))

# Allowed values.
ENDPOINT_INSTANCE_TYPES = ("ml.t2.medium", "ml.t2.large", "ml.m5.large")
FUNCTION_RUNTIME = "python3.9"
FUNCTION_MEMORY_MAX = 1024
FUNCTION_TIMEOUT_MAX = 600
JOB_WORKER_TYPES = ("Standard", "G.1X", "G.2X")
SERVICE_ROLE_MARKERS = ("service-role/AWSGlueServiceRole", "service-role/AmazonSageMakerFullAccess")
HTTPS_POLICIES = ("https-only", "redirect-to-https")

RESULT_COLUMNS = ["plan_id", "address", "policy", "rule", "passed"]


def _case_by_type(values: dict[str, Column]) -> Column:
    out = None
    for t, v in values.items():
        out = F.when(F.col("type") == t, v) if out is None else out.when(F.col("type") == t, v)
    return out


def change_scope(changes: DataFrame, prefix: str = DEFAULT_PREFIX, keep_document: bool = False) -> DataFrame:
    """Creates and updates of a policy's resource types whose name contains ``prefix``.

    One row per in-scope change: plan_id, address, policy, type, name (and the
    parsed document ``doc`` when ``keep_document``). Each type belongs to one
    policy, so no change is repeated.
    """
    types = [t for _, t, _ in POLICY_SCOPES]
    v = J.parse("after")
    name = _case_by_type({t: J.string_at(F.col("doc"), f"$.{field}") for _, t, field in POLICY_SCOPES})
    policy = _case_by_type({t: F.lit(p) for p, t, _ in POLICY_SCOPES})
    acting = F.coalesce(F.exists("actions", lambda a: a.isin("create", "update")), F.lit(False))
    scoped = (changes.filter(F.col("type").isin(*types) & acting & F.col("after").isNotNull())
              .withColumn("doc", v)
              .filter(J.is_object(F.col("doc")))
              .withColumn("name", name)
              .filter(F.coalesce(F.col("name").contains(prefix), F.lit(False)))
              .withColumn("policy", policy))
    cols = ["plan_id", "address", "policy", "type", "name"] + (["doc"] if keep_document else [])
    return scoped.select(*cols)


def _bucket_companions(changes: DataFrame) -> DataFrame:
    """Per (plan, bucket reference): whether encryption, enabled versioning
    and a full public-access block exist among the plan's changes."""
    kinds = ("aws_s3_bucket_server_side_encryption_configuration", "aws_s3_bucket_versioning",
             "aws_s3_bucket_public_access_block")
    doc = F.col("doc")
    blocks = [J.is_true_at(doc, f"$.{f}") for f in
              ("block_public_acls", "block_public_policy", "ignore_public_acls", "restrict_public_buckets")]
    full_block = blocks[0] & blocks[1] & blocks[2] & blocks[3]
    rows = (changes.filter(F.col("type").isin(*kinds))
            .withColumn("doc", J.parse("after"))
            .select("plan_id", J.string_at(doc, "$.bucket").alias("bucket_ref"),
                    (F.col("type") == kinds[0]).alias("enc"),
                    ((F.col("type") == kinds[1])
                     & J.string_equals(doc, "$.versioning_configuration[0].status", "Enabled")).alias("ver"),
                    ((F.col("type") == kinds[2]) & full_block).alias("blk"))
            .filter(F.col("bucket_ref").isNotNull()))
    return rows.groupBy("plan_id", "bucket_ref").agg(
        F.bool_or("enc").alias("enc"), F.bool_or("ver").alias("ver"), F.bool_or("blk").alias("blk"))


def _statement_list(doc_text: Column) -> Column:
    """The ``Statement`` list of a JSON policy document held as text, or NULL."""
    return J.array_at(J.parse(doc_text), "$.Statement")


def _no_statement(stmts: Column, pred) -> Column:
    """True when the list is present and no statement satisfies ``pred``."""
    return F.coalesce(stmts.isNotNull() & ~F.exists(stmts, pred), F.lit(False))


def _rule(name: str, passed: Column) -> Column:
    return F.struct(F.lit(name).alias("rule"), F.coalesce(passed, F.lit(False)).alias("passed"))


def _rules_by_type() -> dict[str, list[Column]]:
    doc = F.col("doc")
    role_stmts = _statement_list(J.string_at(doc, "$.assume_role_policy"))
    policy_stmts = _statement_list(J.string_at(doc, "$.policy"))
    role_arn = J.string_at(doc, "$.role_arn")
    exempt = F.coalesce(role_arn.contains(SERVICE_ROLE_MARKERS[0]) | role_arn.contains(SERVICE_ROLE_MARKERS[1]),
                        F.lit(False))

    def open_trust(s):
        return J.string_equals(s, "$.Action", "sts:AssumeRole") & J.string_equals(s, "$.Principal.AWS", "*")

    def admin(s):
        return (J.string_equals(s, "$.Effect", "Allow") & J.string_equals(s, "$.Action", "*")
                & J.string_equals(s, "$.Resource", "*"))

    def wildcard_action(s):
        return J.string_equals(s, "$.Effect", "Allow") & J.string_equals(s, "$.Action", "*")

    variants = J.array_at(doc, "$.production_variants")
    default_cb = J.array_at(doc, "$.default_cache_behavior")
    ordered_cb = J.array_at(doc, "$.ordered_cache_behavior")

    def https_only(arr):
        return arr.isNotNull() & F.forall(arr, lambda b: J.string_in(b, "$.viewer_protocol_policy", HTTPS_POLICIES))

    memory = J.number_at(doc, "$.memory_size")
    timeout = J.number_at(doc, "$.timeout")
    return {
        "aws_s3_bucket": [
            _rule("s3_bucket_acl_private", J.string_equals(doc, "$.acl", "private")),
            _rule("s3_bucket_encryption_enabled", F.col("enc")),
            _rule("s3_bucket_versioning_enabled", F.col("ver")),
            _rule("s3_block_public_access", F.col("blk")),
        ],
        "aws_iam_role": [
            _rule("no_assume_role_from_any_principal", _no_statement(role_stmts, open_trust)),
        ],
        "aws_iam_role_policy": [
            _rule("no_wildcard_resource_and_action", _no_statement(policy_stmts, admin)),
            _rule("no_wildcard_action_unless_service_role",
                  policy_stmts.isNotNull() & (exempt | _no_statement(policy_stmts, wildcard_action))),
        ],
        "aws_sagemaker_endpoint_configuration": [
            _rule("sagemaker_endpoint_instance_type_allowed",
                  variants.isNotNull() & F.forall(variants, lambda x: J.string_in(x, "$.instance_type",
                                                                                  ENDPOINT_INSTANCE_TYPES))),
            _rule("sagemaker_endpoint_kms_encryption",
                  variants.isNotNull() & F.forall(variants, lambda x: J.nonempty_string_at(x, "$.volume_kms_key_id"))),
        ],
        "aws_lambda_function": [
            _rule("lambda_runtime_allowed", J.string_equals(doc, "$.runtime", FUNCTION_RUNTIME)),
            _rule("lambda_memory_size_max", memory <= FUNCTION_MEMORY_MAX),
            _rule("lambda_timeout_max", timeout <= FUNCTION_TIMEOUT_MAX),
            _rule("lambda_code_from_s3", J.nonempty_string_at(doc, "$.s3_bucket") & J.nonempty_string_at(doc, "$.s3_key")),
            _rule("lambda_dlq_configured", J.is_array_at(doc, "$.dead_letter_config")
                  & J.nonempty_string_at(doc, "$.dead_letter_config[0].target_arn")),
        ],
        "aws_cloudfront_distribution": [
            _rule("cloudfront_https_only", https_only(default_cb) & https_only(ordered_cb)),
        ],
        "aws_glue_job": [
            _rule("glue_job_worker_type_allowed", J.string_in(doc, "$.worker_type", JOB_WORKER_TYPES)),
            _rule("glue_job_encryption_enabled", J.nonempty_string_at(doc, "$.security_configuration")),
        ],
        "aws_sns_topic": [
            _rule("sns_topic_encryption_enabled", J.nonempty_string_at(doc, "$.kms_master_key_id")),
        ],
    }


def rule_results(changes: DataFrame, prefix: str = DEFAULT_PREFIX,
                 policies: tuple[str, ...] = POLICIES) -> DataFrame:
    """One row per in-scope change and rule of its policy: (plan_id, address,
    policy, rule, passed)."""
    scope = change_scope(changes, prefix, keep_document=True).filter(F.col("policy").isin(*policies))
    if "aws-s3-bucket-security" in policies:
        comp = _bucket_companions(changes).withColumnRenamed("plan_id", "_comp_plan")
        cond = ((scope["plan_id"] == comp["_comp_plan"]) & (scope["address"] == comp["bucket_ref"])
                & (scope["type"] == "aws_s3_bucket"))
        scope = scope.join(comp, cond, "left").drop("_comp_plan", "bucket_ref")
    else:
        scope = scope.select("*", *[F.lit(False).alias(c) for c in ("enc", "ver", "blk")])
    rules = _case_by_type({t: F.array(*cols) for t, cols in _rules_by_type().items()})
    return (scope.select("plan_id", "address", "policy", F.explode(rules).alias("r"))
            .select("plan_id", "address", "policy", "r.rule", "r.passed"))


def policy_verdicts(changes: DataFrame, results: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per plan and each of the seven policies: changes checked, failed rules,
    and a verdict (a policy with nothing in scope passes).

    Plans x policies is generated with ``explode`` over the literal policy
    list, not a join.
    """
    plans = changes.select("plan_id").distinct()
    grid = plans.select("plan_id", F.explode(F.array(*[F.lit(p) for p in POLICIES])).alias("policy"))
    checked = change_scope(changes, prefix).groupBy("plan_id", "policy").agg(F.count(F.lit(1)).alias("checked"))
    failed = (results.groupBy("plan_id", "policy")
              .agg(F.count(F.when(~F.col("passed"), 1)).alias("failed_rules")))
    out = (grid.join(checked, ["plan_id", "policy"], "left").join(failed, ["plan_id", "policy"], "left")
           .select("plan_id", "policy",
                   F.coalesce("checked", F.lit(0)).cast("int").alias("checked"),
                   F.coalesce("failed_rules", F.lit(0)).cast("int").alias("failed_rules")))
    return out.withColumn("passed", F.col("failed_rules") == 0)


def plan_verdicts(verdicts: DataFrame) -> DataFrame:
    """Per plan: changes checked, failed policies, and whether all seven pass."""
    return (verdicts.groupBy("plan_id")
            .agg(F.sum("checked").cast("int").alias("checked_changes"),
                 F.count(F.when(~F.col("passed"), 1)).cast("int").alias("failed_policies"))
            .withColumn("passed", F.col("failed_policies") == 0))
