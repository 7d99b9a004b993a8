"""Named configuration-audit queries over ``resource_changes``.

The ``*_SQL`` constants state each result in DuckDB SQL (JSON functions over
the ``after`` text) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netspend.operators import audit
from netspend.plans import jobs
from netspend.session import new_work_dir
from netspend.sources.tables import read_table, table_path


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "resource_changes")


def change_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The planned creates and updates each policy checks (prefix 'netops')."""
    return audit.change_scope(_changes(spark, tables_dir))


def s3_bucket_policy_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage buckets: private ACL, encryption, versioning and a full public-access block."""
    return audit.rule_results(_changes(spark, tables_dir), policies=("aws-s3-bucket-security",))


def iam_policy_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roles and role policies: no trust open to any principal, no wildcard action or resource."""
    return audit.rule_results(_changes(spark, tables_dir), policies=("aws-iam-role-least-privilege",))


def endpoint_policy_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model endpoints: allowed instance types and encrypted volumes."""
    return audit.rule_results(_changes(spark, tables_dir), policies=("aws-sagemaker-endpoint-security",))


def function_policy_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Functions: runtime, memory and timeout caps, code in a bucket, a dead-letter target."""
    return audit.rule_results(_changes(spark, tables_dir), policies=("aws-lambda-security",))


def cdn_policy_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content distributions: every cache behaviour forces HTTPS."""
    return audit.rule_results(_changes(spark, tables_dir), policies=("aws-cloudfront-https-only",))


def glue_job_policy_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data processing jobs: allowed worker types and a security configuration."""
    return audit.rule_results(_changes(spark, tables_dir), policies=("aws-glue-job-security",))


def topic_policy_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notification topics: a customer encryption key."""
    return audit.rule_results(_changes(spark, tables_dir), policies=("aws-sns-topic-encryption",))


def config_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 18 rule results for every in-scope change. They are stored in a fresh folder,
    with the verdicts per policy and plan beside them."""
    return jobs.run_config_audit_job(spark, table_path(tables_dir, "resource_changes"), new_work_dir(spark, "config-audit"))


def policy_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plan and policy: changes checked, failed rules, verdict."""
    changes = _changes(spark, tables_dir)
    return audit.policy_verdicts(changes, audit.rule_results(changes))


def plan_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plan: whether all seven policies pass."""
    changes = _changes(spark, tables_dir)
    return audit.plan_verdicts(audit.policy_verdicts(changes, audit.rule_results(changes)))


# ---- reference SQL ------------------------------------------------------

def _s(doc: str, path: str) -> str:
    return f"(CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END)"


def _eq(doc: str, path: str, value: str) -> str:
    return f"COALESCE({_s(doc, path)} = '{value}', false)"


def _in(doc: str, path: str, values) -> str:
    vals = ", ".join(f"'{v}'" for v in values)
    return f"COALESCE({_s(doc, path)} IN ({vals}), false)"


def _nonempty(doc: str, path: str) -> str:
    return f"COALESCE(length({_s(doc, path)}) > 0, false)"


def _true(doc: str, path: str) -> str:
    return f"COALESCE(json_type({doc}, '{path}') = 'BOOLEAN' AND json_extract_string({doc}, '{path}') = 'true', false)"


def _num(doc: str, path: str) -> str:
    return (f"(CASE WHEN json_type({doc}, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN CAST(json_extract_string({doc}, '{path}') AS DOUBLE) END)")


def _arr(doc: str, path: str) -> str:
    return f"(CASE WHEN json_type({doc}, '{path}') = 'ARRAY' THEN json_extract({doc}, '{path}[*]') END)"


def _forall(arr: str, cond: str) -> str:
    return f"COALESCE({arr} IS NOT NULL AND len(list_filter({arr}, lambda x: NOT ({cond}))) = 0, false)"


def _none(arr: str, cond: str) -> str:
    return f"COALESCE({arr} IS NOT NULL AND len(list_filter({arr}, lambda x: {cond})) = 0, false)"


def _stmts(doc: str, attr: str) -> str:
    text = _s(doc, f"$.{attr}")
    parsed = f"(CASE WHEN json_valid({text}) THEN CAST({text} AS JSON) END)"
    return _arr(parsed, "$.Statement")


_TYPES = {t: (p, f) for p, t, f in audit.POLICY_SCOPES}
_POLICY_CASE = "CASE type " + " ".join(f"WHEN '{t}' THEN '{p}'" for t, (p, _) in _TYPES.items()) + " END"
_NAME_CASE = "CASE type " + " ".join(f"WHEN '{t}' THEN {_s('doc', '$.' + f)}" for t, (_, f) in _TYPES.items()) + " END"

_SCOPE_CTE = f"""
ch AS (SELECT plan_id, address, type, actions, CASE WHEN json_valid(after) THEN CAST(after AS JSON) END AS doc
       FROM resource_changes),
sc0 AS (SELECT plan_id, address, type, doc, {_POLICY_CASE} AS policy, {_NAME_CASE} AS name FROM ch
        WHERE type IN ({', '.join(f"'{t}'" for t in _TYPES)})
          AND (list_contains(actions, 'create') OR list_contains(actions, 'update'))
          AND json_type(doc) = 'OBJECT'),
scope AS (SELECT * FROM sc0 WHERE contains(name, 'netops'))"""

CHANGE_SCOPE_SQL = f"WITH {_SCOPE_CTE}\nSELECT plan_id, address, policy, type, name FROM scope"

_BUCKET_COMPANIONS = """
comp AS (
  SELECT plan_id, {ref} AS bucket_ref,
         bool_or(type = 'aws_s3_bucket_server_side_encryption_configuration') AS enc,
         bool_or(type = 'aws_s3_bucket_versioning' AND {ver}) AS ver,
         bool_or(type = 'aws_s3_bucket_public_access_block' AND {blk}) AS blk
  FROM ch WHERE type IN ('aws_s3_bucket_server_side_encryption_configuration', 'aws_s3_bucket_versioning',
                         'aws_s3_bucket_public_access_block') AND {ref} IS NOT NULL
  GROUP BY 1, 2)""".format(
    ref=_s("doc", "$.bucket"), ver=_eq("doc", "$.versioning_configuration[0].status", "Enabled"),
    blk=" AND ".join(_true("doc", f"$.{f}") for f in ("block_public_acls", "block_public_policy",
                                                      "ignore_public_acls", "restrict_public_buckets")))


def _rules_sql() -> dict[str, list[tuple[str, str]]]:
    role = _stmts("doc", "assume_role_policy")
    pol = _stmts("doc", "policy")
    arn = _s("doc", "$.role_arn")
    exempt = f"COALESCE(contains({arn}, 'service-role/AWSGlueServiceRole') OR contains({arn}, 'service-role/AmazonSageMakerFullAccess'), false)"
    variants = _arr("doc", "$.production_variants")
    dcb, ocb = _arr("doc", "$.default_cache_behavior"), _arr("doc", "$.ordered_cache_behavior")
    https = _in("x", "$.viewer_protocol_policy", audit.HTTPS_POLICIES)
    return {
        "aws_s3_bucket": [
            ("s3_bucket_acl_private", _eq("doc", "$.acl", "private")),
            ("s3_bucket_encryption_enabled", "COALESCE(comp.enc, false)"),
            ("s3_bucket_versioning_enabled", "COALESCE(comp.ver, false)"),
            ("s3_block_public_access", "COALESCE(comp.blk, false)"),
        ],
        "aws_iam_role": [
            ("no_assume_role_from_any_principal",
             _none(role, f"{_eq('x', '$.Action', 'sts:AssumeRole')} AND {_eq('x', '$.Principal.AWS', '*')}")),
        ],
        "aws_iam_role_policy": [
            ("no_wildcard_resource_and_action",
             _none(pol, f"{_eq('x', '$.Effect', 'Allow')} AND {_eq('x', '$.Action', '*')} AND {_eq('x', '$.Resource', '*')}")),
            ("no_wildcard_action_unless_service_role",
             f"COALESCE({pol} IS NOT NULL AND ({exempt} OR "
             f"{_none(pol, _eq('x', '$.Effect', 'Allow') + ' AND ' + _eq('x', '$.Action', '*'))}), false)"),
        ],
        "aws_sagemaker_endpoint_configuration": [
            ("sagemaker_endpoint_instance_type_allowed",
             _forall(variants, _in("x", "$.instance_type", audit.ENDPOINT_INSTANCE_TYPES))),
            ("sagemaker_endpoint_kms_encryption", _forall(variants, _nonempty("x", "$.volume_kms_key_id"))),
        ],
        "aws_lambda_function": [
            ("lambda_runtime_allowed", _eq("doc", "$.runtime", "python3.9")),
            ("lambda_memory_size_max", f"COALESCE({_num('doc', '$.memory_size')} <= 1024, false)"),
            ("lambda_timeout_max", f"COALESCE({_num('doc', '$.timeout')} <= 600, false)"),
            ("lambda_code_from_s3", f"{_nonempty('doc', '$.s3_bucket')} AND {_nonempty('doc', '$.s3_key')}"),
            ("lambda_dlq_configured", f"COALESCE(json_type(doc, '$.dead_letter_config') = 'ARRAY', false) AND "
                                      f"{_nonempty('doc', '$.dead_letter_config[0].target_arn')}"),
        ],
        "aws_cloudfront_distribution": [
            ("cloudfront_https_only", f"{_forall(dcb, https)} AND {_forall(ocb, https)}"),
        ],
        "aws_glue_job": [
            ("glue_job_worker_type_allowed", _in("doc", "$.worker_type", audit.JOB_WORKER_TYPES)),
            ("glue_job_encryption_enabled", _nonempty("doc", "$.security_configuration")),
        ],
        "aws_sns_topic": [
            ("sns_topic_encryption_enabled", _nonempty("doc", "$.kms_master_key_id")),
        ],
    }


def _results_union(policies=audit.POLICIES) -> str:
    parts = []
    for t, rules in _rules_sql().items():
        if _TYPES[t][0] not in policies:
            continue
        for rule, expr in rules:
            join = ("LEFT JOIN comp ON comp.plan_id = scope.plan_id AND comp.bucket_ref = scope.address"
                    if t == "aws_s3_bucket" else "")
            parts.append(f"SELECT scope.plan_id, scope.address, scope.policy, '{rule}' AS rule, "
                         f"COALESCE({expr}, false) AS passed FROM scope {join} WHERE scope.type = '{t}'")
    return "\nUNION ALL\n".join(parts)


def _results_sql(policies=audit.POLICIES) -> str:
    return f"WITH {_SCOPE_CTE},{_BUCKET_COMPANIONS}\n" + _results_union(policies)


S3_BUCKET_POLICY_RULES_SQL = _results_sql(("aws-s3-bucket-security",))
IAM_POLICY_RULES_SQL = _results_sql(("aws-iam-role-least-privilege",))
ENDPOINT_POLICY_RULES_SQL = _results_sql(("aws-sagemaker-endpoint-security",))
FUNCTION_POLICY_RULES_SQL = _results_sql(("aws-lambda-security",))
CDN_POLICY_RULES_SQL = _results_sql(("aws-cloudfront-https-only",))
GLUE_JOB_POLICY_RULES_SQL = _results_sql(("aws-glue-job-security",))
TOPIC_POLICY_RULES_SQL = _results_sql(("aws-sns-topic-encryption",))
CONFIG_AUDIT_JOB_SQL = _results_sql()

_POLICY_VALUES = ", ".join(f"('{p}')" for p in audit.POLICIES)
POLICY_VERDICTS_SQL = f"""
WITH {_SCOPE_CTE},{_BUCKET_COMPANIONS},
res AS ({_results_union()}),
grid AS (SELECT p.plan_id, q.policy FROM (SELECT DISTINCT plan_id FROM resource_changes) p,
         (VALUES {_POLICY_VALUES}) q(policy)),
chk AS (SELECT plan_id, policy, COUNT(*) AS checked FROM scope GROUP BY 1, 2),
fl AS (SELECT plan_id, policy, COUNT(*) FILTER (WHERE NOT passed) AS failed_rules FROM res GROUP BY 1, 2)
SELECT g.plan_id, g.policy, CAST(COALESCE(chk.checked, 0) AS INTEGER) AS checked,
       CAST(COALESCE(fl.failed_rules, 0) AS INTEGER) AS failed_rules, COALESCE(fl.failed_rules, 0) = 0 AS passed
FROM grid g LEFT JOIN chk USING (plan_id, policy) LEFT JOIN fl USING (plan_id, policy)"""

PLAN_VERDICTS_SQL = f"""
WITH pv AS ({POLICY_VERDICTS_SQL})
SELECT plan_id, CAST(SUM(checked) AS INTEGER) AS checked_changes,
       CAST(COUNT(*) FILTER (WHERE NOT passed) AS INTEGER) AS failed_policies,
       COUNT(*) FILTER (WHERE NOT passed) = 0 AS passed
FROM pv GROUP BY plan_id"""
