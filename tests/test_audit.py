"""Configuration audit queries against DuckDB JSON SQL, plus hand-made plans."""

import json

import pytest

from netspend.operators import audit
from netspend.plans import audit as plans
from tests.compare import assert_matches_sql

QUERIES = ["change_scope", "s3_bucket_policy_rules", "iam_policy_rules", "endpoint_policy_rules",
           "function_policy_rules", "cdn_policy_rules", "glue_job_policy_rules", "topic_policy_rules",
           "config_audit_job", "policy_verdicts", "plan_verdicts"]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(plans, name)(spark, sf001)
    assert assert_matches_sql(df, sf001, getattr(plans, name.upper() + "_SQL")) > 0


@pytest.mark.parametrize("name", ["config_audit_job", "policy_verdicts"])
def test_query_on_odd_tables(spark, odd_dir, name):
    assert_matches_sql(getattr(plans, name)(spark, odd_dir), odd_dir, getattr(plans, name.upper() + "_SQL"))


def _changes(spark, rows):
    data = [(1, addr, typ, acts, None if after is None else (after if isinstance(after, str) else json.dumps(after)))
            for addr, typ, acts, after in rows]
    return spark.createDataFrame(data, "plan_id long, address string, type string, actions array<string>, after string")


def _results(spark, rows):
    df = audit.rule_results(_changes(spark, rows))
    return {(r["address"], r["rule"]): r["passed"] for r in df.collect()}


def test_function_memory_cases(spark):
    rows = [(f"aws_lambda_function.f{i}", "aws_lambda_function", ["create"],
             {"function_name": f"netops-f{i}", "memory_size": m}) for i, m in enumerate([1024, 1025, None, "1024"])]
    rows[2] = ("aws_lambda_function.f2", "aws_lambda_function", ["create"], {"function_name": "netops-f2"})
    got = _results(spark, rows)
    assert [got[(f"aws_lambda_function.f{i}", "lambda_memory_size_max")] for i in range(4)] == [True, False, False, False]


def test_admin_statement_string_only(spark):
    stmt = lambda action: {"Statement": [{"Effect": "Allow", "Action": action, "Resource": "*"}]}
    rows = [("aws_iam_role_policy.a", "aws_iam_role_policy", ["update"], {"name": "netops-a", "policy": json.dumps(stmt("*"))}),
            ("aws_iam_role_policy.b", "aws_iam_role_policy", ["update"], {"name": "netops-b", "policy": json.dumps(stmt(["*"]))}),
            ("aws_iam_role_policy.c", "aws_iam_role_policy", ["update"], {"name": "netops-c", "policy": '{"Statement": [{"Eff'}),
            ("aws_iam_role_policy.d", "aws_iam_role_policy", ["update"],
             {"name": "netops-d", "policy": json.dumps(stmt("*")), "role_arn": "arn:x:role/service-role/AWSGlueServiceRole-x"})]
    got = _results(spark, rows)
    assert got[("aws_iam_role_policy.a", "no_wildcard_resource_and_action")] is False
    assert got[("aws_iam_role_policy.b", "no_wildcard_resource_and_action")] is True
    assert got[("aws_iam_role_policy.c", "no_wildcard_resource_and_action")] is False
    assert got[("aws_iam_role_policy.d", "no_wildcard_action_unless_service_role")] is True
    assert got[("aws_iam_role_policy.a", "no_wildcard_action_unless_service_role")] is False


def test_bucket_companions_must_reference_address(spark):
    rows = [("aws_s3_bucket.b", "aws_s3_bucket", ["create"], {"bucket": "netops-b", "acl": "private"}),
            ("aws_s3_bucket_versioning.v", "aws_s3_bucket_versioning", ["create"],
             {"bucket": "aws_s3_bucket.b", "versioning_configuration": [{"status": "Enabled"}]}),
            ("aws_s3_bucket_server_side_encryption_configuration.e", "aws_s3_bucket_server_side_encryption_configuration",
             ["create"], {"bucket": "netops-b"}),
            ("aws_s3_bucket_public_access_block.p", "aws_s3_bucket_public_access_block", ["create"],
             {"bucket": "aws_s3_bucket.b", "block_public_acls": True, "block_public_policy": True,
              "ignore_public_acls": True, "restrict_public_buckets": "true"})]
    got = _results(spark, rows)
    assert got[("aws_s3_bucket.b", "s3_bucket_acl_private")] is True
    assert got[("aws_s3_bucket.b", "s3_bucket_versioning_enabled")] is True
    assert got[("aws_s3_bucket.b", "s3_bucket_encryption_enabled")] is False
    assert got[("aws_s3_bucket.b", "s3_block_public_access")] is False


def test_out_of_scope_plan_passes(spark):
    changes = _changes(spark, [("aws_vpc.v", "aws_vpc", ["create"], {"tags": {}}),
                               ("aws_sns_topic.t", "aws_sns_topic", ["delete"], None)])
    res = audit.rule_results(changes)
    assert res.count() == 0
    pv = audit.plan_verdicts(audit.policy_verdicts(changes, res)).collect()
    assert [(r["checked_changes"], r["failed_policies"], r["passed"]) for r in pv] == [(0, 0, True)]
