"""Incident context, routing and remediation against reference SQL, and
structural checks of the rendered text, analysis hook and outbox."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from netspend.operators import context, response
from netspend.plans import incidents as plans
from tests.compare import assert_matches_sql

QUERIES = ["incident_resource_parts", "config_context", "audit_context", "cost_context", "flow_context",
           "cost_context_by_service", "incident_case_job",
           "route_incidents", "open_ingress_rules", "group_remediation_status", "bucket_block_plans",
           "remediation_plans", "remediation_job"]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(plans, name)(spark, sf001)
    assert assert_matches_sql(df, sf001, getattr(plans, name.upper() + "_SQL")) > 0


@pytest.mark.parametrize("name", ["config_context", "audit_context", "flow_context", "remediation_plans"])
def test_query_on_odd_tables(spark, odd_dir, name):
    assert_matches_sql(getattr(plans, name)(spark, odd_dir), odd_dir, getattr(plans, name.upper() + "_SQL"))


def test_resource_parts_cases(spark):
    df = spark.createDataFrame([("a", "arn:aws:s3:::b"), ("b", "a/sg-1"), ("c", None), ("d", "a/b/c/d/e/f/g/h")],
                               "anomaly_id string, resource_id string")
    got = {r["anomaly_id"]: r for r in context.with_resource_parts(df).collect()}
    assert (got["a"]["bucket_name"], got["a"]["lookup_name"]) == ("b", "b")
    assert (got["b"]["resource_name"], got["b"]["lookup_name"], got["b"]["resource_type"]) == ("sg-1", "sg-1", None)
    assert got["c"]["lookup_name"] is None
    assert got["d"]["resource_type"] == "g"


def test_config_context_keeps_newest_five_and_empty_incidents(spark):
    t0 = dt.datetime(2026, 3, 10, 12)
    inc = spark.createDataFrame([("x", "i-1", t0), ("y", "i-2", t0), ("z", None, t0)],
                                "anomaly_id string, resource_id string, event_time timestamp")
    changes = spark.createDataFrame(
        [(i, "i-1", t0 - dt.timedelta(hours=i), "UPDATE", "OK") for i in range(6)]
        + [(100, "i-1", t0 + dt.timedelta(hours=1), "UPDATE", "OK")],
        "change_id long, resource_id string, capture_time timestamp, change_type string, status string")
    rows = context.config_context(inc, changes).collect()
    x = sorted((r["rank"], r["change_id"]) for r in rows if r["anomaly_id"] == "x")
    assert x == [(1, 0), (2, 1), (3, 2), (4, 3), (5, 4)]
    assert [(r["rank"], r["change_id"]) for r in rows if r["anomaly_id"] in ("y", "z")] == [(None, None)] * 2


def test_context_text_and_prompt(spark, sf001):
    text = plans.anomaly_context_text(spark, sf001)
    rows = text.collect()
    incidents = spark.read.parquet(f"{sf001}/incidents.parquet").count()
    assert len(rows) == incidents
    for r in rows:
        assert r["config_items"] <= 5 and r["audit_items"] <= 5 and r["cost_days"] <= 3
        if r["config_items"] + r["audit_items"] + r["cost_days"] == 0:
            assert r["context"] == ""
        assert "E+" not in r["context"] and "E-" not in r["context"]
    prompts = plans.analysis_prompts(spark, sf001).collect()
    assert len(prompts) == incidents
    for p in prompts:
        for c in ("prompt_type", "prompt_resource", "prompt_cost", "prompt_details", "prompt_context"):
            assert p[c] in p["prompt"]
        assert p["prompt_cost"] == "N/A" or p["prompt_cost"].replace("-", "").replace(".", "").isdigit()
        json.loads(p["prompt_details"])
        if p["prompt_details"].startswith("{") and len(p["prompt_details"]) > 2:
            assert "\n" in p["prompt_details"]


def test_attach_analysis_errors_and_batches(spark):
    prompts = spark.createDataFrame([(f"a{i}", f"prompt {i}") for i in range(10)], "anomaly_id string, prompt string")
    calls = []

    def flaky(texts, params):
        if any(t.endswith("3") for t in texts):
            raise RuntimeError("model unavailable")
        return [(t.upper(), None) for t in texts]

    out = {r["anomaly_id"]: r for r in response.attach_analysis(prompts.coalesce(1), flaky, batch_size=2).collect()}
    assert out["a0"]["analysis"] == "PROMPT 0" and out["a0"]["error"] is None
    assert out["a3"]["analysis"] is None and "model unavailable" in out["a3"]["error"]
    assert out["a2"]["error"] is not None and out["a4"]["error"] is None
    del calls


def test_remediation_alerts_cover_codes(spark, sf001):
    alerts = plans.remediation_alerts(spark, sf001).collect()
    plans_df = plans.remediation_plans(spark, sf001)
    assert len(alerts) == plans_df.filter(F.col("status_code").isin(200, 500)).count()
    assert len({a["alert_id"] for a in alerts}) == len(alerts)
    for a in alerts:
        assert (a["severity"] == "critical") == a["subject"].startswith("CRITICAL")


def test_outbox_rerun_adds_nothing(spark, sf001, scratch):
    outbox = f"{scratch}/outbox"
    first = plans.run_alert_outbox_job(spark, sf001, outbox)
    again = plans.run_alert_outbox_job(spark, sf001, outbox)
    stored = spark.read.parquet(outbox)
    assert first > 0 and again == 0
    assert stored.count() == first == stored.select("alert_id").distinct().count()
    kinds = {r["source"] for r in stored.select("source").distinct().collect()}
    assert {"analysis", "remediation", "review"} <= kinds


def test_review_notices(spark, sf001):
    notes = plans.review_notices(spark, sf001).collect()
    routes = plans.route_incidents(spark, sf001).filter("route = 'manual_review'").count()
    assert sum(1 for n in notes if n["kind"] == "manual_review") == routes
    for n in notes:
        if n["kind"] == "remediation_failed":
            assert "does not exist" in n["message"]


def test_latest_context_matches_brute_force(spark):
    import random
    rnd = random.Random(11)
    base = dt.datetime(2026, 3, 1)
    keys = ["i-a", "i-b", "i-c"]
    changes = [(cid, rnd.choice(keys), base + dt.timedelta(hours=rnd.randint(0, 24 * 6)), "UPDATE", "OK")
               for cid in range(400)]
    changes += [(1000 + i, "i-a", base + dt.timedelta(hours=30), "UPDATE", "OK") for i in range(4)]  # tied times
    incidents = [(f"n{i}", rnd.choice(keys + ["i-none"]), base + dt.timedelta(hours=rnd.randint(0, 24 * 6)))
                 for i in range(40)]
    incidents.append(("tie", "i-a", base + dt.timedelta(hours=30)))
    inc = spark.createDataFrame(incidents, "anomaly_id string, resource_id string, event_time timestamp")
    ch = spark.createDataFrame(changes, "change_id long, resource_id string, capture_time timestamp, "
                                        "change_type string, status string")
    got = {}
    for r in context.config_context(inc, ch).collect():
        got.setdefault(r["anomaly_id"], []).append((r["rank"], r["change_id"]))
    for aid, rid, t in incidents:
        cands = sorted((c for c in changes if c[1] == rid and c[2] <= t), key=lambda c: (c[2], c[0]), reverse=True)[:5]
        expected = [(i + 1, c[0]) for i, c in enumerate(cands)] or [(None, None)]
        assert sorted(got[aid], key=lambda x: (x[0] is None, x[0])) == expected, aid


@pytest.mark.parametrize("lookback", [None, 86400, 3 * 86400])
def test_latest_changes_over_many_days(spark, lookback):
    """Against a plain search: busy and quiet days, equal times, incidents on days without changes."""
    rng, start = random.Random(1), dt.datetime(2026, 3, 1)
    times = [start + dt.timedelta(days=rng.choice([0, 1, 1, 1, 4, 9]), hours=rng.randint(0, 23)) for _ in range(200)]
    changes = [(i, f"i-{rng.randint(1, 3)}", t, "UPDATE", None) for i, t in enumerate(times)]
    incidents = [(str(i), f"i-{rng.randint(1, 4)}", start + dt.timedelta(hours=rng.randint(-5, 300))) for i in range(60)]
    got = context.config_context(
        spark.createDataFrame(incidents, "anomaly_id string, resource_id string, event_time timestamp"),
        spark.createDataFrame(changes, "change_id long, resource_id string, capture_time timestamp, change_type string, status string"),
        k=3, lookback_seconds=lookback).collect()
    expected = set()
    for name, resource, t in incidents:
        since = t - dt.timedelta(seconds=lookback) if lookback else start
        found = sorted(((c[2], c[0]) for c in changes if c[1] == resource and since <= c[2] <= t), reverse=True)[:3]
        expected |= {(name, rank + 1, change) for rank, (_, change) in enumerate(found)} or {(name, None, None)}
    assert len(got) == len(expected) and {(r["anomaly_id"], r["rank"], r["change_id"]) for r in got} == expected


def test_incident_cases(spark):
    hours = {"a": 0, "b": 20, "c": 44, "d": 69, "e": 69}
    rows = [(k, "i-1" if k != "c" else "x/i-1", dt.datetime(2026, 3, 1) + dt.timedelta(hours=h), float(h)) for k, h in hours.items()]
    rows += [("f", None, rows[0][2], None), ("g", "i-1", None, 1.0), ("h", "i-2", rows[0][2], None)]
    df = spark.createDataFrame(rows, "anomaly_id string, resource_id string, event_time timestamp, cost_impact double")
    got = {r["case_id"]: (r["lookup_name"], r["incidents"], r["max_cost_impact"]) for r in context.incident_cases(df).collect()}
    assert got == {"a": ("i-1", 3, 44.0), "d": ("i-1", 2, 69.0), "f": (None, 1, None), "g": ("i-1", 1, 1.0), "h": ("i-2", 1, None)}
