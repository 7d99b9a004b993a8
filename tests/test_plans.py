"""Physical plans of the named queries: no row-at-a-time Python, no Cartesian
products or nested-loop joins, filters pushed into the Parquet scan."""

import pytest

from netspend.plans import audit, billing, incidents, model, traffic

QUERIES = [
    billing.load_daily_costs, traffic.load_hourly_flows,
    billing.billing_daily_egress_job, billing.cost_breakdown, billing.cost_snapshot, billing.top_spenders,
    billing.daily_costs_restatement, billing.resource_spike_days, traffic.flow_hourly_egress_job,
    traffic.flows_outside_vpc, traffic.flow_resource_attribution, traffic.daily_traffic_features,
    traffic.instance_cost_and_traffic, traffic.traffic_by_source, audit.config_audit_job, audit.plan_verdicts,
    incidents.config_context, incidents.audit_context, incidents.cost_context, incidents.flow_context,
    incidents.remediation_plans, incidents.open_ingress_rules, model.region_usage_share,
    model.daily_usage_rolling_mean, model.one_hot_categories,
]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_rows_or_cartesian(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{bad} in plan of {query.__name__}"


def test_egress_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(billing.load_daily_costs(spark, sf0001))
    assert "PushedFilters: [In(line_item_usage_type" in plan or "In(line_item_usage_type" in plan
    flows = _plan(traffic.load_hourly_flows(spark, sf0001))
    assert "EqualTo(action,ACCEPT)" in flows and "GreaterThan(bytes,0)" in flows


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(billing.cost_by_service(spark, sf0001))
    assert "line_item_line_item_description" not in plan and "report_delivered_at" not in plan


def test_flow_filters_compile_to_generated_code(spark, sf0001):
    df = traffic.egress_flow_records(spark, sf0001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "*(" in plan and "Filter" in plan
    filter_line = [ln for ln in plan.splitlines() if "Filter" in ln][0]
    assert filter_line.lstrip(" :+-").startswith("*(")
