"""Forecasts against a direct least-squares fit, and explanations of flagged rows."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from netspend.operators import explanation, forecast
from netspend.plans import billing as plans
from netspend.plans import model
from netspend.sources.schemas import DAILY_COST_COLUMNS, DAILY_COSTS, DAILY_COST_KEYS
from tests.compare import assert_matches_sql

START = dt.date(2026, 3, 2)


def _costs(spark, rows):
    return spark.createDataFrame([(d if d is None else START + dt.timedelta(days=d), s, "t", "r", str(i), c, 1.0)
                                  for i, (s, d, c) in enumerate(rows)], DAILY_COSTS)


def _forecast(spark, rows):
    return {(r["service_code"], (r["forecast_date"] - START).days): r["forecast_cost_usd"]
            for r in forecast.weekly_forecast(_costs(spark, rows)).collect()}


def test_forecast_matches_reference_sql(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        assert_matches_sql(plans.cost_forecast_job(spark, tables), tables, plans.COST_FORECAST_JOB_SQL, digits=7)


def test_forecast_equals_least_squares(spark):
    rng = np.random.default_rng(1)
    costs = {(s, d): float(rng.integers(-5, 99)) for s in ("a", None) for d in range(17) if d in (0, 16) or rng.random() < 0.7}
    got = _forecast(spark, [(s, d, c) for (s, d), c in costs.items()] + [("a", None, 1e6), ("a", 3, None)])
    week = lambda days: np.column_stack([np.arange(7) == np.array(days)[:, None] % 7, days]).astype(float)
    for service in ("a", None):
        y = [costs.get((service, d), 0.0) for d in range(17)]
        fitted = np.linalg.lstsq(week(range(17)), y, rcond=None)[0]
        np.testing.assert_allclose([got[service, d] for d in range(17, 24)], week(range(17, 24)) @ fitted, atol=1e-6)


def test_a_steady_rise_goes_on_and_short_histories_give_nothing(spark):
    assert _forecast(spark, [("a", d, float(d)) for d in range(8)]) == {("a", d): float(d) for d in range(8, 15)}
    assert _forecast(spark, [("a", d, float(d)) for d in range(7)]) == {} == _forecast(spark, [])


def test_explanations_equal_scores_of_changed_rows(spark, sf001):
    costs = plans.load_daily_costs(spark, sf001).checkpoint()
    prep, forest, labelled, flagged = model.fit_model(costs, n_estimators=20)
    why = explanation.explain_anomalies(labelled, prep, forest).toPandas()
    assert len(why) == 7 * flagged > 0 and sorted(why["rank"]) == sorted([*range(1, 8)] * flagged)
    means = {c: mean for c, mean, _ in prep.scaled}
    anomalies = labelled.where("is_anomaly = 1").select(*DAILY_COST_COLUMNS)
    for column in ("daily_egress_cost_usd", "daily_egress_usage_amount", "service_code", "region", "usage_type"):
        counts = costs.groupBy(column).count().orderBy(F.desc("count"), F.col(column).asc_nulls_last())
        usual = means[column] if column in means else counts.first()[0]
        keyed = anomalies.withColumns({f"k_{k}": F.col(k) for k in DAILY_COST_KEYS}).withColumn(column, F.lit(usual))
        expected = forest.score(prep.transform(keyed)).toPandas()
        key = lambda frame, prefix="": [tuple(map(str, r)) for r in frame[[prefix + k for k in DAILY_COST_KEYS]].values]
        part = why[why["source_column"] == column]
        assert dict(zip(key(part), part["usual_score"])) == dict(zip(key(expected, "k_"), expected["anomaly_score"]))
    assert (why["contribution"] == 0).any() and (why[why["rank"] == 1]["contribution"] > 0).all()
