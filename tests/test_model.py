"""Features, windows, quantiles and the isolation forest."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from netspend.operators import quantiles, windows
from netspend.operators.features import Preprocessor, with_numeric_features
from netspend.operators.forest import IsolationForest, average_path_length
from netspend.plans import model as plans
from tests.compare import assert_matches_sql

QUERIES = ["calendar_features", "standardized_costs", "preprocessor_fit", "one_hot_categories", "daily_usage_lags",
           "daily_usage_rolling_mean", "region_usage_share", "cost_box_stats", "cost_outliers"]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(plans, name)(spark, sf001)
    assert assert_matches_sql(df, sf001, getattr(plans, name.upper() + "_SQL")) > 0


@pytest.mark.parametrize("name", ["preprocessor_fit", "region_usage_share", "cost_box_stats"])
def test_query_on_odd_tables(spark, odd_dir, name):
    assert_matches_sql(getattr(plans, name)(spark, odd_dir), odd_dir, getattr(plans, name.upper() + "_SQL"))


def test_box_stats_hand_case(spark):
    vals = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 100)] + [(None,)], "v double")
    r = quantiles.box_stats(vals).first()
    assert (r["n"], r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"], r["outliers"]) == \
        (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_order_statistics_narrowing_matches_sorting(spark):
    rnd = random.Random(7)
    data = [float(rnd.randint(0, 500)) for _ in range(5000)]
    vals = spark.createDataFrame([(x,) for x in data], "v double")
    ranks = [0, 1, 1249, 2500, 4998, 4999]
    got = quantiles.order_statistics(vals, ranks, len(data), max_bracket_rows=300)
    assert got == {r: sorted(data)[r] for r in ranks}


def test_approx_quartiles_within_rank_error(spark, sf001):
    r = plans.cost_box_stats_approx(spark, sf001).first()
    vals = sorted(x[0] for x in plans.load_daily_costs(spark, sf001).select("daily_egress_cost_usd").collect()
                  if x[0] is not None)
    n = len(vals)
    assert r["n"] == n
    for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
        positions = [i for i, v in enumerate(vals) if v == q]
        assert positions and min(abs(i - p * (n - 1)) for i in positions) <= 0.01 * n


def test_rolling_mean_hand_case(spark):
    import datetime as dt
    rows = [("s", "r", dt.date(2026, 3, 1) + dt.timedelta(days=i), float(i + 1)) for i in range(8)]
    df = spark.createDataFrame(rows, "service_code string, region string, usage_date date, usage_amount double")
    got = [r["rolling_mean_7"] for r in windows.with_rolling_mean(df).orderBy("usage_date").collect()]
    assert got == [None] * 6 + [4.0, 5.0]


def test_standardize_and_unseen_categories(spark):
    import datetime as dt
    rows = [(dt.date(2026, 3, 2), "s", "t", "r", "x", float(v), 5.0) for v in (1, 2, 3)]
    df = spark.createDataFrame(rows, "usage_date date, service_code string, usage_type string, region string, "
                                     "resource_id string, daily_egress_cost_usd double, daily_egress_usage_amount double")
    prep = Preprocessor.fit(df)
    out = prep.transform(df).orderBy("daily_egress_cost_usd").collect()
    assert [round(r["f_numbers"][0], 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert [r["f_numbers"][1] for r in out] == [0.0, 0.0, 0.0] and out[0]["f_ones"] == [2, 3, 4, 5, 6]
    other = df.withColumn("service_code", F.lit("unseen"))
    enc = prep.transform(other).first()
    assert enc["f_ones"] == [3, 4, 5, 6]


def test_average_path_length():
    assert average_path_length(1) == 0 and average_path_length(2) == 1
    assert abs(float(average_path_length(256)) - (2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)) < 1e-12


def _planted(spark, n=3000, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 1, size=(n, 3))
    x[:5] = 12.0
    rows = [(i, *map(float, r)) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, "row_id long, f_a double, f_b double, f_c double")
    return with_numeric_features(df, exclude=("row_id",))


def test_forest_seeded_calibrated_and_planted_extremes(spark, scratch):
    df = _planted(spark)
    feats = ["f_a", "f_b", "f_c"]
    f1 = IsolationForest.fit(df, feats, n_estimators=50, seed=42)
    f2 = IsolationForest.fit(df, feats, n_estimators=50, seed=42)
    assert f1.nodes.equals(f2.nodes)
    f1.calibrate(df)
    scored = f1.score(df)
    rows = scored.orderBy("anomaly_score").limit(5).collect()
    assert sorted(r["row_id"] for r in rows) == [0, 1, 2, 3, 4]
    rate = scored.agg(F.avg("is_anomaly")).first()[0]
    assert 0.005 <= rate <= 0.02
    f1.save(spark, f"{scratch}/forest")
    loaded = IsolationForest.load(spark, f"{scratch}/forest")
    a = {r["row_id"]: r["anomaly_score"] for r in scored.collect()}
    b = {r["row_id"]: r["anomaly_score"] for r in loaded.score(df).collect()}
    assert a == b


def test_forest_rejects_tiny_input_and_null_features(spark):
    one = with_numeric_features(spark.createDataFrame([(1.0,)], "f_a double"))
    with pytest.raises(ValueError):
        IsolationForest.fit(one, ["f_a"])
    df = with_numeric_features(spark.createDataFrame([(float(i),) for i in range(50)] + [(None,)], "f_a double"))
    forest = IsolationForest.fit(df, ["f_a"], n_estimators=10)
    forest.calibrate(df)
    nulls = forest.score(df).filter(F.col("f_a").isNull()).first()
    assert nulls["anomaly_score"] is None and nulls["is_anomaly"] == 0


def test_scoring_pipeline(spark, sf001):
    scored = plans.score_daily_costs(spark, sf001).cache()
    n = scored.count()
    assert n == plans.load_daily_costs(spark, sf001).count()
    rate = scored.agg(F.avg("is_anomaly")).first()[0]
    assert 0.005 <= rate <= 0.02
    summary = plans.detection_summary(spark, sf001).first()
    assert summary["rows_scored"] == n and 0.005 <= summary["anomaly_rate"] <= 0.02


def test_training_and_detection_jobs(spark, sf001):
    summary = plans.forest_training_job(spark, sf001).first()
    assert summary["training_status"] == "success" and summary["num_trees"] == 100
    assert 0.005 * summary["training_rows"] <= summary["flagged_rows"] <= 0.02 * summary["training_rows"]
    events = plans.hourly_detection_job(spark, sf001)
    rows = events.collect()
    assert rows and len({r["anomaly_id"] for r in rows}) == len(rows)
    assert all(r["anomaly_score"] < 0 and r["anomaly_type"] == "EgressCostSpike" for r in rows)


def test_missing_snapshot_gives_no_events(spark, scratch):
    import datetime as dt
    out = plans.run_hourly_detection(spark, f"{scratch}/nothing", dt.datetime(2026, 4, 1))
    assert out.count() == 0


def test_training_with_many_and_similar_categories(spark, scratch):
    """Names that differ in case only or hold a dot, and 5,000 of them."""
    import datetime as dt
    names = ["AmazonEC2", "amazonec2", "x.y", "x`y", None, *(f"service {i}" for i in range(5000))]
    rows = [(dt.date(2026, 3, 1 + i % 9), n, "t", "r", "x", float(i % 7), 1.0) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "usage_date date, service_code string, usage_type string, region string, "
                                     "resource_id string, daily_egress_cost_usd double, daily_egress_usage_amount double")
    prep, forest, labelled, _ = plans.fit_model(df, n_estimators=5)
    assert len(prep.feature_names()) == len(names) + 2 + 2 + 7 + 1
    assert labelled.where("anomaly_score is not null").count() == len(names)
    prep.save(spark, f"{scratch}/prep")
    loaded = Preprocessor.load(spark, f"{scratch}/prep")
    first = {r["service_code"]: prep.feature_names()[r["f_ones"][0]] for r in loaded.transform(df.limit(5)).collect()}
    assert first == {n: f"f_service_code_{'null' if n is None else n}" for n in names[:5]}
    with pytest.raises(ValueError):
        forest.score(Preprocessor.fit(df.limit(5)).transform(df))


def test_detector_sensitivity(spark, sf001):
    rows = {r["spike_factor"]: r for r in plans.detector_sensitivity_job(spark, sf001).collect()}
    dated = plans.load_daily_costs(spark, sf001).where("usage_date is not null")
    last = sorted(r[0] for r in dated.select("usage_date").distinct().collect())[-7]
    assert sorted(rows) == [1, 5, 20] and rows[20]["flagged_rows"] > rows[1]["flagged_rows"]
    for r in rows.values():
        assert (r["training_rows"], r["test_rows"]) == (dated.where(F.col("usage_date") < last).count(),
                                                        dated.where(F.col("usage_date") >= last).count())
        assert r["flagged_share"] == r["flagged_rows"] / r["test_rows"]


def test_anomaly_rates_add_up(spark, sf001):
    daily = plans.anomaly_rate_trend(spark, sf001).agg(F.sum("rows_scored"), F.sum("anomalies_found")).first()
    total = plans.detection_summary(spark, sf001).first()
    assert tuple(daily) == (total["rows_scored"], total["anomalies_found"])
