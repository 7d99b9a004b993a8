"""Named feature, model and detection queries and jobs.

The model pipeline: daily egress costs -> preprocessor fit -> feature matrix
-> isolation forest fit -> calibration -> scoring -> anomaly events. Data and
artifacts live in separate folders: ``<root>/features`` holds the feature
snapshot, ``<root>/model/preprocessor`` and ``<root>/model/forest`` the
artifacts.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netspend.operators import detection, explanation, quantiles, windows
from netspend.operators.features import PREPROCESSOR_SCHEMA, SCALED_COLUMNS, Preprocessor
from netspend.operators.forest import IsolationForest
from netspend.plans.billing import load_daily_costs
from netspend.plans.sqltext import daily_costs_cte
from netspend.session import checkpoint_root, new_work_dir
from netspend.sources import io
from netspend.sources.schemas import DAILY_COST_COLUMNS, DAILY_COST_KEYS

log = logging.getLogger(__name__)

N_TREES, CONTAMINATION, SEED = 100, 0.01, 42


# ---- features -------------------------------------------------------------

def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday, day of month, month, ISO week and weekend flag of each daily-cost row."""
    return windows.with_calendar_features(load_daily_costs(spark, tables_dir)).select(
        *DAILY_COST_KEYS, "day_of_week", "day_of_month", "month", "week_of_year", "is_weekend")


CALENDAR_FEATURES_SQL = f"""
WITH {daily_costs_cte()}
SELECT usage_date, service_code, usage_type, region, resource_id,
       CAST(isodow(usage_date) - 1 AS INTEGER) AS day_of_week, CAST(day(usage_date) AS INTEGER) AS day_of_month,
       CAST(month(usage_date) AS INTEGER) AS month, CAST(week(usage_date) AS INTEGER) AS week_of_year,
       CAST(CASE WHEN isodow(usage_date) >= 6 THEN 1 WHEN usage_date IS NULL THEN NULL ELSE 0 END AS INTEGER) AS is_weekend
FROM daily"""


def standardized_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cost and usage standardized to zero mean and unit population deviation."""
    costs = load_daily_costs(spark, tables_dir).cache()
    prep = Preprocessor.fit(costs)
    return costs.select(*DAILY_COST_COLUMNS, *prep.scaled_columns())


_STATS = """means AS (
  SELECT CAST(SUM(CAST(daily_egress_cost_usd AS DECIMAL(28,10))) AS DOUBLE) / COUNT(daily_egress_cost_usd) AS mc,
         CAST(SUM(CAST(daily_egress_usage_amount AS DECIMAL(28,10))) AS DOUBLE) / COUNT(daily_egress_usage_amount) AS mu
  FROM daily),
stats AS (
  SELECT mc, COALESCE(NULLIF(SQRT(CAST(SUM(CAST((daily_egress_cost_usd - mc) * (daily_egress_cost_usd - mc)
                                       AS DECIMAL(38,10))) AS DOUBLE) / COUNT(daily_egress_cost_usd)), 0), 1) AS sc,
         mu, COALESCE(NULLIF(SQRT(CAST(SUM(CAST((daily_egress_usage_amount - mu) * (daily_egress_usage_amount - mu)
                                       AS DECIMAL(38,10))) AS DOUBLE) / COUNT(daily_egress_usage_amount)), 0), 1) AS su
  FROM daily, means GROUP BY mc, mu)"""

STANDARDIZED_COSTS_SQL = f"""
WITH {daily_costs_cte()}, {_STATS}
SELECT d.*, (daily_egress_cost_usd - mc) / sc AS f_daily_egress_cost_usd,
       (daily_egress_usage_amount - mu) / su AS f_daily_egress_usage_amount
FROM daily d, stats"""


def preprocessor_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preprocessor fitted to the stored daily costs, as a stored table: one row per
    feature, by position."""
    root = new_work_dir(spark, "model")
    io.write_daily_costs(load_daily_costs(spark, tables_dir), f"{root}/daily_costs", mode="overwrite")
    Preprocessor.fit(io.read_dataset(spark, f"{root}/daily_costs")).save(spark, f"{root}/preprocessor")
    return spark.read.schema(PREPROCESSOR_SCHEMA).parquet(f"{root}/preprocessor")


_CATS = """cal AS (SELECT *, CAST(isodow(usage_date) - 1 AS INTEGER) AS day_of_week, CAST(month(usage_date) AS INTEGER) AS month
        FROM daily),
cats AS (
  SELECT 0 AS ci, 'service_code' AS source_column, service_code AS category_value, NULL AS num FROM cal GROUP BY 3
  UNION ALL SELECT 1, 'region', region, NULL FROM cal GROUP BY 3
  UNION ALL SELECT 2, 'usage_type', usage_type, NULL FROM cal GROUP BY 3
  UNION ALL SELECT 3, 'day_of_week', CAST(day_of_week AS VARCHAR), day_of_week FROM cal GROUP BY 3, 4
  UNION ALL SELECT 4, 'month', CAST(month AS VARCHAR), month FROM cal GROUP BY 3, 4),
pos AS (SELECT *, CAST(1 + ROW_NUMBER() OVER (ORDER BY ci, category_value IS NULL, num, category_value) AS INTEGER) AS position
        FROM cats)"""

PREPROCESSOR_FIT_SQL = f"""
WITH {daily_costs_cte()}, {_STATS}, {_CATS}
SELECT 0 AS position, 'f_daily_egress_cost_usd' AS feature_name, 'scaled' AS kind,
       'daily_egress_cost_usd' AS source_column, NULL AS category_value, mc AS mean, sc AS scale FROM stats
UNION ALL
SELECT 1, 'f_daily_egress_usage_amount', 'scaled', 'daily_egress_usage_amount', NULL, mu, su FROM stats
UNION ALL
SELECT position, 'f_' || source_column || '_' || COALESCE(category_value, 'null'), 'category', source_column,
       category_value, NULL, NULL FROM pos"""


def one_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded column set to 1 for each daily-cost row and category column."""
    costs = load_daily_costs(spark, tables_dir).cache()
    return Preprocessor.fit(costs).one_hot_long(spark, costs, DAILY_COST_KEYS)


ONE_HOT_CATEGORIES_SQL = f"""
WITH {daily_costs_cte()}, {_CATS},
pairs AS (
  SELECT usage_date, service_code, usage_type, region, resource_id, 'service_code' AS src, service_code AS v FROM cal
  UNION ALL SELECT usage_date, service_code, usage_type, region, resource_id, 'region', region FROM cal
  UNION ALL SELECT usage_date, service_code, usage_type, region, resource_id, 'usage_type', usage_type FROM cal
  UNION ALL SELECT usage_date, service_code, usage_type, region, resource_id, 'day_of_week', CAST(day_of_week AS VARCHAR) FROM cal
  UNION ALL SELECT usage_date, service_code, usage_type, region, resource_id, 'month', CAST(month AS VARCHAR) FROM cal)
SELECT p.usage_date, p.service_code, p.usage_type, p.region, p.resource_id, p.src AS source_column,
       'f_' || pos.source_column || '_' || COALESCE(pos.category_value, 'null') AS feature_name, pos.position
FROM pairs p JOIN pos ON p.src = pos.source_column AND p.v IS NOT DISTINCT FROM pos.category_value"""


# ---- windows and box statistics -------------------------------------------

def daily_usage_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily usage per service and region with the previous and seventh-previous row's usage."""
    daily = windows.daily_usage_by_service_region(load_daily_costs(spark, tables_dir))
    return windows.with_lags(daily).select("service_code", "region", "usage_date", "usage_amount",
                                           "usage_lag_1", "usage_lag_7")


_USAGE = f"""
WITH {daily_costs_cte()},
u AS (SELECT service_code, region, usage_date,
             CAST(SUM(CAST(daily_egress_usage_amount AS DECIMAL(28,10))) AS DOUBLE) AS usage_amount
      FROM daily WHERE usage_date IS NOT NULL GROUP BY 1, 2, 3)"""

DAILY_USAGE_LAGS_SQL = _USAGE + """
SELECT service_code, region, usage_date, usage_amount,
       LAG(usage_amount, 1) OVER w AS usage_lag_1, LAG(usage_amount, 7) OVER w AS usage_lag_7
FROM u WINDOW w AS (PARTITION BY service_code, region ORDER BY usage_date)"""


def daily_usage_rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-row rolling mean of daily usage per service and region."""
    daily = windows.daily_usage_by_service_region(load_daily_costs(spark, tables_dir))
    return windows.with_rolling_mean(daily).select("service_code", "region", "usage_date", "usage_amount",
                                                   "rolling_mean_7")


DAILY_USAGE_ROLLING_MEAN_SQL = _USAGE + """
SELECT service_code, region, usage_date, usage_amount,
       CASE WHEN COUNT(usage_amount) OVER w = 7
            THEN CAST(SUM(CAST(usage_amount AS DECIMAL(28,10))) OVER w AS DOUBLE) / 7 END AS rolling_mean_7
FROM u WINDOW w AS (PARTITION BY service_code, region ORDER BY usage_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""


def region_usage_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily-cost row's usage as a share of its region's usage that day."""
    return windows.with_region_share(load_daily_costs(spark, tables_dir))


REGION_USAGE_SHARE_SQL = f"""
WITH {daily_costs_cte()},
t AS (SELECT region, usage_date, CAST(SUM(CAST(daily_egress_usage_amount AS DECIMAL(28,10))) AS DOUBLE) AS region_total
      FROM daily GROUP BY 1, 2)
SELECT d.usage_date, d.service_code, d.usage_type, d.region, d.resource_id, d.daily_egress_usage_amount, t.region_total,
       CASE WHEN t.region_total <> 0 THEN d.daily_egress_usage_amount / t.region_total END AS usage_share
FROM daily d LEFT JOIN t ON d.region IS NOT DISTINCT FROM t.region AND d.usage_date IS NOT DISTINCT FROM t.usage_date"""


def _cost_values(spark, tables_dir):
    return load_daily_costs(spark, tables_dir).select(F.col("daily_egress_cost_usd").alias("v"))


def cost_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot statistics of daily egress cost."""
    vals = _cost_values(spark, tables_dir).cache()
    return quantiles.box_stats(vals)


def cost_box_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics with sketch quartiles (rank error at most 1/10000 of n)."""
    vals = _cost_values(spark, tables_dir).cache()
    return quantiles.box_stats(vals, approximate=True)


_BOX = f"""
WITH {daily_costs_cte()},
q AS (SELECT COUNT(daily_egress_cost_usd) AS n, quantile_cont(daily_egress_cost_usd, 0.25) AS q1,
             quantile_cont(daily_egress_cost_usd, 0.5) AS median, quantile_cont(daily_egress_cost_usd, 0.75) AS q3
      FROM daily),
b AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)"""

COST_BOX_STATS_SQL = _BOX + """
SELECT b.n, b.q1, b.median, b.q3, b.iqr,
       MIN(d.daily_egress_cost_usd) FILTER (WHERE d.daily_egress_cost_usd >= b.lo) AS lower_whisker,
       MAX(d.daily_egress_cost_usd) FILTER (WHERE d.daily_egress_cost_usd <= b.hi) AS upper_whisker,
       COUNT(*) FILTER (WHERE d.daily_egress_cost_usd < b.lo OR d.daily_egress_cost_usd > b.hi) AS outliers
FROM daily d, b GROUP BY b.n, b.q1, b.median, b.q3, b.iqr"""


def cost_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily-cost rows beyond the box-plot whiskers, with side low or high."""
    costs = load_daily_costs(spark, tables_dir).cache()
    return quantiles.outside_whiskers(costs, "daily_egress_cost_usd").select(*DAILY_COST_COLUMNS, "side")


COST_OUTLIERS_SQL = _BOX + """
SELECT d.*, CASE WHEN d.daily_egress_cost_usd < b.lo THEN 'low' ELSE 'high' END AS side
FROM daily d, b WHERE d.daily_egress_cost_usd < b.lo OR d.daily_egress_cost_usd > b.hi"""


# ---- model ---------------------------------------------------------------

def fit_model(costs: DataFrame, n_estimators: int = N_TREES, contamination: float = CONTAMINATION,
              seed: int = SEED) -> tuple[Preprocessor, IsolationForest, DataFrame, int]:
    """Fit preprocessor and forest on daily costs and calibrate the forest.

    Returns the preprocessor, the forest, the labelled feature matrix (every
    row scored once, stored) and the number of training rows scoring below
    the offset.
    """
    prep = Preprocessor.fit(costs)
    matrix = prep.transform(costs).checkpoint(eager=True)
    features = prep.feature_names()
    forest = IsolationForest.fit(matrix, features, n_estimators, contamination, seed)
    raw = forest.raw_scores(matrix).checkpoint(eager=True)
    forest.calibrate_from(raw)
    flagged = raw.filter(F.col("raw_score") < forest.offset).count()
    return prep, forest, forest.label(raw), flagged


def run_feature_matrix_job(spark: SparkSession, daily_costs_path: str, root: str) -> DataFrame:
    """Read every daily-cost file, fit the preprocessor, replace the stored
    feature snapshot and preprocessor; returns the stored matrix."""
    costs = io.read_dataset(spark, daily_costs_path)
    prep = Preprocessor.fit(costs)
    io.write_features(prep.transform(costs), f"{root}/features")
    prep.save(spark, f"{root}/model/preprocessor")
    return spark.read.parquet(f"{root}/features")


def feature_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the feature matrix of the daily costs in a fresh folder."""
    root = new_work_dir(spark, "model")
    io.write_daily_costs(load_daily_costs(spark, tables_dir), f"{root}/daily_costs", mode="overwrite")
    return run_feature_matrix_job(spark, f"{root}/daily_costs", root)


def run_forest_training_job(spark: SparkSession, root: str, n_estimators: int = N_TREES,
                            contamination: float = CONTAMINATION, seed: int = SEED) -> DataFrame:
    """Train on the stored feature matrix, store the forest and the summary
    row (as JSON); returns the summary."""
    checkpoint_root(spark)
    matrix = spark.read.parquet(f"{root}/features")
    features = Preprocessor.load(spark, f"{root}/model/preprocessor").feature_names()
    forest = IsolationForest.fit(matrix, features, n_estimators, contamination, seed)
    raw = forest.raw_scores(matrix).checkpoint(eager=True)
    forest.calibrate_from(raw)
    flagged = raw.filter(F.col("raw_score") < forest.offset).count()
    forest.save(spark, f"{root}/model/forest")
    summary = forest.summary(spark, flagged)
    summary.coalesce(1).write.mode("overwrite").json(f"{root}/model/training_summary")
    return summary


def forest_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build features, train and calibrate the forest, and report the summary."""
    root = new_work_dir(spark, "model")
    io.write_daily_costs(load_daily_costs(spark, tables_dir), f"{root}/daily_costs", mode="overwrite")
    run_feature_matrix_job(spark, f"{root}/daily_costs", root)
    run_forest_training_job(spark, root)
    return spark.read.json(f"{root}/model/training_summary").select(
        "training_status", F.col("num_features").cast("int"), F.col("num_trees").cast("int"),
        F.col("training_rows").cast("long"), "offset", F.col("flagged_rows").cast("long"))


def score_daily_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily-cost row scored by a forest trained on them, with its label."""
    checkpoint_root(spark)
    costs = load_daily_costs(spark, tables_dir).checkpoint(eager=True)
    _, _, labelled, _ = fit_model(costs)
    return labelled.select(*DAILY_COST_COLUMNS, "anomaly_score", "is_anomaly")


def anomaly_explanation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every flagged daily-cost row, how much each model input contributed to its score."""
    checkpoint_root(spark)
    prep, forest, labelled, _ = fit_model(load_daily_costs(spark, tables_dir).checkpoint(eager=True))
    return explanation.explain_anomalies(labelled, prep, forest)


def detection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows scored and anomalies found when scoring the daily costs."""
    return detection.detection_summary(score_daily_costs(spark, tables_dir))


def run_detector_sensitivity(spark: SparkSession, costs: DataFrame, report_path: str, test_days: int = 7,
                             spike_factors: tuple[int, ...] = (1, 5, 20)) -> DataFrame:
    """Fit the detector without the latest ``test_days`` dates, then score their rows as they
    are and with costs and usage multiplied; the counts are stored as JSON and returned."""
    costs = costs.where("usage_date is not null").checkpoint(eager=True)
    dates = costs.select("usage_date").distinct().orderBy(F.desc("usage_date")).limit(test_days)
    first = F.lit(dates.agg(F.min("usage_date")).first()[0])
    training, test = costs.where(F.col("usage_date") < first), costs.where(F.col("usage_date") >= first)
    prep, forest, _, _ = fit_model(training)
    spiked = test.withColumn("spike_factor", F.explode(F.array(*map(F.lit, spike_factors)))).withColumns(
        {c: F.col(c) * F.col("spike_factor") for c in SCALED_COLUMNS})
    report = forest.score(prep.transform(spiked)).groupBy("spike_factor").agg(
        F.lit(training.count()).cast("long").alias("training_rows"), F.count("*").alias("test_rows"),
        F.sum("is_anomaly").alias("flagged_rows"), F.avg("is_anomaly").alias("flagged_share"))
    report.coalesce(1).write.mode("overwrite").json(report_path)
    return spark.read.schema(report.schema).json(report_path)


def detector_sensitivity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of the last seven days the detector flags, with and without planted spikes."""
    return run_detector_sensitivity(spark, load_daily_costs(spark, tables_dir), new_work_dir(spark, "detector-sensitivity"))


def anomaly_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of flagged daily-cost rows and its distance from the calibrated share."""
    return detection.anomaly_rates(score_daily_costs(spark, tables_dir), CONTAMINATION)


def run_hourly_detection(spark: SparkSession, root: str, run_time: dt.datetime) -> DataFrame:
    """Score the latest feature snapshot with the stored model and store the
    anomaly events once, before anything routes them; returns the events.
    A missing snapshot yields no events."""
    events_path = f"{root}/events/run={run_time.strftime('%Y%m%dT%H%M%S')}"
    snapshot = io.read_latest_features(spark, f"{root}/features")
    if snapshot is None:
        log.info("no feature snapshot at %s: nothing to score", root)
        return spark.createDataFrame([], detection_events_schema())
    forest = IsolationForest.load(spark, f"{root}/model/forest")
    scored = forest.score(snapshot).checkpoint(eager=True)
    summary = detection.detection_summary(scored).first()
    log.info("scored %d rows, found %d anomalies", summary["rows_scored"], summary["anomalies_found"])
    detection.to_anomaly_events(scored, run_time).write.mode("overwrite").parquet(events_path)
    return spark.read.parquet(events_path)


def detection_events_schema():
    from pyspark.sql import types as T
    from netspend.sources.schemas import DAILY_COSTS
    return T.StructType([T.StructField("anomaly_id", T.StringType()), T.StructField("anomaly_type", T.StringType()),
                         T.StructField("resource_id", T.StringType()), T.StructField("cost_impact", T.DoubleType()),
                         T.StructField("anomaly_score", T.DoubleType()), T.StructField("event_time", T.TimestampType()),
                         T.StructField("details", DAILY_COSTS)])


def hourly_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the snapshot and model in a fresh folder, then run one detection pass."""
    root = new_work_dir(spark, "model")
    costs = load_daily_costs(spark, tables_dir)
    io.write_daily_costs(costs, f"{root}/daily_costs", mode="overwrite")
    run_feature_matrix_job(spark, f"{root}/daily_costs", root)
    run_forest_training_job(spark, root)
    run_time = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(
        spark.read.parquet(f"{root}/daily_costs").agg(F.max(F.unix_date("usage_date"))).first()[0] or 0) * 86400 + 86400)
    return run_hourly_detection(spark, root, run_time)


def score_records_file(spark: SparkSession, records_path: str, fmt: str, root: str, output_path: str) -> DataFrame:
    """Score a records file (JSON array or CSV with header) with the stored
    preprocessor and forest; write the scored records in the same format."""
    io.check_record_format(fmt)
    records = io.read_records(spark, records_path, fmt)
    prep = Preprocessor.load(spark, f"{root}/model/preprocessor")
    forest = IsolationForest.load(spark, f"{root}/model/forest")
    scored = forest.score(prep.transform(records)).select(*records.columns, "anomaly_score", "is_anomaly")
    io.write_records(scored, output_path, fmt)
    return io.read_records(spark, output_path, fmt, scored=True)
