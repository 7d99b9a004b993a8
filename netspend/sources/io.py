"""File sources and sinks of the jobs.

* daily costs: Parquet partitioned by ``usage_date``, rows sorted within
  partitions (no global sort on the write path);
* hourly flows: Parquet partitioned by integer ``year/month/day/hour``;
* feature snapshots and model artifacts: separate folders, replaced whole;
* record files to score: a JSON array or CSV with a header in, JSON lines
  (NULL fields kept) or CSV with a header out;
* registration of stored folders as SQL views, schemas merged across files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netspend.sources.schemas import DAILY_COSTS

RECORD_FORMATS = ("json", "csv")
SCORED_FIELDS = [T.StructField("anomaly_score", T.DoubleType()), T.StructField("is_anomaly", T.IntegerType())]


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Every Parquet file under ``path``, schemas merged by column name (columns
    absent from a file read NULL there). An empty folder is an error."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as exc:
        raise ValueError(f"no Parquet data under {path}") from exc


def read_if_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table under ``path``, or None when nothing is stored there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_latest_features(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored feature snapshot, or None when there is none yet."""
    return read_if_stored(spark, path)


def write_daily_costs(df: DataFrame, path: str, mode: str = "append") -> None:
    """Store daily costs partitioned by usage_date, ordered within partitions."""
    # rebalance: co-locate a date's rows for few files, but let adaptive
    # execution split a date that holds a large share of the rows.
    (df.hint("rebalance", "usage_date")
     .sortWithinPartitions("usage_date", "service_code", "usage_type")
     .write.mode(mode).partitionBy("usage_date").parquet(path))


def with_date_parts(df: DataFrame, date_col: str = "flow_date") -> DataFrame:
    """Add integer year, month and day columns of a date for partitioning."""
    d = F.col(date_col)
    return df.withColumn("year", F.year(d)).withColumn("month", F.month(d)).withColumn("day", F.dayofmonth(d))


def write_hourly_flows(df: DataFrame, path: str, mode: str = "append") -> None:
    """Store hourly flows partitioned by year/month/day/hour, ordered within
    partitions by date, hour and bytes."""
    parts = with_date_parts(df).withColumn("hour", F.col("flow_hour"))
    (parts.hint("rebalance", "year", "month", "day", "hour")
     .sortWithinPartitions("flow_date", "flow_hour", "total_egress_bytes")
     .write.mode(mode).partitionBy("year", "month", "day", "hour").parquet(path))


def write_features(df: DataFrame, path: str) -> None:
    """Replace the stored feature matrix."""
    df.write.mode("overwrite").parquet(path)


def check_record_format(fmt: str) -> None:
    if fmt not in RECORD_FORMATS:
        raise ValueError(f"unsupported record format {fmt!r}; use 'json' or 'csv'")


def record_schema(scored: bool = False) -> T.StructType:
    return T.StructType(list(DAILY_COSTS.fields) + (SCORED_FIELDS if scored else []))


# Blanks at the ends of values stay; quotes inside them are doubled.
CSV = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def read_records(spark: SparkSession, path: str, fmt: str, scored: bool = False) -> DataFrame:
    """Records to score: ``json`` is a JSON array of objects per file (or JSON
    lines for files this module wrote, ``scored=True``), ``csv`` has a header.
    Fields are read to the declared daily-cost types; empty CSV fields are NULL.
    A JSON-array file is parsed whole by one task, so large inputs should be
    split into several files."""
    check_record_format(fmt)
    schema = record_schema(scored)
    if fmt == "json":
        return spark.read.schema(schema).option("multiLine", str(not scored).lower()).json(path)
    return spark.read.schema(schema).options(**CSV, multiLine="true").csv(path)


def write_records(df: DataFrame, path: str, fmt: str) -> None:
    """JSON lines keeping NULL fields, or CSV with a header and no index column."""
    check_record_format(fmt)
    if fmt == "json":
        df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    else:
        df.write.mode("overwrite").options(**CSV).csv(path)


def register_dataset(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Expose a stored folder to SQL under ``name``: columns, types and
    partition columns inferred from the files, schemas merged across files.
    Calling it again refreshes the view, picking up new partitions."""
    df = spark.read.option("mergeSchema", "true").parquet(path)
    df.createOrReplaceTempView(name)
    return df


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Partition column names of a stored folder, in folder order, read from
    the trailing ``name=value`` folders of its data files."""
    files = spark.read.parquet(path).inputFiles()
    if not files:
        return []
    names = []
    for seg in reversed(files[0].split("/")[:-1]):
        if "=" not in seg:
            break
        names.append(seg.split("=", 1)[0])
    return list(reversed(names))


def union_datasets(*dfs: DataFrame) -> DataFrame:
    """Union all by column name; duplicates stay, absent columns are NULL."""
    if not dfs:
        raise ValueError("union_datasets needs at least one DataFrame")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
