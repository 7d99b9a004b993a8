"""Reading the input tables with declared schemas.

A table is either a catalog table name or a Parquet path (file or folder).
``read_table`` checks that every declared column exists before reading, so a
renamed or dropped column fails fast instead of silently reading NULL, and
selects only the declared columns so extra columns cost nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from netspend.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_columns(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise when a declared column is absent; extra columns are allowed."""
    names = {f.name for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in names]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def read_source(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    """Read ``source`` (catalog table or Parquet path) as ``schema``.

    The file footers are consulted once for the column check; the scan itself
    runs with the declared schema, so only declared columns are read and the
    Parquet reader can push filters down.
    """
    if "/" not in source and spark.catalog.tableExists(source):
        df = spark.table(source)
        check_columns(df.schema, schema, source)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    check_columns(spark.read.parquet(source).schema, schema, source)
    return spark.read.schema(schema).parquet(source)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``<folder>/<name>.parquet``."""
    return read_source(spark, table_path(folder, name), TABLES[name])


def stream_path(folder: str, name: str) -> str:
    """The path of a table, a file or a folder of part files, for a file stream. It is written
    as a pattern because a file stream accepts a single file in no other form."""
    return f"{folder}/{name}.parque[t]"


def read_billing(spark: SparkSession, source: str) -> DataFrame:
    """Billing line items from a catalog table or a Parquet path."""
    from netspend.sources.schemas import COST_LINES
    return read_source(spark, source, COST_LINES)


def read_flow_logs(spark: SparkSession, source: str) -> DataFrame:
    """Flow records from a catalog table or a folder of Parquet files, read
    recursively (files under plain ``YYYY/MM/DD/`` folders included)."""
    from netspend.sources.schemas import FLOW_RECORDS
    if "/" not in source and spark.catalog.tableExists(source):
        return read_source(spark, source, FLOW_RECORDS)
    reader = spark.read.option("recursiveFileLookup", "true")
    check_columns(reader.parquet(source).schema, FLOW_RECORDS, source)
    return reader.schema(FLOW_RECORDS).parquet(source)
