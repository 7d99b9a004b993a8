"""Input that tables of any size can hold: many equal values, part files, odd numbers and dates."""

from pyspark.sql import functions as F

from netspend.functions.parsing import parse_number, usage_date
from netspend.operators.quantiles import order_statistics
from netspend.plans import streams
from netspend.sources import io


def test_order_statistics_of_often_repeated_values(spark):
    value = F.when(F.col("id") < 30_000, 0.0).when(F.col("id") < 60_000, 1.0).otherwise(F.col("id").cast("double"))
    ranks = [0, 29_999, 30_000, 59_999, 60_000, 75_000, 89_999]
    found = order_statistics(spark.range(90_000).select(value.alias("v")), ranks, 90_000)
    assert found == {r: 0.0 if r < 30_000 else 1.0 if r < 60_000 else float(r) for r in ranks}


def test_streams_read_a_folder_of_part_files(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/cost_lines.parquet").repartition(3).write.parquet(f"{scratch}/cost_lines.parquet")
    one, many = (streams.incremental_billing_job(spark, d) for d in (sf0001, scratch))
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_only_plain_numbers_and_dates_are_read(spark):
    numbers = {"1.5d": None, "2f": None, "NaN": None, "": None, "n/a": None, " 2e3": 2000.0, "-.5": -0.5, "1e-05": 1e-5}
    rows = spark.createDataFrame([(k,) for k in numbers], "a string")
    assert {r.a: r.x for r in rows.select("a", parse_number("a").alias("x")).collect()} == numbers
    dates = {"2026-03-04T05:00:00+02": False, "2026-03-04T05:00:00Z": True, "2026-03-04 05:00:00": True, "x": False}
    rows = spark.createDataFrame([(k,) for k in dates], "a string")
    assert {r.a: r.x for r in rows.select("a", usage_date("a").isNotNull().alias("x")).collect()} == dates


def test_csv_records_keep_blanks_and_line_breaks(spark, scratch):
    column = next(f.name for f in io.record_schema(False).fields if f.dataType.simpleString() == "string")
    values = [" r ", "two\nlines", 'a "quote"']
    rows = spark.createDataFrame([(v,) for v in values], f"{column} string")
    full = rows.select(*[F.col(column) if f.name == column else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in io.record_schema(False).fields])
    io.write_records(full, f"{scratch}/records", "csv")
    assert sorted(r[column] for r in io.read_records(spark, f"{scratch}/records", "csv").collect()) == sorted(values)
