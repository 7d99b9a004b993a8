"""Landing arriving flow records as gzip-compressed files.

Every trigger (300 seconds of processing time by default) writes the records
that arrived since the previous one as gzip JSON-lines files under
``YYYY/MM/DD`` folders of the write date, one ``batch-<id>`` folder per
micro-batch. A batch that is replayed after a restart finds its folder
already complete and is skipped, so records are neither lost nor duplicated.
There is no size trigger.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from netspend.sources.schemas import FLOW_RECORDS
from netspend.streaming.incremental import file_stream, run_available

LANDING_INTERVAL = "300 seconds"


def _landed(spark: SparkSession, target: str, batch_id: int) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{target}/*/*/*/batch-{batch_id}/_SUCCESS")
    found = pattern.getFileSystem(conf).globStatus(pattern)
    return found is not None and len(found) > 0


def _day_of(spark: SparkSession, target: str, batch_id: int, today: str) -> str:
    """The day folder of a batch. It is noted before the batch is written, so that a batch
    which broke off is written to the same place again, also after midnight."""
    path = f"{target}/_days/batch-{batch_id}"
    try:
        noted = spark.read.schema("day string").json(path).first()
    except AnalysisException:
        noted = None  # a new batch
    if noted is None:
        spark.createDataFrame([(today,)], "day string").coalesce(1).write.mode("overwrite").json(path)
    return noted["day"] if noted else today


def land_flow_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                     file_glob: str | None = None, processing_time: str | None = LANDING_INTERVAL,
                     clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc)):
    """Land the flow-record file stream under ``target``. With
    ``processing_time=None`` all available input is landed and the call
    returns; otherwise the running query is returned."""
    stream = file_stream(spark, source_dir, FLOW_RECORDS, file_glob)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if _landed(spark, target, batch_id):
            return
        day = _day_of(spark, target, batch_id, clock().strftime("%Y/%m/%d"))
        batch.write.mode("overwrite").option("compression", "gzip").json(f"{target}/{day}/batch-{batch_id}")

    return run_available(stream, on_batch, checkpoint, processing_time)


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """All landed records, read back with the flow-record schema."""
    return spark.read.schema(FLOW_RECORDS).json(f"{target}/*/*/*/batch-*")
