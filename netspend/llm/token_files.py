"""Token ids in ORC files, ordered by document.

ORC keeps integers in run-length encoding, cuts files into stripes that tasks
read in parallel, and holds row indexes and Bloom filters on the document id,
so that a look-up reads only the row groups that can hold it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netspend.llm.common import slices
from netspend.llm.tokens import encoder, with_end

LAYOUT = {
    "orc.create.index": "true", "orc.row.index.stride": "1000", "orc.stripe.size": str(16 << 20),
    "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.encoding.strategy": "SPEED",
    "compression": "zstd",
}
#: Text that is encoded at once.
TEXT_BYTES = 1 << 20
SCHEMA = "doc_id long, start_in_file long, n_tokens long, ids array<int>"


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write ``doc_id``,
    ``start_in_file``, ``n_tokens`` and ``ids`` to the new folder ``path``, in ascending order
    of doc_id over the files and in each. ``end_id`` closes every document;
    NULL and empty texts hold nothing else. Rows without doc_id come first;
    rows that repeat one are all written."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in slices(batches, 1, TEXT_BYTES):
            ids, bounds = with_end(*encoder(shared.value).encode(batch.column(1)), end_id)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(before + bounds[:-1]), pa.array(np.diff(bounds)),
                 pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids.view(np.int32)))],
                ["doc_id", "start_in_file", "n_tokens", "ids"])
            before += int(bounds[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encoded, SCHEMA).write.options(**LAYOUT, maxRecordsPerFile=0).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows. A filter on doc_id reaches their indexes."""
    return spark.read.schema(SCHEMA).orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold of each document: ``doc_id``, ``start`` among the
    ids of all documents, ``n_tokens``, and ``ids_crc32`` of its ids as
    little-endian 32-bit integers."""
    rows = read_tokens(spark, path).withColumn("file", F.input_file_name())

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            bounds, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<i4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in (0, 1, 3)),
                                              pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())],
                                             ["doc_id", "start_in_file", "file", "n_tokens", "ids_crc32"])

    rows = rows.select("doc_id", "start_in_file", "ids", "file").mapInArrow(
        summed, "doc_id long, start_in_file long, file string, n_tokens long, ids_crc32 long")
    # one row a file: the last document ends where the next file begins
    ends = read_tokens(spark, path).groupBy(F.input_file_name().alias("file")).agg(
        F.min("doc_id").alias("first"), F.max(F.col("start_in_file") + F.col("n_tokens")).alias("size")).collect()
    ends.sort(key=lambda r: (r["first"] is not None, r["first"] or 0))
    totals = np.cumsum([0, *(r["size"] for r in ends)]).tolist()
    files = spark.createDataFrame([(r["file"], n) for r, n in zip(ends, totals)], "file string, before long")
    return rows.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")
