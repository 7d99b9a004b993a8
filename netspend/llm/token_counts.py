"""Token totals by source, language and tokenizer, kept up to date by changes.

A batch of changes adds the counts of new documents, takes back those of
deleted ones, and does both for revised ones. Only the differences are added
to the totals. A store is a folder to which batches are appended:

* ``entries`` the count of each changed document (NULL once it is deleted)
* ``changes`` what the batch adds to each total
* ``commits`` the attempt that counts for each batch, written last

A batch that is sent again is recognised by its commit. What a broken attempt
left behind has no commit and is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netspend.llm.common import slices
from netspend.llm.tokens import encoder

KEYS = ["source", "lang", "tokenizer"]
SCHEMAS = {
    "entries": "doc_id long, source string, lang string, tokenizer string, tokens long, batch long, attempt string",
    "changes": "source string, lang string, tokenizer string, documents long, tokens long, batch long, attempt string",
    "commits": "batch long, attempt string",
}


def count_tokens(docs: DataFrame, tokenizer_json: str, version: str) -> DataFrame:
    """``doc_id``, the three keys and the ``tokens`` of each row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 3, 4 << 20):
            _, counts = encoder(shared.value).encode(batch.column(3))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(counts.astype(np.int64))],
                                             ["doc_id", "source", "lang", "tokens"])

    rows = docs.select("doc_id", "source", "lang", "text").mapInArrow(
        counted, "doc_id long, source string, lang string, tokens long")
    return rows.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def _read(spark: SparkSession, store: str, part: str) -> DataFrame:
    """Rows of committed attempts. If two attempts of a batch ended, one counts."""
    commits = spark.read.schema(SCHEMAS["commits"]).parquet(f"{store}/commits").groupBy("batch").agg(
        F.min("attempt").alias("attempt"))
    return commits if part == "commits" else spark.read.schema(SCHEMAS[part]).parquet(f"{store}/{part}").join(
        F.broadcast(commits), ["batch", "attempt"], "left_semi")


def create_store(spark: SparkSession, store: str) -> None:
    """Empty tables in the new folder ``store``."""
    for part, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{store}/{part}")


def apply_changes(store: str, batch: int, upserts: DataFrame, deletes: DataFrame, tokenizer_json: str,
                  version: str) -> bool:
    """Commit one batch: ``upserts`` (``doc_id``, ``text``, ``source``, ``lang``)
    are new or revised documents, ``deletes`` (``doc_id``) go. Batches come in
    ascending order. Returns False if the batch was committed before. Counts by
    another tokenizer ``version`` stay as they are, also those of deleted documents.

    NULL texts count 0 tokens; NULL sources and languages are groups of their
    own. Rows without doc_id are left out, as are deletes of unknown documents.
    Of rows that repeat a doc_id one counts; an upsert wins over a delete.
    """
    spark, attempt = upserts.sparkSession, uuid.uuid4().hex
    if not _read(spark, store, "commits").where(F.col("batch") == batch).isEmpty():
        return False

    def append(rows: DataFrame, part: str) -> None:
        marked = rows.withColumns({"batch": F.lit(batch).cast("long"), "attempt": F.lit(attempt)})
        marked.select(*[c.split()[0] for c in SCHEMAS[part].split(", ")]).write.mode("append").parquet(f"{store}/{part}")

    new = count_tokens(upserts.where("doc_id is not null"), tokenizer_json, version).groupBy("doc_id").agg(
        F.min(F.struct(*KEYS, "tokens")).alias("x")).select("doc_id", "x.*")
    gone = deletes.select("doc_id").where("doc_id is not null").distinct().join(
        upserts.select("doc_id"), "doc_id", "left_anti").select(
        "doc_id", *[F.lit(None).cast("string").alias(k) for k in KEYS[:2]], F.lit(version).alias("tokenizer"),
        F.lit(None).cast("long").alias("tokens"))
    append(new.unionByName(gone), "entries")
    entries = spark.read.schema(SCHEMAS["entries"]).parquet(f"{store}/entries")
    now = entries.where((F.col("batch") == batch) & (F.col("attempt") == attempt))
    counted = ["doc_id", "tokenizer"]
    old = _read(spark, store, "entries").join(now.select(*counted), counted, "left_semi").groupBy(*counted).agg(
        F.max_by(F.struct(*KEYS, "tokens"), "batch").alias("x")).select("x.*")
    signed = now.select(*KEYS, "tokens", F.lit(1).alias("sign")).unionByName(old.withColumn("sign", F.lit(-1)))
    append(signed.where("tokens is not null").groupBy(*KEYS).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")), "changes")
    append(spark.range(1).select(), "commits")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens of each source, language and tokenizer that has any."""
    return _read(spark, store, "changes").groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents > 0")
