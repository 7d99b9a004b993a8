"""Exact copies by progressive refinement.

Texts are compared after every run of blanks has become one space. Rows are
grouped by length, the rows of repeated lengths by a hash of their first
words, and only rows whose length and first words repeat are read whole and
hashed in full. All of it is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netspend.llm.common import stored

BLANKS = r"[\x20\x09-\x0D]+"
HEAD_WORDS = 16
#: Repeated keys are passed on as numbers below this, so what is broadcast has a
#: fixed size. Keys that share a number only cause some extra full hashes.
SLOTS = 1 << 17
ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def normalised(text: Column) -> Column:
    """The text with each run of blanks as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def _head(text: Column) -> Column:
    """Hash of the first words. Equal normalised texts have equal heads."""
    first = rf"^{BLANKS[:-1]}*+(?:[^\x20\x09-\x0D]++{BLANKS}+){{0,{HEAD_WORDS}}}"
    return F.xxhash64(normalised(F.regexp_extract(F.coalesce(text, F.lit("")), first, 0)))


def _slot(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).cast("int")


def _repeated_slots(rows: DataFrame, keys: list[str], slot_of: list[str]) -> DataFrame:
    repeated = rows.groupBy(*keys).count().where("count > 1")
    return F.broadcast(repeated.select(_slot(*slot_of).alias("_slot")).distinct())


def mark_copies(docs: DataFrame) -> DataFrame:
    """Add to each row of ``docs`` (``doc_id``, ``text`` and any others):

    ``keep_id`` the smallest doc_id among rows of equal text, ``group_size``
    their number, ``kept`` whether this row is the one that stays, and
    ``text_sha256`` of the normalised text. The last is computed for all rows
    only if it is selected. Columns of these names in ``docs`` are replaced.

    NULL texts count as empty ones. Rows that repeat a doc_id and its text are
    kept together. A row without doc_id stays only if no equal text has one.
    """
    docs = docs.drop(*ADDED)
    sizes = stored(docs.select(F.length(normalised(F.col("text"))).alias("size"), _head(F.col("text")).alias("head")),
                   "text-sizes")
    same_size = sizes.withColumn("_slot", _slot("size")).join(_repeated_slots(sizes, ["size"], ["size"]),
                                                              "_slot", "left_semi")
    suspects = stored(_repeated_slots(same_size, ["size", "head"], ["head"]), "repeated-heads")

    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.xxhash64(_head(F.col("text"))).alias("_h"))
    rows = rows.select("_row", F.pmod("_h", F.lit(SLOTS)).cast("int").alias("_slot"))
    digest = F.sha2(normalised(F.col("_row.text")), 256)
    single = rows.join(F.broadcast(suspects), "_slot", "left_anti").select(
        "_row.*", F.col("_row.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), digest.alias("text_sha256"))
    full = rows.join(F.broadcast(suspects), "_slot", "left_semi").select("_row", digest.alias("text_sha256"))
    groups = stored(full.groupBy("text_sha256").agg(F.min("_row.doc_id").alias("keep_id"),
                                                    F.count("*").alias("group_size")), "text-groups")
    several = full.join(groups, "text_sha256").select(
        "_row.*", "keep_id", "group_size", F.col("_row.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")
    return single.unionByName(several)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct normalised text."""
    marked = mark_copies(docs)
    alone = marked.where("kept and group_size = 1")
    first = marked.where("kept and group_size > 1").dropDuplicates(["text_sha256"])
    return alone.unionByName(first).select(*docs.columns)
