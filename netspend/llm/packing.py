"""Best-fit packing of documents into training sequences.

Longer documents are cut into pieces of the sequence length. Pieces go from the
longest to the shortest, all pieces of one length at once: they are matched
with the sequences that have the smallest sufficient gap, by rank, the gaps are
updated, and what is left goes to the next larger gaps until all are placed.

Pieces of one length are interchangeable, and so are equal gaps. The matching
therefore works on runs of ranks; its size depends on the sequence length, not
on the number of documents. Ranks and places are assigned by Spark.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netspend.llm.common import free_memory, slices, stored
from netspend.llm.tokens import encoder, with_end

#: Text that is encoded at once. Less takes less memory and more time.
TEXT_BYTES = 4 << 20
PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, part int, rank_in_part long"


def pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, text_bytes: int = TEXT_BYTES) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``), close each with ``end_id`` and
    cut those over ``capacity`` tokens; then only the first piece is shorter."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in slices(batches, 1, text_bytes):
            ids, bounds = with_end(*encoder(shared.value).encode(batch.column(1)), end_id)
            ids, sizes = ids.astype("<u4", copy=False), np.diff(bounds)
            n = -(-sizes // capacity)
            row, piece = np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            stop = sizes[row] - (n[row] - 1 - piece) * capacity
            start = np.maximum(stop - capacity, 0)
            length = stop - start
            order = np.argsort(length, kind="stable")
            ranks = np.empty(len(length), np.int64)
            new = np.bincount(length, minlength=capacity + 1)
            ranks[order] = np.arange(len(length)) - np.repeat(np.cumsum(new) - new, new) + np.repeat(seen, new)
            seen += new
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[row] + start, bounds[row] + stop)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                 pa.array(length, pa.int32()), pa.array(sums, pa.int64()),
                 pa.array(np.full(len(row), TaskContext.get().partitionId()), pa.int32()), pa.array(ranks)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank_in_part"])
        free_memory()

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def match(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length. A row (length, from, to,
    sequence, offset) puts the pieces ranked from..to-1 of a length into as
    many sequences, from that one on, all at the same offset."""
    places, gaps, runs, opened = [], [], {}, 0

    def add(gap: int, first: int, n: int) -> None:
        if gap and gap not in runs:
            insort(gaps, gap)
        if gap:
            runs.setdefault(gap, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                new = -(-left // (capacity // length))
                add(capacity, opened, new)
                opened += new
                continue
            gap = gaps[at]
            first, n = runs[gap].pop()
            taken = min(n, left)
            if n > taken:
                runs[gap].append((first + taken, n - taken))
            elif not runs[gap]:
                del runs[gap], gaps[at]
            places.append((length, rank, rank + taken, first, capacity - gap))
            add(gap - length, first, taken)
            rank, left = rank + taken, left - taken
    return places


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, text_bytes: int = TEXT_BYTES) -> DataFrame:
    """The place of every piece of ``docs``: ``doc_id``, ``piece``, ``start`` in
    the document's ids, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    NULL and empty texts have only the closing id. Rows without doc_id and
    rows that repeat one are packed like others. No rows give no sequences.
    """
    cut = stored(pieces(docs, tokenizer_json, end_id, capacity, text_bytes), "pieces")
    parts = stored(cut.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = cut.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("rank_in_part"))
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(
        match(counts, capacity), "length int, first long, last long, sequence long, offset long")
    return ranked.join(F.broadcast(places), "length").where("rank >= first and rank < last").select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")
