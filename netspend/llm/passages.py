"""Passages that documents share, found as repeated runs of consecutive sentences.

Every run of three whole sentences is a span, however short they are. Passages
may also be cut within a sentence, so every sentence has two spans of words besides: one runs on from its start and one back from its
end, each over 20 words at least and 5 words (or a short sentence) past the
sentence itself; one very long sentence is a span by itself. A span may stop
within a sentence, so a passage that is cut there is found too: whichever way it
is cut, of 50 shared words no whole sentence is missed. Where these spans find all
sentences of a run anyway, the run needs no digest of its own. All spans are hashed and
joined over the whole corpus. Of equal spans the first stays, and the whole
sentences in any other one are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netspend.llm.common import slices, stored

WORDS, BEYOND, LONG_SENTENCE = 20, 5, 40
#: Sentences with the signs and blanks that end them; together they are the text.
SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+$")


def spans(text: str) -> list[tuple[int, int, bytes]]:
    """(first whole sentence, number of sentences, digest) of every span. Case,
    blanks and punctuation at the ends of sentences do not matter."""
    words = [s.rstrip(".!? \t\r\n").split() for s in SENTENCE.findall(text.lower())]
    full = [i for i, w in enumerate(words) if w]
    if not full:
        return []
    # a line break stands before the first word of a sentence and a space before any other
    plain = "".join(["\n" + " ".join(words[i]) for i in full]).encode()
    signs = np.frombuffer(plain, np.uint8)
    place = np.append(np.flatnonzero((signs == 10) | (signs == 32)), len(plain)).tolist()
    sizes = np.array([len(words[i]) for i in full])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    alone = sizes >= LONG_SENTENCE
    beyond = np.minimum(sizes, BEYOND)
    onward = starts + np.where(alone, sizes, np.maximum(WORDS, sizes + np.append(beyond[1:], BEYOND)))
    back = ends - np.where(alone, sizes, np.maximum(WORDS, sizes + np.append(BEYOND, beyond[:-1])))
    run_starts, run_ends = starts[:-2], ends[2:]
    # a run is found by its outer sentences' spans, if they lie within it and one of them or a span of the middle one holds that
    outer = (onward[:-2] <= run_ends) & (back[2:] >= run_starts)
    middle = ((onward[:-2] >= ends[1:-1]) | (back[2:] <= starts[1:-1])
              | (onward[1:-1] <= run_ends) | (back[1:-1] >= run_starts))
    rest = ~(outer & middle)
    begin = np.concatenate([starts, back, run_starts[rest]])
    end = np.concatenate([onward, ends, run_ends[rest]])
    inside = (begin >= 0) & (end <= ends[-1])
    begin, end = begin[inside], end[inside]
    first, last = np.searchsorted(starts, begin), np.searchsorted(ends, end, side="right") - 1
    found = dict.fromkeys(zip(begin.tolist(), end.tolist(), first.tolist(), last.tolist()))
    return [(full[i], full[j] - full[i] + 1, xxhash.xxh3_128_digest(plain[place[a]:place[b]])) for a, b, i, j in found]


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1, 2 << 20):
        rows = [(d, *s) for d, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for s in spans(t)]
        if rows:
            doc, first, count, digest = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(first, pa.int32()), pa.array(count, pa.int32()),
                 pa.array(digest, pa.binary())], ["doc_id", "first", "count", "span"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, covered in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            drop = {i for c in covered or () for i in range(c["first"], c["first"] + c["count"])}
            texts.append("".join(s for i, s in enumerate(SENTENCE.findall(text)) if i not in drop) if drop else text)
            removed.append(len(drop))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.int32())],
                                         ["doc_id", "text", "removed_sentences"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, and ``removed_sentences``.

    The first of equal spans is the one in the smallest doc_id, then the
    earliest in its text; a text that repeats itself loses the later ones. NULL texts stay NULL and empty ones empty. Rows
    without doc_id stay as they are; rows that repeat one should repeat its text.
    """
    docs = docs.select("doc_id", "text")
    found = stored(docs.where("doc_id is not null and text is not null").mapInArrow(
        _spans, "doc_id long, first int, count int, span binary"), "sentence-spans")
    repeated = stored(found.groupBy("span").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first")).alias("kept"))
                      .where("n > 1").select("span", "kept"), "repeated-spans")
    later = found.join(repeated, "span").where(
        F.struct("doc_id", "first") != F.col("kept"))
    covered = later.groupBy("doc_id").agg(F.collect_set(F.struct("first", "count")).alias("covered"))
    return docs.join(covered, "doc_id", "left").select("doc_id", "text", "covered").mapInArrow(
        _without, "doc_id long, text string, removed_sentences int")
