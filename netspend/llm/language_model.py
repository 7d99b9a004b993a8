"""A bigram language model in a log-frequency Bloom filter.

The counts of all words and word pairs are rounded down to levels that grow by a
constant factor. A key of level n enters the filter n times, once with each level up
to its own; a look-up probes level after level until one is missing. So the filter
holds neither keys nor counts, only some ten bits for each level of a key.

It grows with the corpus. It is built in parts by many tasks and sent to the workers
as a whole, or, beyond a fixed size, in several groups of parts one after another, each
of which adds the levels of its own keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netspend.llm.common import free_memory, runs, slices, stored
from netspend.llm.near_dedup import mixed, word_hashes

#: The end of a text, also what stands before its first word.
END = np.uint64(1)
#: Each level begins at a count this much larger than the one below.
FACTOR = 1.15
BITS, PROBES = 10, 5
#: Exponent of a word's count that gives its weight for words not seen after it.
UNSEEN = 0.9
#: Added to every count of a word.
SMALL = 0.1
#: Keys that one task counts, and keys that are collected before they are sent to it.
PART_KEYS, SENT_KEYS = 4_000_000, 4_000_000
#: Bytes of the filter that are sent to the workers at once.
BROADCAST_BYTES = 192 << 20
#: The most frequent words, whose exact counts are sent to the workers.
FREQUENT = 200_000
#: Text that is counted at once, and text that is scored at once, when the filter takes memory too.
TEXT_BYTES, SCORED_BYTES = 2 << 20, 1 << 20
#: Keys that are looked up at once, and the lowest level and the number of those that are remembered.
PROBED_KEYS, HIGH_LEVEL, REMEMBERED = 1 << 16, 10, 500_000
_STEP, _PAIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _levels() -> np.ndarray:
    counts = [1]
    while counts[-1] < 1 << 44:
        counts.append(max(counts[-1] + 1, int(counts[-1] * FACTOR)))
    return np.array(counts)


#: The smallest count of each level, from level 1.
COUNTS = _levels()


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and its end, and their number."""
    words, n = word_hashes(texts)
    return np.insert(words, np.cumsum(n), END), n + 1


def keys_of(words: np.ndarray) -> np.ndarray:
    """The filter's keys of each word, and of each with the word before it."""
    before = np.concatenate([[END], words[:-1]])
    return np.concatenate([mixed(words), mixed(before * _PAIR + words)])


def _hashed(keys: np.ndarray, level: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Where the probes for a key and level begin, and the step between them, in 32 bits."""
    h = mixed(keys + np.asarray(level).astype(np.uint64) * _STEP)
    return h.astype(np.uint32), (h >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _place(begin: np.ndarray, step: np.ndarray, i: int, size: np.ndarray | np.uint64) -> np.ndarray:
    """The bit of probe i in a filter of ``size`` bits."""
    return (begin + np.uint32(i) * step) * size >> np.uint64(32)


def filter_part(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The filter of the given keys, which may repeat: their counts are added up."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    level = np.searchsorted(COUNTS, np.add.reduceat(counts, first), side="right")
    entries = np.repeat(keys[first], level)
    numbers = np.arange(len(entries)) - np.repeat(np.cumsum(level) - level, level) + 1
    bits = np.zeros((BITS * len(entries) // 8 + 8) * 8, bool)
    begin, step = _hashed(entries, numbers)
    for i in range(PROBES):
        bits[_place(begin, step, i, np.uint64(len(bits)))] = True
    return np.packbits(bits, bitorder="little").tobytes()


class CountFilter:
    """Some parts of a filter. The first bits of a key tell its part.

    A look-up takes as many steps as the key has levels, and it is the frequent keys that have
    many and return in other texts. So their levels are remembered.
    """

    def __init__(self, shift: int, parts: dict[int, bytes]):
        self.shift = shift
        self.bits = np.frombuffer(b"".join([bytes(8), *parts.values()]), np.uint8)
        self.sizes = np.full(1 << 64 - shift, 64, np.uint64)
        self.begins = np.zeros(len(self.sizes), np.uint64)
        at = 8
        for part, data in parts.items():
            self.sizes[part], self.begins[part] = 8 * len(data), 8 * at
            at += len(data)
        self.known, self.known_levels = np.zeros(0, np.uint64), np.zeros(0, np.uint8)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key; 0 for those of other parts and, but for a few errors, for new ones."""
        distinct, number = np.unique(keys, return_inverse=True)
        found, new = np.zeros(len(distinct), np.uint8), np.arange(len(distinct))
        if len(self.known):
            place = np.minimum(np.searchsorted(self.known, distinct), len(self.known) - 1)
            held = self.known[place] == distinct
            found[held], new = self.known_levels[place[held]], np.flatnonzero(~held)
        for begin in range(0, len(new), PROBED_KEYS):
            some = new[begin:begin + PROBED_KEYS]
            found[some] = self._probed(distinct[some])
        high = new[found[new] >= HIGH_LEVEL]
        if len(self.known) + len(high) > REMEMBERED:
            self.known, self.known_levels = self.known[:0], self.known_levels[:0]
        place = np.searchsorted(self.known, distinct[high])
        self.known = np.insert(self.known, place, distinct[high])
        self.known_levels = np.insert(self.known_levels, place, found[high])
        return found[number]

    def _probed(self, keys: np.ndarray) -> np.ndarray:
        part = (keys >> np.uint64(self.shift)).astype(np.int64) if self.shift < 64 else np.zeros(len(keys), int)
        sizes, begins = self.sizes[part], self.begins[part]
        found, left, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 0
        while len(left) and level < len(COUNTS):
            level += 1
            begin, step = _hashed(keys, level)
            held = np.ones(len(keys), np.uint8)
            for i in range(PROBES):
                place = _place(begin, step, i, sizes) + begins
                held &= self.bits[(place >> np.uint64(3)).view(np.int64)] >> (place.astype(np.uint8) & 7)
            on = np.flatnonzero(held)
            if len(on) < len(left):
                left, keys, sizes, begins = left[on], keys[on], sizes[on], begins[on]
            found[left] = level
        return found


@dataclass
class LanguageModel:
    """Counts by word hash, their number and sum, and the parts of the filter."""

    counts: DataFrame
    distinct: int
    total: int
    shift: int
    parts: DataFrame


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 0, TEXT_BYTES):
        words, n = np.unique(tokens(batch.column(0))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def train(docs: DataFrame) -> LanguageModel:
    """The model of the texts of ``docs``; NULL texts count as empty. Without rows, all probabilities are 1."""
    texts = docs.select("text")
    counts = stored(texts.mapInArrow(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    shift = 64 - max(0, int(2 * total / PART_KEYS)).bit_length()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keys by part: those found once, and the others with their counts."""
        def sent(collected: list[np.ndarray]) -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(collected), return_counts=True)
            part = (keys >> np.uint64(shift)).astype(np.int32) if shift < 64 else np.zeros(len(keys), np.int32)
            begins = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            rows = [(k[c == 1].tobytes(), k[c > 1].tobytes(), c[c > 1].astype(np.int32).tobytes())
                    for k, c in zip(np.split(keys, begins[1:]), np.split(n, begins[1:]))]
            return pa.RecordBatch.from_arrays([pa.array(part[begins]), *(pa.array(x, pa.binary()) for x in zip(*rows))],
                                              ["part", "once", "more", "n"])

        collected = []
        for batch in slices(batches, 0, TEXT_BYTES):
            collected.append(keys_of(tokens(batch.column(0))[0]))
            if sum(map(len, collected)) >= SENT_KEYS:
                yield sent(collected)
                collected = []
        if collected:
            yield sent(collected)

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "part"):
            once, more, n = (np.frombuffer(b"".join(table[c].to_pylist()), t)
                             for c, t in (("once", np.uint64), ("more", np.uint64), ("n", np.int32)))
            data = filter_part(np.concatenate([once, more]), np.concatenate([np.ones(len(once), np.int64), n]))
            yield pa.RecordBatch.from_arrays([table["part"][:1].combine_chunks(), pa.array([data], pa.binary())],
                                             ["part", "bits"])

    parts = texts.mapInArrow(packed, "part int, once binary, more binary, n binary").repartition(
        "part").sortWithinPartitions("part").mapInArrow(built, "part int, bits binary")
    return LanguageModel(counts, distinct, total, shift, stored(parts, "count-filter"))


def log_probabilities(levels: np.ndarray, distinct: int, total: int) -> np.ndarray:
    """log10 of the probability of each token after the one before it, from the levels of ``keys_of``.

    Counts above the line are taken at the lower end of their level, those below it at
    the upper end, so that the probabilities after a word don't add up to more than 1.
    """
    least, most = np.append(0, COUNTS), np.append(COUNTS - 1, COUNTS[-1])
    word, pair = levels[:len(levels) // 2], levels[len(levels) // 2:]
    alone = (least[word] + SMALL) / (total + SMALL * (distinct + 1))
    # the first token follows the end of another text
    ends = word[-1:]
    before = most[np.concatenate([ends, word[:-1]])].astype(float)
    weight = before ** UNSEEN
    return np.log10(np.where(before > 0, (np.minimum(least[pair], before) + weight * alone) / np.maximum(before + weight, 1),
                             alone))


def _groups(model: LanguageModel) -> list[list[int]]:
    """Numbers of the parts that are sent together."""
    groups, size = [[]], 0
    for part, n in sorted(map(tuple, model.parts.select("part", F.length("bits")).collect())):
        if groups[-1] and size + n > BROADCAST_BYTES:
            groups.append([])
            size = 0
        groups[-1].append(part)
        size += n
    return groups


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``n_tokens``, of which ``n_known`` are in the
    model, the ``score``, log10 of the text's probability, and the ``base_score`` by exact counts of single words.

    NULL and empty texts have one token, their end. Rows that repeat a doc_id are scored each by itself.
    """
    spark, distinct, total = docs.sparkSession, model.distinct, model.total
    groups = _groups(model)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "text", "doc_id")
    if len(groups) > 1:
        rows = stored(rows, "numbered-texts")
    frequent = model.counts.orderBy(F.desc("n"), "word").limit(FREQUENT).orderBy("word").toArrow()
    frequent = spark.sparkContext.broadcast((frequent["word"].to_numpy(), frequent["n"].to_numpy()))

    def looked_up(group: list[int], result: Callable[[np.ndarray, np.ndarray], pa.Array], kind: str) -> DataFrame:
        chosen = model.parts.where(F.col("part").between(min(group, default=0), max(group, default=0))).toArrow()
        shared = spark.sparkContext.broadcast(CountFilter(model.shift, dict(zip(
            chosen["part"].to_pylist(), chosen["bits"].to_pylist()))))

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, counts = frequent.value
            for batch in slices(batches, 1, SCORED_BYTES):
                words, n = tokens(batch.column(1))
                ends = np.cumsum(n)
                own = words.view(np.int64)
                place = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
                hit = known[place] == own if len(known) else np.zeros(len(own), bool)
                logs = np.where(hit, np.log10(counts[place] + SMALL), 0) if len(known) else np.zeros(len(own))
                n_hit = np.add.reduceat(hit.astype(np.int64), ends - n)
                rest = pa.ListArray.from_arrays(np.append(0, np.cumsum(n - n_hit)).astype(np.int32), pa.array(own[~hit]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array(n), pa.array(n_hit), pa.array(np.add.reduceat(logs, ends - n)),
                     rest, result(shared.value.levels(keys_of(words)), ends - n)],
                    ["row", "doc_id", "n_tokens", "n_frequent", "logs", "rest", "found"])
            free_memory()

        return stored(rows.mapInArrow(found, "row long, doc_id long, n_tokens long, n_frequent long, logs double, "
                                             f"rest array<long>, found {kind}"), "looked-up")

    def summed(levels: np.ndarray, starts: np.ndarray) -> pa.Array:
        return pa.array(np.add.reduceat(log_probabilities(levels, distinct, total), starts))

    def by_text(levels: np.ndarray, starts: np.ndarray) -> pa.Array:
        words, pairs = (np.split(x, starts[1:]) for x in np.split(levels, 2))
        return pa.array([a.tobytes() + b.tobytes() for a, b in zip(words, pairs)], pa.binary())

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "row"):
            levels = reduce(np.maximum, (np.frombuffer(x, np.uint8) for x in table["found"].to_pylist()))
            yield pa.RecordBatch.from_arrays([table["row"][:1].combine_chunks(), summed(levels, np.array([0]))],
                                             ["row", "score"])

    if len(groups) == 1:
        scored = looked_up(groups[0], summed, "double").withColumnRenamed("found", "score")
    else:
        found = [looked_up(group, by_text, "binary") for group in groups]
        levels = reduce(DataFrame.unionByName, [f.select("row", "found") for f in found])
        scored = found[0].drop("found").join(levels.repartition("row").sortWithinPartitions("row").mapInArrow(
            merged, "row long, score double"), "row")
    others = scored.select("row", F.explode("rest").alias("word")).join(model.counts, "word").groupBy("row").agg(
        F.count("*").alias("n_other"), F.sum(F.log10(F.col("n") + SMALL)).alias("other_logs"))
    scored = scored.join(others, "row", "left").fillna(0, ["n_other", "other_logs"])
    new = F.size("rest") - F.col("n_other")
    base = F.col("logs") + F.col("other_logs") + new * float(np.log10(SMALL)) - F.col("n_tokens") * float(
        np.log10(total + SMALL * (distinct + 1)))
    return scored.select("doc_id", "n_tokens", (F.col("n_frequent") + F.col("n_other")).alias("n_known"),
                         base.alias("base_score"), "score")
