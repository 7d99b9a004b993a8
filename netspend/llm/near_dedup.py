"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its five-word shingles. At each node of a tree, the
documents branch by their smallest shingle under hash functions chosen for that
node, so similar documents tend to take the same path. Several independent trees
bring the chance of missing a pair of similarity 0.75 below one in a million.

Nodes that have become small are compared exhaustively: first on sketches of the
sets, which travel to every node, then, for documents whose sketches agree, on
the full sets. Groups that several trees find are compared in full only once.

Documents of equal sets are joined beforehand. Large nodes branch by functions that
their path hasn't used, so documents that only share a template part again. A large
node whose documents are nearly all alike can't shrink: it is compared in blocks with
one common document, and what stays unconnected with every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netspend.llm.common import free_memory, runs, slices, stored
from netspend.llm.components import components

WORDS = 5
SIMILARITY = (3, 4)
#: Branches of the roots of all trees (six trees of two), and of each node below.
ROOTS, BRANCHES = 12, 2
#: Hash functions that the nodes choose from. The roots take the first ones.
FUNCTIONS = 32
#: Functions that two sketches must agree on; sets of similarity 0.75 fail this once in four million pairs.
ALIKE = 11
#: Size of a small node, and of a block of a dense one, in shingles (8 bytes each) and in documents.
NODE_SHINGLES, NODE_DOCUMENTS = 2_000_000, 4000
#: Bits for each document of the map that tells which sets are compared, the most bits it
#: has (16 MB), and those that Spark's bitmap functions hold in one value.
SLOTS_EACH, MOST_SLOTS, PART = 16, 1 << 27, 1 << 15
#: Documents are close if they agree on this share of the functions their node has not used;
#: a large node is not branched further if this share of it is close to its first document.
CLOSE, DENSE = 0.625, 0.8
#: Text that is hashed at once; the arrays for it take some 35 times as much.
TEXT_BYTES = 1 << 20
#: Unconnected documents of a dense node that are compared with its blocks at once.
APART = 200

_random = np.random.RandomState(20)
_BYTES = _random.randint(0, 1 << 62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[[9, 10, 11, 12, 13, 32]] = 0
_FLIPS, _FACTORS = (_random.randint(0, 1 << 62, FUNCTIONS).astype(np.uint64) * np.uint64(4) + np.uint64(k)
                    for k in (2, 1))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in order, and the number of words in each.
    Words are runs of anything but the six ASCII blanks, with A-Z in lower case."""
    parts = [(x or "").encode().lower() for x in texts.to_pylist()]
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    text_ends = np.cumsum([len(p) + 1 for p in parts])
    values = _BYTES[data]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    n_words = np.diff(np.searchsorted(starts, np.concatenate([[0], text_ends])))
    if not len(starts):
        return np.zeros(0, np.uint64), n_words
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(lengths.max(), _BASE))
    return mixed(np.add.reduceat(values[starts[0]:] * powers[place], starts - starts[0])), n_words


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the shingles of all texts, in order and with repeats,
    and the number of them in each text.

    A text of one to four words is one shingle; no words make none.
    """
    words, n_words = word_hashes(texts)
    if not len(words):
        return words, n_words
    n = np.where(n_words >= WORDS, n_words - WORDS + 1, np.minimum(n_words, 1))
    first = np.repeat(np.cumsum(n_words) - n_words, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    last = np.repeat(np.cumsum(n_words), n)
    padded = np.append(words, np.zeros(WORDS, np.uint64))
    out = np.zeros(len(first), np.uint64)
    for k in range(WORDS):
        out = out * _BASE + np.where(first + k < last, padded[first + k], np.uint64(k))
    return mixed(out), n


def smallest_hashes(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The smallest hash of each set under each function (its lower half), a row for
    every function. The sets are not empty and lie in ``shingles`` one after another."""
    out = np.empty((FUNCTIONS, len(starts)), np.uint32)
    for k in range(FUNCTIONS if len(starts) else 0):
        out[k] = np.minimum.reduceat((shingles ^ _FLIPS[k]) * _FACTORS[k], starts).astype(np.uint32)
    return out


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1, TEXT_BYTES):
        flat, counts = shingle_hashes(batch.column(1))
        ends = np.cumsum(counts)
        some = np.flatnonzero(counts)
        sketches = np.zeros((len(counts), FUNCTIONS), np.uint32)
        sketches[some] = smallest_hashes(flat, (ends - counts)[some]).T
        sets = [np.unique(flat[e - c:e]) for c, e in zip(counts, ends)]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
            pa.array([row.tobytes() for row in sketches], pa.binary()),
        ], ["doc_id", "n_shingles", "set_id", "sketch"])
    free_memory()


def _sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingle sets of the documents in ``ids`` and of a few others. The ids go
    to all tasks as bits of a map, so that no text is shuffled."""
    slots = min(MOST_SLOTS, max(PART, 1 << (SLOTS_EACH * ids.count()).bit_length()))
    slot_of = F.pmod(F.xxhash64("doc_id"), F.lit(slots)).alias("slot")
    parts = ids.select(slot_of).groupBy(F.expr(f"slot div {PART}").alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot") % PART).alias("bits")).collect()
    bits = np.zeros((slots // PART, PART // 8), np.uint8)
    for part in parts:
        bits[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits.ravel())

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, TEXT_BYTES):
            slot = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((shared.value[slot >> 3] >> (slot & 7) & 1).astype(bool)))
            flat, counts = shingle_hashes(batch.column(1))
            found = [np.unique(flat[e - c:e]).tobytes() for c, e in zip(counts, np.cumsum(counts))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "shingles"])
        free_memory()

    return docs.select("doc_id", "text", slot_of).mapInArrow(sets, "doc_id long, shingles binary")


def groups(sketches: np.ndarray, confirm: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[np.ndarray]:
    """Groups of two or more columns of ``sketches`` that are connected by
    likeness; ``confirm(x, others)`` tells which of the others are linked with x.
    Each column found is compared with all not yet reached."""
    left, rest = np.arange(sketches.shape[1]), sketches
    while len(left) > 1:
        group, found = [left[0]], [left[0]]
        left, rest = left[1:], rest[:, 1:]
        while found and len(left):
            x = found.pop()
            same = np.add.reduce((rest == sketches[:, x, None]).view(np.uint8), axis=0, dtype=np.uint8)
            near = np.flatnonzero(same >= ALIKE)
            near = near[confirm(x, left[near])] if len(near) else near
            if len(near):
                found += left[near].tolist()
                group += left[near].tolist()
                left, rest = np.delete(left, near), np.delete(rest, near, axis=1)
        if len(group) > 1:
            yield np.sort(group)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in runs(batches, "node"):
        ids, first = np.unique(table["doc_id"].to_numpy(), return_index=True)
        sketches = np.frombuffer(b"".join(table["sketch"].take(first).to_pylist()), np.uint32).reshape(-1, FUNCTIONS)
        for group in groups(np.ascontiguousarray(sketches.T), lambda x, others: np.ones(len(others), bool)):
            name = xxhash.xxh3_64_intdigest(ids[group].tobytes()) >> 1
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(group), name)), pa.array(ids[group])],
                                             ["node", "doc_id"])


def connected(ids: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of ``ids`` whose sets are connected by sufficient similarity: the
    smallest id of each group and the others. ``ids`` ascend."""
    above, below = SIMILARITY
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    flat = np.concatenate(sets)
    _, codes = np.unique(flat, return_inverse=True)
    held = np.zeros(codes.max() + 1, np.int32)

    def similar(x: int, others: np.ndarray) -> np.ndarray:
        own, n = codes[starts[x]:starts[x] + sizes[x]], sizes[others]
        begins = np.cumsum(n) - n
        held[own] = 1
        common = np.add.reduceat(held[codes[np.repeat(starts[others] - begins, n) + np.arange(n.sum())]], begins)
        held[own] = 0
        return below * common >= above * (n + sizes[x] - common)

    for group in groups(smallest_hashes(flat, starts), similar):
        yield ids[group[1:]], int(ids[group[0]])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in runs(batches, "node"):
        ids, first = np.unique(table["doc_id"].to_numpy(), return_index=True)
        shingles = table["shingles"]
        for others, least in connected(ids, [np.frombuffer(shingles[int(i)].as_py(), np.uint64) for i in first]):
            yield pa.RecordBatch.from_arrays([pa.array(others), pa.array(np.full(len(others), least))], ["a", "b"])
    free_memory()


def _links(members: DataFrame, texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Links that connect the similar documents within each node of ``members`` (node, doc_id)."""
    rows = members.select("node", "doc_id").join(texts.select("doc_id", "sketch"), "doc_id")
    alike = stored(rows.repartition("node").sortWithinPartitions("node").mapInArrow(
        _alike, "node long, doc_id long").distinct(), "alike")
    return alike.join(_sets(docs, alike), "doc_id").select("node", "doc_id", "shingles").repartition("node").sortWithinPartitions(
        "node").mapInArrow(_compare, "a long, b long")


def _dense(rows: DataFrame) -> DataFrame:
    """Of the large nodes in ``rows``, those whose documents are nearly all close to the first one."""
    first = rows.where("doc_id = pivot").select("node", F.col("sketch").alias("common")).dropDuplicates(["node"])
    agreed = F.expr(f"size(filter(sequence(0, {FUNCTIONS - 1}), "
                    "k -> substring(sketch, 4 * k + 1, 4) = substring(common, 4 * k + 1, 4)))")
    n_used = F.bit_count("used")
    close = agreed - n_used >= CLOSE * (FUNCTIONS - n_used)
    return rows.join(first, "node").groupBy("node").agg(F.avg(close.cast("int")).alias("share")).where(
        F.col("share") >= DENSE).select("node")


def _leaves(texts: DataFrame) -> DataFrame:
    """Nodes at which branching ends: (node, doc_id, blocks, pivot).
    blocks is over 1 for large nodes of documents that are nearly all alike."""
    chosen, sketches = F.expr("substring(sketch, 4 * k + 1, 4)"), texts.select("doc_id", "sketch")
    used = F.expr("shiftleft(1L, k)")
    level = texts.select("doc_id", "n_shingles", "sketch", F.explode(F.sequence(F.lit(0), F.lit(ROOTS - 1))).alias(
        "k")).select("doc_id", "n_shingles", F.xxhash64("k", chosen).alias("node"), used.alias("used"))
    unused = f"filter(sequence(0, {FUNCTIONS - 1}), k -> shiftright(used, k) % 2 = 0)"
    choice = F.expr(f"slice(array_sort(transform({unused}, k -> struct(xxhash64(node, k) AS h, k))), 1, {BRANCHES}).k")
    ended = []
    while True:
        sizes = level.groupBy("node").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"),
                                          F.min("doc_id").alias("pivot")).where("n > 1")
        level = stored(level.join(sizes, "node"), "nodes")
        end = ((F.col("size") <= NODE_SHINGLES) & (F.col("n") <= NODE_DOCUMENTS)) | (F.col("n") == 2) | (
            F.bit_count("used") == FUNCTIONS)
        ended.append(level.where(end))
        large = level.where(~end)
        if large.isEmpty():
            break
        large = stored(large.join(sketches, "doc_id"), "large-nodes")
        dense = stored(_dense(large), "dense")
        ended.append(large.join(dense, "node", "left_semi").select(*level.columns))
        level = large.join(dense, "node", "left_anti").withColumn("k", F.explode(choice)).select(
            "doc_id", "n_shingles", F.xxhash64("node", "k", chosen).alias("node"), F.col("used").bitwiseOR(used).alias("used"))
    out = ended[0]
    for more in ended[1:]:
        out = out.unionByName(more)
    return out.select("node", "doc_id", "pivot", F.ceil(F.greatest(
        F.col("size") / NODE_SHINGLES, F.col("n") / NODE_DOCUMENTS)).alias("blocks"))


def _block(row: str = "doc_id") -> Column:
    return F.pmod(F.xxhash64(row), F.col("blocks"))


def _open(leaves: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of nodes whose documents are not all in one known component."""
    rows = leaves.join(known, leaves.doc_id == known.id, "left").select(
        leaves["*"], F.coalesce("component", "doc_id").alias("component"))
    mixed = rows.groupBy("node").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    return rows.join(mixed.select("node"), "node", "left_semi")


def _joined(known: DataFrame, links: DataFrame) -> DataFrame:
    return components(links.unionByName(known.select(F.col("id").alias("a"), F.col("component").alias("b"))))


def _apart(dense: DataFrame, known: DataFrame) -> DataFrame | None:
    """Tasks (node, doc_id) that compare what is still unconnected in a dense
    node with all blocks of it; None if nothing is."""
    if dense.isEmpty():
        return None
    main = known.select(F.col("id").alias("pivot"), F.col("component").alias("main"))
    apart = dense.join(main, "pivot", "left").where("component <> coalesce(main, pivot)")
    parts = apart.groupBy("node").agg(F.ceil(F.count("*") / APART).alias("parts"))
    own = apart.join(parts, "node").select("node", "doc_id", F.pmod(F.xxhash64("doc_id", F.lit(1)), "parts").alias("part"),
                                           F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("k"))
    others = dense.join(parts, "node").select("node", "doc_id", F.explode(
        F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), _block().alias("k"))
    return own.unionByName(others).select(F.xxhash64("node", "part", "k").alias("node"), "doc_id").distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``; others are ignored): its
    ``n_shingles``, the ``component_id`` and whether it is ``kept``.

    Two documents are linked if their sets have a Jaccard similarity of 0.75 or
    more; component_id is the smallest doc_id that links reach. NULL texts
    and texts without words have an empty set and no links. Rows without doc_id
    are left out; rows that repeat a doc_id should repeat its text.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    prints = stored(docs.mapInArrow(
        _fingerprints, "doc_id long, n_shingles long, set_id binary, sketch binary"), "shingle-sets")
    texts = stored(prints.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("x")).select("set_id", "x.*"), "distinct-sets")
    leaves = stored(_leaves(texts), "leaves")
    blocks = leaves.select(F.xxhash64("node", _block()).alias("node"), "doc_id")
    dense = leaves.where("blocks > 1")
    common = dense.select("node", _block().alias("k"), "pivot").distinct().select(
        F.xxhash64("node", "k").alias("node"), F.col("pivot").alias("doc_id"))
    known = components(_links(blocks.unionByName(common), texts, docs))
    apart = _apart(stored(_open(dense, known), "dense-nodes"), known)
    if apart is not None:
        known = _joined(known, _links(apart, texts, docs))
    owner = texts.select("set_id", F.col("doc_id").alias("id")).join(known, "id", "left").select(
        "set_id", F.coalesce("component", "id").alias("component_id"))
    return prints.join(owner, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component; rows without doc_id stay."""
    dropped = near_copies(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
