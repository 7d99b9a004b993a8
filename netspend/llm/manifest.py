"""A Merkle manifest of a dataset, and the check of a copy against it.

Every row is a leaf. The leaves of a source, in order of their ids, are joined
three by three into parents until one node remains; the nodes of all sources are
joined likewise into the root. A row is proven by its siblings on the way up.

Trees are cut into blocks of seven levels, so that no source has to fit into one
task. Within a block the rows stay where they are: the first leaf of a node
stands for it, so siblings lie a fixed number of rows apart on each level and
lag and lead windows over one sorted partition reach them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netspend.llm.common import stored

CHILDREN, LEVELS = 3, 7
BLOCK = CHILDREN ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass
class Manifest:
    """Nodes by storeys of blocks, from the leaves up, and the proof of each source's top node."""

    fields: tuple[str, ...]
    storeys: list[DataFrame]
    tops: DataFrame


def record_digest(*fields: str) -> Column:
    """SHA-256 of a row: "-" for each NULL, else the value's length in bytes, ":" and the value."""
    texts = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``position`` in their tree, from 0, and its ``size``.
    They are sorted over ranges, so that a large tree spreads over many tasks."""
    ranges = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "row", F.monotonically_increasing_id()), "ordered-leaves").withColumn("range", F.shiftright("row", 33))
    whole = Window.partitionBy("tree")
    shifts = ranges.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "range", (F.sum("n").over(whole.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"))
    return ranges.join(shifts, ["tree", "range"]).withColumn("position", F.col("row") + F.col("shift")).drop(
        "range", "row", "shift")


def _climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree``, ``position``, ``size``, ``digest``) with ``above``, the
    digest that the first row of each block reaches after all levels, and ``siblings``
    of every row on the way, those to the left and to the right of each level."""
    block = Window.partitionBy("tree", "block").orderBy("position")
    rows = nodes.withColumn("block", F.expr(f"position div {BLOCK}")).withColumn("above", F.col("digest"))
    for level in range(LEVELS):
        step = CHILDREN ** level
        here, count = F.expr(f"position div {step}"), F.ceil(F.col("size") / step)
        slot, left_over = here % CHILDREN, count - here

        def sibling(function, distance: int, present: Column) -> Column:
            return F.when(present, function("above", distance * step).over(block)).otherwise("")

        left = F.concat(sibling(F.lag, 2, slot == 2), sibling(F.lag, 1, slot >= 1))
        right = F.concat(sibling(F.lead, 1, (slot < 2) & (left_over > 1)), sibling(F.lead, 2, (slot < 1) & (left_over > 2)))
        rows = rows.withColumn(f"siblings{level}", F.when((F.col("position") % step == 0) & (count > 1), F.struct(
            left.alias("left"), right.alias("right"))))
        rows = rows.withColumn("above", F.when(F.col(f"siblings{level}").isNull(), F.col("above")).when(
            slot == 0, F.sha2(F.concat("above", f"siblings{level}.right"), 256)))
    # the latest first leaf of a node is that of the row's own node
    path = F.array(*[F.last(f"siblings{level}", ignorenulls=True).over(block) for level in range(LEVELS)])
    return rows.withColumn("siblings", F.filter(path, lambda s: s.isNotNull())).drop(
        *[f"siblings{level}" for level in range(LEVELS)])


def _storeys(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes at the bottom of each storey of blocks, and the last node of each tree."""
    storeys, size = [leaves], leaves.agg(F.max("size")).first()[0] or 1
    while True:
        top = stored(_climbed(storeys[-1]).where(f"position % {BLOCK} = 0").select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"),
            F.col("above").alias("digest")), "tree-nodes")
        size = -(-size // BLOCK)
        if size == 1:
            return storeys, top
        storeys.append(top)


def _proven(storeys: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The rows of the lowest storey with the columns of their tree in ``tops``,
    whose ``path`` is lengthened by the siblings below."""
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for nodes in reversed(storeys):
        rows = nodes.withColumn("block", F.expr(f"position div {BLOCK}")).join(above, ["tree", "block"])
        rows = _climbed(rows).withColumn("path", F.concat("siblings", "path")).drop("above", "siblings", "block")
        above = rows.select("tree", F.col("position").alias("block"), *tops.drop("tree").columns)
    return rows


def build(docs: DataFrame, fields: tuple[str, ...] = FIELDS, source: str = "source") -> Manifest:
    """The manifest of ``docs``, whose first of ``fields`` is their id.

    Sources come in bytewise order, rows without one first. Rows without id come
    first in their source, rows that repeat one lie side by side. NULLs
    count as values of their own. An empty table has no nodes and no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    leaves = stored(docs.select(F.col(fields[0]).alias("id"), tree.alias("tree"), record_digest(*fields).alias("digest")),
                    "leaves")
    storeys, subroots = _storeys(stored(_numbered(leaves, "id", "digest"), "numbered-leaves"))
    sources = stored(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "source"),
                     "subroots")
    upper, root = _storeys(sources)
    root = root.select("tree", F.col("digest").alias("root"), F.expr(
        "cast(array() as array<struct<left: string, right: string>>)").alias("path"))
    tops = _proven(upper, root).select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return Manifest(fields, storeys, stored(tops, "proofs-of-sources"))


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Check ``docs``, a copy of the manifest's dataset, row by row.

    ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` (the digest of all
    siblings) are the manifest's; ``folded_root`` follows from the row in ``docs`` and the
    manifest's siblings, and the row is ``verified`` if that is the root. Rows that are
    missing in ``docs``, or only there, or have no id are not verified. Rows
    that repeat an id are compared in the order of their digests.
    """
    same_id = Window.partitionBy("id").orderBy("digest")
    number = F.row_number().over(same_id).alias("number")
    known = manifest.storeys[0].select("*", number)
    now = docs.select(F.col(manifest.fields[0]).alias("id"), record_digest(*manifest.fields).alias("digest")).select(
        "id", number, F.col("digest").alias("found"))
    rows = stored(known.join(now, ["id", "number"], "full_outer"), "compared-leaves")
    proven = _proven([rows.where("tree is not null"), *manifest.storeys[1:]], manifest.tops)
    folded = F.aggregate("path", F.col("found"), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    proven = proven.select(F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
                           F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
    unknown = rows.where("tree is null").select(F.col("id").alias("doc_id"))
    return proven.unionByName(unknown, allowMissingColumns=True).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
