"""A dataset's manifest as a tree of SHA-256 digests, with a proof for every document.

A document's digest is a leaf.  Every 16 neighbours have a parent, the digest of
theirs; each source has a tree of its own, and the sources' roots have one above them.
Who knows the last root can check any document with the digests beside its way up.

A parent keeps a copy of its hash state before each child.  Folding a changed
document into the root resumes the right state at every level, and hashes only
the new digest and the siblings after it.

Trees are built three levels at a time, in blocks of 4096 leaves, so no task holds
more than a block of any source, and the blocks' roots are the next round's leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.staging import stored
from blotter.session import ship_package

FAN = 16
BLOCK = FAN ** 3


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value; ``-`` for null."""
    def written(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


class Parent:
    """A node above up to ``FAN`` others, with the hash state before each of them."""

    def __init__(self, children: list[bytes]):
        self.children, self.states = children, []
        state = hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def siblings(self, slot: int) -> tuple[bytes, bytes]:
        return b"".join(self.children[:slot]), b"".join(self.children[slot + 1:])


def resumed(state, child: bytes, after: bytes) -> bytes:
    """The digest of a parent from its state before a child, that child, and those after it."""
    state = state.copy()
    state.update(child)
    state.update(after)
    return state.hexdigest().encode()


def parents_of(digests: list[bytes], size: int) -> list[list[Parent]]:
    """The levels above one block of a tree of ``size`` nodes, up to the block's only root."""
    levels, width = [], 1
    while width < min(size, BLOCK):
        levels.append([Parent(digests[i:i + FAN]) for i in range(0, len(digests), FAN)])
        digests, width = [p.digest for p in levels[-1]], width * FAN
    return levels


def _way(levels: list[list[Parent]], at: int) -> list[tuple[Parent, int]]:
    """The parents above node ``at`` of a block, each with the slot that leads there."""
    return [(level[at // FAN ** (i + 1)], at // FAN ** i % FAN) for i, level in enumerate(levels)]


def ranked(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add each row's place in the order as ``name``, from 0.  A key with many rows is sorted by many tasks."""
    task = F.shiftright("row", 33).alias("task")  # the id has the partition above its 33 lower bits
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("row", F.monotonically_increasing_id()), name)
    counts = placed.groupBy(task).count()
    bases = counts.select("task", (F.sum("count").over(Window.orderBy("task")) - F.col("count")).alias("base"))
    place = F.col("base") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    # ``bases`` has one row for each partition.
    return placed.withColumn("task", task).join(F.broadcast(bases), "task").withColumn(name, place).drop("row", "task", "base")


def _block_column() -> Column:
    return F.floor(F.col("at") / BLOCK).alias("block")


def _heads(nodes: DataFrame) -> DataFrame:
    """The root of each block of ``tree, at, size, digest``, as nodes of the same columns."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        size = table["size"][0].as_py()
        digests = table["digest"].cast(pa.binary()).to_pylist()
        levels = parents_of(digests, size)
        digest = levels[-1][0].digest if levels else digests[0]
        return pa.table({"tree": table["tree"][:1], "at": pa.array([table["at"][0].as_py() // BLOCK]),
                         "size": pa.array([-(-size // BLOCK)]), "digest": pa.array([digest.decode()])})

    return nodes.groupBy("tree", _block_column()).applyInArrow(build, "tree long, at long, size long, digest string")


def _ways_up(nodes: DataFrame) -> DataFrame:
    """``tree, at, top, beside``: each node's root, and its siblings on the way there.

    ``beside`` has two strings for each level: the digests before the node, and those after it.
    """
    if nodes.where("size > 1").isEmpty():
        return nodes.select("tree", "at", F.col("digest").alias("top"), F.array().cast("array<string>").alias("beside"))
    heads = stored(_heads(nodes), "heads")

    def climb(table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        levels = parents_of(table["digest"].cast(pa.binary()).to_pylist(), table["size"][0].as_py())
        higher = above["beside"][0].as_py()
        beside = [[s.decode() for parent, slot in _way(levels, i) for s in parent.siblings(slot)] + higher
                  for i in range(table.num_rows)]
        return pa.table({"tree": table["tree"], "at": table["at"], "top": pa.array([above["top"][0].as_py()] * len(beside)),
                         "beside": pa.array(beside, pa.list_(pa.string()))})

    above = _ways_up(heads).withColumnRenamed("at", "block")
    return stored(nodes.groupBy("tree", _block_column()).cogroup(above.groupBy("tree", "block")).applyInArrow(
        climb, "tree long, at long, top string, beside array<string>"), "ways-up")


def prove_documents(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``doc_id, source, leaf, found`` and fold every ``found`` digest into it.

    Gives ``doc_id, leaf, subroot, root, proof, folded_root``.  ``found`` is the digest that
    the document has now: ``folded_root`` equals ``root`` only if it is still ``leaf``.
    ``proof`` has two strings for each level up to ``root``, the digests before the
    document's own branch and those after it.  Within a source (null is one, and comes
    first) documents stand in order of ``doc_id``, null first, then of their digest.
    Repeated rows are leaves of their own.  An empty table has no root and no rows.
    """
    ship_package(leaves.sparkSession)
    rows = ranked(stored(leaves.select("doc_id", "source", "leaf", "found"), "leaves"), ["source", "doc_id", "leaf"], "place")
    # A tree's number is the place of its first leaf, which keeps the sources' order.
    sources = stored(rows.groupBy("source").agg(F.min("place").alias("tree"), F.count("*").alias("size")), "sources")
    nodes = (rows.alias("r").join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
             .select("doc_id", "found", "leaf", "tree", (F.col("place") - F.col("tree")).alias("at"), "size"))
    blocks = stored(_heads(nodes.select("tree", "at", "size", F.col("leaf").alias("digest"))), "blocks")
    within = _ways_up(blocks)
    roots = ranked(within.where("at = 0").select("tree", F.col("top").alias("digest")), ["tree"], "number")
    top = _ways_up(stored(roots.select(F.lit(-1).cast("long").alias("tree"), F.col("number").alias("at"),
                                       F.lit(sources.count()).cast("long").alias("size"), "digest"), "subroots"))
    over = (roots.select("tree", "number").join(top.select(F.col("at").alias("number"), F.col("top").alias("root"),
                                                           F.col("beside").alias("higher")), "number"))
    above = within.join(over, "tree").select("tree", F.col("at").alias("block"), F.col("top").alias("subroot"), "root",
                                             F.concat("beside", "higher").alias("beside"))

    def fold(table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        levels = parents_of(table["leaf"].cast(pa.binary()).to_pylist(), table["size"][0].as_py())
        higher = above["beside"].cast(pa.list_(pa.binary()))[0].as_py()
        resumable = [(hashlib.sha256(before), after) for before, after in zip(higher[::2], higher[1::2])]
        proofs, folded = [], []
        for i, digest in enumerate(table["found"].cast(pa.binary()).to_pylist()):
            proof = []
            for parent, slot in _way(levels, i):
                before, after = parent.siblings(slot)
                proof += [before, after]
                digest = resumed(parent.states[slot], digest, after)
            for state, after in resumable:
                digest = resumed(state, digest, after)
            proofs.append(proof + higher)
            folded.append(digest)
        n = table.num_rows
        return pa.table({"doc_id": table["doc_id"], "leaf": table["leaf"],
                         **{c: pa.array([above[c][0].as_py()] * n) for c in ("subroot", "root")},
                         "proof": pa.array(proofs, pa.list_(pa.binary())).cast(pa.list_(pa.string())),
                         "folded_root": pa.array(folded, pa.binary()).cast(pa.string())})

    return nodes.groupBy("tree", _block_column()).cogroup(above.groupBy("tree", "block")).applyInArrow(
        fold, "doc_id long, leaf string, subroot string, root string, proof array<string>, folded_root string")
