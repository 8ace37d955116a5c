"""A Merkle tree over the rows of a dataset, to prove what it holds.

Each row has a digest. The rows of a group are ordered and hashed upwards in
runs of eight until one digest is left, and so are the digests of the groups.
Whoever knows the root can check any row from the digests beside its path.

Only every third level is stored. To prove rows, each aligned subtree between
two stored levels is rebuilt in one small task from its stored descendants, the
neighbours on every path are read off, and the rebuilt nodes are forgotten.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.workspace import ship_package, written

ARITY = 8
STEPS = 3  # levels from one stored level to the next
_SPAN = ARITY**STEPS

_PROOF = "array<struct<left: string, right: string>>"
_PROOF_ARROW = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def digest(text: Column) -> Column:
    """SHA-256 as lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def digest_of_fields(*fields: Column | str) -> Column:
    """One digest for several fields: each as its length in UTF-8 bytes, a colon
    and its text, or a dash for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` as a written table with ``number``, their place in this order, from 0."""
    ordered = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftrightunsigned("_at", 33)
    sizes = ordered.groupBy(part.alias("part")).count().orderBy("part").collect()  # one row per task
    starts = np.cumsum([0, *(s["count"] for s in sizes)]).tolist()
    offsets = rows.sparkSession.createDataFrame([(s.part, start - (s.part << 33)) for s, start in zip(sizes, starts)], "_part long, _offset long")
    return ordered.join(F.broadcast(offsets), part == F.col("_part")).withColumn("number", F.col("_at") + F.col("_offset")).drop("_at", "_part", "_offset")


def _height(size: Column) -> Column:
    """Levels above ``size`` leaves: the octal digits of the last leaf's number."""
    return F.when(size > 1, F.length(F.conv((size - 1).cast("string"), 10, ARITY))).otherwise(0)


def _levels(digests: list[str], steps: int) -> list[list[str]]:
    levels = [digests]
    for _ in range(steps):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(below), ARITY)])
    return levels


def _stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves (tree, at, digest, height) and every third level above them;
    the last has one node per tree."""
    levels = [leaves]
    highest = leaves.agg(F.coalesce(F.max("height"), F.lit(0))).first()[0]
    for below in range(0, highest, STEPS):

        def climb(table: pa.Table) -> pa.Table:
            table = table.sort_by("at")
            steps = min(STEPS, max(0, table.column("height")[0].as_py() - below))
            top = _levels(table.column("digest").to_pylist(), steps)[-1]
            return pa.table({"tree": table.column("tree")[:1], "at": pa.array([table.column("at")[0].as_py() // _SPAN]), "digest": top, "height": table.column("height")[:1]})

        nodes = levels[-1].select("tree", "at", "digest", "height")
        above = nodes.groupBy("tree", F.floor(F.col("at") / _SPAN)).applyInArrow(climb, "tree long, at long, digest string, height int")
        levels.append(written(above, "level"))
    return levels


def _prove(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with ``subroot`` and ``proof``, from the top stored level down.
    ``roots`` has the tree, its subroot and the proof from there on."""
    known = roots.withColumn("at", F.lit(0).cast("long"))
    for number in reversed(range(len(levels) - 1)):
        nodes = levels[number]
        columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema]
        below = number * STEPS

        def extend(table: pa.Table, above: pa.Table) -> pa.Table:
            table = table.sort_by("at")
            steps = min(STEPS, max(0, table.column("height")[0].as_py() - below))
            levels = _levels(table.column("digest").to_pylist(), steps)[:steps]
            beside = [[("".join(run[i - i % ARITY : i]), "".join(run[i + 1 : i - i % ARITY + ARITY])) for i in range(len(run))] for run in levels]
            onward = [(p["left"], p["right"]) for p in above.column("proof")[0].as_py()]
            pairs = [pair for i in range(table.num_rows) for pair in (*(b[i // ARITY**step] for step, b in enumerate(beside)), *onward)]
            sides = pa.StructArray.from_arrays([pa.array([p[side] for p in pairs], pa.string()) for side in (0, 1)], ["left", "right"])
            ends = pa.array(np.arange(table.num_rows + 1) * (steps + len(onward)), pa.int32())
            subroot = pa.array([above.column("subroot")[0].as_py()] * table.num_rows, pa.string())
            return table.append_column("subroot", subroot).append_column("proof", pa.ListArray.from_arrays(ends, sides).cast(_PROOF_ARROW))

        over = known.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), "subroot", "proof")
        known = nodes.groupBy("tree", F.floor(F.col("at") / _SPAN)).cogroup(over.groupBy("_tree", "_at")).applyInArrow(
            extend, f"{', '.join(columns)}, subroot string, proof {_PROOF}")
    return known if len(levels) > 1 else levels[0].join(roots, "tree")


class Manifest(NamedTuple):
    """The stored levels of all groups, those above the groups, and the root."""

    groups: list[DataFrame]
    top: list[DataFrame]
    root: str | None


def build(rows: DataFrame, group: str, order: str, leaf: str) -> Manifest:
    """Build the tree over ``rows``, whose column ``leaf`` holds their digests.

    Groups are the values of ``group``, null included, ordered bytewise with
    null first; within a group, rows ascend by ``order``, null first (ties: by
    digest). All columns of ``rows`` are kept for proofs, so pass no large ones
    that are not needed. The root is None for an empty table.
    """
    ship_package(rows.sparkSession)
    kept = written(rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(order).alias("key"), F.col(leaf).alias("digest")), "leaves")
    leaves = _numbered(kept, "group", "key", "digest")
    sizes = leaves.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    trees = written(_numbered(sizes, "first").select(F.col("number").alias("tree"), F.col("group").alias("of"), "first", _height(F.col("size")).alias("height")), "groups")
    placed = leaves.join(trees, F.col("group").eqNullSafe(F.col("of"))).select("tree", (F.col("number") - F.col("first")).alias("at"), "digest", "height", "row")
    groups = _stored_levels(placed)
    height = _height(F.lit(trees.count())).cast("int")
    top = _stored_levels(groups[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), "digest", height.alias("height")))
    root = top[-1].select("digest").first()
    return Manifest(groups, top, root.digest if root else None)


def prove(manifest: Manifest) -> DataFrame:
    """All columns of the rows, with ``manifest_leaf``, ``manifest_subroot``,
    ``manifest_root`` and ``manifest_proof``: for every level on the way up, the
    digests left and right of the path, joined. A level without others has two
    empty texts. Columns of these names in the rows are replaced."""
    added = ("manifest_leaf", "manifest_subroot", "manifest_root", "manifest_proof")
    none = F.array().cast(_PROOF)
    start = manifest.top[-1].select("tree", F.col("digest").alias("subroot"), none.alias("proof"))
    upper = _prove(manifest.top, start).select(F.col("at").alias("tree"), F.col("digest").alias("subroot"), "proof")
    kept = [F.col("row")[name].alias(name) for name in manifest.groups[0].schema["row"].dataType.names if name not in added]
    return _prove(manifest.groups, upper).select(
        *kept, F.col("digest").alias("manifest_leaf"), F.col("subroot").alias("manifest_subroot"), F.lit(manifest.root).alias("manifest_root"), F.col("proof").alias("manifest_proof"))


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, beside: digest(F.concat(beside.left, node, beside.right)))


def proof_text(proof: Column | str) -> Column:
    """All digests of a proof in one text, from the lowest level up, left to right."""
    return F.array_join(F.transform(proof, lambda beside: F.concat(beside.left, beside.right)), "")
