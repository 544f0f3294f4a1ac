"""A Merkle manifest of a dataset: one digest for all rows, and a witness for each.

Every row is a leaf of its group's tree; up to 16 consecutive nodes make the
next one.  Group roots, in turn, are the leaves of the dataset's tree.  The
witness of a row is its siblings on every level, so anyone holding a row, its
witness and the dataset's root can tell whether the row is unchanged.

Trees grow by appending.  A node that waits for siblings is an open subtree
with the partial witnesses of all rows beneath; once its run is complete, these
witnesses are extended by the siblings.  Tasks do this for aligned blocks of
rows on their own.  The blocks' roots are then appended to the tree above in
just the same way, and what they gain as witnesses extends those of their rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tessera.operators.relational import number_rows, quote
from tessera.workspace import materialize

FAN = 16
# Levels that one task builds on its own, and the rows of such a block.
BLOCK_LEVELS = 3
BLOCK = FAN**BLOCK_LEVELS
_NODE = "tree bigint, place bigint, nodes bigint, digest string"
_STEPS = ArrayType(StructType([StructField("left", StringType()), StructField("right", StringType())]))
_FOUND = [StructField("subroot", StringType()), StructField("root", StringType()), StructField("witness", _STEPS)]


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and itself; NULL as a dash."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all siblings in a witness, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)


class Step(NamedTuple):
    """The siblings of a node on one level, as joined digests."""

    left: str
    right: str


class Tree:
    """A tree that grows by appending nodes and keeps the witness of each of them."""

    def __init__(self, fan: int = FAN):
        self.fan = fan
        self.witnesses: list[list[Step]] = []
        # For each level its number of nodes so far, and those without a parent with the leaves beneath them.
        self.counts = [0]
        self.open: list[list[tuple[str, list[int]]]] = [[]]

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, [len(self.witnesses) - 1])

    def _add(self, level: int, digest: str, leaves: list[int]) -> None:
        if level == len(self.open):
            self.open.append([])
            self.counts.append(0)
        self.open[level].append((digest, leaves))
        self.counts[level] += 1
        if len(self.open[level]) == self.fan:
            self._close(level)

    def _close(self, level: int) -> None:
        """Join the open nodes of a level and extend the witnesses beneath them."""
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for i, (_, leaves) in enumerate(run):
            step = Step("".join(digests[:i]), "".join(digests[i + 1 :]))
            for leaf in leaves:
                self.witnesses[leaf].append(step)
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), [leaf for _, leaves in run for leaf in leaves])

    def root(self, levels: int | None = None) -> str:
        """Close what is open, up to a single node or, for a part of a larger tree, up to ``levels``."""
        level = 0
        while self.counts[level] > 1 if levels is None else level < levels:
            if self.open[level]:
                self._close(level)
            level += 1
        return self.open[level][0][0]


def _grown(nodes: pa.Table) -> tuple[pa.Table, Tree, str]:
    """One block's nodes in order, the tree over them and its root."""
    nodes = nodes.take(pa.array(np.argsort(nodes.column("place").to_numpy(), kind="stable")))
    tree = Tree()
    for digest in nodes.column("digest").to_pylist():
        tree.append(digest)
    return nodes, tree, tree.root(None if nodes.column("nodes")[0].as_py() <= BLOCK else BLOCK_LEVELS)


def _block_root(nodes: pa.Table) -> pa.Table:
    nodes, _, root = _grown(nodes)
    first = nodes.slice(0, 1).to_pylist()[0]
    return pa.table(
        {
            "tree": pa.array([first["tree"]], pa.int64()),
            "place": pa.array([first["place"] // BLOCK], pa.int64()),
            "nodes": pa.array([-(-first["nodes"] // BLOCK)], pa.int64()),
            "digest": pa.array([root], pa.string()),
        }
    )


def _with_witnesses(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """A block's nodes with their whole witnesses; ``above`` is the row of the block's root."""
    nodes, tree, _ = _grown(nodes)
    block = above.to_pylist()[0]
    higher = [Step(s["left"], s["right"]) for s in block["witness"]]
    steps = [[*witness, *higher] for witness in tree.witnesses]
    ends = np.cumsum([0, *map(len, steps)]).astype(np.int32)
    sides = [pa.array([s[side] for witness in steps for s in witness], pa.string()) for side in (0, 1)]
    witness = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(sides, ["left", "right"]))
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, pa.array([block[name]] * len(steps), pa.string()))
    return nodes.append_column("witness", witness)


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of all trees and, above them, the roots of their blocks, up to one node for each tree."""
    levels = [nodes]
    largest = nodes.agg(F.max("nodes")).first()[0] or 0
    while len(levels) == 1 or largest > 1:
        lower = levels[-1].select("tree", "place", "nodes", "digest").groupBy("tree", F.expr(f"place div {BLOCK}"))
        levels.append(materialize(lower.applyInArrow(_block_root, _NODE), "manifest_blocks"))
        largest = -(-largest // BLOCK)
    return levels


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest level with its witnesses, given ``tree, place, subroot, root, witness`` of the highest one."""
    for nodes in reversed(levels[:-1]):
        higher = above.select("tree", "place", "subroot", "root", "witness").groupBy("tree", "place")
        above = nodes.groupBy("tree", F.expr(f"place div {BLOCK}")).cogroup(higher).applyInArrow(_with_witnesses, StructType([*nodes.schema.fields, *_FOUND]))
    return above


def manifest(df: DataFrame, leaf: str, group: str, order_by: str) -> DataFrame:
    """The input with ``subroot`` (its group's root), ``root`` (the dataset's) and ``witness``.

    ``leaf`` is a column of digests, such as :func:`row_digest` gives.  A
    group's leaves follow ``order_by``, NULL first, then the digest where rows
    tie; groups follow their names, NULL first.  A group of one row has its leaf
    as root, and an empty table gives no rows.  ``witness`` holds a ``left`` and
    a ``right`` for each level: the joined digests of the siblings on both sides.
    Input columns named like the new ones are replaced.  The whole input travels
    with its leaves, so leave out long columns.
    """
    columns = [c for c in df.columns if c not in ("subroot", "root", "witness")]
    # Input columns travel in one struct, so no name can clash with the tree's own.
    rows = df.select(
        F.struct(*[F.col(quote(c)) for c in columns]).alias("row"),
        F.col(quote(group)).alias("group"),
        F.col(quote(order_by)).alias("key"),
        F.col(quote(leaf)).alias("digest"),
    )
    order = [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest")]
    numbered = number_rows(rows, order, "number")
    groups = numbered.groupBy("group").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("nodes"))
    # One row per group, numbered in the groups' order.
    groups = materialize(number_rows(groups, [F.col("first")], "tree").withColumnRenamed("group", "name"), "manifest_groups")
    leaves = numbered.join(groups, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "nodes", "digest", "row"
    )
    by_group = _climb(leaves)
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("string")
    over_groups = _climb(
        by_group[-1].select(zero.alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(groups.count()).cast("bigint").alias("nodes"), "digest")
    )
    top = over_groups[-1].select("tree", "place", none.alias("subroot"), F.col("digest").alias("root"), F.array().cast(_STEPS).alias("witness"))
    roots = materialize(_descend(over_groups, top), "manifest_roots")
    tops = roots.select((F.col("place") + 1).alias("tree"), zero.alias("place"), F.col("digest").alias("subroot"), "root", "witness")
    return _descend(by_group, tops).select("row.*", "subroot", "root", "witness")
