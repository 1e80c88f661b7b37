"""A Merkle tree over the rows of a data set, in which every changed row has a version of its own.

Each row is a leaf, the leaves of a group form a tree, and the roots of the
groups form one more tree above them. Nodes are built and kept in aligned blocks
of a few hundred leaves, so a tree of any size grows in few rounds, one block a
task at a time. A version of the tree for a changed leaf shares every node that
is not above that leaf: it copies the leaf's ancestors within its block and goes
on along the one path that all leaves of the block share above it.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowyard.llm.common import staged

#: Children of a node.
RUN = 3

#: Nodes of a tree: its key, their place from 0 and their number at this level, and their digest.
NODE = "tree string, place long, n long, digest string"
#: Where a block hangs: the root of its tree, and what stands left and right of its branch at each level above, from the lowest up.
PATH = "tree string, block long, subroot string, left array<string>, right array<string>"
STRINGS = pa.list_(pa.string())


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values: a dash for a null, else the length in UTF-8 bytes, a colon and the value as text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def node_digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def block_height(n: int, most: int) -> int:
    """Levels that a block gains when its tree has ``n`` nodes at the block's lowest level."""
    height = 0
    while n > 1 and height < most:
        n, height = -(-n // RUN), height + 1
    return height


def grow(nodes: list[str], height: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The digest on top of a block, and each node's path to it as pairs of what stands left and right."""
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    level, width = nodes, 1
    for _ in range(height):
        above = []
        for first in range(0, len(level), RUN):
            run = level[first: first + RUN]
            for i in range(len(run)):
                step = ("".join(run[:i]), "".join(run[i + 1:]))
                for path in paths[(first + i) * width: (first + i + 1) * width]:
                    path.append(step)
            above.append(node_digest(*run))
        level, width = above, width * RUN
    return level[0], paths


def in_order(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``place``, gapless numbers from 0 by ``order`` within each ``tree``, and ``n``, the tree's rows.

    Rows are cut into ranges of the whole order, so a tree of any size is numbered by many tasks.
    """
    dealt = staged(rows.repartitionByRange(tree, *order).withColumn("_part", F.spark_partition_id()), "ordered-rows")
    whole = Window.partitionBy(tree)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy(tree, "_part").agg(F.count("*").alias("_rows")).select(
        tree, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"), F.sum("_rows").over(whole).alias("n"))
    place = F.row_number().over(Window.partitionBy(tree, "_part").orderBy(*order))
    return (dealt.withColumn("_place", place).join(shifts, [tree, "_part"])
            .withColumn("place", F.col("_shift") + F.col("_place") - 1).drop("_part", "_place", "_shift"))


def _blocks(nodes: DataFrame, most: int):
    return nodes.withColumn("block", F.floor(F.col("place") / RUN ** most)).groupBy("tree", "block")


def _sorted(block: pa.Table, most: int) -> tuple[pa.Table, list[str], int]:
    block = block.sort_by("place")
    return block, block["digest"].to_pylist(), block_height(block["n"][0].as_py(), most)


def _top(block: pa.Table, most: int) -> pa.Table:
    """The node on top of a block."""
    first = block.slice(0, 1)
    digest, _ = grow(*_sorted(block, most)[1:])
    n = -(-first["n"][0].as_py() // RUN ** most)
    return pa.table({"tree": first["tree"], "place": first["block"], "n": [n], "digest": [digest]})


def _paths(block: pa.Table, above: pa.Table, most: int) -> pa.Table:
    """The paths of a block's nodes up to the root, given that of the block."""
    block, nodes, height = _sorted(block, most)
    upper = list(zip(above["left"][0].as_py(), above["right"][0].as_py(), strict=True))
    paths = [path + upper for path in grow(nodes, height)[1]]
    sides = [pa.array([[step[side] for step in path] for path in paths], STRINGS) for side in (0, 1)]
    return pa.table({"tree": block["tree"], "block": block["place"], "subroot": above["subroot"].to_pylist() * len(nodes),
                     "left": sides[0], "right": sides[1]})


def _versions(block: pa.Table, above: pa.Table, most: int) -> pa.Table:
    """Siblings of a block's leaves, and the ancestors that each leaf's version of the tree has."""
    block, nodes, height = _sorted(block, most)
    upper = list(zip(above["left"][0].as_py(), above["right"][0].as_py(), strict=True))
    siblings, ancestors = [], []
    for path, node in zip(grow(nodes, height)[1], block["version"].to_pylist(), strict=True):
        copies = []
        for left, right in path + upper:
            node = node_digest(left, node, right)
            copies.append(node)
        siblings.append([left + right for left, right in path + upper])
        ancestors.append(copies)
    return pa.table({"tree": block["tree"], "id": block["id"], "leaf": block["digest"], "version": block["version"],
                     "subroot": above["subroot"].to_pylist() * len(nodes), "siblings": pa.array(siblings, STRINGS), "ancestors": pa.array(ancestors, STRINGS)})


def levels(nodes: DataFrame, most: int) -> list[DataFrame]:
    """The nodes at the foot of each row of blocks, up to one node a tree."""
    found = [nodes]
    while (found[-1].agg(F.max("n")).first()[0] or 1) > 1:
        found.append(staged(_blocks(found[-1], most).applyInArrow(lambda block: _top(block, most), NODE), "tree-blocks"))
    return found


def _hung(nodes: DataFrame, paths: DataFrame, most: int) -> DataFrame:
    """The paths of ``nodes``, from those of their blocks."""
    return _blocks(nodes, most).cogroup(paths.groupBy("tree", "block")).applyInArrow(lambda block, above: _paths(block, above, most), PATH)


def _down(found: list[DataFrame], paths: DataFrame, most: int) -> DataFrame:
    """Paths of the lowest blocks, from those of the trees' tops."""
    for nodes in reversed(found[1:-1]):
        paths = staged(_hung(nodes, paths, most), "tree-paths")
    return paths


def dataset_manifest(rows: DataFrame, id_col: str, group_col: str, leaf_col: str, changed_col: str, most: int = 6) -> DataFrame:
    """The place of every row in the Merkle tree of all ``rows``, and its root after a change of that row alone.

    ``leaf_col`` holds the row's digest and ``changed_col`` that of its changed
    form, or null if it is unchanged. Rows of a group are ordered by ``id_col``
    and leaf, groups by name, nulls first. While several nodes are left, every
    three neighbours get the digest of their digests above them. A block has
    ``most`` levels, so a task holds the paths of 3 ** ``most`` leaves at a time.

    Returns ``id_col``, ``leaf``, ``version`` (the leaf after its change), ``subroot`` (the root of the group's tree),
    ``root``, ``siblings`` (from the leaf up, the digests beside each node on the
    way, joined) and ``ancestors``: the nodes on that way in the row's version of
    the tree, of which the last is its root. A data set of one row has no
    ancestors. Repeated rows are leaves of their own, other columns are ignored,
    and an empty table gives no rows.
    """
    kind = rows.schema[id_col].dataType.simpleString()
    # An empty name for rows without a group sorts before all others, which begin with a letter.
    tree = F.coalesce(F.concat(F.lit("g"), F.col(group_col).cast("string")), F.lit(""))
    leaves = staged(rows.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"),
                                F.coalesce(changed_col, leaf_col).alias("version")), "tree-leaves")
    leaves = staged(in_order(leaves, "tree", ["id", "digest", "version"]), "tree-places")
    found = levels(leaves, most)

    # The groups' roots are the leaves of one more tree.
    groups = found[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    groups = staged(in_order(groups, "tree", ["group"]), "group-places")
    upper = levels(groups, most)
    root = upper[-1].select("digest").first()
    nothing = F.array().cast("array<string>")
    start = upper[-1].select("tree", F.lit(0).cast("long").alias("block"), F.lit("").alias("subroot"), nothing.alias("left"), nothing.alias("right"))
    paths = _hung(groups, _down(upper, start, most), most)
    tops = groups.join(paths.withColumnRenamed("block", "place"), ["tree", "place"]).select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("digest").alias("subroot"), "left", "right")

    blocks = _down(found, staged(tops, "group-paths"), most)
    versions = _blocks(leaves, most).cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        lambda block, above: _versions(block, above, most), f"tree string, id {kind}, leaf string, version string, subroot string, siblings array<string>, ancestors array<string>")
    return versions.select(F.col("id").alias(id_col), "leaf", "version", "subroot", F.lit(root and root[0]).alias("root"), "siblings", "ancestors")
