"""A Merkle manifest of a table: one root over all rows, and a proof for each of them.

Every row is hashed to a leaf.  The leaves of a group (here: a language)
stand in the order of their keys, every ``RUN`` neighbours are hashed to
one node, and so on until one node is left, the group's root.  The roots
of all groups form the top tree in the same way.

The tree is cut into superblocks of 8 ** ``HEIGHT`` consecutive nodes.  A first
pass reduces each superblock to its top node; these nodes, far fewer, are
the leaves of the same problem, and solving it gives every superblock the
path from its top node to the root.  Then the leaves of a superblock and
that path meet in one task, which builds the nodes in between, joins both
parts of each leaf's proof and folds them to the root.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.common import read
from hirelake.session import ship_package
from hirelake.sources.tables import stored

RUN = 8
HEIGHT = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A level of a path: the digests left of the own node in its run, and those right of it, each as one text.
PATH = "array<struct<before:string,after:string>>"


def digest(parts: str) -> str:
    """Lower-case hex SHA-256 of hex digests written one after the other."""
    return sha256(parts.encode("ascii")).hexdigest()


def row_digest(*columns: Column) -> Column:
    """Leaf of a row: SHA-256 over its fields, each with its length in UTF-8 bytes; null differs from empty."""
    def field(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)).cast("binary"), 256)


def _levels(nodes: Sequence[str], height: int | None) -> Iterator[list[str]]:
    """A superblock's nodes level by level, its top node last.

    ``height``: how many levels lie above the lowest one, where the tree
    has further superblocks; even single nodes are hashed that often.
    Without it the superblock is the whole tree, which ends at its first
    single node.
    """
    nodes = list(nodes)
    while True:
        yield nodes
        if len(nodes) == 1 if height is None else not height:
            return
        nodes = [digest("".join(nodes[i:i + RUN])) for i in range(0, len(nodes), RUN)]
        height = None if height is None else height - 1


def _paths(levels: list[list[str]]) -> Iterator[list[tuple[str, str]]]:
    """For every node of the lowest level, its siblings on each level below the top one."""
    for at in range(len(levels[0])):
        path = []
        for nodes in levels[:-1]:
            first = at - at % RUN
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + RUN])))
            at //= RUN
        yield path


def fold(leaf: str, path: Sequence[tuple[str, str]]) -> str:
    """The root that a leaf and its siblings lead to."""
    for before, after in path:
        leaf = digest(before + leaf + after)
    return leaf


def _superblock(nodes: pd.DataFrame, height: int) -> tuple[pd.DataFrame, list[list[str]]]:
    """A superblock's nodes in order, and all levels above them."""
    nodes = nodes.sort_values("place")
    return nodes, list(_levels(nodes["node"], None if nodes["of"].iloc[0] <= RUN ** height else height))


def _with_block(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / RUN ** height))


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top node of every superblock, with its place among those of its tree."""
    def top(group: pd.DataFrame) -> pd.DataFrame:
        first = group.iloc[0]
        return pd.DataFrame({"tree": [first["tree"]], "place": [first["block"]], "of": [-(-first["of"] // RUN ** height)],
                             "node": [_superblock(group, height)[1][-1][0]]})

    tops = (_with_block(nodes, height).select("tree", "block", "place", "of", "node").groupBy("tree", "block")
            .applyInPandas(top, "tree string, place bigint, of bigint, node string"))
    return stored(tops, "manifest-tops")


def _tail(outer: pd.DataFrame) -> list[tuple[str, str]]:
    """The part of a path that a whole superblock shares."""
    return [(step["before"], step["after"]) for step in outer["outer"].iloc[0]]


def _node_paths(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """``(tree, block, outer, subroot, root)``: the path of every node to the root; ``block`` is its place.

    ``outer`` has the same for the superblocks of these nodes.
    """
    def extend(keys: tuple, group: pd.DataFrame, rest: pd.DataFrame) -> pd.DataFrame:
        group, levels = _superblock(group, height)
        tail = _tail(rest)
        paths = [[{"before": b, "after": a} for b, a in path + tail] for path in _paths(levels)]
        return pd.DataFrame({"tree": keys[0], "block": group["place"].to_numpy(), "outer": paths,
                             "subroot": rest["subroot"].iloc[0], "root": rest["root"].iloc[0]})

    return (_with_block(nodes, height).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block"))
            .applyInPandas(extend, f"tree string, block bigint, outer {PATH}, subroot string, root string"))


def _outer(tops: DataFrame, above: DataFrame | None, height: int) -> DataFrame:
    """The path from each superblock's top node to the root, as :func:`_node_paths` gives it.

    ``above`` has the path ``(tree, outer, root)`` from each tree's own
    root on; without it the trees' roots are the end.
    """
    if not tops.where("of > 1").isEmpty():
        return _node_paths(tops, _outer(_tops(tops, height), above, height), height)
    ends = tops.select("tree", F.col("place").alias("block"), F.col("node").alias("subroot"))
    if above is None:
        return ends.select("tree", "block", F.array().cast(PATH).alias("outer"), "subroot", F.col("subroot").alias("root"))
    return ends.join(above, "tree").select("tree", "block", "outer", "subroot", "root")


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with their gapless ``place`` in their ``tree``, and ``of``, the tree's number of rows.

    The rows are sorted over the cluster and written with a running number;
    only the numbers' ranges per tree and sorted part are summed up.
    """
    tie = F.monotonically_increasing_id()
    numbered = stored(rows.withColumn("tie", tie).repartitionByRange("tree", *order, "tie")
                      .sortWithinPartitions("tree", *order, "tie").withColumn("number", tie).drop("tie"), "manifest-order")
    numbered = numbered.withColumn("part", F.shiftright("number", 33))
    parts = numbered.groupBy("tree", "part").agg(F.min("number").alias("start"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "part", "start", F.sum("n").over(tree).alias("of"),
                         (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"))
    return (numbered.join(parts, ["tree", "part"])
            .withColumn("place", F.col("number") - F.col("start") + F.col("before")).drop("number", "part", "start", "before"))


def manifest(leaves: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Rows ``(tree, key, leaf, now)`` with their group's root, the root, their proof and what it says.

    ``now`` is the leaf as the row stands today.  The result has ``subroot``
    and ``root`` over all ``leaf``, ``proof_sha256`` over the leaf's
    siblings on all levels, ``folded_root`` from ``now`` and these
    siblings, and ``verified``: whether that is the root.  Trees are ordered
    by name.  Equal keys are ordered by their leaves; null keys come first.
    An empty table gives an empty result.  A superblock has ``height``
    levels.
    """
    ship_package(leaves.sparkSession)
    nodes = _placed(leaves.withColumnRenamed("leaf", "node"), "key", "node")
    tops = roots = _tops(nodes, height)
    while not roots.where("of > 1").isEmpty():
        roots = _tops(roots, height)
    top_tree = _placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), "name")
    paths = _node_paths(top_tree, _outer(_tops(top_tree, height), None, height), height)
    above = top_tree.join(paths, F.col("place") == F.col("block")).select(F.col("name").alias("tree"), "outer", "root")

    def prove(group: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        group, levels = _superblock(group, height)
        tail, proofs, folded = _tail(outer), [], []
        for now, path in zip(group["now"], _paths(levels)):
            path += tail
            proofs.append(digest("".join(before + after for before, after in path)))
            folded.append(fold(now, path))
        return pd.DataFrame({"key": group["key"], "leaf": group["node"], "subroot": outer["subroot"].iloc[0],
                             "root": outer["root"].iloc[0], "proof_sha256": proofs, "folded_root": folded})

    # Keys travel as text, which keeps null and large integers as they are.
    nodes = _with_block(nodes, height).withColumn("key", F.col("key").cast("string"))
    return (nodes.groupBy("tree", "block").cogroup(_outer(tops, above, height).groupBy("tree", "block"))
            .applyInPandas(prove, "key string, leaf string, subroot string, root string, proof_sha256 string, "
                                  "folded_root string")
            .withColumn("key", F.col("key").cast(leaves.schema["key"].dataType))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def tampered_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents by language, checked after a third of them lost their capitals."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    docs = read(spark, folder, "documents")
    chosen = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 0
    text = F.when(chosen, F.translate("text", upper, lower)).otherwise(F.col("text"))
    others = [F.col(name) for name in FIELDS[:-1]]
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").alias("key"),
                         row_digest(*others, F.col("text")).alias("leaf"), row_digest(*others, text).alias("now"))
    return manifest(leaves).withColumnRenamed("key", "doc_id")
