"""Near copies by 64-bit SimHash, found with a self-join of the binary trie of fingerprints.

Every text gets one fingerprint.  The distinct fingerprints form a binary
trie, and the join walks pairs of its nodes together: a pair starts at the
root, moves to the children, adds one to its distance where the two paths
take different bits, and is dropped as soon as the distance exceeds the
limit.  Pairs of leaves that survive are exactly the linked fingerprints.

The top of the trie is cut into subtrees of bounded size, deeper where
fingerprints crowd together, and every surviving pair of subtrees is one
group of work.  A group returns a spanning forest of its links instead of
all of them, so a large cluster of near copies costs rows in proportion to
its fingerprints.

A linked pair can differ in the first bits, and would then lie in two
subtrees.  So the 64 bits are split into one block more than the limit
allows differences: every linked pair agrees on a whole block.  There is
one trie for each block, of fingerprints turned so that the block comes
first, and each finds the pairs that agree on its block.  They lie in one
subtree, unless it was cut below the block.  Each fingerprint is thus
needed about once for each block, however many subtrees there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.common import read_spread, row_id
from hirelake.operators.components import connected_components
from hirelake.session import ship_package
from hirelake.sources.tables import stored

BITS = 64
LEVELS_PER_SURVEY = 8
SUBTREE_MIN, SUBTREE_MAX = 2_000, 200_000
PAIRS_AT_ONCE = 1 << 18
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


# ------------------------------------------------------------------- fingerprints

def fingerprint(text: str | None, width: int = 3) -> int:
    """SimHash of a text's ``width``-word shingles, as an unsigned 64-bit integer.

    A-Z become lower case, words end at ASCII white space.  Repeated
    shingles count each time; fewer words than ``width`` are one shingle;
    a text without words (or null) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= width:
        hashes = np.array([xxhash.xxh64_intdigest(joined, 42)], dtype=np.uint64)
    else:
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[:-width].tolist()]
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, (ends[width - 1:] - 1).tolist())),
                             dtype=np.uint64, count=len(starts))
    ones = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 14):
        block = hashes[part:part + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3) -> DataFrame:
    """``(key, fingerprint)`` of every row; the fingerprint is a long with the same 64 bits."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("bigint")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, width) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select(F.col(key).alias("key"), of_texts(F.col(text)).alias("fingerprint"))


# ------------------------------------------------------------------- the top of the trie

@dataclass(frozen=True)
class Subtree:
    """All fingerprints that begin with ``depth`` given bits."""

    depth: int
    prefix: int

    @property
    def low(self) -> int:
        return self.prefix << (BITS - self.depth)


def _survey(distinct: DataFrame, roots: list[Subtree]) -> dict[Subtree, int]:
    """Sizes of the nodes up to ``LEVELS_PER_SURVEY`` levels below ``roots`` (a few hundred for each)."""
    depth = roots[0].depth
    below = min(depth + LEVELS_PER_SURVEY, BITS)
    rows = distinct
    if depth:
        wanted = [r.prefix - (1 << depth) if r.prefix >> 63 else r.prefix for r in roots]
        rows = rows.where(F.shiftrightunsigned("fingerprint", BITS - depth).isin(wanted))
    prefix = F.shiftrightunsigned("fingerprint", BITS - below) if below < BITS else F.col("fingerprint")
    sizes: dict[Subtree, int] = {}
    for prefix, n in rows.groupBy(prefix.alias("prefix")).count().collect():
        prefix %= 1 << 64
        for up in range(below - depth + 1):
            node = Subtree(below - up, prefix >> up)
            sizes[node] = sizes.get(node, 0) + n
    return sizes


def cut_trie(distinct: DataFrame, limit: int) -> list[Subtree]:
    """Disjoint subtrees of at most ``limit`` fingerprints that together hold all of them.

    Only sizes of crowded nodes come to the driver: a few hundred for every
    ``limit`` fingerprints at most.
    """
    done, open_nodes = [], [Subtree(0, 0)]
    while open_nodes:
        sizes = _survey(distinct, open_nodes)
        crowded, stack = [], [node for node in open_nodes if node in sizes]
        floor = open_nodes[0].depth + LEVELS_PER_SURVEY
        while stack:
            node = stack.pop()
            if sizes[node] <= limit or node.depth == BITS:
                done.append(node)
            elif node.depth == floor:
                crowded.append(node)
            else:
                stack += [c for bit in (0, 1) if (c := Subtree(node.depth + 1, 2 * node.prefix + bit)) in sizes]
        open_nodes = crowded
    return sorted(done, key=lambda node: node.low)


def turned(values: np.ndarray, by: int) -> np.ndarray:
    """Unsigned fingerprints with their first ``by`` bits moved to the end."""
    return (values << np.uint64(by)) | (values >> np.uint64(BITS - by))


def subtree_pairs(subtrees: list[Subtree], distance: int, shared: int = 0) -> list[tuple[int, int]]:
    """Pairs of subtrees whose known bits differ in ``distance`` places or fewer, each with itself too.

    The first ``shared`` bits must not differ.
    """
    first = ~(~np.uint64(0) >> np.uint64(shared))
    low = np.array([s.low for s in subtrees], dtype=np.uint64)
    depth = np.array([s.depth for s in subtrees])
    pairs = []
    for i, subtree in enumerate(subtrees):
        shared = np.minimum(depth[i:], subtree.depth)
        known = np.where(shared > 0, ~np.uint64(0) << (np.uint64(BITS) - np.maximum(shared, 1).astype(np.uint64)),
                         np.uint64(0))
        differing = (low[i:] ^ low[i]) & known
        near = np.flatnonzero((np.bitwise_count(differing) <= distance) & (differing & first == 0))
        pairs += [(i, i + int(j)) for j in near]
    return pairs


# ------------------------------------------------------------------- the join below it

def _middle(values: np.ndarray, low: np.ndarray, level: int) -> np.ndarray:
    """For nodes that begin at ``low`` on a level, where their right child begins."""
    shift = np.uint64(BITS - 1 - level)
    first_right = ((values[low] >> shift) | np.uint64(1)) << shift
    return np.searchsorted(values, first_right)


def trie_join(left: np.ndarray, right: np.ndarray, distance: int, itself: bool,
              shared: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all linked pairs between two sorted arrays of distinct fingerprints.

    Node pairs are taken from a stack in blocks, so memory stays bounded
    whatever the number of pairs.  ``itself``: both arrays are the same,
    and each pair is wanted once.  ``shared``: only pairs that agree on so
    many first bits are needed, others may be left out.
    """
    if not len(left) or not len(right):
        return
    root = [np.array([x]) for x in (0, len(left), 0, len(right), 0)]
    stack = [(0, root)]
    while stack:
        level, (a0, a1, b0, b1, bits) = stack.pop()
        small = (a1 - a0) * (b1 - b0) <= 16
        small |= level == BITS
        if small.any():
            yield from _leaf_pairs(left, right, a0[small], a1[small], b0[small], b1[small], distance, itself)
            a0, a1, b0, b1, bits = (x[~small] for x in (a0, a1, b0, b1, bits))
        if not len(a0):
            continue
        am = np.clip(_middle(left, a0, level), a0, a1)
        bm = np.clip(_middle(right, b0, level), b0, b1)
        same = (a0 == b0) if itself else np.zeros(len(a0), dtype=bool)
        parts, moves = [], [(a0, am, b0, bm, 0), (am, a1, bm, b1, 0)]
        if level >= shared:
            moves += [(a0, am, bm, b1, 1), (am, a1, b0, bm, 1)]
        for x0, x1, y0, y1, step in moves:
            keep = (x1 > x0) & (y1 > y0) & (bits + step <= distance)
            if x0 is am and y0 is b0:
                keep &= ~same
            parts.append([x[keep] for x in (x0, x1, y0, y1, bits + step)])
        merged = [np.concatenate(columns) for columns in zip(*parts)]
        for at in range(0, len(merged[0]), PAIRS_AT_ONCE):
            stack.append((level + 1, [x[at:at + PAIRS_AT_ONCE] for x in merged]))


def _leaf_pairs(left, right, a0, a1, b0, b1, distance, itself):
    """Compare the few fingerprints below each pair of nodes."""
    wide = b1 - b0
    count = (a1 - a0) * wide
    node = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(node)) - np.repeat(np.cumsum(count) - count, count)
    i, j = a0[node] + at // wide[node], b0[node] + at % wide[node]
    near = np.bitwise_count(left[i] ^ right[j]) <= distance
    if itself:
        near &= i < j
    if near.any():
        yield i[near], j[near]


def _forest(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` items, the smallest item that the links connect it with."""
    root = np.arange(n)
    for i, j in links:
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


@dataclass(frozen=True)
class Group:
    """A pair of subtrees to join: fingerprints turned by ``start`` bits that agree on their first ``shared`` bits.

    ``second_low`` is where the second subtree begins, None for a subtree with itself.
    """

    start: int
    shared: int
    second_low: int | None


def deal_fingerprints(distinct: DataFrame, distance: int) -> tuple[DataFrame, list[Group]]:
    """``(group, fingerprint)`` rows of turned fingerprints, and the groups by their number."""
    ship_package(distinct.sparkSession)
    limit = int(min(max(distinct.count() / 64, SUBTREE_MIN), SUBTREE_MAX))
    blocks = [BITS * n // (distance + 1) for n in range(distance + 2)]
    tries: list[tuple] = []
    groups: list[Group] = []
    for start, end in zip(blocks, blocks[1:]):
        first = F.shiftleft("fingerprint", start).bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - start))
        subtrees = cut_trie(distinct.select(first.alias("fingerprint")), limit)
        member = [[] for _ in subtrees]
        for i, j in subtree_pairs(subtrees, distance, end - start):
            for subtree in {i, j}:
                member[subtree].append(len(groups))
            groups.append(Group(start, end - start, None if i == j else subtrees[j].low))
        width = np.array([len(m) for m in member], dtype=np.int64)
        tries.append((start, np.array([s.low for s in subtrees], dtype=np.uint64), width, np.cumsum(width) - width,
                      np.array([g for m in member for g in m], dtype=np.int32)))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, lows, width, offset, flat in tries:
                values = turned(batch["fingerprint"].to_numpy().view(np.uint64), start)
                subtree = np.searchsorted(lows, values, side="right") - 1
                times = width[subtree]
                row = np.repeat(np.arange(len(values)), times)
                at = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
                yield pd.DataFrame({"group": flat[offset[subtree[row]] + at], "fingerprint": values[row].view(np.int64)})

    return distinct.mapInPandas(deal, "group int, fingerprint bigint"), groups


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``distance`` bits, directly or in steps.

    ``distinct`` holds each fingerprint once.
    """
    dealt, groups = deal_fingerprints(distinct, distance)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        group = groups[int(rows["group"].iloc[0])]
        values = np.sort(rows["fingerprint"].to_numpy().view(np.uint64))
        if group.second_low is None:
            links = trie_join(values, values, distance, True, group.shared)
        else:
            second = int(np.searchsorted(values, np.uint64(group.second_low)))
            links = ((a, b + second)
                     for a, b in trie_join(values[:second], values[second:], distance, False, group.shared))
        root = _forest(len(values), links)
        linked = np.flatnonzero(root != np.arange(len(values)))
        values = turned(values, BITS - group.start).view(np.int64)
        return pd.DataFrame({"a": values[linked], "b": values[root[linked]]})

    return dealt.groupBy("group").applyInPandas(join, "a bigint, b bigint")


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3,
                     distance: int = 2) -> DataFrame:
    """``(key, fingerprint, component_id)`` of every row, the last being its group's smallest key.

    Rows whose fingerprints differ in ``distance`` bits or fewer belong
    together, as do rows connected through others.  Equal fingerprints are
    joined as one, so copies cost nothing.  Rows with a null key take part,
    but never name a group unless all its keys are null.
    """
    prints = stored(fingerprints(docs, key, text, width), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("key")), "distinct-fingerprints")
    labels = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    grouped = (distinct.join(labels, distinct.fingerprint == labels.node, "left")
               .select("fingerprint", "key", F.coalesce("component", "fingerprint").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("key").alias("component_id"))
    names = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3,
                       distance: int = 2) -> DataFrame:
    """The rows of ``docs`` without near copies: the one with the smallest key stays of each group.

    Null keys come last.  Of rows with equal keys in a group one stays, and
    of repeats of a whole row one.  Columns and their names stay.
    """
    name = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), row_id(docs).alias("row"))
    groups = near_copy_groups(docs.select(name.alias("name"), F.col(text).alias("text")), "name", "text", width, distance)
    rows = stored(groups.select("name.row", (F.col("name") != F.col("component_id")).alias("copy")), "near-copies")
    repeated = stored(rows.where("not copy").groupBy("row").count().where("count > 1").select("row"), "repeated-rows")
    kept = (docs.select(F.struct("*").alias("document"), row_id(docs).alias("row"))
            .join(rows.where("copy").select("row").distinct(), "row", "left_anti"))
    if not repeated.isEmpty():
        once = kept.join(repeated, "row", "left_semi").dropDuplicates(["row"])
        kept = kept.join(repeated, "row", "left_anti").unionByName(once)
    return kept.select("document.*")


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copy_groups(read_spread(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
