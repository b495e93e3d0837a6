"""Groups of documents with nearly the same shingles, by a join of count-vector R-trees.

Every text becomes its set of distinct four-word shingles, held as hashes.
Equal sets are one from then on.  Two sets link when they have enough of
their union in common, which bounds by how many shingles they can differ.

The trees are spread over the cluster without losing a link: for each class
of sizes the range of hashes is cut into more segments than two linked sets
can differ in, so such sets agree in at least one whole segment.  Sets that
agree in a segment form a block; blocks are dealt to tasks, and each task
joins the R-tree of its sets' group counts with itself.  Pairs that survive
the tree's bound are compared shingle by shingle.

The tree is joined twice.  First every set gets one partner in each of its
blocks, which ties crowds of near copies together in proportion to their
number; then all remaining pairs between different groups are looked at.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.common import read_spread
from hirelake.llm.count_tree import group_counts, overlapping_pairs, stacked_counts
from hirelake.operators.components import connected_components
from hirelake.operators.sizing import broadcast_if_small
from hirelake.session import ship_package
from hirelake.sources.tables import stored

WIDTH = 4
PERCENT = 85
TOKEN_BYTES = 5
ROWS_PER_TASK = 100_000
KNOWN_WORDS = 500_000
SETS_TO_BROADCAST = 1_000_000
LARGEST_SET = 1 << 40
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    for odd in _ODD:
        values = (values ^ (values >> np.uint64(31))) * odd
    return values ^ (values >> np.uint64(32))


class _Words(dict):
    """Hashes of words seen so far; starts anew when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingle_hashes(text: str | None, known: dict, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's ``width``-word shingles.

    A-Z become lower case, words end at ASCII white space; fewer words than
    ``width`` are one shingle, no words (or null) none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    joined = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        joined = _mixed(joined + hashes[i:len(hashes) - width + 1 + i])
    return np.unique(joined)


def _pack(hashes: np.ndarray) -> bytes:
    """The leading bytes of each hash: enough to tell the shingles of two sets apart."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    """Packed shingles as ascending integers."""
    wide = np.zeros((len(packed) // TOKEN_BYTES, 8), dtype=np.uint8)
    wide[:, 8 - TOKEN_BYTES:] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, TOKEN_BYTES)
    return wide.reshape(-1).view(">u8").astype(np.uint64)


def shingle_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """``(key, n_shingles, set_key, tokens)`` of every row; equal sets have the same ``set_key``.

    ``set_key`` is a 64-bit hash of the set and null for empty sets.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("n_shingles bigint, set_key bigint, tokens binary")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _Words()
        for texts in batches:
            rows = []
            for hashes in (shingle_hashes(t, known, width) for t in texts):
                name = xxhash.xxh64_intdigest(hashes.tobytes()) - (1 << 63) if len(hashes) else None
                rows.append((len(hashes), name, _pack(hashes)))
            sizes, names, tokens = zip(*rows) if rows else ((), (), ())
            yield pd.DataFrame({"n_shingles": sizes, "set_key": pd.array(names, dtype="Int64"), "tokens": tokens})

    return docs.select(F.col(key).alias("key"), of_texts(F.col(text)).alias("set")).select("key", "set.*")


# ------------------------------------------------------------------- blocks

def size_classes(percent: int) -> list[int]:
    """The least size of every class; linked sets are in the same class or in neighbouring ones."""
    edges = [1]
    while edges[-1] < LARGEST_SET:
        edges.append(edges[-1] * 100 // percent + 1)
    return edges


def segment_hashes(tokens: np.ndarray, edges: list[int], percent: int) -> np.ndarray:
    """Hashes of a set's segments, of which every linked set has at least one too.

    The smaller of two linked sets has at most ``most`` tokens, so they
    differ in at most ``differ`` tokens, and as many segments.  A few more
    segments make sure that one they agree in is not empty; only sets with
    more empty segments than that name their empty ones.
    """
    own = bisect_right(edges, len(tokens)) - 1
    found = []
    for size_class in (own - 1, own):
        most = edges[size_class + 1] - 1 if size_class >= 0 else 0
        differ = most * (100 - percent) // percent
        if not differ:
            continue  # sets of this size link only if they are equal
        spare = 2 + differ // 32
        segments = differ + 1 + spare
        cuts = np.searchsorted(tokens, (np.arange(segments + 1, dtype=np.uint64) << np.uint64(8 * TOKEN_BYTES))
                               // np.uint64(segments))
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_mixed(tokens))])
        places = np.arange(segments, dtype=np.uint64) + (np.uint64(size_class) << np.uint64(40))
        hashes = _mixed(sums[cuts[1:]] - sums[cuts[:-1]] + _mixed(places))
        filled = cuts[1:] > cuts[:-1]
        found.append(hashes if (~filled).sum() > spare else hashes[filled])
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def _blocks(sets: DataFrame, percent: int) -> DataFrame:
    """``(block, set_key)``: the sets that agree in a segment, where there are several.

    Each task names the segments of a set once, however many copies it
    holds.  Segments with the same members are one block.
    """
    edges = size_classes(percent)

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            names, hashes = [], []
            for name, tokens in zip(batch["set_key"], batch["tokens"]):
                if name not in seen:
                    seen.add(name)
                    names.append(name)
                    hashes.append(segment_hashes(_unpack(tokens), edges, percent))
            if names:
                yield pd.DataFrame({"segment": np.concatenate(hashes).view(np.int64),
                                    "set_key": np.repeat(np.array(names, dtype=np.int64), [len(h) for h in hashes])})

    named = (sets.where("set_key is not null").select("set_key", "tokens")
             .mapInPandas(segments, "segment bigint, set_key bigint").repartition("segment"))
    shared = (named.groupBy("segment").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"),
                                           F.bit_xor(F.xxhash64("set_key")).alias("members"))
              .where("low < high").select("segment", F.xxhash64("low", "high", "members").alias("block")))
    return named.join(shared, "segment").select("block", "set_key").distinct()


def _cut_large(points: DataFrame) -> DataFrame:
    """Blocks of more than a task's rows as several: one for every pair of their slices."""
    large = (points.groupBy("block").count().where(F.col("count") > ROWS_PER_TASK)
             .select(F.col("block").alias("large"), F.ceil(F.col("count") / (ROWS_PER_TASK / 2)).alias("slices")))
    # Each large block stands for many rows, so there are few of them whatever the table holds.
    cut = points.join(F.broadcast(large), F.col("block") == F.col("large"), "left")
    own = F.pmod(F.xxhash64("set_key"), "slices")
    other = F.explode(F.when(F.col("slices") > 1, F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1))
                      .otherwise(F.array(F.lit(-1).cast("bigint"))))
    return (cut.withColumn("own", own).withColumn("other", other)
            .withColumn("block", F.when(F.col("other") < 0, F.col("block"))
                        .otherwise(F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other"))))
            .drop("large", "slices", "own", "other"))


# ------------------------------------------------------------------- pairs and links

def _tree_pairs(points: DataFrame, percent: int, one_each: bool) -> DataFrame:
    """Distinct pairs ``(a, b)`` of sets that survive the join of the trees.

    ``points`` has ``(block, set_key, n_shingles, counts, label)``.
    """
    tasks = points.count() // ROWS_PER_TASK + points.sparkSession.sparkContext.defaultParallelism

    def join(group: pd.DataFrame) -> pd.DataFrame:
        names = group["set_key"].to_numpy()
        counts = stacked_counts(group["counts"])
        found = [np.stack([np.minimum(names[i], names[j]), np.maximum(names[i], names[j])], axis=1)
                 for i, j in overlapping_pairs(group["block"].to_numpy(), group["n_shingles"].to_numpy(), counts,
                                               group["label"].to_numpy(), percent, one_each)]
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), dtype=np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (_cut_large(points).groupBy(F.pmod("block", F.lit(tasks)).alias("task"))
            .applyInPandas(join, "a bigint, b bigint").distinct())


def _linked(pairs: DataFrame, shapes: DataFrame, percent: int) -> DataFrame:
    """The pairs that have ``percent`` of their shingles in common, counted exactly."""
    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        def same(a: bytes, b: bytes) -> bool:
            both = (len(a) + len(b)) // TOKEN_BYTES
            shared = both - len(np.unique(np.concatenate([_unpack(a), _unpack(b)])))
            return 100 * shared >= percent * (both - shared)
        return pd.Series([same(a, b) for a, b in zip(left, right)], dtype=bool)

    left = shapes.select(F.col("set_key").alias("a"), F.col("tokens").alias("left"))
    right = shapes.select(F.col("set_key").alias("b"), F.col("tokens").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(alike("left", "right")).select("a", "b")


def set_groups(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``(set_key, group)`` of every set that links with another one, from the rows of :func:`shingle_sets`."""
    @F.pandas_udf("binary")
    def counts(tokens: pd.Series) -> pd.Series:
        return pd.Series([group_counts(_unpack(t)).tobytes() for t in tokens])

    blocks = stored(_blocks(sets, percent), "segment-blocks")
    # Most sets share no segment.  Where the keys of the others are few, all other sets are left out before the shuffle.
    several = broadcast_if_small(blocks.select("set_key").distinct(), SETS_TO_BROADCAST)
    shapes = stored(sets.join(several, "set_key", "left_semi").groupBy("set_key")
                    .agg(F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"))
                    .withColumn("counts", counts("tokens")), "shingle-sets")
    points = stored(blocks.join(shapes.drop("tokens"), "set_key"), "count-points")

    first = _tree_pairs(points.withColumn("label", F.col("set_key")), percent, one_each=True)
    groups = stored(connected_components(_linked(first, shapes, percent)), "first-groups")
    labelled = (points.join(groups, points.set_key == groups.node, "left")
                .select(points["*"], F.coalesce("component", "set_key").alias("label")))
    mixed = labelled.groupBy("block").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    rest = stored(labelled.join(mixed.select("block"), "block", "left_semi"), "mixed-blocks")
    links = stored(_linked(_tree_pairs(rest, percent, one_each=False), shapes, percent), "further-links")

    names = shapes.select("set_key").join(groups, F.col("set_key") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "set_key").alias("group"))
    if links.isEmpty():
        return names
    ends = links.join(names.select(F.col("set_key").alias("a"), F.col("group").alias("group_a")), "a").join(
        names.select(F.col("set_key").alias("b"), F.col("group").alias("group_b")), "b")
    joined = connected_components(ends.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    return names.join(joined, F.col("group") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "group").alias("group"))


def shingle_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH,
                   percent: int = PERCENT) -> DataFrame:
    """``(key, n_shingles, component_id)`` of every row, the last being the smallest key that links lead to.

    Two rows link when their distinct shingles have at least ``percent`` of
    their union in common.  Null and blank texts have no shingle and link
    with nothing; repeated rows link with each other.  Rows with a null key
    take part, but name a group only if all its keys are null.  Other
    columns of ``docs`` are not read.  An empty table gives an empty result.
    """
    sets = stored(shingle_sets(docs, key, text, width), "document-sets")
    groups = set_groups(sets, percent)
    members = sets.groupBy("set_key").agg(F.min("key").alias("smallest")).where("set_key is not null")
    named = (members.join(groups, "set_key", "left")
             .select("set_key", "smallest", F.coalesce("group", "set_key").alias("group")))
    smallest = named.groupBy("group").agg(F.min("smallest").alias("component_id"))
    names = named.join(smallest, "group").select("set_key", "component_id")
    return (sets.select("key", "n_shingles", "set_key").join(names, "set_key", "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id")))


def shingle_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles and group of near copies of every document."""
    return shingle_groups(read_spread(spark, folder, "documents"))
