"""Near-duplicate texts, found through their rarest shingles.

A text's shingles are its 3-word sequences of lower-cased words, hashed
to 64 bits in an Arrow-batched pandas UDF.  Texts with identical shingle
sets are collapsed first.  Two sets of similarity ``threshold`` or more
cannot differ in all of their rarest shingles: in any common order, the
first ``size - ceil(threshold * size) + 1`` shingles of one share a member
with those of the other.  Taken from the rarest on, these few are seldom
shared by chance or by a common template, so joining on them gives every
pair and few others; each is then measured exactly.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from hirelake.session import ship_package
from hirelake.sources.tables import stored

_WORD_BREAK = re.compile(r"[\s\x1c-\x1f]+")


def shingle_set(text: str | None, width: int = 3) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word sequences of lower-cased text."""
    if not text:
        return np.empty(0, dtype=np.int64)
    words = [w for w in _WORD_BREAK.split(text.lower()) if w]
    if len(words) < width:
        return np.empty(0, dtype=np.int64)
    grams = {" ".join(words[i:i + width]) for i in range(len(words) - width + 1)}
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(g.encode("utf-8")) for g in grams),
                                 dtype=np.uint64, count=len(grams)).view(np.int64))


def _shingle_sets(texts: pd.Series) -> pd.Series:
    return pd.Series([shingle_set(text) for text in texts])


def shingle_sets(text: Column) -> Column:
    """The sorted shingle-hash set of a text."""
    return pandas_udf(_shingle_sets, "array<bigint>")(text)


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard index of two arrays of distinct values."""
    return F.size(F.array_intersect(a, b)).cast("double") / F.size(F.array_union(a, b))


def rarest_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """``(set_id, size, shingle)``: those of each set's rarest shingles that another set could share.

    ``sets`` holds each set ``sh`` once, under its ``set_id``.
    """
    members = sets.select("set_id", F.size("sh").alias("size"), F.explode("sh").alias("shingle"))
    shared = members.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    # Shingles of a single set are the rarest of all; they only use up places.
    own = F.col("size") - F.size("by_rarity")
    first = F.col("size") - F.ceil(F.col("size") * threshold - 1e-9) + 1
    return (members.join(shared, "shingle").groupBy("set_id", "size")
            .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("by_rarity"))
            .select("set_id", "size", F.explode(F.slice("by_rarity", 1, F.greatest(first - own, F.lit(0)).cast("int"))).alias("rare"))
            .select("set_id", "size", "rare.shingle"))


def near_duplicates(docs: DataFrame, key: str, text: str, threshold: float = 0.9) -> DataFrame:
    """Pairs ``key_a < key_b`` whose texts have shingle Jaccard similarity >= ``threshold``.

    Texts with fewer than three words have no shingles and pair with nothing.
    """
    ship_package(docs.sparkSession)
    # Written once: every step below would otherwise cut the texts into shingles again.
    sets = stored(docs.select(F.col(key).alias("key"), shingle_sets(F.col(text)).alias("sh"))
                  .where(F.size("sh") > 0)
                  .withColumn("set_id", F.xxhash64("sh")), "shingle-sets")
    reps = sets.groupBy("set_id").agg(F.first("sh").alias("sh"))
    rare = stored(rarest_shingles(reps, threshold), "rare-shingles")
    a, b = rare.alias("a"), rare.alias("b")
    candidates = (a.join(b, F.col("a.shingle") == F.col("b.shingle"))
                  .where(F.col("a.set_id") < F.col("b.set_id"))
                  .where(F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * threshold - 1e-9)
                  .select(F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b"))
                  .distinct())
    ra, rb = reps.alias("ra"), reps.alias("rb")
    similar = (candidates.join(ra, F.col("set_a") == F.col("ra.set_id"))
               .join(rb, F.col("set_b") == F.col("rb.set_id"))
               .select("set_a", "set_b", jaccard(F.col("ra.sh"), F.col("rb.sh")).alias("similarity"))
               .where(F.col("similarity") >= threshold))
    members = sets.select("key", "set_id")
    ka = members.select(F.col("key").alias("k1"), F.col("set_id").alias("s1"))
    kb = members.select(F.col("key").alias("k2"), F.col("set_id").alias("s2"))
    across = (similar.join(ka, F.col("set_a") == F.col("s1")).join(kb, F.col("set_b") == F.col("s2"))
              .select("k1", "k2", "similarity"))
    same = (ka.join(kb, F.col("s1") == F.col("s2")).where(F.col("k1") < F.col("k2"))
            .select("k1", "k2", F.lit(1.0).alias("similarity")))
    return (across.unionByName(same)
            .select(F.least("k1", "k2").alias(f"{key}_a"), F.greatest("k1", "k2").alias(f"{key}_b"), "similarity")
            .where(F.col(f"{key}_a") != F.col(f"{key}_b"))
            .distinct())
