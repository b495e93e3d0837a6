"""Mix sources to target weights, with exact quotas for every output shard.

Each source is dealt into blocks of documents by hash.  Its target says how
many whole passes over its blocks the mix takes, and how many blocks of one
further pass.  A splitting tree then divides the shards in halves again and
again, and draws from the multivariate hypergeometric distribution how many
of each source's blocks go to the left half: every shard gets a random mix,
yet all quotas are met exactly.  The shards take their blocks in turn from
each source's shuffled list, so no block is drawn twice in a pass, and
documents are shuffled within their shard only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.common import read, row_id, word_count
from hirelake.operators.sizing import broadcast_if_small
from hirelake.session import ship_package
from hirelake.sources.tables import stored

BLOCKS_AT_LEAST = 256
DOCUMENTS_PER_BLOCK = 16_384
ROWS_PER_SMALL_BLOCK = 4
SOURCES_TO_BROADCAST = 100_000
DRAWS = "source_key string, block bigint, pass int, mix_shard int, whole boolean, room bigint"


def source_key(source: Column) -> Column:
    """A source as a non-null key, distinct from every other source's, null included."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """What to take of each source: ``share`` of the total by weight, at most ``most`` times its size.

    What a full source cannot take goes to the others by weight, until none
    is above its limit; it stays untaken only when all are full.
    """
    taken, rest, free = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while free:
        unit = rest / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            taken[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        rest -= sum(taken[i] for i in full)
        free -= full
    return taken


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Divide each source's number of blocks among the shards: a row per shard, columns as ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    total = int(quotas.sum())
    drawn = rng.multivariate_hypergeometric(quotas, total * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def _fit(sizes: Sequence[int], room: int) -> tuple[list[bool], int]:
    """Which items, tried in turn, fit into the room that is left; and the room after them."""
    fits = []
    for size in sizes:
        fits.append(size <= room)
        room -= size if fits[-1] else 0
    return fits, room


def _fill(group: pd.DataFrame) -> pd.DataFrame:
    """From a block that does not fit as a whole, the documents that do, largest first."""
    group = group.sort_values(["size", "order"], ascending=[False, True])
    return group[_fit(group["size"].tolist(), int(group["room"].iloc[0]))[0]]


@dataclass(frozen=True)
class Mix:
    """Sizes and targets by source, and which blocks each shard takes in which pass."""

    sources: pd.DataFrame
    draws: pd.DataFrame


def plan_mix(blocks: pd.DataFrame, weights: Sequence[float], share: float, most: float, shards: int,
             seed: int) -> Mix:
    """Plan from ``(source_key, block, words)`` rows, one for each block."""
    rng = np.random.default_rng(seed)
    names = sorted(blocks["source_key"].unique(), key=lambda s: (s == "", s))
    by_source = {name: group.sort_values("block") for name, group in blocks.groupby("source_key")}
    sizes = [int(by_source[name]["words"].sum()) for name in names]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(names))], share, most)
    lists = []
    for name, size, target in zip(names, sizes, wanted):
        order = by_source[name].iloc[rng.permutation(len(by_source[name]))]
        passes = int(target // size) if size else 0
        room = room_left = round(target - passes * size)
        whole = [order.assign(**{"pass": i, "whole": True, "room": 0}) for i in range(passes)]
        fits, room = _fit(order["words"].tolist(), room)
        last = order.assign(**{"pass": passes, "whole": fits, "room": room})
        left = np.flatnonzero(~np.array(fits, dtype=bool))[:1]
        last = last[[fit or i in left for i, fit in enumerate(fits)]]
        taken = pd.concat([*whole, last] if room_left or not passes else whole)
        lists.append(taken.iloc[rng.permutation(len(taken))])
    if not names:
        return Mix(pd.DataFrame({"source_key": [], "source_size": [], "target": []}), pd.DataFrame())
    quotas = split_quotas(np.array([len(x) for x in lists]), shards, rng)
    for column, taken in zip(quotas.T, lists):
        taken["mix_shard"] = np.repeat(np.arange(shards), column)
    return Mix(pd.DataFrame({"source_key": names, "source_size": sizes, "target": wanted}), pd.concat(lists))


def mix(docs: DataFrame, size: Column, source: str = "source", weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
        most: float = 2, shards: int = 8, seed: int = 7) -> tuple[DataFrame, pd.DataFrame]:
    """The mix as ``(mix_row, mix_pass, mix_shard, mix_order)`` rows, and each source's size and target.

    A row appears once for every pass that takes it, named by
    a hash of its columns; repeats of a whole row are taken together, so each of
    them appears as often as the row would alone.  ``weights`` repeat over
    the sources in code point order, null last.  Every run over the same
    rows agrees.  An empty table gives an empty mix.
    """
    spark = docs.sparkSession
    ship_package(spark)
    facts = stored(docs.select(row_id(docs).alias("mix_row"), source_key(F.col(source)).alias("source_key"), size.alias("size"))
                   .groupBy("mix_row", "source_key").agg(F.sum("size").alias("size")), "mix-facts")
    # A source has blocks in proportion to its rows, so small sources bring few rows to the driver.
    rows = F.col("rows")
    blocks = F.greatest(F.least(F.ceil(rows / ROWS_PER_SMALL_BLOCK), F.lit(BLOCKS_AT_LEAST)), F.ceil(rows / DOCUMENTS_PER_BLOCK))
    counts = stored(facts.groupBy("source_key").agg(F.count(F.lit(1)).alias("rows")).select("source_key", blocks.alias("blocks")),
                    "mix-blocks")
    facts = (facts.join(broadcast_if_small(counts, SOURCES_TO_BROADCAST), "source_key")
             .withColumn("order", F.xxhash64("mix_row", F.lit(seed)))
             .withColumn("block", F.pmod("order", "blocks")).drop("blocks"))
    plan = plan_mix(facts.groupBy("source_key", "block").agg(F.sum("size").alias("words")).toPandas(),
                    weights, share, most, shards, seed)
    if not len(plan.draws):
        return spark.createDataFrame([], "mix_row bigint, mix_pass int, mix_shard int, mix_order bigint"), plan.sources
    draws = spark.createDataFrame(plan.draws[["source_key", "block", "pass", "mix_shard", "whole", "room"]], DRAWS)
    drawn = facts.join(draws, ["source_key", "block"])
    fitted = drawn.where("not whole").groupBy("source_key").applyInPandas(_fill, drawn.schema)
    return (drawn.where("whole").unionByName(fitted)
            .select("mix_row", F.col("pass").alias("mix_pass"), "mix_shard",
                    F.xxhash64("mix_row", "pass", F.lit(seed + 1)).alias("mix_order"))), plan.sources


def mixed_documents(docs: DataFrame, size: Column, **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: repeated, left out, and shuffled within their shard.

    The columns stay those of ``docs``, whatever their names; each shard is
    one or more consecutive partitions.
    """
    taken = stored(mix(docs, size, **options)[0], "mix")
    rows = docs.select(F.struct("*").alias("document"), row_id(docs).alias("mix_row"))
    return (rows.join(taken, "mix_row").repartitionByRange("mix_shard", "mix_order")
            .sortWithinPartitions("mix_shard", "mix_order").select("document.*"))


def mixed_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    docs = read(spark, folder, "documents")
    taken, sources = mix(docs, word_count(F.col("text")))
    times = taken.groupBy("mix_row").agg(F.count(F.lit(1)).alias("times"))
    facts = docs.select("doc_id", word_count(F.col("text")).alias("size"), source_key(F.col("source")).alias("source_key"),
                        row_id(docs).alias("mix_row"))
    sources = spark.createDataFrame(sources, "source_key string, source_size bigint, target double")
    return (facts.join(sources, "source_key").join(times, "mix_row", "left")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.coalesce("times", F.lit(0))).alias("taken")))
