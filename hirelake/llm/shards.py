"""Shards of nearly equal size that never split a group of equal texts.

The groups are put in the order of their text's hash and summed in hash
slices.  A slice that alone exceeds an equal share gets a shard of its own
(no cut can make it smaller); the other slices, in order, are divided into
contiguous runs.  A binary search finds the smallest shard capacity with
which a greedy pass needs no more than the shards that are left, and the
same greedy pass then sets the cuts.  The number of slices per shard is
fixed, so the array that the search walks is bounded whatever the corpus
holds, and a shard misses the best possible size by less than one slice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.common import read, text_or_empty
from hirelake.sources.tables import stored

SLICES_PER_SHARD = 4096
SLOT_BUCKETS = 256


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one byte for the separator after it (null text: 1)."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


@dataclass(frozen=True)
class Cuts:
    """Where each shard begins: slices with their own shard, then the first slice of every run."""

    slices: int
    alone: list[int]
    starts: list[int]

    def shard_of(self, text: Column) -> Column:
        """The shard of a text, an expression over literals: placing rows needs no shuffle."""
        return self.shard_of_slice(slice_of(text, self.slices))

    def shard_of_slice(self, piece: Column) -> Column:
        """The shard of a hash slice."""
        own = F.array_position(F.array(*map(F.lit, self.alone)).cast("array<bigint>"), piece)
        runs = F.array(*map(F.lit, self.starts)).cast("array<bigint>")
        run = F.size(F.filter(runs, lambda s: s <= piece)) - 1
        return (F.when(own > 0, own - 1)
                .otherwise(F.lit(len(self.alone)) + F.greatest(run, F.lit(0)))).cast("int")


def slice_of(text: Column, slices: int) -> Column:
    """The hash slice of a text; equal texts share one."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(slices).cast("long"))


def _long(value) -> Column:
    return F.lit(value).cast("long")


def _greedy(runs: Column, capacity: Column) -> Column:
    """Cut ``runs`` before each slice that would exceed ``capacity``: the first slice of every run."""
    def step(state, piece):
        full = state.filled + piece.bytes > capacity
        return F.struct(
            F.when(full, F.concat(state.starts, F.array(piece.piece))).otherwise(state.starts).alias("starts"),
            F.when(full, piece.bytes).otherwise(state.filled + piece.bytes).alias("filled"))

    first = F.struct(F.array(_long(0)).alias("starts"), _long(0).alias("filled"))
    return F.aggregate(runs, first, step).starts


def _runs_needed(runs: Column, capacity: Column) -> Column:
    """How many runs the greedy pass makes under ``capacity``."""
    def step(state, piece):
        full = state.filled + piece.bytes > capacity
        return F.struct(F.when(full, state.n + 1).otherwise(state.n).alias("n"),
                        F.when(full, piece.bytes).otherwise(state.filled + piece.bytes).alias("filled"))

    return F.aggregate(runs, F.struct(_long(1).alias("n"), _long(0).alias("filled")), step).n


def find_cuts(sizes: DataFrame, shards: int) -> Cuts:
    """The cuts for texts given as ``(piece, size)`` rows of their hash slices.

    An empty table gives cuts that put every text in shard 0.
    """
    slices = SLICES_PER_SHARD * shards
    row = (sizes.groupBy("piece").agg(F.sum("size").alias("bytes"))
           .agg(F.sort_array(F.collect_list(F.struct("bytes", "piece")), asc=False).alias("pieces"),
                F.coalesce(F.sum("bytes"), _long(0)).alias("total")))

    def peel(state, piece):
        large = (state.k < shards - 1) & (piece.bytes * (_long(shards) - state.k) > state.rest)
        return F.struct(F.when(large, state.k + 1).otherwise(state.k).alias("k"),
                        F.when(large, state.rest - piece.bytes).otherwise(state.rest).alias("rest"))

    row = row.withColumn("peeled", F.aggregate(
        "pieces", F.struct(_long(0).alias("k"), F.col("total").alias("rest")), peel))
    k = F.col("peeled.k").cast("int")
    row = row.select(
        F.transform(F.slice("pieces", F.lit(1), k), lambda p: p.piece).alias("alone"),
        F.array_sort(F.transform(F.slice("pieces", k + 1, F.size("pieces") + 1),
                                 lambda p: F.struct(p.piece.alias("piece"), p.bytes.alias("bytes")))).alias("runs"),
        (_long(shards) - F.col("peeled.k")).alias("left"), F.col("peeled.rest").alias("rest"))
    largest = F.coalesce(F.array_max(F.transform("runs", lambda p: p.bytes)), _long(0))
    row = row.select("alone", "runs", "left", F.greatest(largest, F.ceil(F.col("rest") / F.col("left"))).alias("low"),
                     (F.ceil(F.col("rest") / F.col("left")) + largest).alias("high"))

    def halve(state, _):
        middle = F.floor((state.low + state.high) / 2)
        fits = _runs_needed(F.col("runs"), middle) <= F.col("left")
        return (F.when(state.low >= state.high, state)
                .when(fits, F.struct(state.low.alias("low"), middle.alias("high")))
                .otherwise(F.struct((middle + 1).alias("low"), state.high.alias("high"))))

    row = row.withColumn("capacity", F.aggregate(
        F.sequence(F.lit(1), F.lit(62)), F.struct("low", "high"), halve).high)
    found = row.select("alone", _greedy(F.col("runs"), F.col("capacity")).alias("starts")).first()
    return Cuts(slices, list(found.alone), list(found.starts))


def assign_shards(docs: DataFrame, shards: int, text: str = "text", column: str = "shard") -> DataFrame:
    """Every row with its shard, 0 to ``shards - 1``, by nearly equal bytes of text.

    Rows with equal texts share a shard; null counts as the empty text.
    Rows, repeats and other columns stay as they are; an existing column
    of the result's name is replaced.
    """
    sizes = docs.select(slice_of(F.col(text), SLICES_PER_SHARD * shards).alias("piece"),
                        text_size(F.col(text)).alias("size"))
    return docs.withColumn(column, find_cuts(sizes, shards).shard_of(F.col(text)))


def number_slots(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows of ``(key, shard, ...)`` with a gapless ``slot`` from 0 within each shard.

    Each shard is dealt into buckets by the key's hash; the rows are
    numbered within their bucket and moved on by the counts of the buckets
    before it, so no task sorts a whole shard.  Null and repeated keys get
    slots of their own.
    """
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(SLOT_BUCKETS)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
               .select("shard", "bucket", F.coalesce(F.sum("n").over(before), _long(0)).alias("offset")))
    inside = Window.partitionBy("shard", "bucket").orderBy(key)
    numbered = rows.withColumn("position", F.row_number().over(inside) - 1)
    # At most SLOT_BUCKETS rows per shard, so the table of offsets is small by construction.
    return (numbered.join(F.broadcast(offsets), ["shard", "bucket"])
            .withColumn("slot", F.col("offset") + F.col("position")).drop("bucket", "position", "offset"))


def document_shards_job(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, balanced by bytes, with its size and text checksum."""
    text = F.col("text")
    facts = stored(read(spark, folder, "documents").select(
        "doc_id", text_size(text).alias("size"), F.crc32(F.encode(text_or_empty(), "UTF-8")).alias("text_crc32"),
        slice_of(text, SLICES_PER_SHARD * shards).alias("piece")), "shard-facts")
    cuts = find_cuts(facts, shards)
    placed = facts.withColumn("shard", cuts.shard_of_slice(F.col("piece")))
    return number_slots(placed).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                                       "slot", F.lit(None).cast("int").alias("grown_shard"))
