"""Find benchmark items inside documents, also slightly changed ones.

A document is compared with an item through windows of the item's length
in words; a document shorter than the item is one window.  Windows and
items get a 64-bit SimHash of their words, in which a word counts less the
nearer it stands to an end: one changed word, or a few cut off at an end,
turn two or three bits, while unrelated texts differ in about thirty.

The fingerprint is cut into ``AGREEING`` blocks more than the number of
bits that may differ, so two fingerprints within that radius agree in at
least ``AGREEING`` whole blocks.  The index holds every item under each
choice of that many blocks, finds all fingerprints within the radius, and
leaves out nearly all others.  Each pair found is then measured exactly:
five-word shingles in common over shingles in all, each weighted by how
often it occurs.

Only windows that can reach the similarity are fingerprinted.  Such a
window shares a run of consecutive shingles with the item, long enough to
cover one of the document's own steps of five words (of one word, where an
item is shorter than ``SHORT_ITEM``), so looking up one shingle per step
finds its place.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.common import SPACE, read
from hirelake.sources.tables import stored

WIDTH = 5
SHORT_ITEM = 10
RADIUS = 11
AGREEING = 2
# A document shorter than the item may lack a fifth of its shingles, at one end, which turns a few bits more.
SHORTER_RADIUS = 15
PLACES_TO_BROADCAST = 500_000

_SHINGLES = (f"transform(sequence(1, size(words) - {WIDTH - 1}), "
             f"i -> xxhash64(array_join(slice(words, i, {WIDTH}), ' ')))")
# Weights rise from 1 at both ends to a third of the length.
_WEIGHTED = (f"transform(words, (word, i) -> struct(xxhash64(word) AS hash, CAST(least(i + 1, size(words) - i, "
             f"greatest({WIDTH}, size(words) DIV 3)) AS bigint) AS weight))")
# A bit is set where the words that have it hold more than half of the weight.
_FINGERPRINT = ("aggregate(sequence(0, 63), 0L, (f, b) -> f | if(2 * aggregate(weighted, 0L, "
                "(n, w) -> n + (shiftright(w.hash, b) & 1L) * w.weight) > "
                "aggregate(weighted, 0L, (n, w) -> n + w.weight), shiftleft(1L, b), 0L))")


def _plain(text: Column) -> Column:
    """Lower-case words with one space between them."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), SPACE, " "))


def _masks(radius: int) -> list[int]:
    """The bits of every choice of ``AGREEING`` blocks, as signed 64-bit integers."""
    blocks = radius + AGREEING
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(bits, AGREEING)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def fingerprinted(rows: DataFrame) -> DataFrame:
    """Add shingle hashes and the fingerprint ``print`` to rows with ``words``."""
    return (rows.withColumn("shingles", F.expr(_SHINGLES)).withColumn("weighted", F.expr(_WEIGHTED))
            .withColumn("print", F.expr(_FINGERPRINT)).drop("weighted"))


def near_prints(windows: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """Pairs ``(window, item)`` of one length whose fingerprints differ in ``radius`` bits or fewer.

    Windows that a shorter document fills may differ in a few more; those
    beyond the radius are found where enough of their blocks agree.
    """
    keys = F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(mask).cast("long")) for mask in _masks(radius)]))
    index = items.select("item", "n", F.col("print").alias("item_print"), keys.alias("choice", "bits"))
    limit = F.when(F.col("n_words") < F.col("n"), max(radius, SHORTER_RADIUS)).otherwise(radius)
    return (windows.select("window", "n", "n_words", "print", keys.alias("choice", "bits"))
            .join(index, ["n", "choice", "bits"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= limit)
            .select("window", "item").distinct())


def weighted_similarity(a: str, b: str) -> Column:
    """Shingles in common over shingles in all, counting repeats, for two arrays of hashes."""
    common = F.expr(f"aggregate(array_distinct({a}), 0L, (n, x) -> n + least("
                    f"size(filter({a}, y -> y = x)), size(filter({b}, y -> y = x))))")
    return common / (F.size(a) + F.size(b) - common)


def _spots(docs: DataFrame, items: DataFrame, key: str, text: str) -> DataFrame:
    """``(doc_key, spots)``: where windows of which length may resemble an item."""
    step = WIDTH if items.where(F.col("n") < SHORT_ITEM).isEmpty() else 1
    anchors = items.select("n", F.posexplode("shingles").alias("at", "shingle")).distinct()
    pattern = rf"(?=(\S++(?: \S++){{{WIDTH - 1}}}))(?:\S++ ?){{{step}}}"
    steps = docs.select(F.col(key).alias("doc_key"),
                        F.posexplode(F.regexp_extract_all(_plain(F.col(text)), F.lit(pattern), 1)).alias("step", "gram"))
    hits = (steps.select("doc_key", "step", F.xxhash64("gram").alias("shingle")).join(anchors, "shingle")
            .select("doc_key", "n", (F.col("step") * step - F.col("at")).alias("start")))
    return hits.groupBy("doc_key").agg(F.collect_set(F.struct("start", "n")).alias("spots"))


def _windows(docs: DataFrame, spots: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    """``(doc_key, start, n, words)``: the words of every window around the spots of a document."""
    places = spots.select(F.sum(F.size("spots"))).first()[0] or 0
    if places <= PLACES_TO_BROADCAST:
        spots = F.broadcast(spots)
    # The share of an item's shingles that a shorter document can hold bounds their similarity.
    reachable = f"filter(spots, s -> (size(all_words) - {WIDTH - 1}) / (s.n - {WIDTH - 1}) >= {similarity})"
    # An edit before the shared run moves a window by less than a ninth of its shingles.
    slack = "CAST(greatest((s.n - 4) DIV 9 - 4, 0) AS int)"
    starts = (f"array_distinct(flatten(transform({reachable}, s -> transform(sequence(s.start - {slack}, s.start + {slack}), "
              "at -> struct(least(greatest(at, 0), greatest(size(all_words) - s.n, 0)) AS start, s.n AS n)))))")
    return (docs.select(F.col(key).alias("this_key"), F.split(_plain(F.col(text)), " ").alias("all_words"))
            .join(spots, F.col("this_key").eqNullSafe(F.col("doc_key")))
            # Windows are cut before they become rows, so that a long text is not copied for each.
            .select("doc_key", F.explode(F.expr(f"transform({starts}, "
                                                "p -> struct(p.start, p.n, slice(all_words, p.start + 1, p.n) AS words))"))
                    .alias("place"))
            .select("doc_key", "place.*"))


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", similarity: float = 0.8, radius: int = RADIUS) -> DataFrame:
    """One row for each document and item found in it: ``(key, item_key, start_word, n_words, similarity)``.

    The row tells where the most similar window begins.  Null texts are
    empty; items of fewer than five words have no shingle and match
    nothing.  Rows that share a key count as one document.  The radius
    leaves room for pairs at a similarity of 0.8; a lower similarity needs
    a wider one.
    """
    items = stored(fingerprinted(
        items.select(F.col(item_key).alias("item_id"), F.split(_plain(F.col(item_text)), " ").alias("words"))
        .where(F.size("words") >= WIDTH))
        .select(F.monotonically_increasing_id().alias("item"), "item_id", F.size("words").alias("n"), "shingles", "print"),
        "items")
    spots = stored(_spots(docs, items, key, text), "spots")
    windows = stored(fingerprinted(_windows(docs, spots, key, text, similarity))
                     .select(F.monotonically_increasing_id().alias("window"), "doc_key", "start", "n",
                             F.size("words").alias("n_words"), "shingles", "print"), "windows")
    alike = (near_prints(windows, items, radius).join(windows.drop("n", "print"), "window")
             .join(items.select("item", "item_id", F.col("shingles").alias("item_shingles")), "item")
             .withColumn("similarity", weighted_similarity("shingles", "item_shingles"))
             .where(F.col("similarity") >= similarity))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_words"))
    return (alike.groupBy("doc_key", "item_id").agg(best.alias("best"))
            .select(F.col("doc_key").alias(key), F.col("item_id").alias(item_key),
                    (-F.col("best.before")).cast("long").alias("start_word"), F.col("best.n_words").cast("long").alias("n_words"),
                    "best.similarity"))


def without_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, as they are."""
    found = stored(find_items(docs, items, key, **options).select(F.col(key).alias("found_key")).distinct(), "found")
    return docs.join(found, docs[key].eqNullSafe(found.found_key), "left_anti")


def contaminated_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the place and similarity of each."""
    return find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
