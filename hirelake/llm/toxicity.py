"""Toxicity scores from gradient-boosted trees over a few dense features.

A lexicon of word stems is learned from labelled texts: stems that toxic
texts hold far more often than others.  Every text then becomes a short
vector: how dense and how strong its lexicon words are, how close they
stand to words that address the reader, and its rates of capitals, of
exclamations, questions and repeated marks, and of disguised words.  Boosted trees turn the vector into a
score, and an isotonic regression on labelled texts that the trees did not
see turns the score into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.common import read, read_spread
from hirelake.session import ship_package
from hirelake.sources.tables import stored

STEM_LENGTHS = range(3, 9)
TOXIC_TEXTS_PER_STEM = 5
LEXICON_WEIGHT, STRONG_WEIGHT = 1.3, 3.0
PRIOR_TEXTS = 8.0
NEAR_WORDS = 10
REMEMBERED_WORDS = 500_000
LABELLED_ROWS = 12_000
ROWS_PER_BATCH = 50_000
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u du dich dir dein deine ihr euch euer tu te toi ton ta tes vous "
                          "votre vos tú ti tus usted ustedes vosotros".split())
# Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
                           "*": "", "-": "", ".": "", "_": ""})
OUTSIDE = ".,;:!?\"'()[]{}<>*#$%&|/-_=+~`"
CAPITALS, EXCLAIMS, DISGUISED, ADDRESS, ASKS, REPEATS = 1, 2, 4, 8, 16, 32
MARK_BITS = 6
_REPEATED = re.compile(r"[.,;:!?]{2}")


@dataclass(frozen=True)
class Lexicon:
    """For each stem, how many toxic and how many other texts hold it; and the number of both."""

    stems: dict[str, tuple[int, int]]
    toxic: int
    other: int

    def weight(self, word: str, known: int | None = None) -> float:
        """Log odds of the word's most telling stem.

        ``known``: the label of the text that the word stands in, when that
        text is among those counted; it is then left out of the counts.
        """
        share = (self.toxic + 1) / (self.toxic + self.other + 2)
        best = 0.0
        for n in STEM_LENGTHS:
            if n > len(word):
                break
            if found := self.stems.get(word[:n]):
                toxic, other = found[0] - (known == 1), found[1] - (known == 0)
                odds = (toxic + PRIOR_TEXTS * share) / (other + PRIOR_TEXTS * (1 - share)) * (1 - share) / share
                best = max(best, math.log(odds))
        return best if best >= LEXICON_WEIGHT else 0.0


class WordFacts(dict):
    """What the features need to know of a word: its lexicon weight in hundredths and its marks, in one integer."""

    def __init__(self, lexicon: Lexicon, known: int | None = None):
        super().__init__()
        self.lexicon, self.known = lexicon, known

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        core = word.strip(OUTSIDE)
        lower = core.lower()
        weight, marks = self.lexicon.weight(lower, self.known), 0
        if lower and not lower.isalpha():
            plain = lower.translate(DISGUISES)
            if plain.isalpha() and any(c.isalpha() for c in lower):
                marks |= DISGUISED
                weight = max(weight, self.lexicon.weight(plain, self.known))
        marks |= CAPITALS * (len(core) > 1 and core.isupper()) | EXCLAIMS * ("!" in word) | ADDRESS * (lower in SECOND_PERSON)
        marks |= ASKS * ("?" in word) | REPEATS * bool(_REPEATED.search(word))
        self[word] = value = round(weight * 100) << MARK_BITS | marks
        return value


def features(text: str | None, facts: WordFacts) -> list[float]:
    """The feature vector of a whole text; a text without words has zeros only."""
    words = (text or "").split()
    count = len(words)
    if not count:
        return [0.0] * 13
    codes = np.fromiter(map(facts.__getitem__, words), dtype=np.int64, count=count)
    weights = (codes >> MARK_BITS) / 100
    hits = np.flatnonzero(weights)
    strong = int((weights >= STRONG_WEIGHT).sum())
    rate = lambda mark: float((codes & mark > 0).sum()) / count
    near = 0.0
    addressed = np.flatnonzero(codes & ADDRESS)
    if len(hits) and len(addressed):
        at = np.searchsorted(addressed, hits)
        gaps = np.minimum(np.abs(hits - addressed[np.minimum(at, len(addressed) - 1)]),
                          np.abs(hits - addressed[np.maximum(at - 1, 0)]))
        near = float((gaps <= NEAR_WORDS).mean())
    return [math.log1p(count), len(hits) / count, math.log1p(len(hits)), float(weights.max()),
            float(weights.sum()) / count, strong / count, math.log1p(strong), near,
            rate(CAPITALS), rate(EXCLAIMS), rate(DISGUISED), rate(ASKS), rate(REPEATS)]


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """The lexicon of ``(text, label)`` rows: stems that enough toxic texts hold, with their counts."""
    ship_package(labelled.sparkSession)

    def counts(wanted: frozenset[str] | None):
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found: Counter[str] = Counter()
            for batch in batches:
                for text in batch["text"]:
                    words = {w.strip(OUTSIDE) for w in (text or "").lower().split()}
                    stems = {w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)}
                    found.update(stems if wanted is None else stems & wanted)
            stems = list(found.items())
            for at in range(0, len(stems), ROWS_PER_BATCH):
                yield pd.DataFrame(stems[at:at + ROWS_PER_BATCH], columns=["stem", "n"], dtype=object)
        return count

    sums = lambda rows, wanted: (rows.select("text").mapInPandas(counts(wanted), "stem string, n bigint")
                                 .groupBy("stem").agg(F.sum("n").alias("n")))
    toxic = {r.stem: r.n for r in sums(labelled.where("label = 1"), None)
             .where(F.col("n") >= TOXIC_TEXTS_PER_STEM).collect()}
    other = {r.stem: r.n for r in sums(labelled.where("label = 0"), frozenset(toxic)).collect()}
    size = dict(labelled.groupBy("label").count().collect())
    lexicon = Lexicon({s: (n, other.get(s, 0)) for s, n in toxic.items()}, size.get(1, 0), size.get(0, 0))
    return Lexicon({s: n for s, n in lexicon.stems.items() if lexicon.weight(s)}, lexicon.toxic, lexicon.other)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, trees over the features, and the calibration of the trees' scores."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def _vectors(rows: DataFrame, lexicon: Lexicon, column: str, label: str | None = None) -> DataFrame:
    ship_package(rows.sparkSession)
    known = F.col(label).cast("int") if label else F.lit(None).cast("int")

    @F.pandas_udf("array<double>")
    def of_texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        facts = {k: WordFacts(lexicon, k) for k in (None, 0, 1)}
        for texts, labels in batches:
            yield pd.Series([features(t, facts[None if pd.isna(k) else int(k)]) for t, k in zip(texts, labels)])

    return rows.withColumn(column, array_to_vector(of_texts(F.col("text"), known)))


def fit_toxicity(labelled: DataFrame, trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Fit on ``(text, label)`` rows; a quarter of them calibrates.  Without both labels every score is the label's."""
    labelled = stored(labelled.where("label in (0, 1)").select("text", F.col("label").cast("int").alias("label")),
                      "labelled")
    lexicon = learn_lexicon(labelled)
    if not lexicon.toxic or not lexicon.other:
        return ToxicityModel(lexicon, None, None)
    rows = stored(_vectors(labelled, lexicon, "features", "label")
                  .select("features", "label", (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("calibrates")),
                  "toxicity-features").coalesce(1).cache()
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, stepSize=0.2, minInstancesPerNode=5).fit(
        rows.where("not calibrates"))
    scored = _raw_score(fitted, rows.where("calibrates"))
    calibration = None
    if scored.select("label").distinct().count() == 2:
        calibration = IsotonicRegression(featuresCol="raw_score", labelCol="label").fit(scored)
    rows.unpersist()
    return ToxicityModel(lexicon, fitted, calibration)


def _raw_score(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return (trees.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("tree_probability").transform(rows)
            .withColumn("raw_score", vector_to_array("tree_probability")[1]))


def score_toxicity(model: ToxicityModel, docs: DataFrame, text: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with a probability of toxicity, 0 to 1, from the whole text; null counts as empty.

    Other columns stay, but one named like the result is replaced.
    """
    if model.trees is None:
        return docs.withColumn(column, F.lit(1.0 if model.lexicon.toxic else 0.0))
    keep = [c for c in docs.columns if c != column]
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    scored = _raw_score(model.trees, _vectors(rows, model.lexicon, "features"))
    result: Column = F.col("raw_score")
    if model.calibration is not None:
        scored = model.calibration.setPredictionCol("calibrated").transform(scored)
        # The calibration is flat in steps; a hundredth of the trees' own score keeps the order within a step.
        result = 0.99 * F.col("calibrated") + 0.01 * F.col("raw_score")
    return scored.select("row.*", result.alias(column))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """Texts with their toxic label, at most ``rows`` of them, for fitting.

    The fifth of the ids whose CRC-32 divides by five is held out.
    """
    chosen = (labels.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("labelled_id"), F.col("toxic").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows))
    # ``rows`` bounds what is broadcast.
    return docs.join(F.broadcast(chosen), docs.doc_id == chosen.labelled_id).select("text", "label")


def held_out(key: Column) -> Column:
    """Whether an id belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(F.encode(key.cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def toxic_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, by a model of the labelled ones that are not held out."""
    docs = read_spread(spark, folder, "documents")
    model = fit_toxicity(labelled_sample(docs, read(spark, folder, "labels")))
    return score_toxicity(model, docs.select("doc_id", "text")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
