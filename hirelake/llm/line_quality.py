"""Keep or drop documents by how many of their words stand in content lines.

A linear-chain conditional random field labels every line of a text as
content or boilerplate: a line's own features speak for either label, and
the chain's transitions keep neighbouring lines together.  Viterbi decoding
finds the best labelling of the whole text, and the share of words in
content lines decides.  Plain counts (length, repeated word windows) reject
hopeless texts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.common import read, read_spread
from hirelake.session import ship_package

WINDOW = 5
FEWEST_WORDS = 10
MOST_REPEATED = 0.2
LABELLED_ROWS = 2_000
LINES_PER_CHAIN = 16
CONTENT, BOILERPLATE = 0, 1
# Pulls the weights towards zero, those between neighbours more, since most labelled texts are of one kind throughout.
SHRINK = np.array([1e-4] * 11 + [2e-2] * 4)
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
_KINDS = 7  # capitals, symbols, exclamation marks, bars, digits, letters, word starts
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _byte_kinds() -> np.ndarray:
    """For each byte value, which of the counted kinds of characters it is, as bits."""
    kinds = np.zeros(256, dtype=np.uint8)
    for bit, members in enumerate([range(65, 91), SYMBOLS.encode(), b"!", b"|", range(48, 58),
                                   [*range(65, 91), *range(97, 123), *range(128, 256)]]):
        for value in members:
            kinds[value] |= 1 << bit
    return kinds


BYTE_KINDS = _byte_kinds()
IS_SPACE = np.isin(np.arange(256), list(SPACES.encode()))


@dataclass
class TextMeasures:
    """Counts over a whole text, and a feature row for each line that has a word."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    line_words: np.ndarray
    features: np.ndarray

    @property
    def failed(self) -> bool:
        return self.n_words < FEWEST_WORDS or self.n_repeat_words > MOST_REPEATED * self.n_words


def measure(text: str | None) -> TextMeasures:
    """Measure a whole text; null is the empty text, whose counts are zero."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    ids = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    repeated = np.zeros(len(words) + 1, dtype=np.int64)
    if len(words) >= WINDOW:
        windows = np.zeros(len(words) - WINDOW + 1, dtype=np.uint64)
        for k in range(WINDOW):
            windows = (windows ^ ids[k:len(ids) - WINDOW + 1 + k]) * _MIX
            windows ^= windows >> np.uint64(29)
        order = np.argsort(windows)
        equal = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
        starts = np.unique(np.concatenate([order[equal], order[equal + 1]]))
        np.add.at(repeated, starts, 1)
        np.add.at(repeated, starts + WINDOW, -1) if len(starts) else None
    repeated = np.cumsum(repeated)[:-1] > 0

    lines, seen, again = text.split("\n"), set(), []
    for line in lines:
        again.append(line in seen)
        seen.add(line)
    values = np.frombuffer(data + b"\n", dtype=np.uint8)
    space = IS_SPACE[values]
    starts_word = ~space & np.concatenate([[True], space[:-1]])
    begins = np.concatenate([[0], np.flatnonzero(values == 10)[:-1] + 1])
    kinds = BYTE_KINDS[values] | starts_word.astype(np.uint8) << 6
    counts = np.stack([np.add.reduceat(kinds >> k & 1, begins, dtype=np.int64) for k in range(_KINDS)], axis=1)
    line_words = counts[:, 6]
    full = line_words > 0
    again = np.array(again) & full

    line_of_word = np.repeat(np.arange(len(lines)), line_words)
    stutter = np.zeros(len(words), dtype=bool)
    stutter[1:] = ids[1:] == ids[:-1]
    per_line = lambda marks: np.bincount(line_of_word, weights=marks, minlength=len(lines))
    features = _line_features(counts, per_line(stutter), per_line(repeated), again)[full]
    return TextMeasures(len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                        int(again.sum()), int(repeated.sum()), line_words[full], features)


def _line_features(counts: np.ndarray, stutter: np.ndarray, repeated: np.ndarray, again: np.ndarray) -> np.ndarray:
    """Features between 0 and 1: constant, length, rates of characters and of repeated words."""
    capitals, symbols, exclaims, bars, digits, letters, words = counts.T
    words, letters = np.maximum(words, 1), np.maximum(letters, 1)
    top = lambda x: np.minimum(x, 1.0)
    return np.stack([np.ones(len(words)), top(np.log1p(words) / 5), words < 4, top(symbols / words),
                     capitals > 0.5 * letters, top(exclaims / words), top(bars / words), top(digits / letters),
                     top(stutter / words), top(repeated / words), again], axis=1).astype(np.float64)


@dataclass(frozen=True)
class LineChain:
    """Weights of the random field: a score for boilerplate per feature, and for each pair of neighbours."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most probable labels of a text's lines (Viterbi)."""
        if not len(features):
            return np.zeros(0, dtype=np.int64)
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        scores = (features @ self.weights).tolist()
        best0, best1, back = 0.0, scores[0], []
        for score in scores[1:]:
            from0, from1 = best0 + stay0 < best1 + to0, best0 + to1 < best1 + stay1
            back.append((from0, from1))
            best0, best1 = (best1 + to0 if from0 else best0 + stay0,
                            (best1 + stay1 if from1 else best0 + to1) + score)
        labels = [int(best1 > best0)]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return np.array(labels[::-1])


def fit_chain(chains: list[tuple[np.ndarray, np.ndarray]], linked: bool = True, steps: int = 100,
              rate: float = 0.3) -> LineChain:
    """Maximise the likelihood of ``(features, labels)`` chains by gradient steps.

    ``linked``: whether neighbouring lines influence each other.  Without
    any chain all lines count as content.
    """
    if not chains:
        return LineChain(np.array([-1.0] + [0.0] * 10), np.zeros((2, 2)))
    longest = max(len(y) for _, y in chains)
    x = np.zeros((len(chains), longest, chains[0][0].shape[1]))
    y = np.zeros((len(chains), longest), dtype=np.int64)
    real = np.zeros((len(chains), longest), dtype=bool)
    for i, (features, labels) in enumerate(chains):
        x[i, :len(labels)], y[i, :len(labels)], real[i, :len(labels)] = features, labels, True
    pairs = real[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
    parameters = np.zeros(x.shape[2] + 4)
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, moves = parameters[:-4], parameters[-4:].reshape(2, 2)
        own = np.stack([np.zeros(y.shape), x @ weights], axis=2)
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0]
        for t in range(1, longest):
            following = own[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1)
            ahead[:, t] = np.where(real[:, t, None], following, ahead[:, t - 1])
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        for t in range(longest - 2, -1, -1):
            rest = np.logaddexp.reduce(moves + (own[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], rest, 0.0)
        label1 = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * real
        joint = np.exp(ahead[:, :-1, :, None] + moves + (own + behind)[:, 1:, None, :] - total[:, None, None, None])
        gradient = np.concatenate([((y * real - label1)[:, :, None] * x).sum(axis=(0, 1)),
                                   (seen - (joint * pairs[:, :, None, None]).sum(axis=(0, 1))).ravel()])
        gradient = gradient / real.sum() - SHRINK * parameters
        gradient[-4:] *= linked
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        parameters = parameters + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return LineChain(parameters[:-4], parameters[-4:].reshape(2, 2))


def fit_line_chain(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> LineChain:
    """Fit on documents with a quality label, at most ``rows`` of them.

    There are no labels for lines.  At first a line takes its document's,
    but a line that occurred before in its text is boilerplate in any case.
    A model of single lines fitted on these then corrects the lines of
    rejected documents that look like those of accepted ones, and the chain
    is fitted on the corrected labels.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where("quality in (0, 1)").select(F.col("doc_id").alias("labelled_id"), "quality")
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows))

    def chains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(quality, m.features.ravel()) for quality, text in zip(batch["quality"], batch["text"])
                   if len((m := measure(text)).line_words)]
            yield pd.DataFrame(out, columns=["quality", "features"])

    # ``rows`` bounds the broadcast and what comes back: a few numbers for each line of the sample.
    sample = (docs.join(F.broadcast(chosen), docs.doc_id == chosen.labelled_id).select("quality", "text")
              .mapInPandas(chains, "quality int, features array<double>").toPandas())
    found = []
    for quality, values in zip(sample["quality"], sample["features"]):
        features = np.asarray(values).reshape(-1, 11)
        wanted = np.where(features[:, -1] > 0, BOILERPLATE, CONTENT if quality else BOILERPLATE)
        found += [(features[i:i + LINES_PER_CHAIN], wanted[i:i + LINES_PER_CHAIN])
                  for i in range(0, len(wanted), LINES_PER_CHAIN)]
    single = fit_chain(found, linked=False)
    return fit_chain([(x, np.minimum(y, np.maximum(single.decode(x), x[:, -1] > 0))) for x, y in found])


def judge_lines(docs: DataFrame, chain: LineChain, key: str = "doc_id", text: str = "text",
                content_share: float = 0.5) -> DataFrame:
    """``key`` with counts, the share of words in content lines, and whether to keep the text.

    Null and empty texts have zero counts and are not kept.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
                  "base_failed:boolean,content_share:double,kept:boolean>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for value in texts:
                m = measure(value)
                content = m.line_words[chain.decode(m.features) == CONTENT].sum() if m.n_words else 0
                share = float(content) / max(m.n_words, 1)
                rows.append((m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, m.failed, share,
                             not m.failed and share >= content_share))
            yield pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                              "base_failed", "content_share", "kept"])

    return docs.select(F.col(key), judge(F.col(text)).alias("judged")).select(key, "judged.*")


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document, with a chain fitted on the labelled ones."""
    docs = read_spread(spark, folder, "documents")
    return judge_lines(docs, fit_line_chain(docs, read(spark, folder, "labels")))
