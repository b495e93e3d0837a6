"""Main text of web pages, block by block, with a recurrent labeller.

A page is read as its sequence of leaf blocks: runs of text between
block-level tags, each with the path of tags and class names above it.  A
bidirectional LSTM reads the sequence, every block as a hashed vector of
its path and one of its words, and says for each block whether it is part
of the article, given all that stands before and after it.

The labeller is trained on sequences composed from the texts of real
pages: articles in the usual containers, surrounded and interrupted by
menus, notices, adverts, forms and comments in theirs, so that every
block's label is known.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.common import read_spread, sample_by_key
from hirelake.session import ship_package

PATH_SIZE, WORD_SIZE, OTHER_SIZE, HIDDEN = 64, 16, 4, 16
INPUT_SIZE = PATH_SIZE + WORD_SIZE + OTHER_SIZE
TRAINING_PAGES, TRAINING_CHARS, MADE_UP_PAGES = 200, 20_000, 2500
# Share of the training pages whose containers have names that say nothing, or none.
PLAIN_PAGES = 0.5
BLOCKS_AT_ONCE = 20_000

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr "
                   "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot "
                   "mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("option head title".split())
# Elements that are left out with all they hold, and may stand in the middle of a sentence without ending it.
LEFT_OUT = frozenset("annotation annotation-xml button canvas iframe noscript object script select style svg template "
                     "textarea".split())
# Left out to the end of the page if they are never closed.
RAW = frozenset("script style textarea title iframe noscript".split())
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# What ends an open paragraph, list item or cell without a closing tag of its own.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}}
SCOPES = frozenset("article aside blockquote body div dl fieldset footer form header html main nav ol section table ul".split())
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*)(?:>|\Z)|[^<]+|<""",
                    re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


# ------------------------------------------------------------------- blocks

@dataclass
class Block:
    """A leaf block: the names on its path, outermost first, its text, and how much of that is link text."""

    path: tuple[str, ...]
    text: str
    linked: int = 0


@lru_cache(maxsize=20_000)
def _names(tag: str, attributes: str) -> tuple[str, ...]:
    """A tag's name and the words of its class, id and role."""
    words = [w for found in _NAMES.findall(attributes) for w in re.split(r"[^a-z0-9]+", "".join(found).lower())]
    return (tag, *("." + w for w in dict.fromkeys(words) if w))


@lru_cache(maxsize=100)
def _end_of(tag: str) -> re.Pattern:
    return re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE)


def page_blocks(page: str | None) -> list[Block]:
    """The leaf blocks of a page, in page order; scripts, styles, comments and other unseen text left out.

    Unclosed and stray tags, cut pages and null are all read without error.
    """
    page = page or ""
    blocks: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    links = linked = hidden = 0

    def flush():
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            blocks.append(Block(tuple(n for _, names in open_tags for n in names), text, linked))
        parts.clear()
        linked = 0

    def close(index: int):
        nonlocal hidden
        hidden -= sum(tag in UNSEEN for tag, _ in open_tags[index:])
        del open_tags[index:]

    def leave_head():
        """End an open head, whose end tag may be left out, before what cannot stand in it."""
        if hidden and open_tags[-1][0] == "head":
            close(len(open_tags) - 1)

    at = 0
    while at < len(page):
        found = _TOKEN.match(page, at)
        at = found.end()
        ending, tag, attributes = found.groups()
        if tag is None:
            text = found[0]
            if text[0] != "<" or text == "<":
                if hidden and not text.isspace():
                    leave_head()
                if not hidden:
                    parts.append(text)
                    linked += len(text) if links else 0
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links = 0 if ending else 1
            continue
        if tag in LEFT_OUT:
            if not ending and tag not in IN_HEAD:
                leave_head()
            if not ending and not attributes.endswith("/"):
                end = _end_of(tag).search(page, at)
                at = end.end() if end else len(page) if tag in RAW else at
            continue
        flush()
        if ending:
            for index in range(len(open_tags) - 1, -1, -1):
                if open_tags[index][0] == tag:
                    close(index)
                    break
            continue
        links = 0
        if tag not in IN_HEAD:
            leave_head()
        ends = CLOSES.get(tag, set()) | {"p"}
        for index in range(len(open_tags) - 1, -1, -1):
            if open_tags[index][0] in ends:
                close(index)
                break
            if open_tags[index][0] in SCOPES:
                break
        if tag in RAW:
            end = _end_of(tag).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in EMPTY and not attributes.endswith("/"):
            open_tags.append((tag, _names(tag, attributes)))
            hidden += tag in UNSEEN
    flush()
    return blocks


# ------------------------------------------------------------------- vectors

@lru_cache(maxsize=50_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """The names of a path hashed into a vector, with signs so that clashes cancel out."""
    vector = np.zeros(PATH_SIZE)
    for name in dict.fromkeys(path):
        value = zlib.crc32(name.encode())
        for part in (value, value >> 12):
            vector[part % PATH_SIZE] += 1.0 if part >> 8 & 1 else -1.0
    return vector


@lru_cache(maxsize=500_000)
def _word_slot(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % WORD_SIZE


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: path, words, length, share of link text, and place on the page."""
    rows = np.zeros((len(blocks), INPUT_SIZE))
    for i, block in enumerate(blocks):
        words = block.text.split(" ")
        rows[i, :PATH_SIZE] = _path_vector(block.path)
        rows[i, PATH_SIZE:-OTHER_SIZE] = np.bincount([_word_slot(w) for w in words], minlength=WORD_SIZE) / len(words)
        rows[i, -OTHER_SIZE:] = (np.log1p(len(words)) / 5, min(block.linked / len(block.text), 1.0),
                                 i / len(blocks), 1.0)
    return rows


# ------------------------------------------------------------------- the labeller

def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages as one array, which cells are real, and for each cell the one it mirrors within its page."""
    lengths = np.array([len(p) for p in pages])
    steps = np.arange(lengths.max())
    x = np.zeros((len(pages), len(steps), pages[0].shape[1]))
    for i, page in enumerate(pages):
        x[i, :len(page)] = page
    real = steps < lengths[:, None]
    return x, real, np.where(real, lengths[:, None] - 1 - steps, steps)


@dataclass
class BlockLabeller:
    """Weights of two LSTMs, one for each direction, and of the output over both.

    ``cells`` holds for each direction the gates' weights: inputs, previous
    state and constant, for the input, forget and output gates and the
    new content.
    """

    cells: list[np.ndarray]
    output: np.ndarray

    @classmethod
    def new(cls, rng: np.random.Generator) -> BlockLabeller:
        shape = (INPUT_SIZE + HIDDEN + 1, 4 * HIDDEN)
        cells = [rng.normal(0, 0.15, shape) for _ in range(2)]
        for cell in cells:
            cell[-1] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
        return cls(cells, rng.normal(0, 0.15, 2 * HIDDEN + 1))

    def _run(self, x: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, list]:
        """All states of one direction, and what the way back needs."""
        given = x @ cell[:INPUT_SIZE] + cell[-1]
        state = memory = np.zeros((len(x), HIDDEN))
        states, trace = np.zeros((*x.shape[:2], HIDDEN)), []
        for t in range(x.shape[1]):
            z = given[:, t] + state @ cell[INPUT_SIZE:-1]
            gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            take, keep, show = np.split(gates, 3, axis=1)
            before, memory = memory, keep * memory + take * new
            shown = np.tanh(memory)
            trace.append((state, take, keep, show, new, before, shown))
            state = states[:, t] = show * shown
        return states, trace

    def _forward(self, x: np.ndarray, mirror: np.ndarray):
        rows = np.arange(len(x))[:, None]
        ahead, trace_ahead = self._run(x, self.cells[0])
        behind, trace_behind = self._run(x[rows, mirror], self.cells[1])
        both = np.concatenate([ahead, behind[rows, mirror]], axis=2)
        return _sigmoid(both @ self.output[:-1] + self.output[-1]), both, (trace_ahead, trace_behind)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, the probability of every block to be part of the article."""
        result: list[np.ndarray] = [np.zeros(0)] * len(pages)
        todo = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while todo:
            size = max(1, min(len(todo), BLOCKS_AT_ONCE // len(pages[todo[-1]]), 256))
            group, todo = todo[-size:], todo[:-size]
            x, _, mirror = _pad([pages[i] for i in group])
            for i, row in zip(group, self._forward(x, mirror)[0]):
                result[i] = row[:len(pages[i])]
        return result

    def _way_back(self, x: np.ndarray, cell: np.ndarray, trace: list, error: np.ndarray) -> np.ndarray:
        """Gradient of one direction's weights, from the error of its states."""
        gradient = np.zeros_like(cell)
        from_state = from_memory = np.zeros((len(x), HIDDEN))
        for t in range(x.shape[1] - 1, -1, -1):
            state, take, keep, show, new, before, shown = trace[t]
            d_state = error[:, t] + from_state
            d_memory = from_memory + d_state * show * (1 - shown ** 2)
            dz = np.concatenate([d_memory * new * take * (1 - take), d_memory * before * keep * (1 - keep),
                                 d_state * shown * show * (1 - show), d_memory * take * (1 - new ** 2)], axis=1)
            gradient += np.concatenate([x[:, t], state, np.ones((len(x), 1))], axis=1).T @ dz
            from_state, from_memory = dz @ cell[INPUT_SIZE:-1].T, d_memory * keep
        return gradient

    def gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> list[np.ndarray]:
        """Gradient of the mean log loss per block."""
        x, real, mirror = _pad(pages)
        wanted = _pad([y[:, None] for y in labels])[0][:, :, 0]
        rows = np.arange(len(x))[:, None]
        found, both, traces = self._forward(x, mirror)
        error = (found - wanted) * real / real.sum()
        output = np.append((error[:, :, None] * both).sum(axis=(0, 1)), error.sum())
        states = error[:, :, None] * self.output[:-1]
        return [self._way_back(x, self.cells[0], traces[0], states[:, :, :HIDDEN]),
                self._way_back(x[rows, mirror], self.cells[1], traces[1], states[rows, mirror][:, :, HIDDEN:]), output]


def train_labeller(pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 14, group: int = 32, rate: float = 0.01,
                   seed: int = 3) -> BlockLabeller:
    """Fit a labeller to ``(vectors, labels)`` pages with Adam; the same pages give the same weights."""
    rng = np.random.default_rng(seed)
    model = BlockLabeller.new(rng)
    weights = [*model.cells, model.output]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    pages, step = sorted(pages, key=lambda p: len(p[1])), 0
    for turn in range(rounds):
        for at in rng.permutation(range(0, len(pages), group)):
            part, step = pages[at:at + group], step + 1
            for w, m, s, g in zip(weights, means, squares, model.gradients(*zip(*part))):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate / (1 + turn / 3) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model


# ------------------------------------------------------------------- training pages

# Containers of articles, and of what surrounds them, as tag and class names.
ARTICLE_CONTAINERS = ("article", "main", "article .post", "div .content", "div .article", "div .article .body", "div .post",
                      "div .entry .content", "main .content", "section .article", "div .main .article", "main article",
                      "div .story", "div .text article")
OTHER_CONTAINERS = (
    "nav", "nav ul li", "nav .menu ul li", "div .nav ul li", "div .menu", "ul .menu li", "header", "header div", "div .header",
    "header nav ul li", "footer", "footer p", "footer ul li", "div .footer", "div .footer p", "aside", "aside p", "aside ul li",
    "aside h3", "div .sidebar", "div .sidebar p", "div .sidebar ul li", "div .ad", "div .ads", "div .advert", "div .advertisement",
    "div .banner", "section .promo", "div .promo p", "div .sponsored", "div .cookie", "div .cookie .notice", "div .consent p",
    "div .notice", "div .notice p", "div .alert", "div .popup", "div .modal p", "form", "form p", "form div", "form button",
    "form fieldset", "button", "div .newsletter", "div .subscribe", "div .newsletter form", "div .login form", "div .search form",
    "section .comments", "section .comments p", "div .comments div .comment p", "div .comment", "div .comment p", "ol .comments li",
    "ul .comments li p", "div .comments article p", "div .reply", "div .share", "div .social ul li", "div .related",
    "div .related ul li", "section .related h3", "div .breadcrumb", "div .breadcrumbs ul li", "div .pagination", "div .tags",
    "div .copyright", "div .legal")
TEXT_TAGS = ("p",) * 12 + ("h2", "h3", "ul li", "ol li", "blockquote", "blockquote p", "pre", "div", "table tr td",
                           "section p", "section h2", "figure figcaption", "header h1", "div p")


TELLING_TAGS = frozenset("article aside footer form header main nav section".split())


def made_up_page(texts: list[str], rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """A page composed of given texts, and for each block whether it is part of the article.

    On plain pages names tell nothing: containers have random class names or
    none, and all are ``div``.  There the surroundings are short lines and
    links, so the labeller learns to go by length, links and neighbours.
    """
    blocks, labels = [], []
    plain, named, names = rng.random() < PLAIN_PAGES, rng.random() < 0.7, {}

    def shown(container: str) -> list[str]:
        if not plain:
            return container.split()
        if container not in names:
            names[container] = [f".{rng.integers(1 << 24):x}"] if named else []
        tags = [name for name in container.split() if name[0] != "."]
        return ["div" if tag in TELLING_TAGS else tag for tag in tags[:1]] + names[container] + [
            tag for tag in tags[1:] if tag not in TELLING_TAGS]

    long_texts = [text for text in texts if text.count(" ") >= 20] or texts if plain else texts
    outer = ("html", "body", *[(), (), ("div", ".page"), ("div", ".wrapper"), ("div", ".container")][rng.integers(5)])

    def add(containers: tuple[str, ...], label: int, words: int, links: bool = False):
        source = texts if words < 20 or not plain else long_texts
        text = " ".join(source[rng.integers(len(source))].split(" ")[:words])
        blocks.append(Block((*outer, *[name for container in containers for name in shown(container)]), text,
                            len(text) if links else 0))
        labels.append(label)

    def surroundings(most: int, inside: str = ""):
        for _ in range(rng.integers(most + 1)):
            container = OTHER_CONTAINERS[rng.integers(len(OTHER_CONTAINERS))]
            length, listed = int(rng.integers(2, 14 if plain else 60)), " li" in container
            for _ in range(rng.integers(1, 8) if listed else rng.integers(1, 3)):
                add((inside, container), 0, int(rng.integers(1, 5)) if listed else length, listed)

    surroundings(4)
    article = ARTICLE_CONTAINERS[rng.integers(len(ARTICLE_CONTAINERS))]
    if rng.random() < 0.95:
        if rng.random() < 0.7:
            add((article, "h1"), 1, 12)
        for _ in range(rng.integers(1, 14)):
            words = int(rng.choice([8, 40, 40, 90, 200] if plain else [2, 8, 40, 200]))
            add((article, TEXT_TAGS[rng.integers(len(TEXT_TAGS))] if not plain or words < 20 else "p"), 1, words)
            if rng.random() < 0.12:
                surroundings(1, article)
        surroundings(int(rng.integers(2)), article)
    surroundings(4)
    if not blocks:
        add(("footer",), 0, 5)
    return blocks, np.array(labels, dtype=float)


def fit_page_labeller(pages: DataFrame, text: str = "html", key: str = "page_id") -> BlockLabeller:
    """Train on pages composed from the texts of at most ``TRAINING_PAGES`` of ``pages``.

    Those with the smallest hashes of their keys are taken, and of each at
    most ``TRAINING_CHARS`` characters.
    """
    sample = (sample_by_key(pages.where(F.col(text).isNotNull()), key, TRAINING_PAGES)
              .select(key, F.substring(text, 1, TRAINING_CHARS).alias("html")).collect())
    texts = [block.text for row in sorted(sample) for block in page_blocks(row.html)] or ["text"]
    rng = np.random.default_rng(11)
    made = [made_up_page(texts, rng) for _ in range(MADE_UP_PAGES)]
    return train_labeller([(block_vectors(blocks), labels) for blocks, labels in made])


def main_text(pages: DataFrame, labeller: BlockLabeller, source: str = "html", column: str = "text") -> DataFrame:
    """``pages`` with the text of each page's article: its blocks in page order, one per line.

    References are decoded and white space within a block is one space.  A
    page without an article, an empty one and null give the empty text.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = []
            for at in range(0, len(batch), 256):
                read = [page_blocks(p) for p in batch.iloc[at:at + 256]]
                chosen = labeller.label([block_vectors(blocks) for blocks in read])
                found += ["\n".join(b.text for b, p in zip(blocks, chances) if p >= 0.5)
                          for blocks, chances in zip(read, chosen)]
            yield pd.Series(found, dtype=object)

    return pages.withColumn(column, extract(F.col(source)))


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Article text and length of every page."""
    pages = read_spread(spark, folder, "pages")
    return (main_text(pages, fit_page_labeller(pages))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
