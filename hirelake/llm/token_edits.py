"""Token counts that follow edits without encoding whole documents again.

A document's words are grouped into segments that end at white space, and
a binary tree over the segments keeps the characters and tokens below each
node.  An edit goes down the tree to the segments that it touches, takes
the next segment too where the edit removed the white space between them,
encodes that region alone, and corrects the sums on the way up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.words import word_encoder
from hirelake.session import ship_package

SEGMENT = re.compile(r"(?:[^ \n]*[ \n]+){16}|[^ \n]*(?:[ \n]+[^ \n]*)*\Z")
# Results leave a task in pieces of so many rows, as a whole batch of texts and trees takes much memory.
ROWS_AT_ONCE = 500
EDITS = "array<struct<start:int,removed:int,inserted:string>>"


class TokenTree:
    """Sums over the segments of one text; node ``i`` has the children ``2i`` and ``2i + 1``."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def build(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        parts = [m for m in SEGMENT.findall(text) if m]
        leaves = 1 << max(len(parts) - 1, 0).bit_length()
        sums = []
        for values in ([len(p) for p in parts], [count(p) for p in parts]):
            tree = np.zeros(2 * leaves, dtype=np.int32)
            tree[leaves:leaves + len(parts)] = values
            level = leaves
            while level > 1:
                tree[level // 2:level] = tree[level:2 * level:2] + tree[level + 1:2 * level:2]
                level //= 2
            sums.append(tree)
        return cls(*sums)

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, and where that leaf begins."""
        node, begin = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if position >= begin + self.chars[node] and self.chars[node + 1]:
                begin += int(self.chars[node])
                node += 1
        return node, begin

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Set a leaf and correct the sums above it."""
        more_chars, more_tokens = chars - int(self.chars[leaf]), tokens - int(self.tokens[leaf])
        while leaf:
            self.chars[leaf] += more_chars
            self.tokens[leaf] += more_tokens
            leaf //= 2

    def edit(self, text: str, start: int, removed: int, inserted: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replace ``removed`` characters at ``start``; returns the new text and the characters encoded.

        Positions beyond the text are moved to its end.
        """
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        first, begin = self.find(start)
        last, last_begin = self.find(max(end - 1, start))
        stop = last_begin + int(self.chars[last])
        region = text[begin:start] + inserted + text[end:stop]
        while stop < len(text) and region[-1:] not in (" ", "\n"):
            last, last_begin = self.find(stop)
            stop = last_begin + int(self.chars[last])
            region = text[begin:start] + inserted + text[end:stop]
        for leaf in range(first + 1, last + 1):
            if self.chars[leaf]:
                self.put(leaf, 0, 0)
        self.put(first, len(region), count(region))
        return text[:start] + inserted + text[end:], len(region)


def build_token_trees(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with the column ``token_tree``: arrays of character and token sums (null text: empty)."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("struct<chars:array<int>,tokens:array<int>>")
    def build(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = word_encoder(tokenizer).count
        for texts in batches:
            for at in range(0, len(texts), ROWS_AT_ONCE):
                trees = [TokenTree.build(t or "", count) for t in texts[at:at + ROWS_AT_ONCE]]
                yield pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return docs.withColumn("token_tree", build(F.col(text)))


def token_total(tree: str = "token_tree"):
    """A document's number of tokens: the sum at its tree's root."""
    return F.col(tree)["tokens"][1].cast("long")


def apply_edits(docs: DataFrame, tokenizer: str, text: str = "text", edits: str = "edits") -> DataFrame:
    """``docs`` after their edits, with ``text`` and ``token_tree`` brought up to date.

    ``edits`` is an array of (start, removed, inserted) in the order in
    which they were made, each start counted in the text as it then was.
    ``encoded_chars`` tells how much text was encoded again.  Null edits
    change nothing; null fields count as 0 and the empty text.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("struct<text:string,chars:array<int>,tokens:array<int>,encoded:bigint>")
    def edit(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        count = word_encoder(tokenizer).count
        for texts, trees, changes in batches:
            rows = []
            for value, chars, tokens, steps in zip(texts, trees["chars"], trees["tokens"], changes):
                value, encoded = value or "", 0
                tree = TokenTree(np.array(chars, dtype=np.int32), np.array(tokens, dtype=np.int32))
                for step in steps if steps is not None else []:
                    if step is not None:
                        value, size = tree.edit(value, step["start"] or 0, step["removed"] or 0,
                                                step["inserted"] or "", count)
                        encoded += size
                rows.append((value, tree.chars, tree.tokens, encoded))
                if len(rows) == ROWS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=["text", "chars", "tokens", "encoded"])
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["text", "chars", "tokens", "encoded"])

    done = docs.withColumn("edited_row", edit(F.col(text), F.col("token_tree"), F.col(edits).cast(EDITS)))
    return (done.withColumn(text, F.col("edited_row.text"))
            .withColumn("token_tree", F.struct("edited_row.chars", "edited_row.tokens"))
            .withColumn("encoded_chars", F.col("edited_row.encoded")).drop("edited_row"))
