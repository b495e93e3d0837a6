"""Token ids of texts, encoded word by word with a memory of the words already seen."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack

import numpy as np

REMEMBERED_WORDS = 500_000


class WordEncoder(dict):
    """Maps a word to its token ids, packed as unsigned integers of ``dtype``.

    It fits tokenizers that drop white space, ignore case, and take runs of
    letters, digits and punctuation each on their own; for these the ids of a
    text are those of its words in order, and most words of a corpus have
    been met before.  The memory is emptied when it holds
    ``REMEMBERED_WORDS`` words.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.letters = self._latin_letters()
        letters = "".join(map(chr, self.letters))
        # An apostrophe is left out, as tokenizers may join it with the letters that follow.
        self.plain = re.compile(rf"[{letters}!-&(-~]+").fullmatch
        self.only_letters = re.compile(rf"[{letters}]+").fullmatch
        self.runs = re.compile(rf"[{letters}]+|[0-9]+|[^{letters}0-9]+").findall

    def _latin_letters(self) -> dict[int, str]:
        """What the vocabulary has for each Latin letter, for those that stay one letter once normalised."""
        forms, normalizer = {}, self.tokenizer.normalizer
        for letter in filter(str.isalpha, map(chr, range(0x250))):
            normal = normalizer.normalize_str(letter) if normalizer else letter
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
            if len(normal) == 1 and len(pieces) == 1:
                forms[ord(letter)] = pieces[0][0]
        return forms

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if self.only_letters(word):
            ids = self._pack([token.id for token in self.model.tokenize(word.translate(self.letters))])
        elif self.plain(word) and len(runs := self.runs(word)) > 1 and not any(token in word for token in self.added):
            ids = b"".join([self[run] for run in runs])
        else:
            ids = self._pack(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def _pack(self, ids: list[int]) -> bytes:
        return pack(f"<{len(ids)}{self.dtype.char}", *ids)

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text (null: none)."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))

    def count(self, text: str) -> int:
        """Number of tokens of a text."""
        return len(self.encode(text)) // self.dtype.itemsize


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, one for each Python worker."""
    return WordEncoder(path)


def default_tokenizer() -> str:
    """Path of the word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
