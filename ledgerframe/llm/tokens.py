"""Token ids of whole texts by a public subword tokenizer, with a memory of words already seen."""

from __future__ import annotations

import os
from functools import lru_cache
from unicodedata import normalize

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

# Words a task remembers, about 130 MB.
REMEMBERED_WORDS = 1_000_000
# Words that an encoder of whole texts remembers; the frequent ones, which save most of the work, are always among them.
ENCODER_WORDS = 200_000
WORD_END = "</w>"
SIGNS = b".,;:!?|&%$#*()"
WORDS_ONLY = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in the tokenizer folder, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts word by word.

    The vocabulary drops white space and no token spans it, so a text's ids are those of
    its words in order, and A-Z may be folded first because the vocabulary is lower case.
    A word of letters only ends in a token marked as a word's end, which allows to encode many
    such words in one go; signs after a word are tokens of their own.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.rules = self.tokenizer.pre_tokenizer
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        # The memory's newer half; when it is full, it replaces the older one.
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> np.ndarray:
        if len(self.known) > ENCODER_WORDS // 2:
            self.older, self.known = self.known, {}
        words = text.lower().split()
        known = self.known
        new = {w for w in words if w not in known}
        if not new:
            return np.frombuffer(b"".join([known[w] for w in words]), "<u4")
        signed = self._learn(new)
        return np.frombuffer(b"".join([known[w] if w in known else signed[w] for w in words]), "<u4")

    def _learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Remembers words; those with signs after them are returned, put together from their parts."""
        signed, letters, others = [], set(), set()
        for w in words:
            stem = w.rstrip(SIGNS)
            if stem and _only_letters(stem):
                letters.add(stem)
                if len(stem) < len(w):
                    signed.append((w, stem, w[len(stem):]))
                    others.add(w[len(stem):])
            else:
                others.add(w)
        self._learn_letters(self._forgotten(letters))
        self._learn_others(self._forgotten(others))
        return {w: self.known[stem] + self.known[signs] for w, stem, signs in signed}

    def _forgotten(self, words: set[bytes]) -> list[bytes]:
        """The words not known; those in the older half of the memory are brought back."""
        new = []
        for w in words:
            if w not in self.known:
                if w in self.older:
                    self.known[w] = self.older[w]
                else:
                    new.append(w)
        return new

    def _learn_letters(self, words: list[bytes]) -> None:
        if not words:
            return
        self.tokenizer.pre_tokenizer = WORDS_ONLY
        found = self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids
        self.tokenizer.pre_tokenizer = self.rules
        ids = np.array(found, "<u4")
        cuts = [0, *(np.flatnonzero(self.ends[ids]) + 1).tolist()]
        for w, a, b in zip(words, cuts, cuts[1:]):
            self.known[w] = ids[a:b].tobytes()

    def _learn_others(self, words: list[bytes]) -> None:
        if not words:
            return
        found = self.tokenizer.encode([w.decode() for w in words], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        cuts = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(words) + 1)).tolist()
        for w, a, b in zip(words, cuts, cuts[1:]):
            self.known[w] = ids[a:b].tobytes()


def _only_letters(word: bytes) -> bool:
    """Whether the tokenizer sees letters only, also after it has composed and folded them."""
    return word.isalpha() or not word.isascii() and normalize("NFC", word.decode()).lower().isalpha()


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python process, shared by its tasks."""
    return WordEncoder(definition)
