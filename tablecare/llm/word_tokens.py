"""Token ids of whole texts from a tokenizer file, word by word.

For tokenizers that drop white space, the ids of a text are those of its words in a row.
Corpora repeat their words, so each worker remembers the ids of words it has met and only
sends new ones through the tokenizer.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: New words after which a worker forgets those it has not met again meanwhile.
REMEMBERED = 80_000
#: Unusual words that go through the whole tokenizer at once.
_TOGETHER = 500
#: Most words: ASCII letters with at most signs behind them, apostrophes apart.
_PLAIN = re.compile(rb"([A-Za-z]+)([!-&(-/:-@\[-`{-~]*)").fullmatch


class WordTokenizer:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        if self._tokenizer.encode("a \n a", add_special_tokens=False).ids != 2 * self._tokenizer.encode("a", add_special_tokens=False).ids:
            raise ValueError(f"{path}: its ids depend on white space, so words can't be encoded one by one")
        model = self._tokenizer.model
        self._part = lru_cache(REMEMBERED)(lambda part: array("I", [t.id for t in model.tokenize(part.decode())]).tobytes())
        probe = "Ab, aB"
        if array("I", self._tokenizer.encode(probe, add_special_tokens=False).ids).tobytes() != self._part(b"ab") + self._part(b",") + self._part(b"ab"):
            raise ValueError(f"{path}: words must be lower-cased and parted from signs")
        self._words: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def _learn(self, new: set[bytes]) -> None:
        unusual = []
        for word in new:
            plain = _PLAIN(word)
            if plain:
                letters, signs = plain.groups()
                self._words[word] = self._part(letters.lower()) + (self._part(signs) if signs else b"")
            else:
                unusual.append(word)
        for k in range(0, len(unusual), _TOGETHER):
            self._learn_unusual(unusual[k : k + _TOGETHER])

    def _learn_unusual(self, new: list[bytes]) -> None:
        """Remember the ids of a text of the words ``new``, parted where the words begin."""
        words = [w.decode() for w in new]
        found = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        cuts = (4 * np.searchsorted([a for a, _ in found.offsets], starts)).tolist()
        ids = np.array(found.ids, np.uint32).tobytes()
        self._words.update(zip(new, (ids[a:b] for a, b in zip(cuts, cuts[1:]))))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """For each UTF-8 text its ids as unsigned 32-bit numbers in the machine's order."""
        split = [t.split() for t in texts]
        new = set(chain.from_iterable(split)).difference(self._words)
        again = new.intersection(self._older)
        self._words.update((w, self._older[w]) for w in again)
        self._learn(new - again)
        ids = [b"".join(map(self._words.__getitem__, words)) for words in split]
        if len(self._words) > REMEMBERED:
            self._words, self._older = {}, self._words
        return ids


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, loaded once in each worker."""
    return WordTokenizer(path)
