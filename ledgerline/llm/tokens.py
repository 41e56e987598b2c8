"""Token ids of whole texts, with a per-process memory of words already split into tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

REMEMBERED = 700_000
LETTERS = [chr(i) for i in range(0x530) if chr(i).isalpha()]
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordTokenizer(dict):
    """Encodes texts exactly as the ``tokenizers`` library does with the given file.

    Where the vocabulary marks word ends and drops white space, a text's ids are its words' ids in
    order.  So each lower-case word is split once and kept here, as the bytes of its ids; past
    ``REMEMBERED`` words the memory starts anew.  A word of letters that the library leaves as they
    are goes straight to its merge rules.  Other vocabularies, and texts that spell out a special
    token, are encoded whole.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        top = max(self.library.get_vocab().values())
        self.dtype = np.dtype("<u2") if top < 1 << 16 else np.dtype("<u4")
        self.special = [t.content.lower() for t in self.library.get_added_tokens_decoder().values()]
        self.by_word = bool(getattr(self.library.model, "end_of_word_suffix", None))
        if self.by_word:
            self.id_bytes = [i.to_bytes(self.dtype.itemsize, "little") for i in range(top + 1)]
            self.merge, same = self.library.model.tokenize, self.library.normalizer.normalize_str
            self.spelling = str.maketrans({c: self._pieces(c)[0] for c in LETTERS if same(c) == c})
            letters = "".join(map(chr, self.spelling))
            one_piece = self._pieces(letters) == [letters.translate(self.spelling)]
            marked = self._pieces("a" + MARKS) == ["a", MARKS]
            self.simple = re.compile(f"([{letters}]+)([{re.escape(MARKS)}]{'*' if marked else '{0}'})" if one_piece else "(?!)").fullmatch

    def _pieces(self, text: str) -> list[str]:
        return [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, self.dtype)

    def __missing__(self, word: str) -> bytes:
        """Split a new word.  Letters with marks behind them take the ids of the letters and of the marks."""
        if not (parts := self.simple(word)):
            found = self._whole(word).tobytes()
        elif parts[2]:
            found = self[parts[1]] + self[parts[2]]
        else:
            found = b"".join([self.id_bytes[token.id] for token in self.merge(word.translate(self.spelling))])
        self[word] = found
        return found

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text in turn; none for a null or empty one."""
        for text in texts:
            if len(self) > REMEMBERED:
                self.clear()
            words = self._words(text) if text else []
            yield self._whole(text) if words is None else np.frombuffer(b"".join(map(self.__getitem__, words)), self.dtype)

    def _words(self, text: str) -> list[str] | None:
        """A text's words in lower case, or None if it must be encoded whole."""
        lowered = text.replace("Σ", "σ").lower()
        if not self.by_word or any(s in lowered for s in self.special) or not is_normalized("NFC", lowered):
            return None
        return lowered.replace("\n", " ").split(" ")


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer for a file, so that tasks run by one worker share its memory."""
    return WordTokenizer(path)
