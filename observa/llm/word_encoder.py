"""Token ids of texts, with each distinct word of a batch encoded only once.

Texts are cut before each space that follows another character than white space. Byte-level tokenizers
cut there as well, so the ids are those of the whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd

_WORD_START = re.compile(r" (?<=\S )")
#: So many words that occur twice in a batch are remembered for later ones.
_KEPT_WORDS = 200_000
_LONGEST_KEPT = 40
_PART_CHARS = 4_000_000


class WordEncoder:
    """Give ``encode_alone``; ``encode`` then does no word of a batch twice."""

    def __init__(self):
        #: Remembered words by number, their ids one after another, and each word's place and size in these.
        self.known: dict[str, int] = {}
        self.pool, (self.at, self.sizes) = np.zeros(0, "<u4"), np.zeros((2, 0), np.int64)

    def encode_alone(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each of some texts."""
        raise NotImplementedError

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words with a space before each, where each word's ids begin, and how many they are."""
        ids = self.encode_alone([" " + w for w in words])
        sizes = np.array([len(i) for i in ids], dtype=np.int64)
        return np.concatenate([np.zeros(0, "<u4"), *ids]).astype("<u4"), np.cumsum(sizes) - sizes, sizes

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; null has none. The words of a bounded amount of text are held at a time."""
        done: list[list[np.ndarray]] = [[] for _ in texts]
        held: list[tuple[int, str]] = []
        size = 0
        for number, text in enumerate(texts):
            for part in _long_parts(text or ""):
                held.append((number, part))
                size += len(part)
                if size >= _PART_CHARS:
                    self._encode_held(held, done)
                    held, size = [], 0
        self._encode_held(held, done)
        return [ids[0] if len(ids) == 1 else np.concatenate(ids) for ids in done]

    def _encode_held(self, held: list[tuple[int, str]], done: list[list[np.ndarray]]) -> None:
        if not held:
            return
        parts = [_WORD_START.split(text) for _, text in held]
        codes, words = pd.factorize(np.array([w for p in parts for w in p[1:]], dtype=object))
        numbers = np.array([self.known.get(w, -1) for w in words], dtype=np.int64)
        new = np.flatnonzero(numbers < 0)
        numbers[new] = len(self.at) + np.arange(len(new))
        more, at, sizes = self.encode_words(words[new].tolist())
        pool = np.concatenate([self.pool, more])
        at, sizes = np.concatenate([self.at, len(self.pool) + at]), np.concatenate([self.sizes, sizes])
        again = new[np.bincount(codes, minlength=len(words))[new] > 1][: _KEPT_WORDS - len(self.at)]
        self._remember(words[again], pool, at[numbers[again]], sizes[numbers[again]])
        codes = numbers[codes]
        ids, total = _gather(pool, at[codes], sizes[codes]), np.concatenate([[0], np.cumsum(sizes[codes])])
        rest = np.split(ids, total[np.cumsum([len(p) - 1 for p in parts])[:-1]])
        for (number, _), first, more in zip(held, self.encode_alone([p[0] for p in parts]), rest):
            done[number].append(np.concatenate([first, more]))

    def _remember(self, words: np.ndarray, pool: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> None:
        if len(words):
            self.known.update((w, number) for number, w in enumerate(words, len(self.at)) if len(w) <= _LONGEST_KEPT)
            self.at = np.concatenate([self.at, len(self.pool) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.pool = np.concatenate([self.pool, _gather(pool, at, sizes)])


def _gather(pool: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pieces of ``pool`` one after another."""
    return pool[np.repeat(at - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _long_parts(text: str) -> Iterator[str]:
    """The text, cut at word starts where it is very long."""
    start = 0
    while cut := _WORD_START.search(text, start + _PART_CHARS):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]
