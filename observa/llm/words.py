"""Words, stable 64-bit word hashes and word n-gram hashes shared by the text operators.

A word is a run of characters other than the space and the ASCII controls 9-13. That is exactly what
``bytes.split()`` cuts at, and ``bytes.lower()`` lower-cases A-Z only.
"""

from __future__ import annotations

import numpy as np

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_S = np.uint64(29)
_BYTES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
_LOWER = _BYTES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_SLICE = 1 << 20


def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.full(size, _M2))


_POWERS = _powers(1024)


def words_of(text: str | None, lower: bool = True) -> list[bytes]:
    """The words of a text as UTF-8 bytes; null has none."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def word_hashes(text: str | None, lower: bool = True) -> np.ndarray:
    """One 64-bit hash per word of a text, in order, the same in every process.

    A word's bytes stand for random numbers, weighted by their place in the word and added up.
    Long texts are hashed slice by slice, each cut at a space.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    table, out, start = _LOWER if lower else _BYTES, [], 0
    while start < len(raw) or not out:
        piece = np.frombuffer(raw, np.uint8, min(_SLICE, len(raw) - start), start)
        while start + len(piece) < len(raw) and not _SPACE[piece[-1]]:
            spaces = np.flatnonzero(_SPACE[piece])
            piece = piece[: spaces[-1] + 1] if len(spaces) else np.frombuffer(raw, np.uint8, min(2 * len(piece), len(raw) - start), start)
        start += len(piece)
        out.append(_hash_piece(piece, table))
    return np.concatenate(out) if len(out) > 1 else out[0]


def _hash_piece(piece: np.ndarray, table: np.ndarray) -> np.ndarray:
    letter = ~_SPACE[piece]
    bounds = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    sizes = bounds[1::2] - bounds[::2]
    if not len(sizes):
        return np.zeros(0, dtype=np.uint64)
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(firsts, sizes)
    powers = _POWERS if sizes.max() <= len(_POWERS) else _powers(sizes.max())
    return mix(mix(np.add.reduceat(table[piece[letter]] * powers[place], firsts)) + sizes.astype(np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _S)) * _M1
    return values ^ (values >> _S)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all n-word windows, in order; none for fewer than n words."""
    size = len(hashes) - n + 1
    if size <= 0:
        return hashes[:0]
    out = mix(hashes[:size] + np.uint64(n))
    for k in range(1, n):
        out = mix(out * _M2 + hashes[k : k + size])
    return out


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct n-word shingles; a shorter text is one shingle, an empty one has none."""
    hashes = word_hashes(text)
    if len(hashes) == 0:
        return hashes
    return np.unique(ngram_hashes(hashes, min(n, len(hashes))))
