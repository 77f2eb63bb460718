"""Hashed words and word shingles of many texts at once, with NumPy.

A word is a run of letters, digits and combining marks, compared in lower case, so
case, punctuation and white space never matter.  Texts are worked on in groups of
about a million characters, whatever their own length."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
GROUP_CHARS = 1_000_000
_GAP = re.compile(r"\s")
_FILLER = np.uint64(0x9E3779B97F4A7C15)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of SplitMix64)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


@lru_cache(maxsize=1)
def _word_characters() -> np.ndarray:
    """For every code point, whether it is part of a word."""
    return np.fromiter((c.isalnum() or unicodedata.category(c)[0] == "M" for c in map(chr, range(0x110000))),
                       bool, 0x110000)


@lru_cache(maxsize=1)
def _powers() -> np.ndarray:
    return np.cumprod(np.full(4096, _FACTOR, np.uint64))


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces of about ``GROUP_CHARS``, cut at white space."""
    start = 0
    while len(text) - start > GROUP_CHARS:
        gap = _GAP.search(text, start + GROUP_CHARS)
        if gap is None:
            break
        yield text[start:gap.start()]
        start = gap.start()
    yield text[start:] if start else text


def _places(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each run of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _hash_group(pieces: list[str], first_chars: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the pieces in order, and the number of words of each piece."""
    lowered = [p.lower() for p in pieces]
    codes = np.frombuffer("\n".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = _word_characters()[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    ends_of_pieces = np.cumsum([len(p) + 1 for p in lowered])
    counts = np.diff(np.searchsorted(starts, ends_of_pieces), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    if first_chars is not None:
        inside[np.flatnonzero(inside)[_places(lengths) >= first_chars]] = False
        lengths = np.minimum(lengths, first_chars)
    chars = codes[inside].astype(np.uint64)
    first = np.cumsum(lengths) - lengths
    values = (chars + np.uint64(1)) * _powers()[_places(lengths) & 4095]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64)), counts


def word_hashes(texts: Sequence[str | None], first_chars: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, counts)``: the 64-bit hashes of all words in order, and how many
    words each text has.  A null text has none.  With ``first_chars``, words that start
    with the same so many characters are equal."""
    found, counts = [np.empty(0, np.uint64)], np.zeros(len(texts), np.int64)
    pieces: list[str] = []
    owners: list[int] = []
    size = 0

    def flush() -> None:
        if pieces:
            hashes, n = _hash_group(pieces, first_chars)
            found.append(hashes)
            np.add.at(counts, owners, n)

    for i, text in enumerate(texts):
        for piece in _pieces(text or ""):
            pieces.append(piece)
            owners.append(i)
            size += len(piece)
            if size >= GROUP_CHARS:
                flush()
                pieces, owners, size = [], [], 0
    flush()
    return np.concatenate(found), counts


def shingles(hashes: np.ndarray, counts: np.ndarray, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, counts)`` of the runs of ``words`` words of each text, in order.

    A text with fewer words, but at least one, has a single shingle of them all."""
    short = (counts > 0) & (counts < words)
    if short.any():
        padded = np.where(short, words, counts)
        shift = np.cumsum(padded) - padded - (np.cumsum(counts) - counts)
        filled = np.full(padded.sum(), _FILLER, np.uint64)
        filled[np.arange(len(hashes)) + np.repeat(shift, counts)] = hashes
        hashes, counts = filled, padded
    n = np.maximum(counts - words + 1, 0)
    if not n.any():
        return np.empty(0, np.uint64), n
    runs = np.zeros(len(hashes) - words + 1, np.uint64)
    for k in range(words):
        runs = runs * _FACTOR + hashes[k:len(hashes) - words + 1 + k]
    begin = np.cumsum(counts) - counts
    keep = np.arange(n.sum()) + np.repeat(begin - (np.cumsum(n) - n), n)
    return mix(runs[keep]), n
