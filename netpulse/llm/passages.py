"""Size-partitioned MinHash search for known passages inside texts of any length.

A passage is found in a text that holds at least 0.8 of its distinct five-word
shingles.  MinHash cannot compare a short passage with a long text as a whole, so
passages are partitioned by size, and for each partition a text is seen as windows
that overlap by half and hold twice the partition's largest size.  A passage then lies
within one window wherever it starts, and shares at least 0.19 of that window's
shingles.  With 64 bands of one minimum each, a passage that is there is missed with a
probability under 0.000002.  Candidates are verified by exact containment.

A passage of up to five words is a single run of words, which is its own minimum in every
band.  It is found wherever its words stand in a row, by looking up every run of as many."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from netpulse.llm.words import SHINGLE_WORDS, mix, shingles, word_hashes

CONTAINMENT = 0.8
BANDS = 64
_MULTIPLIERS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)


class PassageIndex:
    """The passages' shingles and minima.  It is sent to every task, so the caller bounds
    the number of passages; :func:`netpulse.llm.decontamination.passage_blocks` does so."""

    def __init__(self, passages: Sequence[str | None], containment: float = CONTAINMENT):
        self.containment = containment
        hashes, words = word_hashes(passages)
        values, counts = shingles(hashes, words)
        self.shingles = [np.unique(part) for part in np.split(values, np.cumsum(counts)[:-1])] if len(counts) else []
        self.partitions, self.short = [], []
        for length in np.unique(words[(words > 0) & (words <= SHINGLE_WORDS)]):
            members = np.flatnonzero(words == length)
            runs = shingles(*word_hashes([passages[m] for m in members]), int(length))[0]
            order = np.argsort(runs, kind="stable")
            self.short.append((int(length), runs[order], members[order]))
        sizes = np.array([len(s) for s in self.shingles], np.int64)
        largest = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        long = words > SHINGLE_WORDS
        for size in np.unique(largest[long]):
            members = np.flatnonzero((largest == size) & long)
            minima = np.array([[(self.shingles[m] * a).min() for m in members] for a in _MULTIPLIERS])
            order = np.argsort(minima, axis=1)
            self.partitions.append((int(size), members[order], np.take_along_axis(minima, order, 1)))

    def find(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(text, passage, shared)``: places in both lists, and the distinct shingles shared."""
        hashes, words = word_hashes(texts)
        values, counts = shingles(hashes, words)
        begin = np.cumsum(counts) - counts
        pairs: set[tuple[int, int]] = set()
        if not len(values):
            return (np.empty(0, np.int64),) * 3
        # Minima are taken over blocks of the smallest size; larger blocks are made of these.
        smallest = min((size for size, *_ in self.partitions), default=1)
        small = -(-counts // smallest)
        small_begin = np.cumsum(small) - small
        small_text = np.repeat(np.arange(len(counts)), small)
        small_starts = begin[small_text] + (np.arange(len(small_text)) - small_begin[small_text]) * smallest
        layouts = []
        for size, members, minima in self.partitions:
            blocks = -(-counts // size)
            text = np.repeat(np.arange(len(counts)), blocks)
            nth = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            followed = np.flatnonzero(text[1:] == text[:-1])
            layouts.append((members, minima, text, small_begin[text] + nth * (size // smallest), followed))
        for band, factor in enumerate(_MULTIPLIERS):
            blocks = np.minimum.reduceat(values * factor, small_starts)
            for members, minima, text, starts, followed in layouts:
                least = np.minimum.reduceat(blocks, starts)
                window = least.copy()
                window[followed] = np.minimum(least[followed], least[followed + 1])
                # A table of the minima's last bits rules out most windows.
                last = np.uint64((1 << (10 + len(members[band]).bit_length())) - 1)
                seen = np.zeros(int(last) + 1, bool)
                seen[minima[band] & last] = True
                for w in np.flatnonzero(seen[window & last]):
                    low, high = (np.searchsorted(minima[band], window[w], side) for side in ("left", "right"))
                    pairs.update((int(text[w]), int(m)) for m in members[band][low:high])
        found = [(text, passage, 1) for text, passage in self._find_short(hashes, words)]
        for text, passage in sorted(pairs):
            own = self.shingles[passage]
            shared = int(np.isin(own, values[begin[text]:begin[text] + counts[text]]).sum())
            if shared >= self.containment * len(own):
                found.append((text, passage, shared))
        return tuple(np.array(found, np.int64).reshape(-1, 3).T)

    def _find_short(self, hashes: np.ndarray, words: np.ndarray) -> set[tuple[int, int]]:
        """``(text, passage)`` for the passages of up to five words."""
        pairs: set[tuple[int, int]] = set()
        for length, runs, members in self.short:
            values, counts = shingles(hashes, words, length)
            place = np.minimum(np.searchsorted(runs, values), len(runs) - 1)
            at = np.flatnonzero(runs[place] == values)
            text = np.searchsorted(np.cumsum(counts), at, "right")
            low, high = (np.searchsorted(runs, values[at], side) for side in ("left", "right"))
            for t, begin, end in set(zip(text.tolist(), low.tolist(), high.tolist())):
                pairs.update((t, int(m)) for m in members[begin:end])
        return pairs
