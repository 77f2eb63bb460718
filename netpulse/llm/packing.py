"""Packing tokenised documents into fixed-length training sequences.

Each sequence is a bin with three limits at once: tokens, segments (attention must be
masked between them) and tokens that bear loss.  The next piece is the one whose vector
of demands has the largest dot product with what is left of the limits, so that a
sequence short of segments takes long pieces and one short of loss takes prompts.  When
nothing fits whole, one document is cut to fill the rest.  Every task packs the rows of
its own partition: nothing is shuffled, and at most its last sequences have padding."""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_ID = 2
POOL_PIECES = 512
_CACHED_WORDS, _CACHED_CHARS = 700_000, 64
_TEXTS_AT_ONCE = 200
_WORD_END = "</w>"
#: Characters that Python splits at but the tokenizers take for ordinary ones.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class WordTokenizer:
    """Token ids of whole texts for a vocabulary that never joins text across white space.

    Each word is tokenised once and remembered, up to a bounded number of words and length."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        tokens = self._tokenizer.get_vocab()
        self._bytes = np.zeros(max(tokens.values()) + 1, np.int64)
        # Each character of a token stands for one byte, but for the mark of a word's end.
        self._bytes[list(tokens.values())] = [len(t.removesuffix(_WORD_END)) for t in tokens]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Tokenise new words in one call and cut the ids by the bytes that each stands for."""
        even = [w for w in words if w.isascii() or unicodedata.is_normalized("NFC", w)]
        ids = np.frombuffer(self._encode([" ".join(even)])[0], "<u4")
        ends = np.cumsum(self._bytes[ids])
        wanted = np.cumsum([len(w) if w.isascii() else len(w.lower().encode()) for w in even], dtype=np.int64)
        cuts = np.searchsorted(ends, wanted)
        if len(even) and ends[-1] == wanted[-1] and (ends[cuts] == wanted).all():
            joined, cuts = ids.tobytes(), (4 * (cuts + 1)).tolist()
            self._known.update((w, joined[a:b]) for w, a, b in zip(even, [0, *cuts], cuts))
        # What changes its length before it is tokenised is encoded alone.
        rest = [w for w in words if w not in self._known]
        self._known.update(zip(rest, self._encode(rest)))

    def ids(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text, as little-endian 32-bit numbers; a null text is empty."""
        words = [[t] if _SEPARATORS.search(t) else t.split() for t in (t or "" for t in texts)]
        if len(self._known) > _CACHED_WORDS:
            self._known.clear()
        new = list({w for ws in words for w in ws if w not in self._known})
        self._learn(new)
        ids = [np.frombuffer(b"".join(map(self._known.__getitem__, ws)), "<u4") for ws in words]
        for word in new:
            if len(word) > _CACHED_CHARS:
                del self._known[word]
        return ids


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """Kept by a Python worker from one task to the next, with the words that it knows."""
    return WordTokenizer(path)


class _Packer:
    """The pieces that wait, and the sequence that is being filled."""

    def __init__(self, limits: tuple[int, int, int], first_sequence: int):
        self.limits = np.array(limits, np.int64)
        self.sequence = first_sequence
        self.left = self.limits.copy()
        self.waiting: list[tuple[object, np.ndarray, int, int]] = []
        self.demands = np.zeros((2 * POOL_PIECES, 3), np.int64)
        self.placed: list[tuple] = []

    def _demand(self, ids: np.ndarray, start: int, prompt: int) -> tuple[int, int, int]:
        n = len(ids) - start
        return n, 1, min(n, len(ids) - prompt) if prompt < len(ids) else 0

    def _take(self, k: int, length: int) -> None:
        """Place the first ``length`` ids of waiting piece ``k``; the rest waits on."""
        row, ids, start, prompt = self.waiting[k]
        loss = max(0, start + length - max(start, prompt))
        self.placed.append((row, start, length, ids[start:start + length].tobytes(), len(ids), self.sequence,
                            int(self.limits[0] - self.left[0])))
        self.left -= (length, 1, loss)
        if start + length < len(ids):
            self.waiting[k] = (row, ids, start + length, prompt)
            self.demands[k] = self._demand(ids, start + length, prompt)
        else:
            last = self.waiting.pop()
            if k < len(self.waiting):
                self.waiting[k] = last
                self.demands[k] = self.demands[len(self.waiting)]
        if not self.left[0] or not self.left[1]:
            self.close()

    def close(self) -> None:
        if self.left[0] < self.limits[0]:
            self.sequence += 1
            self.left = self.limits.copy()

    def step(self) -> None:
        """Place one piece, whole if one fits and cut otherwise."""
        demands = self.demands[:len(self.waiting)]
        fits = (demands <= self.left).all(axis=1)
        if fits.any() and (self.left[1] > 1 or demands[fits, 0].max() == self.left[0]):
            score = (demands / self.limits) @ (self.left / self.limits)
            k = int(np.argmax(np.where(fits, score, -1)))
            self._take(k, int(demands[k, 0]))
            return
        k = int(np.argmax(demands[:, 0]))
        _, ids, start, prompt = self.waiting[k]
        # Up to the loss limit: the prompt's ids are free, the others count.
        length = int(min(demands[k, 0], self.left[0], max(0, prompt - start) + self.left[2]))
        if length:
            self._take(k, length)
        else:
            self.close()

    def add(self, row: object, ids: np.ndarray, prompt: int) -> None:
        self.waiting.append((row, ids, 0, prompt))
        self.demands[len(self.waiting) - 1] = self._demand(ids, 0, prompt)
        while len(self.waiting) > POOL_PIECES:
            self.step()

    def finish(self) -> None:
        while self.waiting:
            self.step()


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   prompt_col: str | None = None, max_tokens: int = 4096, max_segments: int = 256,
                   max_loss_tokens: int | None = None) -> DataFrame:
    """``(id_col, start, length, ids, doc_tokens, sequence_id, offset)``: one row per piece.

    A document is the ids of its prompt and its text, then ``END_ID``; ids of the prompt
    bear no loss.  A piece is its ``length`` ids from ``start``, little-endian 32-bit
    numbers in ``ids``, at ``offset`` of sequence ``sequence_id``.  Every id lies in one
    piece.  A null or empty text is ``END_ID`` alone; ids may be null or repeat, and
    other columns are ignored.  ``tokenizer_path`` is read by every task."""
    limits = (max_tokens, max_segments, max_tokens if max_loss_tokens is None else max_loss_tokens)
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_path)
        packer = _Packer(limits, TaskContext.get().partitionId() << 33)

        def placed() -> pd.DataFrame:
            rows, packer.placed = packer.placed, []
            return pd.DataFrame(rows, columns=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        end = np.array([END_ID], "<u4")
        for batch in batches:
            for first in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.iloc[first:first + _TEXTS_AT_ONCE]
                prompts, texts = tokenizer.ids(part["prompt"].tolist()), tokenizer.ids(part["text"].tolist())
                for row, prompt, text in zip(part["id"].tolist(), prompts, texts):
                    packer.add(row, np.concatenate([prompt, text, end]), len(prompt))
                yield placed()
        packer.finish()
        yield placed()

    prompt = F.col(prompt_col) if prompt_col else F.lit(None).cast("string")
    rows = docs.select(F.col(id_col).cast("string").alias("id"), prompt.alias("prompt"), F.col(text_col).alias("text"))
    packed = rows.mapInPandas(pack, "id string, start long, length long, ids binary, doc_tokens long, "
                                    "sequence_id long, offset long")
    return packed.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType)).withColumnRenamed("id", id_col)
