"""A toxicity classifier that is regularised by counterfactual identity terms.

A text is described by which words and word beginnings it holds.  Those that mark toxic
texts are chosen by a likelihood-ratio test, and a logistic model is fitted on them.  In
each training sentence that names a group, the name is swapped for another group's; the
fit penalises the change of the score, so that a neutral mention of a group does not
count against a text."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.words import word_hashes

#: The most labelled rows that a model is fitted on; they are chosen by a hash of their ids.
SAMPLE_ROWS = 12_000
FEATURES = 768
BEGINNING_CHARS = 5
COUNTERFACTUAL_WEIGHT = 10.0
_RIDGE = 0.3
_TEXTS_AT_ONCE = 500

# Names of groups in English, German, French and Spanish; each stands for the next in its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("black", "white", "asian"), ("gay", "straight", "lesbian"),
    ("muslim", "christian", "jewish", "hindu"), ("muslims", "christians", "jews", "hindus"), ("immigrant", "citizen"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("schwarze", "weiße"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("noirs", "blancs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("negros", "blancos"),
)
_NEXT = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}
_TERM = re.compile(rf"\b(?:{'|'.join(_NEXT)})\b", re.IGNORECASE)


def swap_identity_terms(text: str) -> str:
    return _TERM.sub(lambda match: _NEXT[match[0].lower()], text)


def _features(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(text, feature)`` for every word and, told apart by the last bit, its beginning."""
    words, counts = word_hashes(texts)
    beginnings, _ = word_hashes(texts, BEGINNING_CHARS)
    text = np.repeat(np.arange(len(texts)), counts)
    return np.concatenate([text, text]), np.concatenate([words | np.uint64(1), beginnings & ~np.uint64(1)])


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def held(self, texts: Sequence[str | None]) -> np.ndarray:
        """One row per text: which of the model's features it holds."""
        text, found = _features(texts)
        held = np.zeros((len(texts), len(self.features)), np.float32)
        if len(self.features):
            place = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
            hit = self.features[place] == found
            held[text[hit], place[hit]] = 1
        return held

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Between 0 and 1, higher for texts more likely to be toxic."""
        parts = [self.held(texts[i:i + _TEXTS_AT_ONCE]) @ self.weights for i in range(0, len(texts), _TEXTS_AT_ONCE)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.empty(0), *parts]) + self.bias, -30, 30)))


def _marking_features(texts: list[str | None], toxic: np.ndarray, most: int) -> np.ndarray:
    """The features that are more frequent in toxic texts, strongest first by likelihood ratio."""
    seen, times, owners = [], [], []
    for start in range(0, len(texts), _TEXTS_AT_ONCE):
        text, found = _features(texts[start:start + _TEXTS_AT_ONCE])
        order = np.lexsort((found, text))
        text, found = text[order], found[order]
        fresh = np.ones(len(text), bool)
        fresh[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
        values, place = np.unique(found[fresh], return_inverse=True)
        seen.append(values)
        times.append(np.bincount(place, minlength=len(values)))
        owners.append(np.bincount(place, toxic[start + text[fresh]], len(values)))
    values, place = np.unique(np.concatenate(seen), return_inverse=True)
    n, k = np.bincount(place, np.concatenate(times)), np.bincount(place, np.concatenate(owners))
    share = toxic.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.nan_to_num(k * np.log(k / (n * share))) + np.nan_to_num((n - k) * np.log((n - k) / (n * (1 - share))))
    # 5.4 has a chance of 0.001 for a feature that does not matter.
    strong = np.flatnonzero((k > n * share) & (ratio > 5.4) & (k >= 3))
    return np.sort(values[strong[np.argsort(-ratio[strong], kind="stable")][:most]])


def fit(texts: list[str | None], labels: Sequence[int], features: int = FEATURES,
        counterfactual_weight: float = COUNTERFACTUAL_WEIGHT) -> ToxicityModel:
    """Fit on labelled texts by Newton's method.  With labels of one kind only, every text
    gets that kind's smoothed share."""
    toxic = np.asarray(labels, np.float64)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = float(np.log(share / (1 - share)))
    chosen = _marking_features(texts, toxic, features) if 0 < toxic.sum() < len(toxic) else np.empty(0, np.uint64)
    blank = ToxicityModel(chosen, np.zeros(len(chosen)), bias)
    if not len(chosen):
        return blank
    parts = range(0, len(texts), _TEXTS_AT_ONCE)
    x = np.concatenate([blank.held(texts[i:i + _TEXTS_AT_ONCE]) for i in parts])
    naming = [i for i, text in enumerate(texts) if text and _TERM.search(text)]
    sentences = [s for i in naming for s in re.split(r"(?<=[.!?])\s+", texts[i]) if _TERM.search(s)]
    penalty = np.eye(len(chosen) + 1) * _RIDGE
    penalty[-1, -1] = 1e-6
    for start in range(0, len(sentences), _TEXTS_AT_ONCE):
        part = sentences[start:start + _TEXTS_AT_ONCE]
        change = blank.held(part) - blank.held([swap_identity_terms(s) for s in part])
        penalty[:-1, :-1] += counterfactual_weight * change.T @ change
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    w = np.append(np.zeros(len(chosen)), bias)
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (p * (1 - p)).astype(np.float32)[:, None]
        step = np.linalg.solve((x * curve).T @ x + penalty, x.T @ (toxic - p) - penalty @ w)
        w = w + step
        if np.abs(step).max() < 1e-4:
            break
    return ToxicityModel(chosen, w[:-1], float(w[-1]))


def fit_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents; null ids and labels do not count."""
    sample = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample_rows))
    # The sample's size is bounded by sample_rows, so it may go to every task.
    rows = docs.join(F.broadcast(sample), F.col(id_col) == F.col("_id")).select("_id", F.col(text_col).alias("_text"), "_label")
    rows = rows.toPandas().sort_values(["_id", "_label"], kind="stable")
    return fit(rows["_text"].tolist(), rows["_label"].tolist())


def with_scores(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text; a null text is scored like an empty one."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))

    return docs.withColumn(score_col, score(F.col(text_col)))
