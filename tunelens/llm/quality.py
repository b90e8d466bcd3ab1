"""Text quality learned from good examples and unlabelled documents.

Trusted good texts are positives; everything else is a mix of good and bad in
a known proportion, the class prior.  A small network minimises the
non-negative unbiased risk: the loss of positives as positives, plus that of
the unlabelled texts as negatives less the part that the positives among them
explain, which may not fall below zero.

The network sees how a text is written, not what it is about: shares of kinds
of characters, repetition, and word and line lengths.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.hashed_words import HashedWords
from tunelens.llm.toxicity import AT_ONCE, held_out, labelled_sample, with_scores

#: Most texts that training reads: trusted positives, and unlabelled ones.
POSITIVE_SAMPLE, UNLABELLED_SAMPLE = 4000, 8000
UNITS = 16

_KINDS = np.zeros(256, dtype=np.int64)
for _byte in range(128):
    _char = chr(_byte)
    _KINDS[_byte] = (1 if _char.islower() else 2 if _char.isupper() else 3 if _char.isdigit()
                     else 4 if _char in ".,;:'\"()-?" else 5 if _char == "\n"
                     else 6 if _char.isspace() else 7)


def features(texts: list[str]) -> np.ndarray:
    """How each text is written, as one row of numbers."""
    rows = []
    for i in range(0, len(texts), AT_ONCE):
        words = HashedWords(texts[i:i + AT_ONCE])
        starts = words.text_end - words.sizes - 1
        size = np.maximum(words.sizes, 1)
        kinds = _KINDS[words.bytes]
        shares = [np.add.reduceat((kinds == k).astype(np.int32), starts) / size for k in range(1, 8)]
        hashed = words.hashes(words.first, words.end)
        n = np.maximum(words.per_text, 1)
        owner = np.repeat(np.arange(len(words.per_text)), words.per_text)
        same = np.concatenate((hashed[1:] == hashed[:-1], [False]))[:len(hashed)]
        again = np.bincount(owner[same], minlength=len(n)) / n
        upper = kinds[words.first] == 2 if len(owner) else np.zeros(0, dtype=bool)
        # A symbol right after a word is part of its spelling, not a mark between sentences.
        marked = kinds[words.end] == 7 if len(owner) else np.zeros(0, dtype=bool)
        length = np.bincount(owner, words.end - words.first, minlength=len(n)) / n
        rows.append(np.stack([
            *shares, again, np.bincount(owner[upper], minlength=len(n)) / n,
            np.bincount(owner[marked], minlength=len(n)) / n, np.log1p(length),
            np.log1p(words.per_text)], axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, 12))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class QualityModel:
    """Scores texts from 0 to 1, fitted on positive and unlabelled ones."""

    def __init__(self, positive: list[str], unlabelled: list[str], prior: float,
                 steps: int = 600, rate: float = 0.02, seed: int = 0):
        self.prior = prior
        self.known = bool(positive and unlabelled) and 0 < prior < 1
        if not self.known:
            return
        x_p, x_u = features(positive), features(unlabelled)
        self.mean, self.scale = x_u.mean(axis=0), x_u.std(axis=0) + 1e-6
        rng = np.random.default_rng(seed)
        self.p = [rng.normal(0, 0.3, (x_u.shape[1], UNITS)), np.zeros(UNITS),
                  rng.normal(0, 0.3, UNITS), np.zeros(1)]
        x = self._scaled(np.concatenate((x_p, x_u)))
        n_p, n_u = len(x_p), len(x_u)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.p]
        for step in range(1, steps + 1):
            hidden = np.tanh(x @ self.p[0] + self.p[1])
            found = hidden @ self.p[2] + self.p[3]
            s = _sigmoid(found)
            # Sigmoid loss: a positive costs 1 - s, a negative s.
            negative = s[n_p:].mean() - prior * s[:n_p].mean()
            slope = s * (1 - s)
            d = np.zeros(len(x))
            if negative >= 0:
                d[:n_p] = -2 * prior * slope[:n_p] / n_p
                d[n_p:] = slope[n_p:] / n_u
            else:  # the part below zero is overfitted: step back up
                d[:n_p] = prior * slope[:n_p] / n_p
                d[n_p:] = -slope[n_p:] / n_u
            inner = np.outer(d, self.p[2]) * (1 - hidden ** 2)
            grads = [x.T @ inner + 1e-4 * self.p[0], inner.sum(axis=0),
                     hidden.T @ d + 1e-4 * self.p[2], np.array([d.sum()])]
            for w, g, (m, v) in zip(self.p, grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -5, 5)

    def scores(self, texts: list[str]) -> np.ndarray:
        if not self.known:
            return np.full(len(texts), min(max(self.prior, 0.0), 1.0))
        hidden = np.tanh(self._scaled(features(texts)) @ self.p[0] + self.p[1])
        return _sigmoid(hidden @ self.p[2] + self.p[3])


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on bounded samples; the class prior is the share of good labels.

    Labels of the held-out fifth are never read.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    web = docs.select("doc_id").distinct().withColumn("any", F.lit(1)).where(
        ~held_out(F.col("doc_id")))
    return QualityModel(labelled_sample(docs, labels, "quality", 1, POSITIVE_SAMPLE),
                        labelled_sample(docs, web, "any", 1, UNLABELLED_SAMPLE),
                        1.0 if prior is None else prior)


def quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    Null counts as an empty text, which gets a score like any other.  Without
    positives, or if all labels are alike, every score is the class prior.
    Repeated rows stay and other columns are ignored.
    """
    scored = with_scores(docs.select("doc_id", "text"), fit(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
