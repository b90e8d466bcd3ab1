"""Toxicity of whole texts, scored window by window with a small recurrent network.

Every word is read as a row of numbers: one for the word and one for each of
its first and last character groups.  Each number says how much more common
the word or group is in toxic training texts than in clean ones.  Words unseen
in training thus still speak through their characters.  A gated recurrent unit
reads each window forwards and one backwards, attention pools their states,
and a logistic unit scores the pool.  A text is as toxic as its worst window.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tunelens.llm.corpus import kept_in_worker
from tunelens.llm.hashed_words import HashedWords

WINDOW, STRIDE = 32, 16
UNITS = 8
BUCKETS = 1 << 18
#: Most labelled texts that training reads: toxic ones, and clean ones.
TOXIC_SAMPLE, CLEAN_SAMPLE = 2500, 5000
#: Texts handled at a time, which bounds the memory of a task.
AT_ONCE = 200
#: Bytes of the character groups: from the start of a word, and from its end.
HEADS, TAILS = (4, 5, 6), (4,)
INPUTS = 1 + len(HEADS) + len(TAILS)


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents that training never reads the labels of."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, value: int,
                    most: int) -> list[str]:
    """Texts of at most ``most`` training documents whose ``label`` is ``value``."""
    ids = labels.where((F.col(label) == value) & ~held_out(F.col("doc_id"))).select(
        "doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.join(F.broadcast(ids), "doc_id", "left_semi").select("doc_id", "text")
    return [r["text"] or "" for r in sorted(rows.collect(), key=lambda r: r["doc_id"])]


def _buckets(words: HashedWords) -> np.ndarray:
    """Bucket of each word and of its character groups: (words, INPUTS)."""
    first, end = words.first, words.end
    spans = [(first, end), *[(first, np.minimum(first + n, end)) for n in HEADS],
             *[(np.maximum(end - n, first), end) for n in TAILS]]
    return np.stack([(words.hashes(a, b) >> np.uint64(46)).astype(np.int64) for a, b in spans], 1)


def _texts_with(found: list[np.ndarray]) -> np.ndarray:
    """For each input and bucket, the number of texts that have it."""
    counts = np.zeros((INPUTS, BUCKETS), dtype=np.int32)
    for buckets in found:
        for i in range(INPUTS):
            counts[i, np.unique(buckets[:, i])] += 1
    return counts


def _evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How far each bucket's share of toxic texts lies above its share of clean ones.

    Counted in standard errors, so that a word seen once says nothing.
    """
    share = (toxic + clean) / (n_toxic + n_clean)
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean)) + 1e-9
    above = (toxic / n_toxic - clean / n_clean) / error
    return np.clip((above - 5) / 4, 0, 2).astype(np.float32)


def _read(texts: list[str]) -> Iterator[tuple[list[str], HashedWords]]:
    """Texts in portions with their words, in lower case."""
    for i in range(0, len(texts), AT_ONCE):
        part = texts[i:i + AT_ONCE]
        yield part, HashedWords([t.lower() for t in part])


def _without_copies(words: HashedWords, seen: set[tuple[int, int]]) -> np.ndarray:
    """Which texts to count: copies share the smallest hash of their four-word runs."""
    h = words.hashes(words.first, words.end)
    runs = h.copy()
    for n in (1, 2, 3):
        runs[:-n] = runs[:-n] * np.uint64(31) + h[n:]
    keep = np.zeros(len(words.per_text), dtype=bool)
    for i, end in enumerate(np.cumsum(words.per_text).tolist()):
        own = runs[end - words.per_text[i]:max(end - 3, end - words.per_text[i] + 1)]
        marks = {(k, int((own * np.uint64(m)).min(initial=2 ** 64 - 1)))
                 for k, m in enumerate((0x9E3779B1, 0x85EBCA77C2B2AE3D, 0xC2B2AE3D27D4EB4F))}
        keep[i] = seen.isdisjoint(marks)
        seen |= marks
    return keep


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Two gated recurrent units, attention pooling and a logistic output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        u = UNITS
        shapes = {"wf": (INPUTS, 3 * u), "uf": (u, 3 * u), "bf": (3 * u,), "wb": (INPUTS, 3 * u),
                  "ub": (u, 3 * u), "bb": (3 * u,), "att": (2 * u,), "out": (2 * u,), "bias": (1,)}
        self.p = {k: (rng.normal(0, 0.3, s) if len(s) == 2 or k in ("att", "out")
                      else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}

    def _read(self, x: np.ndarray, side: str, keep: bool) -> tuple[np.ndarray, list]:
        """States after each of the (steps, windows, INPUTS) inputs."""
        p, u = self.p, UNITS
        gates = x @ p["w" + side] + p["b" + side]
        h = np.zeros((x.shape[1], u), dtype=np.float32)
        states, tape = np.empty((*x.shape[:2], u), dtype=np.float32), []
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            back = h @ p["u" + side]
            zr = _sigmoid(gates[t, :, :2 * u] + back[:, :2 * u])
            z, r = zr[:, :u], zr[:, u:]
            new = np.tanh(gates[t, :, 2 * u:] + r * back[:, 2 * u:])
            if keep:
                tape.append((t, h, back[:, 2 * u:], z, r, new))
            h = z * h + (1 - z) * new
            states[t] = h
        return states, tape

    def logits(self, x: np.ndarray, keep: bool = False):
        """Score of each window; ``keep`` also returns what the gradient needs."""
        forward, tape_f = self._read(x, "f", keep)
        backward, tape_b = self._read(x, "b", keep)
        states = np.concatenate((forward, backward), axis=2)
        weight = states @ self.p["att"]
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnu->nu", weight, states)
        found = pooled @ self.p["out"] + self.p["bias"]
        return (found, states, weight, pooled, tape_f, tape_b) if keep else found

    def gradient(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy loss."""
        found, states, weight, pooled, tape_f, tape_b = self.logits(x, keep=True)
        p, u = self.p, UNITS
        error = ((_sigmoid(found) - y) / len(y)).astype(np.float32)
        g = {"out": error @ pooled, "bias": np.array([error.sum()], dtype=np.float32)}
        reach = states @ p["out"]
        d_weight = weight * (reach - (weight * reach).sum(axis=0)) * error
        g["att"] = np.einsum("tn,tnu->u", d_weight, states)
        d_states = (weight * error)[..., None] * p["out"] + d_weight[..., None] * p["att"]
        for side, tape, d_side in (("f", tape_f, d_states[..., :u]), ("b", tape_b, d_states[..., u:])):
            w, r_u, bias = (np.zeros_like(p[k + side]) for k in "wub")
            carried = np.zeros_like(d_side[0])
            for t, h, back, z, r, new in reversed(tape):
                d = d_side[t] + carried
                d_new = d * (1 - z) * (1 - new * new)
                d_z = d * (h - new) * z * (1 - z)
                d_r = d_new * back * r * (1 - r)
                d_in = np.concatenate((d_z, d_r, d_new), axis=1)
                d_back = np.concatenate((d_z, d_r, d_new * r), axis=1)
                w += x[t].T @ d_in
                bias += d_in.sum(axis=0)
                r_u += h.T @ d_back
                carried = d * z + d_back @ p["u" + side].T
            g["w" + side], g["u" + side], g["b" + side] = w, r_u, bias
        return g

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 40, batch: int = 256,
            rate: float = 0.01, seed: int = 0) -> None:
        """Adam over shuffled batches of windows (steps, windows, INPUTS)."""
        rng, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for i in range(0, len(y), batch):
                step += 1
                pick = order[i:i + batch]
                for k, d in self.gradient(x[:, pick], y[pick]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * d
                    square[k] = 0.99 * square[k] + 0.01 * d * d
                    self.p[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)


def _windows(per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word (within all texts' words) and text of every overlapping window."""
    count = np.maximum(0, -(-(per_text - WINDOW) // STRIDE)) + 1
    text = np.repeat(np.arange(len(per_text)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return (np.cumsum(per_text) - per_text)[text] + STRIDE * nth, text


class ToxicityModel:
    """Scores texts from 0 to 1; fitted on toxic and clean ones."""

    def __init__(self, toxic: list[str], clean: list[str]):
        self.known = bool(toxic and clean)
        if not self.known:
            return
        counts, kept = [], []
        for texts in (toxic, clean):
            seen: set[tuple[int, int]] = set()
            counts.append(np.zeros((INPUTS, BUCKETS), dtype=np.int32))
            kept.append([])
            for part, words in _read(texts):
                keep = _without_copies(words, seen)
                found = np.split(_buckets(words), np.cumsum(words.per_text)[:-1])
                counts[-1] += _texts_with([b for b, k in zip(found, keep, strict=True) if k])
                kept[-1] += [t for t, k in zip(part, keep, strict=True) if k]
        self.table = _evidence(*counts, *map(len, kept))
        self.network = Network()
        chosen, labels = [], []
        for label, texts in zip((1.0, 0.0), kept, strict=True):
            for _, words in _read(texts):
                x, text = self._inputs(words)
                order = np.lexsort((-x.sum(axis=(0, 2)), text))
                best = order[np.concatenate(([True], text[order][1:] != text[order][:-1]))]
                chosen.append(x[:, best])  # each text's window with most evidence
                labels.append(np.full(len(best), label, dtype=np.float32))
        self.network.fit(np.concatenate(chosen, axis=1), np.concatenate(labels))

    def _inputs(self, words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
        """Window inputs (WINDOW, windows, INPUTS) and the text of each window."""
        rows = self.table[np.arange(INPUTS), _buckets(words)]
        rows = np.concatenate((rows, np.zeros((1, INPUTS), dtype=np.float32)))
        first, text = _windows(words.per_text)
        at = first + np.arange(WINDOW)[:, None]
        past = at >= np.cumsum(words.per_text)[text]
        return rows[np.where(past, len(rows) - 1, at)], text

    def scores(self, texts: list[str]) -> np.ndarray:
        if not self.known or not texts:
            return np.zeros(len(texts))
        worst = []
        for part, words in _read(texts):
            x, text = self._inputs(words)
            found = np.concatenate([self.network.logits(x[:, i:i + 4096])
                                    for i in range(0, x.shape[1], 4096)])
            worst.append(np.maximum.reduceat(found, np.searchsorted(text, np.arange(len(part)))))
        return _sigmoid(np.concatenate(worst).astype(np.float64))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents outside the held-out fifth."""
    return ToxicityModel(labelled_sample(docs, labels, "toxic", 1, TOXIC_SAMPLE),
                         labelled_sample(docs, labels, "toxic", 0, CLEAN_SAMPLE))


def with_scores(docs: DataFrame, model, name: str = "score") -> DataFrame:
    """Add the model's score of each whole text; all columns and rows stay."""
    sent = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))
    model_name, fields = f"model {uuid.uuid4().hex}", docs.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = kept_in_worker(model_name, lambda: pickle.loads(sent.value))
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            found = [here.scores([t or "" for t in texts.slice(i, AT_ONCE).to_pylist()])
                     for i in range(0, batch.num_rows, AT_ONCE)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(found) if found else [], pa.float64())],
                names=[*fields, name])

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField(name, DoubleType())]))


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    Null and empty texts are scored as one window without words.  Labels that
    are null are not used; if either class has no training text, every score
    is 0.  Repeated rows stay and other columns are ignored.
    """
    scored = with_scores(docs.select("doc_id", "text"), fit(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labelled: DataFrame, labels: DataFrame,
               threshold: float = 0.5) -> DataFrame:
    """The documents scored below ``threshold`` by a model trained on ``labelled``."""
    return with_scores(docs, fit(labelled, labels), "_toxicity").where(
        F.col("_toxicity") < threshold).drop("_toxicity")
