"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords (byte 3- and
4-grams of the lower-cased text, anything but letters counting as a space). A
linear softmax layer turns the average into a probability per language. Both
layers are trained together by stochastic gradient descent in numpy on a bounded
sample of labelled texts; a held-back part of the sample calibrates the
probabilities (temperature) and the score under which a text is rejected.

Embedding and softmax are both linear, so the trained model is one small table
of scores per subword and language. It travels to the tasks with the function.

Defined results: a NULL text, an empty text and a text without any letter get
language ``und`` and score 0; so does every text when no labelled text exists.
Ties go to the language that sorts first. Repeated rows are scored alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import fold_of, keyed_text, labelled_sample, map_rows, read_table

UNDETERMINED = "und"
BUCKETS = 1 << 13
GRAMS = (3, 4)
PIECE = 1 << 20  # bytes of one text that are hashed at a time

_LETTER = regex.compile(r"\p{L}")
_KEEP = np.array([b if chr(b).isalpha() or b >= 128 else 32 for b in range(256)], np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # (BUCKETS, languages)
    bias: np.ndarray
    temperature: float
    reject_below: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Calibrated probability of each language; ``counts``: (texts, BUCKETS)."""
        mean = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return _softmax((mean @ self.scores + self.bias) / self.temperature)


def subword_counts(text: str) -> np.ndarray:
    """How often each subword bucket occurs in the whole text."""
    data = _KEEP[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    counts = np.zeros(BUCKETS, np.float32)
    for size in GRAMS:
        for start in range(0, len(data) - size + 1, PIECE):
            part = data[start:start + PIECE + size - 1].astype(np.uint32)
            code = np.full(len(part) - size + 1, size, np.uint32)
            for k in range(size):
                code = code * np.uint32(0x01000193) + part[k:len(part) - size + 1 + k]
            code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            counts += np.bincount(code >> np.uint32(19), minlength=BUCKETS)
    return counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(counts: np.ndarray, labels: list[str], dim: int = 16, epochs: int = 12,
        rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Train on subword counts (texts, BUCKETS) with their language labels.

    ``counts`` become shares in place.
    """
    names = sorted(set(labels))
    rng = np.random.default_rng(seed)
    x = counts
    x /= np.maximum(x.sum(axis=1, keepdims=True), 1)
    y = np.eye(len(names), dtype=np.float32)[np.searchsorted(names, labels)]
    held = rng.random(len(x)) < 0.2
    if held.all() or not held.any():
        held[:] = False
    rows = np.flatnonzero(~held)
    layers = [rng.normal(0, 1, (BUCKETS, dim)).astype(np.float32),
              np.zeros((dim, len(names)), np.float32), np.zeros(len(names), np.float32)]
    seen = [np.full_like(a, 1e-8) for a in layers]
    for _ in range(epochs):
        rng.shuffle(rows)
        for start in range(0, len(rows), 32):
            batch = rows[start:start + 32]
            embed, weight, bias = layers
            mean = x[batch] @ embed
            error = (_softmax(mean @ weight + bias) - y[batch]) / len(batch)
            steps = [x[batch].T @ (error @ weight.T), mean.T @ error, error.sum(axis=0)]
            for layer, total, step in zip(layers, seen, steps, strict=True):
                total += step * step
                layer -= rate * step / np.sqrt(total)
    embed, weight, bias = layers
    check = held if held.any() else np.ones(len(x), bool)
    logits, truth = x[check] @ embed @ weight + bias, y[check]
    temperature = min((0.25 * 1.25 ** k for k in range(20)), key=lambda t: -np.log(
        np.maximum((_softmax(logits / t) * truth).sum(axis=1), 1e-9)).mean())
    best = _softmax(logits / temperature)
    right = best.argmax(axis=1) == truth.argmax(axis=1)
    # Half the lowest score of a rightly recognised held-back text, and never
    # above an even chance: a text must be stranger than all of these to go.
    lowest = best.max(axis=1)[right].min() if right.any() else 0.0
    return LanguageModel(names, embed @ weight, bias, temperature, float(min(0.5, lowest / 2)))


def train(rows: DataFrame, text_col: str, label_col: str, id_col: str,
          per_label: int = 400) -> LanguageModel | None:
    """Fit a model on about ``per_label`` texts of each language of ``rows``."""
    known = rows.where(F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    sample = labelled_sample(known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                          F.col(label_col).alias("label")),
                             "id", "label", per_label)
    found = map_rows(sample.select("text", "label"), "label string, counts binary",
                     lambda text, label: {"label": label, "counts": [
                         np.minimum(subword_counts(t), 65535).astype(np.uint16).tobytes() for t in text]}).collect()
    if not found:
        return None
    found.sort(key=lambda r: (r[0], bytes(r[1])))  # the fit must not depend on row order
    counts = np.zeros((len(found), BUCKETS), np.float32)
    for i, r in enumerate(found):
        counts[i] = np.frombuffer(r[1], np.uint16)
    return fit(counts, [r[0] for r in found])


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row of ``docs``."""
    def predict(doc_id, text):
        out = {"doc_id": doc_id, "lang_pred": [UNDETERMINED] * len(text),
               "score": [0.0] * len(text), "rejected": [True] * len(text)}
        for i, t in enumerate(text):
            if model and t and _LETTER.search(t):
                p = model.probabilities(subword_counts(t)[None])[0]
                best = int(p.argmax())
                out["lang_pred"][i], out["score"][i] = model.languages[best], float(p[best])
                out["rejected"][i] = bool(p[best] < model.reject_below)
        return out

    rows = keyed_text(docs, id_col, text_col, null_as=None)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_rows(rows, f"doc_id {kind}, lang_pred string, score double, rejected boolean",
                    predict)


def predict_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document.

    Learns from the labelled documents outside the held-out fold (a quarter of
    the ids), which stays free for measuring accuracy.
    """
    docs = read_table(spark, source_dir, "documents")
    model = train(docs.where(fold_of("doc_id", 4) != 2), "text", "lang", "doc_id")
    return identify(docs, model).select(
        "doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "rejected")
