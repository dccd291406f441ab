"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its distinct lower-cased words and their first four, five
and six letters (so that inflected forms share a term), hashed to 32 bits. A
factorization machine gives each term a weight and a short vector; the dot
product of two vectors is what the pair adds beyond both weights, such as an
insult beside the mention of a group.

The model is trained in numpy on a bounded sample of labelled texts. Terms are
screened first: over that sample Spark counts how many toxic and other texts hold
each term, and every term whose toxic share chance doesn't explain gets parameters. All
other terms are unknown to the model and add nothing.

Defined results: NULL and empty texts have no terms and get the base score;
without labelled texts every score is 0. Repeated rows are scored alike.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import fold_of, keyed_text, labelled_sample, map_rows, read_table
from starmart.session import materialize

STEMS = (4, 5, 6)
CACHED_WORDS = 300_000

_WORD = re.compile(r"[^\W_]+")


def word_terms(word: str) -> list[int]:
    """Hashed terms of one lower-cased word."""
    parts = [f"={word}"] + [word[:k] for k in STEMS if len(word) >= k]
    return [zlib.crc32(p.encode("utf-8", "replace")) for p in parts]


def text_terms(text: str) -> list[int]:
    """Distinct hashed terms of the whole text, in ascending order."""
    return sorted({t for w in set(_WORD.findall(text.lower())) for t in word_terms(w)})


@dataclass(frozen=True)
class ToxicityModel:
    places: dict[int, int]  # hashed term -> row of weights and vectors
    base: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, rows: list[int]) -> float:
        """Probability for a text that holds the terms of these distinct rows."""
        v = self.vectors[rows]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v * v).sum(axis=0)).sum())
        logit = self.base + float(self.weights[rows].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def fit(x: np.ndarray, y: np.ndarray, dim: int = 4, epochs: int = 90, rate: float = 0.1,
        decay: float = 3e-4, pair_decay: float = 1e-3, dropout: float = 0.4,
        seed: int = 7) -> tuple[float, np.ndarray, np.ndarray]:
    """Train on 0/1 rows ``x`` (texts, terms) and 0/1 labels ``y`` by log loss.

    Each step leaves out a random share ``dropout`` of the terms, so that one
    telling term is enough even if it mostly came with others.
    """
    rng = np.random.default_rng(seed)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    layers = [np.array([np.log(share / (1 - share))], np.float32),
              np.zeros(x.shape[1], np.float32),
              rng.normal(0, 0.01, (x.shape[1], dim)).astype(np.float32)]
    seen = [np.full_like(a, 1e-6) for a in layers]
    order = np.arange(len(x))
    size = min(256, max(16, len(x) // 20))  # small samples still get enough steps
    for _ in range(epochs):
        rng.shuffle(order)
        for start in range(0, len(order), size):
            b = x[order[start:start + size]]
            b = b * (rng.random(b.shape, np.float32) >= dropout)
            base, w, v = layers
            total = b @ v
            logit = base + b @ w + 0.5 * (total ** 2 - b @ (v * v)).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[order[start:start + size]])
            error /= len(b)
            steps = [error.sum(keepdims=True), b.T @ error + decay * w,
                     b.T @ (error[:, None] * total) - (b.T @ error)[:, None] * v + pair_decay * v]
            for layer, past, step in zip(layers, seen, steps, strict=True):
                past += step * step
                layer -= rate * step / np.sqrt(past)
    return float(layers[0][0]), layers[1], layers[2]


def train(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
          text_col: str = "text", per_label: int = 6000, min_distance: float = 5.0
          ) -> ToxicityModel | None:
    """Fit on about ``per_label`` texts of each label.

    A term gets parameters if the toxic share of its texts is at least ``min_distance``
    standard deviations from the overall one: however many such terms there are, they
    are those that chance doesn't explain. A term that is toxic only beside another one
    shows in that share too.

    ``labels`` holds one 0/1 label per ``id_col``; its bounded sample is
    broadcast to the texts, which therefore are not shuffled.
    """
    chosen = labelled_sample(
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label")),
        "id", "label", per_label)
    sample = keyed_text(docs, id_col, text_col).withColumnRenamed("doc_id", "id").join(
        F.broadcast(chosen), "id")
    sample = materialize(map_rows(
        sample.select("id", "label", "text"), "id string, label int, terms array<bigint>",
        lambda id, label, text: {"id": [str(i) for i in id], "label": label,
                                 "terms": [text_terms(t) for t in text]}))
    size = sample.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not size[0] or not 0 < size[1] < size[0]:
        return None
    rate = size[1] / size[0]
    # How far the toxic texts among those with the term are from the overall
    # share, in standard deviations.
    distance = (F.abs(F.col("toxic") - F.col("n") * rate)
                / F.sqrt(F.col("n") * F.lit(rate * (1 - rate))))
    telling = (sample.select("label", F.explode("terms").alias("term")).groupBy("term")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic"))
               .where((F.col("n") >= 3) & (distance >= min_distance)).orderBy("term").collect())
    places = {r["term"]: i for i, r in enumerate(telling)}
    if not places:
        return None
    known = F.array(*[F.lit(t) for t in places])
    found = sorted(sample.select("id", "label", F.array_intersect("terms", known)).collect())
    x = np.zeros((len(found), len(places)), np.float32)
    for i, (_, _, held) in enumerate(found):
        x[i, [places[t] for t in held]] = 1
    return ToxicityModel(places, *fit(x, np.array([r[1] for r in found], np.float32)))


def score_texts(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row of ``docs``; the whole text counts."""
    cache: dict[str, tuple[int, ...]] = {}

    def rows_of(word: str) -> tuple[int, ...]:
        got = cache.get(word)
        if got is None:
            if len(cache) >= CACHED_WORDS:
                cache.clear()
            got = cache[word] = tuple(model.places[t] for t in word_terms(word)
                                      if t in model.places)
        return got

    def run(doc_id, text):
        if model is None:
            return {"doc_id": doc_id, "score": [0.0] * len(text)}
        return {"doc_id": doc_id, "score": [
            model.score(sorted({r for w in set(_WORD.findall(t.lower())) for r in rows_of(w)}))
            for t in text]}

    rows = keyed_text(docs, id_col, text_col)
    return map_rows(rows, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double",
                    run)


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and decision for every document.

    Learns from the labelled documents outside the held-out fold (a third of the
    ids), which stays free for measuring accuracy.
    """
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").where(fold_of("doc_id", 3) != 1)
    model = train(docs, labels, "toxic")
    return score_texts(docs, model).select(
        "doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
