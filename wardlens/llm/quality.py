"""Text quality by attention-based multiple-instance learning.

A label belongs to a whole document, yet a document may be poor in a few passages
only. Every passage is therefore encoded on its own; a gated attention layer,
learnt from the document labels, weighs the passages, and the weighted
representation is scored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.labelled import checksum_part, labelled_sample

PASSAGE_WORDS = 128
HIDDEN, GATES, STEPS, RATE, DECAY = 16, 8, 400, 0.03, 1e-4


def passage_features(text: str) -> list[list[float]]:
    """Shape of each passage: repetition, letters, case, digits, word length and size. One row for an empty text."""
    words = text.split()
    rows = []
    for start in range(0, max(len(words), 1), PASSAGE_WORDS):
        part = words[start : start + PASSAGE_WORDS]
        n = max(len(part), 1)
        rows.append([
            len(set(part)) / n,
            sum(map(eq, part, part[1:])) / n,
            sum(map(str.isalpha, part)) / n,
            sum(map(str.isupper, part)) / n,
            sum(map(str.isdigit, part)) / n,
            min(sum(map(len, part)) / n, 40) / 10,
            np.log1p(len(part)),
        ])
    return rows


@dataclass
class AttentionModel:
    """Encoder, gated attention and output weights, with the scaling of the features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for passages lying end to end; ``sizes`` counts those of each document."""
        w = self.weights
        starts, doc = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
        x = np.clip((features - self.centre) / self.scale, -8, 8)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        energy = (content * gate) @ w["attend"]
        energy = np.exp(energy - np.maximum.reduceat(energy, starts)[doc])
        attention = energy / np.add.reduceat(energy, starts)[doc]
        bag = np.add.reduceat(attention[:, None] * h, starts)
        score = 1 / (1 + np.exp(-(bag @ w["score"] + w["score_bias"])))
        return locals()

    def gradients(self, layer: dict[str, np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy, by the chain rule through score, attention and encoder."""
        w, h, doc, starts = self.weights, layer["h"], layer["doc"], layer["starts"]
        content, gate, attention = layer["content"], layer["gate"], layer["attention"]
        d_out = (layer["score"] - labels) / len(labels)
        d_bag = d_out[:, None] * w["score"]
        d_attention = (h * d_bag[doc]).sum(axis=1)
        d_energy = attention * (d_attention - np.add.reduceat(attention * d_attention, starts)[doc])
        d_gated = d_energy[:, None] * w["attend"]
        d_content, d_gate = d_gated * gate * (1 - content**2), d_gated * content * gate * (1 - gate)
        d_h = attention[:, None] * d_bag[doc] + d_content @ w["content"].T + d_gate @ w["gate"].T
        d_encoded = d_h * (1 - h**2)
        return {
            "encode": layer["x"].T @ d_encoded, "encode_bias": d_encoded.sum(axis=0),
            "content": h.T @ d_content, "gate": h.T @ d_gate, "attend": (content * gate).T @ d_energy,
            "score": layer["bag"].T @ d_out, "score_bias": d_out.sum(),
        }

    def scores(self, texts: list[str]) -> np.ndarray:
        passages = [passage_features(t) for t in texts]
        if not passages:
            return np.empty(0)
        return self.forward(np.array(list(chain.from_iterable(passages))), np.array(list(map(len, passages))))["score"]


def fit_attention(passages: list[list[list[float]]], labels: list[int]) -> AttentionModel:
    """Learn from documents' passages and labels with Adam. Without documents, every score is one half."""
    features = np.array(list(chain.from_iterable(passages))).reshape(-1, len(passage_features("")[0]))
    rng = np.random.default_rng(0)
    width = features.shape[1]
    weights = {
        "encode": rng.normal(0, width**-0.5, (width, HIDDEN)), "encode_bias": np.zeros(HIDDEN),
        "content": rng.normal(0, 0.3, (HIDDEN, GATES)), "gate": rng.normal(0, 0.3, (HIDDEN, GATES)),
        "attend": rng.normal(0, 0.3, GATES), "score": np.zeros(HIDDEN), "score_bias": np.zeros(()),
    }
    if not passages:
        return AttentionModel(np.zeros(width), np.ones(width), weights)
    model = AttentionModel(features.mean(axis=0), features.std(axis=0) + 0.02, weights)
    sizes, target = np.array(list(map(len, passages))), np.array(labels, dtype=float)
    mean, spread = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        for k, g in model.gradients(model.forward(features, sizes), target).items():
            g = g + DECAY * weights[k]
            mean[k] = 0.9 * mean[k] + 0.1 * g
            spread[k] = 0.999 * spread[k] + 0.001 * g**2
            weights[k] = weights[k] - RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)
    return model


def quality_scorer(docs: DataFrame, labels: DataFrame, held_out_parts: int = 5, most_labelled: int = 6000) -> Callable[[str], Column]:
    """Learn from ``labels`` (``doc_id, quality``) and return a function from a text column to its score.

    Labels whose document falls in checksum part 0 of ``held_out_parts`` are not
    used. At most ``most_labelled`` documents are learnt from.
    """
    usable = checksum_part("doc_id", held_out_parts) != 0
    sample = labelled_sample(docs, labels, "quality", usable, most_labelled)
    features = F.udf(passage_features, "array<array<double>>", useArrow=True)
    rows = sample.select("doc_id", "label", features("text").alias("passages")).orderBy("doc_id").collect()
    model = fit_attention([r["passages"] for r in rows], [r["label"] for r in rows])

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores([t or "" for t in texts]))

    return lambda text: score(F.col(text))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, held_out_parts: int = 5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    ``score`` is the probability of good quality, ``predicted`` is 1 from ``threshold``
    on. A NULL text is scored as an empty one. Repeated rows are scored alike, a NULL
    ``doc_id`` is kept, other columns are ignored. An empty table gives no rows; without
    labels every score is one half.
    """
    score = quality_scorer(docs, labels, held_out_parts)
    return docs.select(
        "doc_id", (checksum_part("doc_id", held_out_parts) == 0).alias("held_out"), score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
