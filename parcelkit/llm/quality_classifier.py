"""A quality classifier: logistic regression on hashed word n-grams.

It is trained with follow-the-regularised-leader updates, which keep a learning rate for each weight
and set weak weights to exactly zero, and scores a text as one sparse dot product. Features are the
text's words and word pairs, hashed to ``2 ** bits`` columns and scaled by the square root of their
number.

Defined results: a null or empty text gets the score of the intercept alone. Without usable labels
every score is 0.5. Labels are fitted on a sample of at most ``sample`` documents of each label.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import fit_on_sample, labelled_sample
from .text import mixed, ragged_words, with_columns


def feature_columns(texts: list[bytes], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in one array, and where each text's begin.

    A text of n words has 2n features: the words and, for each, the pair with its successor; the last
    word is paired with nothing. Any word followed by itself gives the same pair."""
    words, ends = ragged_words(texts)
    following = np.zeros_like(words)
    following[:-1] = words[1:]
    following[ends[1:][np.diff(ends) > 0] - 1] = 0
    with np.errstate(over="ignore"):
        pairs = mixed(words * np.uint64(0x9E3779B97F4A7C15) + following)
    pairs[words == following] = 0
    out = np.empty(2 * len(words), dtype=np.uint64)
    out[0::2], out[1::2] = words, pairs
    return (out >> np.uint64(64 - bits)).astype(np.int64), 2 * ends


def bags(texts: list[bytes], bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct feature numbers and their scaled counts. The intercept's comes last."""
    features, ends = feature_columns(texts, bits)
    out = []
    for a, b in zip(ends[:-1], ends[1:]):
        columns, counts = np.unique(features[a:b], return_counts=True)
        out.append((np.append(columns, 1 << bits).astype(np.int32),
                    np.append(counts / max(b - a, 1) ** 0.5, 1.0).astype(np.float32)))
    return out


def fit_ftrl(examples, bits: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.2, l2: float = 0.1,
             epochs: int = 8) -> np.ndarray:
    """Weights after ``epochs`` passes over ``examples``, a list of (feature numbers, values, label 0 or 1).
    The last weight is the intercept."""
    size = 1 << bits
    z, n, weights = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(examples)):
            columns, values, label = examples[i]
            zi, ni = z[columns], n[columns]
            w = np.where(np.abs(zi) <= l1, 0.0, -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(ni)) / alpha + l2))
            p = 1.0 / (1.0 + np.exp(-np.clip(w @ values, -35, 35)))
            g = (p - label) * values
            z[columns] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[columns] = ni + g * g
    strong = np.abs(z) > l1
    weights[strong] = (-(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))[strong]
    return weights.astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label: Column, bits: int = 18,
          sample: int = 6_000) -> np.ndarray:
    """Fit on at most ``sample`` documents of each label, in one task; only the weights come back."""
    unfitted = np.zeros((1 << bits) + 1, np.float32)

    def fit(parts) -> bytes:
        examples = [(*bag, y) for texts, marks in parts for bag, y in zip(bags(texts, bits), marks)]
        both = len({y for *_, y in examples}) == 2
        return (fit_ftrl(examples, bits) if both else unfitted).tobytes()

    known = labels.where(label.isin(0, 1))
    weights = fit_on_sample(docs, labelled_sample(known, id_col, label.cast("int"), sample), id_col, text_col, fit)
    return unfitted if weights is None else np.frombuffer(weights, dtype=np.float32)


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text", keep: list[str] | None = None,
          name: str = "score") -> DataFrame:
    """The columns ``keep`` (all by default) and the probability of label 1 as a double ``name``."""
    bits = int(len(weights) - 1).bit_length() - 1

    def scorer():
        def scores(texts):
            features, ends = feature_columns(texts, bits)
            sums = np.concatenate([[0.0], np.cumsum(weights[features], dtype=np.float64)])
            sizes = np.maximum(np.diff(ends), 1)
            margin = (sums[ends[1:]] - sums[ends[:-1]]) / np.sqrt(sizes) + float(weights[-1])
            return [1.0 / (1.0 + np.exp(-np.clip(margin, -35, 35)))]

        return scores

    return with_columns(docs, text_col, f"`{name}` double", scorer, docs.columns if keep is None else keep)


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label: str = "quality", learn_from: Column | None = None, threshold: float = 0.7) -> DataFrame:
    """One row per document: id, ``score`` and ``predicted`` (1 if the score reaches ``threshold``).
    Only label rows that meet ``learn_from`` are learned from."""
    known = labels if learn_from is None else labels.where(learn_from)
    weights = train(docs, known, id_col, text_col, F.col(label))
    return score(docs, weights, text_col, [id_col]).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
