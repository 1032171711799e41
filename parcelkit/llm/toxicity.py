"""A toxicity classifier that reads words through their character n-grams.

Each word is a bag of itself and its short runs of characters. The embeddings of these parts are averaged
over a passage and a linear softmax turns the mean into class probabilities; embeddings and softmax
are trained together in numpy. A misspelt word that was never seen still shares most n-grams with the
one it stands for. Letters are compared in lower case.

One insult in a long text would vanish in the text's average, so a document's score is that of its
worst ``WINDOW`` words. Training starts from whole-document averages and then learns from the worst
passage of each document, toxic or not, under the model so far.

Defined results: a null or empty text has the zero vector, so its score is that of the biases. Without
usable labels every score is 0.5. Labels are fitted on a sample of at most ``sample`` documents of each label.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import fit_on_sample, labelled_sample
from .subwords import Bags, gradients, ranges
from .text import with_columns

#: Words in a passage.
WINDOW = 16


def plain_words(text: bytes) -> list[bytes]:
    """A text's words in lower case without punctuation."""
    return text.decode("utf-8", "replace").lower().encode().translate(None, b".,;:!?#$%&*|\"'()").split()


def bags_of(words: dict[bytes, int], buckets: int) -> Bags:
    return Bags([w.decode("utf-8", "replace") for w in words], buckets)


def worst_passages(odds: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the start and mean of the ``WINDOW`` neighbouring words with the highest mean of
    ``odds`` (of all its words when it has fewer). ``ends`` delimits the texts."""
    sums = np.concatenate([[0.0], np.cumsum(odds, dtype=np.float64)])
    starts, means = ends[:-1].copy(), np.zeros(len(ends) - 1)
    for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
        if b - a > WINDOW:
            run = sums[a + WINDOW : b + 1] - sums[a : b + 1 - WINDOW]
            k = int(run.argmax())
            starts[i], means[i] = a + k, run[k] / WINDOW
        elif b > a:
            means[i] = (sums[b] - sums[a]) / (b - a)
    return starts, means


def fit_softmax(texts: list[bytes], labels: np.ndarray, buckets: int, dim: int = 8, whole_epochs: int = 2,
                passage_epochs: int = 12, rate: float = 0.3, batch: int = 64, seed: int = 5) -> np.ndarray:
    """What each word part adds to the log odds of label 1, and the bias, after joint AdaGrad steps."""
    rng = np.random.default_rng(seed)
    known: dict[bytes, int] = {}
    numbers = [[known.setdefault(w, len(known)) for w in plain_words(t)] for t in texts]
    labels, numbers = labels[[len(x) > 0 for x in numbers]], [x for x in numbers if x]
    words, ends = np.concatenate(numbers), np.cumsum([0, *map(len, numbers)])
    bags = bags_of(known, buckets)

    table = rng.normal(0, 0.1, (buckets, dim)).astype(np.float32)
    head, bias = rng.normal(0, 0.1, (dim, 2)).astype(np.float32), np.zeros(2, np.float32)
    past_table, past_head, past_bias = np.full(buckets, 1e-8), np.full(head.shape, 1e-8), np.full(2, 1e-8)

    for epoch in range(whole_epochs + passage_epochs):
        starts, lengths = ends[:-1], np.diff(ends)
        if epoch >= whole_epochs:
            starts, _ = worst_passages(bags.mean(table @ (head[:, 1] - head[:, 0]))[words], ends)
            lengths = np.minimum(lengths, WINDOW)
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            columns, step, to_head, to_bias = gradients(
                bags, words[ranges(starts[rows], lengths[rows])], lengths[rows], labels[rows], table, head, bias)
            past_table[columns] += (step**2).mean(1)
            table[columns] -= (rate * step / np.sqrt(past_table[columns])[:, None]).astype(np.float32)
            past_head += to_head**2
            head -= (0.2 * rate * to_head / np.sqrt(past_head)).astype(np.float32)
            past_bias += to_bias**2
            bias -= (0.2 * rate * to_bias / np.sqrt(past_bias)).astype(np.float32)
    return np.append(table @ (head[:, 1] - head[:, 0]), bias[1] - bias[0]).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label: Column, buckets: int = 1 << 16,
          sample: int = 5_000) -> np.ndarray:
    """Fit on at most ``sample`` documents of each label, in one task; only the log odds come back."""
    unfitted = np.zeros(buckets + 1, np.float32)

    def fit(parts) -> bytes:
        rows = [(t, int(y)) for texts, marks in parts for t, y in zip(texts, marks) if plain_words(t)]
        both = len({y for _, y in rows}) == 2
        return (fit_softmax([t for t, _ in rows], np.array([y for _, y in rows]), buckets) if both else unfitted).tobytes()

    known = labels.where(label.isin(0, 1))
    odds = fit_on_sample(docs, labelled_sample(known, id_col, label.cast("int"), sample), id_col, text_col, fit)
    return unfitted if odds is None else np.frombuffer(odds, dtype=np.float32)


def score(docs: DataFrame, odds: np.ndarray, text_col: str = "text", keep: list[str] | None = None,
          name: str = "score") -> DataFrame:
    """The columns ``keep`` (all by default) and the probability of label 1 as a double ``name``.

    The softmax is linear in the mean embedding, so a word always adds the same to the log odds; that
    is worked out once for each word of a run of texts."""
    buckets = len(odds) - 1

    def scorer():
        def scores(texts):
            known: dict[bytes, int] = {}
            words = [[known.setdefault(w, len(known)) for w in plain_words(t)] for t in texts]
            ends = np.cumsum([0, *map(len, words)])
            values = bags_of(known, buckets).mean(odds[:-1])
            margin = worst_passages(values[np.fromiter(chain.from_iterable(words), np.int64, ends[-1])], ends)[1]
            return [1.0 / (1.0 + np.exp(-np.clip(margin + float(odds[-1]), -35, 35)))]

        return scores

    return with_columns(docs, text_col, f"`{name}` double", scorer, docs.columns if keep is None else keep)


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label: str = "toxic", learn_from: Column | None = None, threshold: float = 0.7) -> DataFrame:
    """One row per document: id, ``score`` and ``predicted`` (1 if the score reaches ``threshold``).
    Only label rows that meet ``learn_from`` are learned from."""
    known = labels if learn_from is None else labels.where(learn_from)
    odds = train(docs, known, id_col, text_col, F.col(label))
    return score(docs, odds, text_col, [id_col]).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
