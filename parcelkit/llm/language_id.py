"""Language identification with averaged subword embeddings.

A word is a bag of itself and its short runs of characters, hashed to ``buckets`` embeddings. Their
average over a text goes through a linear softmax. Both are trained together by stochastic gradient
descent in numpy, on passages drawn anew in every epoch, so short texts are known as well as long ones.

The languages are those of the labelled texts. A part of these is kept back from the descent. It sets the
temperature that makes scores honest probabilities, and the least score at which a prediction is
``accepted``: from there on, at least ``precision`` of the texts kept back are predicted rightly.

Defined results: a null text, and one without any letter, is ``und`` with score 0 and isn't accepted.
Without labelled texts, every text is. Fitted are at most ``sample`` texts of each language.
"""

from __future__ import annotations

import pickle
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled import fit_on_sample, labelled_sample
from .subwords import Bags, gradients, ranges
from .text import with_columns

UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")


class Model(NamedTuple):
    languages: list[str]
    table: np.ndarray  # an embedding for each bucket
    head: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float


def numbered_words(texts: list[bytes]) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """The distinct words of all texts (runs of letters in lower case), the texts' words by number one
    text after another, and where each text's begin."""
    known: dict[str, int] = {}
    words = [[known.setdefault(w, len(known)) for w in _LETTERS.findall(t.decode("utf-8", "replace").lower())] for t in texts]
    ends = np.cumsum([0, *map(len, words)])
    return known, np.fromiter(chain.from_iterable(words), np.int64, ends[-1]), ends


def logits(model: Model, texts: list[bytes]) -> np.ndarray:
    """One row for each text and one column for each language. A text without letters has the biases."""
    known, words, ends = numbered_words(texts)
    # What a word adds is worked out once, whatever the number of texts that have it.
    added = Bags(list(known), len(model.table), 2, 5).mean(model.table)
    out = np.tile(model.bias.astype(float), (len(texts), 1))
    full = np.flatnonzero(np.diff(ends))
    if len(full):
        sums = np.add.reduceat(added[words], ends[full], dtype=np.float64)
        out[full] += sums / np.diff(ends)[full, None] @ model.head
    return out


def probabilities(values: np.ndarray, temperature: float) -> np.ndarray:
    p = np.exp((values - values.max(1, keepdims=True)) / temperature)
    return p / p.sum(1, keepdims=True)


def descend(texts: list[bytes], labels: np.ndarray, languages: list[str], buckets: int, dim: int = 8, passage: int = 24,
            steps: int = 3_000, rate: float = 8.0, batch: int = 32, seed: int = 11) -> Model:
    """A model after ``steps`` steps, each over one passage of ``passage`` words from ``batch`` texts. The
    learning rate falls evenly to zero."""
    rng = np.random.default_rng(seed)
    known, words, ends = numbered_words(texts)
    bags, sizes = Bags(list(known), buckets, 2, 5), np.diff(ends)
    usable = np.flatnonzero(sizes)
    table = rng.uniform(-1 / dim, 1 / dim, (buckets, dim)).astype(np.float32)
    head, bias = np.zeros((dim, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    order = usable[:0]
    for step in range(steps if len(usable) else 0):
        if len(order) < batch:
            order = np.append(order, rng.permutation(usable))
        rows, order = order[:batch], order[batch:]
        lengths = np.minimum(sizes[rows], passage)
        starts = ends[rows] + (rng.random(len(rows)) * (sizes[rows] - lengths + 1)).astype(np.int64)
        columns, to_table, to_head, to_bias = gradients(
            bags, words[ranges(starts, lengths)], lengths, labels[rows], table, head, bias)
        pace = rate * (1 - step / steps) / len(rows)
        table[columns] -= (pace * to_table).astype(np.float32)
        head -= (pace * to_head).astype(np.float32)
        bias -= (pace * to_bias).astype(np.float32)
    return Model(languages, table, head, bias, 1.0, 0.0)


def calibrated(model: Model, texts: list[bytes], labels: np.ndarray, precision: float) -> Model:
    """The model with the temperature under which ``texts`` are likeliest, and the lowest least score that
    keeps ``precision`` among those accepted."""
    values = logits(model, texts)
    each = np.arange(len(labels))

    def loss(temperature: float) -> float:
        return -np.log(np.maximum(probabilities(values, temperature)[each, labels], 1e-12)).mean()

    temperature = min(np.geomspace(0.05, 20, 121).tolist(), key=loss)
    p = probabilities(values, temperature)
    order = np.argsort(-p.max(1), kind="stable")
    right = np.cumsum((p.argmax(1) == labels)[order]) / (each + 1)
    enough = np.flatnonzero(right >= precision)
    least = float(p.max(1)[order[enough[-1]]]) if len(enough) else 1.0
    return model._replace(temperature=temperature, least_score=least)


def train(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          buckets: int = 1 << 16, sample: int = 3_000, precision: float = 0.98) -> Model | None:
    """Fit on the texts in ``docs`` of at most ``sample`` ids of each language in ``labelled``, in one task.
    Every fifth of them only calibrates. None without labelled texts."""
    def fit(parts) -> bytes:
        texts, names = map(list, zip(*((t, y) for held, marks in parts for t, y in zip(held, marks))))
        languages = sorted(set(names))
        labels = np.array([languages.index(y) for y in names])
        kept_back = np.arange(len(texts)) % 5 == 4
        model = descend([t for t, k in zip(texts, kept_back) if not k], labels[~kept_back], languages, buckets)
        if kept_back.any():
            model = calibrated(model, [t for t, k in zip(texts, kept_back) if k], labels[kept_back], precision)
        return pickle.dumps(tuple(model))

    fitted = fit_on_sample(docs, labelled_sample(labelled, id_col, F.col(lang_col), sample), id_col, text_col, fit)
    return None if fitted is None else Model(*pickle.loads(fitted))


def predict(docs: DataFrame, model: Model | None, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default), ``lang_pred``, its probability ``score`` and ``accepted``."""
    keep = docs.columns if keep is None else keep
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))

    def predictor():
        def predictions(texts):
            p = probabilities(logits(model, texts), model.temperature)
            return [np.array(model.languages, object)[p.argmax(1)], p.max(1)]

        return predictions

    if model is None:
        guessed = docs.select(*keep, F.lit(None).cast("string").alias("__lang"), F.lit(0.0).alias("__score"),
                              F.lit(False).alias("__lettered"))
    else:
        guessed = with_columns(docs.withColumn("__lettered", lettered), text_col, "__lang string, __score double",
                               predictor, [*keep, "__lettered"])
    sure = F.col("__lettered")
    return guessed.select(
        *keep, F.when(sure, F.col("__lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(sure, F.col("__score")).otherwise(0.0).alias("score"),
        (sure & (F.col("__score") >= (model.least_score if model else 1.0))).alias("accepted"))
