"""Words as bags of their character n-grams, and the gradients of a softmax on their averaged embeddings."""

from __future__ import annotations

import numpy as np

from .text import mixed

_POWER = np.uint64(0x9E3779B97F4A7C15)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges one after another."""
    return np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())


class Bags:
    """The parts of each of ``words``: its runs of ``least`` to ``most`` characters, with marks at its ends,
    and the whole of it. A part is a number below ``buckets``; ``ends`` tells where each word's begin."""

    def __init__(self, words: list[str], buckets: int, least: int = 3, most: int = 6):
        marked = [f"<{w}>" for w in words]
        data = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
        lengths = np.fromiter(map(len, marked), dtype=np.int64, count=len(marked))
        first = np.cumsum(lengths) - lengths
        owner, stops, place = np.repeat(np.arange(len(words)), lengths), np.repeat(first + lengths, lengths), np.arange(len(data))
        hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        with np.errstate(over="ignore"):
            run = data
            for size in range(2, most + 1):
                run = run[:-1] * _POWER + data[size - 1 :]
                if size >= least:
                    inside = place[: len(run)] + size <= stops[: len(run)]
                    hashes.append(mixed(run[inside] + np.uint64(size)))
                    owners.append(owner[: len(run)][inside])
            if len(words):
                power = np.cumprod(np.full(int(lengths.max()), _POWER))
                hashes.append(mixed(np.add.reduceat(data * power[place - np.repeat(first, lengths)], first)))
                owners.append(np.arange(len(words)))
        every = np.concatenate(owners)
        self.parts = (np.concatenate(hashes)[np.argsort(every, kind="stable")] % np.uint64(buckets)).astype(np.int64)
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(every, minlength=len(words)))])
        self.sizes = np.diff(self.ends)

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Each word's mean of ``values``, which has one entry or vector for each bucket."""
        if not len(self.sizes):
            return np.zeros((0, *values.shape[1:]), values.dtype)
        sizes = self.sizes if values.ndim == 1 else self.sizes[:, None]
        return np.add.reduceat(values[self.parts], self.ends[:-1]) / sizes


def gradients(bags: Bags, words: np.ndarray, lengths: np.ndarray, labels: np.ndarray, table: np.ndarray, head: np.ndarray,
              bias: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Slopes of the log loss summed over some passages.

    ``words`` numbers the passages' words one passage after another, ``lengths`` counts them. Returned are the
    buckets that the passages use with the slopes of their embeddings, and those of ``head`` and ``bias``."""
    used, seen = np.unique(words, return_inverse=True)
    sizes = bags.sizes[used]
    own = bags.parts[ranges(bags.ends[used], sizes)]
    vectors = np.add.reduceat(table[own], np.cumsum(sizes) - sizes) / sizes[:, None]
    mean = np.add.reduceat(vectors[seen], np.cumsum(lengths) - lengths) / lengths[:, None]
    logits = mean @ head + bias
    p = np.exp(logits - logits.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    p[np.arange(len(labels)), labels] -= 1
    back = np.repeat(p @ head.T / lengths[:, None], lengths, axis=0)
    to_word = np.stack([np.bincount(seen, b, len(used)) for b in back.T], 1) / sizes[:, None]
    columns, place = np.unique(own, return_inverse=True)
    to_part = np.repeat(to_word, sizes, axis=0)
    return columns, np.stack([np.bincount(place, b, len(columns)) for b in to_part.T], 1), mean.T @ p, p.sum(0)
