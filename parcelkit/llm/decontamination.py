"""Finding benchmark items inside documents, even when a few words at an edge were changed.

An item is compared with every window of a document that has the item's number of words, or with the
whole document when that is shorter. Both are
sets of five-word shingles; letter case and punctuation after a word don't count. Each shingle votes on the 64 bits
of a SimHash with its weight, rarer ones more. A fingerprint is cut into blocks, one more than the
radius, so two fingerprints within the radius agree on at least one block (multi-index Hamming
search); windows and items that agree are compared in full, and an exact weighted similarity of their
shingles decides.

Windows are fingerprinted only where they could pass that last test: what a window shares with the
benchmark as a whole bounds what it shares with any one item.

Every task holds the benchmark, in parts of about ``PART`` items, each with a pass of its own. Weights come
from all items, so they don't depend on the parts.
Defined results: null and empty texts match nothing. An item with fewer than five words counts as one shingle, so
only a document that consists of just these words matches it. Equal items are all reported, and so are repeated rows.
"""

from __future__ import annotations

from functools import reduce
from math import log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .text import PLAIN, distinct, mixed, ragged_words, runs, window_hashes, with_columns

PART = 20_000
SHINGLE = 5
_BITS = np.arange(64, dtype=np.uint64)


def votes(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What each shingle adds to each bit of a SimHash: its weight, or less its weight."""
    bits = (mixed(shingles)[:, None] >> _BITS) & np.uint64(1)
    return np.where(bits == 1, weights[:, None], -weights[:, None])


def fingerprint(sums: np.ndarray) -> np.ndarray:
    """SimHashes of rows of summed votes."""
    return np.bitwise_or.reduce((sums > 0).astype(np.uint64) << _BITS, axis=1)


def item_shingles(text: str | None) -> np.ndarray:
    """The shingles of an item in their order; its whole sequence if it has fewer words than a shingle."""
    return window_hashes(ragged_words([(text or "").lower().encode()], PLAIN)[0], SHINGLE)


def shared_shingles(items: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of items with shingles, the shingles that several of them have, and how many have each."""

    def lister():
        return lambda texts: [[distinct(item_shingles(t.decode())).view(np.int64) for t in texts]]

    listed = with_columns(items, "text", "shingles array<long>", lister, []).where("size(shingles) > 0")
    shared = listed.select(F.explode("shingles").alias("s")).groupBy("s").count().where("count > 1").toArrow()
    return listed.count(), shared["s"].to_numpy().view(np.uint64), shared["count"].to_numpy()


class Benchmark:
    """Items, the weights of shingles, and for each item length an index of fingerprint blocks. ``total``,
    ``shared`` and ``counts`` are the :func:`shared_shingles` of all parts."""

    def __init__(self, items: list[tuple[object, str]], radius: int, total: int, shared: np.ndarray, counts: np.ndarray):
        self.radius = radius
        kept = [(i, s) for i, t in items if len(s := item_shingles(t))]
        self.items = [(i, distinct(s)) for i, s in kept]
        self.own = distinct(np.concatenate([s for _, s in self.items] or [np.zeros(0, np.uint64)]))
        self.shingles = np.union1d(self.own, shared)
        self.held = np.isin(self.shingles, self.own)
        #: A shingle that one item has, or none, weighs most.
        self.most = log(1 + total)
        self.weights = np.full(len(self.shingles), self.most)
        self.weights[np.searchsorted(self.shingles, shared)] = np.log(1 + total / counts)
        self.cuts = np.linspace(0, 64, radius + 2).astype(int)
        self.by_length: dict[int, dict[tuple[int, int], list[int]]] = {}
        self.prints = [0] * len(kept)
        for number, (_, s) in enumerate(kept):
            self.prints[number] = int(fingerprint(votes(s, self.weigh(s)[0]).sum(0)[None])[0])
            index = self.by_length.setdefault(len(s), {})
            for key in self.blocks(self.prints[number]):
                index.setdefault(key, []).append(number)

    def weigh(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weights of shingles, and which of them these items have."""
        if not len(self.shingles):
            return np.full(len(shingles), self.most), np.zeros(len(shingles), bool)
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        known = self.shingles[at] == shingles
        return np.where(known, self.weights[at], self.most), known & self.held[at]

    def blocks(self, print_: int) -> list[tuple[int, int]]:
        return [(b, print_ >> int(lo) & ((1 << int(hi - lo)) - 1)) for b, (lo, hi) in enumerate(zip(self.cuts, self.cuts[1:]))]

    def similarity(self, window: np.ndarray, number: int) -> float:
        """Weight of the shared shingles over that of all shingles of either."""
        own, item = distinct(window), self.items[number][1]
        shared = self.weigh(np.intersect1d(own, item, assume_unique=True))[0].sum()
        return shared / (self.weigh(own)[0].sum() + self.weigh(item)[0].sum() - shared)

    def matches(self, shingles: np.ndarray, least: float) -> list[tuple[int, int, float]]:
        """(item number, first word, similarity) of the best window of each item found in a text."""
        weights, known = self.weigh(shingles)
        held = np.concatenate([[0.0], np.cumsum(weights * known)])
        whole = np.concatenate([[0.0], np.cumsum(weights)])
        summed = None
        best: dict[int, tuple[float, int]] = {}
        for size, index in self.by_length.items():
            size = min(size, len(shingles))
            starts = np.flatnonzero(held[size:] - held[:-size] >= least * (whole[size:] - whole[:-size]) - 1e-9)
            if not len(starts):
                continue
            if summed is None:
                summed = np.concatenate([np.zeros((1, 64)), np.cumsum(votes(shingles, weights), axis=0)])
            for start, found in zip(starts.tolist(), fingerprint(summed[starts + size] - summed[starts]).tolist()):
                for number in {n for key in self.blocks(found) for n in index.get(key, ())}:
                    if (found ^ self.prints[number]).bit_count() <= self.radius:
                        similar = self.similarity(shingles[start : start + size], number)
                        if similar >= least and similar > best.get(number, (0.0, 0))[0]:
                            best[number] = (similar, start)
        return [(n, start, similar) for n, (similar, start) in sorted(best.items())]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", least: float = 0.8,
                      radius: int = 20) -> DataFrame:
    """One row for each document and benchmark item found in it: both ids, the ``similarity`` of the
    best window, its ``first_word`` and ``n_words``."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    parts = items.count() // PART + 1
    frequent = shared_shingles(items)
    item_type = benchmark.schema[item_col]
    schema = StructType([docs.schema[id_col], item_type] + StructType.fromDDL(
        "similarity double, first_word long, n_words long").fields)
    types = to_arrow_schema(schema).types

    def search(part: int) -> DataFrame:
        held = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).collect()]

        def find(batches):
            import pyarrow as pa

            known = Benchmark(held, radius, *frequent)
            # Most texts share nothing with the benchmark; one look at a bit for each shingle tells.
            seen = np.zeros(1 << 22, dtype=bool)
            seen[known.own >> np.uint64(42)] = True
            for batch in batches:
                for start, stop in runs(batch.column(1)):
                    part = batch.slice(start, stop - start)
                    words, ends = ragged_words([(t or "").lower().encode() for t in part.column(1).to_pylist()], PLAIN)
                    hits = np.concatenate([[0], np.cumsum(seen[window_hashes(words, SHINGLE) >> np.uint64(42)])])
                    last = np.minimum(np.maximum(ends[1:] - SHINGLE + 1, ends[:-1]), len(hits) - 1)
                    few = (np.diff(ends) > 0) & (np.diff(ends) < SHINGLE)  # no window of these was looked at
                    rows = []
                    for i in np.flatnonzero(few | (hits[last] > hits[np.minimum(ends[:-1], len(hits) - 1)])):
                        shingles = window_hashes(words[ends[i] : ends[i + 1]], SHINGLE)
                        rows += [(i, known.items[n][0], similar, first,
                                  min(len(known.items[n][1]) + SHINGLE - 1, ends[i + 1] - ends[i]))
                                 for n, first, similar in known.matches(shingles, least)]
                    if rows:
                        row, item, *rest = zip(*rows)
                        item = pa.array(item, type=types[1])
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0).take(pa.array(row)), item, *map(pa.array, rest)], names=schema.names)

        return docs.select(id_col, F.col(text_col).alias("__text")).mapInArrow(find, schema)

    return reduce(DataFrame.union, [search(p) for p in range(parts)])
