"""Repeatable k-means clustering of one measure together with category flags.

Among vectors that differ only in their first coordinate, each cluster is an interval of it. So the
data are read once and summed in cells: short stretches of the first coordinate with all else equal. A cell whose two ends
lie in one cluster lies in it as a whole.

* Cells are as fine as ``MAX_CELLS`` allows. Up to that many distinct vectors, each is a cell of its own, and all
  rounds run on these sums.
* Above it, rounds first treat each cell as a point at its mean. The last few then read the vectors of the
  cells that a border cuts, at most one for each border and combination of flags, from a table sorted by coordinate.
* Seeds are drawn among the cells by weighted k-means++.
* Sums over rows are DECIMAL, hence exact, and the driver adds cells in a fixed order: results don't depend on
  partitioning.
* Rounds stop when the centres no longer change: every row is nearest to the mean of its own cluster. An emptied
  cluster moves to the cell farthest from its centre.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.snapshot import materialize

#: Cells that the driver holds: a few megabytes.
MAX_CELLS = 100_000
# Coordinates lie in [0, 1]; these types keep all 18 decimals of coordinate times weight.
_COORDINATE, _WEIGHT = T.DecimalType(19, 18), T.DecimalType(18, 0)
# Cell widths to choose from, as powers of 1/2.
_WIDTHS = range(52, -1, -4)


def min_max_scaled(df: DataFrame, column: str) -> Column:
    """``(x - min) / (max - min)`` over ``df`` (one aggregate), 0 when min equals max."""
    r = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).collect()[0]
    lo, hi = r["lo"], r["hi"]
    if lo is None or hi == lo:
        return F.lit(0.0)
    return (F.col(column).cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo))


def one_hot_vector(value: Column, labels: list[str]) -> list[Column]:
    """0/1 doubles, one per label; NULL gives all zeros."""
    return [F.when(value == F.lit(label), 1.0).otherwise(0.0) for label in labels]


def _sq_dist(cols: list[str], center: np.ndarray) -> Column:
    total = None
    for c, v in zip(cols, center):
        d = F.col(c) - F.lit(float(v))
        total = d * d if total is None else total + d * d
    return total


def assign(df: DataFrame, cols: list[str], centers: np.ndarray, out: str = "cluster") -> DataFrame:
    """Nearest centre per row (squared Euclidean; ties go to the lower index). Distances are
    computed once each, then ``least`` and ``array_position`` pick the first minimum."""
    names = [f"_dist{i}" for i in range(len(centers))]
    with_d = df.withColumns({n: _sq_dist(cols, c) for n, c in zip(names, centers)})
    ds = [F.col(n) for n in names]
    best = F.array_position(F.array(*ds), F.least(*ds)) - 1
    return with_d.withColumn(out, best.cast("int")).drop(*names)


def nearest(vector: list[Column], centers: np.ndarray) -> Column:
    """Index of the nearest centre for a vector of expressions (ties to the lower index)."""
    dists = []
    for center in centers:
        total = None
        for x, v in zip(vector, center):
            d = x - F.lit(float(v))
            total = d * d if total is None else total + d * d
        dists.append(total)
    return (F.array_position(F.array(*dists), F.least(*dists)) - 1).cast("int")


@dataclass(frozen=True)
class _Cells:
    """Per cell: the smallest, largest and summed first coordinate, the weight, and the other coordinates."""
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray
    weight: np.ndarray
    flags: np.ndarray

    def nearest(self, first: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centre (ties to the lower index) and the squared distance to it, with ``first`` as the first coordinate."""
        best, least = np.zeros(len(first), dtype=int), np.full(len(first), np.inf)
        for i, center in enumerate(centers):
            d = (first - center[0]) ** 2 + ((self.flags - center[1:]) ** 2).sum(1)
            best, least = np.where(d < least, i, best), np.minimum(d, least)
        return best, least

    def means(self) -> np.ndarray:
        return np.column_stack([self.total / self.weight, self.flags])


def _sums() -> list[Column]:
    return [F.sum("w").alias("w"), F.sum(F.col("x").cast(_COORDINATE) * F.col("w").cast(_WEIGHT)).cast("double").alias("s")]


def _cells(points: DataFrame, flags: list[str], max_cells: int) -> _Cells:
    """Sums of the distinct points in the finest cells of which there are at most ``max_cells``."""
    def cell(width: int) -> Column:
        return F.floor(F.col("x") * float(2**width))

    widths = list(_WIDTHS)
    if points.count() > max_cells:
        counts = points.agg(*[F.approx_count_distinct(F.struct(cell(b), *flags), 0.02).alias(f"c{b}") for b in widths]).first()
        widths = [b for b in widths if counts[f"c{b}"] <= max_cells]
        if not widths:
            raise ValueError(f"the flags take more than {max_cells} combinations")
        grouped = points.groupBy(cell(widths[0]).alias("cell"), *flags)
    else:
        grouped = points.groupBy(F.col("x").alias("cell"), *flags)
    found = grouped.agg(F.min("x").alias("low"), F.max("x").alias("high"), *_sums()).toPandas().sort_values([*flags, "low"])
    return _Cells(*[found[c].to_numpy(float) for c in ("low", "high", "s", "w")], found[flags].to_numpy(float))


def _seeds(cells: _Cells, k: int, seed: int) -> np.ndarray:
    """k-means++ seeds: each cell is drawn with a chance in proportion to its weight times its squared distance to the
    seeds so far."""
    rng, means = np.random.default_rng(seed), cells.means()
    mass, centers = cells.weight, []
    for i in range(k):
        if not mass.sum() > 0:
            raise ValueError(f"{i} distinct vectors cannot make {k} non-empty clusters")
        centers.append(means[rng.choice(len(mass), p=mass / mass.sum())])
        mass = cells.weight * cells.nearest(means[:, 0], np.array(centers))[1]
    return np.array(centers)


def _split_sums(points: DataFrame, flags: list[str], cells: _Cells, cut: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Weight and coordinate sums of each cluster over the points of the cells that a border cuts."""
    inside = [reduce(Column.__and__, [F.col(f) == F.lit(float(v)) for f, v in zip(flags, cells.flags[i])],
                     F.col("x").between(float(cells.low[i]), float(cells.high[i]))) for i in np.flatnonzero(cut)]
    tagged = assign(points.where(reduce(Column.__or__, inside)), ["x", *flags], centers, "_c")
    found = tagged.groupBy("_c", *flags).agg(*_sums()).toPandas().sort_values(["_c", *flags])
    out = np.zeros((len(centers), 2 + len(flags)))
    w = found["w"].to_numpy(float)
    np.add.at(out, found["_c"].to_numpy(int), np.column_stack([w, found["s"].to_numpy(float), found[flags].to_numpy(float) * w[:, None]]))
    return out


def _settle(points: DataFrame, flags: list[str], cells: _Cells, centers: np.ndarray, whole: bool) -> np.ndarray:
    """Lloyd rounds from ``centers`` until these no longer change. ``whole`` puts each cell where its mean belongs;
    otherwise cells that a border cuts are split exactly."""
    means, past = cells.means(), set()
    # Every round lowers the cost, so only rounding can bring centres back; that ends it too.
    while centers.tobytes() not in past:
        past.add(centers.tobytes())
        if whole:
            owner, cut = cells.nearest(means[:, 0], centers)[0], np.zeros(len(means), dtype=bool)
        else:
            owner = cells.nearest(cells.low, centers)[0]
            cut = owner != cells.nearest(cells.high, centers)[0]
        sums = np.zeros((len(centers), 2 + len(flags)))
        values = np.column_stack([cells.weight, cells.total, cells.flags * cells.weight[:, None]])
        np.add.at(sums, owner[~cut], values[~cut])
        if cut.any():
            sums += _split_sums(points, flags, cells, cut, centers)
        filled = sums[:, 0] > 0
        centers = centers.copy()
        centers[filled] = sums[filled, 1:] / sums[filled, :1]
        for empty in np.flatnonzero(~filled):
            centers[empty] = means[np.argmax(cells.nearest(means[:, 0], centers)[1])]
    return centers


def fit_kmeans(vectors: DataFrame, cols: list[str], k: int, seed: int = 123, max_cells: int = MAX_CELLS) -> np.ndarray:
    """Centres (``k x len(cols)``) of a Lloyd fixed point over the rows of ``vectors``.

    The first of ``cols`` may take any number of values in [0, 1]. The others are flags: together they may take at
    most ``max_cells`` combinations if there are more distinct vectors than that."""
    flags = [f"f{i}" for i in range(1, len(cols))]
    named = vectors.select(*[F.col(c).cast("double").alias(n) for c, n in zip(cols, ["x", *flags])])
    distinct = named.groupBy("x", *flags).agg(F.count(F.lit(1)).alias("w"))
    points = materialize(distinct.repartitionByRange(*flags, "x").sortWithinPartitions(*flags, "x"), "kmeans-points")
    cells = _cells(points, flags, max_cells)
    centers = _settle(points, flags, cells, _seeds(cells, k, seed), whole=True)
    return centers if (cells.low == cells.high).all() else _settle(points, flags, cells, centers, whole=False)
