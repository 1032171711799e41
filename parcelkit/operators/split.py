"""Repeatable train / validate / test splits.

Membership depends only on a row's unique key and a seed: each row gets ``xxhash64(seed, key)``,
and rows are ordered by ``(hash, key)``. That order is a pseudo-random permutation that no file
order or partitioning can change.

* ``mode="exact"`` gives exact sizes: test is the first ``ceil(test_fraction * n)`` rows of the
  order and validate the next ``ceil(validate_fraction * (n - test))``. The two boundary rows are
  found by distributed selection (a ``percentile_approx`` bracket, exact counts, and a small
  collect of the rows inside the bracket), so there is no global sort or window: assignment is
  then a projection comparing each row's ``(hash, key)`` with the two boundaries.
* ``mode="hash"`` thresholds the hash as a uniform number: no extra pass, proportions are only
  expected ones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import seeded_hash, seeded_uniform

ACCURACY = 10_000
MAX_COLLECTED_ROWS = 200_000
_GRID = 1000


def split_sizes(n: int, test_fraction: float = 0.2, validate_fraction: float = 0.3) -> tuple[int, int, int]:
    """``(train, validate, test)`` sizes: test ``ceil(0.2 n)``, validate ``ceil(0.3 (n - test))``."""
    test = math.ceil(test_fraction * n)
    validate = math.ceil(validate_fraction * (n - test))
    return n - test - validate, validate, test


def _order_statistics(keyed: DataFrame, n: int, ranks: list[int]) -> dict[int, tuple[int, int]]:
    """``{rank: (hash, key)}`` for 0-based ranks in ``(h, k)`` order, by bracket-and-collect."""
    eps = 2.0 / ACCURACY
    probes = sorted({min(1.0, max(0.0, r / max(n, 1) + d)) for r in ranks for d in (-eps, eps)})
    approx = dict(zip(probes, keyed.agg(F.percentile_approx("h", probes, ACCURACY)).collect()[0][0]))
    brackets = {r: [approx[min(1.0, max(0.0, r / max(n, 1) - eps))], approx[min(1.0, max(0.0, r / max(n, 1) + eps))]]
                for r in ranks}
    result: dict[int, tuple[int, int]] = {}
    while len(result) < len(ranks):
        todo = [r for r in ranks if r not in result]

        def inside(r):
            lo, hi = brackets[r]
            c = F.lit(True)
            if lo is not None:
                c = c & (F.col("h") >= F.lit(lo))
            if hi is not None:
                c = c & (F.col("h") <= F.lit(hi))
            return c

        def below(r):
            lo = brackets[r][0]
            return F.lit(False) if lo is None else F.col("h") < F.lit(lo)

        counts = keyed.agg(*[F.count_if(below(r)).alias(f"b{j}") for j, r in enumerate(todo)],
                           *[F.count_if(inside(r)).alias(f"m{j}") for j, r in enumerate(todo)]).collect()[0]
        widened = False
        for j, r in enumerate(todo):
            b, m = counts[f"b{j}"], counts[f"m{j}"]
            if b > r:
                brackets[r][0] = None
                widened = True
            if b + m <= r:
                brackets[r][1] = None
                widened = True
        if widened:
            continue
        total = sum(counts[f"m{j}"] for j in range(len(todo)))
        if total > MAX_COLLECTED_ROWS:
            grid = [g / _GRID for g in range(_GRID + 1)]
            for j, r in enumerate(todo):
                b, m = counts[f"b{j}"], max(counts[f"m{j}"], 1)
                q = keyed.where(inside(r)).agg(F.percentile_approx("h", grid, ACCURACY)).collect()[0][0]
                lo_j = max(0, math.floor(((r - b) / m - eps) * _GRID))
                hi_j = min(_GRID, math.ceil(((r - b + 1) / m + eps) * _GRID))
                brackets[r] = [q[lo_j], q[hi_j]]
            continue
        entries = [F.when(inside(r), F.lit(j)) for j, r in enumerate(todo)]
        rows = (keyed.select("h", "k", F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())).alias("j"))
                     .collect())
        for j, r in enumerate(todo):
            pairs = sorted((row["h"], row["k"]) for row in rows if row["j"] == j)
            result[r] = pairs[r - counts[f"b{j}"]]
    return result


def three_way_split(df: DataFrame, key: str, seed: int = 123, test_fraction: float = 0.2,
                    validate_fraction: float = 0.3, mode: str = "exact", out_col: str = "split") -> DataFrame:
    """Add ``split`` ('train', 'validate' or 'test'); ``key`` must be unique and non-null."""
    h = seeded_hash(seed, key)
    if mode == "hash":
        u = seeded_uniform(seed, key)
        test_cut = test_fraction
        val_cut = test_fraction + validate_fraction * (1 - test_fraction)
        return df.withColumn(out_col, F.when(u < test_cut, "test").when(u < val_cut, "validate").otherwise("train"))
    if mode != "exact":
        raise ValueError("mode is 'exact' or 'hash'")
    keyed = df.select(h.alias("h"), F.col(key).cast("long").alias("k"))
    n = keyed.count()
    _, n_val, n_test = split_sizes(n, test_fraction, validate_fraction)
    ranks = [r for r in (n_test - 1, n_test + n_val - 1) if 0 <= r < n]
    stats = _order_statistics(keyed, n, ranks) if ranks else {}

    def at_or_before(bound):
        bh, bk = bound
        return (h < F.lit(bh)) | ((h == F.lit(bh)) & (F.col(key).cast("long") <= F.lit(bk)))

    label = F.lit("train")
    if n_test + n_val > 0:
        label = F.when(at_or_before(stats[n_test + n_val - 1]), F.lit("validate")).otherwise(label)
    if n_test > 0:
        label = F.when(at_or_before(stats[n_test - 1]), F.lit("test")).otherwise(label)
    return df.withColumn(out_col, label)
