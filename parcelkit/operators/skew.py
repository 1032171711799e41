"""Equi-joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task. When a single parcel carries a tenth (or a
third) of all sales, that task does a tenth of the whole join. :func:`hot_key_join` splits the
work instead:

1. **Hot keys** are those with more rows than one task should take. They come from exact counts by key, which partial
   aggregation keeps cheap; a caller that has grouped the rows already passes its own counts.
2. **Hot rows** join the other side's rows of those keys. That slice is counted first; under
   ``max_broadcast_cells`` values it is broadcast (a proven bound), so the hot rows never shuffle.
   Above the bound, hot rows are dealt into as many parts as the hottest key needs tasks, and the other side's rows are
   repeated once per part.
3. **All other rows** join normally (sort-merge, with AQE).

The two parts are disjoint by key, so their union is exactly the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a task takes without being split: some tens of megabytes.
ROWS_PER_TASK = 500_000
#: Keys treated apart, hottest first. They become a literal in the plan.
MAX_HOT_KEYS = 10_000
# Values in a broadcast slice: tens of megabytes for numbers and short codes.
MAX_BROADCAST_CELLS = 4_000_000


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """``key`` and its number of ``rows``."""
    return df.groupBy(key).agg(F.count("*").alias("rows"))


def hot_keys(counts: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> dict:
    """Keys with more than ``rows_per_task`` rows, and how many they have."""
    found = (counts.where((F.col("rows") > rows_per_task) & F.col(key).isNotNull())
                   .orderBy(F.col("rows").desc(), key).select(key, "rows").limit(MAX_HOT_KEYS).collect())
    return {r[0]: r[1] for r in found}


def hot_key_join(big: DataFrame, other: DataFrame, key: str | list[str], how: str = "inner", *,
                 rows_per_task: int = ROWS_PER_TASK, max_broadcast_cells: int = MAX_BROADCAST_CELLS,
                 probe: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """``big.join(other, key, how)`` for ``how`` in inner / left_semi, with hot keys of ``big``
    split off as described in the module notes. Columns as ``DataFrame.join`` on key names.

    ``key`` is one column or several; the first of several decides which rows are hot. Rows are counted in ``probe``
    (default ``big``): pass a cheap scan of the table ``big`` comes from when ``big`` itself is expensive to
    compute. ``counts`` replaces this by a table with the first key column and ``rows``."""
    if how not in ("inner", "left_semi"):
        raise ValueError("hot_key_join supports inner and left_semi joins")
    keys = [key] if isinstance(key, str) else list(key)
    hot = hot_keys(key_counts(big if probe is None else probe, keys[0]) if counts is None else counts, keys[0], rows_per_task)
    if not hot:
        return big.join(other, keys, how)
    is_hot = F.col(keys[0]).isin(list(hot))
    cold = big.where(~is_hot).join(other.where(~is_hot), keys, how)
    big_hot, other_hot = big.where(is_hot), other.where(is_hot)
    if other_hot.count() * len(other_hot.columns) <= max_broadcast_cells:
        return cold.unionByName(big_hot.join(F.broadcast(other_hot), keys, how))
    parts = -(-max(hot.values()) // rows_per_task)
    # By position, so that identical rows spread too.
    dealt = big_hot.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int"))
    spread = other_hot.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return cold.unionByName(dealt.join(spread, [*keys, "_part"], how).drop("_part"))
