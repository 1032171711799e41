"""Exact and approximate quantiles of many columns at once.

Spark's exact ``percentile`` aggregate buffers every value of a group in one task, which does not
survive a column with billions of values. Exact quantiles here are found by distributed
selection instead:

1. One aggregate computes, per column, the exact count ``n`` and ``percentile_approx`` probes just
   below and above each wanted rank. Their known rank error brackets every wanted order
   statistic between two values ``lo`` and ``hi``.
2. One aggregate counts, per target, the values below ``lo`` and groups the values inside
   ``[lo, hi]`` by value (partial aggregation collapses repeated values on the map side). Only
   these few groups reach the driver, which walks their cumulative counts to the exact order
   statistics and interpolates.

The number of groups collected is capped; if a bracket is too wide (very large inputs), it is
narrowed with another ``percentile_approx`` pass over the bracket's rows only. Brackets are
verified with exact counts, so the result never depends on the sketch being right.

Quantiles follow the linear rule: with ``n`` sorted values ``v0..v(n-1)`` and ``h = p(n-1)``, the
``p``-quantile is ``v(i) + f (v(i+1) - v(i))`` for ``i = floor(h)`` and ``f = h - i``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import sql_double, sql_value
from ..sources.snapshot import materialize

ACCURACY = 10_000
MAX_COLLECTED_GROUPS = 200_000
_GRID = 1000


@dataclass
class _Target:
    tid: int
    column: str
    ranks: tuple[int, ...]           # 0-based order statistics needed
    lo: float | None = None          # None means unbounded
    hi: float | None = None
    # Targets of one column share merged brackets; a target's own rows are those of its span.
    values: dict[int, float] = field(default_factory=dict)


def _value(col: str) -> str:
    return sql_value(col)


def _needed_ranks(n: int, p: float) -> tuple[int, float]:
    h = p * (n - 1)
    i = math.floor(h)
    return i, h - i


def _in_bracket(t: _Target) -> str:
    v = _value(t.column)
    cond = [f"{v} IS NOT NULL"]
    if t.lo is not None:
        cond.append(f"{v} >= {sql_double(t.lo)}")
    if t.hi is not None:
        cond.append(f"{v} <= {sql_double(t.hi)}")
    return "(" + " AND ".join(cond) + ")"


def _below(t: _Target) -> str:
    return "false" if t.lo is None else f"({_value(t.column)} < {sql_double(t.lo)})"


def _explode_targets(df: DataFrame, entries: list[str]) -> DataFrame:
    """One row per (row, target) pair whose entry is not NULL; ``entries`` are SQL struct texts."""
    arr = "filter(array(" + ", ".join(entries) + "), x -> x IS NOT NULL)"
    return df.select(F.explode(F.expr(arr)).alias("e")).select("e.*")


def _merged_brackets(targets: list[_Target]) -> dict[str, list[list]]:
    """Per column, its targets' brackets sorted and merged where they overlap: ``[lo, hi, [tids]]``
    with ``None`` for an open end."""
    by_col: dict[str, list[_Target]] = {}
    for t in targets:
        by_col.setdefault(t.column, []).append(t)
    out: dict[str, list[list]] = {}
    for c, ts in by_col.items():
        spans = sorted(([t.lo, t.hi, [t.tid]] for t in ts),
                       key=lambda b: -math.inf if b[0] is None else b[0])
        merged: list[list] = []
        for lo, hi, tids in spans:
            if merged:
                plo, phi, ptids = merged[-1]
                if phi is None or lo is None or lo <= phi:
                    merged[-1] = [plo, None if (phi is None or hi is None) else max(phi, hi), ptids + tids]
                    continue
            merged.append([lo, hi, tids])
        out[c] = merged
    return out


def _region_sql(v: str, spans: list[list]) -> str:
    """Region code of value expression ``v`` against sorted disjoint spans (even: outside, odd:
    inside span ``(code - 1) / 2``)."""
    parts = []
    for j, (lo, hi, _) in enumerate(spans):
        if lo is not None:
            parts.append(f"WHEN {v} < {sql_double(lo)} THEN {2 * j}")
        parts.append(f"WHEN {v} <= {sql_double(hi)} THEN {2 * j + 1}" if hi is not None else f"ELSE {2 * j + 1}")
        if hi is None:
            break
    else:
        parts.append(f"ELSE {2 * len(spans)}")
    return f"(CASE WHEN {v} IS NULL THEN NULL {' '.join(parts)} END)"


def _collect_brackets(df: DataFrame, targets: list[_Target]) -> list | None:
    """``(tid, below, v, count)`` groups for all targets, or None if too many to collect.

    One ``stack`` row per (row, column) carries the value's region against that column's merged
    brackets; grouping by (column, region, value-if-inside) counts everything below each bracket
    and every distinct value inside it in a single partial-aggregated pass."""
    spans = _merged_brackets(targets)
    columns = list(spans)
    # Small projections first (clean value, then region), so every step stays in generated code.
    vals = df.selectExpr(*[f"{_value(c)} AS v{i}" for i, c in enumerate(columns)])
    regions = vals.selectExpr(*[f"{_region_sql(f'v{i}', spans[c])} AS r{i}" for i, c in enumerate(columns)],
                              *[f"v{i}" for i in range(len(columns))])
    tagged = regions.selectExpr(*[f"r{i}" for i in range(len(columns))],
                                *[f"CASE WHEN r{i} % 2 = 1 THEN v{i} END AS w{i}" for i in range(len(columns))])
    stack_args = [f"{i}, r{i}, w{i}" for i in range(len(columns))]
    long = tagged.selectExpr(f"stack({len(columns)}, {', '.join(stack_args)}) AS (c, region, v)")
    groups = (long.where("region IS NOT NULL").groupBy("c", "region", "v").count()
                  .limit(MAX_COLLECTED_GROUPS + 1).collect())
    if len(groups) > MAX_COLLECTED_GROUPS:
        return None
    out = []
    for g in groups:
        c = columns[g["c"]]
        region = g["region"]
        for j, (_, _, tids) in enumerate(spans[c]):
            for tid in tids:
                if region < 2 * j + 1:
                    out.append({"tid": tid, "below": True, "v": None, "count": g["count"]})
                elif region == 2 * j + 1:
                    out.append({"tid": tid, "below": False, "v": g["v"], "count": g["count"]})
    return out


def _narrow(df: DataFrame, targets: list[_Target]) -> None:
    """Shrink wide brackets: exact counts per bracket, then a sketch over the bracket's rows only,
    probed on a fixed grid; the probes around each wanted rank become the new bracket."""
    counts = df.selectExpr(*[f"count_if({_below(t)}) AS b{t.tid}" for t in targets],
                           *[f"count_if({_in_bracket(t)}) AS m{t.tid}" for t in targets]).collect()[0]
    entries = [f"CASE WHEN {_in_bracket(t)} THEN named_struct('tid', {t.tid}, 'v', {_value(t.column)}) END"
               for t in targets]
    long = _explode_targets(df, entries)
    grid = [j / _GRID for j in range(_GRID + 1)]
    rows = long.groupBy("tid").agg(F.percentile_approx("v", grid, ACCURACY).alias("q")).collect()
    by_tid = {t.tid: t for t in targets}
    for r in rows:
        t = by_tid[r["tid"]]
        below, m = counts[f"b{t.tid}"], max(counts[f"m{t.tid}"], 1)
        lo_rel = (min(t.ranks) - below) / m - 2.0 / ACCURACY
        hi_rel = (max(t.ranks) - below + 1) / m + 2.0 / ACCURACY
        lo_j = max(0, math.floor(lo_rel * _GRID))
        hi_j = min(_GRID, math.ceil(hi_rel * _GRID))
        t.lo, t.hi = r["q"][lo_j], r["q"][hi_j]


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float] | tuple[float, ...] = (0.25, 0.5, 0.75)
                    ) -> dict[str, tuple[int, list[float | None]]]:
    """``{column: (n, [quantile per prob])}`` over non-null, non-NaN values; ``n = 0`` gives None."""
    probs = list(probs)
    if not columns:
        return {}
    eps = 2.0 / ACCURACY
    probe_ps = sorted({min(1.0, max(0.0, q)) for p in probs for q in (p - eps, p + eps)})
    probe_sql = "array(" + ", ".join(sql_double(q) for q in probe_ps) + ")"
    vals = df.selectExpr(*[f"{_value(c)} AS v{i}" for i, c in enumerate(columns)])
    first = vals.selectExpr(*[f"count(v{i}) AS n{i}" for i in range(len(columns))],
                            *[f"percentile_approx(v{i}, {probe_sql}, {ACCURACY}) AS a{i}"
                              for i in range(len(columns))]).collect()[0]
    n_of = {c: int(first[f"n{i}"]) for i, c in enumerate(columns)}
    targets: list[_Target] = []
    plan: dict[tuple[str, float], tuple[int, float]] = {}
    for i, c in enumerate(columns):
        n = n_of[c]
        if n == 0:
            continue
        approx = dict(zip(probe_ps, first[f"a{i}"]))
        for p in probs:
            r, f = _needed_ranks(n, p)
            ranks = (r, r + 1) if f > 0 and r + 1 < n else (r,)
            t = _Target(len(targets), c, ranks, approx[min(1.0, max(0.0, p - eps))],
                        approx[min(1.0, max(0.0, p + eps))])
            targets.append(t)
            plan[(c, p)] = (t.tid, f)

    pending = list(targets)
    while pending:
        groups = _collect_brackets(df, pending)
        if groups is None:
            _narrow(df, pending)
            continue
        by_tid: dict[int, list] = {t.tid: [] for t in pending}
        below: dict[int, int] = {t.tid: 0 for t in pending}
        for g in groups:
            if g["below"]:
                below[g["tid"]] += g["count"]
            else:
                by_tid[g["tid"]].append((g["v"], g["count"]))
        retry = []
        for t in pending:
            vals = sorted(by_tid[t.tid])
            inside = sum(cnt for _, cnt in vals)
            ok_lo = below[t.tid] <= min(t.ranks)
            ok_hi = below[t.tid] + inside > max(t.ranks)
            if not (ok_lo and ok_hi):
                if not ok_lo:
                    t.lo = None
                if not ok_hi:
                    t.hi = None
                retry.append(t)
                continue
            for r in t.ranks:
                seen = below[t.tid]
                for v, cnt in vals:
                    seen += cnt
                    if seen > r:
                        t.values[r] = v
                        break
        pending = retry

    by_id = {t.tid: t for t in targets}
    out: dict[str, tuple[int, list[float | None]]] = {}
    for c in columns:
        qs: list[float | None] = []
        for p in probs:
            if n_of[c] == 0:
                qs.append(None)
                continue
            tid, f = plan[(c, p)]
            t = by_id[tid]
            a = t.values[t.ranks[0]]
            qs.append(a if len(t.ranks) == 1 else a + f * (t.values[t.ranks[1]] - a))
        out[c] = (n_of[c], qs)
    return out


def grouped_quantiles(df: DataFrame, keys: list[str], columns: list[str], probs: list[float] | tuple[float, ...] = (0.5,)) -> DataFrame:
    """Exact quantiles of ``columns`` in every group of ``keys``: ``keys``, ``column_name``, ``n`` and ``quantiles``
    (an array, one entry for each of ``probs``). Null and NaN are skipped; a group without values has no row.

    For any number of groups of any size. Equal values are counted first. Spark then sorts groups and values together into
    ranges, so a large group spreads over many of them. The sizes of a group's pieces tell which hold the wanted order
    statistics, and only those are numbered. Nothing reaches the driver, and no task gets a whole large group."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.expr(_value(c)).alias("v")) for c in columns])
    counts = (df.select(F.struct(*keys).alias("g"), F.explode(values).alias("e")).select("g", "e.*").where("v IS NOT NULL")
              .groupBy("g", "column_name", "v").agg(F.count("*").alias("held")))
    group = ["g", "column_name"]
    # Written before it is sorted into ranges, since the bounds come from a sample that would compute it once more.
    ranges = materialize(materialize(counts, "value-counts").repartitionByRange(*group, "v")
                         .withColumn("piece", F.spark_partition_id()), "value-ranges")

    of_group = Window.partitionBy(*group)
    pieces = ranges.groupBy(*group, "piece").agg(F.sum("held").alias("size")).select(
        *group, "piece", "size", F.sum("size").over(of_group).alias("n"),
        (F.sum("size").over(of_group.orderBy("piece")) - F.col("size")).alias("before"))
    place = [f"{sql_double(p)} * (n - 1)" for p in probs]
    wanted = F.expr("array(" + ", ".join(f"floor({h}), ceil({h})" for h in place) + ")")
    needed = pieces.where(F.exists(wanted, lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("size"))))
    numbered = ranges.join(needed.drop("size"), [*group, "piece"]).withColumn(
        "upto", F.col("before") + F.sum("held").over(Window.partitionBy(*group, "piece").orderBy("v")))

    def at(rank: str):
        return f"max(CASE WHEN {rank} >= upto - held AND {rank} < upto THEN v END)"

    found = numbered.groupBy(*group).agg(F.first("n").alias("n"), *[
        F.expr(at(f"{edge}({h})")).alias(f"{edge}{i}") for i, h in enumerate(place) for edge in ("floor", "ceil")])
    quantiles = [f"floor{i} + ({h} - floor({h})) * (ceil{i} - floor{i})" for i, h in enumerate(place)]
    return found.select(*[F.col("g")[k].alias(k) for k in keys], "column_name", "n",
                        F.expr("array(" + ", ".join(quantiles) + ")").alias("quantiles"))


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float] | tuple[float, ...] = (0.25, 0.5, 0.75),
                     accuracy: int = ACCURACY) -> DataFrame:
    """One aggregate: exact counts and ``percentile_approx`` (rank error at most ``n / accuracy``),
    returned lazily as one row per column: ``column_name``, ``n``, then one column per prob."""
    probs = list(probs)
    probe_sql = "array(" + ", ".join(sql_double(q) for q in probs) + ")"
    agg = df.selectExpr(*[f"count({_value(c)}) AS n{i}" for i, c in enumerate(columns)],
                        *[f"percentile_approx({_value(c)}, {probe_sql}, {accuracy}) AS a{i}"
                          for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"a{i}").alias("q"))
                     for i, c in enumerate(columns)])
    return agg.select(F.inline(rows)).select("column_name", "n", *[F.col("q")[j].alias(f"p{j}") for j in range(len(probs))])


def quartile_table(spark, results: dict[str, tuple[int, list[float | None]]]) -> DataFrame:
    """``column_name, n, q1, median, q3`` rows from :func:`exact_quantiles` results (p = .25, .5, .75)."""
    rows = [(c, n, *qs) for c, (n, qs) in results.items()]
    return spark.createDataFrame(rows, "column_name string, n bigint, q1 double, median double, q3 double")
