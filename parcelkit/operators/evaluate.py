"""Scoring predictions against a target: error reports, baselines, comparisons, histograms, samples.

Input is a wide prediction frame: one row per scored record with a key, the actual value, a
``split`` label and one column per model. Metrics are grouped aggregates over the wide frame
(one pass, grouped by split only, with every model's sums side by side), so rows are never
multiplied by the number of models before aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import round_half_even, seeded_hash
from .quantiles import exact_quantiles


def _sq(c):
    return c * c


def melt_predictions(wide: DataFrame, key: str, actual: str, models: list[str], baseline: str) -> DataFrame:
    """Long form: ``key, actual, cols (model), vals (prediction), baseline_prediction, residual``.

    ``baseline_prediction`` is the exact median of the wide frame's ``baseline`` column, found
    with the distributed quantile operator and attached as a literal. NULL predictions stay rows.
    """
    (_, (median,)) = exact_quantiles(wide, [baseline], (0.5,))[baseline]
    long = wide.select(key, actual, F.explode(F.array(*[
        F.struct(F.lit(m).alias("cols"), F.col(m).cast("double").alias("vals")) for m in models])).alias("m"))
    return long.select(key, F.col(actual).alias("actual"), "m.cols", "m.vals",
                       F.lit(median).cast("double").alias("baseline_prediction"),
                       (F.col(actual) - F.col("m.vals")).alias("residual"))


def mean_baseline(wide: DataFrame, actual: str, splits: tuple[str, ...] = ("train", "validate"),
                  decimals: int = 4) -> DataFrame:
    """Per split, the split's own target mean (rounded, ties to even) and the RMSE of predicting
    it: ``sqrt(var_pop + (mean - baseline)^2)``, one pass."""
    y = F.col(actual)
    g = (wide.where(F.col("split").isin(*splits) & y.isNotNull())
             .groupBy("split").agg(F.avg(y).alias("mean"), F.var_pop(y).alias("var"), F.count(y).alias("rows")))
    baseline = round_half_even("mean", decimals)
    return g.select("split", baseline.alias("baseline"),
                    F.sqrt(F.col("var") + _sq(F.col("mean") - baseline)).alias("rmse"), "rows")


def error_report(wide: DataFrame, actual: str, models: list[str], residual_decimals: int | None = 2) -> DataFrame:
    """Per model and split: ``n, sse, ess, tss, mse, rmse``.

    ``sse`` sums squared residuals rounded to ``residual_decimals`` (ties to even) first;
    ``ess = sum((p - mean(y))^2) = n (var_pop(p) + (mean(p) - mean(y))^2)``; ``tss = ess + sse``.
    """
    y = F.col(actual)
    aggs = [F.avg(y).alias("ybar")]
    for i, m in enumerate(models):
        p = F.col(m)
        r = y - p
        if residual_decimals is not None:
            r = round_half_even(r, residual_decimals)
        both = y.isNotNull() & p.isNotNull()
        aggs += [F.count(F.when(both, 1)).alias(f"n{i}"), F.sum(F.when(both, _sq(r))).alias(f"sse{i}"),
                 F.var_pop(F.when(both, p)).alias(f"vp{i}"), F.avg(F.when(both, p)).alias(f"mp{i}")]
    g = wide.groupBy("split").agg(*aggs)
    rows = []
    for i, m in enumerate(models):
        n = F.col(f"n{i}")
        ess = n * (F.col(f"vp{i}") + _sq(F.col(f"mp{i}") - F.col("ybar")))
        sse = F.coalesce(F.col(f"sse{i}"), F.lit(0.0))
        mse = F.try_divide(sse, n.cast("double"))
        rows.append(F.struct(F.lit(m).alias("model"), F.col("split"), n.alias("n"), sse.alias("sse"),
                             ess.alias("ess"), (ess + sse).alias("tss"), mse.alias("mse"), F.sqrt(mse).alias("rmse")))
    return g.select(F.inline(F.array(*rows)))


def model_comparison(wide: DataFrame, actual: str, models: list[str],
                     train: str = "train", validate: str = "validate") -> DataFrame:
    """Per model: train R-squared (``1 - SS_res / SS_tot`` with the train mean; NULL when
    ``SS_tot = 0``) and the train and validate RMSE of unrounded residuals. One global aggregate
    with split-conditional sums."""
    y = F.col(actual)
    is_t, is_v = F.col("split") == train, F.col("split") == validate
    aggs = [F.var_pop(F.when(is_t, y)).alias("vy"), F.count(F.when(is_t, y)).alias("ny")]
    for i, m in enumerate(models):
        e = _sq(y - F.col(m))
        aggs += [F.avg(F.when(is_t, e)).alias(f"mt{i}"), F.sum(F.when(is_t, e)).alias(f"st{i}"),
                 F.avg(F.when(is_v, e)).alias(f"mv{i}")]
    g = wide.agg(*aggs)
    sst = F.col("vy") * F.col("ny")
    rows = [F.struct(F.lit(m).alias("model"), F.when(sst != 0, F.lit(1.0) - F.col(f"st{i}") / sst).alias("train_r2"),
                     F.sqrt(F.col(f"mt{i}")).alias("train_rmse"), F.sqrt(F.col(f"mv{i}")).alias("validate_rmse"))
            for i, m in enumerate(models)]
    return g.select(F.inline(F.array(*rows)))


def split_scorecard(wide: DataFrame, actual: str, model: str, baseline: str,
                    splits: tuple[str, ...] = ("train", "validate", "test"), baseline_split: str = "train") -> DataFrame:
    """RMSE of ``baseline`` on ``baseline_split`` (stage 'baseline') and of ``model`` on each split,
    with ``relative_difference = (rmse - baseline_rmse) / baseline_rmse`` (NULL if that is 0).
    One global aggregate with split-conditional means."""
    y = F.col(actual)
    aggs = [F.avg(F.when(F.col("split") == baseline_split, _sq(y - F.col(baseline)))).alias("b")]
    aggs += [F.avg(F.when(F.col("split") == s, _sq(y - F.col(model)))).alias(f"m{i}") for i, s in enumerate(splits)]
    g = wide.agg(*aggs).select(F.sqrt("b").alias("base"), *[F.sqrt(f"m{i}").alias(f"r{i}") for i in range(len(splits))])
    stages = [F.struct(F.lit("baseline").alias("stage"), F.col("base").alias("rmse"))]
    stages += [F.struct(F.lit(s).alias("stage"), F.col(f"r{i}").alias("rmse")) for i, s in enumerate(splits)]
    out = g.select("base", F.inline(F.array(*stages)))
    return out.select("stage", "rmse", F.try_divide(F.col("rmse") - F.col("base"), F.col("base")).alias("relative_difference"))


def equal_width_histogram(wide: DataFrame, series: list[str], bins: int = 10) -> DataFrame:
    """Per series, ``bins`` equal-width bins over its own ``[min, max]`` (``[v - 0.5, v + 0.5]``
    for a constant series). Bin ``b`` holds ``[lower_b, upper_b)``; the last bin also holds the
    maximum. Empty bins are rows with count 0."""
    long = wide.select(F.explode(F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).cast("double").alias("v"))
                                           for s in series])).alias("e")).select("e.*").where(F.col("v").isNotNull())
    rng = long.groupBy("series").agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    lo = F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn"))
    hi = F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx"))
    rng = rng.select("series", lo.alias("lo"), hi.alias("hi"), ((hi - lo) / F.lit(float(bins))).alias("w"))

    def edge(j):
        return F.when(j >= bins, F.col("hi")).otherwise(F.col("lo") + j * F.col("w"))

    b0 = F.least(F.greatest(F.floor((F.col("v") - F.col("lo")) / F.col("w")), F.lit(0)), F.lit(bins - 1))
    tagged = long.join(F.broadcast(rng), "series").withColumn("b0", b0)
    fixed = (F.when((F.col("v") < edge(F.col("b0"))) & (F.col("b0") > 0), F.col("b0") - 1)
              .when((F.col("v") >= edge(F.col("b0") + 1)) & (F.col("b0") < bins - 1), F.col("b0") + 1)
              .otherwise(F.col("b0")))
    counts = tagged.select("series", (fixed + 1).cast("int").alias("bin")).groupBy("series", "bin").count()
    grid = rng.select("series", "lo", "hi", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select("series", "bin", edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"))
    return (grid.join(counts, ["series", "bin"], "left")
                .select("series", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def seeded_sample(df: DataFrame, size: int, seed: int, keys: list[str]) -> DataFrame:
    """``size`` distinct rows, uniformly without replacement: the rows with the smallest seeded hash
    of their key columns (ties broken by the keys). Planned as a top-k (each task keeps its own
    ``size`` best, one small merge), and independent of partitioning."""
    h = seeded_hash(seed, *keys)
    return df.withColumn("_h", h).orderBy("_h", *keys).limit(size).drop("_h")
