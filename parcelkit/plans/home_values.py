"""Models of homes applied to every single-family home, sold or not: expected values and expected sale errors."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import nan_to_null
from ..operators import tweedie as TW
from ..operators.features import age_from_year
from ..sources.snapshot import materialize
from . import housing as H

LOG = logging.getLogger(__name__)

VALUE = "taxvaluedollarcnt"
VALUE_FEATURES = ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet", "yearbuilt"]
#: Estimate columns and the variance powers of their models.
VALUE_MODELS = {"tweedie_1": 1.0, "tweedie_1_5": 1.5, "tweedie_2": 2.0}


def single_family(parcels: DataFrame, land_use: DataFrame) -> DataFrame:
    """Parcel records of single-family homes; the few land-use codes that mean this are joined."""
    codes = land_use.where(F.col("propertylandusedesc") == F.lit(H.LAND_USE)).select("propertylandusetypeid")
    return parcels.join(codes, "propertylandusetypeid", "left_semi")


def plausible(columns: list[str]) -> Column:
    """Whether raw parcel columns are all recorded and, like the age of the home, within the ranges that sales
    for modelling keep to. Models have seen no other homes. Never null."""
    out = F.lit(True)
    for c in columns:
        low, high = H.PLAUSIBLE_RANGES[H.RENAMES[c]]
        out = out & nan_to_null(c).between(low, high)
        if c == "yearbuilt":
            out = out & age_from_year(c, H.AS_OF_YEAR).between(*H.PLAUSIBLE_RANGES["home_age"])
    return F.coalesce(out, F.lit(False))


def estimate_values(homes: DataFrame, key: str = "id", split_col: str = "split", train: str = "train") -> DataFrame:
    """``key``, the split, the recorded value (NaN as null) and one estimate for each of ``VALUE_MODELS``.

    Each model is fitted on the plausible homes of ``train`` with a plausible value above 0, and gives every
    plausible home an expected value in dollars. Other homes get null."""
    rows = materialize(homes.select(key, split_col, *[F.col(c).cast("double").alias(c) for c in VALUE_FEATURES],
                                    nan_to_null(F.col(VALUE).cast("double")).alias(VALUE), plausible(VALUE_FEATURES).alias("usable")), "homes")
    known = materialize(rows.where((F.col(split_col) == train) & F.col("usable") & (F.col(VALUE) > 0) & plausible([VALUE]))
                        .select(*VALUE_FEATURES, VALUE), "valued-homes")
    models = {name: TW.fit_tweedie(known, VALUE_FEATURES, VALUE, power) for name, power in VALUE_MODELS.items()}
    return rows.select(key, split_col, VALUE, *[F.when(F.col("usable"), m.predict()).alias(name) for name, m in models.items()])


def value_errors(estimates: DataFrame, split_col: str = "split", train: str = "train") -> DataFrame:
    """RMSE of each model and of the train mean on every split, over homes that have an estimate and a plausible
    value: ``split, n, baseline`` and one column for each model."""
    scored = estimates.where(F.col("tweedie_1").isNotNull() & (F.col(VALUE) > 0) & plausible([VALUE]))
    mean = scored.where(F.col(split_col) == train).agg(F.avg(VALUE)).first()[0]
    guesses = {"baseline": F.lit(mean).cast("double"), **{m: F.col(m) for m in VALUE_MODELS}}
    return scored.groupBy(split_col).agg(F.count("*").alias("n"), *[
        F.sqrt(F.avg((F.col(VALUE) - g) * (F.col(VALUE) - g))).alias(name) for name, g in guesses.items()])


def reported_values(homes: DataFrame) -> DataFrame:
    """:func:`estimate_values` without the recorded value; the models' errors on every split are logged."""
    estimates = materialize(estimate_values(homes), "home-values")
    for r in value_errors(estimates).orderBy("split").collect():
        LOG.info("home value RMSE on %s (%d homes): %s", r.split, r.n, {k: round(v) for k, v in r.asDict().items() if k not in ("split", "n")})
    return estimates.drop(VALUE)
