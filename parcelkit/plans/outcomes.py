"""What became of every recorded sale: kept for modelling, or the preparation step that dropped it."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import clean_double, non_null_count
from ..operators.features import age_from_year, within_ranges
from ..operators.relational import group_max, lookup_enrich, with_sale_date
from ..operators.skew import hot_key_join
from ..sources.snapshot import materialize
from . import housing as H

LOG = logging.getLogger(__name__)

#: How far a sale can get with a parcel record, in the order of the preparation steps.
STEPS = ["no_parcel", "other_land_use", "no_coordinates", "sparse", "too_small", "out_of_range", "kept"]
_ERROR_RANGE = {"logerror": H.PLAUSIBLE_RANGES["logerror"]}


def _furthest_steps(parcels: DataFrame, lookups: dict[str, DataFrame], kept: list[str], threshold: int) -> DataFrame:
    """One row per parcel: the position in ``STEPS`` that a sale reaches with its best record, apart for a sale
    without a ``logerror`` (``missing``), with a plausible one and with an implausible one."""
    has_place = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    records = clean_double(lookup_enrich(parcels.withColumn("has_place", has_place), lookups))
    filled = non_null_count(records, [c for c in kept if c not in ("logerror", "transactiondate")]) + 1  # the sale has a date
    ranges = {c: r for c, r in H.PLAUSIBLE_RANGES.items() if c not in ("logerror", "home_age")}
    raw = {new: old for old, new in H.RENAMES.items()}
    in_range = (within_ranges({raw[c]: r for c, r in ranges.items()})
                & within_ranges({"home_age": H.PLAUSIBLE_RANGES["home_age"]}))
    facts = records.withColumn("home_age", age_from_year("yearbuilt", H.AS_OF_YEAR)).select(
        "parcelid", "has_place", filled.alias("filled"), in_range.alias("in_range"),
        F.coalesce(F.col("propertylandusedesc") == H.LAND_USE, F.lit(False)).alias("right_use"),
        F.coalesce(F.col("calculatedfinishedsquarefeet") >= H.MIN_LIVING_SQ_FEET, F.lit(False)).alias("large"))

    def step(error_recorded: int, error_plausible: bool) -> Column:
        return (F.when(~F.col("right_use"), 1).when(~F.col("has_place"), 2)
                .when(F.col("filled") + error_recorded < threshold, 3).when(~F.col("large"), 4)
                .when(~(F.col("in_range") & F.lit(error_plausible)), 5).otherwise(6))

    return facts.groupBy("parcelid").agg(F.max(step(0, True)).alias("missing"), F.max(step(1, True)).alias("plausible"),
                                         F.max(step(1, False)).alias("implausible"))


def sale_outcomes(parcels: DataFrame, sales: DataFrame, lookups: dict[str, DataFrame], acquired: DataFrame) -> DataFrame:
    """``id, parcelid, outcome`` of every sale; re-delivered copies count once.

    The outcome is the first that applies: ``no_date``, ``superseded`` (the parcel has a later sale), ``after_cutoff``,
    then one of ``STEPS``. With several records of a parcel, the one that gets furthest decides. ``acquired`` is the
    acquisition that cleaning starts from; it settles which columns a row must fill.

    Parcels and sales are both reduced to one row per parcel before they meet, so a much-sold parcel costs one row there.
    """
    kept, threshold = H.dense_columns(clean_double(acquired))
    dated = with_sale_date(sales, out_col="sold").select(
        "id", "parcelid", F.nanvl(F.col("logerror"), F.lit(None).cast("double")).alias("logerror"), "sold").dropDuplicates(["id"])
    latest = group_max(with_sale_date(sales, out_col="sold"), "parcelid", "sold", "latest")
    parcel = materialize(latest.join(_furthest_steps(parcels, lookups, kept, threshold), "parcelid", "left"), "parcel-steps")
    reached = (F.when(F.col("logerror").isNull(), F.col("missing")).when(within_ranges(_ERROR_RANGE), F.col("plausible"))
               .otherwise(F.col("implausible")))
    outcome = (F.when(F.col("sold") < F.col("latest"), "superseded").when(F.col("sold") > F.lit(H.SALE_CUTOFF), "after_cutoff")
               .otherwise(F.element_at(F.array(*map(F.lit, STEPS)), F.coalesce(reached, F.lit(0)) + 1)))
    judged = hot_key_join(dated.where("sold IS NOT NULL"), parcel, "parcelid", probe=sales.select("parcelid"))
    undated = dated.where("sold IS NULL").select("id", "parcelid", F.lit("no_date").alias("outcome"))
    return judged.select("id", "parcelid", outcome.alias("outcome")).union(undated)


def reported_outcomes(parcels: DataFrame, sales: DataFrame, lookups: dict[str, DataFrame], acquired: DataFrame) -> DataFrame:
    """:func:`sale_outcomes`; the number of sales for each outcome is logged."""
    found = materialize(sale_outcomes(parcels, sales, lookups, acquired), "sale-outcomes")
    for r in found.groupBy("outcome").count().orderBy(F.col("count").desc()).collect():
        LOG.info("%s: %d sales", r["outcome"], r["count"])
    return found
