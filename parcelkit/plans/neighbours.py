"""How far off the price estimates were around each home."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import nan_to_null
from ..operators.nearest import nearest_places
from ..sources.snapshot import materialize

LOG = logging.getLogger(__name__)

NEIGHBOURS = 10


def sold_homes(sales: DataFrame) -> DataFrame:
    """One row for each sold parcel of cleaned sales with ``property_id`` and ``sale_id``: its mean ``logerror`` over distinct
    sales as ``value``, and the coordinates of its record with the smallest id. Sales without a ``logerror`` don't count."""
    known = sales.where(nan_to_null("logerror").isNotNull()).select(
        F.col("parcel_id").cast("bigint").alias("parcelid"), "sale_id", "property_id", "logerror", "latitude", "longitude")
    # By sale first: a parcel with very many sales then reaches the second grouping as partial sums.
    by_sale = known.groupBy("parcelid", "sale_id").agg(
        F.min("logerror").alias("logerror"), F.min(F.struct("property_id", "latitude", "longitude")).alias("record"))
    return (by_sale.groupBy("parcelid").agg(F.avg("logerror").alias("value"), F.min("record").alias("record"))
            .select("parcelid", "value", "record.latitude", "record.longitude"))


def nearby_sale_errors(homes: DataFrame, sold: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``id`` of every home with both coordinates, the number of ``neighbours`` (the ``k`` nearest sold homes of other parcels, or
    as many as exist), their ``mean_logerror`` and the distance to the last of them, ``farthest_m``.

    Without neighbours these are 0, null and null."""
    found = nearest_places(homes, sold, k)
    n = F.size("nearest")
    total = F.aggregate("nearest", F.lit(0.0), lambda a, o: a + o["value"])
    return found.select("id", n.alias("neighbours"), F.when(n > 0, total / n).alias("mean_logerror"),
                        F.when(n > 0, F.array_max("nearest")["metres"]).alias("farthest_m"))


def reported_nearby_errors(homes: DataFrame, sold: DataFrame) -> DataFrame:
    """:func:`nearby_sale_errors`; how well sold homes' own errors go with those around them is logged."""
    sold = materialize(sold, "sold-homes")
    out = materialize(nearby_sale_errors(homes, sold), "nearby-errors")
    first = homes.groupBy("parcelid").agg(F.min("id").alias("id"))
    r = out.join(first, "id").join(sold, "parcelid").agg(F.corr("value", "mean_logerror")).first()[0]
    LOG.info("correlation of sold homes' logerror with their neighbours' mean: %s", r)
    return out
