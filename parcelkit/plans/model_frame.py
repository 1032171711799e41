"""The sale-level modelling frame: one row per sale record with its parcel's measures."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import nan_to_null, parse_sale_date
from ..operators.skew import hot_key_join


def first_parcel_record(parcels: DataFrame, key: str = "parcelid") -> DataFrame:
    """For parcels with several records, keep the one with the smallest ``id``."""
    first = parcels.groupBy(key).agg(F.min("id").alias("id"))
    return parcels.join(first, [key, "id"], "left_semi")


def sale_model_frame(sales: DataFrame, parcels: DataFrame, features: list[str], target: str = "logerror",
                     extra: list[str] | tuple[str, ...] = (), cutoff: _dt.date = _dt.date(2017, 12, 31),
                     key: str = "parcelid") -> DataFrame:
    """One row per distinct sale record id with a non-null target and a sale date on or before
    ``cutoff``, joined to its parcel's first record; rows with a missing (NULL or NaN) feature drop
    out. Columns: ``id`` (the sale id), ``parcelid``, ``transaction_date``, the target, the
    features and any ``extra`` parcel columns (NaN turned to NULL).

    Re-delivered copies share an id and are collapsed by a shuffle on ``id`` (near-unique, so no
    skew). The hot parcel's many sales meet its parcel row through the hot-key join, not one task.
    """
    s = (sales.select("id", key, target, parse_sale_date("transactiondate").alias("transaction_date"))
              .where(F.col(target).isNotNull() & ~F.isnan(target) & F.col("transaction_date").isNotNull()
                     & (F.col("transaction_date") <= F.lit(cutoff)))
              .dropDuplicates(["id"]))
    wanted = list(dict.fromkeys([*features, *extra]))
    p = first_parcel_record(parcels.select("id", key, *wanted), key).drop("id")
    p = p.select(key, *[nan_to_null(F.col(c)).alias(c) if dict(p.dtypes)[c] in ("double", "float") else F.col(c)
                        for c in wanted])
    frame = hot_key_join(s, p, key, probe=sales.select(key))
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull()
    return frame.where(complete).select("id", key, "transaction_date", target, *wanted)
