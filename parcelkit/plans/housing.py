"""Housing preset: the column names, constants and preparation steps for parcel sales.

The operators in :mod:`parcelkit.operators` are generic; this module binds them to the parcel
(``properties_2017``), sale (``predictions_2017``) and lookup tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import clean_double, integer_text, month_name, parse_sale_date, plain_decimal_text, recode
from ..operators.features import age_from_year, bin_by_edges, filter_minimum, filter_ranges, select_rename
from ..operators.missing import drop_sparse_rows, pack_presence, sparse_column_report
from ..operators.relational import acquire_latest_enriched
from ..sources import tables


AS_OF_YEAR = 2017
SALE_CUTOFF = _dt.date(2017, 12, 31)
LAND_USE = "Single Family Residential"

# County FIPS codes and their names.
COUNTY_NAMES = {6037.0: "LA County", 6059.0: "Orange County", 6111.0: "Ventura County"}

# The 14 working columns of the acquired sales, in order, and their readable names.
WORKING_COLUMNS = ["parcelid", "taxvaluedollarcnt", "logerror", "bathroomcnt", "bedroomcnt",
                   "calculatedfinishedsquarefeet", "fips", "latitude", "longitude", "lotsizesquarefeet",
                   "propertycountylandusecode", "rawcensustractandblock", "transactiondate", "yearbuilt"]
RENAMES = {
    "parcelid": "parcel_id",
    "taxvaluedollarcnt": "home_value",
    "bathroomcnt": "bathroom_count",
    "bedroomcnt": "bedroom_count",
    "calculatedfinishedsquarefeet": "living_sq_feet",
    "fips": "county_by_fips",
    "lotsizesquarefeet": "property_sq_feet",
    "propertycountylandusecode": "county_zoning_code",
    "rawcensustractandblock": "blockgroup_assignment",
    "transactiondate": "transaction_date",
    "yearbuilt": "year_built",
}

# Cleaning limits: columns more than 20% null go, rows need 80% of the remaining columns filled,
# and homes need at least 50 square feet of living area.
MAX_NULL_FRACTION = 0.20
MIN_ROW_FRACTION = 0.8
MIN_LIVING_SQ_FEET = 50

# Plausible inclusive ranges for cleaned sales; a missing value passes.
PLAUSIBLE_RANGES = {
    "home_value": (-443469.5, 1256382.5),
    "logerror": (-0.12, 0.14),
    "bedroom_count": (1.0, 5.5),
    "bathroom_count": (0.5, 4.5),
    "living_sq_feet": (-289.0, 3863.0),
    "property_sq_feet": (775.0, 13591.0),
    "year_built": (1906.0, 2022.0),
    "home_age": (1.0, 110.5),
}

# Published size ranges of living area (square feet) and building eras by home age (years).
SIZE_EDGES = [360.0, 1241.0, 1566.0, 2037.0, 3855.0]
SIZE_LABELS = ["360-1241", "1241-1566", "1566-2037", "2037-3855"]
ERA_EDGES = [2.0, 40.0, 57.0, 67.0, 110.0]
ERA_LABELS = ["New Century", "Late 20th Century", "Mid 20th Century", "Early 20th Century"]

# Measures whose quartiles describe the sales and parcels.
QUARTILE_SALE_COLUMNS = ["logerror"]
QUARTILE_PARCEL_COLUMNS = ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet",
                           "yearbuilt", "taxvaluedollarcnt"]

# Measures of cleaned sales that get capped at their fences.
CAPPED_COLUMNS = ["home_value", "logerror", "bathroom_count", "bedroom_count", "living_sq_feet",
                  "property_sq_feet", "year_built"]

# Model features, target and the parcel columns the imputer fills.
MODEL_FEATURES = ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "yearbuilt", "taxvaluedollarcnt"]
TARGET = "logerror"
def county_name(c):
    return recode(c, COUNTY_NAMES)


def size_bin(c):
    return bin_by_edges(c, SIZE_EDGES, SIZE_LABELS)


def era_bin(c):
    return bin_by_edges(c, ERA_EDGES, ERA_LABELS)


def acquire(spark: SparkSession, root: str) -> DataFrame:
    """Latest single-family sales (dated by the cutoff) joined to parcels and the seven lookups."""
    return acquire_latest_enriched(tables.parcels(spark, root), tables.sales(spark, root),
                                   tables.lookups(spark, root), land_use_label=LAND_USE, cutoff=SALE_CUTOFF)


def acquire_with_keys(spark: SparkSession, root: str) -> DataFrame:
    """:func:`acquire` plus the sale record id as ``sale_id`` (the parcel record id is ``id``)."""
    return acquire_latest_enriched(tables.parcels(spark, root), tables.sales(spark, root),
                                   tables.lookups(spark, root), land_use_label=LAND_USE, cutoff=SALE_CUTOFF,
                                   keep_sale_id=True)


def acquire_to_clean(spark: SparkSession, root: str) -> DataFrame:
    """:func:`acquire_with_keys` for cleaning, which only counts most columns: their values stay out of the joins.
    :func:`parcelkit.operators.missing.unpack_presence` gives every column back."""
    parcels, lookups = tables.parcels(spark, root), tables.lookups(spark, root)
    carried = [c for c in parcels.columns if c in ("id", *WORKING_COLUMNS, *lookups)]
    return acquire_latest_enriched(pack_presence(parcels, carried), tables.sales(spark, root), lookups, land_use_label=LAND_USE,
                                   cutoff=SALE_CUTOFF, keep_sale_id=True)


def clean_dataset_keyed(acquired: DataFrame) -> DataFrame:
    """:func:`clean_dataset` carrying ``property_id`` and ``sale_id`` first."""
    return clean_dataset(acquired, keys={"id": "property_id", "sale_id": "sale_id"}, added=("sale_id",))


def rename_working_columns(df: DataFrame) -> DataFrame:
    """The 14 working columns under their readable names, values and types unchanged."""
    return select_rename(df, WORKING_COLUMNS, RENAMES)


def cast_working_columns(df: DataFrame) -> DataFrame:
    """Exact text ids, county names and a date-typed sale date on renamed working columns."""
    casts = {
        "parcel_id": integer_text("parcel_id"),
        "county_by_fips": county_name("county_by_fips"),
        "blockgroup_assignment": plain_decimal_text("blockgroup_assignment", 6),
    }
    if dict(df.dtypes).get("transaction_date") == "string":
        casts["transaction_date"] = parse_sale_date("transaction_date")
    return df.withColumns(casts)


def dense_columns(acquired: DataFrame, max_null_fraction: float = MAX_NULL_FRACTION,
                  min_row_fraction: float = MIN_ROW_FRACTION) -> tuple[list[str], int]:
    """Columns of the acquisition that aren't too sparse, and how many of them a row must fill. One aggregate.
    Raises ``ValueError`` when a working column is too sparse."""
    kept, _ = sparse_column_report(acquired, max_null_fraction)
    lost = [c for c in WORKING_COLUMNS if c not in kept]
    if lost:
        raise ValueError(f"working columns pruned as too sparse: {lost}")
    return kept, int(min_row_fraction * len(kept))


def clean_dataset(acquired: DataFrame, max_null_fraction: float = MAX_NULL_FRACTION,
                  min_row_fraction: float = MIN_ROW_FRACTION, keys: dict[str, str] | None = None,
                  added: tuple[str, ...] = ()) -> DataFrame:
    """Prune sparse columns, then sparse rows, drop tiny homes, keep the 14 working columns
    renamed, and cast ids, county codes and dates. NaN counts as missing.

    ``keys`` maps key columns to carry to their output names; they come first. ``added`` names columns that
    aren't part of the acquisition proper, so that rows are kept or dropped just as without them. One aggregate decides the columns; everything after is lazy. Raises
    ``ValueError`` when a working column was pruned.
    """
    keys = keys or {}
    acquired = clean_double(acquired)
    kept, threshold = dense_columns(acquired.drop(*added), max_null_fraction, min_row_fraction)
    rows = drop_sparse_rows(acquired.select(*added, *kept), threshold, columns=kept)
    rows = filter_minimum(rows, "calculatedfinishedsquarefeet", MIN_LIVING_SQ_FEET)
    carried = [F.col(k).alias(v) for k, v in keys.items()]
    renamed = rows.select(*carried, *[F.col(c).alias(RENAMES.get(c, c)) for c in WORKING_COLUMNS])
    return cast_working_columns(renamed)


def with_age(df: DataFrame, year_col: str = "year_built") -> DataFrame:
    return df.withColumn("home_age", age_from_year(year_col, AS_OF_YEAR))


def in_range_sales(clean: DataFrame) -> DataFrame:
    """Cleaned sales with ``home_age``, minus rows outside the plausible ranges."""
    return filter_ranges(with_age(clean), PLAUSIBLE_RANGES)


def with_month(df: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    return df.withColumn("transaction_month", month_name(date_col))
