"""Loading the parcel, sale and lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PARCELS = "properties_2017"
SALES = "predictions_2017"

# The seven code lookups: table name, code column, description column.
LOOKUPS = [
    ("airconditioningtype", "airconditioningtypeid", "airconditioningdesc"),
    ("architecturalstyletype", "architecturalstyletypeid", "architecturalstyledesc"),
    ("buildingclasstype", "buildingclasstypeid", "buildingclassdesc"),
    ("heatingorsystemtype", "heatingorsystemtypeid", "heatingorsystemdesc"),
    ("propertylandusetype", "propertylandusetypeid", "propertylandusedesc"),
    ("storytype", "storytypeid", "storydesc"),
    ("typeconstructiontype", "typeconstructiontypeid", "typeconstructiondesc"),
]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def parcels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PARCELS)


def sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SALES)


def lookups(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The lookup tables keyed by their code column."""
    return {code: read_table(spark, root, table).select(code, desc) for table, code, desc in LOOKUPS}
