"""Joins, latest-record selection and lookup enrichment.

Scale notes
-----------
* Sales are skewed: one parcel can hold a large share of all rows. The latest-per-key operator
  therefore never partitions a window by parcel. One grouped aggregate gives each parcel's latest date and number of
  rows (partial aggregation collapses the hot parcel to one row per task); a semi-join on ``(key, date)`` keeps the
  matching rows, and the numbers of rows tell which parcels it must split.
* Parcel/sale joins go through :func:`parcelkit.operators.skew.hot_key_join`, which joins parcels with more sales than
  one task should take through a size-checked broadcast (or in several parts), so no single task receives a hot
  parcel's sales.
* Filters run below the joins: parcel records of other land uses are gone before sales are attached.
* Lookup tables are small and fixed-size, so the planner broadcasts them on its own size
  estimate (``spark.sql.autoBroadcastJoinThreshold``); beyond that threshold it falls back to a
  sort-merge join. Nothing here forces a broadcast of data whose size grows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import parse_sale_date
from ..sources.snapshot import materialize
from .skew import hot_key_join


def group_max(df: DataFrame, key: str, value: str | Column, alias: str) -> DataFrame:
    """Latest (maximum) non-null ``value`` per ``key``; keys with only NULL values are absent."""
    value = F.col(value) if isinstance(value, str) else value
    return (df.select(F.col(key), value.alias(alias))
              .where(F.col(alias).isNotNull())
              .groupBy(key).agg(F.max(alias).alias(alias)))


def latest_per_key(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Every row of each key dated on that key's latest date; ties and duplicate rows stay.

    Rows with a NULL date never appear and never count as latest. ``date_col`` must already be a
    date (see :func:`with_sale_date`).
    """
    dated = df.where(F.col(date_col).isNotNull())
    latest = materialize(dated.groupBy(key).agg(F.max(date_col).alias(date_col), F.count("*").alias("rows")), "latest-dates")
    return hot_key_join(dated, latest, [key, date_col], "left_semi", counts=latest)


def with_sale_date(sales: DataFrame, text_col: str = "transactiondate", out_col: str = "transaction_date") -> DataFrame:
    """Add the parsed sale date (dash or slash spelling)."""
    return sales.withColumn(out_col, parse_sale_date(text_col))


def inner_join_using(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join on one shared key column (``JOIN ... USING``)."""
    return left.join(right, key, "inner")


def lookup_enrich(df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Left-join each lookup on its code column; a NULL or unknown code gives a NULL description."""
    out = df
    for code, table in lookups.items():
        out = out.join(table, code, "left")
    return out


def parcel_sale_pairs(parcels: DataFrame, sales: DataFrame, key: str = "parcelid") -> DataFrame:
    """Every parcel record paired with every sale of the same parcel (one row per pair)."""
    p = parcels.select(F.col(key), F.col("id").alias("property_id"))
    s = sales.select(F.col(key), F.col("id").alias("sale_id"), "logerror", "transactiondate")
    return hot_key_join(s, p, key).select(key, "property_id", "sale_id", "logerror", "transactiondate")


def scoped_parcels(parcels: DataFrame, land_use: DataFrame, land_use_label: str) -> DataFrame:
    """Parcel records of one land use with both coordinates."""
    codes = land_use.where(F.col("propertylandusedesc") == F.lit(land_use_label)).select("propertylandusetypeid")
    placed = parcels.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return placed.join(codes, "propertylandusetypeid", "left_semi")


def scope_filter(parcels: DataFrame, sales: DataFrame, land_use: DataFrame, *,
                 land_use_label: str = "Single Family Residential",
                 cutoff: _dt.date = _dt.date(2017, 12, 31),
                 key: str = "parcelid") -> DataFrame:
    """Parcel/sale pairs limited to one land use, sales dated on or before ``cutoff`` and parcels
    with both coordinates. Each filter runs before the join, on the side that owns the column."""
    p = scoped_parcels(parcels, land_use, land_use_label).select(F.col(key), F.col("id").alias("property_id"))
    s = (with_sale_date(sales)
         .where(F.col("transaction_date") <= F.lit(cutoff))
         .select(F.col(key), F.col("id").alias("sale_id"), "transaction_date"))
    return hot_key_join(s, p, key).select("property_id", "sale_id", key, "transaction_date")


def acquire_latest_enriched(parcels: DataFrame, sales: DataFrame, lookups: dict[str, DataFrame], *,
                            land_use_label: str = "Single Family Residential",
                            cutoff: _dt.date = _dt.date(2017, 12, 31),
                            key: str = "parcelid", keep_sale_id: bool = False) -> DataFrame:
    """Parcel records joined to their latest sales, with the seven code descriptions.

    Returns every parcel column, then ``logerror``, ``transactiondate`` (a date) and the seven
    descriptions, limited to one land use, parcels with coordinates, and latest sales dated on or
    before ``cutoff`` (plus the sale record id as ``sale_id`` when asked). The cutoff applies after the latest date is chosen: a parcel whose latest
    sale is past it drops out rather than falling back to an earlier sale.
    """
    latest = latest_per_key(with_sale_date(sales, out_col="_sale_date"), key, "_sale_date")
    sale_id = [F.col("id").alias("sale_id")] if keep_sale_id else []
    latest = (latest.where(F.col("_sale_date") <= F.lit(cutoff))
                    .select(key, *sale_id, "logerror", F.col("_sale_date").alias("transactiondate")))
    scoped = scoped_parcels(parcels, lookups["propertylandusetypeid"], land_use_label)
    joined = hot_key_join(latest, scoped, key, probe=sales.select(key))
    enriched = lookup_enrich(joined, lookups)
    desc_cols = [c for t in lookups.values() for c in t.columns if c not in lookups]
    extra = ["sale_id"] if keep_sale_id else []
    return enriched.select(*parcels.columns, *extra, "logerror", "transactiondate", *desc_cols)


# SQL statements (DuckDB dialect) of what the relational operators return, over tables registered as views
# under their own names. Used by the tests as an independent statement of the results.
SALE_DATE_SQL = "try_strptime(replace(transactiondate, '/', '-'), '%Y-%m-%d')::DATE"

GROUP_MAX_SQL = f"""
SELECT parcelid, max({SALE_DATE_SQL}) AS max_transaction_date
FROM predictions_2017
WHERE {SALE_DATE_SQL} IS NOT NULL
GROUP BY parcelid
"""

LATEST_PER_KEY_SQL = f"""
WITH s AS (SELECT id, parcelid, logerror, {SALE_DATE_SQL} AS transaction_date FROM predictions_2017),
m AS (SELECT parcelid, max(transaction_date) AS d FROM s WHERE transaction_date IS NOT NULL GROUP BY parcelid)
SELECT s.id, s.parcelid, s.logerror, s.transaction_date
FROM s JOIN m ON s.parcelid = m.parcelid AND s.transaction_date = m.d
"""

INNER_JOIN_USING_SQL = """
SELECT p.parcelid, p.id AS property_id, s.id AS sale_id, s.logerror, s.transactiondate
FROM properties_2017 p JOIN predictions_2017 s USING (parcelid)
"""

LOOKUP_ENRICH_SQL = """
SELECT p.id, a.airconditioningdesc, r.architecturalstyledesc, b.buildingclassdesc, h.heatingorsystemdesc,
       l.propertylandusedesc, s.storydesc, t.typeconstructiondesc
FROM properties_2017 p
LEFT JOIN airconditioningtype a USING (airconditioningtypeid)
LEFT JOIN architecturalstyletype r USING (architecturalstyletypeid)
LEFT JOIN buildingclasstype b USING (buildingclasstypeid)
LEFT JOIN heatingorsystemtype h USING (heatingorsystemtypeid)
LEFT JOIN propertylandusetype l USING (propertylandusetypeid)
LEFT JOIN storytype s USING (storytypeid)
LEFT JOIN typeconstructiontype t USING (typeconstructiontypeid)
"""

FILTER_SCOPE_SQL = f"""
SELECT p.id AS property_id, s.id AS sale_id, p.parcelid, {SALE_DATE_SQL.replace('transactiondate', 's.transactiondate')} AS transaction_date
FROM properties_2017 p JOIN predictions_2017 s ON p.parcelid = s.parcelid
JOIN propertylandusetype l ON p.propertylandusetypeid = l.propertylandusetypeid
WHERE l.propertylandusedesc = 'Single Family Residential'
  AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL
  AND {SALE_DATE_SQL.replace('transactiondate', 's.transactiondate')} <= DATE '2017-12-31'
"""

ACQUIRE_LATEST_ENRICHED_SQL = f"""
WITH s AS (SELECT parcelid, logerror, {SALE_DATE_SQL} AS d FROM predictions_2017),
m AS (SELECT parcelid, max(d) AS md FROM s WHERE d IS NOT NULL GROUP BY parcelid),
l AS (SELECT s.parcelid, s.logerror, s.d AS transactiondate FROM s JOIN m ON s.parcelid = m.parcelid AND s.d = m.md
      WHERE s.d <= DATE '2017-12-31')
SELECT p.*, l.logerror, l.transactiondate, a.airconditioningdesc, r.architecturalstyledesc, b.buildingclassdesc,
       h.heatingorsystemdesc, u.propertylandusedesc, t.storydesc, c.typeconstructiondesc
FROM properties_2017 p
JOIN l ON p.parcelid = l.parcelid
LEFT JOIN airconditioningtype a ON p.airconditioningtypeid = a.airconditioningtypeid
LEFT JOIN architecturalstyletype r ON p.architecturalstyletypeid = r.architecturalstyletypeid
LEFT JOIN buildingclasstype b ON p.buildingclasstypeid = b.buildingclasstypeid
LEFT JOIN heatingorsystemtype h ON p.heatingorsystemtypeid = h.heatingorsystemtypeid
LEFT JOIN propertylandusetype u ON p.propertylandusetypeid = u.propertylandusetypeid
LEFT JOIN storytype t ON p.storytypeid = t.storytypeid
LEFT JOIN typeconstructiontype c ON p.typeconstructiontypeid = c.typeconstructiontypeid
WHERE u.propertylandusedesc = 'Single Family Residential' AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL
"""
