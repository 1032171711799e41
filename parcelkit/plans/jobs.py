"""Runnable jobs over the parcel, sale and lookup tables under one folder.

Each job takes ``(spark, root)``, where ``root`` holds ``<table>.parquet`` for every table, and
returns a DataFrame. Jobs that must persist output (CSV export, pruned tables, stream state)
write under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import functions as PF
from ..operators import encode as E
from ..operators import features as FT
from ..operators import impute as IM
from ..operators import missing as M
from ..operators import outliers as O
from ..operators import quantiles as Q
from ..operators import regression as R
from ..operators import relational as REL
from ..operators import split as S
from ..operators import stats as ST
from ..session import fixed_path
from ..sources import csv as CSV
from ..sources import tables as T
from ..sources.snapshot import materialize, stage_snapshot, write_replace
from ..streaming.latest import latest_sales_stream
from . import home_values as HV
from . import housing as H
from . import modeling as MD
from . import neighbours as NB
from . import outcomes as OC


def _id_counts(written: DataFrame) -> DataFrame:
    return written.select("id", PF.non_null_count(written).alias("non_null_count"))


def _output_path(spark: SparkSession, root: str, *parts: str) -> str:
    """A stable place for a job's written table, apart for each input folder."""
    return fixed_path(spark, *parts, hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12])


def _inputs(root: str) -> list[str]:
    return [f"{root.rstrip('/')}/{name}.parquet" for name in (T.PARCELS, T.SALES, *[t for t, _, _ in T.LOOKUPS])]


# ------------------------------------------------------------------ acquisition and relational

def acquire_latest_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Latest single-family sales by the end of 2017 with parcel columns and descriptions."""
    return H.acquire(spark, root)


def inner_join_using(spark: SparkSession, root: str) -> DataFrame:
    return REL.parcel_sale_pairs(T.parcels(spark, root), T.sales(spark, root))


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    s = REL.with_sale_date(T.sales(spark, root))
    return REL.latest_per_key(s, "parcelid", "transaction_date").select("id", "parcelid", "logerror",
                                                                        "transaction_date")


def group_max(spark: SparkSession, root: str) -> DataFrame:
    return REL.group_max(T.sales(spark, root), "parcelid", PF.parse_sale_date("transactiondate"),
                         "max_transaction_date")


def lookup_enrich(spark: SparkSession, root: str) -> DataFrame:
    looks = T.lookups(spark, root)
    out = REL.lookup_enrich(T.parcels(spark, root).select("id", *looks), looks)
    return out.select("id", *[c for t in looks.values() for c in t.columns if c not in looks])


def filter_scope(spark: SparkSession, root: str) -> DataFrame:
    return REL.scope_filter(T.parcels(spark, root), T.sales(spark, root),
                            T.read_table(spark, root, "propertylandusetype"),
                            land_use_label=H.LAND_USE, cutoff=H.SALE_CUTOFF)


def select_rename(spark: SparkSession, root: str) -> DataFrame:
    return H.rename_working_columns(H.acquire(spark, root))


def _acquired_keys(spark: SparkSession, root: str) -> DataFrame:
    """The acquisition with the sale record id, written once per input and code version."""
    return stage_snapshot(spark, "acquired-keys", _inputs(root), lambda: H.acquire_with_keys(spark, root))


def cached_load(spark: SparkSession, root: str) -> DataFrame:
    """The acquisition through a read-through snapshot in the shared folder: read it if a snapshot
    of the same input files exists, else run the joins, write the snapshot and read it back."""
    return _acquired_keys(spark, root).drop("sale_id")


def _sales_to_clean(spark: SparkSession, root: str) -> DataFrame:
    """The acquisition with the sale record id, as cleaning needs it: columns that are only counted there hold marks. Written
    once per input and code version, so the joins run once."""
    packed = stage_snapshot(spark, "sales-to-clean", _inputs(root), lambda: H.acquire_to_clean(spark, root))
    return M.unpack_presence(packed, T.parcels(spark, root).columns)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sales, written once per input and code version and shared by later jobs."""
    return stage_snapshot(spark, "clean-sales", _inputs(root), lambda: clean_dataset(spark, root))


def clean_dataset(spark: SparkSession, root: str) -> DataFrame:
    return H.clean_dataset(_sales_to_clean(spark, root).drop("sale_id"))


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Export the cleaned sales as a headed CSV folder (replacing the previous export) and return
    the rows read back from it."""
    return CSV.round_trip_csv(_clean(spark, root), _output_path(spark, root, "exports", "clean_sales_csv"))


def latest_sale_stream(spark: SparkSession, root: str) -> DataFrame:
    return latest_sales_stream(spark, f"{root.rstrip('/')}/{T.SALES}*.parquet")


# ------------------------------------------------------------------ projections and scalar functions

def remove_columns(spark: SparkSession, root: str) -> DataFrame:
    return M.remove_columns(T.parcels(spark, root), ["finishedsquarefeet13", "finishedsquarefeet6",
                                                     "yardbuildingsqft26"])


def select_numeric(spark: SparkSession, root: str) -> DataFrame:
    return FT.select_numeric(T.parcels(spark, root), exclude=["parcelid"])


def filter_minimum(spark: SparkSession, root: str) -> DataFrame:
    p = T.parcels(spark, root)
    return FT.filter_minimum(p, "calculatedfinishedsquarefeet", H.MIN_LIVING_SQ_FEET).select(
        "id", "calculatedfinishedsquarefeet")


def cast_identifiers(spark: SparkSession, root: str) -> DataFrame:
    p = T.parcels(spark, root)
    return p.select("id", PF.integer_text("parcelid").alias("parcel_id"),
                    PF.plain_decimal_text("rawcensustractandblock", 6).alias("blockgroup_assignment"))


def recode_values(spark: SparkSession, root: str) -> DataFrame:
    return T.parcels(spark, root).select("id", H.county_name("fips").alias("county_by_fips"))


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    return T.sales(spark, root).select("id", PF.parse_sale_date("transactiondate").alias("transaction_date"))


def month_labels(spark: SparkSession, root: str) -> DataFrame:
    return T.sales(spark, root).select("id", PF.month_name(PF.parse_sale_date("transactiondate"))
                                       .alias("transaction_month"))


def quarter_flags(spark: SparkSession, root: str) -> DataFrame:
    flags = PF.quarter_flags(PF.parse_sale_date("transactiondate"))
    return T.sales(spark, root).select("id", *[c.alias(n) for n, c in flags.items()])


def age_from_year(spark: SparkSession, root: str) -> DataFrame:
    p = T.parcels(spark, root)
    return p.select("id", F.col("yearbuilt").alias("year_built"), FT.age_from_year("yearbuilt", H.AS_OF_YEAR))


def size_bins(spark: SparkSession, root: str) -> DataFrame:
    p = T.parcels(spark, root)
    return p.select("id", F.col("calculatedfinishedsquarefeet").alias("living_sq_feet"),
                    H.size_bin("calculatedfinishedsquarefeet").alias("living_sqfeet_binned"))


def era_bins(spark: SparkSession, root: str) -> DataFrame:
    p = T.parcels(spark, root).select("id", FT.age_from_year("yearbuilt", H.AS_OF_YEAR))
    return p.select("id", "home_age", H.era_bin("home_age").alias("home_age_binned"))


def distinct_periods(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``MM/YYYY`` sale periods, ranked as text. The window ranks the few distinct
    periods left after the partial-aggregated distinct, never the sale rows."""
    periods = (T.sales(spark, root).select(PF.period_label(PF.parse_sale_date("transactiondate")).alias("period"))
                .where(F.col("period").isNotNull()).distinct())
    return periods.select("period", F.row_number().over(Window.orderBy("period")).cast("int").alias("position"))


# ------------------------------------------------------------------ quantiles and outliers

def exact_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles and median of the sale target and the main parcel measures."""
    results = Q.exact_quantiles(T.sales(spark, root), H.QUARTILE_SALE_COLUMNS)
    results.update(Q.exact_quantiles(T.parcels(spark, root), H.QUARTILE_PARCEL_COLUMNS))
    return Q.quartile_table(spark, results)


def approx_quartiles(spark: SparkSession, root: str) -> DataFrame:
    parts = [Q.approx_quantiles(T.sales(spark, root), H.QUARTILE_SALE_COLUMNS),
             Q.approx_quantiles(T.parcels(spark, root), H.QUARTILE_PARCEL_COLUMNS)]
    both = parts[0].unionByName(parts[1])
    return both.select("column_name", "n", F.col("p0").alias("q1"), F.col("p1").alias("median"),
                       F.col("p2").alias("q3"))


def _parcel_profile(spark: SparkSession, root: str) -> dict[str, tuple[int, list[float | None]]]:
    """Exact quartiles and median of every numeric parcel column but the two ids: fitted once per
    input version (a small table in the shared folder) and read by the quartile and IQR reports.
    ``{column: (n, [q1, median, q3])}``."""
    def build():
        p = T.parcels(spark, root)
        qs = Q.exact_quantiles(p, PF.numeric_columns(p, exclude=["id", "parcelid"]), (0.25, 0.5, 0.75))
        return Q.quartile_table(spark, qs)
    rows = stage_snapshot(spark, "parcel-profile", [f"{root.rstrip('/')}/{T.PARCELS}.parquet"], build).collect()
    return {r.column_name: (int(r.n), [r.q1, r.median, r.q3]) for r in rows}


def _parcel_quartiles(spark: SparkSession, root: str) -> O.Quartiles:
    return {c: (n, [q[0], q[2]]) for c, (n, q) in _parcel_profile(spark, root).items()}


def iqr_bounds(spark: SparkSession, root: str) -> DataFrame:
    return O.iqr_bounds(T.parcels(spark, root), exclude=["id", "parcelid", "latitude", "longitude"],
                        fitted=_parcel_quartiles(spark, root))


def upper_outlier_summary(spark: SparkSession, root: str) -> DataFrame:
    return O.upper_outlier_summary(T.parcels(spark, root), exclude=["id", "parcelid"],
                                   fitted=_parcel_quartiles(spark, root))


def upper_excess(spark: SparkSession, root: str) -> DataFrame:
    s = T.sales(spark, root).select("id", "logerror")
    return O.upper_excess_columns(s, ["logerror"]).select("id", "logerror_outliers_upper")


def upper_excess_columns(spark: SparkSession, root: str) -> DataFrame:
    p = T.parcels(spark, root)
    cols = PF.numeric_columns(p, exclude=["id", "parcelid"])
    out = O.upper_excess_columns(p, cols, fitted=_parcel_quartiles(spark, root))
    return out.select("id", *[f"{c}_outliers_upper" for c in cols], *[c for c in p.columns if c != "id"])


def filter_ranges(spark: SparkSession, root: str) -> DataFrame:
    return H.in_range_sales(_clean(spark, root))


def sale_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded sale with the preparation step that dropped it, or ``kept``."""
    return OC.reported_outcomes(T.parcels(spark, root), T.sales(spark, root), T.lookups(spark, root), cached_load(spark, root))


def cap_outliers(spark: SparkSession, root: str) -> DataFrame:
    return O.cap_outliers(_clean(spark, root), H.CAPPED_COLUMNS)


# ------------------------------------------------------------------ missing data

def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return M.null_profile(T.parcels(spark, root))


def drop_sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    """Null-fraction report per column; writes the table with only the kept columns."""
    p = T.parcels(spark, root)
    kept, report = M.sparse_column_report(p, H.MAX_NULL_FRACTION)
    write_replace(p.select(*kept), _output_path(spark, root, "tables", "parcels_dense_columns"))
    return spark.createDataFrame(report, "column_name string, null_fraction double, kept boolean")


def drop_sparse_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows with at least 32 non-missing values; writes the kept rows with all columns."""
    p = T.parcels(spark, root)
    kept = write_replace(M.drop_sparse_rows(p, 32), _output_path(spark, root, "tables", "parcels_dense_rows"))
    return _id_counts(kept)


def drop_nulls(spark: SparkSession, root: str) -> DataFrame:
    p = T.parcels(spark, root)
    kept = write_replace(M.drop_nulls(p, 0.8, 0.75), _output_path(spark, root, "tables", "parcels_drop_nulls"))
    return _id_counts(kept)


def handle_missing(spark: SparkSession, root: str) -> DataFrame:
    p = T.parcels(spark, root)
    kept = write_replace(M.handle_missing(p, 0.5, 0.75), _output_path(spark, root, "tables", "parcels_handle_missing"))
    return _id_counts(kept)


def data_prep(spark: SparkSession, root: str) -> DataFrame:
    p = T.parcels(spark, root)
    out = M.data_prep(p, ["taxdelinquencyflag", "taxdelinquencyyear", "censustractandblock"], 0.5, 0.75)
    kept = write_replace(out, _output_path(spark, root, "tables", "parcels_data_prep"))
    return _id_counts(kept)


# ------------------------------------------------------------------ group tests and profiles

def group_difference_test(spark: SparkSession, root: str) -> DataFrame:
    """ANOVA of logerror across sale months (year ignored), one row per distinct sale id."""
    s = (T.sales(spark, root).select("id", "logerror", PF.parse_sale_date("transactiondate").alias("d"))
         .where(F.col("logerror").isNotNull() & F.col("d").isNotNull()).dropDuplicates(["id"]))
    return ST.one_way_anova(spark, s.withColumn("g", F.month("d")), "g", "logerror")


def _in_range(spark: SparkSession, root: str) -> DataFrame:
    return H.in_range_sales(_clean(spark, root))


def logerror_by_month_test(spark: SparkSession, root: str) -> DataFrame:
    rows = _in_range(spark, root).withColumn("g", PF.month_name("transaction_date"))
    return ST.one_way_anova(spark, rows, "g", "logerror")


def logerror_by_size_test(spark: SparkSession, root: str) -> DataFrame:
    rows = _in_range(spark, root).withColumn("g", H.size_bin("living_sq_feet"))
    return ST.one_way_anova(spark, rows, "g", "logerror")


def logerror_by_era_test(spark: SparkSession, root: str) -> DataFrame:
    rows = _in_range(spark, root).withColumn("g", H.era_bin("home_age"))
    return ST.one_way_anova(spark, rows, "g", "logerror")


def logerror_by_county_test(spark: SparkSession, root: str) -> DataFrame:
    """ANOVA of logerror of cleaned, in-range sales across counties (rows without one skipped)."""
    return ST.one_way_anova(spark, _in_range(spark, root), "county_by_fips", "logerror")


#: Features of a home's design; each has a lookup table with a description.
DESIGN_FEATURES = ["architecturalstyle", "buildingclass", "story", "typeconstruction", "heatingorsystem", "airconditioning"]


def design_value_test(spark: SparkSession, root: str) -> DataFrame:
    """ANOVA of home values across the descriptions of each design feature, within each building era. Also writes
    the number of homes and their mean value for each feature, era and description."""
    homes = HV.single_family(T.parcels(spark, root), T.read_table(spark, root, "propertylandusetype")).where(HV.plausible([HV.VALUE]))
    named = REL.lookup_enrich(homes, {c: t for c, t in T.lookups(spark, root).items() if c != "propertylandusetypeid"})
    features = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{f}desc").alias("description")) for f in DESIGN_FEATURES])
    rows = (named.select(H.era_bin(FT.age_from_year("yearbuilt", H.AS_OF_YEAR)).alias("home_age_binned"), HV.VALUE, F.explode(features).alias("f"))
            .select("f.*", "home_age_binned", HV.VALUE).where("home_age_binned IS NOT NULL AND description IS NOT NULL"))
    groups = write_replace(ST.group_summary(rows, ["feature", "home_age_binned", "description"], HV.VALUE),
                           _output_path(spark, root, "tables", "design_values"))
    return ST.anova_by(groups, ["feature", "home_age_binned"])


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    p = T.parcels(spark, root).select(H.county_name("fips").alias("county_by_fips"),
                                      H.size_bin("calculatedfinishedsquarefeet").alias("living_sqfeet_binned"))
    return E.group_profile(p, "county_by_fips", "living_sqfeet_binned")


def _segments() -> Column:
    """The segmentations of a sale by date and place, as an array of (segmentation, segment)."""
    day, month = F.col("transaction_date"), F.month("transaction_date")

    def first_of(month_number) -> Column:
        return F.make_date(F.year(day), month_number, F.lit(1))

    periods = {"week": F.trunc(day, "week"), "two_months": first_of(month - (month - 1) % 2), "quarter": F.trunc(day, "quarter"),
               "half_year": first_of(F.when(month <= 6, 1).otherwise(7))}
    places = {"zip": PF.integer_text(PF.nan_to_null("regionidzip")), "blockgroup": F.col("blockgroup_assignment"),
              "zoning": F.col("county_zoning_code")}
    named = {**{n: F.date_format(d, "yyyy-MM-dd") for n, d in periods.items()}, **places}
    return F.array(*[F.struct(F.lit(n).alias("segmentation"), c.alias("segment")) for n, c in named.items()])


def segment_error_report(spark: SparkSession, root: str) -> DataFrame:
    """``logerror`` and home value of cleaned, in-range sales by four kinds of period and three kinds of place, with
    the mean coordinates in degrees. A sale counts once in each segmentation that has a segment for it."""
    sales = H.in_range_sales(H.clean_dataset_keyed(_sales_to_clean(spark, root))).where(F.col("logerror").isNotNull())
    zips = T.parcels(spark, root).select(F.col("id").alias("property_id"), "regionidzip")
    keys = ["segmentation", "segment"]
    rows = (sales.dropDuplicates(["property_id", "sale_id"]).join(zips, "property_id")
            .select("logerror", "home_value", "latitude", "longitude", F.explode(_segments()).alias("s"))
            .select("s.*", "logerror", "home_value", "latitude", "longitude").where(F.col("segment").isNotNull()))
    rows = materialize(rows, "sale-segments")
    totals = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.avg("logerror").alias("mean_logerror"),
                                     *[(F.avg(c) / 1e6).alias(c) for c in ("latitude", "longitude")])
    medians = Q.grouped_quantiles(rows, keys, ["logerror", "home_value"]).groupBy(*keys).agg(*[
        F.max(F.when(F.col("column_name") == c, F.col("quantiles")[0])).alias(f"median_{c}") for c in ("logerror", "home_value")])
    return totals.join(medians, keys).select(*keys, "n", "mean_logerror", "median_logerror", "median_home_value", "latitude", "longitude")


# ------------------------------------------------------------------ splitting

def three_way_split(spark: SparkSession, root: str) -> DataFrame:
    return S.three_way_split(T.parcels(spark, root).select("id"), "id", seed=123)


# ------------------------------------------------------------------ end-to-end preparation and modelling

PIPELINE_FEATURES = ["bathroom_count", "bedroom_count", "living_sq_feet", "home_age", "home_value"]
ENCODED_FEATURES = ["transaction_month", "home_age_binned", "bathroom_count", "bedroom_count", "county_by_fips",
                    "living_sqfeet_binned", "transaction_quarter"]
IMPUTE_COLUMNS = ["home_value", "bathroom_count", "bedroom_count", "living_sq_feet", "latitude", "longitude",
                  "property_sq_feet", "blockgroup_number", "year_built", "home_age"]


def _split_sales(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, in-range sales, one row per sale record, with month, age and an exact 56/24/20
    split keyed by the sale id."""
    def build():
        clean = H.clean_dataset_keyed(_sales_to_clean(spark, root))
        rows = materialize(H.in_range_sales(clean), "sales-in-range")
        first = rows.groupBy("sale_id").agg(F.min("property_id").alias("property_id"))
        rows = rows.join(first, ["sale_id", "property_id"], "left_semi").dropDuplicates(["sale_id"])
        rows = H.with_month(rows).withColumn("blockgroup_number", F.col("blockgroup_assignment").cast("double"))
        # The split looks at its rows several times.
        return S.three_way_split(materialize(rows, "sales-to-split"), "sale_id", seed=123)
    return stage_snapshot(spark, "split-sales", _inputs(root), build)


def _impute(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Train with gaps filled by the imputer fitted on it, and the other splits filled by replaying it."""
    rows = _split_sales(spark, root)
    imputer, train = IM.IterativeImputer.fit(rows.where(F.col("split") == "train"), IMPUTE_COLUMNS)
    return train, imputer.transform(rows.where(F.col("split") != "train"))


def _imputed_rows(spark: SparkSession, root: str) -> DataFrame:
    """All splits with gaps filled, written once for the modelling jobs."""
    return stage_snapshot(spark, "imputed-sales", _inputs(root), lambda: DataFrame.unionByName(*_impute(spark, root)))


def impute_iterative(spark: SparkSession, root: str) -> DataFrame:
    """Training sales with gaps in the ten numeric columns, the census block number among them, filled
    by the iterative imputer."""
    return _impute(spark, root)[0]


def impute_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Validate and test sales filled by replaying the imputer fitted on train."""
    return _impute(spark, root)[1]


def _prepared(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, list[str]]]:
    def build():
        flags = PF.quarter_flags("transaction_date")
        return _imputed_rows(spark, root).withColumns({**flags, "home_age_binned": H.era_bin("home_age"),
                                                        "living_sqfeet_binned": H.size_bin("living_sq_feet")})
    rows = stage_snapshot(spark, "prepared-sales", _inputs(root), build)
    levels = E.fit_levels(rows.where(F.col("split") == "train"), ENCODED_FEATURES)
    return rows, levels


def prepare_model_frames(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, in-range, split, imputed, binned and one-hot encoded sales (all splits, with
    the ``split`` column); the encoded categorical columns replace their sources."""
    rows, levels = _prepared(spark, root)
    return E.one_hot_encode(rows, levels)


#: Model names in reports, and what is fitted for each.
MODELS = {"linear": "linear", "lars": "lasso", "glm": "tweedie", "polynomial": "polynomial", "pca": "pca"}


def _score_models(rows: DataFrame, features: list[str]) -> DataFrame:
    """One row per model and split with ``n`` and ``rmse``: the mean baseline and the five models, all
    fitted on train from one pass over the degree-2 terms. Rows without a target are left out."""
    rows = rows.where(F.col("logerror").isNotNull())
    terms = R.polynomial_terms(features)
    every = R.moments(MD.train_rows(rows), terms, "logerror")
    plain = every.subset([every.features.index(f) for f in features])
    preds = {"baseline": F.lit(every.mean_y)}
    for name, kind in MODELS.items():
        preds[name] = MD.fit(kind, every if kind == "polynomial" else plain).predict(terms)
    scored = rows.select("split", "logerror", F.explode(F.array(*[
        F.struct(F.lit(n).alias("model"), p.alias("prediction")) for n, p in preds.items()])).alias("p")).select(
        "split", "logerror", "p.*")
    error = F.col("logerror") - F.col("prediction")
    return scored.groupBy("model", "split").agg(F.count("*").alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"))


def evaluate_models(spark: SparkSession, root: str) -> DataFrame:
    """Train, validate and test scores of the five models and the mean baseline."""
    return _score_models(_prepared(spark, root)[0], PIPELINE_FEATURES)


def monthly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Each month's ``logerror`` as models fitted on all earlier months would have foreseen it. Only cleaned,
    in-range sales with every feature recorded take part."""
    features = [H.RENAMES[c] for c in H.MODEL_FEATURES]
    sales = H.in_range_sales(H.clean_dataset_keyed(_sales_to_clean(spark, root))).dropDuplicates(["property_id", "sale_id"])
    rows = sales.dropna(subset=["logerror", *features]).withColumn("month", F.trunc("transaction_date", "month"))
    return MD.backtest(rows, "month", features, "logerror", MODELS)


def score_parcels(spark: SparkSession, root: str) -> DataFrame:
    """The expected ``logerror`` of every single-family home, sold or not, by the polynomial model of
    :func:`evaluate_models`. Homes with a missing or implausible feature get null."""
    rows = MD.train_rows(_prepared(spark, root)[0]).where(F.col("logerror").isNotNull())
    terms = R.polynomial_terms(PIPELINE_FEATURES)
    model = R.fit_ols(R.moments(rows, terms, "logerror"))
    homes = HV.single_family(T.parcels(spark, root), T.read_table(spark, root, "propertylandusetype"))
    named = homes.select("id", "parcelid", HV.plausible(H.MODEL_FEATURES).alias("usable"), FT.age_from_year("yearbuilt", H.AS_OF_YEAR),
                         *[F.col(c).alias(H.RENAMES[c]) for c in H.MODEL_FEATURES])
    return named.select("id", "parcelid", F.when(F.col("usable"), model.predict(terms)).alias("predicted_logerror"))


def nearby_sale_errors(spark: SparkSession, root: str) -> DataFrame:
    """The mean ``logerror`` of the ten nearest other sold homes around every single-family home."""
    sales = H.in_range_sales(H.clean_dataset_keyed(_sales_to_clean(spark, root)))
    homes = HV.single_family(T.parcels(spark, root), T.read_table(spark, root, "propertylandusetype"))
    return NB.reported_nearby_errors(homes, NB.sold_homes(sales))


def _clustered(spark: SparkSession, root: str) -> DataFrame:
    """Prepared sales with three cluster ids fitted on train (lot size with month, living area with
    era, age with size range) and applied to every split."""
    def build():
        rows, _ = _prepared(spark, root)
        train = rows.where(F.col("split") == "train")
        specs = {
            "month_clusters": ("property_sq_feet", F.col("transaction_month"), 9),
            "era_clusters": ("living_sq_feet", F.col("home_age_binned"), 4),
            "size_clusters": ("home_age", F.col("living_sqfeet_binned"), 4),
        }
        out = rows
        for name, (numeric, category, k) in specs.items():
            fit_rows = train.where(F.col(numeric).isNotNull())
            out = out.withColumn(name, MD.cluster_column(fit_rows, numeric, category, k))
        return out
    return stage_snapshot(spark, "clustered-sales", _inputs(root), build)


CLUSTER_ENCODED = ["transaction_month", "home_age_binned", "bathroom_count", "bedroom_count", "county_by_fips",
                   "living_sqfeet_binned", "month_clusters", "era_clusters", "size_clusters"]


def one_hot_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Sales of all splits with nine features one-hot encoded, the three cluster ids among them; the
    levels are those of train."""
    rows = _clustered(spark, root)
    return E.one_hot_encode(rows, E.fit_levels(MD.train_rows(rows), CLUSTER_ENCODED))


def _membership_flags(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Sales of all splits with a 0/1 flag for each cluster that train has; a sale without a cluster has
    zeros."""
    rows = _clustered(spark, root).where(F.col("logerror").isNotNull())
    levels = E.fit_levels(MD.train_rows(rows), ["month_clusters", "era_clusters", "size_clusters"])
    flags = E.one_hot_columns(rows, levels)
    return rows.select("split", "logerror", *[c.cast("double").alias(n) for n, c in flags.items()]), list(flags)


def cluster_feature_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Rank cluster-membership flags by recursive elimination against logerror (keep 3)."""
    wide, flags = _membership_flags(spark, root)
    ranking = R.rfe_ranking(R.moments(MD.train_rows(wide), flags, "logerror"), 3)
    return spark.createDataFrame(ranking, "feature string, ranking int")


def evaluate_cluster_models(spark: SparkSession, root: str) -> DataFrame:
    """Whether cluster membership predicts ``logerror``: the models of :func:`evaluate_models` on the
    membership flags that the elimination keeps."""
    wide, flags = _membership_flags(spark, root)
    ranking = R.rfe_ranking(R.moments(MD.train_rows(wide), flags, "logerror"), 3)
    return _score_models(wide, [f for f, rank in ranking if rank == 1])


# ------------------------------------------------------------------ SQL statements (DuckDB dialect)
# Independent statements of what the jobs above return, over the tables registered as views under
# their own names. The tests compare each job with its statement.

_DATE = "try_strptime(replace(transactiondate, '/', '-'), '%Y-%m-%d')::DATE"


def _plain_text(expr: str, scale: int) -> str:
    return (f"CASE WHEN {expr} IS NULL OR isnan({expr}) THEN NULL ELSE "
            f"rtrim(rtrim(CAST(CAST({expr} AS DECIMAL(38,{scale})) AS VARCHAR), '0'), '.') END")


REMOVE_COLUMNS_SQL = """
SELECT * EXCLUDE (finishedsquarefeet13, finishedsquarefeet6, yardbuildingsqft26) FROM properties_2017
"""

SELECT_NUMERIC_SQL = """
SELECT * EXCLUDE (parcelid, hashottuborspa, propertycountylandusecode, propertyzoningdesc, fireplaceflag,
                  taxdelinquencyflag)
FROM properties_2017
"""

FILTER_MINIMUM_SQL = """
SELECT id, calculatedfinishedsquarefeet FROM properties_2017
WHERE calculatedfinishedsquarefeet >= 50 AND NOT isnan(calculatedfinishedsquarefeet)
"""

CAST_IDENTIFIERS_SQL = f"""
SELECT id, CAST(parcelid AS VARCHAR) AS parcel_id,
       {_plain_text('rawcensustractandblock', 6)} AS blockgroup_assignment
FROM properties_2017
"""

RECODE_VALUES_SQL = f"""
SELECT id, CASE WHEN fips = 6037 THEN 'LA County' WHEN fips = 6059 THEN 'Orange County'
                WHEN fips = 6111 THEN 'Ventura County' ELSE {_plain_text('fips', 10)} END AS county_by_fips
FROM properties_2017
"""

PARSE_DATES_SQL = f"SELECT id, {_DATE} AS transaction_date FROM predictions_2017"

MONTH_LABELS_SQL = f"SELECT id, strftime({_DATE}, '%B') AS transaction_month FROM predictions_2017"

QUARTER_FLAGS_SQL = f"""
SELECT id, coalesce(quarter(d) = 1, false) AS q1_transaction, coalesce(quarter(d) = 2, false) AS q2_transaction,
       coalesce(quarter(d) = 3, false) AS q3_transaction, 'Q' || CAST(quarter(d) AS VARCHAR) AS transaction_quarter
FROM (SELECT id, {_DATE} AS d FROM predictions_2017)
"""

AGE_FROM_YEAR_SQL = "SELECT id, yearbuilt AS year_built, 2017 - yearbuilt AS home_age FROM properties_2017"

SIZE_BINS_SQL = """
SELECT id, calculatedfinishedsquarefeet AS living_sq_feet,
  CASE WHEN isnan(x) THEN NULL
       WHEN x >= 360 AND x <= 1241 THEN '360-1241' WHEN x > 1241 AND x <= 1566 THEN '1241-1566'
       WHEN x > 1566 AND x <= 2037 THEN '1566-2037' WHEN x > 2037 AND x <= 3855 THEN '2037-3855' END
  AS living_sqfeet_binned
FROM (SELECT *, calculatedfinishedsquarefeet AS x FROM properties_2017)
"""

ERA_BINS_SQL = """
SELECT id, a AS home_age,
  CASE WHEN a >= 2 AND a <= 40 THEN 'New Century' WHEN a > 40 AND a <= 57 THEN 'Late 20th Century'
       WHEN a > 57 AND a <= 67 THEN 'Mid 20th Century' WHEN a > 67 AND a <= 110 THEN 'Early 20th Century' END
  AS home_age_binned
FROM (SELECT id, 2017 - yearbuilt AS a FROM properties_2017)
"""

DISTINCT_PERIODS_SQL = f"""
SELECT period, CAST(row_number() OVER (ORDER BY period) AS INTEGER) AS position
FROM (SELECT DISTINCT strftime({_DATE}, '%m/%Y') AS period FROM predictions_2017 WHERE {_DATE} IS NOT NULL)
"""


def _quartile_rows(table: str, column: str) -> str:
    v = f"CASE WHEN isnan({column}) THEN NULL ELSE {column} END"
    return (f"SELECT '{column}' AS column_name, count({v}) AS n, quantile_cont({v}, 0.25) AS q1, "
            f"quantile_cont({v}, 0.5) AS median, quantile_cont({v}, 0.75) AS q3 FROM {table}")


EXACT_QUARTILES_SQL = "\nUNION ALL\n".join(
    [_quartile_rows("predictions_2017", c) for c in H.QUARTILE_SALE_COLUMNS]
    + [_quartile_rows("properties_2017", c) for c in H.QUARTILE_PARCEL_COLUMNS])

UPPER_EXCESS_SQL = """
WITH f AS (SELECT quantile_cont(logerror, 0.75) + 1.5 * (quantile_cont(logerror, 0.75) - quantile_cont(logerror, 0.25))
           AS hi FROM predictions_2017)
SELECT id, CASE WHEN logerror IS NULL THEN NULL WHEN logerror > hi THEN logerror - hi ELSE 0 END
       AS logerror_outliers_upper
FROM predictions_2017, f
"""

CLUSTER_PROFILE_SQL = """
WITH b AS (
  SELECT CASE WHEN fips = 6037 THEN 'LA County' WHEN fips = 6059 THEN 'Orange County'
              WHEN fips = 6111 THEN 'Ventura County'
              WHEN fips IS NULL OR isnan(fips) THEN NULL
              ELSE rtrim(rtrim(CAST(CAST(fips AS DECIMAL(38,10)) AS VARCHAR), '0'), '.') END AS county_by_fips,
         CASE WHEN isnan(x) THEN NULL
              WHEN x >= 360 AND x <= 1241 THEN '360-1241' WHEN x > 1241 AND x <= 1566 THEN '1241-1566'
              WHEN x > 1566 AND x <= 2037 THEN '1566-2037' WHEN x > 2037 AND x <= 3855 THEN '2037-3855' END AS c
  FROM (SELECT fips, calculatedfinishedsquarefeet AS x FROM properties_2017)),
g AS (SELECT county_by_fips, count(*) AS rows FROM b GROUP BY 1),
cc AS (SELECT county_by_fips, c, count(*) AS k FROM b WHERE c IS NOT NULL GROUP BY 1, 2),
top AS (SELECT county_by_fips, c, k, row_number() OVER (PARTITION BY county_by_fips ORDER BY k DESC, c) AS r FROM cc)
SELECT g.county_by_fips, g.rows, top.c AS top_category, coalesce(top.k, 0) AS top_count
FROM g LEFT JOIN top ON g.county_by_fips IS NOT DISTINCT FROM top.county_by_fips AND top.r = 1
"""

GROUP_DIFFERENCE_F_SQL = f"""
WITH s AS (SELECT DISTINCT id, logerror, month({_DATE}) AS g FROM predictions_2017
           WHERE logerror IS NOT NULL AND {_DATE} IS NOT NULL),
a AS (SELECT avg(logerror) AS grand, count(*) AS n, count(DISTINCT g) AS k FROM s),
m AS (SELECT g, count(*) AS c, avg(logerror) AS mu FROM s GROUP BY g),
ss AS (SELECT sum(m.c * (m.mu - a.grand) ^ 2) AS ssb FROM m, a),
sw AS (SELECT sum((s.logerror - m.mu) ^ 2) AS ssw FROM s JOIN m USING (g))
SELECT CAST(a.k AS INTEGER) AS groups, a.n, (ssb / (a.k - 1)) / (ssw / (a.n - a.k)) AS f_statistic,
       a.k - 1 AS df_between, a.n - a.k AS df_within
FROM a, ss, sw
"""

SELECT_RENAME_SQL = f"""
SELECT parcelid AS parcel_id, taxvaluedollarcnt AS home_value, logerror, bathroomcnt AS bathroom_count,
       bedroomcnt AS bedroom_count, calculatedfinishedsquarefeet AS living_sq_feet, fips AS county_by_fips,
       latitude, longitude, lotsizesquarefeet AS property_sq_feet, propertycountylandusecode AS county_zoning_code,
       rawcensustractandblock AS blockgroup_assignment, transactiondate AS transaction_date, yearbuilt AS year_built
FROM ({REL.ACQUIRE_LATEST_ENRICHED_SQL})
"""
