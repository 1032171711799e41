"""Outcomes of every recorded sale against the jobs whose steps they name."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelkit.plans import housing as H
from parcelkit.plans import jobs
from parcelkit.plans import outcomes as OC
from parcelkit.sources import tables as T


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_every_sale_has_the_outcome_of_the_jobs(spark, folder, request):
    root = request.getfixturevalue(folder)
    found = jobs.sale_outcomes(spark, root).toPandas()
    sales = T.sales(spark, root)
    assert found["id"].is_unique and len(found) == sales.select("id").distinct().count()
    by = found.groupby("outcome")["id"].apply(set)

    acquired = H.acquire_with_keys(spark, root)
    kept = {r[0] for r in H.in_range_sales(H.clean_dataset_keyed(acquired)).select("sale_id").distinct().collect()}
    clean = {r[0] for r in H.clean_dataset_keyed(acquired).select("sale_id").distinct().collect()}
    every = {r[0] for r in acquired.select("sale_id").distinct().collect()}
    latest = {r[0] for r in jobs.latest_per_key(spark, root).select("id").collect()}
    assert by["kept"] == kept and by.get("out_of_range", set()) == clean - kept
    assert by.get("sparse", set()) | by.get("too_small", set()) == every - clean
    early = by.get("no_date", set()) | by.get("superseded", set())
    assert early == set(found["id"]) - latest
    scoped = {r[0] for r in jobs.filter_scope(spark, root).select("sale_id").distinct().collect()}
    lost = by.get("no_parcel", set()) | by.get("other_land_use", set()) | by.get("no_coordinates", set())
    assert lost == latest - scoped - by.get("after_cutoff", set())


def test_the_furthest_record_of_a_parcel_decides(spark, sf01):
    """Parcels made up for this test: one record with another land use, and a copy that is fine apart from its error."""
    acquired = jobs.cached_load(spark, sf01)
    kept = jobs.sale_outcomes(spark, sf01).where("outcome = 'kept'").select("parcelid").first()[0]
    good = T.parcels(spark, sf01).where(F.col("parcelid") == kept).limit(1).withColumn("parcelid", F.lit(1).cast("long"))
    other = good.withColumn("propertylandusetypeid", F.lit(None).cast("int"))
    lone = other.withColumn("parcelid", F.lit(2).cast("long"))
    nowhere = good.withColumns({"parcelid": F.lit(3).cast("long"), "latitude": F.lit(None).cast("double")})
    sales = spark.createDataFrame(pd.DataFrame({
        "id": [1, 1, 2, 3, 4, 5, 6, 7], "parcelid": [1, 1, 1, 1, 2, 3, 4, 1], "logerror": [0.0, 0.0, 3.0, 0.0, 0.0, 0.0, 0.0, 0.0],
        "transactiondate": ["2017-05-01", "2017-05-01", "2017/05/01", "2017-04-01", "2017-05-01", "2017-05-01", "2017-05-01", None]}))
    found = OC.sale_outcomes(good.union(other).union(lone).union(nowhere), sales, T.lookups(spark, sf01), acquired)
    assert dict(found.select("id", "outcome").collect()) == {
        1: "kept", 2: "out_of_range", 3: "superseded", 4: "other_land_use", 5: "no_coordinates", 6: "no_parcel", 7: "no_date"}
