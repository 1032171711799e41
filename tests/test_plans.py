"""Plan shapes that matter at scale: pushdown, no per-key windows, no Python UDFs."""

from __future__ import annotations

from pyspark.sql import functions as F

from parcelkit.operators import missing as M
from parcelkit.plans import housing as H
from parcelkit.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_projection_reach_the_scan(spark, sf01):
    plan = _plan(jobs.filter_minimum(spark, sf01))
    assert "PushedFilters: [IsNotNull(calculatedfinishedsquarefeet), GreaterThanOrEqual(calculatedfinishedsquarefeet" in plan
    assert "ReadSchema: struct<id:bigint,calculatedfinishedsquarefeet:double>" in plan


def test_latest_per_key_has_no_window(spark, sf01):
    plan = _plan(jobs.latest_per_key(spark, sf01))
    assert "Window" not in plan and "LeftSemi" in plan


def test_acquisition_uses_no_python(spark, sf01):
    for df in (jobs.acquire_latest_enriched(spark, sf01), jobs.inner_join_using(spark, sf01),
               jobs.filter_scope(spark, sf01)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "Window" not in plan


def test_lookup_tables_are_broadcast_by_size(spark, sf01):
    plan = _plan(jobs.lookup_enrich(spark, sf01))
    assert plan.count("BroadcastHashJoin") == 7


def test_land_use_is_filtered_before_sales_are_joined(spark, sf01):
    plan = jobs.acquire_latest_enriched(spark, sf01)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = {kind: min(len(line) - len(line.lstrip(" :+-")) for line in plan if kind in line)
             for kind in ("Join LeftSemi, (propertylandusetypeid", "Join Inner, (parcelid")}
    assert depth["Join LeftSemi, (propertylandusetypeid"] > depth["Join Inner, (parcelid"]


def test_cleaning_joins_once_and_carries_only_what_it_returns(spark, sf01):
    plan = _plan(jobs.clean_dataset(spark, sf01))
    assert "Exchange" not in plan and "taxamount" not in plan
    whole = H.clean_dataset(H.acquire(spark, sf01))
    cleaned = jobs.clean_dataset(spark, sf01)
    assert cleaned.dtypes == whole.dtypes
    assert whole.exceptAll(cleaned).isEmpty() and cleaned.exceptAll(whole).isEmpty()


def test_presence_survives_packing(spark):
    names = [f"c{i}" for i in range(130)]
    rows = [tuple(None if (i + r) % 3 == 0 else float("nan") if (i + r) % 7 == 0 else float(i) for i in range(130)) for r in range(5)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names))
    back = M.unpack_presence(M.pack_presence(df, ["c5", "c64"]).withColumn("more", F.lit(1)), names)
    assert back.columns == [*names, "more"]
    assert M.null_counts(back.drop("more")) == M.null_counts(df)


def test_sales_are_written_before_the_split_reads_them_again_and_again(spark, sf001, monkeypatch):
    plans, split = [], jobs.S.three_way_split

    def seen(df, *args, **kwargs):
        plans.append(_plan(df))
        return split(df, *args, **kwargs)

    monkeypatch.setattr(jobs.S, "three_way_split", seen)
    monkeypatch.setattr(jobs, "stage_snapshot", lambda spark, name, inputs, build: build())
    assert jobs._split_sales(spark, sf001).count() > 0
    assert len(plans) == 1 and "Join" not in plans[0] and "Exchange" not in plans[0]
