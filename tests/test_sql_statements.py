"""Each job against a DuckDB SQL statement of its result at sf0.01."""

from __future__ import annotations

import pytest

from parcelkit.operators import relational
from parcelkit.plans import jobs

from compare import assert_same_rows

CASES = {
    "acquire_latest_enriched": relational.ACQUIRE_LATEST_ENRICHED_SQL,
    "select_rename": jobs.SELECT_RENAME_SQL,
    "group_max": relational.GROUP_MAX_SQL,
    "latest_per_key": relational.LATEST_PER_KEY_SQL,
    "inner_join_using": relational.INNER_JOIN_USING_SQL,
    "lookup_enrich": relational.LOOKUP_ENRICH_SQL,
    "filter_scope": relational.FILTER_SCOPE_SQL,
    "remove_columns": jobs.REMOVE_COLUMNS_SQL,
    "select_numeric": jobs.SELECT_NUMERIC_SQL,
    "filter_minimum": jobs.FILTER_MINIMUM_SQL,
    "cast_identifiers": jobs.CAST_IDENTIFIERS_SQL,
    "recode_values": jobs.RECODE_VALUES_SQL,
    "parse_dates": jobs.PARSE_DATES_SQL,
    "month_labels": jobs.MONTH_LABELS_SQL,
    "quarter_flags": jobs.QUARTER_FLAGS_SQL,
    "age_from_year": jobs.AGE_FROM_YEAR_SQL,
    "size_bins": jobs.SIZE_BINS_SQL,
    "era_bins": jobs.ERA_BINS_SQL,
    "distinct_periods": jobs.DISTINCT_PERIODS_SQL,
    "exact_quartiles": jobs.EXACT_QUARTILES_SQL,
    "upper_excess": jobs.UPPER_EXCESS_SQL,
    "cluster_profile": jobs.CLUSTER_PROFILE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_statement(spark, sf01, duck01, name):
    actual = getattr(jobs, name)(spark, sf01).toPandas()
    expected = duck01.execute(CASES[name]).df()
    assert_same_rows(actual, expected)


def test_stream_matches_batch_latest(spark, sf01, duck01):
    actual = jobs.latest_sale_stream(spark, sf01).toPandas()
    expected = duck01.execute(relational.LATEST_PER_KEY_SQL).df()
    assert_same_rows(actual, expected)


def test_group_difference_statistic(spark, sf01, duck01):
    actual = jobs.group_difference_test(spark, sf01).toPandas()
    expected = duck01.execute(jobs.GROUP_DIFFERENCE_F_SQL).df()
    assert_same_rows(actual.drop(columns=["p_value"]), expected, rel=1e-7)
    assert 0.0 <= actual["p_value"][0] <= 1.0


def test_cached_load_reads_back_the_acquisition(spark, sf01, duck01):
    first = jobs.cached_load(spark, sf01).toPandas()
    again = jobs.cached_load(spark, sf01).toPandas()
    expected = duck01.execute(relational.ACQUIRE_LATEST_ENRICHED_SQL).df()
    assert_same_rows(first, expected)
    assert_same_rows(again, expected)
