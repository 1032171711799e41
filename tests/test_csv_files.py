"""CSV files with line breaks in values, split over many tasks."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import types as T

from parcelkit.sources import csv as CSV

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_split_files_keep_line_breaks_in_values(spark, tmp_path, ending):
    """Made-up values of quotes, commas and line breaks; some span several blocks, and many lines look like records."""
    rng = random.Random(1)
    parts = ['"', ",", "\n", "1,x,y\n", "word ", "\n\n", '""']
    rows = [(i, "".join(rng.choices(parts, k=rng.choice([1, 3, 900]))) + ".", "z" * rng.randrange(1, 9)) for i in range(400)]
    for name, share in (("one.csv", rows[:300]), ("two.csv", rows[300:])):
        with open(tmp_path / name, "w", newline="") as out:
            writer = csv.writer(out, lineterminator=ending)
            writer.writerows([("id", "a", "b"), *share])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        found = CSV.read_csv(spark, f"file://{tmp_path}", SCHEMA)
        assert spark.read.text(f"file://{tmp_path}").rdd.getNumPartitions() > 20
        assert sorted(map(tuple, found.collect())) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_files_without_line_breaks_are_split_by_the_reader(spark, tmp_path):
    spark.range(20_000).selectExpr("id", "'a, \"b\"' AS a", "IF(id % 2 = 0, '', NULL) AS b").coalesce(1).write.options(
        **CSV.WRITE_OPTIONS).csv(f"file://{tmp_path}/t")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = CSV.read_csv(spark, f"file://{tmp_path}/t", SCHEMA)
        assert found.rdd.getNumPartitions() > 4
        assert found.where("a = 'a, \"b\"' AND (b = '') = (id % 2 = 0 OR NULL)").count() == 10_000
        assert found.where("b IS NULL").count() == 10_000 and found.select("id").distinct().count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
