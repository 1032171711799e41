"""Partitioned JDBC scans.

A single JDBC read pulls the whole result through one connection in one task. Given a numeric
partition column, the read is split into ``num_partitions`` range queries that run in parallel;
bounds not given are read first with one small ``min``/``max`` query. The bounds only shape the
ranges: rows outside them still land in the first or last partition, so nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
              num_partitions: int = 64, lower_bound: int | None = None, upper_bound: int | None = None,
              properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` (a table name or a parenthesised query with an alias) over JDBC."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props).collect()[0]
        if bounds["lo"] is None:
            return spark.read.jdbc(url, table, properties=props)
        lower_bound = int(bounds["lo"]) if lower_bound is None else lower_bound
        upper_bound = int(bounds["hi"]) + 1 if upper_bound is None else upper_bound
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                           numPartitions=num_partitions, properties=props)
