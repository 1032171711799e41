"""parcelkit: Spark jobs that take raw parcel and sale records to evaluated regression models.

The package is a set of ``DataFrame -> DataFrame`` operators that chain with ``df.transform``.
Anything that learns from data (null counts, quantile fences, encoder levels, imputers,
centroids, regression coefficients) runs as a Spark aggregate that returns a small summary,
and applies that summary lazily as a projection or filter.

Subpackages:

* ``sources``   - table loading, CSV export/import, JDBC scans and snapshot caching.
* ``functions`` - column expressions: date parsing, exact id text, NaN handling, hashing.
* ``operators`` - relational, missing-data, outlier, quantile, split, encoding, statistics,
  regression, imputation and clustering operators.
* ``plans``     - the housing preset and the end-to-end jobs built from the operators.
* ``streaming`` - the incremental latest-sale table.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
