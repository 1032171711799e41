"""Bounded samples of labelled documents, and fitting models on them in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.snapshot import materialize
from .text import runs, utf8


def labelled_sample(labels: DataFrame, id_col: str, label: Column, limit: int) -> DataFrame:
    """At most ``limit`` labelled ids of each label, as (id, label). They are chosen by a hash of the id,
    so the sample doesn't depend on row order, and a rare label is well represented. Ids with a null or
    contradictory label are left out. The labels are few: one count each reaches the driver."""
    agreed = (
        labels.select(F.col(id_col).alias("id"), label.alias("label"))
        .where("id IS NOT NULL AND label IS NOT NULL")
        .groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("__other"))
        .where("label = __other").drop("__other")
    )
    order = F.xxhash64(F.lit(17), "id")
    # A bound that half as many again are expected to meet comes first, so that few rows are ranked
    # however many there are.
    near = F.lit(False)
    for y, count in agreed.groupBy("label").count().collect():
        share = (1.5 * limit + 100) / count
        near = near | ((F.col("label") == F.lit(y)) & (order <= min(int(share * 2**64) - 2**63, 2**63 - 1)))
    rank = F.row_number().over(Window.partitionBy("label").orderBy(order, "id"))
    return agreed.where(near).withColumn("__rank", rank).where(F.col("__rank") <= limit).drop("__rank")


def fit_on_sample(docs: DataFrame, sample: DataFrame, id_col: str, text_col: str,
                  fit: Callable[[Iterator[tuple[list[bytes], list]]], bytes]) -> bytes | None:
    """What ``fit`` makes of the sampled ids' texts; None if no document has one of the ids.

    The sample has a bounded number of rows, so it is broadcast and the documents are filtered where they
    are read. What is left is written first: the one task that fits reads these rows alone. ``fit`` gets
    them in the order of their ids, as lists of texts (null as empty) and labels with about 500 kB each.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    written = materialize(rows, "labelled-texts")

    def run(batches):
        import pyarrow as pa

        def parts():
            for batch in batches:
                for start, stop in runs(batch.column(0)):
                    part = batch.slice(start, stop - start)
                    yield [t or b"" for t in utf8(part.column(0))], part.column(1).to_pylist()

        given = parts()
        first = next(given, None)
        if first is not None:
            yield pa.RecordBatch.from_arrays([pa.array([fit(_before(first, given))], pa.binary())], names=["model"])

    one = written.coalesce(1).sortWithinPartitions("id", "text").select("text", "label").mapInArrow(run, "model binary").first()
    return None if one is None else bytes(one.model)


def _before(first, others):
    yield first
    yield from others
