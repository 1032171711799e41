"""Incremental latest-sale table over an append-only stream of sale records.

The stream is read with Structured Streaming (a file source, so new files in the source folder
are new records). The table is a list of parts. Each micro-batch adds one with the batch's own latest rows, through
``foreachBatch``, and leaves the others untouched; readers take the latest rows of all parts together. That is exact
because the latest rows of a union only ever come from the latest rows of its parts: a late record with an earlier
date never displaces a later one, and a later date arriving late replaces the parcel's earlier rows.

Parts have levels. A batch that would be the ``fan_in``-th part of level 0 is written as one part of level 1 together
with the others, and so on upwards. So there are never more than ``fan_in - 1`` parts of a level, and a row is rewritten
once per level, whatever the number of batches.

A batch ends with a small manifest ``<table>/_manifests/<id>`` that names the parts of the table. It is written to a
temporary name, then renamed, so a batch counts only once complete. Spark's checkpoint records which batches are done.
A batch that runs again after a failure finds its manifest, or starts anew from the one before it; after a restart
no record is lost or counted twice.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import parse_sale_date
from ..operators.relational import latest_per_key
from ..session import fixed_path
from ..sources import pointers
from ..sources.snapshot import scratch_block

SALE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("parcelid", T.LongType(), True),
    T.StructField("logerror", T.DoubleType(), True),
    T.StructField("transactiondate", T.StringType(), True),
])
RESULT_COLUMNS = ["id", "parcelid", "logerror", "transaction_date"]
RESULT_SCHEMA = "id bigint, parcelid bigint, logerror double, transaction_date date"
#: Parts of a level that are written as one.
FAN_IN = 8


def committed_batches(spark: SparkSession, table_dir: str) -> list[int]:
    """Batch ids whose manifest exists, ascending."""
    fs, jpath = pointers.file_system(spark, f"{table_dir}/_manifests")
    if not fs.exists(jpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(jpath)]
    return sorted(int(n) for n in names if n.isdigit())


def _parts(spark: SparkSession, table_dir: str, before: int | None = None) -> list[tuple[str, int]]:
    """Folder name and level of each part after the latest complete batch (optionally the latest before ``before``)."""
    done = [b for b in committed_batches(spark, table_dir) if before is None or b < before]
    if not done:
        return []
    return [(name, level) for name, level in json.loads(pointers.read_text(spark, f"{table_dir}/_manifests/{done[-1]}"))]


def _rows(spark: SparkSession, table_dir: str, parts: list[tuple[str, int]]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(*[f"{table_dir}/{name}" for name, _ in parts])


def current_table(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """The table as of the latest complete batch (optionally the latest before ``before``)."""
    parts = _parts(spark, table_dir, before)
    rows = _rows(spark, table_dir, parts)
    return rows if len(parts) < 2 else latest_per_key(rows, "parcelid", "transaction_date").select(*RESULT_COLUMNS)


def merge_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Latest rows per parcel of the current rows together with a batch of raw sale records."""
    fresh = (batch.select("id", "parcelid", "logerror", parse_sale_date("transactiondate").alias("transaction_date"))
                  .where(F.col("transaction_date").isNotNull()))
    return latest_per_key(current.select(*RESULT_COLUMNS).unionByName(fresh), "parcelid", "transaction_date")


def merge_into(spark: SparkSession, table_dir: str, batch: DataFrame, batch_id: int, fan_in: int = FAN_IN) -> None:
    """Add one batch of raw sale records as a new part, together with those that are due to be merged, then commit."""
    if batch_id in committed_batches(spark, table_dir):
        return
    parts = _parts(spark, table_dir, batch_id)
    if not batch.isEmpty():
        level, due = 0, []
        while len(full := [p for p in parts if p[1] == level]) >= fan_in - 1:
            due += full
            level += 1
        name = f"part-{batch_id}-{uuid.uuid4().hex[:12]}"
        with scratch_block():
            merge_batch(_rows(spark, table_dir, due), batch).select(*RESULT_COLUMNS).write.parquet(f"{table_dir}/{name}")
        parts = [*[p for p in parts if p not in due], (name, level)]
    if not pointers.publish(spark, f"{table_dir}/_manifests/{batch_id}", json.dumps(parts)):
        raise RuntimeError(f"another run of this stream committed batch {batch_id}")


def start_latest_sales(spark: SparkSession, source: str, table_dir: str, checkpoint: str, *,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       fan_in: int = FAN_IN):
    """Start the stream from ``source`` (a folder or glob of Parquet sale files) into
    ``table_dir``; progress is saved under ``checkpoint``. Returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(SALE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch.sparkSession, table_dir, batch, batch_id, fan_in)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_sales_stream(spark: SparkSession, source: str, state_root: str | None = None, *,
                        max_files_per_trigger: int | None = None, fan_in: int = FAN_IN) -> DataFrame:
    """Bring the latest-sale table up to date with everything now in ``source`` and return it.

    State and progress live under ``state_root`` (default: a folder in the shared checkpoint
    folder derived from the source path), so calling this again resumes where it stopped.
    """
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    root = state_root or fixed_path(spark, "streams", f"latest-sales-{tag}-parts")
    query = start_latest_sales(spark, source, f"{root}/table", f"{root}/checkpoint",
                               max_files_per_trigger=max_files_per_trigger, fan_in=fan_in)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_table(spark, f"{root}/table")
