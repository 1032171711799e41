"""Spreading documents over shards so that bytes, tokens and rows are balanced together.

Documents with equal texts form a group that stays in one shard. Only a group larger than an even shard,
which no shard could hold, is split into parts of equal size. Large groups and buckets of small ones are *lots*, whose
sizes are summed by Spark; the number of lots depends on the number of shards alone. The lots are
placed from large to small, each in the shard whose residual capacity has the highest dot product with
the lot's size (vector bin packing).

Defined results: a null text has size ``OVERHEAD`` and no tokens, and shares a group with other null
texts only. An empty table gives an empty table. Repeated rows are placed like others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.snapshot import materialize
from .text import WORD_PATTERN, text_key

#: Bytes that a document takes besides its text.
OVERHEAD = 8
#: Lots of small groups for each shard.
LOTS = 200
#: Rows that are numbered together.
CHUNK = 1_000_000


def place(lots: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each row of ``lots`` (one column for each resource).

    Sizes count as shares of an even shard. From large to small, a lot goes where the dot product of
    its size and the residual capacity is highest; the first resource, weighed most, settles how
    full a shard is when the others agree.
    """
    share = lots / np.maximum(lots.sum(0) / shards, 1e-9) * np.array([6.0] + [1.0] * (lots.shape[1] - 1))
    residual = np.tile(share.sum(0) / shards, (shards, 1))
    out = np.zeros(len(lots), dtype=np.int64)
    for i in np.argsort(-share[:, 0], kind="stable"):
        best = int(np.argmax(residual @ share[i]))
        out[i] = best
        residual[best] -= share[i]
    return out


def shard_documents(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size`` in bytes, ``tokens``, ``text_crc32``, ``shard`` from 0 and
    ``slot``, its gapless place in the shard."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), text_key(text_col).alias("group"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("tokens"), F.crc32(text).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row")), "sizes")
    total, rows = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    # At most shards * LOTS groups can each hold more than a lot's share of all bytes.
    large = (sized.groupBy("group").agg(F.sum("size").alias("held")).where(F.col("held") * shards * LOTS > total)
             .select("group", F.ceil(F.col("held") * shards / max(total, 1)).alias("parts")))
    lot = F.when(F.col("parts").isNotNull(), F.concat_ws("-", "group", F.pmod(F.xxhash64("row"), "parts").cast("string"))
                 ).otherwise(F.pmod(F.xxhash64("group"), F.lit(shards * LOTS)).cast("string"))
    chunks = rows // CHUNK + 1
    lotted = sized.join(F.broadcast(large), "group", "left").withColumn("lot", lot).withColumn(
        "chunk", F.pmod(F.xxhash64("row"), F.lit(chunks))).drop("group", "parts")  # by place, since a row can be repeated often

    sums = lotted.groupBy("lot").agg(F.sum("size"), F.sum("tokens"), F.count("*")).orderBy("lot").collect()
    shard = place(np.array([r[1:] for r in sums], dtype=float).reshape(-1, 3), shards)
    placed = docs.sparkSession.createDataFrame([(r.lot, int(s)) for r, s in zip(sums, shard)], "lot string, shard int")

    counts = lotted.groupBy("lot", "chunk").agg(F.count("*").alias("n")).join(F.broadcast(placed), "lot")
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("lot", "chunk")) - F.col("n")
    numbered = F.row_number().over(Window.partitionBy("lot", "chunk").orderBy("id", "row")) - 1
    return (lotted.withColumn("__at", numbered).join(counts.withColumn("__first", before).drop("n"), ["lot", "chunk"])
            .select(F.col("id").alias(id_col), "size", "tokens", "text_crc32", "shard",
                    (F.col("__first") + F.col("__at")).cast("long").alias("slot")))
