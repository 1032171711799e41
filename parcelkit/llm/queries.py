"""Jobs over a folder with the tables ``documents``, ``labels`` and ``benchmark``.

Each takes (spark, folder), applies one operator to every document with its production settings, and
returns a compact result: ids, counts, verdicts and digests instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (decontamination, language_id, line_dedup, ngram_join, packing, quality_classifier, secret_scan,
               sharding, suffix_dedup, toxicity)


def _fold(folds: int) -> Column:
    """A fixed fold for each document id; -1 for a null id, which no fold holds out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies: shingle count and smallest connected id of each document."""
    return ngram_join.ngram_components(read_table(spark, folder, "documents")).drop("row", "component")


def quality_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores by a model that never sees the labels of fold 2 of 4."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = quality_classifier.quality_scores(docs, labels, learn_from=_fold(4) != 2)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the blocks of lines that an earlier document has."""
    return line_dedup.without_repeated_lines(read_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts of the kinds that stand alone, their digest, and all spans."""
    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")

    return secret_scan.secret_spans(read_table(spark, folder, "documents")).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(secret_scan.written("strong"), 256).alias("base_sha256"),
        secret_scan.written(F.concat("strong", "linked")).alias("spans"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of nearly equal bytes. ``grown_shard`` is null: shards are balanced anew when their
    number changes."""
    return sharding.shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "tokens")


def without_long_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when every 400-byte string that occurs twice is removed."""
    return suffix_dedup.without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores by a model that never sees the labels of fold 1 of 3."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = toxicity.toxicity_scores(docs, labels, learn_from=_fold(3) != 1)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def tokenizer_file(folder: str | None = None) -> str:
    """The lower-casing word tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document by a model that never sees the languages of fold 1 of 3."""
    docs = read_table(spark, folder, "documents")
    model = language_id.train(docs, docs.where(_fold(3) != 1))
    return language_id.predict(docs, model, keep=["doc_id"]).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as pieces of token sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return decontamination.benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
