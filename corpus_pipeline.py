"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, as a written table, and returns the documents that it
keeps with the columns they came with; the last returns packed sequences. Run all of them with::

    run(spark, "/data/corpus")    # a folder with documents, labels and benchmark as Parquet tables
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm import decontamination, line_dedup, ngram_join, packing, quality_classifier
from parcelkit.llm.queries import tokenizer_file
from parcelkit.llm.text import row_key
from parcelkit.sources.snapshot import materialize
from parcelkit.sources.tables import read_table

#: Documents that score below this are rejected.
LEAST_QUALITY = 0.6


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, doesn't reject. Empty texts say
    nothing about quality and are rejected."""
    weights = quality_classifier.train(docs, read_table(spark, sf_dir, "labels"), "doc_id", "text", F.col("quality"))
    scored = quality_classifier.score(docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")), weights, name="__score")
    return scored.where(F.col("__score") >= LEAST_QUALITY).drop("__score")


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the blocks of lines that an earlier one has; those that lose all of their words
    go. ``n_chars`` follows the text."""
    cut = line_dedup.without_repeated_lines(docs)
    changed = F.col("n_removed_lines") > 0
    left = cut.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
                           .cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; of repeated rows one stays.
    Texts without words are in no group and stay."""
    found = materialize(ngram_join.ngram_components(docs), "near-copies")
    grouped = found.where("n_shingles > 0")
    rows = grouped.groupBy("row").agg(F.count("*").alias("copies"))
    first = (grouped.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row"))
                                             .alias("first")).select("first.row").join(rows, "row"))
    chosen = first.union(found.where("n_shingles = 0").select("row", F.lit(1).cast("long")).distinct())
    kept = docs.withColumn("__row", row_key("doc_id", "text")).join(chosen.withColumnRenamed("row", "__row"), "__row")
    once, more = kept.where("copies = 1"), kept.where("copies > 1").dropDuplicates(["__row"])
    return once.union(more).select(docs.columns)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item was found."""
    keyed = docs.withColumn("__row", row_key("doc_id", "text"))
    leaks = decontamination.benchmark_matches(keyed, read_table(spark, sf_dir, "benchmark"), id_col="__row")
    return keyed.join(materialize(leaks.select("__row").distinct(), "leaks"), "__row", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of token sequences of at most 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", good_quality),
    ("line dedup", new_lines),
    ("near copies", one_of_each_group),
    ("decontamination", no_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each over the written result of the one before it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
