"""Headed CSV import and export.

Options pair up so a written folder reads back unchanged: RFC 4180 quoting (a quote inside a
value is doubled), quoted values may hold line breaks, a NULL is an empty
unquoted field and empty text is ``""``. Schemas are always declared, never
inferred, so types cannot drift with the data.

Large files are split over many tasks, with line breaks in values too. A line starts a record exactly when the number
of quotes before it in its file is even. If every line holds an even number, each is a record and Spark's own
reader splits the files. Otherwise quotes are summed by block of a file, which tells each task whether its block
starts inside a value, and only lines of records with line breaks are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "nullValue": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
# A quoted empty field reads as this marker, which string columns turn back into empty text, so
# empty text and NULL (an unquoted empty field) stay apart.
_EMPTY_MARK = "\u0000empty\u0000"
READ_OPTIONS = {**CSV_OPTIONS, "mode": "FAILFAST", "emptyValue": _EMPTY_MARK}

INDEX_COLUMN = "_row_index"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headed CSV files, replacing earlier content."""
    writer = df.write.mode("overwrite")
    for k, v in WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def _quotes(text: str) -> Column:
    return F.length(text) - F.length(F.translate(text, '"', ""))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records below the header of each CSV file as text, one row each (``value``), line breaks in quotes included.

    Lines end in LF or CRLF. Windows run over one block of a file each, at most ``spark.sql.files.maxPartitionBytes``."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value", _quotes("value").alias("quotes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file", "block").orderBy("line")
    quoted = F.col("before") + F.sum("quotes").over(inside) - F.col("quotes")
    started = (lines.join(blocks, ["file", "block"]).withColumn("starts", (quoted % 2 == 0).cast("long"))
               .withColumn("record", F.sum("starts").over(inside)))
    # Lines before a block's first record (number 0) end the last record that an earlier block starts.
    last = started.groupBy("file", "block").agg(F.max("record").alias("n"))
    owner = F.last(F.when(F.col("n") > 0, F.struct(F.col("block").alias("block"), F.col("n").alias("record"))), True).over(earlier)
    owned = started.join(last.select("file", "block", owner.alias("owner")), ["file", "block"])
    carried = F.col("record") == 0
    placed = owned.select("file", F.struct("block", "line").alias("at"), "value", "starts", "quotes",
                          F.when(carried, F.col("owner.block")).otherwise(F.col("block")).alias("block"),
                          F.when(carried, F.col("owner.record")).otherwise(F.col("record")).alias("record"))
    whole = (F.col("starts") == 1) & (F.col("quotes") % 2 == 0)
    joined = placed.where(~whole).groupBy("file", "block", "record").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "value"))), lambda r: r["value"]), "\n").alias("value"))
    every = placed.where(whole).select("file", "block", "record", "value").union(joined)
    header = (F.col("block") == 0) & (F.col("record") == 1)
    return every.where(~header).select(F.regexp_replace("value", "\r$", "").alias("value")).where("value != ''")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder or file with a declared schema. Values in quotes may hold line breaks."""
    if spark.read.text(path).where(_quotes("value") % 2 == 1).isEmpty():
        df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    else:
        ddl = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)
        df = csv_records(spark, path).select(F.from_csv("value", ddl, READ_OPTIONS).alias("r")).select("r.*")
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c))
                           for c in strings}) if strings else df


def read_indexed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export whose first column is an unnamed row index, and drop that column.
    ``schema`` describes the remaining columns."""
    full = T.StructType([T.StructField(INDEX_COLUMN, T.LongType(), True), *schema.fields])
    return read_csv(spark, path, full).drop(INDEX_COLUMN)


def round_trip_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the rows read back with ``df``'s schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
