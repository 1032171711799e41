"""Small files that say which written folders count. They appear whole or not at all."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """Spark's file system for ``path``, and the path as its own type."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return fs.exists(jpath)


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = file_system(spark, path)
    stream = fs.open(jpath)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Write ``text`` to a temporary name, then give it the name ``path``. False, and nothing changes, if another writer
    was first."""
    folder, name = path.rsplit("/", 1)
    fs, temp = file_system(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    _, final = file_system(spark, path)
    out = fs.create(temp, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if not fs.exists(final) and fs.rename(temp, final):
        return True
    fs.delete(temp, False)
    return False
