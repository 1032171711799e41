"""Written tables in the shared folder: lineage cuts, read-through caching and exports."""

from __future__ import annotations

import atexit
import hashlib
import os
import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ..session import fixed_path, scratch_path
from . import pointers


_Tables = list[tuple[SparkSession, str]]
_SCRATCH: _Tables = []
_SCOPE: ContextVar[_Tables | None] = ContextVar("scratch tables of the current block", default=None)


def _remove_scratch(tables: _Tables = _SCRATCH) -> None:
    """Delete scratch folders that this process wrote (and nothing else)."""
    for spark, path in tables:
        try:
            jvm = spark.sparkContext._jvm
            jpath = jvm.org.apache.hadoop.fs.Path(path)
            jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
        except Exception:
            if path.startswith("file:") or path.startswith("/"):
                shutil.rmtree(path.replace("file://", "").replace("file:", ""), ignore_errors=True)


@contextmanager
def scratch_block() -> Iterator[None]:
    """Tables that :func:`materialize` writes inside the block go at its end, for work that repeats in one process."""
    mine: _Tables = []
    token = _SCOPE.set(mine)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        _remove_scratch(mine)


atexit.register(_remove_scratch)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    This cuts lineage (a lost executor re-reads files instead of recomputing joins), and unlike an
    RDD checkpoint the re-read keeps Parquet column pruning and filter pushdown. The folder is
    removed when the process exits, or at the end of a :func:`scratch_block`.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    scope = _SCOPE.get()
    (_SCRATCH if scope is None else scope).append((spark, path))
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def write_replace(df: DataFrame, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Write ``df`` to ``path`` replacing earlier content, and return the table read back."""
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)
    reader = spark.read.format(fmt).schema(df.schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def cached_load(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read-through snapshot in the shared folder: read it if it was committed, else build, write and commit it. Types are
    the same either way.

    Each writer has a folder of its own, and a pointer file names the one that counts. So a snapshot is never
    seen half-written, and of two writers at once one wins and both read its rows."""
    root = fixed_path(spark, "snapshots", name)
    pointer = f"{root}/current"
    if not pointers.exists(spark, pointer):
        version = uuid.uuid4().hex
        build().write.mode("error").parquet(f"{root}/{version}")
        if not pointers.publish(spark, pointer, version):
            _remove_scratch([(spark, f"{root}/{version}")])
    return spark.read.parquet(f"{root}/{pointers.read_text(spark, pointer)}")


def _code_fingerprint() -> str:
    """Hash of this package's sources, so snapshots made by other code are never reused."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    h.update(name.encode())
                    h.update(fh.read())
    return h.hexdigest()[:12]


CODE_FINGERPRINT = _code_fingerprint()


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the names, sizes and modification times of every file under ``paths``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha1()
    for path in sorted(paths):
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(conf)
        files = fs.listFiles(jpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        h.update("\n".join(sorted(entries)).encode())
    return h.hexdigest()[:16]


def stage_snapshot(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """A pipeline stage's output, written once per version of its input files and of this code, and
    read back by every later job that needs it (:func:`cached_load` keyed by both fingerprints)."""
    key = f"{name}-{CODE_FINGERPRINT}-{input_fingerprint(spark, inputs)}"
    return cached_load(spark, key, build)


__all__ = ["cached_load", "input_fingerprint", "materialize", "scratch_block", "stage_snapshot", "write_replace"]
