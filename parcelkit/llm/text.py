"""Words, hashes and keys shared by the text operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: A word is a run of characters other than space and the control characters tab to carriage return.
#: Splitting the UTF-8 bytes on ASCII white space gives exactly these words.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GAP_PATTERN = r"[\x20\x09-\x0D]+"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that their order says nothing about how they were combined."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(29))) * _ODD
    return h ^ (h >> np.uint64(32))


def distinct(h: np.ndarray) -> np.ndarray:
    """The distinct values, rising."""
    h = np.sort(h)
    return h[np.concatenate([[True], h[1:] != h[:-1]])] if len(h) else h


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` word hashes; of the whole sequence when it is shorter."""
    n = len(words)
    if not n:
        return words
    width = min(width, n)
    out = np.zeros(n - width + 1, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            out = out * _MIX + words[k : n - width + 1 + k]
        return mixed(out + np.uint64(width))


def utf8(column) -> list[bytes | None]:
    """The UTF-8 bytes of an Arrow string column's values, without decoding them."""
    import pyarrow as pa

    return column.cast(pa.large_binary()).to_pylist()


def row_key(id_col: str, text_col: str) -> Column:
    """A key shared only by rows with the same id and the same text, nulls included."""
    return F.concat_ws("-", F.coalesce(F.col(id_col).cast("string"), F.lit("null")), text_key(text_col))


def text_key(text_col: str) -> Column:
    """128 bits that stand for a text; a null text has a key of its own."""
    return F.coalesce(F.md5(F.col(text_col)), F.lit("null"))


def runs(column, size: int = 500_000) -> list[tuple[int, int]]:
    """Ranges of an Arrow text column's rows with about ``size`` bytes each, or one longer text, so
    that what a task makes of its texts stays small however many rows a batch has."""
    import pyarrow.compute as pc

    lengths = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    if not len(lengths):
        return []
    group = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(lengths)]
    return list(zip(cuts, cuts[1:]))


def with_columns(docs: DataFrame, text_col: str, fields: str, function, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and new ones described by ``fields`` (a DDL string).

    ``function`` is called once in each task and returns a function from the texts of an Arrow batch,
    as UTF-8 bytes with null as empty, to the batch's new columns.
    """
    added = StructType.fromDDL(fields)
    schema = StructType([docs.schema[c] for c in keep] + added.fields)
    names = [f.name for f in added.fields]

    def run(batches):
        import pyarrow as pa

        compute = function()
        types = to_arrow_schema(added).types
        for batch in batches:
            for start, stop in runs(batch.column(len(keep))):
                part = batch.slice(start, stop - start)
                values = compute([t or b"" for t in utf8(part.column(len(keep)))])
                arrays = [part.column(i) for i in range(len(keep))]
                arrays += [pa.array(v, type=t) for v, t in zip(values, types)]
                yield pa.RecordBatch.from_arrays(arrays, names=keep + names)

    return docs.select(*keep, F.col(text_col).alias("__text")).mapInArrow(run, schema)


with np.errstate(over="ignore"):
    #: What a byte adds to the hash of its word; in ``LOWER`` letters A to Z count as lower case, and in
    #: ``PLAIN`` punctuation after a word doesn't count either.
    EXACT = mixed(np.arange(1, 257, dtype=np.uint64))
LOWER = EXACT.copy()
LOWER[65:91] = EXACT[97:123]
PLAIN = LOWER.copy()
PLAIN[list(b".,;:!?#$%&*|'()[]") + [34]] = 0
_GAP = np.zeros(256, dtype=bool)
_GAP[[32, *range(9, 14)]] = True
_BACK = np.uint64(pow(int(_MIX), -1, 1 << 64))


def ragged_words(texts: list[bytes], values: np.ndarray = EXACT) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in one array, and where each text's begin (one entry more).

    All words are hashed at once: a word's bytes, times rising powers, are a difference of running sums.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    gap = _GAP[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    first, last = edge[::2], edge[1::2]
    ends = np.searchsorted(first, np.cumsum([1, *(len(t) + 1 for t in texts)]))
    with np.errstate(over="ignore"):
        up = np.cumprod(np.full(len(data), _MIX))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(values[data] * up)])
        down = np.cumprod(np.full(len(data), _BACK))
        return mixed((sums[last] - sums[first]) * down[first]), ends
