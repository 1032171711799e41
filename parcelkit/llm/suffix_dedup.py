"""Removing every stretch of text that also occurs somewhere else, found with suffix arrays.

A byte goes when it lies in a string of ``length`` bytes that starts at more than one place of the
corpus, in the same document or another; matches never cross documents, and overlapping places count.

A suffix array over every byte of a large corpus would be many times its size, so suffixes are gathered
around *anchors*. The anchor of a ``length``-byte string is its ``GRAM``-byte piece with the smallest
hash: equal strings have equal anchors, about one for every 180 bytes of text. Anchors that occur at
one place only are dropped; the others bring the text around them.

Spark deals these by anchor, and each task keeps a *logarithmic family* of suffix arrays: a new batch of
suffixes gets an array of its own, is merge-scanned against the existing levels for matches of the full
length, and levels of like size are merged, so each suffix moves a logarithmic number of times. Only
equality over ``length`` bytes matters, so arrays are ordered by a fingerprint of those bytes.

Defined results: a null text is empty; texts shorter than ``length`` lose nothing; repeated rows are
copies of each other and lose everything from that length on. What is left is bytes, since a match can
begin inside a character.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.snapshot import materialize
from .ngram_join import in_tiles
from .text import mixed, row_key, runs, text_key, utf8

GRAM = 32
#: Suffixes in a task, suffixes that get an array together, and places of one anchor that are compared in one tile.
TASK, BATCH, CROWD = 2_000_000, 250_000, 20_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all ``length``-byte strings inside the texts that ``ends`` delimits in ``data``:
    their hashes, and the first and last start of the strings that have them."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.astype(np.uint64), none, none
    n, width = len(data) - GRAM + 1, length - GRAM + 1
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the eight bytes from each place on
    with np.errstate(over="ignore"):
        grams = eight[:n] * _BASE
        for k in range(8, GRAM, 8):
            grams += eight[k : k + n]
            grams *= _BASE
        grams ^= grams >> np.uint64(32)
        grams *= _BASE
    # The place in the low bits makes the first of equal pieces the smallest.
    low = np.uint64((1 << 24) - 1)
    value = np.concatenate([(grams & ~low) | (np.arange(n, dtype=np.uint64) & low),
                            np.full(-n % width, ~np.uint64(0), np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(value, axis=1).ravel()
    behind = np.minimum.accumulate(value[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(behind[: n - width + 1], ahead[width - 1 : n])
    start = np.arange(len(smallest))
    stop = np.repeat(ends[1:], np.diff(ends))[: len(smallest)]
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[: len(smallest)]
    inside = np.flatnonzero(start + length <= stop)
    if not len(inside):
        return none.astype(np.uint64), none, none
    kept = smallest[inside]
    new = np.flatnonzero(np.concatenate([[True], (kept[1:] != kept[:-1]) | (text[inside[1:]] != text[inside[:-1]])]))
    first, last = inside[new], inside[np.append(new[1:], len(inside)) - 1]
    place = first + ((smallest[first] & low).astype(np.int64) - first) % (1 << 24)
    return grams[place], first, last


class SuffixLevels:
    """Suffix arrays of rising size; ``repeated`` tells which suffixes have met their like."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, prints: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(prints, kind="stable")
        prints, places = prints[order], places[order]
        same = prints[1:] == prints[:-1]
        repeated = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        for old, _, met in self.levels:
            at = np.minimum(np.searchsorted(old, prints), len(old) - 1)
            repeated |= old[at] == prints
            back = np.minimum(np.searchsorted(prints, old), len(prints) - 1)
            met |= prints[back] == old
        level = (prints, places, repeated)
        while self.levels and len(self.levels[-1][0]) < 2 * len(level[0]):
            joined = [np.concatenate(pair) for pair in zip(self.levels.pop(), level)]
            order = np.argsort(joined[0], kind="stable")
            level = tuple(x[order] for x in joined)
        self.levels.append(level)

    def repeated(self) -> np.ndarray:
        return np.sort(np.concatenate([places[met] for _, places, met in self.levels] or [np.zeros(0, np.int64)]))


def prefix_prints(data: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint of the ``length`` bytes at each start in ``data``."""
    with np.errstate(over="ignore"):
        values = mixed(data.astype(np.uint64) + np.uint64(1))
        powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(data), _BASE))])
        sums = np.concatenate([[np.uint64(0)], np.cumsum(values * powers[:-1])])
        back = np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(data), _BACK))])
        return mixed((sums[length:] - sums[:-length]) * back[: len(data) - length + 1])


def found_anchors(docs: DataFrame, text_col: str, length: int) -> DataFrame:
    """(text, anchor, first, last) for the anchors of every document; ``text`` is its :func:`text_key`."""

    def find(batches):
        import pyarrow as pa

        for batch in batches:
            for start, stop in runs(batch.column(1)):
                part = batch.slice(start, stop - start)
                texts = [t or b"" for t in utf8(part.column(1))]
                ends = np.cumsum([0, *map(len, texts)])
                hashes, first, last = anchors(np.frombuffer(b"".join(texts), np.uint8), ends, length)
                row = np.searchsorted(ends, first, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(hashes.view(np.int64)), pa.array(first - ends[row]),
                     pa.array(last - ends[row])], names=["text", "anchor", "first", "last"])

    return docs.select(text_key(text_col).alias("text"), F.col(text_col).alias("__text")).mapInArrow(
        find, "text string, anchor long, first long, last long")


def repeated_ranges(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """(text, ranges): for each text, places (start, stop) of bytes that also occur elsewhere. Texts
    that several documents have are compared once."""
    found = materialize(found_anchors(docs, text_col, length), "anchors")
    place = F.struct("text", "first")
    # Written before it is joined: Spark can split a very common anchor only if both sides come straight
    # from a shuffle.
    shared = materialize(found.groupBy("anchor").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b")
                         .select("anchor"), "shared-anchors")
    wanted = (found.join(shared, "anchor").groupBy("text")
              .agg(F.collect_set(F.struct("anchor", "first", "last")).alias("places")))
    one_row = docs.select(text_key(text_col).alias("text"), row_key(id_col, text_col).alias("row")).groupBy("text").agg(
        F.min("row").alias("row"))
    texts = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).cast("binary").alias("__bytes"))
    around = materialize(
        texts.join(wanted.join(one_row, "text"), "row").select("text", "__bytes", F.explode("places").alias("p"))
        .select("text", "p.anchor", "p.first",
                F.expr(f"substring(__bytes, CAST(p.first + 1 AS int), CAST(p.last - p.first + {length} AS int))").alias("bytes"))
        .withColumn("like", F.md5("bytes")),
        "suffixes")
    # Suffixes with equal surroundings, as in periodic text and inside common passages, are compared
    # once; two of them are enough to know that all of their bytes repeat.
    alike = materialize(around.groupBy("anchor", "like").agg(F.first("bytes").alias("bytes"), F.count("*").alias("n")), "alike")
    # An anchor's rows are copied into as many tiles as it has parts.
    copied = (alike.groupBy("anchor").agg(F.count("*").alias("rows"), F.sum(F.length("bytes") - (length - 1)).alias("suffixes"))
              .agg(F.sum(F.expr(f"suffixes * (rows div {CROWD} + 1)"))).first()[0])
    tasks = (copied or 0) // TASK + 1
    tiled = in_tiles(alike, "anchor", "like", CROWD)

    def match(batches):
        import pandas as pd

        family, names, sizes, seen = SuffixLevels(), [], [0], set()

        def add(likes: np.ndarray, texts: list[bytes], count: np.ndarray) -> None:
            lengths = count + length - 1
            prints = prefix_prints(np.frombuffer(b"".join(texts), np.uint8), length)
            offset = np.cumsum(count) - count
            inside = np.repeat(np.cumsum(lengths) - lengths - offset, count) + np.arange(count.sum())
            family.add(prints[inside], sizes[-1] + np.arange(len(inside)))
            names.append(likes)
            sizes.extend((sizes[-1] + offset + count).tolist())

        for batch in batches:
            # Several tiles of an anchor can be in one task; a row that is in two of them isn't its own like.
            batch = batch[[x not in seen and not seen.add(x) for x in batch["like"]]]
            likes, texts = batch["like"].to_numpy(), batch["bytes"].tolist()
            count = np.array([len(t) - length + 1 for t in texts], dtype=np.int64)
            part = np.cumsum(count) // BATCH
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
            for start, stop in zip(cuts, cuts[1:]):
                if stop > start:
                    add(likes[start:stop], texts[start:stop], count[start:stop])
        met = family.repeated()
        if len(met):
            names, sizes = np.concatenate(names), np.array(sizes)
            row = np.searchsorted(sizes, met, side="right") - 1
            at = met - sizes[row]
            new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)]))
            end = np.append(new[1:], len(met)) - 1
            yield pd.DataFrame({"like": names[row[new]], "from": at[new], "to": at[end] + length})

    met = (tiled.select("anchor", "tile", "like", "bytes").repartition(tasks, "anchor", "tile")
           .mapInPandas(match, "like string, from long, to long"))
    several = alike.where("n > 1").select("like", F.lit(0).cast("long").alias("from"), F.length("bytes").cast("long").alias("to"))
    return (around.select("text", "first", "like").join(met.union(several).distinct(), "like")
            .groupBy("text").agg(F.collect_set(F.struct(
                (F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to")).alias("stop"))).alias("ranges")))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs),
    and ``kept``, the remaining bytes."""
    ranges = repeated_ranges(docs, id_col, text_col, length)
    copies = docs.groupBy(text_key(text_col).alias("text")).count().where("count > 1").select("text", F.lit(True).alias("copied"))
    known = materialize(ranges.join(copies, "text", "full"), "ranges")
    joined = (docs.select(F.col(id_col), text_key(text_col).alias("text"), F.col(text_col).alias("__text"))
              .join(known, "text", "left")
              .select(id_col, "__text", F.expr("coalesce(copied, false)").alias("copied"), "ranges"))
    out = StructType([docs.schema[id_col]] + StructType.fromDDL(
        "n_bytes long, n_removed long, n_spans long, kept binary").fields)

    def cut(batches):
        import pyarrow as pa

        for batch in batches:
            for start, stop in runs(batch.column(1)):
                part, rows = batch.slice(start, stop - start), []
                for text, copied, found in zip(utf8(part.column(1)), part.column(2).to_pylist(), part.column(3).to_pylist()):
                    text = text or b""
                    spans: list[list[int]] = []
                    if copied:
                        spans = [[0, len(text)]] if len(text) >= length else []
                    elif found:
                        for a, b in sorted((r["start"], r["stop"]) for r in found):
                            if spans and a <= spans[-1][1]:
                                spans[-1][1] = max(spans[-1][1], b)
                            else:
                                spans.append([a, b])
                    edges = [0, *(x for s in spans for x in s), len(text)]
                    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    rows.append((len(text), len(text) - len(kept), len(spans), kept))
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names=out.names)

    return joined.mapInArrow(cut, out)
