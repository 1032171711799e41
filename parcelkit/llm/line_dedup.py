"""Removing blocks of lines that an earlier document already has.

Documents are ordered by id. A block is a run of lines with at least ``min_words`` words in all. It is
deleted from a document when any earlier one has the same lines in a row, wherever they stand and however
often.

1. Each document names its shortest blocks by a hash. A hash leads to the first document that has the block, so a
   line that very many share gives each of them one partner, not all of the others.
2. The later document of each such pair is aligned with the earlier one by patience diff: lines that occur once in
   both and stand in the same order anchor the alignment, which then grows between them
   (:func:`common_blocks`). Aligned runs that are blocks go.
3. Common blocks that the alignment passed by, since they stand in another order or have no line that occurs once,
   are aligned by themselves from the place where the hash was seen (:func:`shared_lines`).

A pair needs only those lines of the later document that the earlier one has first. The earlier document's lines
are read once for up to ``CROWD`` partners.

Defined results: a null text stays null, and a text without shared lines stays as it is. Rows with
equal id and text are one document given twice and get the same result; null ids come last. A text whose
lines all go becomes empty.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.snapshot import materialize
from .text import mixed, row_key, with_columns

#: Later documents that are aligned with one earlier document in a task.
CROWD = 5_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))


def anchors(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of the lines that occur once in each list, as the longest run of pairs that rises in both."""
    once_a, once_b = Counter(a), Counter(b)
    at = {x: j for j, x in enumerate(b) if once_b[x] == 1}
    pairs = [(i, at[x]) for i, x in enumerate(a) if once_a[x] == 1 and x in at]
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before[k] = ends[pile - 1] if pile else -1
        tops[pile : pile + 1], ends[pile : pile + 1] = [j], [k]
    out, k = [], ends[-1] if ends else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def patience(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of places where lists ``a`` and ``b`` are aligned, rising in both."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            out.append((i_end, j_end))
        if i < i_end and j < j_end:
            held = [(i + x, j + y) for x, y in anchors(a[i:i_end], b[j:j_end])]
            if held:
                stops = [*held, (i_end, j_end)]
                todo += [(p, q, r, s) for (p, r), (q, s) in zip([(i, j), *held], stops) if (p, r) != (q, s)]
    return sorted(out)


def common_blocks(later: list[int], earlier: list[int], words: list[int], min_words: int) -> list[int]:
    """Places in ``later`` of the aligned runs that have at least ``min_words`` words."""
    out: list[int] = []
    run: list[int] = []
    last = (-2, -2)
    for i, j in [*patience(later, earlier), (-9, -9)]:
        if (i, j) != (last[0] + 1, last[1] + 1):
            out += run if sum(words[k] for k in run) >= min_words else []
            run = []
        run.append(i)
        last = (i, j)
    return out


def shared_lines(later: list[int], earlier: list[int], words: list[int], seen: list[tuple[int, int, int]],
                 min_words: int) -> set[int]:
    """Places in ``later`` of all lines in the blocks ``seen`` and in others that the alignment finds. Each
    block seen is its first line, the line after its last, and its first line in ``earlier``."""
    out = set(common_blocks(later, earlier, words, min_words))
    for start, stop, at in seen:
        if not all(k in out for k in range(start, stop)) and later[start:stop] == earlier[at : at + stop - start]:
            out.update(range(start, stop))
    return out


def outliner(min_words: int):
    """A function from texts (UTF-8 bytes) to the hashes and places of their shortest blocks: runs of lines
    with ``min_words`` words that have fewer without their last line, or without their first. Together they
    cover every longer block. A place is the first line, times 2^32, plus the line after the last. The hashes and word
    counts of all lines come third and fourth."""
    def outline(texts):
        lines = [t.split(b"\n") for t in texts]
        ends = np.cumsum([0, *map(len, lines)])
        hashes = np.array([xxhash.xxh3_64_intdigest(x.strip(b" ")) for each in lines for x in each], np.uint64)
        held = np.array([len(x.split()) for each in lines for x in each], np.int64)
        words = np.concatenate([[0], np.cumsum(held)])
        line = np.arange(len(hashes))
        text = np.repeat(np.arange(len(lines)), np.diff(ends))
        stop = np.maximum(np.searchsorted(words, words[:-1] + min_words), line + 1)
        start = np.minimum(np.searchsorted(words, words[1:] - min_words, side="right") - 1, line)
        ahead = stop <= ends[text + 1]
        behind = (start >= ends[text]) & (stop[start] != line + 1)
        first, last = np.concatenate([line[ahead], start[behind]]), np.concatenate([stop[ahead], line[behind] + 1])
        order = np.argsort(first, kind="stable")
        first, last = first[order], last[order]
        with np.errstate(over="ignore"):
            # A block's line hashes, times rising powers, are a difference of running sums.
            up, down = (np.cumprod(np.full(len(hashes), x)) for x in (_BASE, _BACK))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(hashes) * up)])
            blocks = mixed((sums[last] - sums[first]) * down[first]).view(np.int64)
        places = (first - ends[text[first]] << 32) + last - ends[text[first]]
        cuts = np.searchsorted(first, ends[1:-1])
        return [np.split(blocks, cuts), np.split(places, cuts), np.split(hashes.view(np.int64), ends[1:-1]), np.split(held, ends[1:-1])]

    return outline


def found_pairs(outlines: DataFrame) -> DataFrame:
    """(earlier, key, at, lines, words, seen): for each document and each earlier one that is the first to have
    some of its blocks, the places, hashes and word counts of those lines, and the blocks as :func:`shared_lines`
    takes them, with places in ``lines``."""
    each = outlines.select("key", F.struct(F.col("id").isNull().alias("last"), "id", "key").alias("holder"),
                           F.explode(F.arrays_zip("blocks", "places")).alias("b")).select(
        "key", "holder", F.col("b.blocks").alias("block"), F.col("b.places").alias("place"))
    # A block that very many share is a skewed join key. Spark splits those only when both sides are read
    # from a shuffle as they are, so what is grouped here is written before it is joined.
    first = materialize(each.groupBy("block").agg(F.min(F.struct("holder", "place")).alias("first"), F.max("holder").alias("__other"))
                        .where("first.holder != __other")
                        .select("block", F.col("first.holder.key").alias("earlier"), F.col("first.place").alias("there")), "shared-blocks")
    found = (each.select("key", "block", "place").join(first, "block").where("key != earlier")
             .groupBy("key").agg(F.collect_set(F.struct("earlier", "place", "there")).alias("found")))

    def part(batches):
        import pandas as pd

        for batch in batches:
            rows = []
            for key, found, lines, words in batch.itertuples(index=False):
                by_holder: dict[str, list[tuple[int, int, int]]] = {}
                for f in found:
                    by_holder.setdefault(f["earlier"], []).append((f["place"] >> 32, f["place"] & 0xFFFFFFFF, f["there"] >> 32))
                for earlier, blocks in by_holder.items():
                    at = sorted({k for start, stop, _ in blocks for k in range(start, stop)})
                    new = {k: i for i, k in enumerate(at)}
                    seen = [x for start, stop, there in sorted(blocks) for x in (new[start], new[start] + stop - start, there)]
                    rows.append((earlier, key, at, lines[at], words[at], seen))
            yield pd.DataFrame(rows, columns=["earlier", "key", "at", "lines", "words", "seen"])

    return (found.join(outlines.select("key", "lines", "words").dropDuplicates(["key"]), "key")
            .select("key", "found", "lines", "words")
            .mapInPandas(part, "earlier string, key string, at array<int>, lines array<long>, words array<long>, seen array<int>"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 8) -> DataFrame:
    """(key, removed): for each document that loses lines, its :func:`row_key` and their numbers from 0."""
    rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    outlines = materialize(with_columns(rows, "text", "blocks array<long>, places array<long>, lines array<long>, words array<long>",
                                        lambda: outliner(min_words), ["id", "key"]), "outlines")
    pairs = materialize(found_pairs(outlines), "pairs")
    parts = materialize(pairs.groupBy("earlier").agg((F.floor(F.count("*") / CROWD) + 1).alias("parts")), "holders")
    none = F.array().cast("array<int>")
    holders = (outlines.select(F.col("key").alias("earlier"), "lines").dropDuplicates(["earlier"]).join(parts, "earlier")
               .select("earlier", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit("").alias("key"),
                       none.alias("at"), "lines", F.array().cast("array<long>").alias("words"), none.alias("seen")))
    dealt = pairs.join(parts.where("parts > 1"), "earlier", "left").select(
        "earlier", F.pmod(F.xxhash64("key"), F.coalesce("parts", F.lit(1))).alias("part"), "key", "at", "lines", "words", "seen")

    def align(batches):
        import pandas as pd

        earlier: list[int] = []  # the lines of the document whose partners follow it
        for batch in batches:
            keys, removed = [], []
            for key, at, lines, words, seen in batch.itertuples(index=False):
                lines = lines.tolist()
                if not key:
                    earlier = lines
                    continue
                # Lines that aren't neighbours in the document mustn't become a block together.
                gap = [i + 1 for i in np.flatnonzero(np.diff(at) != 1).tolist()]
                place, spread, held = [], [], []
                for start, stop in zip([0, *gap], [*gap, len(at)]):
                    place += [*range(start, stop), -1]
                    spread += [*lines[start:stop], None]
                    held += [*words[start:stop].tolist(), 0]
                new = {k: i for i, k in enumerate(place) if k >= 0}
                blocks = [(new[a], new[a] + b - a, there) for a, b, there in zip(*(seen[k::3].tolist() for k in range(3)))]
                gone = shared_lines(spread, earlier, held, blocks, min_words)
                keys.append(key)
                removed.append(at[sorted(place[k] for k in gone)])
            yield pd.DataFrame({"key": keys, "removed": removed})

    aligned = (holders.unionByName(dealt).repartition("earlier", "part").sortWithinPartitions("earlier", "part", "key")
               .select("key", "at", "lines", "words", "seen").mapInPandas(align, "key string, removed array<int>"))
    return aligned.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("removed"))).alias("removed"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = 8) -> DataFrame:
    """``docs`` with shortened texts and a column ``n_removed_lines``."""
    removed = repeated_lines(docs, id_col, text_col, min_words).select(
        F.col("key").alias("__key"), F.array_sort("removed").alias("__removed"))
    kept = F.array_join(F.filter(F.split(F.col(text_col), "\n", -1), lambda x, i: ~F.array_contains("__removed", i)), "\n")
    return (docs.withColumn("__key", row_key(id_col, text_col)).join(removed, "__key", "left")
            .withColumn(text_col, F.when(F.col("__removed").isNull(), F.col(text_col)).otherwise(kept))
            .withColumn("n_removed_lines", F.coalesce(F.size("__removed"), F.lit(0)).cast("long"))
            .select(*docs.columns, "n_removed_lines"))
