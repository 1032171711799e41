"""Linking documents whose sets of word n-grams are nearly equal, with signature trees.

A document is the set of its distinct five-word shingles, with the letters A to Z in lower case; two are linked when the Jaccard similarity of
their sets is at least ``percent`` / 100, and the result names each document's connected component.

1. Documents with equal sets form a class; only one set of each class goes on.
2. Classes meet in blocks. A block's key is a pair of neighbours among a set's ``LOWEST`` smallest
   shingle hashes. Of the smallest hashes of a union, a similar pair shares most, and two that follow
   each other in the union do so in both sets. For sets with at most ``LOWEST`` shingles in their union
   such a pair always exists at a similarity of 0.8; beyond, it is missing with a chance below 1e-9 for
   a pair right at the threshold, and far less above it.
3. In each block a *signature tree* is built: a leaf is a class with a bitmap of its shingles and its
   size; a node holds the OR of its children's bitmaps and the range of their sizes. Pairs of nodes are
   followed from the top, and dropped when the largest overlap their bitmaps allow is too small for
   their sizes, or when all below them is connected already. What remains links classes that may be
   similar; the links of a block form a forest, so large groups don't yield all their pairs.
4. The same traversal decides within each group of connected candidates, now over bitmaps with a bit of
   its own for each shared shingle, which makes the overlap exact.

Blocks and groups with more than ``CROWD`` members are dealt into tiles that each hold two parts of
them, so no task gets an unbounded group and no pair is lost.

Defined results: null, empty and blank texts have no shingles and are linked with nothing (each is its
own component); texts with fewer than five words have their whole sequence as the one shingle. A null
id can't name a component: it is passed over for the smallest id unless the component has no other.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.snapshot import materialize
from .components import components
from .text import LOWER, distinct, mixed, ragged_words, row_key, window_hashes, with_columns

SHINGLE, LOWEST, CROWD = 5, 32, 4_000
#: Bytes of shingles for which a set counts as one member of its group.
MEMBER_BYTES = 1 << 14
#: Bits of the bitmaps that travel, and the most that a group's exact bitmaps may have.
BITS, MOST_BITS = 1024, 1 << 16
LEAF, FAN = 1, 8


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The distinct shingle hashes of a text's word hashes, rising."""
    return distinct(window_hashes(words, SHINGLE))


def bitmap(places: np.ndarray, bits: int) -> np.ndarray:
    """A row of 64-bit words with the given bits set."""
    out = np.zeros(bits, dtype=np.uint8)
    out[places] = 1
    return np.packbits(out, bitorder="little").view(np.uint64)


def may_link(overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes that share ``overlap`` elements are similar enough."""
    return (100 + percent) * overlap >= percent * (size_a + size_b)


class SignatureTree:
    """Sets under a hierarchy of OR-combined bitmaps and size ranges."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray, percent: int, exact=None):
        #: Elements beyond one for each set bit; the overlap of two sets may exceed their common bits by that.
        extra = np.zeros(len(sizes), np.int64) if exact is True else sizes - np.bitwise_count(bitmaps).sum(1, dtype=np.int64)
        self.percent, self.exact = percent, exact
        self.levels = [(bitmaps, sizes, sizes, extra)]
        while len(self.levels[-1][1]) > 1:
            maps, low, high, extra = self.levels[-1]
            at = np.arange(0, len(low), FAN)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at)))

    def possible(self, level: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether anything below nodes ``i`` and ``j`` could be linked."""
        maps, low, high, extra = self.levels[level]
        top = np.bitwise_count(maps[i] & maps[j]).sum(1, dtype=np.int64) + np.minimum(extra[i], extra[j])
        # The smaller sets need the smaller overlap, but neither may outgrow the other's reach.
        return may_link(np.minimum(top, np.minimum(high[i], high[j])), low[i], low[j], self.percent)

    def connect(self, label: np.ndarray) -> np.ndarray:
        """Join linked leaves: ``label`` has a leaf of the same part for each leaf, and is brought up to date."""
        parent = label.copy()

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        top = len(self.levels) - 1
        todo = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while todo:
            level, i, j = todo.pop()
            if len(i) > 8192:
                todo += [(level, i[k : k + 8192], j[k : k + 8192]) for k in range(0, len(i), 8192)]
                continue
            width = FAN**level
            while (parent[parent] != parent).any():
                parent = parent[parent]
            at = np.arange(0, len(parent), width)
            least, most = np.minimum.reduceat(parent, at), np.maximum.reduceat(parent, at)
            apart = ~((least[i] == most[i]) & (least[j] == most[j]) & (least[i] == least[j]))
            i, j = i[apart], j[apart]
            keep = self.possible(level, i, j)
            i, j = i[keep], j[keep]
            if level == 0:
                for a, b in zip(i.tolist(), j.tolist()):
                    ra, rb = root(a), root(b)
                    if ra != rb and (self.exact is None or self.exact is True or self.exact(a, b)):
                        parent[max(ra, rb)] = min(ra, rb)
            elif len(i):
                step = np.arange(FAN)
                below = len(self.levels[level - 1][1])
                x = np.repeat(i * FAN, FAN * FAN) + np.tile(np.repeat(step, FAN), len(i))
                y = np.repeat(j * FAN, FAN * FAN) + np.tile(np.tile(step, FAN), len(j))
                real = (x < below) & (y < below) & ((x < y) | ((x == y) & (level > 1)))
                todo.append((level - 1, x[real], y[real]))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        return parent


def sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, row, n_shingles, set, keys, signature) of each document."""

    def sketcher():
        def sketch(texts):
            words, ends = ragged_words(texts, LOWER)
            rows = []
            for a, b in zip(ends[:-1], ends[1:]):
                s = shingle_set(words[a:b])
                low = s[:LOWEST]
                with np.errstate(over="ignore"):
                    keys = mixed(low[:-1] * np.uint64(0x9E3779B97F4A7C15) + low[1:]).view(np.int64)
                rows.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), keys,
                             bitmap((s >> np.uint64(20)) % np.uint64(BITS), BITS).tobytes()))
            return list(zip(*rows))

        return sketch

    rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    return with_columns(rows, "text", "n_shingles long, set binary, keys array<long>, signature binary", sketcher,
                        ["id", "row"])


def in_tiles(rows: DataFrame, group: str, member: str, crowd: int = CROWD, weight: Column | None = None) -> DataFrame:
    """``rows`` with a column ``tile``; any two members of a group share a tile of at most about
    twice ``crowd`` members. Groups within that size are one tile. ``weight`` lets a member count as several."""
    size = F.count("*") if weight is None else F.sum(weight)
    parts = rows.groupBy(group).agg((F.floor(size / crowd) + 1).alias("parts")).where("parts > 1")
    dealt = rows.join(parts, group, "left").withColumn("part", F.pmod(F.xxhash64(member), F.coalesce("parts", F.lit(1))))
    pairs = F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda p: F.least(p, F.col("part")) * F.col("parts") + F.greatest(p, F.col("part"))))
    return dealt.withColumn("tile", F.explode(pairs)).drop("parts", "part")


def whole_groups(batches, keys: list[str]):
    """Frames that hold whole groups, from batches in which each group's rows follow each other."""
    import pandas as pd

    held = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[keys] != batch[keys].iloc[-1]).any(axis=1).to_numpy()
        if last.any() or (held and (held[-1][keys].iloc[-1] != batch[keys].iloc[0]).any()):
            cut = int(np.flatnonzero(last)[-1]) + 1 if last.any() else 0
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
            batch = batch.iloc[cut:]
        held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def group_starts(frame, keys: list[str]) -> np.ndarray:
    """Where groups begin, and the number of rows."""
    changed = (frame[keys] != frame[keys].shift()).any(axis=1).to_numpy()
    return np.append(np.flatnonzero(changed), len(frame))


def candidate_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all classes that may be similar, a forest for each block."""
    each = classes.where("size(keys) > 0").select("set", F.explode("keys").alias("key"))
    shared = each.groupBy("key").count().where("count > 1").select("key")
    posted = each.join(shared, "key").join(classes.select("set", "n_shingles", "signature"), "set")
    tiled = in_tiles(materialize(posted, "blocks"), "key", "set")

    def link(batches):
        import pandas as pd

        for frame in whole_groups(batches, ["key", "tile"]):
            starts = group_starts(frame, ["key", "tile"])
            maps = np.frombuffer(b"".join(frame["signature"]), np.uint64).reshape(len(frame), -1)
            sizes, names = frame["n_shingles"].to_numpy(), frame["set"].to_numpy()
            extra = sizes - np.bitwise_count(maps).sum(1, dtype=np.int64)
            hub = np.repeat(starts[:-1], np.diff(starts))
            # Most blocks hold one group of copies: all of them may be linked with the first.
            top = np.bitwise_count(maps & maps[hub]).sum(1, dtype=np.int64) + np.minimum(extra, extra[hub])
            near = may_link(np.minimum(top, np.minimum(sizes, sizes[hub])), sizes, sizes[hub], percent)
            part = np.where(near, hub, np.arange(len(frame)))
            for a, b in zip(starts[:-1], starts[1:]):
                if b - a > 2 and not near[a:b].all():
                    part[a:b] = a + SignatureTree(maps[a:b], sizes[a:b], percent).connect(part[a:b] - a)
            other = np.flatnonzero(part != np.arange(len(frame)))
            yield pd.DataFrame({"a": names[part[other]], "b": names[other]})

    return (tiled.repartition("key", "tile").sortWithinPartitions("key", "tile", "n_shingles", "set")
            .mapInPandas(link, "a binary, b binary").distinct())


def exact_links(groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the classes of each group whose sets are similar. ``groups`` has
    (component, set, shingles)."""
    tiled = in_tiles(groups, "component", "set", weight=F.ceil(F.length("shingles") / MEMBER_BYTES))

    def link(batches):
        import pandas as pd

        for frame in whole_groups(batches, ["component", "tile"]):
            starts, names, found = group_starts(frame, ["component", "tile"]), frame["set"].to_numpy(), []
            for a, b in zip(starts[:-1], starts[1:]):
                sets = [np.frombuffer(s, np.uint64) for s in frame["shingles"].iloc[a:b]]
                sizes = np.array([len(s) for s in sets])
                every, counts = np.unique(np.concatenate(sets), return_counts=True)
                shared = every[counts > 1]
                bits = max(64, -(-min(len(shared), MOST_BITS) // 64) * 64)
                places = [np.searchsorted(shared, np.intersect1d(s, shared, assume_unique=True)) for s in sets]
                maps = np.stack([bitmap(p % bits, bits) for p in places])
                exact = True if len(shared) <= bits else (
                    lambda i, j: may_link(len(np.intersect1d(sets[i], sets[j], assume_unique=True)),
                                          len(sets[i]), len(sets[j]), percent))
                part = SignatureTree(maps, sizes, percent, exact).connect(np.arange(b - a))
                found += [(names[a + p], names[a + i]) for i, p in enumerate(part) if p != i]
            yield pd.DataFrame(found, columns=["a", "b"])

    return (tiled.repartition("component", "tile").sortWithinPartitions("component", "tile", "set")
            .mapInPandas(link, "a binary, b binary"))


def ngram_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row per document: its id, ``row`` (its :func:`row_key`), ``n_shingles``, ``component`` and
    ``component_id``. ``component`` is a key that no other component has, null without shingles;
    ``component_id`` is the smallest id in it, which odd ids can make null or equal to another's."""
    members = materialize(sketches(docs, id_col, text_col), "sketches")
    some = members.where("n_shingles > 0")
    classes = some.groupBy("set").agg(
        F.min("id").alias("least"), F.min("row").alias("row"), F.first("n_shingles").alias("n_shingles"),
        F.first("keys").alias("keys"), F.first("signature").alias("signature"))
    near = components(candidate_links(materialize(classes, "classes"), percent))

    def shingler():
        def shingles(texts):
            words, ends = ragged_words(texts, LOWER)
            return [[shingle_set(words[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]]

        return shingles

    chosen = materialize(near.join(classes.select(F.col("set").alias("node"), "row"), "node")
                         .select("row", "component", F.col("node").alias("set")), "candidates")
    texts = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text")).join(chosen, "row").dropDuplicates(["row"])
    groups = with_columns(texts, "text", "shingles binary", shingler, ["component", "set"])
    linked = components(exact_links(materialize(groups, "groups"), percent)).withColumnRenamed("node", "set")
    named = (classes.select("set", "least").join(linked, "set", "left")
             .withColumn("component", F.coalesce("component", "set")))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of_set = named.join(smallest, "component").select("set", "component", "component_id")
    return (members.select("id", "row", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set")).alias("set"))
            .join(of_set, "set", "left")
            .select(F.col("id").alias(id_col), "row", "n_shingles", "component",
                    F.coalesce("component_id", "id").alias("component_id")))
