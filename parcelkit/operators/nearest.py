"""The nearest places around each of many points, exactly, with both sides spread over the cluster.

The map is cut into regions that hold about as many places each. A point first meets the places of its own region. The
last of the nearest found there tells how far any better one can be, so only points close to an edge go on, to just those
regions that the distance reaches, and what they find there is merged.

Each point and place is therefore sent about once, however dense or empty the area around it is, and no task receives all
places. The cuts come from a bounded sample of places. They decide who works where, never what is found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import nan_to_null
from ..sources.snapshot import materialize

EARTH_RADIUS_M = 6_371_000.0
#: Coordinates are millionths of a degree.
UNITS = 1e6
#: Places in a region, and points of a region that are looked at together.
REGION, POINTS = 8_000, 50_000
#: Places from which the regions are cut, at most about as many.
SAMPLE = 100_000
# Places that are compared with a point together.
_BOX = 128
_NONE = np.iinfo(np.int64).max


class Regions:
    """Rectangles that cover the map; each has at most ``most`` of the given spots where they can be parted, and at least ``least``."""

    def __init__(self, spots: np.ndarray, most: int, least: int = 1):
        self.axis, self.cut, self.below, self.above = [], [], [], []
        self._divide(spots, most, least)
        self.axis, self.cut, self.below, self.above = map(np.array, (self.axis, self.cut, self.below, self.above))

    def _divide(self, spots: np.ndarray, most: int, least: int) -> int:
        node = len(self.axis)
        for held, x in ((self.axis, 0), (self.cut, 0.0), (self.below, node), (self.above, node)):
            held.append(x)
        for axis in np.argsort(-np.ptp(spots, axis=0)) if len(spots) > most else ():
            cut = np.median(spots[:, axis])
            low = spots[:, axis] < cut
            if least <= low.sum() <= len(spots) - least:
                self.axis[node], self.cut[node] = axis, cut
                self.below[node], self.above[node] = (self._divide(spots[x], most, least) for x in (low, ~low))
                break
        return node

    def of(self, spots: np.ndarray) -> np.ndarray:
        """The number of the region of each spot."""
        at = np.zeros(len(spots), np.int64)
        while True:
            low = spots[np.arange(len(spots)), self.axis[at]] < self.cut[at]
            new = np.where(low, self.below[at], self.above[at])
            if (new == at).all():
                return at
            at = new


def _metres(chord: np.ndarray) -> np.ndarray:
    """Great-circle distance for the squared sine of half the angle."""
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(chord, 1)))


def _closest(low: np.ndarray, high: np.ndarray, box_low: np.ndarray, box_high: np.ndarray) -> np.ndarray:
    """Metres that any spot from ``low`` to ``high`` and any spot of a box are apart at least."""
    gap = np.maximum(np.maximum(low - box_high, box_low - high), 0)
    span = np.maximum(high - box_low, box_high - low)[..., 1]
    # A parallel is shortest where it is farthest from the equator.
    a, b = (np.cos(np.minimum(np.maximum(abs(x), abs(y))[..., 0], np.pi / 2)) for x, y in ((low, high), (box_low, box_high)))
    # Longitudes 180 degrees apart are the farthest; beyond that they come closer again.
    return _metres(np.sin(gap[..., 0] / 2) ** 2 + a * b * np.minimum(np.sin(gap[..., 1] / 2) ** 2, np.sin(span / 2) ** 2))


def _angles(spots: np.ndarray) -> np.ndarray:
    half = spots.T / 2
    return np.stack([*np.sin(half), *np.cos(half), np.cos(spots[:, 0])])


def search(points: np.ndarray, mine: np.ndarray, within: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """For each point the ``k`` nearest places, as ``metres << 32 | place`` in rising order, filled up with the largest number.

    ``mine`` is the place that doesn't count for a point, or -1. Places farther than ``within`` metres may be left out."""
    regions = Regions(places, _BOX)
    home, place_region = regions.of(points), regions.of(places)
    order = np.argsort(place_region, kind="stable")
    boxes = [(place_region[b[0]], b, places[b].min(axis=0), places[b].max(axis=0))
             for b in np.split(order, np.flatnonzero(np.diff(place_region[order])) + 1)]
    best, reach = np.full((len(points), k), _NONE), within.copy()
    a, b = _angles(points), _angles(places)
    for own in (True, False):
        for region, members, low, high in boxes:
            if own:
                rows = np.flatnonzero(home == region)
            else:
                rows = np.flatnonzero(home != region)
                # Distances are compared in whole metres.
                rows = rows[_closest(points[rows], points[rows], low, high) <= reach[rows] + 1]
            for i in range(0, len(rows), 10_000):
                at = rows[i : i + 10_000]
                p, q = a[:, at, None], b[:, None, members]
                chord = (p[0] * q[2] - p[2] * q[0]) ** 2 + p[4] * q[4] * (p[1] * q[3] - p[3] * q[1]) ** 2
                keys = np.floor(_metres(chord) + 0.5).astype(np.int64) << 32 | members
                keys[members == mine[at, None]] = _NONE
                best[at] = np.partition(np.concatenate([best[at], keys], axis=1), k - 1, axis=1)[:, :k]
                reach[at] = np.minimum(reach[at], best[at].max(axis=1) >> 32)
    return np.sort(best, axis=1)


def _spots(latitude, longitude) -> np.ndarray:
    return np.radians(np.column_stack([latitude, longitude]) / UNITS)


def _meet(points: DataFrame, places: DataFrame, look, schema: str) -> DataFrame:
    """``look(points, places)`` for the points and places of each region; the points of a crowded one are dealt into parts."""
    counts = points.groupBy("region").count().collect()
    parts = F.broadcast(points.sparkSession.createDataFrame([(r[0], r[1] // POINTS + 1) for r in counts], "region long, parts long"))
    dealt = points.join(parts, "region").withColumn("part", F.monotonically_increasing_id() % F.col("parts")).drop("parts")
    copied = places.join(parts, "region").withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)"))).drop("parts")
    return dealt.groupBy("region", "part").cogroup(copied.groupBy("region", "part")).applyInArrow(look, schema)


def nearest_places(points: DataFrame, places: DataFrame, k: int, key: str = "id", own: str = "parcelid",
                   value: str = "value") -> DataFrame:
    """``key`` of every point with the ``k`` nearest places as ``nearest``, an array of (metres, ``own``, ``value``), nearest first.

    Both tables have ``own``, ``latitude`` and ``longitude`` (millionths of a degree); ``places`` has one row for each ``own`` and
    its ``value``. A place with the point's own ``own`` isn't its neighbour. Distances are whole metres; of places
    equally far, those with smaller ``own`` come first. Where fewer than ``k`` exist, all are given. Rows without
    both coordinates take no part, on either side; repeated points each get their row. Without ``own``, a place takes no
    part and a point has no neighbours.
    """
    located = [nan_to_null(F.col(c).cast("double")).alias(c) for c in ("latitude", "longitude")]
    points = points.select(key, own, *located).dropna(subset=["latitude", "longitude"])
    kinds = dict(places.dtypes)
    result = f"array<struct<metres:bigint,{own}:{kinds[own]},{value}:{kinds[value]}>>"
    # Of places at one spot only the first k + 1 can be among anyone's nearest (one may be the point's own).
    turn = F.expr(f"row_number() OVER (PARTITION BY latitude, longitude ORDER BY {own})")
    places = materialize(places.select(own, value, *located).dropna(subset=[own, "latitude", "longitude"])
                         .withColumn("turn", turn).where(F.col("turn") <= k + 1).drop("turn"), "places")
    total = places.count()
    if not total:
        return points.select(key, F.array().cast(result).alias("nearest"))

    sample = places.where(F.pmod(F.xxhash64(own), F.lit(total // SAMPLE + 1)) == 0).select("latitude", "longitude").toPandas()
    # With more than k places in its region, a point knows at once how far it has to look.
    regions = Regions(_spots(sample["latitude"], sample["longitude"]), max(REGION * len(sample) // total, 4 * k), k + 1)

    @F.pandas_udf("long")
    def region(latitude: pd.Series, longitude: pd.Series) -> pd.Series:
        return pd.Series(regions.of(_spots(latitude, longitude)))

    places = materialize(places.withColumn("region", region("latitude", "longitude")), "places-by-region")
    points = materialize(points.withColumns({"region": region("latitude", "longitude"), "row": F.monotonically_increasing_id()}), "points")
    edges = places.groupBy("region").agg(*[f(c) for f in (F.min, F.max) for c in ("latitude", "longitude")]).toPandas().to_numpy()
    numbers, low, high = edges[:, 0].astype(np.int64), _spots(*edges[:, 1:3].T), _spots(*edges[:, 3:].T)

    def found(here, there, within):
        """What points find among places, as an Arrow column, and how far the last of ``k`` is."""
        import pyarrow as pa

        there = there.sort_by(own)
        names, wanted = there[own].to_numpy(), here[own].to_numpy()
        at = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
        best = search(_spots(here["latitude"], here["longitude"]), np.where(names[at] == wanted, at, -1), within,
                      _spots(there["latitude"], there["longitude"]), k)
        held = (best != _NONE) & (best >> 32 <= within[:, None])
        ends, flat = np.concatenate([[0], np.cumsum(held.sum(axis=1))]), best[held]
        chosen = there.select([own, value]).take(pa.array(flat & 0xFFFFFFFF)).combine_chunks()
        parts = [pa.array(flat >> 32), *(pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in chosen.columns)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(parts, ["metres", own, value])), best[:, -1] >> 32

    def at_home(here, there):
        import pyarrow as pa

        nearest, reach = found(here, there, np.full(len(here), _NONE >> 32))
        spots, mine = _spots(here["latitude"], here["longitude"]), here["region"][0].as_py()
        close = np.flatnonzero((_closest(spots.min(axis=0), spots.max(axis=0), low, high) <= reach.max() + 1) & (numbers != mine))
        row, other = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for r in close:
            row.append(np.flatnonzero(_closest(spots, spots, low[r], high[r]) <= reach + 1))
            other.append(np.full(len(row[-1]), numbers[r]))
        row, other = np.concatenate(row), np.concatenate(other)
        ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(here)))])
        others = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(other[np.argsort(row, kind="stable")]))
        return pa.table([*(here[c] for c in ("row", key, own, "latitude", "longitude")), pa.array(reach), others, nearest],
                        names=["row", key, own, "latitude", "longitude", "reach", "others", "nearest"])

    def abroad(here, there):
        import pyarrow as pa

        return pa.table([here["row"], here[key], found(here, there, here["reach"].to_numpy())[0]], names=["row", key, "nearest"])

    types = dict(points.dtypes)
    first = materialize(_meet(points.where(F.col(own).isNotNull()), places, at_home,
                              f"row long, {key} {types[key]}, {own} {types[own]}, latitude double, longitude double, reach long, "
                              f"others array<long>, nearest {result}"), "nearest-at-home")
    crossing = first.where(F.size("others") > 0)
    more = _meet(crossing.select("row", key, own, "latitude", "longitude", "reach", F.explode("others").alias("region")), places, abroad,
                 f"row long, {key} {types[key]}, nearest {result}")
    merged = (crossing.select("row", key, "nearest").unionByName(more).groupBy("row")
              .agg(F.first(key).alias(key), F.slice(F.array_sort(F.flatten(F.collect_list("nearest"))), 1, k).alias("nearest")))
    nobody = points.where(F.col(own).isNull()).select(key, F.array().cast(result).alias("nearest"))
    return first.where(F.size("others") == 0).select(key, "nearest").unionByName(merged.select(key, "nearest")).unionByName(nobody)
