"""Nearest places and the errors around each home, against comparing every pair."""

from __future__ import annotations

import numpy as np
import pandas as pd

from parcelkit.operators import nearest
from parcelkit.operators.nearest import nearest_places
from parcelkit.plans import housing as H
from parcelkit.plans import jobs
from parcelkit.plans import neighbours as NB
from parcelkit.sources.snapshot import materialize


def by_every_pair(points: pd.DataFrame, places: pd.DataFrame, k: int) -> dict[int, list[tuple[int, int]]]:
    a, b = (np.radians(places[c].to_numpy() / 1e6) for c in ("latitude", "longitude"))
    owner, found = places["parcelid"].to_numpy(), {}
    for r in points.itertuples():
        lat, lon = np.radians(r.latitude / 1e6), np.radians(r.longitude / 1e6)
        h = np.sin((a - lat) / 2) ** 2 + np.cos(a) * np.cos(lat) * np.sin((b - lon) / 2) ** 2
        metres = np.floor(2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(h, 1))) + 0.5).astype(int)
        order = np.lexsort((owner, metres))
        found[r.id] = [(metres[i], owner[i]) for i in order[: k + 1] if owner[i] != r.parcelid][:k]
    return found


def scattered(rng: np.random.Generator, n: int) -> pd.DataFrame:
    """Made-up spots: a dense town, a few farms far away, one tower block, and both sides of the date line."""
    town = rng.normal([34e6, -118e6], 4e3, (n, 2))
    farms = rng.uniform([-80e6, -179.9e6], [80e6, 179.9e6], (n // 20, 2))
    tower = np.tile([34_001_000.0, -118_001_000.0], (n // 4, 1))
    line = np.column_stack([rng.normal(10e6, 1e4, 30), np.where(rng.random(30) < 0.5, 1, -1) * rng.uniform(179.9e6, 180e6, 30)])
    spots = np.round(np.vstack([town, farms, tower, line]))
    return pd.DataFrame({"parcelid": rng.permutation(len(spots)), "latitude": spots[:, 0], "longitude": spots[:, 1]})


def test_nearest_places_equal_a_search_of_every_pair(spark):
    rng = np.random.default_rng(5)
    places = scattered(rng, 900).assign(value=0.5)
    points = pd.concat([places.sample(300, random_state=1)[["parcelid", "latitude", "longitude"]], scattered(rng, 200)], ignore_index=True)
    points["id"] = np.arange(len(points))
    for k in (1, 10):
        found = nearest_places(spark.createDataFrame(points), spark.createDataFrame(places), k).collect()
        assert {r.id: [(n.metres, n.parcelid) for n in r.nearest] for r in found} == by_every_pair(points, places, k)


def test_few_missing_and_repeated_places(spark):
    kind = "id bigint, parcelid bigint, latitude double, longitude double"
    points = spark.createDataFrame([(1, 7, 0.0, 0.0), (1, 7, 0.0, 0.0), (2, 8, 0.0, 9.0), (3, 9, None, 1.0), (4, 9, float("nan"), 1.0)], kind)
    one = spark.createDataFrame([(7, 0.0, 0.0, 0.25), (5, None, 0.0, 1.0)], "parcelid bigint, latitude double, longitude double, value double")
    got = sorted(tuple(r) for r in NB.nearby_sale_errors(points, one).collect())
    assert got == [(1, 0, None, None), (1, 0, None, None), (2, 1, 0.25, 1)]
    assert sorted(tuple(r) for r in NB.nearby_sale_errors(points, one.limit(0)).collect()) == [(i, 0, None, None) for i in (1, 1, 2)]
    assert NB.nearby_sale_errors(points.limit(0), one).count() == 0


def test_a_parcel_with_many_sales_is_one_neighbour(spark):
    rows = [("1", 10, 20, 0.1, 5.0, 6.0), ("1", 11, 20, 0.1, 7.0, 8.0), ("1", 10, 21, 0.3, 5.0, 6.0), ("1", 10, 21, 0.3, 5.0, 6.0),
            ("2", 12, 22, None, 5.0, 6.0)]
    sales = spark.createDataFrame(rows, "parcel_id string, property_id bigint, sale_id bigint, logerror double, latitude double, longitude double")
    assert [tuple(r) for r in NB.sold_homes(sales).collect()] == [(1, 0.2, 5.0, 6.0)]


def test_errors_around_every_home(spark, sf01, duck01):
    found = jobs.nearby_sale_errors(spark, sf01).toPandas().set_index("id")
    homes = duck01.execute("""SELECT id, parcelid, latitude, longitude FROM properties_2017
        WHERE propertylandusetypeid = 40 AND latitude IS NOT NULL AND longitude IS NOT NULL""").df()
    sales = H.in_range_sales(H.clean_dataset_keyed(H.acquire_with_keys(spark, sf01))).toPandas().dropna(subset=["logerror"])
    sales["parcelid"] = sales["parcel_id"].astype("int64")
    error = sales.drop_duplicates(["parcelid", "sale_id"]).groupby("parcelid")["logerror"].mean()
    places = sales.sort_values("property_id").drop_duplicates("parcelid")[["parcelid", "latitude", "longitude"]]
    expected = by_every_pair(homes, places, 10)
    assert set(found.index) == set(expected) and (found["neighbours"] == 10).all()
    ids = list(expected)
    assert found.loc[ids, "farthest_m"].tolist() == [expected[i][-1][0] for i in ids]
    assert np.allclose(found.loc[ids, "mean_logerror"], [error[[p for _, p in expected[i]]].mean() for i in ids], rtol=0, atol=1e-12)


def test_regions_with_edges_and_crowds_lose_nothing(spark, monkeypatch):
    for name, small in (("REGION", 60), ("POINTS", 40), ("SAMPLE", 500), ("_BOX", 8)):
        monkeypatch.setattr(nearest, name, small)
    rng = np.random.default_rng(8)
    places, points = scattered(rng, 700).assign(value=0.5), scattered(rng, 300)
    points["id"] = np.arange(len(points)) // 2 * 2
    points = points.drop_duplicates("id")
    found = nearest_places(spark.createDataFrame(points), spark.createDataFrame(places), 10).collect()
    assert {r.id: [(n.metres, n.parcelid) for n in r.nearest] for r in found} == by_every_pair(points, places, 10)


def test_intermediate_tables_follow_the_number_of_points(spark, monkeypatch):
    written = []

    def counted(df, purpose):
        written.append((out := materialize(df, purpose)).count())
        return out

    monkeypatch.setattr(nearest, "materialize", counted)
    rng = np.random.default_rng(9)
    places, points = (pd.DataFrame({"parcelid": np.arange(20_000), "latitude": rng.uniform(33e6, 35e6, 20_000),
                                    "longitude": rng.uniform(-119e6, -117e6, 20_000)}) for _ in range(2))
    found = nearest_places(spark.createDataFrame(points.assign(id=points["parcelid"])), spark.createDataFrame(places.assign(value=0.5)), 10)
    assert found.count() == 20_000
    assert max(written) <= 40_000
