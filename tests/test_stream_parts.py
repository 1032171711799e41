"""How the streamed latest-sale table grows: batches add parts, and parts of a size are merged."""

from __future__ import annotations

import os

from parcelkit.sources import snapshot
from parcelkit.streaming import latest as L


def files(folder) -> dict[str, float]:
    return {os.path.join(at, f): os.path.getmtime(os.path.join(at, f)) for at, _, names in os.walk(folder) for f in names}


def test_a_small_batch_leaves_existing_files_untouched(spark, tmp_path):
    table, expected = f"file://{tmp_path}/t", {}
    for batch in range(9):
        rows = [(100 * batch + i, i % 7, 0.1, f"2017-0{1 + (batch * i) % 9}-01") for i in range(20)]
        for sale, parcel, _, day in rows:
            expected.setdefault(parcel, []).append((day, sale))
        before = files(tmp_path)
        L.merge_into(spark, table, spark.createDataFrame(rows, L.SALE_SCHEMA), batch, fan_in=3)
        after = files(tmp_path)
        assert before.items() <= after.items()
        levels = [level for _, level in L._parts(spark, table)]
        assert max(map(levels.count, levels)) <= 2
    latest = {(sale, p) for p, sales in expected.items() for day, sale in sales if day == max(sales)[0]}
    assert {(r.id, r.parcelid) for r in L.current_table(spark, table).collect()} == latest
    L.merge_into(spark, table, spark.createDataFrame([(1, 1, 0.0, "2018-01-01")], L.SALE_SCHEMA), 8)
    assert files(tmp_path) == after, "a batch that was committed already changes nothing"


def test_scratch_tables_of_a_block_go_with_it(spark):
    outer = snapshot.materialize(spark.range(3), "outer")
    with snapshot.scratch_block():
        inner = snapshot.materialize(spark.range(4), "inner")
        path = inner.inputFiles()[0]
        assert inner.count() == 4
    assert outer.count() == 3 and not os.path.exists(path.replace("file://", ""))


def test_two_writers_of_a_snapshot_do_not_clash(spark):
    """The second writer commits while the first is still building; both get the committed rows, types included."""
    def slow():
        assert snapshot.cached_load(spark, "contested", lambda: spark.sql("SELECT 1 AS n, DATE'2017-01-05' AS d")).count() == 1
        return spark.sql("SELECT 2 AS n, DATE'2017-01-06' AS d")

    first = snapshot.cached_load(spark, "contested", slow)
    again = snapshot.cached_load(spark, "contested", lambda: 1 / 0)
    assert first.collect() == again.collect() and first.first()[0] == 1
    assert [t for _, t in again.dtypes] == ["int", "date"]
