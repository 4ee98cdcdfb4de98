"""Jockey and sire measures, interval labels and version clean-up against values worked out by hand or by pandas.

All races, starts and horses here are made up for the test.
"""

from __future__ import annotations

import pandas as pd
import pytest

from paddock.operators import features as FE
from paddock.operators import performance as P
from paddock.sources.schemas import FEED_SCHEMAS

#: Finish and win odds (tenths) of one jockey's starts, and a lone winner without odds.
RIDES = [("J1", "01", "0035"), ("J1", "01", "0050"), ("J1", "03", "0100"), ("J1", "10", "0200"), ("J2", "01", "----")]


@pytest.fixture(scope="module")
def feed(spark):
    def frame(table, rows):
        schema = FEED_SCHEMAS[table]
        return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)

    keys = [{"kaisai_nen": "2020", "kaisai_tsukihi": f"01{i:02d}", "keibajo_code": "05", "race_bango": "01"} for i in range(1, 6)]
    races = [{**k, "kyori": "1200", "track_code": "10", "babajotai_code_shiba": "1"} for k in keys]
    starts = [
        {**k, "ketto_toroku_bango": f"H{i}", "kishu_code": jockey, "kakutei_chakujun": finish, "tansho_odds": odds,
         "tansho_ninkijun": f"{i + 1:02d}"}
        for i, (k, (jockey, finish, odds)) in enumerate(zip(keys, RIDES))
    ]
    horses = [{"ketto_toroku_bango": f"H{i}", "ketto_joho_01a": "S1", "ketto_joho_01b": "Sire  "} for i in range(5)]
    return frame("jvd_ra", races), frame("jvd_se", starts), frame("jvd_um", horses)


def test_jockey_measures(feed):
    races, starts, _ = feed
    found = {r.kishu_code: r for r in P.jockey_course_stats(races, starts, min_races=1, as_of_year=2025).collect()}
    one, other = found["J1"], found["J2"]
    assert (one.total_races, one.wins, one.top3) == (4, 2, 3)
    assert [float(x) for x in (one.win_rate, one.top3_rate, one.avg_win_odds, one.roi)] == [50.0, 75.0, 4.25, 212.5]
    assert other.avg_win_odds is None and float(other.roi) == 0.0
    assert P.jockey_course_stats(races, starts, min_races=1, as_of_year=2026).count() == 0


def test_sire_measures(feed):
    (row,) = P.sire_track_condition_stats(*feed, min_horses=5, min_races=5).collect()
    assert (row.sire_name, row.horses_count, row.total_races, row.wins) == ("Sire", 5, 5, 3)
    assert [float(x) for x in (row.win_rate, row.avg_popularity, row.avg_win_odds, row.roi)] == [60.0, 3.0, 4.25, 170.0]
    assert P.sire_track_condition_stats(*feed, min_horses=6, min_races=5).count() == 0


@pytest.mark.parametrize("edges", [[0.0001, 0.0002, 0.0003], [0, 5, 10], [0.5, 1.23456, 1.23457]])
def test_interval_labels_match_pandas(spark, edges):
    values = [edges[1], edges[2], edges[0], None]
    rows = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(values)], "i int, x double")
    cut = pd.cut(pd.Series(values, dtype="float"), edges).cat
    expected = [None if c < 0 else str(cut.categories[c]) for c in cut.codes]
    assert [r.x_bin for r in FE.bin_by_edges(rows, "x", edges).orderBy("i").collect()] == expected


@pytest.mark.parametrize("values", [[1.0, 2.0, 7.0, 10.0], [3.0, 3.0], [None]])
def test_equal_width_interval_labels_match_pandas(spark, values):
    rows = spark.createDataFrame(list(enumerate(values)), "i int, x double")
    expected = [None] if values == [None] else [str(v) for v in pd.cut(pd.Series(values), 3)]
    assert [r.x_bin for r in FE.bin_equal_width(rows, "x", 3, labels=None).orderBy("i").collect()] == expected


def test_old_versions_expire_but_not_those_in_use(spark, store):
    year = lambda y, v: spark.createDataFrame([(y, v)], "year string, v int")
    store.replace_partitions(year("2019", 0), "t", "year")
    for v in range(4):
        store.replace_partitions(year("2020", v), "t", "year")
        store.write(year("2020", v), "w")
    for name in ("t", "w"):
        store.expire(name, keep=2)
    assert sorted((str(r.year), r.v) for r in store.read_live("t").collect()) == [("2019", 0), ("2020", 3)]
    assert len(store.committed_versions("w")) == 2 and store.read("w").first().v == 3
