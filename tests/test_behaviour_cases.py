"""Hand-computed cases for boundaries, NULLs and the documented behaviour choices.

Every frame here is made up for the test, a few rows wide, with only the
columns that matter filled in.
"""

from __future__ import annotations

import pytest

from paddock.functions import columns as C
from paddock.operators import extracts as X
from paddock.operators import features as FE
from paddock.sources.schemas import FEED_SCHEMAS


def _feed_frame(spark, table, rows):
    schema = FEED_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def _race(year, md, course="05", no="01", **kw):
    return {"kaisai_nen": year, "kaisai_tsukihi": md, "keibajo_code": course, "race_bango": no, **kw}


@pytest.mark.parametrize("limit, n", [(None, 3), (0, 3), (2, 2)])
def test_limit_zero_or_none_means_all_rows(spark, limit, n):
    races = _feed_frame(spark, "jvd_ra", [_race("2015", "0105"), _race("2015", "0101"), _race("2016", "0101")])
    out = X.race_base_info(races, "2010", "2023", limit).collect()
    assert len(out) == n
    assert [(r.kaisai_nen, r.kaisai_tsukihi) for r in out] == [("2015", "0101"), ("2015", "0105"), ("2016", "0101")][:n]


def test_ids_concatenate_parts_and_null_part_gives_null(spark):
    df = spark.createDataFrame(
        [("2020", "0105", "05", "11", "2017100001"), ("2020", None, "05", "11", "2017100001")],
        "kaisai_nen string, kaisai_tsukihi string, keibajo_code string, race_bango string, ketto_toroku_bango string",
    )
    rows = FE.horse_race_id(FE.race_id(df)).collect()
    assert (rows[0].race_id, rows[0].horse_race_id) == ("202001050511", "202001050511_2017100001")
    assert (rows[1].race_id, rows[1].horse_race_id) == (None, None)


@pytest.mark.parametrize(
    "finish, valid",
    [("01", True), ("18", True), ("0", True), ("00", False), ("99", False), ("  ", False), (None, False),
     ("1a", False), ("", False), ("０１", False)],  # the last is full-width digits
)
def test_valid_finish(spark, finish, valid):
    df = spark.createDataFrame([(finish,)], "kakutei_chakujun string")
    assert df.select(C.valid_finish().alias("v")).first().v is valid


@pytest.mark.parametrize(
    "track, going",
    [("10", "1"), ("11", "1"), ("23", "3"), ("51", "3"), (None, "3")],  # turf going 1, dirt going 3
)
def test_going_of_the_surface_raced_on(spark, track, going):
    df = spark.createDataFrame([(track, "1", "3")], "track_code string, babajotai_code_shiba string, "
                               "babajotai_code_dirt string")
    assert df.select(C.going().alias("g")).first().g == going


@pytest.mark.parametrize("kyori, band", [("1400", "sprint"), ("1401", "middle"), ("2000", "middle"),
                                         ("2001", "long"), (None, "long"), ("----", "long")])
def test_distance_band_edges(spark, kyori, band):
    from paddock.functions import codes

    labels = {"sprint": codes.SPRINT, "middle": codes.MIDDLE, "long": codes.LONG}
    df = spark.createDataFrame([(kyori,)], "kyori string")
    assert df.select(C.distance_band().alias("b")).first().b == labels[band]


@pytest.mark.parametrize("inclusive, dates", [(True, ["20190301", "20200105"]), (False, ["20190301"])])
def test_previous_races_cutoff_day(spark, inclusive, dates):
    horse = "2016100001"
    races = _feed_frame(spark, "jvd_ra", [_race("2019", "0301"), _race("2020", "0105"), _race("2020", "0106")])
    starts = _feed_frame(spark, "jvd_se", [
        {**_race("2019", "0301"), "ketto_toroku_bango": horse, "umaban": "01", "kakutei_chakujun": "02"},
        {**_race("2020", "0105"), "ketto_toroku_bango": horse, "umaban": "01", "kakutei_chakujun": "01"},
        {**_race("2020", "0106"), "ketto_toroku_bango": horse, "umaban": "01", "kakutei_chakujun": "03"},
        {**_race("2020", "0105"), "ketto_toroku_bango": "2016100002", "umaban": "02", "kakutei_chakujun": "02"},
    ])
    out = X.horse_previous_races(races, starts, horse, "20200105", inclusive=inclusive)
    got = [r.race_date for r in out.collect()]
    assert got == dates


def test_first_merge_of_no_records_gives_an_empty_table(spark, store):
    from paddock.plans.merges import upsert

    out = upsert(store, "empty", "jvd_se", _feed_frame(spark, "jvd_se", []))
    assert out.count() == 0
    assert out.columns == FEED_SCHEMAS["jvd_se"].fieldNames()
