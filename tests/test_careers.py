"""Race-day records, male lines, register history, win chances, nightly runs and alerts on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from paddock.operators import lines, performance
from paddock.plans import careers, refresh
from paddock.sources.feed import Feed
from paddock.sources.schemas import FEED_SCHEMAS, FEED_TABLES, HORSE_ID
from paddock.streaming import alerts


def records(spark, table: str, *rows: dict):
    """Made-up feed records; what a row leaves out is NULL."""
    schema = FEED_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def race(day: str, number: str = "01", **more) -> dict:
    return {"kaisai_nen": day[:4], "kaisai_tsukihi": day[4:], "keibajo_code": "05", "race_bango": number, "track_code": "10",
            "data_kubun": "7", "received_at": dt.datetime(2024, 1, 1), **more}


def run(day: str, horse: str, finish: str, **more) -> dict:
    return race(day, **{HORSE_ID: horse, "kakutei_chakujun": finish, "chokyoshi_code": "t", "kishu_code": "j", **more})


def test_lines_end_at_founders_and_circles_have_none(spark, store):
    chain = [(f"c{i:02}", f"c{i - 1:02}" if i else "  ") for i in range(40)]
    circle = [("x", "y"), ("y", "z"), ("z", "x"), ("behind", "x"), ("own", "own")]
    parents = spark.createDataFrame([*chain, *circle, ("lone", None), ("strange", "unknown")], "id string, parent string")
    rounds = []
    found = lines.founders(parents, lambda df: rounds.append(1) or store.stage(df))
    expected = {i: "c00" for i, _ in chain} | {i: None for i, _ in circle} | {"lone": "lone", "strange": "strange"}
    assert {r.id: r.founder_id for r in found.collect()} == expected
    assert len(rounds) <= 9  # 40 generations take 6 rounds; one more shows that only circles are left.


def test_register_history_is_the_same_for_any_order_of_deliveries(spark, store):
    hour = lambda h: dt.datetime(2020, 1, 1, h)
    rows = [{HORSE_ID: "a", "banushi_code": owner, "chokyoshi_code": "t", "received_at": hour(h)}
            for h, owner in ((1, "x"), (2, "y"), (3, "x"), (4, "x"))]
    expected = [("x", hour(1), hour(2)), ("y", hour(2), hour(3)), ("x", hour(3), None)]
    for number, order in enumerate(([0, 2, 3, 1], [3, 1, 0, 2, 2], [1, 0, 3, 2])):
        for i in order:
            history = careers.merge_register_history(store, f"history-{number}", records(spark, "jvd_um", rows[i]))
        assert [(r.banushi_code, r.valid_from, r.valid_to) for r in history.orderBy("valid_from").collect()] == expected


def test_inbreeding_of_known_pedigrees(spark, store):
    stallion = lambda i, sire=None, dam=None: {"hanshoku_toroku_bango": i, "hanshoku_toroku_bango_chichi": sire, "hanshoku_toroku_bango_haha": dam}
    stallions = records(spark, "jvd_hn", stallion("g"), stallion("s", "g", "m"), stallion("h", "g", "n"), stallion("f", "g", "m"))
    horse = lambda i, sire, dam, dam_sire: {HORSE_ID: i, "ketto_joho_01a": sire, "ketto_joho_02a": dam, "ketto_joho_05a": dam_sire}
    horses = records(spark, "jvd_um",
                     horse("daughter", "s", "d", "s"), horse("half", "s", "d", "h"), horse("full", "s", "d", "f"),
                     horse("son", "s", "m", None), horse("out", "s", "d", " "), horse("none", None, "d", "s"))
    found = {r[0]: (r[1], r[2]) for r in lines.inbreeding(horses, stallions, store.stage).collect()}
    assert found == {"daughter": (0.25, 1), "half": (0.0625, 1), "full": (0.125, 2), "son": (0.25, 1), "out": (0.0, 0), "none": (0.0, 0)}


def test_a_stopped_nightly_run_changes_nothing_for_readers(spark, store, scratch_dir, monkeypatch):
    for table in FEED_TABLES:
        records(spark, table, *([race("20240105")] if table == "jvd_ra" else [])).write.parquet(f"{scratch_dir}/{table}.parquet")
    read = lambda: refresh.read_refreshed(spark, scratch_dir, "races_current", store=store)
    assert read() is None
    counts = refresh.nightly_refresh(spark, scratch_dir, store=store)
    assert {r.table_name: r.row_count for r in counts.collect()}["races_current"] == 1 and counts.count() == 8
    records(spark, "jvd_ra", race("20240106")).write.mode("append").parquet(f"{scratch_dir}/jvd_ra.parquet")
    for complete_tables in (1, 7, 8):
        steps, save = itertools.count(), store.save
        with monkeypatch.context() as stop:
            def stopping(*args, **more):
                if next(steps) == complete_tables:
                    raise RuntimeError("stopped")
                return save(*args, **more)

            stop.setattr(store, "save", stopping)
            with pytest.raises(RuntimeError):
                refresh.nightly_refresh(spark, scratch_dir, store=store)
        assert read().count() == 1
    refresh.nightly_refresh(spark, scratch_dir, store=store)
    assert read().count() == 2


def test_each_missing_result_is_reported_once_after_any_restart(spark, store, scratch_dir):
    at = lambda day: dt.datetime(2024, 1, day)
    card = lambda number, day: race("20240105", number, data_kubun="2", received_at=at(day))
    result = lambda number, day: race("20240105", number, received_at=at(day))
    files = [[card("1", 4), card("2", 4), card("2", 4)], [result("3", 6), card("4", 3)], [result("2", 12), result("5", 20)],
             [result("1", 11), card("3", 4), race("20240230", "6", data_kubun="2")]]
    for number, rows in enumerate(files):
        records(spark, "jvd_ra", *rows).write.parquet(f"{scratch_dir}/jvd_ra-{number}.parquet")
        found = alerts.stream_missing_results(spark, scratch_dir, store=store)
    # The result of race 2 came on the deadline; that of race 1 in time, though its file was late.
    assert sorted((r.race_bango, r.card_received_at, r.deadline) for r in found.collect()) == [("2", at(4), at(12)), ("4", at(3), at(12))]


def test_runner_estimates_follow_new_starts_and_stay_within_five_percent(spark, data_dir, store, scratch_dir):
    feed_dir = str(data_dir / "sf0.01")
    feed = Feed(spark, feed_dir)
    runners = performance.sire_year_runners(feed.starts, feed.horses)
    exact = runners.alias("a").join(runners.alias("b"), F.expr("a.sire_id <=> b.sire_id and b.year between a.year - 4 and a.year"))
    exact = exact.groupBy("a.sire_id", "a.year").agg(F.count_distinct(f"b.{HORSE_ID}").alias("n"))
    found = careers.sire_runners_by_span(spark, feed_dir, store)
    both = exact.alias("e").join(found.alias("f"), F.expr("e.sire_id <=> f.sire_id and e.year = f.year"))
    assert both.count() == found.count() == exact.count()
    assert both.where("abs(runners_5_years - n) > 0.05 * n").count() == 0

    starts = lambda *rows: records(spark, "jvd_se", *rows).write.mode("append").parquet(f"{scratch_dir}/jvd_se.parquet")
    records(spark, "jvd_um", {HORSE_ID: "a"}, {HORSE_ID: "b"}).write.parquet(f"{scratch_dir}/jvd_um.parquet")
    starts(run("20200105", "a", "01"), run("20210105", "a", "01"))
    careers.sire_runners_by_span(spark, scratch_dir, store).collect()
    starts(run("20210105", "b", "00"))
    found = careers.sire_runners_by_span(spark, scratch_dir, store)
    assert sorted((r.year, round(r.runners_1_year), round(r.runners_5_years)) for r in found.collect()) == [(2020, 1, 1), (2021, 2, 2)]
