"""Invariants of the statistics and reports, and properties of the physical plans.

Invariants: wins never exceed top-3 finishes, which never exceed starts; the
seven race reports each partition the races in range; one jockey's call
equals the all-jockey job filtered to that jockey; repartitioning the input
changes nothing.

Plans: no job evaluates Python per row or batch, none plans a cross join
(nested loop or cartesian product), and year bounds reach the Parquet scan.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from test_reference_sql import JOBS

from paddock.functions import columns as C
from paddock.operators import distribution as D
from paddock.operators import performance as P
from paddock.plans import extracts, features, profiling, reports
from paddock.sources.feed import Feed

FEEDS = ["sf0.01", "odd"]
# Jobs without reference SQL, so not in JOBS.
OTHER_JOBS = {
    "approx_distinct_profile": profiling.approx_distinct_profile,
    "approx_sire_runner_counts": extracts.approx_sire_runner_counts,
    "distance_track_pivot": reports.distance_track_pivot,
    "track_condition_pivot": reports.track_condition_pivot,
    "encode_categorical": features.encode_categorical,
    "table_sample": profiling.table_sample,
}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "BroadcastNestedLoopJoin", "CartesianProduct"]


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("feed", FEEDS)
@pytest.mark.parametrize("name", ["jockey_course_stats_all", "sire_track_condition_stats", "owner_win_roi",
                                  "trainer_win_roi", "jockey_course_stats"])
def test_wins_within_top3_within_starts(spark, data_dir, store, feed, name):
    job = JOBS[name]
    kwargs = {"store": store} if "store" in job.__code__.co_varnames else {}
    df = job(spark, str(data_dir / feed), **kwargs)
    top3 = F.col("top3") if "top3" in df.columns else F.col("total_races")
    bad = df.where((F.col("wins") > top3) | (top3 > F.col("total_races")) | (F.col("wins") < 0))
    assert bad.count() == 0


@pytest.mark.parametrize("feed", FEEDS)
def test_every_report_partitions_the_races_in_range(spark, data_dir, feed):
    races = Feed(spark, str(data_dir / feed)).races
    in_range = races.where(F.col("kaisai_nen").between("2020", "2024")).count()
    long = D.race_report(races, "2020", "2024")
    sums = {r["report"]: r["n"] for r in long.groupBy("report").agg(F.sum("race_count").alias("n")).collect()}
    assert set(sums) == {name for name, _, _ in D.REPORTS} or in_range == 0
    assert all(n == in_range for n in sums.values()), (in_range, sums)


@pytest.mark.parametrize("feed", FEEDS)
def test_one_jockey_equals_all_jockeys_filtered(spark, data_dir, feed):
    feed_dir = str(data_dir / feed)
    starts = Feed(spark, feed_dir).starts
    busiest = (starts.where(F.col("kishu_code").isNotNull()).groupBy("kishu_code").count()
               .orderBy(F.desc("count"), "kishu_code").first())
    if busiest is None:
        pytest.skip("no jockey in this feed")
    jockey = busiest["kishu_code"]
    one = extracts.jockey_course_stats(spark, feed_dir, jockey_code=jockey)
    every = extracts.jockey_course_stats_all(spark, feed_dir).where(F.col("kishu_code") == jockey)
    assert one.count() > 0 or every.count() == 0
    assert one.exceptAll(every.select(*one.columns)).count() == 0
    assert every.select(*one.columns).exceptAll(one).count() == 0


def test_repartitioning_the_input_changes_nothing(spark, data_dir):
    feed = Feed(spark, str(data_dir / "odd"))
    base = P.sire_track_condition_stats(feed.races, feed.starts, feed.horses)
    shuffled = P.sire_track_condition_stats(
        feed.races.repartition(7), feed.starts.repartition(13, "keibajo_code"), feed.horses.repartition(3)
    )
    assert base.exceptAll(shuffled).count() == 0
    assert shuffled.exceptAll(base).count() == 0


@pytest.mark.parametrize("name", sorted(set(JOBS) | set(OTHER_JOBS)))
def test_plan_has_no_python_and_no_cross_join(spark, data_dir, store, name):
    if name.startswith("stream_"):
        pytest.skip("streams return stored tables; their batch steps are the jobs checked here")
    job = JOBS.get(name) or OTHER_JOBS[name]
    kwargs = {"store": store} if "store" in job.__code__.co_varnames else {}
    plan = _plan(job(spark, str(data_dir / "sf0.001"), **kwargs))
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, found


def test_year_bounds_reach_the_scan(spark, data_dir):
    races = Feed(spark, str(data_dir / "sf0.01")).races
    plan = _plan(D.races_by_year(races, "2020", "2024"))
    scan = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("kaisai_nen" in line and "2020" in line and "2024" in line for line in scan), scan


@pytest.mark.parametrize("feed", FEEDS)
@pytest.mark.parametrize("name", ["course_going_draw_bias", "horse_surface_form"])
def test_bracket_and_surface_records_are_consistent(spark, data_dir, feed, name):
    df = JOBS[name](spark, str(data_dir / feed))
    bad = df.where((F.col("wins") > F.col("top3")) | (F.col("top3") > F.col("starts")) | (F.col("starts") < 1))
    assert bad.count() == 0
    # Every valid finish of a current start in a current race is counted exactly once.
    if name == "horse_surface_form":
        feed_obj = Feed(spark, str(data_dir / feed))
        valid = feed_obj.starts.where(C.valid_finish()).join(
            feed_obj.races.select("kaisai_nen", "kaisai_tsukihi", "keibajo_code", "race_bango"),
            ["kaisai_nen", "kaisai_tsukihi", "keibajo_code", "race_bango"],
        ).count()
        assert df.agg(F.sum("starts")).first()[0] == (valid or None)
