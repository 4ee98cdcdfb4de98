"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the sf0.01 feed and on the odd copy (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import duckdb
import pytest

from compare_frames import frames_equal
from paddock.plans import careers, extracts, features, merges, profiling, quality, reports
from paddock.plans.oracle import oracle_queries
from paddock.sources import loading
from paddock.streaming import alerts
from paddock.streaming import jobs as streams

JOBS = {
    "race_day_features": careers.race_day_features,
    "sire_line_stats": careers.sire_line_stats,
    "horse_register_history": careers.horse_register_history,
    "results_by_registered_stable": careers.results_by_registered_stable,
    "horse_inbreeding": careers.horse_inbreeding,
    "speed_figures": careers.speed_figures,
    "stream_missing_results": alerts.stream_missing_results,
    "race_base_info": extracts.race_base_info,
    "race_and_horse_data": extracts.race_and_horse_data,
    "horse_previous_races": extracts.horse_previous_races,
    "jockey_course_stats": extracts.jockey_course_stats,
    "jockey_course_stats_all": extracts.jockey_course_stats_all,
    "sire_track_condition_stats": extracts.sire_track_condition_stats,
    "horse_histories": extracts.horse_histories,
    "horse_pedigree": extracts.horse_pedigree,
    "course_going_draw_bias": extracts.course_going_draw_bias,
    "horse_surface_form": extracts.horse_surface_form,
    "speed_par_times": extracts.speed_par_times,
    "owner_win_roi": extracts.owner_win_roi,
    "trainer_win_roi": extracts.trainer_win_roi,
    "group_win_rate": extracts.group_win_rate,
    "group_roi": extracts.group_roi,
    "races_by_year": reports.races_by_year,
    "races_by_course": reports.races_by_course,
    "races_by_track_condition": reports.races_by_track_condition,
    "races_by_distance": reports.races_by_distance,
    "races_by_weather": reports.races_by_weather,
    "races_by_month": reports.races_by_month,
    "races_by_field_size": reports.races_by_field_size,
    "race_report": reports.race_report,
    "finish_distribution": reports.finish_distribution,
    "materialized_query": reports.materialized_races_by_year,
    "database_profile": profiling.database_profile,
    "table_row_counts": profiling.table_row_counts,
    "race_year_range": profiling.race_year_range,
    "table_schema": profiling.table_schema,
    "list_tables": profiling.list_tables,
    "parameterized_query": profiling.parameterized_query,
    "race_id": features.race_id,
    "horse_race_id": features.horse_race_id,
    "normalize_min_max": features.normalize_min_max,
    "normalize_standard": features.normalize_standard,
    "bin_by_edges": features.bin_by_edges,
    "bin_equal_width": features.bin_equal_width,
    "save_feature_table": features.save_feature_table,
    "load_feature_table": features.load_feature_table,
    "races_current": merges.races_current,
    "starts_current": merges.starts_current,
    "horses_current": merges.horses_current,
    "payouts_current": merges.payouts_current,
    "stallions_current": merges.stallions_current,
    "starts_daily_merge": merges.starts_daily_merge,
    "table_load": loading.table_load,
    "feed_format_violations": quality.feed_format_violations,
    "feed_version_summary": quality.feed_version_summary,
    "feed_lateness_report": quality.feed_lateness_report,
    "orphan_report": quality.orphan_report,
    "payout_reconciliation": quality.payout_reconciliation,
    "result_corrections": quality.result_corrections,
    "start_prior_form": quality.start_prior_form,
    "stream_races_current": streams.stream_races_current,
    "stream_starts_current": streams.stream_starts_current,
    "stream_payouts_current": streams.stream_payouts_current,
    "stream_finish_distribution": streams.stream_finish_distribution,
    "stream_races_by_course": streams.stream_races_by_course,
    "stream_feed_format_violations": streams.stream_feed_format_violations,
    "stream_sire_track_condition_stats": streams.stream_sire_track_condition_stats,
    "stream_jockey_course_stats": streams.stream_jockey_course_stats,
}

SQL = oracle_queries()
FEEDS = ["sf0.01", "odd"]


def test_every_reference_sql_has_a_job():
    assert set(SQL) <= set(JOBS)


def _duck(feed_dir: str):
    con = duckdb.connect()
    for t in ("jvd_ra", "jvd_se", "jvd_um", "jvd_hr", "jvd_hn"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{feed_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("feed", FEEDS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, store, feed, name):
    feed_dir = str(data_dir / feed)
    job = JOBS[name]
    kwargs = {"store": store} if "store" in job.__code__.co_varnames else {}
    got = job(spark, feed_dir, **kwargs).toPandas()
    expected = _duck(feed_dir).execute(SQL[name]).df()
    ok, msg = frames_equal(got, expected)
    assert ok, msg
