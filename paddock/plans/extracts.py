"""Extract and statistics jobs over a feed folder.

Each job takes a session and the folder holding the feed tables, reads the
current versions, and returns a DataFrame. Jobs whose results are reused
store them under their name plus a digest of their parameters and input
files (:func:`paddock.sources.storage.materialize`); ``force_refresh``
recomputes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import extracts as X
from paddock.operators import performance as P
from paddock.operators.current import current_where
from paddock.sources.feed import Feed
from paddock.sources.schemas import HORSE_ID, RACE_KEY
from paddock.sources.storage import TableStore, materialize


def _asc(cols: list[str]) -> list:
    return [F.col(c).asc_nulls_last() for c in cols]


def race_base_info(
    spark: SparkSession,
    feed_dir: str,
    start_year: str = "2010",
    end_year: str = "2023",
    limit: int | None = None,
    force_refresh: bool = False,
    store: TableStore | None = None,
) -> DataFrame:
    """Races of a year range with the going of their surface (stored by digest)."""
    feed = Feed(spark, feed_dir)
    return materialize(
        store or TableStore(spark),
        "race_base_info",
        lambda: X.race_base_info(feed.races, start_year, end_year, limit, ordered=False),
        params={"start_year": start_year, "end_year": end_year, "limit": limit},
        force_refresh=force_refresh,
        order_by=_asc(RACE_KEY),
    )


def race_and_horse_data(
    spark: SparkSession,
    feed_dir: str,
    start_year: str = "2010",
    end_year: str = "2023",
    limit: int | None = None,
    force_refresh: bool = False,
    store: TableStore | None = None,
) -> DataFrame:
    """One wide row per start of a year range (stored by digest)."""
    feed = Feed(spark, feed_dir)
    return materialize(
        store or TableStore(spark),
        "race_and_horse_data",
        lambda: X.race_and_horse_data(
            feed.races, feed.starts, feed.horses, start_year, end_year, limit, ordered=False
        ),
        params={"start_year": start_year, "end_year": end_year, "limit": limit},
        force_refresh=force_refresh,
        order_by=_asc(RACE_KEY + ["wakuban", "umaban", HORSE_ID]),
    )


def horse_previous_races(
    spark: SparkSession,
    feed_dir: str,
    horse_id: str = "2013000010",
    race_date: str | None = None,
    force_refresh: bool = False,
    store: TableStore | None = None,
) -> DataFrame:
    """One horse's valid finishes up to a date (stored by digest).

    The horse id is part of the start key, so the filter reaches the scan
    and only that horse's deliveries are ranked.
    """
    feed = Feed(spark, feed_dir)
    return materialize(
        store or TableStore(spark),
        "horse_previous_races",
        lambda: X.horse_previous_races(feed.races, feed.starts, horse_id, race_date),
        params={"horse_id": horse_id, "race_date": race_date},
        force_refresh=force_refresh,
        order_by=_asc(["race_date", "keibajo_code", "race_bango"]),
    )


def horse_histories(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every horse's valid finishes in date order, in one job."""
    feed = Feed(spark, feed_dir)
    return X.horse_histories(feed.races, feed.starts)


def horse_pedigree(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One pedigree row per current horse, parents named from the stallion register."""
    feed = Feed(spark, feed_dir)
    return X.horse_pedigree(feed.horses, feed.stallions)


def jockey_course_stats(
    spark: SparkSession,
    feed_dir: str,
    jockey_code: str = "22867",
    years_range: int = 5,
    min_races: int = 3,
    as_of_year: int | None = None,
) -> DataFrame:
    """One jockey's recent course, surface and distance statistics.

    Only the starts ever delivered with this jockey are ranked for their
    current version (see :func:`current_where`), so the job reads the starts
    table once more but never shuffles all of it. ``as_of_year``
    defaults to the current year.
    """
    feed = Feed(spark, feed_dir)
    starts = current_where(feed.raw("jvd_se"), "jvd_se", F.col("kishu_code") == jockey_code)
    return P.jockey_course_stats(feed.races, starts, jockey_code, years_range, min_races, as_of_year)


def jockey_course_stats_all(
    spark: SparkSession,
    feed_dir: str,
    years_range: int = 5,
    min_races: int = 3,
    as_of_year: int | None = None,
) -> DataFrame:
    """Every jockey's recent course, surface and distance statistics in one job."""
    feed = Feed(spark, feed_dir)
    return P.jockey_course_stats(feed.races, feed.starts, None, years_range, min_races, as_of_year)


def sire_track_condition_stats(
    spark: SparkSession,
    feed_dir: str,
    sire_id: str | None = None,
    min_horses: int = 3,
    min_races: int = 10,
    force_refresh: bool = False,
    store: TableStore | None = None,
) -> DataFrame:
    """Sire performance by surface and going (stored by digest)."""
    feed = Feed(spark, feed_dir)
    return materialize(
        store or TableStore(spark),
        "sire_track_condition_stats",
        lambda: P.sire_track_condition_stats(feed.races, feed.starts, feed.horses, sire_id, min_horses, min_races),
        params={"sire_id": sire_id, "min_horses": min_horses, "min_races": min_races},
        force_refresh=force_refresh,
        order_by=[F.col("roi").desc_nulls_first()] + _asc(P.SIRE_GROUP),
    )


def course_going_draw_bias(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Win and top-3 rates by starting bracket per course, surface and going."""
    feed = Feed(spark, feed_dir)
    return P.course_going_draw_bias(feed.races, feed.starts)


def horse_surface_form(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every horse's record per surface over valid finishes."""
    feed = Feed(spark, feed_dir)
    return P.horse_surface_form(feed.races, feed.starts)


def speed_par_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Par (median) and best finishing time per course, surface, distance and going."""
    feed = Feed(spark, feed_dir)
    return P.speed_par_times(feed.races, feed.starts)


def owner_win_roi(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Win rate and return on stake per owner over all valid finishes."""
    return P.owner_win_roi(Feed(spark, feed_dir).starts)


def trainer_win_roi(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Win rate and return on stake per trainer over all valid finishes."""
    return P.trainer_win_roi(Feed(spark, feed_dir).starts)


def group_win_rate(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Simple win percentage per jockey over every current start."""
    return P.group_win_rate(Feed(spark, feed_dir).starts, ["kishu_code"])


def group_roi(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Simple return on a unit win stake per jockey over every current start."""
    return P.group_roi(Feed(spark, feed_dir).starts, ["kishu_code"])


def approx_sire_runner_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated distinct runners per sire over current starts."""
    feed = Feed(spark, feed_dir)
    return P.approx_sire_runner_counts(feed.starts, feed.horses)
