"""Race distribution report jobs over a feed folder.

The seven single reports store their results by digest, as analysts rerun
them often; :func:`race_report` computes all seven from one scan and writes
each report and the two cross-tabs as named tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import distribution as D
from paddock.sources.feed import Feed
from paddock.sources.storage import TableStore, digest, materialize


def _report(spark, feed_dir, name, fn, order_by, start_year, end_year, force_refresh, store):
    feed = Feed(spark, feed_dir)
    return materialize(
        store or TableStore(spark),
        name,
        lambda: fn(feed.races, start_year, end_year),
        params={"start_year": start_year, "end_year": end_year},
        force_refresh=force_refresh,
        order_by=order_by,
    )


def _asc(*cols: str) -> list:
    return [F.col(c).asc_nulls_last() for c in cols]


def races_by_year(spark: SparkSession, feed_dir: str, start_year: str = "2020", end_year: str = "2024",
                  force_refresh: bool = False, store: TableStore | None = None) -> DataFrame:
    """Races per year of a range."""
    return _report(spark, feed_dir, "races_by_year", D.races_by_year, _asc("year"),
                   start_year, end_year, force_refresh, store)


def races_by_course(spark: SparkSession, feed_dir: str, start_year: str = "2020", end_year: str = "2024",
                    force_refresh: bool = False, store: TableStore | None = None) -> DataFrame:
    """Races per racecourse with the course name."""
    return _report(spark, feed_dir, "races_by_course", D.races_by_course, _asc("keibajo_code"),
                   start_year, end_year, force_refresh, store)


def races_by_track_condition(spark: SparkSession, feed_dir: str, start_year: str = "2020", end_year: str = "2024",
                             force_refresh: bool = False, store: TableStore | None = None) -> DataFrame:
    """Count and share of races by surface and going."""
    return _report(spark, feed_dir, "races_by_track_condition", D.races_by_track_condition,
                   _asc("track_type", "track_condition"), start_year, end_year, force_refresh, store)


def races_by_distance(spark: SparkSession, feed_dir: str, start_year: str = "2020", end_year: str = "2024",
                      force_refresh: bool = False, store: TableStore | None = None) -> DataFrame:
    """Races by distance band and surface."""
    return _report(spark, feed_dir, "races_by_distance", D.races_by_distance,
                   _asc("distance_category", "track_type"), start_year, end_year, force_refresh, store)


def races_by_weather(spark: SparkSession, feed_dir: str, start_year: str = "2020", end_year: str = "2024",
                     force_refresh: bool = False, store: TableStore | None = None) -> DataFrame:
    """Count and share of races by weather."""
    return _report(spark, feed_dir, "races_by_weather", D.races_by_weather,
                   [F.col("race_count").desc(), F.col("tenko_code").asc_nulls_last()],
                   start_year, end_year, force_refresh, store)


def races_by_month(spark: SparkSession, feed_dir: str, start_year: str = "2020", end_year: str = "2024",
                   force_refresh: bool = False, store: TableStore | None = None) -> DataFrame:
    """Races per calendar month, years pooled."""
    return _report(spark, feed_dir, "races_by_month", D.races_by_month, _asc("month"),
                   start_year, end_year, force_refresh, store)


def races_by_field_size(spark: SparkSession, feed_dir: str, start_year: str = "2020", end_year: str = "2024",
                        force_refresh: bool = False, store: TableStore | None = None) -> DataFrame:
    """Count and share of races by number of runners."""
    return _report(spark, feed_dir, "races_by_field_size", D.races_by_field_size, _asc("runners_count"),
                   start_year, end_year, force_refresh, store)


def track_condition_pivot(spark: SparkSession, feed_dir: str, start_year: str = "2020",
                          end_year: str = "2024") -> DataFrame:
    """Cross-tab of races by surface label and going label (mean per cell)."""
    return D.track_condition_pivot(Feed(spark, feed_dir).races, start_year, end_year)


def distance_track_pivot(spark: SparkSession, feed_dir: str, start_year: str = "2020",
                         end_year: str = "2024") -> DataFrame:
    """Cross-tab of races by distance band and surface label (mean per cell)."""
    return D.distance_track_pivot(Feed(spark, feed_dir).races, start_year, end_year)


def race_report(spark: SparkSession, feed_dir: str, start_year: str = "2020", end_year: str = "2024",
                store: TableStore | None = None) -> DataFrame:
    """All seven reports in one job, as one long table.

    The long table is computed from one scan and stored; each report is then
    written as its own named table (selected from the stored long table, so
    the races are not read again), and so are the two cross-tabs. Returns
    the stored long table.
    """
    store = store or TableStore(spark)
    races = Feed(spark, feed_dir).races
    run = f"reports/{digest(feed_dir, start_year, end_year)}"
    long = store.save(D.race_report(races, start_year, end_year), f"{run}/race_report")
    for name, _, _ in D.REPORTS:
        store.write(long.where(F.col("report") == name), f"{run}/{name}")
    store.write(D.track_condition_pivot(races, start_year, end_year), f"{run}/track_condition_pivot")
    store.write(D.distance_track_pivot(races, start_year, end_year), f"{run}/distance_track_pivot")
    return long.orderBy(*_asc("report", "key_1", "key_2"))


def finish_distribution(spark: SparkSession, feed_dir: str, limit: int | None = 20) -> DataFrame:
    """Finish codes over current starts: count and share, first 20 codes."""
    return D.finish_distribution(Feed(spark, feed_dir).starts, limit)


# Races per year over current race records, as Spark SQL with named values.
RACES_BY_YEAR_SQL = """
SELECT kaisai_nen AS year, count(*) AS race_count
FROM (
  SELECT kaisai_nen, row_number() OVER (
    PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) AS version_rank
  FROM jvd_ra
  WHERE kaisai_nen BETWEEN :start_year AND :end_year
)
WHERE version_rank = 1
GROUP BY kaisai_nen
"""


def materialized_races_by_year(
    spark: SparkSession,
    feed_dir: str,
    start_year: str = "2020",
    end_year: str = "2024",
    force_refresh: bool = False,
    store: TableStore | None = None,
) -> DataFrame:
    """Races per year through the named-result store, keyed by SQL text and values.

    A repeated call on unchanged feed files returns the stored rows; new
    values, changed files or ``force_refresh`` compute afresh.
    """
    from paddock.sources.catalog import register_feed
    from paddock.sources.storage import materialized_query

    register_feed(spark, feed_dir, ["jvd_ra"])
    return materialized_query(
        spark,
        RACES_BY_YEAR_SQL,
        "races_by_year_sql",
        params={"start_year": start_year, "end_year": end_year},
        force_refresh=force_refresh,
        store=store,
        order_by=[F.col("year").asc_nulls_last()],
    )
