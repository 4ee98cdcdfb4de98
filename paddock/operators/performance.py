"""Performance statistics: win rate, top-3 rate, return on stake and grade.

Two definitions live here, on purpose:

* the *graded* statistics (jockeys, sires, owners, trainers) count only valid
  finishes, compare finishes numerically and round every measure exactly;
* the *simple* feature rates (:func:`group_win_rate`, :func:`group_roi`)
  count every start, need the finish text ``01`` and do not round.

Every measure is a plain aggregate, so Spark aggregates partially before the
shuffle: a group holding a tenth of all starts (one owner, one sire) still
leaves each task with one partial row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions import codes
from paddock.functions import columns as C
from paddock.sources.schemas import HORSE_ID, RACE_KEY

JOCKEY_GROUP = ["kishu_code", "keibajo_code", "track_type", "distance_category"]
SIRE_GROUP = ["sire_id", "sire_name", "track_type", "track_condition"]
DRAW_GROUP = ["keibajo_code", "track_type", "going_code", "wakuban"]
PAR_GROUP = ["keibajo_code", "track_type", "distance", "going_code"]


def _win_measures(n: Column, wins: Column, win_odds_tenths: Column, winners_with_odds: Column) -> dict[str, Column]:
    """Rounded win rate and mean winning odds.

    ``win_odds_tenths`` is the sum of winners' odds in tenths (NULL when no
    winner has numeric odds).
    """
    return {
        "win_rate": C.percent(wins, n),
        "avg_win_odds": C.exact_ratio(win_odds_tenths, winners_with_odds * F.lit(10)),
    }


def _valid_starts(starts: DataFrame) -> DataFrame:
    return starts.where(C.valid_finish()).withColumns(
        {
            "_finish": C.finish_number(),
            "_odds": C.odds_tenths(),
        }
    )


def _winner_aggs() -> list[Column]:
    win = F.col("_finish") == 1
    return [
        F.count(F.lit(1)).alias("total_races"),
        F.count_if(win).alias("wins"),
        F.count_if(F.col("_finish") <= 3).alias("top3"),
        # Only winners with numeric odds add to the returns.
        F.sum(F.when(win & F.col("_odds").isNotNull(), F.col("_odds")).otherwise(F.lit(0))).alias("_win_odds_tenths"),
        F.count_if(win & F.col("_odds").isNotNull()).alias("_winners_with_odds"),
    ]


def _sum_winner_odds_or_null() -> Column:
    return F.when(F.col("_winners_with_odds") > 0, F.col("_win_odds_tenths"))


def jockey_counts(
    races: DataFrame, starts: DataFrame, years_range: int = 5, as_of_year: int | None = None
) -> DataFrame:
    """Sums over recent valid finishes per jockey, course, surface and distance band.

    Races from ``as_of_year - years_range`` on count; ``as_of_year`` defaults
    to the current year. Sums of separate sets of starts add up.
    """
    this_year = F.year(F.current_date()) if as_of_year is None else F.lit(int(as_of_year))
    first_year = this_year - F.lit(int(years_range))
    # Years have four digits; compared as text they also prune the scan.
    recent = (F.col("kaisai_nen") >= first_year.cast("string")) & (C.digits_int("kaisai_nen") >= first_year)
    r = races.where(recent).select(
        *RACE_KEY,
        C.track_type().alias("track_type"),
        C.distance_band().alias("distance_category"),
    )
    joined = _valid_starts(starts.where(recent)).join(r, RACE_KEY, "inner")
    return joined.groupBy(*JOCKEY_GROUP).agg(*_winner_aggs())


def jockey_rates(counts: DataFrame, min_races: int = 3) -> DataFrame:
    """Rates, ROI and grade from :func:`jockey_counts`, sorted by ROI descending.

    Groups with fewer than ``min_races`` valid finishes, or none, are dropped.
    """
    g = counts.where(F.col("total_races") >= max(int(min_races), 1))
    m = _win_measures(F.col("total_races"), F.col("wins"), _sum_winner_odds_or_null(), F.col("_winners_with_odds"))
    out = g.select(
        *JOCKEY_GROUP,
        "total_races",
        "wins",
        "top3",
        m["win_rate"].alias("win_rate"),
        C.percent(F.col("top3"), F.col("total_races")).alias("top3_rate"),
        m["avg_win_odds"].alias("avg_win_odds"),
        C.exact_ratio(F.col("_win_odds_tenths") * F.lit(10), F.col("total_races")).alias("roi"),
    ).withColumn("roi_rank", codes.roi_grade(F.col("roi")))
    return out.orderBy(F.col("roi").desc_nulls_first(), *[F.col(c).asc_nulls_last() for c in JOCKEY_GROUP])


def jockey_course_stats(
    races: DataFrame,
    starts: DataFrame,
    jockey_code: str | None = None,
    years_range: int = 5,
    min_races: int = 3,
    as_of_year: int | None = None,
) -> DataFrame:
    """Recent win rate, top-3 rate, ROI and grade by course, surface and distance band.

    ``jockey_code=None`` computes every jockey in one job.
    """
    if jockey_code is not None:
        starts = starts.where(F.col("kishu_code") == jockey_code)
    return jockey_rates(jockey_counts(races, starts, years_range, as_of_year), min_races)


def sire_counts(races: DataFrame, starts: DataFrame, horses: DataFrame) -> DataFrame:
    """Sums over valid finishes per sire, surface, going and horse.

    Groups are the sire id (NULL is a group), the sire's trimmed name (two
    spellings make two groups), the surface and the going label. Sums of
    separate sets of starts add up.
    """
    h = horses.select(
        HORSE_ID,
        F.col("ketto_joho_01a").alias("sire_id"),
        C.trim_spaces("ketto_joho_01b").alias("sire_name"),
    )
    r = races.select(
        *RACE_KEY,
        C.track_type().alias("track_type"),
        codes.going_name(C.going()).alias("track_condition"),
    )
    joined = _valid_starts(starts).withColumn("_popularity", C.digits_long("tansho_ninkijun"))
    joined = joined.join(r, RACE_KEY, "inner").join(h, HORSE_ID, "inner")
    return joined.groupBy(*SIRE_GROUP, HORSE_ID).agg(
        *_winner_aggs(),
        F.sum(F.coalesce("_popularity", F.lit(0))).alias("_popularity_sum"),
        F.count("_popularity").alias("_popularity_n"),
    )


def sire_rates(counts: DataFrame, min_horses: int = 3, min_races: int = 10) -> DataFrame:
    """Rates, popularity, ROI and grade from :func:`sire_counts`, sorted by ROI descending."""
    sums = [c for c in counts.columns if c not in (*SIRE_GROUP, HORSE_ID, "epoch")]
    g = (
        counts.where(F.col("total_races") > 0)
        .groupBy(*SIRE_GROUP)
        .agg(F.count(F.lit(1)).alias("horses_count"), *[F.sum(c).alias(c) for c in sums])
        .where((F.col("horses_count") >= int(min_horses)) & (F.col("total_races") >= int(min_races)))
    )
    m = _win_measures(F.col("total_races"), F.col("wins"), _sum_winner_odds_or_null(), F.col("_winners_with_odds"))
    popularity = F.when(F.col("_popularity_n") > 0, F.col("_popularity_sum"))
    out = g.select(
        *SIRE_GROUP,
        "horses_count",
        "total_races",
        "wins",
        m["win_rate"].alias("win_rate"),
        C.exact_ratio(popularity, F.col("_popularity_n")).alias("avg_popularity"),
        m["avg_win_odds"].alias("avg_win_odds"),
        C.exact_ratio(F.col("_win_odds_tenths") * F.lit(10), F.col("total_races")).alias("roi"),
    ).withColumn("roi_rank", codes.roi_grade(F.col("roi")))
    return out.orderBy(F.col("roi").desc_nulls_first(), *[F.col(c).asc_nulls_last() for c in SIRE_GROUP])


def sire_track_condition_stats(
    races: DataFrame,
    starts: DataFrame,
    horses: DataFrame,
    sire_id: str | None = None,
    min_horses: int = 3,
    min_races: int = 10,
) -> DataFrame:
    """Offspring count, win rate, popularity, ROI and grade by sire, surface and going.

    Both thresholds apply per group. An empty ``sire_id`` means all sires.
    """
    if sire_id:
        horses = horses.where(F.col("ketto_joho_01a") == sire_id)
    return sire_rates(sire_counts(races, starts, horses), min_horses, min_races)


def connection_win_roi(starts: DataFrame, key: str) -> DataFrame:
    """Win rate and ROI per owner, trainer or other start attribute ``key``.

    Valid finishes only; NULL is a group. Sorted by starts descending.
    """
    g = _valid_starts(starts).groupBy(key).agg(*_winner_aggs())
    out = g.select(
        key,
        "total_races",
        "wins",
        C.percent(F.col("wins"), F.col("total_races")).alias("win_rate"),
        C.exact_ratio(F.col("_win_odds_tenths") * F.lit(10), F.col("total_races")).alias("roi"),
    )
    return out.orderBy(F.col("total_races").desc(), F.col(key).asc_nulls_last())


def course_going_draw_bias(races: DataFrame, starts: DataFrame) -> DataFrame:
    """Win and top-3 rates by starting bracket per course, surface and going.

    Counts valid finishes of starts joined to their race; the going is the
    code of the surface raced on. A bracket (``wakuban``) that wins clearly
    more often than the others of its course and going shows a draw bias.
    The groups are few (courses x surfaces x goings x brackets), so the
    aggregate is combined map-side and the shuffle carries partial counts.
    """
    r = races.select(*RACE_KEY, C.track_type().alias("track_type"), C.going().alias("going_code"))
    joined = _valid_starts(starts).join(r, RACE_KEY, "inner")
    g = joined.groupBy(*DRAW_GROUP).agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("_finish") == 1).alias("wins"),
        F.count_if(F.col("_finish") <= 3).alias("top3"),
    )
    return g.select(
        *DRAW_GROUP,
        "starts",
        "wins",
        "top3",
        C.percent(F.col("wins"), F.col("starts")).alias("win_rate"),
        C.percent(F.col("top3"), F.col("starts")).alias("top3_rate"),
    ).orderBy(*[F.col(c).asc_nulls_last() for c in DRAW_GROUP])


def horse_surface_form(races: DataFrame, starts: DataFrame) -> DataFrame:
    """Per horse and surface: valid starts, wins, top-3 finishes, win rate and mean finish.

    The record a race card shows for a runner on the surface it is about to
    run on. Valid finishes of starts joined to their race; the mean finish
    is exact and rounded to two places. A horse's groups are at most its
    surfaces, so the aggregate is combined map-side before the shuffle.
    """
    r = races.select(*RACE_KEY, C.track_type().alias("track_type"))
    joined = _valid_starts(starts).join(r, RACE_KEY, "inner")
    g = joined.groupBy(HORSE_ID, "track_type").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("_finish") == 1).alias("wins"),
        F.count_if(F.col("_finish") <= 3).alias("top3"),
        F.sum(F.col("_finish").cast("long")).alias("_finish_sum"),
    )
    return g.select(
        HORSE_ID,
        "track_type",
        "starts",
        "wins",
        "top3",
        C.percent(F.col("wins"), F.col("starts")).alias("win_rate"),
        C.exact_ratio(F.col("_finish_sum"), F.col("starts")).alias("avg_finish"),
    ).orderBy(F.col(HORSE_ID).asc_nulls_last(), F.col("track_type").asc_nulls_last())


def race_time_tenths(soha_time: Column | str = "soha_time") -> Column:
    """Finishing time ``MSST`` (minutes, seconds, tenths) in tenths; NULL for ``0000`` or junk."""
    t = F.col(soha_time) if isinstance(soha_time, str) else soha_time
    ok = C.is_digits_of_width(t, 4) & (t != F.lit("0000"))
    minutes, seconds, tenths = (F.substring(t, 1, 1).cast("int"), F.substring(t, 2, 2).cast("int"),
                                F.substring(t, 4, 1).cast("int"))
    return F.when(ok, minutes * 600 + seconds * 10 + tenths)


def speed_par_times(races: DataFrame, starts: DataFrame) -> DataFrame:
    """Par (median) and best finishing time per course, surface, distance and going.

    Valid finishes with a recorded time count. The median is exact: Spark's
    ``median`` keeps one count per distinct time of a group, and times are
    tenths of a second within a few minutes, so a group's state stays a few
    thousand entries however many runs it holds.
    """
    r = races.select(
        *RACE_KEY,
        C.track_type().alias("track_type"),
        C.digits_int("kyori").alias("distance"),
        C.going().alias("going_code"),
    )
    timed = (
        _valid_starts(starts)
        .withColumn("_time", race_time_tenths())
        .where(F.col("_time").isNotNull())
        .join(r, RACE_KEY, "inner")
    )
    g = timed.groupBy(*PAR_GROUP).agg(
        F.count(F.lit(1)).alias("runs"),
        F.median("_time").alias("_par"),
        F.min("_time").alias("_best"),
    )
    return g.select(
        *PAR_GROUP,
        "runs",
        (F.col("_par") / F.lit(10.0)).alias("par_seconds"),
        (F.col("_best") / F.lit(10.0)).alias("best_seconds"),
    ).orderBy(*[F.col(c).asc_nulls_last() for c in PAR_GROUP])


def owner_win_roi(starts: DataFrame) -> DataFrame:
    """Win rate and return on stake per owner (``banushi_code``)."""
    return connection_win_roi(starts, "banushi_code")


def trainer_win_roi(starts: DataFrame) -> DataFrame:
    """Win rate and return on stake per trainer (``chokyoshi_code``)."""
    return connection_win_roi(starts, "chokyoshi_code")


def _simple_rate(df: DataFrame, group_by: list[str], measure: Column, name: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("starts"), measure.alias("_m")]
    g = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    rate = F.coalesce(F.try_divide(F.col("_m") * F.lit(100.0), F.col("starts")), F.lit(0.0))
    return g.select(*group_by, "starts", rate.alias(name))


def group_win_rate(starts: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """100 * starts finishing exactly ``01`` / all starts, per group; unrounded.

    Every start counts, scratched and card rows included. Without groups the
    result is one row, 0.0 on an empty input.
    """
    win = F.col("kakutei_chakujun") == "01"
    return _simple_rate(starts, group_by or [], F.count_if(win), "win_rate")


def group_roi(starts: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """100 * (sum of winners' odds / 10) / all starts, per group; unrounded.

    A winner is a finish of exactly ``01``; winners' odds that are not all
    digits add nothing.
    """
    win = F.col("kakutei_chakujun") == "01"
    odds = F.sum(F.when(win, C.odds_tenths())) / F.lit(10.0)
    return _simple_rate(starts, group_by or [], F.coalesce(odds, F.lit(0.0)), "roi")


def approx_sire_runner_counts(starts: DataFrame, horses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct runners per sire (HyperLogLog++), for dashboards.

    A relative standard deviation of 1% keeps estimates well within 5% of the
    exact count while each partial aggregate stays a few kilobytes.
    """
    h = horses.select(HORSE_ID, F.col("ketto_joho_01a").alias("sire_id"))
    return (
        starts.select(HORSE_ID)
        .join(h, HORSE_ID, "inner")
        .groupBy("sire_id")
        .agg(F.approx_count_distinct(HORSE_ID, rsd).cast("double").alias("runners_estimate"))
    )


def speed_figures(races: DataFrame, starts: DataFrame) -> DataFrame:
    """Every timed run's gain on par, less that of a typical run on the same track that day.

    ``par`` is the median time (tenths of a second) on the course, surface and
    distance; a gain is in tenths per 1000 m. ``day_variant`` is the median
    gain of the day on course and surface, ``speed_figure`` what a run is above
    it. The medians are exact; their state grows with the distinct values of a
    group, not with its runs.
    """
    r = races.select(*RACE_KEY, C.track_type().alias("surface"), C.digits_int("kyori").alias("distance"))
    r = r.where((F.col("surface") != "") & (F.col("distance") > 0))
    runs = starts.where(C.valid_finish()).select(*RACE_KEY, HORSE_ID, race_time_tenths().alias("_time"))
    runs = runs.where("_time > 0").join(r, RACE_KEY)
    course, day = ["keibajo_code", "surface", "distance"], ["kaisai_nen", "kaisai_tsukihi", "keibajo_code", "surface"]
    runs = runs.join(runs.groupBy(*course).agg(F.median("_time").alias("par")), course)
    runs = runs.withColumn("_gain", (F.col("par") - F.col("_time")) * 1000 / F.col("distance"))
    runs = runs.join(runs.groupBy(*day).agg(F.median("_gain").alias("day_variant")), day)
    return runs.select(*RACE_KEY, HORSE_ID, "par", "day_variant", (F.col("_gain") - F.col("day_variant")).alias("speed_figure"))


def sire_year_runners(starts: DataFrame, horses: DataFrame) -> DataFrame:
    """Each sire's offspring on the track per year: (year, sire_id, horse), once each; any start counts."""
    years = starts.where(C.is_digits_of_width("kaisai_nen", 4)).select(C.digits_int("kaisai_nen").alias("year"), HORSE_ID).distinct()
    return years.join(horses.select(HORSE_ID, F.col("ketto_joho_01a").alias("sire_id")), HORSE_ID)


def runner_sketches(runners: DataFrame) -> DataFrame:
    """A summary of the distinct horses per sire and year that can be merged over years.

    Of 2 ** 15 registers; the relative deviation of an estimate is below 0.6%.
    """
    return runners.groupBy("sire_id", "year").agg(F.hll_sketch_agg(HORSE_ID, F.lit(15)).alias("sketch"))


def runners_by_span(sketches: DataFrame, spans: tuple[int, ...] = (1, 5, 10)) -> DataFrame:
    """Estimated distinct runners per sire in the spans of years that end with each of its years."""
    reach = sketches.select("sire_id", F.col("year").alias("_of"), "sketch", F.explode(F.sequence("year", F.col("year") + max(spans) - 1)).alias("year"))
    merged = reach.groupBy("sire_id", "year").agg(
        F.count_if(F.col("_of") == F.col("year")).alias("_now"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("year") - F.col("_of") < n, F.col("sketch")))).cast("double")
            .alias(f"runners_{n}_year{'s' if n > 1 else ''}")
            for n in spans
        ],
    )
    return merged.where("_now > 0").drop("_now")
