"""Domain extracts: races, wide start rows, horse histories and pedigrees.

Every function takes current tables (one row per key, see
:mod:`paddock.operators.current`) and returns a lazy DataFrame. Year bounds
are compared as text on ``kaisai_nen``, so the filter reaches the Parquet
scan (and prunes year partitions of stored tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import columns as C
from paddock.sources.schemas import HORSE_ID, RACE_KEY

RACE_BASE_COLUMNS = RACE_KEY + ["kyori", "track_code", "tenko_code", "baba_jotai", "shusso_tosu"]

START_COLUMNS_OUT = [
    "ketto_toroku_bango", "bamei", "wakuban", "umaban", "kishu_code", "kishumei_ryakusho",
    "chokyoshi_code", "chokyoshimei_ryakusho", "barei", "seibetsu_code", "bataiju",
    "zogen_fugo", "zogen_sa", "blinker_shiyo_kubun", "kakutei_chakujun", "soha_time",
    "kohan_3f", "tansho_odds", "tansho_ninkijun",
]
_TRIMMED_START_NAMES = {"bamei", "kishumei_ryakusho", "chokyoshimei_ryakusho"}

HISTORY_COLUMNS = [
    "race_date", "keibajo_code", "race_bango", "kyori", "track_code", "baba_jotai",
    "kishu_code", "chokyoshi_code", "bataiju", "zogen_fugo", "zogen_sa",
    "chakujun", "time", "last_3f", "popularity", "odds",
]


def in_years(df: DataFrame, start_year: str, end_year: str) -> DataFrame:
    """Rows whose ``kaisai_nen`` lies between the two years as text, inclusive."""
    return df.where(F.col("kaisai_nen").between(str(start_year), str(end_year)))


def _first_rows(df: DataFrame, order: list[str], limit: int | None, ordered: bool) -> DataFrame:
    # A limit of 0 or None means no limit (Spark's limit(0) would be empty).
    if limit or ordered:
        df = df.orderBy(*[F.col(k).asc_nulls_last() for k in order])
    return df.limit(int(limit)) if limit else df


def race_base_info(
    races: DataFrame, start_year: str = "2010", end_year: str = "2023", limit: int | None = None, ordered: bool = True
) -> DataFrame:
    """Races of a year range with the going of the surface they ran on.

    Without ``ordered`` the rows come in any order, for callers that store them.
    """
    out = in_years(races, start_year, end_year).select(
        *RACE_KEY, "kyori", "track_code", "tenko_code",
        C.going().alias("baba_jotai"), "shusso_tosu",
    )
    return _first_rows(out, RACE_KEY, limit, ordered)


def race_and_horse_data(
    races: DataFrame,
    starts: DataFrame,
    horses: DataFrame,
    start_year: str = "2010",
    end_year: str = "2023",
    limit: int | None = None,
    ordered: bool = True,
) -> DataFrame:
    """One wide row per start: race, runner, result and parents.

    Races of the year range are inner-joined to their starts (a start whose
    race is missing drops out) and left-joined to the horse register (an
    unregistered horse keeps NULL parents). Invalid finishes are kept.
    """
    r = in_years(races, start_year, end_year).select(
        *RACE_KEY, "kyori", "track_code", "tenko_code",
        C.going().alias("baba_jotai"), "shusso_tosu",
    )
    s = in_years(starts, start_year, end_year).select(
        *RACE_KEY,
        *[C.trim_spaces(c).alias(c) if c in _TRIMMED_START_NAMES else F.col(c) for c in START_COLUMNS_OUT],
    )
    h = horses.select(
        HORSE_ID,
        "seinengappi",
        F.col("ketto_joho_01a").alias("chichiuma_id"),
        C.trim_spaces("ketto_joho_01b").alias("chichiuma_name"),
        F.col("ketto_joho_02a").alias("hahauma_id"),
        C.trim_spaces("ketto_joho_02b").alias("hahauma_name"),
    )
    out = r.join(s, RACE_KEY, "inner").join(h, HORSE_ID, "left").select(
        *RACE_BASE_COLUMNS, *START_COLUMNS_OUT,
        "seinengappi", "chichiuma_id", "chichiuma_name", "hahauma_id", "hahauma_name",
    )
    return _first_rows(out, RACE_KEY + ["wakuban", "umaban", HORSE_ID], limit, ordered)


def _history_rows(races: DataFrame, starts: DataFrame) -> DataFrame:
    valid = starts.where(C.valid_finish())
    r = races.select(*RACE_KEY, "kyori", "track_code", C.going().alias("baba_jotai"))
    return valid.join(r, RACE_KEY, "inner").select(
        HORSE_ID,
        "kaisai_nen",
        "kaisai_tsukihi",
        C.race_date_text().alias("race_date"),
        "keibajo_code", "race_bango", "kyori", "track_code", "baba_jotai",
        "kishu_code", "chokyoshi_code", "bataiju", "zogen_fugo", "zogen_sa",
        C.digits_int("kakutei_chakujun").alias("chakujun"),
        C.digits_int("soha_time").alias("time"),
        C.digits_int("kohan_3f").alias("last_3f"),
        C.digits_int("tansho_ninkijun").alias("popularity"),
        C.odds_value("tansho_odds").alias("odds"),
    )


def horse_previous_races(
    races: DataFrame,
    starts: DataFrame,
    horse_id: str,
    race_date: str | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """A horse's valid finishes up to a date, oldest first, with numeric results.

    ``race_date`` is ``YYYYMMDD``; races of an earlier year, or of the same
    year on or before that month and day, are kept (the day itself is
    included unless ``inclusive`` is false). An empty date means no cutoff.
    """
    rows = _history_rows(races, starts.where(F.col(HORSE_ID) == horse_id))
    if race_date:
        year, month_day = race_date[:4], race_date[4:]
        same_year = (F.col("kaisai_nen") == year) & (
            (F.col("kaisai_tsukihi") <= month_day) if inclusive else (F.col("kaisai_tsukihi") < month_day)
        )
        rows = rows.where((F.col("kaisai_nen") < year) | same_year)
    return rows.select(*HISTORY_COLUMNS).orderBy(
        *[F.col(c).asc_nulls_last() for c in ("race_date", "keibajo_code", "race_bango")]
    )


def horse_histories(races: DataFrame, starts: DataFrame) -> DataFrame:
    """Every horse's valid finishes in date order, all horses in one job."""
    order = [HORSE_ID, "race_date", "keibajo_code", "race_bango"]
    return (
        _history_rows(races, starts)
        .select(HORSE_ID, *HISTORY_COLUMNS)
        .orderBy(*[F.col(c).asc_nulls_last() for c in order])
    )


def horse_pedigree(horses: DataFrame, stallions: DataFrame) -> DataFrame:
    """One pedigree row per horse, sire and dam's sire named from the stallion register.

    The register is joined twice (sire, dam's sire); a horse whose parent is
    not registered keeps the id with NULL names.
    """
    reg = stallions.select(
        F.col("hanshoku_toroku_bango").alias("_stallion_id"),
        C.trim_spaces("bamei").alias("_name"),
        C.trim_spaces("bamei_eng").alias("_name_latin"),
    )
    sire = reg.select(
        F.col("_stallion_id").alias("sire_id"),
        F.col("_name").alias("sire_name"),
        F.col("_name_latin").alias("sire_name_latin"),
    )
    damsire = reg.select(F.col("_stallion_id").alias("damsire_id"), F.col("_name").alias("damsire_name"))
    h = horses.select(
        HORSE_ID,
        C.trim_spaces("bamei").alias("bamei"),
        F.col("ketto_joho_01a").alias("sire_id"),
        F.col("ketto_joho_05a").alias("damsire_id"),
        F.col("ketto_joho_02a").alias("dam_id"),
        C.trim_spaces("ketto_joho_02b").alias("dam_name"),
    )
    return h.join(sire, "sire_id", "left").join(damsire, "damsire_id", "left").select(
        HORSE_ID, "bamei", "sire_id", "sire_name", "sire_name_latin",
        "damsire_id", "damsire_name", "dam_id", "dam_name",
    )
