"""Feed quality: format violations, version counts, lateness, orphans, payouts.

These jobs watch the delivery itself. Where a check needs distinct records
it first narrows the rows (to violations, or to a few columns) and only then
deduplicates, so the shuffle carries the problems rather than the feed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import columns as C
from paddock.sources.schemas import FEED_KEYS, HORSE_ID, RACE_KEY, START_KEY, STALLION_ID

# Coded start fields and the exact number of ASCII digits each must have.
START_FORMAT = {
    "umaban": 2, "wakuban": 1, "barei": 2, "kishu_code": 5, "kakutei_chakujun": 2,
    "soha_time": 4, "kohan_3f": 3, "tansho_odds": 4, "tansho_ninkijun": 2, "bataiju": 3,
}


def format_violations(records: DataFrame, widths: Mapping[str, int] = START_FORMAT) -> DataFrame:
    """One row per distinct record and bad field: NULL or not exactly its width of digits.

    Each record is turned into its (usually empty) list of bad fields before
    anything is shuffled; exact repeats are then removed from the violations
    alone.
    """
    bad = F.array_compact(
        F.array(
            *[
                F.when(~C.is_digits_of_width(c, w), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_value")))
                for c, w in widths.items()
            ]
        )
    )
    exploded = records.select(*START_KEY, "received_at", F.explode(bad).alias("v")).select(
        *START_KEY, "received_at", "v.column_name", "v.bad_value"
    )
    return exploded.dropDuplicates(START_KEY + ["received_at", "column_name"])


def clean_records(records: DataFrame, widths: Mapping[str, int] = START_FORMAT) -> DataFrame:
    """Records whose checked fields are all well formed."""
    ok = None
    for c, w in widths.items():
        ok = C.is_digits_of_width(c, w) if ok is None else ok & C.is_digits_of_width(c, w)
    return records.where(ok)


CARD_TABLES = ("jvd_ra", "jvd_se", "jvd_hr")


def version_summary(name: str, records: DataFrame) -> DataFrame:
    """Rows, distinct rows, repeats, keys, superseded versions and card-only keys of one table.

    Rows sharing a key and ``received_at`` are copies, so a distinct record
    is a distinct (key, ``received_at``) pair. Two narrow aggregations:
    records per key version, then versions per key.
    """
    key = FEED_KEYS[name]
    per_record = records.groupBy(*key, "received_at").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("data_kubun").alias("_kind")
    )
    per_key = per_record.groupBy(*key).agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_versions"),
        F.max_by("_kind", "received_at").alias("_latest_kind"),
    )
    # Only race-level tables deliver cards (data_kubun 2) ahead of results.
    card = (F.col("_latest_kind") == "2") if name in CARD_TABLES else F.lit(False)
    return per_key.agg(
        F.sum("_rows").alias("row_count"),
        F.sum("_versions").alias("distinct_rows"),
        F.count(F.lit(1)).alias("key_count"),
        F.count_if(card).alias("card_only_keys"),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        (F.coalesce(F.col("row_count"), F.lit(0)) - F.coalesce(F.col("distinct_rows"), F.lit(0)))
        .cast("bigint").alias("repeat_rows"),
        F.col("key_count").cast("bigint").alias("key_count"),
        (F.coalesce(F.col("distinct_rows"), F.lit(0)) - F.col("key_count")).cast("bigint").alias("superseded_rows"),
        F.col("card_only_keys").cast("bigint").alias("card_only_keys"),
    )


def feed_version_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`version_summary` of every table, one row each."""
    parts = [version_summary(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_lateness(starts: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per race year: result records, those arriving more than a day late, and the worst delay.

    Distinct result records (``data_kubun`` 7) only; the delay is the UTC
    date of delivery minus the race date. Records without a valid race date
    are skipped.
    """
    results = starts.where(F.col("data_kubun") == "7").select(*START_KEY, "received_at").dropDuplicates()
    dated = results.select(
        "kaisai_nen",
        F.datediff(C.utc_date("received_at"), C.race_date()).alias("delay_days"),
    ).where(F.col("delay_days").isNotNull())
    g = dated.groupBy("kaisai_nen").agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.count_if(F.col("delay_days") > late_after_days).alias("late_rows"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    )
    return g.select(
        "kaisai_nen",
        "result_rows",
        "late_rows",
        C.percent(F.col("late_rows"), F.col("result_rows")).alias("late_share"),
        "max_delay_days",
    ).orderBy(F.col("kaisai_nen").asc_nulls_last())


def orphan_report(
    races: DataFrame, starts: DataFrame, horses: DataFrame, payouts: DataFrame, stallion_ids: DataFrame
) -> DataFrame:
    """Broken references between current tables, one row per check.

    Starts are checked against races and horses in one pass: each reference
    becomes a left join to the distinct ids of the other table with a flag,
    and the flags are counted together.
    """
    race_keys = races.select(*RACE_KEY).distinct().withColumn("_race", F.lit(True))
    horse_ids = horses.select(HORSE_ID).distinct().withColumn("_horse", F.lit(True))
    s = starts.select(*RACE_KEY, HORSE_ID).join(race_keys, RACE_KEY, "left").join(horse_ids, HORSE_ID, "left")
    start_checks = s.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("_race").isNull()).alias("no_race"),
        F.count_if(F.col("_horse").isNull()).alias("no_horse"),
    )
    sires = stallion_ids.select(F.col(STALLION_ID).alias("ketto_joho_01a")).distinct().withColumn("_sire", F.lit(True))
    horse_checks = horses.select("ketto_joho_01a").join(sires, "ketto_joho_01a", "left").agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(F.col("_sire").isNull()).alias("no_sire")
    )
    payout_checks = payouts.select(*RACE_KEY).join(race_keys, RACE_KEY, "left").agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(F.col("_race").isNull()).alias("no_race")
    )

    def row(df: DataFrame, check: str, col: str) -> DataFrame:
        return df.select(
            F.lit(check).alias("check"),
            F.col(col).cast("bigint").alias("orphan_rows"),
            F.col("checked").cast("bigint").alias("checked_rows"),
        )

    return (
        row(start_checks, "starts_without_race", "no_race")
        .unionByName(row(start_checks, "starts_without_horse", "no_horse"))
        .unionByName(row(horse_checks, "horses_without_sire", "no_sire"))
        .unionByName(row(payout_checks, "payouts_without_race", "no_race"))
    )


def payout_reconciliation(payouts: DataFrame, starts: DataFrame, win_slots: int = 3) -> DataFrame:
    """Win payouts that disagree with the winning start's odds, or have no start.

    Each non-blank win slot of a current payout row names a horse number and
    a payout per 100 yen; the start with that race key and horse number
    should have odds of payout / 10 (odds are in tenths, so 10 * odds text
    equals the payout). Only disagreements are returned.
    """
    slots = F.array(
        *[
            F.struct(
                F.col(f"haraimodoshi_tansho_{n}a").alias("umaban"),
                F.col(f"haraimodoshi_tansho_{n}b").alias("payout"),
            )
            for n in range(1, win_slots + 1)
        ]
    )
    paid = (
        payouts.select(*RACE_KEY, F.explode(slots).alias("s"))
        .select(*RACE_KEY, "s.umaban", "s.payout")
        .where(F.col("umaban").isNotNull() & (C.trim_spaces("umaban") != ""))
        .select(*RACE_KEY, "umaban", F.col("payout").try_cast("bigint").alias("payout_yen"))
    )
    odds = starts.select(
        *RACE_KEY,
        "umaban",
        F.lit(True).alias("_start"),
        F.when(C.is_digits_of_width("tansho_odds", 4), F.col("tansho_odds").try_cast("bigint") * 10).alias("odds_yen"),
    )
    j = paid.join(odds, RACE_KEY + ["umaban"], "left")
    status = F.when(F.col("_start").isNull(), F.lit("missing_start")).when(
        F.col("odds_yen").isNull() | ~F.col("odds_yen").eqNullSafe(F.col("payout_yen")), F.lit("mismatch")
    )
    return j.select(*RACE_KEY, "umaban", "payout_yen", "odds_yen", status.alias("status")).where(
        F.col("status").isNotNull()
    )


def result_corrections(starts: DataFrame) -> DataFrame:
    """Starts whose result was delivered more than once, and whether the finish changed."""
    results = starts.where(F.col("data_kubun") == "7").select(*START_KEY, "received_at", "kakutei_chakujun")
    versions = results.groupBy(*START_KEY, "received_at").agg(F.first("kakutei_chakujun").alias("finish"))
    g = versions.groupBy(*START_KEY).agg(
        F.count(F.lit(1)).alias("result_versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min_by("finish", "received_at").alias("_first"),
        F.max_by("finish", "received_at").alias("_last"),
    )
    return g.where(F.col("result_versions") >= 2).select(
        *START_KEY,
        "result_versions",
        "first_received_at",
        "last_received_at",
        (~F.col("_first").eqNullSafe(F.col("_last"))).alias("finish_changed"),
    )
