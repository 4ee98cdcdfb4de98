"""Explicit schemas and record keys of the five racing feed tables.

Every feed column is text, so codes keep their zero padding and names keep
their space padding; only the delivery time ``received_at`` is a timestamp.
Reading with these schemas (never with inference) keeps a value such as
``05`` from turning into the integer 5, and lets a file carry extra columns.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

RACE_KEY = ["kaisai_nen", "kaisai_tsukihi", "keibajo_code", "race_bango"]
HORSE_ID = "ketto_toroku_bango"
START_KEY = RACE_KEY + [HORSE_ID]
STALLION_ID = "hanshoku_toroku_bango"
DELIVERY = ["data_kubun", "make_date", "received_at"]


def _struct(names: list[str]) -> StructType:
    return StructType(
        [
            StructField(n, TimestampType() if n == "received_at" else StringType(), True)
            for n in names
        ]
    )


RACE_COLUMNS = RACE_KEY + DELIVERY + [
    "kaisai_kai", "kaisai_nichime", "kyosomei_hondai", "grade_code", "kyori",
    "track_code", "tenko_code", "babajotai_code_shiba", "babajotai_code_dirt",
    "shusso_tosu", "hasso_jikoku", "honshokin",
]

START_COLUMNS = RACE_KEY + ["umaban", HORSE_ID] + DELIVERY + [
    "wakuban", "bamei", "seibetsu_code", "barei", "chokyoshi_code",
    "chokyoshimei_ryakusho", "banushi_code", "banushimei", "kishu_code",
    "kishumei_ryakusho", "futan_juryo", "blinker_shiyo_kubun", "bataiju",
    "zogen_fugo", "zogen_sa", "ijo_kubun_code", "kakutei_chakujun", "soha_time",
    "kohan_3f", "tansho_odds", "tansho_ninkijun", "fukusho_odds_low",
    "fukusho_odds_high", "time_sa", "time_sa_value", "corner_1", "corner_2",
    "corner_3", "corner_4", "kyakushitsu_hantei", "kishu_minarai_code",
    "yoso_soha_time", "kakutoku_honshokin",
]

HORSE_COLUMNS = [HORSE_ID] + DELIVERY + [
    "bamei", "seinengappi", "seibetsu_code", "keiro_code", "ketto_joho_01a",
    "ketto_joho_01b", "ketto_joho_02a", "ketto_joho_02b", "ketto_joho_05a",
    "ketto_joho_05b", "chokyoshi_code", "banushi_code", "banushimei",
    "seisanshamei", "sanchimei",
]

# Payout slots: win (tansho) 1-3, place (fukusho) 1-5, quinella (umaren) 1;
# each slot has a horse number (a), a payout in yen per 100 staked (b) and a
# betting rank (c).
PAYOUT_SLOTS = [("tansho", 3), ("fukusho", 5), ("umaren", 1)]
PAYOUT_COLUMNS = RACE_KEY + DELIVERY + ["toroku_tosu", "shusso_tosu"] + [
    f"haraimodoshi_{bet}_{n}{part}"
    for bet, slots in PAYOUT_SLOTS
    for n in range(1, slots + 1)
    for part in "abc"
]

STALLION_COLUMNS = [STALLION_ID] + DELIVERY + [
    HORSE_ID, "bamei", "bamei_eng", "seinen", "seibetsu_code", "keiro_code",
    "sanchimei", "yunyu_flag", "hanshoku_toroku_bango_chichi",
    "hanshoku_toroku_bango_haha",
]

FEED_SCHEMAS: dict[str, StructType] = {
    "jvd_ra": _struct(RACE_COLUMNS),
    "jvd_se": _struct(START_COLUMNS),
    "jvd_um": _struct(HORSE_COLUMNS),
    "jvd_hr": _struct(PAYOUT_COLUMNS),
    "jvd_hn": _struct(STALLION_COLUMNS),
}

# The record key of each table: a later delivery of the same key supersedes
# an earlier one.
FEED_KEYS: dict[str, list[str]] = {
    "jvd_ra": RACE_KEY,
    "jvd_se": START_KEY,
    "jvd_um": [HORSE_ID],
    "jvd_hr": RACE_KEY,
    "jvd_hn": [STALLION_ID],
}

FEED_TABLES = tuple(FEED_SCHEMAS)


def partition_column(table: str) -> str | None:
    """The column a stored copy of ``table`` is partitioned by: the race year."""
    return "kaisai_nen" if "kaisai_nen" in FEED_SCHEMAS[table].fieldNames() else None
