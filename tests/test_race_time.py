"""Finishing times in the feed's MSST text: minutes, seconds, tenths."""

from __future__ import annotations

import pytest

from paddock.operators.performance import race_time_tenths

# Made-up times for the test, regular and malformed.
CASES = [
    ("1345", 945),  # 1:34.5
    ("0586", 586),  # 58.6 seconds
    ("3581", 2381),  # 3:58.1
    ("0000", None),  # no time recorded
    (None, None),
    ("13a5", None),
    ("12345", None),
    (" 134", None),
    ("", None),
]


@pytest.mark.parametrize("text, tenths", CASES)
def test_race_time_tenths(spark, text, tenths):
    df = spark.createDataFrame([(text,)], "soha_time string")
    assert df.select(race_time_tenths().alias("t")).first()["t"] == tenths
