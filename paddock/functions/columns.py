"""Column expressions shared by the racing jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs Python at run time.

Feed codes are text. A value is taken as a number only when it is made of
ASCII digits and nothing else: Spark's casts would otherwise accept
surrounding spaces, signs or full-width digits. Anchors are ``\\A`` and
``\\z`` because ``$`` also matches before a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.functions.codes import LONG, MIDDLE, MIDDLE_MAX_METRES, SPRINT, SPRINT_MAX_METRES

_DIGITS = r"\A[0-9]+\z"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits; false for NULL."""
    return F.coalesce(col(c).rlike(_DIGITS), F.lit(False))


def is_digits_of_width(c: Column | str, width: int) -> Column:
    """True when the text is exactly ``width`` ASCII digits; false for NULL."""
    return F.coalesce(col(c).rlike(r"\A[0-9]{%d}\z" % width), F.lit(False))


def digits_int(c: Column | str) -> Column:
    """The integer value of an all-digit text, else NULL (``000`` gives 0)."""
    return F.when(is_digits(c), col(c).try_cast("int"))


def digits_long(c: Column | str) -> Column:
    """As :func:`digits_int`, as a 64-bit integer."""
    return F.when(is_digits(c), col(c).try_cast("bigint"))


def valid_finish(finish: Column | str = "kakutei_chakujun") -> Column:
    """A placed finish: only ASCII digits and neither ``00`` nor ``99``.

    ``00`` is no placing (scratched, card, excluded) and ``99`` is excluded;
    NULL and blanks fail.
    """
    f = col(finish)
    return is_digits(f) & ~f.isin("00", "99")


def finish_number(finish: Column | str = "kakutei_chakujun") -> Column:
    return digits_int(finish)


def odds_tenths(odds: Column | str = "tansho_odds") -> Column:
    """Win odds in tenths as an integer (``0035`` is 35, i.e. 3.5), else NULL."""
    return digits_long(odds)


def odds_value(odds: Column | str = "tansho_odds") -> Column:
    """Win odds as a number (tenths divided by ten), else NULL."""
    return (odds_tenths(odds).cast("decimal(20,1)") / F.lit(10)).cast("double")


def track_type(track_code: Column | str = "track_code") -> Column:
    """Surface: the first character of the track code (NULL stays NULL)."""
    return F.substring(col(track_code), 1, 1)


def going(
    track_code: Column | str = "track_code",
    turf: Column | str = "babajotai_code_shiba",
    dirt: Column | str = "babajotai_code_dirt",
) -> Column:
    """Going of the surface raced on: turf going on turf, else the dirt going.

    Any non-turf surface, even a NULL track code, takes the dirt going.
    """
    return F.when(F.coalesce(track_type(track_code) == "1", F.lit(False)), col(turf)).otherwise(col(dirt))


def distance_band(kyori: Column | str = "kyori") -> Column:
    """Sprint up to 1400 m, middle up to 2000 m, long otherwise (NULL or junk too)."""
    metres = digits_int(kyori)
    return (
        F.when(metres <= SPRINT_MAX_METRES, F.lit(SPRINT))
        .when(metres <= MIDDLE_MAX_METRES, F.lit(MIDDLE))
        .otherwise(F.lit(LONG))
    )


def trim_spaces(c: Column | str) -> Column:
    """Strip ASCII spaces at both ends; the full-width space U+3000 is kept."""
    return F.trim(col(c), F.lit(" "))


def race_date_text(year: Column | str = "kaisai_nen", month_day: Column | str = "kaisai_tsukihi") -> Column:
    """``YYYYMMDD`` text of a race (NULL if a part is NULL)."""
    return F.concat(col(year), col(month_day))


def race_date(year: Column | str = "kaisai_nen", month_day: Column | str = "kaisai_tsukihi") -> Column:
    """Race date as a calendar date; NULL unless the parts form a valid date."""
    text = race_date_text(year, month_day)
    return F.when(is_digits_of_width(text, 8), F.try_to_date(text, "yyyyMMdd"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int"))


def exact_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` computed exactly, rounded half away from zero.

    Integer inputs are divided as decimals (18 fractional digits, far more
    than any count can make ambiguous), rounded once, and only then turned
    into a double. Doubles would round 23/160*100 to 14.37 instead of 14.38.
    NULL when the denominator is 0 or NULL.
    """
    q = F.try_divide(numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)"))
    return F.round(q, scale).cast("double")


def percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """``100 * part / whole``, exact and rounded."""
    return exact_ratio(part * F.lit(100), whole, scale)
