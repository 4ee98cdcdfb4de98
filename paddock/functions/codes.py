"""Code tables of the racing feed and the labels reports show for them.

The Japanese labels are output values and are kept as they are; the English
in the comments is only a gloss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Racecourse code -> name: Sapporo, Hakodate, Fukushima, Niigata, Tokyo,
# Nakayama, Chukyo, Kyoto, Hanshin, Kokura.
COURSE_NAMES = {
    "01": "札幌", "02": "函館", "03": "福島", "04": "新潟", "05": "東京",
    "06": "中山", "07": "中京", "08": "京都", "09": "阪神", "10": "小倉",
}

# Surface (first character of track_code) -> name: turf, dirt; anything else
# is "other".
SURFACE_NAMES = {"1": "芝", "2": "ダート"}
SURFACE_OTHER = "その他"

# Going (ground condition) -> name: firm, good, yielding, soft.
GOING_NAMES = {"1": "良", "2": "稍重", "3": "重", "4": "不良"}

# Weather -> name: fine, cloudy, light rain, rain, light snow, snow.
WEATHER_NAMES = {"1": "晴", "2": "曇", "3": "小雨", "4": "雨", "5": "小雪", "6": "雪"}

# Distance bands: up to 1400 m sprint, up to 2000 m middle, else long.
SPRINT, MIDDLE, LONG = "短距離", "中距離", "長距離"
SPRINT_MAX_METRES, MIDDLE_MAX_METRES = 1400, 2000

# Return-on-stake grades: lower bounds of S, A, B and C; below C is D.
ROI_GRADES = [(200, "S"), (100, "A"), (70, "B"), (50, "C")]
ROI_GRADE_OTHER = "D"


def label(code: Column, names: dict[str, str], otherwise: Column | str | None) -> Column:
    """Map a code to its label; unknown codes (and NULL) get ``otherwise``."""
    expr = None
    for k, v in names.items():
        expr = F.when(code == k, F.lit(v)) if expr is None else expr.when(code == k, F.lit(v))
    other = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    return expr.otherwise(other)


def course_name(code: Column) -> Column:
    """Course name; any other code, NULL included, shows the code itself."""
    return label(code, COURSE_NAMES, code)


def surface_name(surface: Column) -> Column:
    """Surface name; anything that is not turf or dirt, NULL included, is その他."""
    return label(surface, SURFACE_NAMES, SURFACE_OTHER)


def going_name(going: Column) -> Column:
    """Going name; any other code shows the code, NULL stays NULL."""
    return label(going, GOING_NAMES, going)


def weather_name(weather: Column) -> Column:
    """Weather name; any other code shows the code, NULL stays NULL."""
    return label(weather, WEATHER_NAMES, weather)


def roi_grade(roi: Column) -> Column:
    """Letter grade of a rounded return on stake; NULL grades as D."""
    expr = None
    for bound, grade in ROI_GRADES:
        cond = roi >= F.lit(bound)
        expr = F.when(cond, F.lit(grade)) if expr is None else expr.when(cond, F.lit(grade))
    return expr.otherwise(F.lit(ROI_GRADE_OTHER))
