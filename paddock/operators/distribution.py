"""Race distribution reports, finish-code distribution and cross-tabs.

Every report is a grouped count over current races of a year range; some
add the share of all races in range. The total is a scalar subquery summing
the grouped counts, so no unpartitioned window gathers the groups into one
task and the share is computed where each group lives.

:func:`race_report` computes all seven reports from one scan with grouping
sets; ``grouping_id()`` tells a grouped NULL from a column not grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions import codes
from paddock.functions import columns as C
from paddock.operators.extracts import in_years


def with_share(counts: DataFrame, count_col: str = "race_count", out: str = "percentage") -> DataFrame:
    """Attach ``100 * count / sum of all counts``, exact and rounded to 2 places."""
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(out, C.percent(F.col(count_col), total))


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _report_columns(races: DataFrame) -> DataFrame:
    """Every grouping attribute of the seven reports, computed once per race."""
    return races.select(
        F.col("kaisai_nen").alias("year"),
        "keibajo_code",
        C.track_type().alias("track_type"),
        C.going().alias("track_condition"),
        C.distance_band().alias("distance_category"),
        "tenko_code",
        F.substring("kaisai_tsukihi", 1, 2).alias("month"),
        F.col("shusso_tosu").alias("runners_count"),
    )


def races_by_year(races: DataFrame, start_year: str = "2020", end_year: str = "2024") -> DataFrame:
    """Races per year."""
    r = _report_columns(in_years(races, start_year, end_year))
    return r.groupBy("year").agg(F.count(F.lit(1)).alias("race_count")).orderBy(*_asc("year"))


def races_by_course(races: DataFrame, start_year: str = "2020", end_year: str = "2024") -> DataFrame:
    """Races per racecourse with the course name; NULL course last."""
    r = _report_columns(in_years(races, start_year, end_year))
    g = r.groupBy("keibajo_code").agg(F.count(F.lit(1)).alias("race_count"))
    return g.select(
        "keibajo_code", codes.course_name(F.col("keibajo_code")).alias("course_name"), "race_count"
    ).orderBy(*_asc("keibajo_code"))


def races_by_track_condition(races: DataFrame, start_year: str = "2020", end_year: str = "2024") -> DataFrame:
    """Count and share of races by surface and going (codes and labels)."""
    r = _report_columns(in_years(races, start_year, end_year))
    g = with_share(r.groupBy("track_type", "track_condition").agg(F.count(F.lit(1)).alias("race_count")))
    return g.select(
        "track_type",
        codes.surface_name(F.col("track_type")).alias("track_name"),
        "track_condition",
        codes.going_name(F.col("track_condition")).alias("condition_name"),
        "race_count",
        "percentage",
    ).orderBy(*_asc("track_type", "track_condition"))


def races_by_distance(races: DataFrame, start_year: str = "2020", end_year: str = "2024") -> DataFrame:
    """Races by distance band and surface; bands in binary text order."""
    r = _report_columns(in_years(races, start_year, end_year))
    g = r.groupBy("distance_category", "track_type").agg(F.count(F.lit(1)).alias("race_count"))
    return g.select(
        "distance_category",
        "track_type",
        codes.surface_name(F.col("track_type")).alias("track_name"),
        "race_count",
    ).orderBy(*_asc("distance_category", "track_type"))


def races_by_weather(races: DataFrame, start_year: str = "2020", end_year: str = "2024") -> DataFrame:
    """Count and share of races by weather, most frequent first."""
    r = _report_columns(in_years(races, start_year, end_year))
    g = with_share(r.groupBy("tenko_code").agg(F.count(F.lit(1)).alias("race_count")))
    return g.select(
        "tenko_code",
        codes.weather_name(F.col("tenko_code")).alias("weather_name"),
        "race_count",
        "percentage",
    ).orderBy(F.col("race_count").desc(), F.col("tenko_code").asc_nulls_last())


def races_by_month(races: DataFrame, start_year: str = "2020", end_year: str = "2024") -> DataFrame:
    """Races per calendar month, years pooled."""
    r = _report_columns(in_years(races, start_year, end_year))
    return r.groupBy("month").agg(F.count(F.lit(1)).alias("race_count")).orderBy(*_asc("month"))


def races_by_field_size(races: DataFrame, start_year: str = "2020", end_year: str = "2024") -> DataFrame:
    """Count and share of races by declared number of runners (as text)."""
    r = _report_columns(in_years(races, start_year, end_year))
    g = with_share(r.groupBy("runners_count").agg(F.count(F.lit(1)).alias("race_count")))
    return g.select("runners_count", "race_count", "percentage").orderBy(*_asc("runners_count"))


# The seven reports of the combined job: name, grouping columns, and whether
# the report carries a share of all races.
REPORTS = [
    ("races_by_year", ["year"], False),
    ("races_by_course", ["keibajo_code"], False),
    ("races_by_track_condition", ["track_type", "track_condition"], True),
    ("races_by_distance", ["distance_category", "track_type"], False),
    ("races_by_weather", ["tenko_code"], True),
    ("races_by_month", ["month"], False),
    ("races_by_field_size", ["runners_count"], True),
]
_GROUPING_COLUMNS = ["year", "keibajo_code", "track_type", "track_condition", "distance_category",
                     "tenko_code", "month", "runners_count"]


def race_report(races: DataFrame, start_year: str = "2020", end_year: str = "2024") -> DataFrame:
    """All seven distribution reports as one long table from a single scan.

    Columns: ``report``, ``key_1``, ``key_2`` (NULL for one-key reports),
    ``race_count``, ``percentage`` (NULL where the report has no share).
    """
    r = _report_columns(in_years(races, start_year, end_year))
    sets = [[F.col(c) for c in cols] for _, cols, _ in REPORTS]
    g = r.groupingSets(sets, *[F.col(c) for c in _GROUPING_COLUMNS]).agg(
        F.grouping_id(*[F.col(c) for c in _GROUPING_COLUMNS]).alias("_gid"),
        F.count(F.lit(1)).alias("race_count"),
    )
    # grouping_id sets bit (n-1-i) when column i is NOT grouped.
    n = len(_GROUPING_COLUMNS)

    def gid(cols: list[str]) -> int:
        return sum(1 << (n - 1 - i) for i, c in enumerate(_GROUPING_COLUMNS) if c not in cols)

    report = key_1 = key_2 = None
    for name, cols, _ in REPORTS:
        cond = F.col("_gid") == gid(cols)
        k1 = F.col(cols[0])
        k2 = F.col(cols[1]) if len(cols) > 1 else F.lit(None).cast("string")
        report = F.when(cond, F.lit(name)) if report is None else report.when(cond, F.lit(name))
        key_1 = F.when(cond, k1) if key_1 is None else key_1.when(cond, k1)
        key_2 = F.when(cond, k2) if key_2 is None else key_2.when(cond, k2)
    long = g.select(report.alias("report"), key_1.alias("key_1"), key_2.alias("key_2"), "race_count")
    # Every report partitions the same races, so each one's counts sum to
    # the races in range; the year report supplies that total.
    total = long.where(F.col("report") == "races_by_year").agg(F.sum("race_count")).scalar()
    with_pct = {name for name, _, pct in REPORTS if pct}
    return long.withColumn(
        "percentage", F.when(F.col("report").isin(*with_pct), C.percent(F.col("race_count"), total))
    ).orderBy(*_asc("report", "key_1", "key_2"))


def mean_pivot(
    df: DataFrame, row: str, column: str, value: str = "race_count", agg: str = "mean"
) -> DataFrame:
    """Cross-tab of ``value`` with ``row`` labels down and ``column`` labels across.

    A cell is the mean of the values sharing its two labels (``agg="sum"``
    adds them instead); an empty cell is 0. Rows or columns whose label is
    NULL are left out. The distinct column labels are gathered by Spark,
    bounded by ``spark.sql.pivotMaxValues``.
    """
    fn = {"mean": F.avg, "sum": F.sum}[agg]
    clean = df.where(F.col(row).isNotNull() & F.col(column).isNotNull())
    wide = clean.groupBy(row).pivot(column).agg(fn(F.col(value)).cast("double"))
    cells = [c for c in wide.columns if c != row]
    return wide.fillna(0.0, subset=cells).orderBy(F.col(row).asc())


def track_condition_pivot(races: DataFrame, start_year: str = "2020", end_year: str = "2024", agg: str = "mean") -> DataFrame:
    """Races by surface label (rows) and going label (columns)."""
    return mean_pivot(races_by_track_condition(races, start_year, end_year), "track_name", "condition_name", agg=agg)


def distance_track_pivot(races: DataFrame, start_year: str = "2020", end_year: str = "2024", agg: str = "mean") -> DataFrame:
    """Races by distance band (rows) and surface label (columns)."""
    return mean_pivot(races_by_distance(races, start_year, end_year), "distance_category", "track_name", agg=agg)


def value_distribution(df: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    """Count and share of every distinct value of ``column`` (NULL is a value).

    Shares are of all rows, computed before the limit; with a limit only the
    first values in ascending text order (NULL last) are kept.
    """
    g = with_share(df.groupBy(column).agg(F.count(F.lit(1)).alias("count")), "count")
    out = g.select(column, "count", "percentage").orderBy(F.col(column).asc_nulls_last())
    return out.limit(limit) if limit else out


def finish_distribution(starts: DataFrame, limit: int | None = 20) -> DataFrame:
    """How finish codes are spread over starts, invalid codes included.

    The first ``limit`` codes in ascending text order, not the most frequent.
    """
    return value_distribution(starts, "kakutei_chakujun", limit)
