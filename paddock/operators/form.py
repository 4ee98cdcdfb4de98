"""Recent form: each start's record before its race day.

Prior counts come from a per-horse running total over *race days*, not over
starts: starts are first reduced to one row per horse and day (count, wins,
top-3 finishes), the window runs over those day rows, and the totals are
joined back to the starts. A horse cannot race on more days than the
calendar holds, so every window partition stays small however large the
data grows, and starts on the same day never count each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import columns as C
from paddock.sources.schemas import HORSE_ID, RACE_KEY


def start_prior_form(races: DataFrame, starts: DataFrame) -> DataFrame:
    """Per valid start: earlier starts, wins, top-3 finishes and days since the last run."""
    valid = (
        starts.where(C.valid_finish())
        .select(*RACE_KEY, HORSE_ID, C.finish_number().alias("chakujun"))
        .join(races.select(*RACE_KEY), RACE_KEY, "inner")
        .withColumn("race_date", C.race_date())
        .where(F.col("race_date").isNotNull())
    )
    days = valid.groupBy(HORSE_ID, "race_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("chakujun") == 1).alias("_w"),
        F.count_if(F.col("chakujun") <= 3).alias("_t"),
    )
    before = Window.partitionBy(HORSE_ID).orderBy("race_date").rowsBetween(Window.unboundedPreceding, -1)
    prior = days.select(
        HORSE_ID,
        "race_date",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint").alias("prior_starts"),
        F.coalesce(F.sum("_w").over(before), F.lit(0)).cast("bigint").alias("prior_wins"),
        F.coalesce(F.sum("_t").over(before), F.lit(0)).cast("bigint").alias("prior_top3"),
        F.datediff("race_date", F.max("race_date").over(before)).alias("days_since_last"),
    )
    return valid.join(prior, [HORSE_ID, "race_date"], "inner").select(
        *RACE_KEY, HORSE_ID, "race_date", "chakujun",
        "prior_starts", "prior_wins", "prior_top3", "days_since_last",
    )
