"""Who owned and trained a horse, from when to when, and what they won in that time.

A horse's register records are few (one per change), so ordering them within
the horse is safe at any size of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import columns as C
from paddock.sources.schemas import HORSE_ID

IN_CHARGE = ["banushi_code", "chokyoshi_code"]


def mark_periods(records: DataFrame) -> DataFrame:
    """Distinct register records with the period each one opens, if it does.

    A period is an unbroken run of records with the same owner and trainer.
    ``opens`` is true for its first record, whose ``valid_to`` is the time of
    the next period's first record (NULL for the last period).
    """
    distinct = records.select(HORSE_ID, *IN_CHARGE, "received_at").distinct()
    order = Window.partitionBy(HORSE_ID).orderBy("received_at")
    codes = F.struct(*IN_CHARGE)
    first = F.row_number().over(order) == 1
    opens = distinct.withColumn("opens", first | ~F.lag(codes).over(order).eqNullSafe(codes))
    following = order.rowsBetween(1, Window.unboundedFollowing)
    return opens.withColumn("valid_to", F.min(F.when(F.col("opens"), F.col("received_at"))).over(following))


def periods(marked: DataFrame) -> DataFrame:
    """One row per horse and period, from :func:`mark_periods`."""
    return marked.where("opens").select(HORSE_ID, *IN_CHARGE, F.col("received_at").alias("valid_from"), "valid_to")


def results_in_charge(starts: DataFrame, records: DataFrame) -> DataFrame:
    """Starts, wins and top-3 finishes per owner and trainer whom the register named on race day.

    The latest register record up to the race day (in UTC) counts; both codes
    are NULL without one. Records and starts of a horse are put in order of
    their dates together, and every start takes over the last record before
    it, so no start is ever paired with records that don't concern it.
    """
    runs = starts.where(C.valid_finish()).select(HORSE_ID, C.race_date().alias("day"), C.finish_number().alias("finish"))
    runs = runs.where("day is not null").withColumns({"received_at": F.lit(None).cast("timestamp"), "named": F.lit(None)})
    named = records.select(HORSE_ID, C.utc_date("received_at").alias("day"), F.lit(None).cast("int").alias("finish"), "received_at",
                           F.struct(*IN_CHARGE).alias("named"))
    runs = runs.withColumn("named", F.col("named").cast(named.schema["named"].dataType))
    # A day's register records come before its starts.
    order = Window.partitionBy(HORSE_ID).orderBy("day", F.col("received_at").asc_nulls_last())
    known = named.unionByName(runs).withColumn("last", F.last("named", ignorenulls=True).over(order))
    sums = known.where("finish is not null").groupBy("last.banushi_code", "last.chokyoshi_code").agg(
        F.count(F.lit(1)).alias("starts"), F.count_if(F.col("finish") == 1).alias("wins"), F.count_if(F.col("finish") <= 3).alias("top3")
    )
    return sums.withColumn("win_rate", C.percent(F.col("wins"), F.col("starts")))
