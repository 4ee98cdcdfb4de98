"""Alerts for races whose card arrived but whose result did not come in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.functions import columns as C
from paddock.sources.schemas import RACE_KEY
from paddock.sources.storage import TableStore, digest, slice_of
from paddock.streaming.jobs import record_stream, start_query

CARD, RESULT = "2", "7"
_TIMES = {"card_received_at": F.min, "result_received_at": F.min, "last_received_at": F.max}


def race_times(records: DataFrame) -> DataFrame:
    """When each race's first card, first result and last record were received."""
    when = lambda kind: F.when(F.col("data_kubun") == kind, F.col("received_at"))
    times = {"card_received_at": when(CARD), "result_received_at": when(RESULT), "last_received_at": F.col("received_at")}
    return records.select(*RACE_KEY, *[t.alias(name) for name, t in times.items()])


def _earliest(times: DataFrame) -> DataFrame:
    return times.groupBy(*RACE_KEY).agg(*[f(name).alias(name) for name, f in _TIMES.items()])


def run_race_times(
    spark: SparkSession, source_dir: str, store: TableStore, name: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the table ``name`` of race times up to date from the race record stream.

    One row per race is all that is remembered. First and last times can be
    merged in any order and more than once, so late files, repeats and a
    micro-batch that Spark replays change nothing.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        times = _earliest(race_times(batch))
        # Calendar years of one batch: a handful of values.
        years = [r[0] for r in times.select(slice_of("kaisai_nen")).distinct().collect()]
        stored = store.read_live(name, slices=years)
        if years:
            store.replace_partitions(times if stored is None else _earliest(stored.unionByName(times)), name, "kaisai_nen")
            store.expire(name)

    return start_query(record_stream(spark, source_dir, "jvd_ra", max_files_per_trigger), merge, checkpoint, available_now)


def deadline(days: int) -> Column:
    """Midnight UTC that many days after the race date; NULL without a valid date."""
    return F.timestamp_seconds(F.unix_date(C.race_date()) * 86400 + int(days) * 86400)


def missing_results(times: DataFrame, days: int = 7) -> DataFrame:
    """Races with a card whose deadline has passed, by the latest record of all, without a result before it."""
    now = times.agg(F.max("last_received_at")).scalar()
    rows = times.withColumn("deadline", deadline(days)).where(F.col("deadline") <= now)
    late = F.col("result_received_at").isNull() | (F.col("result_received_at") >= F.col("deadline"))
    return rows.where(F.col("card_received_at").isNotNull() & late).select(*RACE_KEY, "card_received_at", "deadline")


def stream_missing_results(
    spark: SparkSession, feed_dir: str, days: int = 7, store: TableStore | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every race whose result did not come within ``days`` of race day, once all records so far are read."""
    store = store or TableStore(spark)
    base = f"streams/{digest(feed_dir)}/race_times"
    run_race_times(spark, feed_dir, store, f"{base}/table", f"{store.location(base)}/_checkpoint",
                   max_files_per_trigger=max_files_per_trigger).awaitTermination()
    times = store.read_live(f"{base}/table")
    if times is None:
        times = race_times(spark.createDataFrame([], record_stream(spark, feed_dir, "jvd_ra").schema))
    return missing_results(times, days)
