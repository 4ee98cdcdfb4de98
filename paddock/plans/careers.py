"""Jobs on what is known of horses and their people over time: lines, register history, race-day records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import as_of, lines, performance, register
from paddock.sources.feed import Feed, read_feed
from paddock.sources.schemas import HORSE_ID
from paddock.sources.storage import TableStore, digest

#: Parts that the stored register history is split into; a merge renews the parts of the horses it brings.
REGISTER_PARTS = 64


def race_day_features(spark: SparkSession, feed_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store every start's race-day records under a name, replacing older ones; return them read back."""
    store, feed = store or TableStore(spark), Feed(spark, feed_dir)
    return store.save(as_of.race_day_features(feed.races, feed.starts, feed.horses), f"race_day_features-{digest(feed_dir)}")


def sire_line_stats(spark: SparkSession, feed_dir: str, store: TableStore | None = None) -> DataFrame:
    """Compare the male lines by their offspring's results."""
    store, feed = store or TableStore(spark), Feed(spark, feed_dir)
    return lines.sire_line_stats(feed.stallions, feed.horses, feed.starts, store.stage)


def merge_register_history(store: TableStore, name: str, records: DataFrame) -> DataFrame:
    """Merge horse register records into the stored history ``name``; return its periods.

    The table keeps every distinct record, not only those that open a period:
    a late record can split a period, and the part behind it then starts at a
    later record of the old owner. Any order of deliveries gives the same rows.
    """
    part = F.pmod(F.crc32(F.col(HORSE_ID).cast("binary")), F.lit(REGISTER_PARTS)).cast("string")
    fields = [HORSE_ID, *register.IN_CHARGE, "received_at"]
    arrived = records.select(*fields, part.alias("part"))
    touched = [r["part"] for r in arrived.select("part").distinct().collect()]
    stored = store.read_live(name, slices=touched)
    known = arrived if stored is None else arrived.unionByName(stored.select(*fields, "part"))
    marked = register.mark_periods(known.select(*fields)).withColumn("part", part)
    if touched:
        store.replace_partitions(marked, name, "part")
    stored = store.read_live(name)
    return register.periods(marked if stored is None else stored)


def horse_register_history(spark: SparkSession, feed_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge all delivered register records into the stored history of owners and trainers."""
    return merge_register_history(store or TableStore(spark), f"register_history-{digest(feed_dir)}", read_feed(spark, feed_dir, "jvd_um"))


def results_by_registered_stable(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Results per owner and trainer whom the register named on race day."""
    feed = Feed(spark, feed_dir)
    return register.results_in_charge(feed.starts, feed.raw("jvd_um"))


def horse_inbreeding(
    spark: SparkSession, feed_dir: str, generations: int = 5, store: TableStore | None = None
) -> DataFrame:
    """How inbred every horse is, from the ancestors that both of its parents share."""
    store, feed = store or TableStore(spark), Feed(spark, feed_dir)
    return lines.inbreeding(feed.horses, feed.stallions, store.stage, generations)


def speed_figures(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every run rated by its time, corrected for course, surface, distance and the day's track."""
    feed = Feed(spark, feed_dir)
    return performance.speed_figures(feed.races, feed.starts)


def sire_runners_by_span(spark: SparkSession, feed_dir: str, store: TableStore | None = None) -> DataFrame:
    """Distinct offspring of each sire on the track in the 1, 5 and 10 years up to each year.

    A summary per sire and year is stored and answers every span. A later run
    renews only the years whose runners have changed since.
    """
    store, feed = store or TableStore(spark), Feed(spark, feed_dir)
    name = f"sire_runners-{digest(feed_dir)}"
    # Every delivered key has a current version, so the keys alone tell who ran.
    runners = performance.sire_year_runners(feed.raw("jvd_se"), feed.horses)
    content = F.sum(F.pmod(F.xxhash64("year", "sire_id", HORSE_ID), F.lit(1 << 31))).alias("content")
    years = store.stage(runners.groupBy("year").agg(content))
    stored = store.read_live(name)
    changed = years if stored is None else years.join(stored.select("year", "content").distinct(), ["year", "content"], "left_anti")
    if not changed.isEmpty():
        # Calendar years: a few dozen rows.
        fresh = performance.runner_sketches(runners.join(F.broadcast(changed.select("year")), "year"))
        store.replace_partitions(fresh.join(F.broadcast(changed), "year"), name, "year")
        stored = store.read_live(name)
    if stored is None:
        stored = performance.runner_sketches(runners)
    return performance.runners_by_span(stored.join(F.broadcast(years.select("year")), "year", "left_semi"))
