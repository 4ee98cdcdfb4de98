"""Feed-quality and form jobs over a feed folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import form as FO
from paddock.operators import quality as Q
from paddock.sources.feed import Feed, read_feed
from paddock.sources.schemas import FEED_TABLES, RACE_KEY, START_KEY, STALLION_ID
from paddock.sources.storage import TableStore, digest

log = logging.getLogger(__name__)


def feed_format_violations(spark: SparkSession, feed_dir: str, store: TableStore | None = None) -> DataFrame:
    """Quarantine malformed coded fields of start records.

    Writes the violations (one row per distinct record and bad field) and the
    records with no bad field as two named tables, logs the quarantined rows
    per column, and returns the stored violations.
    """
    store = store or TableStore(spark)
    run = f"quarantine/{digest(feed_dir)}"
    records = read_feed(spark, feed_dir, "jvd_se")
    quarantined = store.save(Q.format_violations(records), f"{run}/jvd_se_violations")
    # Gathered by year first: sorting a whole input split by year would take a task's memory.
    clean = Q.clean_records(records).hint("rebalance", F.col("kaisai_nen"))
    store.write(clean, f"{run}/jvd_se_clean", partition_by=["kaisai_nen"])
    for row in quarantined.groupBy("column_name").count().orderBy("column_name").collect():
        log.warning("quarantined %d rows for bad %s", row["count"], row["column_name"])
    return quarantined


def feed_version_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Repeats, superseded versions and card-only keys of every feed table."""
    return Q.feed_version_summary({t: read_feed(spark, feed_dir, t) for t in FEED_TABLES})


def feed_lateness_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How late start results arrive after their race, per race year."""
    return Q.feed_lateness(read_feed(spark, feed_dir, "jvd_se"))


def orphan_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Broken references between the current tables.

    Every key of a raw table has a current version, so reference checks on
    keys use the distinct raw keys (no ranking needed); only the horse's
    sire, a non-key column, needs the current horse rows.
    """
    feed = Feed(spark, feed_dir)
    races = feed.raw("jvd_ra").select(*RACE_KEY)
    starts = feed.raw("jvd_se").select(*START_KEY).distinct()
    payouts = feed.raw("jvd_hr").select(*RACE_KEY).distinct()
    return Q.orphan_report(races, starts, feed.horses, payouts, feed.raw("jvd_hn").select(STALLION_ID))


def payout_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Win payouts that disagree with the winner's odds or name no start."""
    feed = Feed(spark, feed_dir)
    return Q.payout_reconciliation(feed.payouts, feed.starts)


def result_corrections(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Starts whose result was delivered more than once."""
    return Q.result_corrections(read_feed(spark, feed_dir, "jvd_se"))


def start_prior_form(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every valid start with the horse's record before that race day."""
    feed = Feed(spark, feed_dir)
    return FO.start_prior_form(feed.races, feed.starts)

