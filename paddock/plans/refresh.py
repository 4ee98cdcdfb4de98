"""The nightly run: all tables that depend on the feed, renewed and shown together."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import performance as P
from paddock.operators import quality as Q
from paddock.operators.current import current_in_order
from paddock.sources.feed import read_feed
from paddock.sources.schemas import FEED_TABLES
from paddock.sources.storage import TableStore, digest

log = logging.getLogger(__name__)

CURRENT = {
    "jvd_ra": "races_current",
    "jvd_se": "starts_current",
    "jvd_um": "horses_current",
    "jvd_hr": "payouts_current",
    "jvd_hn": "stallions_current",
}


def _base(feed_dir: str, as_of_year: int) -> str:
    return f"nightly/{digest(feed_dir)}-{as_of_year}"


def read_refreshed(
    spark: SparkSession, feed_dir: str, table: str, as_of_year: int = 2025, store: TableStore | None = None
) -> DataFrame | None:
    """A table of the last complete nightly run, or None before the first.

    A reader of several tables that must belong together passes each of them
    the same ``store`` and reads them before the next run ends.
    """
    store = store or TableStore(spark)
    commit = store.read(f"{_base(feed_dir, as_of_year)}/complete")
    if commit is None:
        return None
    row = commit.where(F.col("table_name") == table).first()
    return None if row is None else store.read(row["stored_as"])


def nightly_refresh(
    spark: SparkSession, feed_dir: str, as_of_year: int = 2025, store: TableStore | None = None
) -> DataFrame:
    """Renew the current tables, the quarantine and the jockey and sire statistics in one run.

    The feed's files are listed once, so all tables show the same deliveries.
    Each run writes its tables under names of its own; a small record of these
    names, written last, makes them visible together. A run that stops before
    it changes nothing for readers, and the next run starts afresh. Returns the
    rows stored per table.
    """
    store, base = store or TableStore(spark), _base(feed_dir, as_of_year)
    run = f"{base}/run-{uuid.uuid4().hex}"
    feed = {t: read_feed(spark, feed_dir, t) for t in FEED_TABLES}
    stored: dict[str, DataFrame] = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        stored[name] = store.save(df, f"{run}/{name}")
        return stored[name]

    races, starts, horses, *_ = [save(name, current_in_order(feed[t], t)) for t, name in CURRENT.items()]
    save("feed_format_violations", Q.format_violations(feed["jvd_se"]))
    save("jockey_course_stats_all", P.jockey_course_stats(races, starts, as_of_year=as_of_year))
    save("sire_track_condition_stats", P.sire_track_condition_stats(races, starts, horses))
    counts = [(name, df.count(), f"{run}/{name}") for name, df in stored.items()]
    complete = spark.createDataFrame(counts, "table_name string, row_count bigint, stored_as string")
    log.info("nightly run %s is complete", run)
    return store.save(complete.coalesce(1), f"{base}/complete").select("table_name", "row_count")
