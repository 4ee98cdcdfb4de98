"""Current tables: merging delivered records into stored one-row-per-key tables.

The merge is an upsert by key that keeps the row with the greatest
``received_at``. That rule is idempotent, commutative and associative, so
merging a batch twice, merging batches in any order, or merging several
days at once all give the same table; a restart simply merges again.

Tables with a race year are stored partitioned by it, and a merge writes new
versions of only the year partitions its records touch, so a day's records
cost the years they fall in, not the whole history. The horse and stallion registers have no year; each merge writes
them as a complete new version, and only a committed version is read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from paddock.functions import columns as C
from paddock.operators.current import current_in_order
from paddock.sources.feed import read_feed
from paddock.sources.schemas import FEED_SCHEMAS, partition_column
from paddock.sources.storage import SLICE, TableStore, digest, slice_of

log = logging.getLogger(__name__)


def current_table_name(feed_dir: str, table: str) -> str:
    """Stored name of the current copy of ``table`` built from ``feed_dir``."""
    return f"current/{digest(feed_dir)}/{table}"


def read_current(
    store: TableStore, name: str, table: str, touched: DataFrame | None = None
) -> DataFrame | None:
    """The stored current table, columns in feed order, or None.

    With ``touched`` only the partitions are read that those records fall in.
    """
    part = partition_column(table)
    if part:
        # Calendar years: a few dozen values at most.
        slices = None if touched is None else [r[0] for r in touched.select(slice_of(part)).distinct().collect()]
        return store.read_live(name, FEED_SCHEMAS[table], slices)
    return store.read(name, FEED_SCHEMAS[table])


def upsert(store: TableStore, name: str, table: str, records: DataFrame) -> DataFrame:
    """Merge ``records`` into the stored current table ``name``; return it read back.

    A table partitioned by race year is merged one year partition at a
    time: only the years the records touch are read, merged and replaced.
    A register without a year column
    (horses, stallions) is one row per animal and is rewritten whole as a
    new version.
    """
    merged = records.select(*FEED_SCHEMAS[table].fieldNames())
    part = partition_column(table)
    if part is None:
        previous = read_current(store, name, table)
        if previous is not None:
            merged = previous.unionByName(merged)
        store.write(current_in_order(merged, table), name)
        return read_current(store, name, table)
    # Calendar years: a few dozen values at most.
    arrived = dict(merged.groupBy(slice_of(part)).count().collect())
    n_records = sum(arrived.values())
    previous = store.read_live(name, FEED_SCHEMAS[table], list(arrived))
    if previous is not None:
        merged = previous.unionByName(merged)
        n_records += previous.count()
    merged = merged.withColumn(SLICE, slice_of(part))
    store.replace_partitions(current_in_order(merged, table, n_records, SLICE), name, part, gathered=True)
    stored = read_current(store, name, table)
    # A first merge of no records leaves no partition behind.
    return stored if stored is not None else _empty(store, table)


def merge_current(spark: SparkSession, feed_dir: str, table: str, store: TableStore | None = None) -> DataFrame:
    """Merge every delivered record of ``table`` into its stored current table."""
    store = store or TableStore(spark)
    return upsert(store, current_table_name(feed_dir, table), table, read_feed(spark, feed_dir, table))


def races_current(spark: SparkSession, feed_dir: str, store: TableStore | None = None) -> DataFrame:
    """Current race table: one row per race key, its latest delivered version."""
    return merge_current(spark, feed_dir, "jvd_ra", store)


def starts_current(spark: SparkSession, feed_dir: str, store: TableStore | None = None) -> DataFrame:
    """Current starts table: one row per race and horse, its latest version."""
    return merge_current(spark, feed_dir, "jvd_se", store)


def horses_current(spark: SparkSession, feed_dir: str, store: TableStore | None = None) -> DataFrame:
    """Current horse register: one row per horse id, its latest version."""
    return merge_current(spark, feed_dir, "jvd_um", store)


def payouts_current(spark: SparkSession, feed_dir: str, store: TableStore | None = None) -> DataFrame:
    """Current payout table: one row per race key, its latest version."""
    return merge_current(spark, feed_dir, "jvd_hr", store)


def stallions_current(spark: SparkSession, feed_dir: str, store: TableStore | None = None) -> DataFrame:
    """Current stallion register: one row per stallion id, its latest version."""
    return merge_current(spark, feed_dir, "jvd_hn", store)


_BATCH = "batch_date"
_LOG_SCHEMA = StructType(
    [StructField(_BATCH, DateType()), StructField("records", LongType()), StructField("content", LongType())]
)


def merge_daily_batches(
    store: TableStore, name: str, table: str, records: DataFrame, batch: F.Column | None = None
) -> DataFrame:
    """Merge the records of every batch that is new or has changed, and log those batches.

    A batch is the UTC delivery date of a record unless ``batch`` says
    otherwise. The log keeps the number of records of each batch and a sum of
    their hashes; a batch is skipped only while both are the same, so records
    that arrive later on a merged day are merged too. All pending batches are
    merged in one pass: the upsert's order independence makes that equal to
    merging them one by one in date order. The log is written after the table,
    so a stop between the two only causes an idempotent re-merge.
    """
    batch = batch if batch is not None else C.utc_date("received_at")
    dated = records.withColumn(_BATCH, batch)
    log_name = f"{name}/_merged_batches"
    merged_log = store.read(log_name, _LOG_SCHEMA)
    content = F.sum(F.pmod(F.xxhash64(*records.columns), F.lit(1 << 31)))
    delivered = dated.groupBy(_BATCH).agg(F.count("*").alias("records"), content.alias("content"))
    changed = delivered if merged_log is None else delivered.join(merged_log, delivered.columns, "left_anti")
    staged_log = store.save(changed, f"{log_name}/_staging")
    n_new = staged_log.count()
    if n_new == 0:
        log.info("no pending batches for %s", name)
        current = read_current(store, name, table)
        return current if current is not None else _empty(store, table)
    log.info("merging %d pending batches into %s", n_new, name)
    pending = dated.join(staged_log.select(_BATCH), _BATCH, "left_semi")
    result = upsert(store, name, table, pending.drop(_BATCH))
    if merged_log is not None:
        staged_log = merged_log.join(staged_log.select(_BATCH), _BATCH, "left_anti").unionByName(staged_log)
    store.write(staged_log, log_name)
    return result


def _empty(store: TableStore, table: str) -> DataFrame:
    return store.spark.createDataFrame([], FEED_SCHEMAS[table])


def starts_daily_merge(spark: SparkSession, feed_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge each day's delivered start records into the stored current starts table.

    Days already merged (per the merge log) are skipped; the stored table
    after the last day equals :func:`starts_current`.
    """
    store = store or TableStore(spark)
    name = f"daily/{digest(feed_dir)}/jvd_se"
    return merge_daily_batches(store, name, "jvd_se", read_feed(spark, feed_dir, "jvd_se"))
